"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

Anchors are clustered by direction.  For a cluster, candidates are sorted once by an upper bound
on the score that any member can reach: with ``r`` the largest angle between a member and the
cluster's centre, and ``t`` a candidate's angle to it, no member is closer than ``t - r``.  All
members walk this shared list together, and a member stops as soon as the next bound lies below
what it has already found: from there on nothing can count.

Anchors and candidates are dealt into parts of bounded size, each pair of which is a task.  A
first search through a small part of the rows sets each member a mark to beat, so that most walks
through the rest end early and return little.  It only raises marks that are certain to be beaten.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.vectors import matrix
from docketry.session import cut_lineage

POSITIVES = 5
NEGATIVES = 10
LOW_PERCENT = 30
HIGH_PERCENT = 90
SCALE = 256
PART_VALUES = 1 << 22
ANCHOR_VALUES = 1 << 20
CLUSTER_ANCHORS = 64
MOST_CLUSTERS = 1024
SAMPLE_ROWS = 10_000
FIRST_PART = 64
STEP_ROWS = 2048
# Wider than any score: whole numbers are exact in double precision up to 2^53.
_ANY = 1 << 60


def whole_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) of vec_id, label and embedding; components become ``floor(scale * x)``.

    Left out are rows with a NULL id, label or vector, or with a NULL, NaN or infinite component.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                        F.col("embedding").cast("array<double>").alias("vector")).dropna()
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(sound).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def cluster_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit directions (rows) around which the sample's vectors gather, by spherical k-means."""
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-12)
    centres = unit[np.random.default_rng(0).permutation(len(unit))[:count]]
    for _ in range(10):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centres)
    return centres


def walk(members: np.ndarray, ids: np.ndarray, labels: np.ndarray, wants: tuple[np.ndarray, ...], rows: np.ndarray, row_ids: np.ndarray,
         row_labels: np.ndarray, same: bool, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Let a cluster's members walk the shared list of ``rows``; returns (want, row id, score).

    ``wants`` are (member, lowest score, highest score): each asks for the ``count`` highest
    scores in its range among rows of the member's own label, or of other ones; ties go to the
    smaller id.  A member's own row never counts.
    """
    owner, low, high = wants
    length, norms = np.linalg.norm(rows, axis=1), np.linalg.norm(members, axis=1)
    unit = members / np.maximum(norms, 1e-12)[:, None]
    centre = unit.sum(0) / max(np.linalg.norm(unit.sum(0)), 1e-12)
    reach = np.arccos(np.clip(unit @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(rows @ centre / np.maximum(length, 1e-12), -1, 1))
    bound = length * np.cos(np.maximum(0, angle - reach)) + 1e-6 * length
    order = np.argsort(-bound, kind="stable")
    mark, asked = low.astype(float), np.arange(len(owner))
    found = tuple(np.empty(0, np.int64) for _ in range(3))
    for start in range(0, len(rows), STEP_ROWS):
        asked = asked[norms[owner[asked]] * bound[order[start]] >= mark[asked]]
        if not len(asked):
            break
        step = order[start:start + STEP_ROWS]
        active, position = np.unique(owner[asked], return_inverse=True)
        scores = members[active] @ rows[step].T
        fits = ((labels[active, None] == row_labels[step]) == same) & (ids[active, None] != row_ids[step])
        scores = np.where(fits, scores, -np.inf)[position]
        scores[scores > high[asked, None]] = -np.inf
        if scores.shape[1] > count:
            mark[asked] = np.maximum(mark[asked], np.partition(scores, -count, axis=1)[:, -count])
        want, place = np.nonzero(scores >= mark[asked, None])
        new = (asked[want], row_ids[step[place]], scores[want, place].astype(np.int64))
        want, row, score = (np.concatenate(x) for x in zip(found, new, strict=True))
        by = np.lexsort((row, -score, want))
        want, row, score = want[by], row[by], score[by]
        rank = np.arange(len(want)) - np.searchsorted(want, want)
        last = rank == count - 1
        mark[want[last]] = np.maximum(mark[want[last]], score[last])
        found = tuple(x[rank < count] for x in (want, row, score))
    return found


def _vectors(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """A column of lists as a matrix; a shorter one counts as followed by zeros."""
    flat = column.combine_chunks().flatten()
    return flat.to_numpy().reshape(-1, dims) if len(flat) == len(column) * dims else matrix(column.to_pylist(), dims)


def _search(anchors: DataFrame, rows: DataFrame, wants: DataFrame, same: bool, count: int, dims: int, parts: tuple[int, int]) -> DataFrame:
    """(anchor, want, row, score, rank): the best ``count`` rows for each of ``wants`` (anchor, want, low, high)."""

    def run(key, members: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(members) and len(held):
            x, y = _vectors(members["vector"], dims), _vectors(held["vector"], dims)
            ids, labels, row_ids, row_labels = (t[c].to_numpy() for t in (members, held) for c in ("id", "label"))
            clusters, asks = members["cluster"].to_numpy(), members["asks"].to_pylist()
            for cluster in np.unique(clusters):
                group = np.flatnonzero(clusters == cluster)
                mine = np.array([(k, w["want"], w["low"], w["high"]) for k, g in enumerate(group) for w in asks[g]], np.int64)
                want, row, score = walk(x[group], ids[group], labels[group], (mine[:, 0], mine[:, 2], mine[:, 3]), y, row_ids, row_labels, same, count)
                out.append((ids[group][mine[want, 0]], mine[want, 1], row, score))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "want", "row", "score"])

    def every(column: str, number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(column)

    asks = wants.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("want", "low", "high")).alias("asks"))
    members = anchors.join(asks, "id").select("*", every("row_part", parts[1])).groupBy("anchor_part", "row_part")
    held = rows.select("*", every("anchor_part", parts[0])).groupBy("anchor_part", "row_part")
    best = Window.partitionBy("anchor", "want").orderBy(F.desc("score"), "row")
    return (members.cogroup(held).applyInArrow(run, "anchor long, want long, row long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))


def _best_rows(anchors: DataFrame, rows: DataFrame, wants: DataFrame, same: bool, count: int, *sizes) -> DataFrame:
    """As ``_search``, after a search through a small part of the rows has raised the lowest scores asked for."""
    few = _search(anchors, rows.where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(FIRST_PART)) == 0), wants, same, count, *sizes)
    marks = few.where(F.col("rank") == count).select("anchor", "want", F.col("score").alias("mark"))
    raised = wants.join(marks, ["anchor", "want"], "left").select("anchor", "want", F.greatest("low", "mark").alias("low"), "high")
    return _search(anchors, rows, raised, same, count, *sizes)


def _clustered(anchors: DataFrame, count: int, dims: int) -> tuple[DataFrame, int]:
    """Anchors with their cluster and part, clusters side by side and large ones split; and the number of parts."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).collect()
    centres = cluster_centres(matrix([r.vector for r in sample], dims), min(MOST_CLUSTERS, -(-count // CLUSTER_ANCHORS)))

    def nearest(batches):
        for batch in batches:
            x = _vectors(pa.chunked_array([batch.column("vector")]), dims)
            yield batch.append_column("cluster", pa.array((x @ centres.T).argmax(1), pa.int64()))

    named = cut_lineage(anchors.mapInArrow(nearest, "id long, label long, vector array<double>, cluster long"), "anchor-clusters")
    sizes = np.zeros(len(centres), int)
    for r in named.groupBy("cluster").count().collect():
        sizes[r["cluster"]] = r["count"]
    first, size = (F.element_at(F.lit(x.tolist()), F.col("cluster").cast("int") + 1) for x in (np.cumsum(sizes) - sizes, sizes))
    per_part = max(1, ANCHOR_VALUES // dims)
    place = first + F.pmod(F.xxhash64("id"), size)
    return named.withColumn("anchor_part", F.floor(place / per_part).cast("int")), -(-count // per_part)


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label within a score range.

    ``table`` has vec_id, label and embedding; rows that ``whole_vectors`` leaves out take no
    part.  ``is_anchor`` is a condition on ``id``.  A score is the inner product of the rounded
    vectors, exact up to 2^53; equal scores rank by the smaller id.  An anchor's positives are its ``positives`` best other
    rows of the same label.  Their negatives score between ``low_percent`` and ``high_percent``
    of the positive's score, both included; a positive with a negative score has none.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    rows = cut_lineage(whole_vectors(table), "whole-vectors")
    dims, total = rows.agg(F.max(F.size("vector")), F.count("*")).first()
    anchors = rows.where(is_anchor)
    count = anchors.count()
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not count or not dims:
        return table.sparkSession.createDataFrame([], empty)
    anchors, anchor_parts = _clustered(anchors, count, dims)
    row_parts = max(-(-total * dims // PART_VALUES), 2 * table.sparkSession.sparkContext.defaultParallelism)
    rows = rows.withColumn("row_part", F.pmod(F.xxhash64("id"), F.lit(row_parts)).cast("int"))
    sizes = (dims, (anchor_parts, row_parts))
    everything = anchors.select(F.col("id").alias("anchor"), *[F.lit(x).cast("long").alias(c) for c, x in (("want", 0), ("low", -_ANY), ("high", _ANY))])
    near = cut_lineage(_best_rows(anchors, rows, everything, True, positives, *sizes), "positives")
    near = near.select("anchor", F.col("rank").cast("long").alias("want"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score"))
    ranges = near.where("positive_score >= 0").select("anchor", "want", F.expr(f"({low_percent} * positive_score + 99) div 100").alias("low"),
                                                      F.expr(f"{high_percent} * positive_score div 100").alias("high"))
    hard = _best_rows(anchors, rows, ranges, False, negatives, *sizes)
    return hard.join(near, ["anchor", "want"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("row").alias("negative_id"),
                                                      "positive_score", F.col("score").alias("negative_score"))
