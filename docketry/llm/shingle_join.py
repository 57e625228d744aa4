"""Set-similarity join of documents on word shingles, with exact components.

Set-relation skipping in two layers.  The index lists are keyed by position: the hash
space is cut into so many segments that two linked sets must agree on at least one whole
segment, so a list holds only sets with the same shingles at that position, and all other
sets are skipped unseen.  Lists exist per size class, which skips sets of unlike size.
Of a list only comparisons with its first set, the leader, are computed in full.  Answers
between other members follow from what they differ in from the leader:
``|x ^ y| = |(x ^ leader) ^ (y ^ leader)|``, where ``^`` is the symmetric difference, and
these differences are small for near copies.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.llm.components import connected_components
from docketry.llm.word_arrays import mix, text_chunks, word_hashes
from docketry.session import cut_lineage

SHINGLE_WORDS = 4
PERCENT = 85
STAGE_WORDS, STAGE_PERCENT = 5, 80
CLASS_RATIO = 1.3
BLOCK_SETS = 2000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted; returns (hashes, row number of each)."""
    hashes, first = word_hashes(data, offsets)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = mix(rolled + hashes[k:k + len(rolled)])
    whole = first[1:][row[:len(rolled)]] - np.arange(len(rolled)) >= words
    rolled, row = rolled[whole], row[:len(rolled)][whole]
    short = np.flatnonzero((counts > 0) & (counts < words))
    sequences = [reduce(lambda h, w: mix(h + w), hashes[first[r]:first[r + 1]], np.zeros(1, np.uint64)) for r in short]
    rolled, row = np.concatenate([rolled, *sequences]), np.concatenate([row, short])
    order = np.lexsort((rolled, row))
    rolled, row = rolled[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (row[1:] != row[:-1])
    return rolled[new], row[new]


def _digests(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set and a 64-bit name of its content."""
    sizes = np.bincount(row, minlength=rows)
    names = np.zeros(rows, np.uint64)
    if len(row):
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        names[row[starts]] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
    return sizes, mix(names + sizes.astype(np.uint64)).view(np.int64)


def _class_tops(percent: int, largest: int) -> np.ndarray:
    """Largest set size of each size class; the first class links equal sets only."""
    tops = [max(1, (100 + percent) // (2 * (100 - percent)))]
    while tops[-1] < largest * 100 / percent:
        tops.append(int(tops[-1] * CLASS_RATIO) + 1)
    return np.array(tops)


def segment_keys(hashes: np.ndarray, row: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the index lists that each row's set belongs to; returns (keys, row of each).

    In a class with sets of up to ``top`` shingles, linked sets differ in at most ``most``
    shingles, hence in at most ``most`` segments, and agree on more than ``spare`` others.
    So a set with at most ``spare`` segments of one shingle or none may leave those out, and
    one with at most ``spare`` empty segments the empty ones; both keys say little.
    """
    tops = _class_tops(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(tops, sizes)
    keys, rows = [], []
    for step in (0, 1):
        level = np.minimum(own + step, len(tops) - 1)
        joins = (sizes > 0) & (level > 0) & (level == own + step)
        if step:  # a larger partner may be of the next class
            joins &= sizes * 100 >= (tops[level - 1] + 1) * percent
        most = 2 * tops[level] * (100 - percent) // (100 + percent)
        spare = most // 8 + 1
        segments = most + 1 + spare
        keep = joins[row]
        h, r = hashes[keep], row[keep]
        if not len(r):
            continue
        segment = ((h >> np.uint64(32)) * segments[r].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero((np.diff(r, prepend=-1) != 0) | (np.diff(segment, prepend=-1) != 0))
        r, segment, filled = r[starts], segment[starts], np.diff(starts, append=len(h))
        content = np.add.reduceat(mix(h + np.uint64(1)), starts)
        thin, gaps = (segments - np.bincount(r[filled > least], minlength=len(sizes)) for least in (1, 0))
        use = (filled > 1) | (thin > spare)[r]
        empty_rows = np.flatnonzero(joins & (gaps > spare))
        if len(empty_rows):
            odd = np.isin(r, empty_rows)
            there = {*zip(r[odd].tolist(), segment[odd].tolist(), strict=True)}
            absent = [(x, s) for x in empty_rows.tolist() for s in range(segments[x]) if (x, s) not in there]
            gap_rows, gap_segments = np.array(absent, np.int64).reshape(-1, 2).T
        else:
            gap_rows = gap_segments = np.empty(0, np.int64)
        r, segment = np.concatenate([r[use], gap_rows]), np.concatenate([segment[use], gap_segments])
        content = np.concatenate([content[use], np.zeros(len(gap_rows), np.uint64)])
        keys.append(mix(content + mix((level[r] << 32 | segment).astype(np.uint64) + np.uint64(1))))
        rows.append(r)
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(keys).view(np.int64), np.concatenate(rows)


def _map_texts(docs: DataFrame, make, schema: str) -> DataFrame:
    """Run ``make(ids, data, offsets) -> arrays`` over chunks of (id, text) rows."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(make(ids.slice(row, len(offsets) - 1), data, offsets), names)

    return docs.mapInArrow(run, schema)


def cross_links(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> np.ndarray:
    """Which sets of ``left`` link with which of ``right``, from their differences to one leader."""
    a, b = (np.concatenate([*x["differs"], np.empty(0, np.int64)]).astype(np.int64) for x in (left, right))
    size_a, size_b = (x["differs"].map(len).to_numpy(np.int64) for x in (left, right))
    row_a, row_b = (np.repeat(np.arange(len(s)), s) for s in (size_a, size_b))
    order = np.argsort(b, kind="stable")
    b, row_b = b[order], row_b[order]
    lo, hi = np.searchsorted(b, a, "left"), np.searchsorted(b, a, "right")
    common = np.zeros(len(left) * len(right), np.int32)
    for k in np.flatnonzero(hi > lo):
        common[row_a[k] * len(right) + row_b[lo[k]:hi[k]]] += 1
    apart = size_a[:, None] + size_b[None, :] - 2 * common.reshape(len(left), len(right))
    both = left["n"].to_numpy()[:, None] + right["n"].to_numpy()[None, :]
    return (100 - percent) * both >= (100 + percent) * apart


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what a matrix of links connects: every node with its group's smallest name."""
    a, b = left.copy(), right.copy()
    rows, columns = linked.any(1), linked.any(0)
    largest = np.iinfo(np.int64).max
    while rows.any():
        new_a = np.minimum(a, np.where(linked, b[None, :], largest).min(1))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], largest).min(0))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    return np.concatenate([left[rows], right[columns]]), np.concatenate([a[rows], b[columns]])


def shingle_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Number the distinct shingles of every document and find its component of links.

    Two documents link when their shingle sets' common part is at least ``percent`` percent
    of their union.  Returns (id, n_shingles, component_id), one row per input row, where
    component_id is the smallest id that links reach.  A text of fewer than ``words`` words
    is one shingle; a NULL, empty or blank text has none and links with nothing, so its
    component is its own id.  Equal texts are always one component.  Rows with a NULL id
    keep a NULL component unless a named row has an equal text; near copies are only looked
    for among texts that a named row has.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def sizes(ids, data, offsets):
        count, name = _digests(*shingle_sets(data, offsets, words), len(ids))
        return [ids, pa.array(count), pa.array(name)]

    def index(ids, data, offsets):
        hashes, row = shingle_sets(data, offsets, words)
        count, name = _digests(hashes, row, len(ids))
        keys, of = segment_keys(hashes, row, count, percent)
        return [pa.array(keys), pa.array(name[of]), pa.array(count[of])]

    members = cut_lineage(_map_texts(texts, sizes, "id long, n long, name long"), "shingle-sets")
    lists = _map_texts(texts.select("id", "text"), index, "key long, name long, n long").select("key", "name")
    led = lists.withColumn("leader", F.min("name").over(Window.partitionBy("key"))).where("name != leader")
    led = cut_lineage(led.groupBy("name", "leader").agg(F.count("*").alias("shared")), "shingle-leaders")

    nearest = led.groupBy("name").agg(F.max_by("leader", F.struct("shared", "leader")).alias("leader"))
    direct = _differences(texts, members, nearest, words).where(
        (100 - percent) * (F.col("n") + F.col("leader_n")) >= (100 + percent) * F.size("differs"))
    groups = cut_lineage(connected_components(direct.select("name", "leader")), "shingle-groups")
    more = _links_between_members(texts, members, led, groups, words, percent)
    joined = connected_components(more)
    groups = (groups.unionByName(joined.join(groups, "node", "left_anti"))
              .join(joined.select(F.col("node").alias("component"), F.col("component").alias("top")), "component", "left")
              .select(F.col("node").alias("name"), F.coalesce("top", "component").alias("part")))
    return _smallest_ids(members, groups, id_column)


def _differences(texts: DataFrame, members: DataFrame, led: DataFrame, words: int) -> DataFrame:
    """What each set of (name, leader) rows and its leader's set do not share.

    One text per distinct set travels to its leader's task, as text, which is smaller than
    its hashes.  The followers of a busy leader are dealt over several tasks, each with a
    copy of the leader's text.
    """
    crowd = led.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("salts"))
    followers = (led.join(crowd, "leader")
                 .select("name", "leader", F.pmod(F.xxhash64("name"), F.col("salts")).cast("int").alias("salt"), F.lit(True).alias("follows")))
    leaders = crowd.select(F.col("leader").alias("name"), "leader",
                           F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), F.lit(False).alias("follows"))
    ids = members.where("id IS NOT NULL").groupBy("name").agg(F.min("id").alias("id"))
    rows = (followers.unionByName(leaders).join(ids, "name").join(texts, "id")
            .select("name", "text", "leader", "salt", "follows")
            .repartition("leader", "salt").sortWithinPartitions("leader", "salt", "follows"))

    def compare(batches):
        leader, led_by = None, None
        for batch in batches:
            names, leaders, follows = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2, 4))
            for row, data, offsets in text_chunks(batch.column(1)):
                hashes, of = shingle_sets(data, offsets, words)
                sizes, found = _digests(hashes, of, len(offsets) - 1)
                ends = np.cumsum(sizes)
                out = []
                for k, (size, end) in enumerate(zip(sizes, ends, strict=True)):
                    if found[k] != names[row + k]:  # another text under the same document id
                        continue
                    items = hashes[end - size:end]
                    if not follows[row + k]:
                        leader, led_by = leaders[row + k], items.copy()
                    elif leader == leaders[row + k]:
                        out.append((leader, len(led_by), found[k], size, np.setxor1d(items, led_by, True).view(np.int64)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*out, strict=True), [pa.int64()] * 4 + [pa.list_(pa.int64())], strict=True)],
                        ["leader", "leader_n", "name", "n", "differs"])

    return cut_lineage(rows.mapInArrow(compare, "leader long, leader_n long, name long, n long, differs array<long>"),
                       "shingle-differences")


def _links_between_members(texts: DataFrame, members: DataFrame, led: DataFrame, groups: DataFrame,
                           words: int, percent: int) -> DataFrame:
    """Links between sets that share a list but are not yet in one group.

    Lists within one group need no more answers.  In the others, only sets outside the
    leader's group are compared with the leader and the rest, in blocks of bounded size; a
    long list becomes many pairs of blocks.
    """
    of = groups.select(F.col("node").alias("name"), F.col("component").alias("part"))
    of_leader = groups.select(F.col("node").alias("leader"), F.col("component").alias("leader_part"))
    placed = (led.select("name", "leader").join(of, "name", "left").join(of_leader, "leader", "left")
              .select("leader", "name", F.coalesce("part", "name").alias("part"), F.coalesce("leader_part", "leader").alias("leader_part")))
    split = placed.where("part != leader_part").select("leader").distinct()
    placed = cut_lineage(placed.join(split, "leader", "left_semi"), "shingle-open-lists")
    rows = (_differences(texts, members, placed.select("name", "leader"), words).distinct()
            .join(placed.withColumn("outside", F.col("part") != F.col("leader_part")), ["leader", "name"]))
    leaders = rows.groupBy("leader").agg(F.min("leader_n").alias("n"), F.min("leader_part").alias("part")).select(
        "leader", F.col("leader").alias("name"), "n", F.array().cast("array<long>").alias("differs"), "part", F.lit(False).alias("outside"))
    rows = rows.select("leader", "name", "n", "differs", "part", "outside").unionByName(leaders)
    counts = placed.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    rows = rows.join(counts, "leader").withColumn("block", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    base = ["leader", "part", "n", "differs"]
    left = rows.where("outside").select(*base, F.col("block").alias("i"), F.explode(every).alias("j"), F.lit(True).alias("asks"))
    right = rows.select(*base, F.explode(every).alias("i"), F.col("block").alias("j"), F.lit(False).alias("asks"))

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        asks, others = unit[unit["asks"]], unit[~unit["asks"]]
        if asks.empty or others.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        linked = cross_links(asks, others, percent)
        a, b = spanning_links(linked, asks["part"].to_numpy(), others["part"].to_numpy())
        return pd.DataFrame({"a": a, "b": b}).query("a != b").drop_duplicates()

    return left.unionByName(right).groupBy("leader", "i", "j").applyInPandas(compare, "a long, b long")


def _smallest_ids(members: DataFrame, groups: DataFrame, id_column: str) -> DataFrame:
    """Component ids by document: the smallest id of each part, itself where nothing links."""
    per_set = members.where("n > 0").groupBy("name").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    placed = per_set.join(groups, "name", "left").withColumn("part", F.coalesce("part", "name"))
    tops = placed.groupBy("part").agg(F.min("first").alias("component_id"), F.sum("copies").alias("copies"))
    linked = (placed.select("name", "part").join(tops.where("copies > 1"), "part").select("name", "component_id"))
    return (members.join(linked, "name", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-duplicate documents of the ``documents`` table."""
    return shingle_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each_component(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component, and all that have no id.

    Documents link here when they share 80 percent of their shingles of five words.
    Of rows that repeat an id, all stay or go together.
    """
    groups = shingle_components(docs, words=STAGE_WORDS, percent=STAGE_PERCENT)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
