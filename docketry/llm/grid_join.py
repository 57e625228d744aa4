"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart.  Vectors are sorted by the grid
cells, of that width, that they fall into on their leading principal directions, and the
sequence is cut into blocks.  Two blocks are joined only if their bounding boxes on these
directions come within that distance; the join then halves the sequences again and again
and skips every pair of intervals whose boxes are too far apart.  The directions decide
how much is skipped, never what is found.

Blocks grow with the table, and the pairs of blocks are joined in rounds, each of which ships
about two copies of the table at most.  So the disk that the join needs grows like the table, even if
the boxes exclude nothing and every two blocks meet.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from docketry.llm.components import connected_components
from docketry.llm.shingle_join import spanning_links
from docketry.llm.vectors import pack_blocks, sample_matrix, unpack, usable_vectors
from docketry.session import cut_lineage, remove_stages

COSINE = 0.95
DIRECTIONS = 4
# A table is cut into BLOCKS blocks, fewer if these had less than BLOCK_ROWS rows, more if they had over LARGEST_BLOCK.
BLOCKS = 8
BLOCK_ROWS = 2048
LARGEST_BLOCK = 16384
TILE_ROWS = 2048
ROUND_BYTES = 64 << 20
LEAF_ROWS = 256
SAMPLE_ROWS = 10_000


def principal_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """The directions (as columns) along which the sample's unit vectors vary most."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(np.cov(unit.T, bias=True).reshape(unit.shape[1], -1))[1][:, ::-1][:, :count]


def join_intervals(a: np.ndarray, b: np.ndarray, place_a: np.ndarray, place_b: np.ndarray,
                   cosine: float, linked: np.ndarray) -> None:
    """Mark in ``linked`` the pairs of unit vectors with at least this cosine."""
    gap = np.maximum(0, np.maximum(place_a.min(0) - place_b.max(0), place_b.min(0) - place_a.max(0)))
    if gap @ gap > 2 - 2 * cosine + 1e-9:
        return
    if max(len(a), len(b)) <= LEAF_ROWS:
        linked[:] = a @ b.T >= cosine
    elif len(a) >= len(b):
        half = len(a) // 2
        join_intervals(a[:half], b, place_a[:half], place_b, cosine, linked[:half])
        join_intervals(a[half:], b, place_a[half:], place_b, cosine, linked[half:])
    else:
        half = len(b) // 2
        join_intervals(a, b[:half], place_a, place_b[:half], cosine, linked[:, :half])
        join_intervals(a, b[half:], place_a, place_b[half:], cosine, linked[:, half:])


def vector_components(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      cosine: float = COSINE) -> DataFrame:
    """Count each vector's links and find its component; link = cosine of at least ``cosine``.

    Returns (id, n_links, component_id, kept), one row per row of the table, where n_links
    counts other rows, equal vectors included, component_id is the smallest id that links
    reach, and kept marks that one; a row without an id is kept.  Rows whose vector has no direction (see
    ``usable_vectors``) link with nothing.  A shorter vector counts as followed by zeros.
    """
    vectors = usable_vectors(table, id_column, vector_column)
    single = table.schema[vector_column].dataType.elementType == FloatType()
    if single:  # nothing is lost, and every copy of the table takes half the room
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<float>"))
    # Equal vectors are found by 128 bits of hash, so that the last join need not ship vectors.
    key = [F.xxhash64("vector").alias("key0"), F.xxhash64(F.lit(1), "vector").alias("key1")]
    alike = (vectors.select("id", "vector", *key).groupBy("key0", "key1")
             .agg(F.min("id").alias("name"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    alike = cut_lineage(alike, "distinct-vectors")
    dims, count = alike.agg(F.max(F.size("vector")), F.count("*")).first()
    if not count:
        return table.select(F.col(id_column), F.lit(0).cast("long").alias("n_links"),
                            F.col(id_column).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = _links(alike.withColumnRenamed("name", "id"), dims, count, cosine, np.float32 if single else np.float64)
    totals = found.groupBy("name").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("name", "reached")).withColumnRenamed("node", "name")
    per_vector = (alike.join(totals, "name").join(groups, "name", "left")
                  .select("key0", "key1", (F.col("links") - 1).alias("links"), F.coalesce("component", "name").alias("component")))
    named = vectors.select("id", *key).join(per_vector, ["key0", "key1"]).select("id", "links", "component")
    named = named.where("links > 0").dropDuplicates(["id"])
    ids = table.select(F.col(id_column), F.col(id_column).cast("long").alias("id"))
    component = F.coalesce("component", "id")
    return ids.join(named, "id", "left").select(id_column, F.coalesce("links", F.lit(0)).alias("n_links"),
                                                component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _links(alike: DataFrame, dims: int, count: int, cosine: float, number: type) -> DataFrame:
    """(name, links, reached), written: per pair of tiles, a vector's number of links and a smallest vector of its group."""
    block_rows = min(max(-(-count // BLOCKS), BLOCK_ROWS), max(LARGEST_BLOCK, BLOCK_ROWS))
    width = float(np.sqrt(2 - 2 * cosine))
    axes = principal_directions(sample_matrix(alike, dims, SAMPLE_ROWS), DIRECTIONS)

    def boxes(batches):
        for batch in batches:
            for row in batch.to_pylist():
                unit = unpack(row["packed"], dims, number)
                place = unit @ axes / np.linalg.norm(unit, axis=1, keepdims=True)
                cells = np.floor(place[:, 0] / width)
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "low": place.min(0).tolist(), "high": place.max(0).tolist(),
                    "first": int(cells.min()), "last": int(cells.max())}], BOX_TYPES)

    vector = F.col("vector").cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))
    cells = [F.floor(F.aggregate(F.zip_with(vector, F.lit(axes[:, k].tolist()), lambda x, y: F.coalesce(x * y, F.lit(0.0))),
                                 F.lit(0.0), lambda s, x: s + x) / norm / width) for k in range(axes.shape[1])]
    ordered = alike.select("id", "copies", "vector", *[c.alias(f"cell{k}") for k, c in enumerate(cells)])
    names = [f"cell{k}" for k in range(len(cells))]
    ordered = (ordered.repartitionByRange(-(-count // block_rows), *names, "id").sortWithinPartitions(*names, "id"))
    blocks = cut_lineage(pack_blocks(ordered, dims, block_rows, number), "vector-blocks")
    spans = cut_lineage(blocks.mapInArrow(boxes, "block long, low array<double>, high array<double>, first long, last long"),
                        "vector-boxes")
    a = spans.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                     F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("cell"))
    b = spans.select(F.col("block").alias("b"), "low", "high", F.explode(F.sequence("first", "last")).alias("cell"))
    gaps = [F.greatest(F.lit(0.0), F.col("low")[k] - F.col("high_a")[k], F.col("low_a")[k] - F.col("high")[k])
            for k in range(axes.shape[1])]
    pairs = (a.join(b, "cell").where("a <= b").where(sum(g * g for g in gaps) <= 2 - 2 * cosine + 1e-9)
             .select("a", "b").distinct())
    pairs = cut_lineage(pairs, "block-pairs")

    def side(name):
        return blocks.select(F.col("block").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("ids", "copies", "packed")])

    def compare(batches):
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids_a, ids_b, copies_a, copies_b = (np.array(row[c], np.int64) for c in ("ids_a", "ids_b", "copies_a", "copies_b"))
                unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True)
                                  for x in (unpack(row["packed_a"], dims, number), unpack(row["packed_b"], dims, number)))
                place_a, place_b = unit_a @ axes, unit_b @ axes
                same = row["a"] == row["b"]
                for i in range(0, len(ids_a), TILE_ROWS):
                    for j in range(i if same else 0, len(ids_b), TILE_ROWS):
                        x, y = slice(i, i + TILE_ROWS), slice(j, j + TILE_ROWS)
                        linked = np.zeros((len(ids_a[x]), len(ids_b[y])), bool)
                        join_intervals(unit_a[x], unit_b[y], place_a[x], place_b[y], cosine, linked)
                        own = same and i == j
                        if own:
                            np.fill_diagonal(linked, True)
                        if not linked.any():
                            continue
                        nodes, reached = spanning_links(linked, ids_a[x], ids_b[y])
                        links = np.concatenate([(linked @ copies_b[y])[linked.any(1)], (copies_a[x] @ linked)[linked.any(0)]])
                        if own:
                            nodes, reached, links = (v[:len(linked)] for v in (nodes, reached, links))
                        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(reached)], ["name", "links", "reached"])

    table_bytes = count * dims * np.dtype(number).itemsize
    shipped = 2 * pairs.count() * block_rows * dims * np.dtype(number).itemsize
    rounds = -(-shipped // max(ROUND_BYTES, 2 * table_bytes))
    found = []
    for k in range(rounds):
        mine = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(rounds)) == k)
        found.append(cut_lineage(mine.join(side("a"), "a").join(side("b"), "b")
                                 .mapInArrow(compare, "name long, links long, reached long"), "vector-links"))
    links = cut_lineage(reduce(DataFrame.unionByName, found), "vector-links")
    remove_stages(blocks, spans, pairs, *found)
    return links


BOX_TYPES = pa.schema([("block", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                       ("first", pa.int64()), ("last", pa.int64())])


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of near-duplicate rows of the ``embeddings`` table."""
    return vector_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
