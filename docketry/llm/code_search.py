"""Nearest neighbours by multi-index hashing of learned binary codes, reranked on the floats.

A rotation learned on a bounded sample turns each vector into a short binary code.  Codes
are cut into substrings, each with an index of its own.  Two codes within Hamming distance
``r`` agree to within ``r // substrings`` bits on at least one substring, so probing each
index that far retrieves every code within ``r``.  Only these are compared as floats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.llm.vectors import pack_blocks, sample_matrix, unpack, usable_vectors
from docketry.session import cut_lineage

NEIGHBOURS = 20
QUERY_EVERY = 20
SAMPLE_ROWS = 10_000
DATA_ROWS = 16_384
QUERY_ROWS = 1024
ROUNDS = 30
REACHED = 0.98
_WEIGHT = np.array([bin(x).count("1") for x in range(256)], np.uint8)


@dataclass
class Codes:
    """What turns vectors into codes: a centre, a rotation, the largest norm and the radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    norm: float
    radius: int = 0

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        """Codes of searched rows.  One more part brings all to the same length, so that the
        largest inner product is also the smallest angle."""
        x = x / self.norm
        return self._bits(np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))]))

    def of_queries(self, q: np.ndarray) -> np.ndarray:
        return self._bits(np.column_stack([q / np.linalg.norm(q, axis=1, keepdims=True), np.zeros(len(q))]))

    def _bits(self, x: np.ndarray) -> np.ndarray:
        return np.packbits((x - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, norm: float, neighbours: int) -> Codes:
    """Learn the rotation by iterative quantisation, then the radius that reaches the sample's true neighbours."""
    whole = np.column_stack([sample / norm, np.sqrt(np.maximum(0, 1 - ((sample / norm) ** 2).sum(1)))])
    centre = whole.mean(0)
    bits = -(-sample.shape[1] // 8) * 8
    axes = np.linalg.eigh((whole - centre).T @ (whole - centre))[1][:, ::-1][:, :bits]
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0][:axes.shape[1]]
    low = (whole - centre) @ axes
    for _ in range(ROUNDS):
        u, _, vt = np.linalg.svd(np.sign(low @ turn).T @ low, full_matrices=False)
        turn = (u @ vt).T
    codes = Codes(centre, axes @ turn, norm)
    queries = sample[:500]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, :min(neighbours, max(1, len(sample) - 1))]
    rows, asked = codes.of_rows(sample), codes.of_queries(queries)
    apart = _WEIGHT[rows[near] ^ asked[:, None, :]].sum(2, dtype=int)
    codes.radius = int(np.quantile(apart, REACHED))
    return codes


class SubstringIndex:
    """One list of rows per value of every 8-bit substring of the codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.bounds = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.orders, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code is within ``radius`` bits of ``code``."""
        flips = np.flatnonzero(_WEIGHT <= radius // len(code))
        hit = np.zeros(len(self.codes), bool)
        for value, order, bounds in zip(code, self.orders, self.bounds, strict=True):
            for probe in flips ^ value:
                hit[order[bounds[probe]:bounds[probe + 1]]] = True
        rows = np.flatnonzero(hit)
        return rows[_WEIGHT[self.codes[rows] ^ code].sum(1, dtype=int) <= radius]


def nearest_vectors(table: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each row of ``queries``, the rows of ``table`` with the largest inner product.

    Returns (query_id, rank, vec_id, score), nearest first and ties to the smaller id,
    without the query's own row; all others, if there are fewer than ``neighbours``.  Rows
    whose vector has no direction take no part.  Where the radius holds too few rows it
    grows until it holds enough.
    """
    rows = usable_vectors(table, id_column, vector_column).withColumn("copies", F.lit(1).cast("long"))
    asked = usable_vectors(queries, id_column, vector_column).withColumn("copies", F.lit(1).cast("long"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    dims, count, norm = rows.agg(F.max(F.size("vector")), F.count("*"), F.max(length)).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not count:
        return table.sparkSession.createDataFrame([], empty)
    codes = learn_codes(sample_matrix(rows, dims, SAMPLE_ROWS), norm, neighbours)
    spread = -(-count // DATA_ROWS)
    data = cut_lineage(pack_blocks(rows.repartition(spread, "id"), dims, DATA_ROWS), "searched-blocks")
    numbers = [r.block for r in data.select("block").collect()]
    asks = (pack_blocks(asked.repartition(-(-count // (QUERY_EVERY * QUERY_ROWS)), "id"), dims, QUERY_ROWS)
            .select(F.col("ids").alias("query_ids"), F.col("packed").alias("queries"), F.explode(F.lit(numbers)).alias("block")))

    def search(batches):
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, x = np.array(row["ids"], np.int64), unpack(row["packed"], dims)
                index, q = SubstringIndex(codes.of_rows(x)), unpack(row["queries"], dims)
                found = []
                for query, vector, code in zip(row["query_ids"], q, codes.of_queries(q), strict=True):
                    radius, most = codes.radius, 8 * len(code)
                    near = index.within(code, radius)
                    while len(near) <= neighbours and radius < most:
                        radius = min(most, radius + len(code))
                        near = index.within(code, radius)
                    near = near[ids[near] != query]
                    scores = x[near] @ vector
                    if len(near) > neighbours:
                        least = np.partition(scores, -neighbours)[-neighbours]
                        near = near[scores >= least - 1e-9 * codes.norm * np.linalg.norm(vector)]
                    # The matrix product rounds a row by its position; summed row by row, equal rows have equal scores.
                    scores = (x[near] * vector).sum(1)
                    best = np.lexsort((ids[near], -scores))[:neighbours]
                    found.append((np.full(len(best), query), ids[near[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["query_id", "vec_id", "score"])

    found = (asks.join(data.select("block", "ids", "packed"), "block").select("query_ids", "queries", "ids", "packed")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest rows of the ``embeddings`` table for every twentieth of its rows."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(table, table.where(F.col("vec_id") % QUERY_EVERY == 0))
