"""Vectors as rows and as packed blocks that numpy can compare at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block long, ids array<long>, copies array<long>, dims int, packed binary"


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector of doubles) of the rows whose vector has a direction.

    Left out are NULL, empty and all-zero vectors and those with a NULL, NaN or infinite part.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))


def matrix(rows: list, dims: int) -> np.ndarray:
    """Stack vectors; a shorter one counts as followed by zeros."""
    out = np.zeros((len(rows), dims))
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def sample_matrix(vectors: DataFrame, dims: int, rows: int) -> np.ndarray:
    """A sample of at most ``rows`` vectors, by hashed id, for choosing directions."""
    return matrix([r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").select("vector").limit(rows).collect()], dims)


def pack_blocks(rows: DataFrame, dims: int, size: int, number: type = np.float64) -> DataFrame:
    """Pack (id, copies, vector) rows, in the order in which a task has them, into blocks of ``size`` rows.

    The parts of the vectors are stored as ``number``.
    """

    def run(batches):
        block, held = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            held.append(batch)
            while sum(len(b) for b in held) >= size:
                table = pa.Table.from_batches(held)
                yield pack(table.slice(0, size), block)
                block, held = block + 1, table.slice(size).to_batches()
        if sum(len(b) for b in held):
            yield pack(pa.Table.from_batches(held), block)

    def pack(table, block):
        values = matrix(table.column("vector").to_pylist(), dims).astype(number)
        columns = [[block], [table.column("id").to_pylist()], [table.column("copies").to_pylist()], [dims], [values.tobytes()]]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["block", "ids", "copies", "dims", "packed"])

    return rows.select("id", "copies", "vector").mapInArrow(run, BLOCK_SCHEMA)


def unpack(packed: bytes, dims: int, number: type = np.float64) -> np.ndarray:
    """The vectors of a block as doubles."""
    return np.frombuffer(packed, number).reshape(-1, dims).astype(np.float64, copy=False)
