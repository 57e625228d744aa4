"""Batches of documents of similar length, with the least padding.

Dynamic programming over the histogram of all lengths chooses the bucket widths that leave
the fewest padding tokens.  Inside each bucket, documents form batches that hold at most a
given number of tokens, padding included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.llm.token_counts import count_tokens, default_pieces
from docketry.session import cut_lineage

BUCKETS = 16
BATCH_TOKENS = 65_536
EXACT_LENGTHS = 1024
STEPS_PER_DOUBLING = 64
BATCHES_PER_PIECE = 32


def length_step(length: Column) -> Column:
    """Histogram bin of a length: its own up to ``EXACT_LENGTHS``, then bins about 1 % wide.

    Lengths up to a billion tokens fill fewer than 2,400 bins.
    """
    far = F.log2(length / EXACT_LENGTHS) * STEPS_PER_DOUBLING
    return F.when(length <= EXACT_LENGTHS, length).otherwise(EXACT_LENGTHS + 1 + F.floor(far))


def bucket_widths(longest: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Widths that minimise padding, from the bins' longest length, number of texts and sum of lengths."""
    count, total = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, totals))
    size = len(longest)
    padding = longest[None, :] * (count[None, 1:] - count[:-1, None]) - (total[None, 1:] - total[:-1, None])
    padding[np.tril_indices(size, -1)] = np.inf  # row: first bin of the bucket, column: its last
    least, choices = padding[0], []
    for _ in range(min(buckets, size) - 1):
        before = np.concatenate([[0.0], least[:-1]])[:, None] + padding
        choices.append(before.argmin(0))
        least = before.min(0)
    ends, last = [], size - 1
    for choice in [*choices[::-1], np.zeros(size, int)]:
        ends.append(last)
        last = choice[last] - 1
        if last < 0:
            break
    return [int(longest[k]) for k in ends[::-1]]


def pack_batches(docs: DataFrame, length_column: str = "n_tokens", buckets: int = BUCKETS,
                 batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add to every row its bucket, the bucket's width, its batch and its place in the batch.

    A batch is named by (bucket, piece, batch) and holds ``batch_tokens // width`` rows; a text
    longer than that budget is a batch of its own.  NULL lengths count as 0.  A bucket is dealt
    into pieces of about ``BATCHES_PER_PIECE`` batches, so that none is numbered in one task;
    only the last batch of a piece may be short.  Where ``docs`` already has a column of one of
    these names, that column stays and the new one is called ``packed_<name>``.
    """
    length = F.coalesce(F.col(length_column), F.lit(0))
    bins = (docs.select(length.alias("length")).groupBy(length_step(F.col("length")).alias("step"))
            .agg(F.max("length"), F.count("*"), F.sum("length")).orderBy("step").collect())
    columns = np.array([tuple(r)[1:] for r in bins], np.int64).reshape(-1, 3).T
    widths = bucket_widths(*columns, buckets) if len(bins) else [0]
    edges = np.searchsorted(columns[0], widths, "right")
    held = np.diff(np.concatenate([[0], np.cumsum(columns[1])])[np.concatenate([[0], edges])])
    fits = [max(1, batch_tokens // max(1, w)) for w in widths]
    pieces = [max(1, round(n / (fit * BATCHES_PER_PIECE))) for n, fit in zip(held.tolist(), fits, strict=True)]
    bucket = sum(((length > w).cast("int") for w in widths[:-1]), F.lit(0))

    def per_bucket(values):
        return F.element_at(F.array(*map(F.lit, values)), F.col("pack.bucket") + 1)

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.struct(bucket.alias("bucket")).alias("pack"), length.alias("length"))
    dealt = rows.withColumn("piece", F.floor(F.rand(11) * per_bucket(pieces)).cast("int"))
    number = F.row_number().over(Window.partitionBy("pack.bucket", "piece").orderBy("length")) - 1
    added = {"bucket": F.col("pack.bucket"), "width": per_bucket(widths).cast("long"), "piece": F.col("piece"),
             "place": (F.col("number") % per_bucket(fits)).cast("int"), "batch": F.floor(F.col("number") / per_bucket(fits)).cast("int")}
    return dealt.withColumn("number", number).select("row.*", *[c.alias(f"packed_{name}" if name in docs.columns else name) for name, c in added.items()])


def packed_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Count each document's tokens and pack the documents, all their columns kept."""
    return pack_batches(cut_lineage(count_tokens(docs, model_path), "token-counts"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch assignment of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counts = cut_lineage(count_tokens(docs, default_pieces()).drop("text"), "token-counts")
    return pack_batches(counts)


def pack_kept_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that the earlier stages kept, with their texts."""
    return packed_documents(docs, default_pieces())
