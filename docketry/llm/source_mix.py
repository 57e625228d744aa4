"""Mix the sources of a corpus to target weights, as shards that can be trained on in any order.

A source whose target exceeds its size is passed over more than once.  For each pass a seeded
hash permutes the source's documents and cuts them into blocks of about ``BLOCK_SIZE`` words, so
that any run of blocks is a random draw.  How many blocks each source gives is exact; a splitting
tree halves the shards again and again and deals these quotas to either half by a multivariate
hypergeometric draw.  A shard so knows its blocks of every source, disjoint from all others',
without a shuffle of the whole corpus, and puts its own documents into random order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.session import cut_lineage

WEIGHTS = (3, 1, 2)
SHARE = Fraction(3, 2)
MOST_PASSES = 2
BLOCK_SIZE = 1 << 16
BLOCK_ROWS = 1 << 14
SHARD_BLOCKS = 64
RUN_BLOCKS = 4096
ORDERS = 100
SEED = 17


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[int], share: Fraction, most: int) -> list[Fraction]:
    """Share out ``share`` times all sizes by weight, no source above ``most`` times its own size.

    What a source cannot take is shared out among the others by weight, until none is above.
    """
    targets = [Fraction(0)] * len(sizes)
    left, open_ones = min(share, Fraction(most)) * sum(sizes), set(range(len(sizes)))
    while open_ones:
        total = sum(weights[k] for k in open_ones)
        full = {k for k in open_ones if left * weights[k] > most * sizes[k] * total}
        for k in full or open_ones:
            targets[k] = Fraction(most * sizes[k]) if full else left * weights[k] / total
        if not full:
            break
        left, open_ones = left - sum(targets[k] for k in full), open_ones - full
    return targets


def shard_quotas(quotas: Sequence[int], shards: int, first: int, last: int, seed: int = SEED) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Walk the splitting tree to the shards ``first`` to ``last - 1``.

    Yields (shard, blocks of each source that earlier shards have, blocks that this one has).  A
    node's draw depends on the seed and the node alone, so every task sees the same tree.
    """
    total, nodes = sum(quotas), [(0, shards, np.zeros(len(quotas), np.int64), np.array(quotas, np.int64))]
    while nodes:
        low, high, before, held = nodes.pop()
        if high <= first or low >= last:
            continue
        if high - low == 1:
            yield low, before, held
            continue
        middle = (low + high) // 2
        room = middle * total // shards - low * total // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(held, room, method="marginals")
        nodes += [(middle, high, before + left, held - left), (low, middle, before, left)]


def _block_shards(spark: SparkSession, quotas: Sequence[int], shards: int) -> DataFrame:
    """(number, position, shard): the shard of every block that a source gives."""

    def run(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for shard, before, held in shard_quotas(quotas, shards, ids[0], ids[-1] + 1) if len(ids) else ():
                number = np.repeat(np.arange(len(held)), held)
                position = np.arange(len(number)) - np.repeat(np.cumsum(held) - held, held) + before[number]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (number, position, np.full(len(number), shard))],
                                                 ["number", "position", "shard"])

    return spark.range(shards).mapInArrow(run, "number long, position long, shard long")


def _reached(rows: DataFrame, blocks: int) -> DataFrame:
    """(number, end, room): the first run of ``blocks`` blocks in which a source's room is used up, and the room left there."""
    runs = rows.groupBy("number", "room", (F.floor(F.col("block") / blocks) * blocks).alias("end")).agg(F.sum("size").alias("size"))
    upto = runs.withColumn("upto", F.sum("size").over(Window.partitionBy("number").orderBy("end")))
    left = F.struct("end", (F.col("room") - F.col("upto") + F.col("size")).alias("room"))
    return upto.where("upto > room").groupBy("number").agg(F.min_by(left, "end").alias("r")).select("number", "r.*")


def _fill(table: pa.Table) -> pa.Table:
    """The documents of a source's last block that fill its room.

    In a random order each is taken that still fits, then one more if that comes nearer; of
    ``ORDERS`` such orders the one that comes nearest counts.
    """
    number, room, places, sizes = (table.sort_by("place")[c].to_pylist() for c in ("number", "room", "place", "size"))
    rng, best, nearest = np.random.default_rng([SEED, number[0]]), [], float("inf")
    for _ in range(ORDERS):
        left, taken, shortest = room[0], [], None
        for k in rng.permutation(len(sizes)).tolist():
            if sizes[k] <= left:
                taken.append(k)
                left -= sizes[k]
            elif shortest is None or sizes[k] < sizes[shortest]:
                shortest = k
        if shortest is not None and sizes[shortest] - left < left:
            taken.append(shortest)
            left = sizes[shortest] - left
        if left < nearest:
            best, nearest = taken, left
        if nearest < 1:
            break
    return pa.table({"number": pa.array(number[:1] * len(best), pa.int64()), "place": pa.array([places[k] for k in best], pa.int64())})


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", size_column: str = "size",
                weights: Sequence[int] = WEIGHTS, share: Fraction = SHARE, most: int = MOST_PASSES) -> tuple[DataFrame, DataFrame]:
    """Draw the mix; returns (sources, draws).

    ``sources`` has a row per source: source, size, target.  Sources in code point order, NULL
    last, take the weights in turn; see ``source_targets``.  ``draws`` has a row for every time
    that the mix takes a document: shard, place (the random order within the shard), pass, and
    document, a struct of all columns of ``docs``.  Whole documents are taken, at most ``most``
    times each; what a source gives differs from its target by no more than half of the
    shortest document left out of its last block.

    NULL sizes count as 0.  Rows with equal ids and sizes are taken or left together.  The seed
    is fixed, so reruns agree.  Only one row per source passes through the driver.  ``docs`` is
    read several times: sizes that are costly to count are best written first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[source_column].cast("string").alias("source"),
                       F.greatest(F.coalesce(docs[size_column], F.lit(0)), F.lit(0)).cast("long").alias("size"))
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["size"] for r in found], [weights[k % len(weights)] for k in range(len(found))], share, most)
    plans = {c: [] for c in ("number", "name", "total", "target", "blocks", "whole", "room")}
    for number, (r, target) in enumerate(zip(found, targets, strict=True)):
        whole = int(target // r["size"]) if r["size"] else most
        blocks = max(-(-r["size"] // BLOCK_SIZE), -(-r["rows"] // BLOCK_ROWS))
        plan = (number, r["source"], r["size"], float(target), blocks, whole, float(target - whole * r["size"]))
        for column, value in zip(plans.values(), plan, strict=True):
            column.append(value)
    types = [pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64()]
    sources = spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(plans.values(), types, strict=True)], names=list(plans)))
    # A source's passes are numbered from 0: ``whole`` complete ones and a last one that ends when the target is reached.
    passes = F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("whole"), F.lit(most - 1)))).alias("pass")
    placed = (rows.join(sources, rows["source"].eqNullSafe(sources["name"])).select("document", "size", "number", "blocks", "whole", "room", passes)
              .withColumn("place", F.xxhash64(F.lit(SEED), "pass", F.col("document")[id_column], "size"))
              .withColumn("block", F.pmod(F.xxhash64("place"), "blocks")))
    last = placed.where("pass = whole").select("number", "room", "place", "size", "block")
    runs = _reached(last, RUN_BLOCKS)
    near = last.drop("room").join(runs, "number").where((F.col("block") >= F.col("end")) & (F.col("block") < F.col("end") + RUN_BLOCKS))
    ends = cut_lineage(_reached(near, 1), "last-blocks")
    edge = last.drop("room").join(ends, "number").where("block = end").groupBy("number", "room", "place").agg(F.sum("size").alias("size"))
    filled = cut_lineage(edge.groupBy("number").applyInArrow(_fill, "number long, place long"), "last-documents")
    drawn = (placed.drop("room").join(ends.drop("room"), "number", "left").join(filled.withColumn("fits", F.lit(True)), ["number", "place"], "left")
             .where("pass < whole OR block < end OR (block = end AND fits)"))
    reached = {r["number"]: r["end"] + 1 for r in ends.collect()}
    quotas = [whole * blocks + reached.get(number, 0) for number, whole, blocks in zip(*(plans[c] for c in ("number", "whole", "blocks")), strict=True)]
    shards = _block_shards(spark, quotas, -(-sum(quotas) // SHARD_BLOCKS))
    draws = drawn.withColumn("position", F.col("pass") * F.col("blocks") + F.col("block")).join(shards, ["number", "position"])
    return (sources.select(F.col("name").alias("source"), F.col("total").alias("size"), "target"),
            draws.select("shard", "place", "pass", "document"))


def write_mix(draws: DataFrame, path: str) -> None:
    """Write the drawn documents as Parquet: every shard is in one file, in its random order."""
    draws.repartitionByRange("shard").sortWithinPartitions("shard", "place").write.parquet(path)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", word_count("text").alias("size"))
    docs = cut_lineage(docs, "document-sizes")
    sources, draws = mix_sources(docs)
    taken = draws.groupBy("document.doc_id").agg(F.sum("document.size").alias("taken"))
    sources = sources.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target")
    return (docs.join(sources, docs["source"].eqNullSafe(sources["name"])).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
