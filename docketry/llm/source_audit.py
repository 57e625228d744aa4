"""How far the sources of a language diverge in the words they use.

Terms are counted once, per language and source.  The kept terms of a language are dealt into
segments of a bounded number of terms, and every source holds its part of a segment as a sorted
array of (term id, count).  A task then takes two sources' arrays of one segment: a galloping
search finds the terms that both have, and these, the terms of one side only and those of
neither are priced in both directions.  The sums over all segments are the divergences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.llm.word_arrays import text_chunks
from docketry.session import cut_lineage

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SEGMENT_TERMS = 4096
CHUNK_BYTES = 1 << 22
HELD_ROWS = 1 << 19
TERM_COLUMNS = ["lang", "source", "term", "count", "documents"]
# A-Z in lower case, a-z and all bytes of non-ASCII letters as they are, everything else a space.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _chunk_terms(names: pa.Table, row: int, data: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """Count the terms of some texts; ``names`` has the lang and source of their batch, ``row`` the place of the first."""
    cleaned = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.copy()), pa.py_buffer(_TERM_BYTES[data]))
    words = pc.ascii_split_whitespace(cleaned)
    codes = words.flatten().dictionary_encode()
    doc = np.repeat(np.arange(row, row + len(words)), np.diff(words.offsets.to_numpy()))
    table = pa.table({"doc": doc, "term": codes.indices}).filter(pc.not_equal(codes, ""))
    table = table.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    table = pa.table({"lang": names["lang"].take(table["doc"]), "source": names["source"].take(table["doc"]), "term": table["term"], "n": table["count_all"]})
    table = table.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    return table.set_column(2, "term", codes.dictionary.take(table["term"]).cast(pa.string())).rename_columns(TERM_COLUMNS)


def _add_up(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns(TERM_COLUMNS).to_batches(max_chunksize=1 << 16)


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) of the columns text, lang and source; every task returns its own sums.

    A task holds the words of about ``CHUNK_BYTES`` of text, and sums until they exceed ``HELD_ROWS`` rows.
    """

    def run(batches):
        held = []
        for batch in batches:
            names = pa.table({c: batch.column(c) for c in ("lang", "source")})
            for row, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
                held.append(_chunk_terms(names, row, data, offsets))
                if sum(map(len, held)) > HELD_ROWS:
                    yield from _add_up(held)
                    held = []
        if held:
            yield from _add_up(held)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, count long, documents long")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(1e9 * (count + 1) / total), by long division, so that whole numbers stay exact up to totals of 9e15."""
    part, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        part, rest = part * 1000 + rest * 1000 // total, rest * 1000 % total
    return part + 1


def compare(ids_a: np.ndarray, p: np.ndarray, p_none: int, ids_b: np.ndarray, q: np.ndarray, q_none: int) -> tuple[int, int, int]:
    """Price the terms that either side has: (a against b, b against a, number of terms)."""
    if len(ids_a) > len(ids_b):
        back, forth, terms = compare(ids_b, q, q_none, ids_a, p, p_none)
        return forth, back, terms
    # Both arrays are sorted, so each search goes on from where the last one ended.
    place = np.searchsorted(ids_b, ids_a)
    both = place < len(ids_b)
    both[both] = ids_b[place[both]] == ids_a[both]
    rest = np.ones(len(ids_b), bool)
    rest[place[both]] = False
    p = np.concatenate([p, np.full(rest.sum(), p_none)])
    q = np.concatenate([np.where(both, q[np.minimum(place, len(q) - 1)], q_none) if len(q) else np.full(len(both), q_none), q[rest]])
    square = (p - q) ** 2
    return int((square // q).sum()), int((square // p).sum()), len(p)


def _term_arrays(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, segment, source, ids, counts): each source's part of every segment, empty ones included."""
    segments = F.greatest(F.lit(1), F.ceil(F.col("kept") / SEGMENT_TERMS)).cast("int")
    kept = groups.groupBy("lang").agg(F.first("kept").alias("kept")).select("lang", segments.alias("segments"))
    placed = terms.join(kept, "lang").withColumn("segment", F.pmod(F.xxhash64("term"), "segments").cast("int"))
    numbered = placed.withColumn("id", F.row_number().over(Window.partitionBy("lang", "segment").orderBy("term")))
    held = (numbered.select("lang", "segment", "id", F.explode("sources").alias("s"))
            .select("lang", "segment", "s.source", F.struct("id", "s.count").alias("entry")))
    every = groups.join(kept, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("segment"), "source",
                                             F.lit(None).cast("struct<id:int,count:bigint>").alias("entry"))
    arrays = held.unionByName(every).groupBy("lang", "segment", "source").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    return arrays.select("lang", "segment", "source", F.col("entries.id").alias("ids"), F.col("entries.count").alias("counts"))


def _pair_values(arrays: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of each source from each other one of its language."""
    sized = arrays.join(groups, ["lang", "source"])

    def side(name: str) -> DataFrame:
        return sized.select("lang", "segment", *[F.col(c).alias(f"{c}_{name}") for c in ("source", "ids", "counts", "total")])

    def run(batches):
        def array(column):  # the flat values of a list column, and where each row's begin
            return column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy() - column.offsets[0].as_py()

        for batch in batches:
            (ids_a, at_a), (counts_a, _), (ids_b, at_b), (counts_b, _) = (array(batch.column(c)) for c in ("ids_a", "counts_a", "ids_b", "counts_b"))
            found = []
            for k, totals in enumerate(zip(batch.column("total_a").to_pylist(), batch.column("total_b").to_pylist(), strict=True)):
                a, b = slice(at_a[k], at_a[k + 1]), slice(at_b[k], at_b[k + 1])
                total_a, total_b = (max(1, t) for t in totals)
                none_a, none_b = (int(shares(np.zeros(1, np.int64), t)[0]) for t in (total_a, total_b))
                found.append(compare(ids_a[a], shares(counts_a[a], total_a), none_a, ids_b[b], shares(counts_b[b], total_b), none_b))
            columns = [batch.column(c) for c in ("lang", "source_a", "source_b")] + [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "forth", "back", "terms"])

    pairs = side("a").join(side("b"), ["lang", "segment"]).where("source_a < source_b").drop("segment")
    sums = (pairs.mapInArrow(run, "lang string, a string, b string, forth long, back long, terms long")
            .groupBy("lang", "a", "b").agg(F.sum("forth").alias("forth"), F.sum("back").alias("back"), F.sum("terms").alias("terms")))
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("forth").alias("value")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("back").alias("value")))
    both = sums.select("lang", "terms", F.explode(ways).alias("w")).select("lang", "terms", "w.*")
    own = groups.select("lang", "source", "kept", _share(F.lit(0), F.col("total")).alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), _share(F.lit(0), F.col("total")).alias("q"))
    neither = (F.col("kept") - F.col("terms")) * _price()
    return both.join(own, ["lang", "source"]).join(other, ["lang", "item"]).select("lang", "source", "item", (F.col("value") + neither).alias("value"))


def _share(count: Column, total: Column) -> Column:
    """The same share as ``shares``, as a column."""
    billions = (count + 1).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", billions, F.greatest(total, F.lit(1)).cast("decimal(19,0)")) + 1


def _price() -> Column:
    return F.expr("(p - q) * (p - q) div q")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language, from the columns text, lang and source (NULL reads as '').

    A term is a run of letters, non-ASCII characters included, with A-Z in lower case; a language
    keeps those in at least ``least_documents`` documents.  A kept term's share is
    ``1 + floor(1e9 * (count + 1) / (all counts + number of kept terms))``, and a share ``p`` against
    ``q`` has the value ``floor((p - q)^2 / q)``.  Returns (lang, source, part, item, value, rank):

    * part ``pair``: item is another source of the language, value the sum over all kept terms;
    * part ``term``: item is one of the source's kept terms that is more frequent there than in
      the whole language, value that of its share against the language's; the ``top_terms`` highest.

    Sources without terms are compared too; a language that keeps no term gives values of 0.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt by term, both sums below need no further shuffle.
    counted = (count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
               .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    terms = cut_lineage(counted.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("sources"))
        .where(F.col("documents") >= least_documents), "kept-terms")
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("count").alias("lang_count"))
    held = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.count").alias("held"))
    groups = docs.select("lang", "source").distinct().join(kept, "lang", "left").join(held, ["lang", "source"], "left").fillna(0)
    groups = cut_lineage(groups.select("lang", "source", "kept", (F.col("held") + F.col("kept")).alias("total"),
                                       (F.col("lang_count") + F.col("kept")).alias("lang_total")), "source-totals")
    pairs = _pair_values(cut_lineage(_term_arrays(terms, groups), "term-arrays"), groups)
    single = (terms.select("lang", F.col("term").alias("item"), F.col("count").alias("lang_count"), F.explode("sources").alias("s"))
              .select("lang", "item", "lang_count", "s.*").join(groups, ["lang", "source"])
              .withColumns({"p": _share(F.col("count"), F.col("total")), "q": _share(F.col("lang_count"), F.col("lang_total"))})
              .where("p > q").select("lang", "source", "item", _price().alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ("lang", "source", "part", "item", "value", "rank")
    ranked = [df.withColumns({"part": F.lit(part), "rank": F.row_number().over(order)}) for part, df in (("pair", pairs), ("term", single))]
    return ranked[0].select(*columns).unionByName(ranked[1].where(F.col("rank") <= top_terms).select(*columns))


def audit_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The divergence between the sources of the ``documents`` table."""
    return audit_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
