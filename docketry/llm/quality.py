"""Quality scores of documents from a sparse ensemble of rules over text statistics.

A small forest is fitted to labelled documents, every path in its trees becomes a rule (all
its conditions hold), and a lasso logistic regression gives most rules the weight zero.  The
remaining rules are column expressions, so scoring is one projection over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from docketry.llm.trees import paths, trees_of
from docketry.llm.word_arrays import text_chunks, word_hashes
from docketry.session import cut_lineage

STATISTICS = ("log_bytes", "log_words", "word_length", "upper", "digits", "stops", "exclaims", "bars", "symbols",
              "accents", "lines", "distinct_words", "repeated_words")
TRAINING_ROWS = 20_000
ACCEPTED_SCORE = 0.3
HELD_OUT_OF = 5
TREES = 12
DEPTH = 3


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text: sizes, shares of kinds of bytes, and repetition of words."""
    size = np.diff(offsets)

    def share(mask):
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1)

    hashes, first = word_hashes(data, offsets)
    words = np.diff(first)
    row = np.repeat(np.arange(len(words)), words)
    order = np.lexsort((hashes, row))
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(hashes[order].view(np.int64)) != 0) | (np.diff(row[order]) != 0)
    again = np.zeros(len(row), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    per_word = [np.bincount(r, minlength=len(words)) / np.maximum(words, 1) for r in (row[order][new], row[again])]
    upper, digits = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    stops = (data == 44) | (data == 46)
    symbols = ((data > 32) & (data < 65) & ~digits & ~stops) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 127))
    return np.column_stack([np.log1p(size), np.log1p(words), size / np.maximum(words, 1), share(upper), share(digits),
                            share(stops), share(data == 33), share(data == 124), share(symbols), share(data > 127),
                            share(data == 10), *per_word])


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.concatenate([text_statistics(data, offsets) for _, data, offsets in text_chunks(texts)]
                          or [np.empty((0, len(STATISTICS)))])
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))


@dataclass
class RuleEnsemble:
    """Weighted rules; a rule is a tuple of (statistic number, is above, threshold) conditions."""

    rules: list[tuple[tuple, float]]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability that a text with these statistics is a good one."""
        total = reduce(lambda s, rule: s + F.when(holds(rule[0], statistics), rule[1]).otherwise(0.0),
                       self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple, statistics: Column) -> Column:
    return reduce(lambda a, b: a & b, [statistics[k] > t if above else statistics[k] <= t for k, above, t in rule])


def held_out(id_column: Column, folds: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              label_column: str = "quality", rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learn the ensemble from at most ``rows`` labelled documents, chosen by hashed id.

    Rows with a NULL label teach nothing.  Where all labels are equal, or none is left, the
    ensemble has no rules and gives every text the labels' smoothed mean.
    """
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(rows))
    known = F.broadcast(known)  # at most ``rows`` rows of two numbers
    table = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(known, "id")
             .select(_statistics("text").alias("s"), "label")
             .select("label", *[F.col("s")[k].alias(name) for k, name in enumerate(STATISTICS)]))
    table = cut_lineage(table, "labelled-statistics").coalesce(2)
    count, good = table.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < count:
        share = (good + 1) / (count + 2)
        return RuleEnsemble([], float(np.log(share / (1 - share))))
    rows_in = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(table).select("label", "features").cache()
    forest = RandomForestRegressor(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(rows_in)
    rules = list(dict.fromkeys(path for tree in trees_of(forest) for path in paths(tree)))
    rows_in.unpersist()
    if not rules:
        return RuleEnsemble([], float(np.log(good / (count - good))))
    statistics = F.array(*STATISTICS)
    as_rules = table.select("label", statistics.alias("s")).select(
        "label", *[holds(rule, F.col("s")).cast("double").alias(f"r{k}") for k, rule in enumerate(rules)])
    as_rules = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(as_rules)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=1e-3, maxIter=60).fit(as_rules)
    weights = fitted.coefficients.toArray()
    return RuleEnsemble([(rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w], float(fitted.intercept))


def score_texts(docs: DataFrame, model: RuleEnsemble, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add each text's score; NULL counts as the empty text, and all other columns stay as they are."""
    return (docs.withColumn("_statistics", _statistics(F.col(text_column).cast("string")))
            .withColumn(score_column, model.score(F.col("_statistics"))).drop("_statistics"))


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out(F.col("doc_id"), HELD_OUT_OF))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; one fifth of the labels is left out of learning, to measure accuracy on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_rules(docs, _training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), HELD_OUT_OF).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rules reject."""
    model = fit_rules(docs, _training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return score_texts(docs, model, score_column="_score").where(F.col("_score") >= ACCEPTED_SCORE).drop("_score")
