"""How many cases carry two statutes, answered from stored summaries.

For every district, year and statute a Theta sketch stands for the set of its cases.  Sketches
can be united and intersected, so the overlap of any two statutes, and totals over districts,
follow from rows of a few kilobytes; charges are read once, when their cases are new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.clean import squish
from docketry.plans.cohort import case_key, with_statute
from docketry.session import new_run_dir, output_root
from docketry.sources.tables import read_table

# A sketch keeps up to 2^14 cases; its standard error is then below 1 % of the cases that carry either statute.
LOG_ENTRIES = 14
ALL_DISTRICTS = "ALL"


def add_summaries(participants: DataFrame, charges: DataFrame, store: str, until: dt.date | None = None) -> None:
    """Summarise the cases opened up to ``until`` that the store does not know yet, and append them.

    A case opens, and has its year, with its first dated participant.  ``store`` holds one folder
    of known cases and one of sketches, each with a subfolder per call.  Participants who came
    before the last call's ``until`` are skipped by the Parquet reader, and charges of known cases
    are not summarised again.  A run that stops before both are written adds nothing.
    """
    spark = participants.sparkSession
    runs = _runs(spark, store)
    dated = participants.where(F.col("sys_init_date").isNotNull())
    if until:
        dated = dated.where(F.col("sys_init_date") <= F.lit(until))
    if runs and (after := max((r["until"] for r in runs if r["until"]), default=None)):
        dated = dated.where(F.col("sys_init_date") > F.lit(after))
    opened = dated.groupBy(squish("district").alias("_d"), F.col("caseid").alias("_c")).agg(F.year(F.min("sys_init_date")).alias("year"))
    if runs:
        opened = opened.join(spark.read.parquet(*[r["cases"] for r in runs]).select("_d", "_c"), ["_d", "_c"], "left_anti")
    cases, sketches = (new_run_dir(store, name) for name in ("cases", "sketches"))
    opened.write.parquet(cases)
    new = spark.read.parquet(cases).select(F.col("_d").alias("_new"), F.col("_c").alias("_case"), "year")
    theirs = charges.where("charge IS NOT NULL").join(new, (squish("district") == F.col("_new")) & (F.col("caseid") == F.col("_case")))
    (with_statute(theirs).groupBy("district", "year", "statute").agg(F.theta_sketch_agg(case_key(), LOG_ENTRIES).alias("cases"))
     .write.parquet(sketches))
    latest = until or participants.agg(F.max("sys_init_date")).first()[0]
    spark.createDataFrame([(cases, sketches, latest)], RUNS).coalesce(1).write.mode("append").parquet(f"{store}/runs")


RUNS = "cases string, sketches string, until date"


def _runs(spark: SparkSession, store: str) -> list:
    """The finished calls of ``add_summaries``: only what they wrote counts."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/runs")
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(RUNS).parquet(f"{store}/runs").collect() if exists else []


def overlap(spark: SparkSession, store: str, first: str, second: str) -> DataFrame:
    """Cases per district and year that carry the first statute, the second and both, from the summaries alone."""
    stored = spark.read.parquet(*[r["sketches"] for r in _runs(spark, store)]).where(F.col("statute").isin(first, second))
    level = F.explode(F.array("district", F.lit(ALL_DISTRICTS))).alias("district")
    # An empty sketch stands in where a district has no case of one statute.
    sides = stored.select(level, "year", "statute", "cases").groupBy("district", "year").agg(
        *[F.theta_union_agg(F.when(F.col("statute") == s, F.col("cases")), LOG_ENTRIES).alias(name) for s, name in ((first, "a"), (second, "b"))])
    return sides.select("district", "year", F.theta_sketch_estimate("a").alias("n_first"), F.theta_sketch_estimate("b").alias("n_second"),
                        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_both"))


def statute_overlap(spark: SparkSession, base_dir: str, first: str = "8 U.S.C. § 1326", second: str = "8 U.S.C. § 1325(a)",
                    store: str | None = None) -> DataFrame:
    """Summarise the cases that ``store`` does not have yet, then answer from it; by default a new store."""
    store = store or new_run_dir(output_root(spark), "statute-summaries")
    add_summaries(read_table(spark, base_dir, "participants"), read_table(spark, base_dir, "charges"), store)
    return overlap(spark, store, first, second)
