"""A public extract of the defendants in which no combination of personal traits singles anyone out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.clean import squish
from docketry.plans.attributes import case_columns, court_columns, latest_rows, sentence_columns, with_lead_statute
from docketry.plans.cohort import cohort_keys
from docketry.plans.spine import spine_df
from docketry.session import cut_lineage, new_run_dir, output_root
from docketry.sources.tables import ORDER_COL, read_table

log = logging.getLogger(__name__)

KEYS = ("district", "caseid", "id")
TRAITS = ("district", "year", "gender", "country")
# What is given up first in groups that are too small, and what stands there instead.
COARSER = (("country", "*"), ("gender", "*"), ("year", None))
ATTRIBUTES = ("lead_charge", "disposition", "incar_type")


def coarser_traits(people: DataFrame, k: int) -> DataFrame:
    """For every combination of ``TRAITS``, the traits to publish (``public``, NULL if none) and its rows (``n``).

    Combinations with fewer than ``k`` rows lose their country, then their gender, then their year,
    the groups being counted anew each time; what is still too small then is not published.  NULL
    is a value like any other.  Only the counts per combination are regrouped, never the people.
    """
    groups = people.groupBy(*TRAITS).agg(F.count("*").alias("n")).select(F.struct(*TRAITS).alias("own"), *TRAITS, "n")
    size = F.sum("n").over(Window.partitionBy(*TRAITS))
    for trait, value in COARSER:
        groups = groups.withColumn("_size", size).withColumn(trait, F.when(F.col("_size") < k, F.lit(value)).otherwise(F.col(trait)))
    groups = groups.withColumn("_size", size)
    return groups.select("own", F.when(F.col("_size") >= k, F.struct(*TRAITS)).alias("public"), "n")


def traits_of_defendants(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per defendant of the spine: the keys, and the traits in its last row in file order."""
    spine = spine_df(read_table(spark, base_dir, "participants", with_order=True), cohort_keys(read_table(spark, base_dir, "charges")), (ORDER_COL,))
    traits = F.struct(F.year("sys_init_date").alias("year"), F.upper("gender").alias("gender"), F.upper("country").alias("country"))
    return spine.groupBy(*KEYS).agg(F.max_by(traits, ORDER_COL).alias("traits")).select(*KEYS, "traits.*")


def write_extract(spark: SparkSession, base_dir: str, out_dir: str, k: int = 5) -> DataFrame:
    """Write ``extract.parquet`` and ``report.parquet`` (defendants published and left out) to the new folder ``out_dir``."""
    people = cut_lineage(traits_of_defendants(spark, base_dir), "defendant-traits")
    groups = cut_lineage(coarser_traits(people, k), "trait-groups")
    rows = people.withColumn("_d", squish("district"))
    for table, keys, columns, name in (("cases", ("district", "id"), case_columns(), "lead_charge"),
                                       ("sentences", ("district", "caseid", "partid"), sentence_columns(), "incar_type"),
                                       ("court_hist", KEYS, court_columns(), "disposition")):
        child = read_table(spark, base_dir, table, with_order=True)
        right = latest_rows(with_lead_statute(child) if table == "cases" else child, keys, {name: columns[name]}, people, "_rows").drop("_rows")
        match = [rows[a] == right[f"_r{i}"] for i, a in enumerate(("_d", "caseid", "id")[:len(keys)])]
        rows = rows.join(right, match, "left").drop(*[f"_r{i}" for i in range(len(keys))])
    same = [rows[t].eqNullSafe(F.col(f"own.{t}")) for t in TRAITS]
    public = rows.join(groups.where("public IS NOT NULL").select("own", "public"), same)
    public.select("public.*", *ATTRIBUTES).write.parquet(f"{out_dir}/extract.parquet")
    report = groups.agg(*[F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(name)
                          for name, test in (("published", F.col("public").isNotNull()), ("left_out", F.col("public").isNull()))])
    report.write.parquet(f"{out_dir}/report.parquet")
    counts = spark.read.parquet(f"{out_dir}/report.parquet").first()
    log.warning("public extract: %d defendants published, %d left out", counts["published"], counts["left_out"])
    return spark.read.parquet(f"{out_dir}/extract.parquet")


def anonymize_defendants(spark: SparkSession, base_dir: str, out_root: str | None = None, k: int = 5) -> DataFrame:
    """The public extract, written to a folder of its own: every combination of traits in it stands in at least ``k`` rows."""
    return write_extract(spark, base_dir, new_run_dir(out_root or output_root(spark), "public-extract"), k)
