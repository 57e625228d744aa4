"""Keep the stored defendant table current: rebuild only the defendants of cases that a release changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.clean import clean_strings, squish
from docketry.operators.reshape import union_with_source
from docketry.plans.wide_table import BUILT_COLUMNS, WIDE_COLUMNS, assemble
from docketry.session import cut_lineage, new_run_dir, output_root
from docketry.sources.store import read_current, write_table
from docketry.sources.tables import ORDER_COL, read_table

TABLE = "defendants"


def changed_cases(before: DataFrame, after: DataFrame) -> DataFrame:
    """(_district, _case) of the cases whose last row differs between two case tables, or that only one has.

    Values are compared exactly as stored, NULL equal to NULL.
    """
    values = [c for c in after.columns if c not in ("district", "id", ORDER_COL)]

    rows = [df.select(squish("district").alias("_district"), F.col("id").alias("_case"), ORDER_COL, F.struct(*values).alias("row")) for df in (before, after)]
    last = union_with_source(rows, "release").groupBy("_district", "_case").agg(
        *[F.max_by("row", F.when(F.col("release") == k, F.col(ORDER_COL))).alias(side) for k, side in (("1", "before"), ("2", "after"))])
    return last.where(~F.col("before").eqNullSafe(F.col("after"))).select("_district", "_case")


def _build(spark: SparkSession, base_dir: str, cases: str, only: DataFrame | None = None) -> DataFrame:
    """The defendant table with the id parts of its keys, text cleaned last."""
    return clean_strings(assemble(spark, base_dir, cases=cases, only=only)[1].select(*BUILT_COLUMNS))


def store_table(spark: SparkSession, base_dir: str, root: str, cases: str = "cases") -> DataFrame:
    """Build the whole table and make it the current version under ``root``."""
    return write_table(_build(spark, base_dir, cases).withColumn("refreshed", F.lit(False)), TABLE, root)


def apply_release(spark: SparkSession, base_dir: str, root: str, before: str = "prior_cases", after: str = "cases") -> DataFrame:
    """Replace the stored rows of the cases that changed from ``before`` to ``after``; returns the new version.

    Only the participants and charges of changed cases, and what belongs to them, are joined
    again.  All other rows are copied as stored.  The new version becomes current in one step
    after it is complete, so a stopped run leaves readers with the old one.
    """
    changed = cut_lineage(changed_cases(*[read_table(spark, base_dir, t, with_order=True) for t in (before, after)]), "changed-cases")
    stored = read_current(spark, root, TABLE)
    mine = (squish(stored["district"]) == changed["_district"]) & (stored["caseid"] == changed["_case"])
    kept = stored.join(changed, mine, "left_anti").withColumn("refreshed", F.lit(False))
    rebuilt = _build(spark, base_dir, after, changed).withColumn("refreshed", F.lit(True))
    return write_table(kept.unionByName(rebuilt), TABLE, root)


def incremental_defendant_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store the previous release's defendant table, then bring it up to date with the new release's cases."""
    root = root or new_run_dir(output_root(spark), "defendant-table")
    store_table(spark, base_dir, root, "prior_cases")
    return apply_release(spark, base_dir, root).select(*WIDE_COLUMNS, "refreshed")
