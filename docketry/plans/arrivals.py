"""Whether a release arrived complete: the export log's record counts beside the rows that were loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.sources.release import ingest_release
from docketry.sources.reports import load_counts


def district_of(file_path: Column) -> Column:
    """The district that a data file's name ends in: 'disk01/gs_participant_TXS.txt' -> 'TXS', NULL without one."""
    name = F.regexp_replace(F.regexp_extract(file_path, r"([^/]*)$", 1), "^gs_", "")
    return F.nullif(F.regexp_extract(name, r"_([A-Z]{2,4})\.txt$", 1), F.lit(""))


def reconcile(log: DataFrame, files: DataFrame) -> DataFrame:
    """Compare counts (table_name, district, written) with loaded files (table_name, file_path, n_rows).

    A table is compared district by district if the log counts it only so, and as a whole (district NULL)
    otherwise; the log's district counts are then left aside.  A side without any count is NULL, as is
    the difference to it.
    """
    undivided = log.groupBy("table_name").agg(F.bool_or(F.col("district").isNull()).alias("whole"))
    counts = log.select("table_name", "district", "written", F.lit(None).cast("bigint").alias("loaded"), F.lit(True).alias("logged")).unionByName(
        files.select("table_name", district_of(F.col("file_path")).alias("district"), F.lit(None).cast("bigint").alias("written"),
                     F.col("n_rows").alias("loaded"), F.lit(False).alias("logged")))
    counts = counts.join(undivided, "table_name", "left").withColumn("whole", F.coalesce("whole", F.lit(True)))
    return (counts.where(~(F.col("whole") & F.col("logged") & F.col("district").isNotNull()))
            .groupBy("table_name", F.when(~F.col("whole"), F.col("district")).alias("district"))
            .agg(F.sum("written").alias("written"), F.sum("loaded").alias("loaded"))
            .withColumn("difference", F.col("loaded") - F.col("written")))


def reconcile_release_counts(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the release and compare each table's rows with the record counts in the export log."""
    return reconcile(load_counts(spark, base_dir), ingest_release(spark, base_dir, out_root))
