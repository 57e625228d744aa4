"""Redacted copies of the release tables and the published defendant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.redact import REDACTION_POLICY, redact_columns
from docketry.plans.wide_table import build_wide_table_df
from docketry.session import new_run_dir, output_root
from docketry.sources.feather import read_feather_shards, write_feather_shards
from docketry.sources.tables import read_table



def redact_tables_to(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write a masked copy of every policy table under ``out_dir``; the inputs are only read.

    ``out_dir`` must be a new folder: writing uses the default error-if-exists
    mode, so an existing table is never replaced.
    """
    written = {}
    for table, columns in REDACTION_POLICY.items():
        path = f"{out_dir.rstrip('/')}/{table}.parquet"
        redact_columns(read_table(spark, base_dir, table), columns).write.parquet(path)
        written[table] = path
    return written


def redact_tables(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Mask the policy columns of the six tables into a new folder; return the masked participants."""
    out_dir = new_run_dir(out_root or output_root(spark), "redacted")
    paths = redact_tables_to(spark, base_dir, out_dir)
    return spark.read.parquet(paths["participants"])


def publish_defendant_table_to(spark: SparkSession, base_dir: str, out_dir: str, cohort: DataFrame | None = None) -> DataFrame:
    """Write the validated defendant table as Feather district shards plus a Parquet manifest.

    The policy columns are masked as the tables are read (the masking the
    redaction step writes), so no masked column leaves unmasked.  The
    evaluated rule report is published beside the shards, so readers see which
    checks held for this build.  ``cohort`` is the written cohort, if there is one already.
    """
    wide, report = build_wide_table_df(spark, base_dir, masked=True, cohort=cohort)
    report.write.parquet(f"{out_dir}/rules.parquet")
    manifest = write_feather_shards(wide, f"{out_dir}/shards", "district", "defendants",
                                    ["district", "case_id", "participant_id"])
    manifest.write.parquet(f"{out_dir}/manifest.parquet")
    return spark.read.parquet(f"{out_dir}/manifest.parquet")


def publish_defendant_table(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """The manifest of the published shards: file, shard (district), n_rows, n_bytes."""
    out_dir = new_run_dir(out_root or output_root(spark), "published")
    return publish_defendant_table_to(spark, base_dir, out_dir)


def read_feather_shards_query(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the participant table as Feather district shards, then scan them back as one table.

    The scan reads every record batch in its own task and returns the rows in
    file-name then row order, with the shard file each row came from.
    """
    out_dir = new_run_dir(out_root or output_root(spark), "participant_shards")
    participants = read_table(spark, base_dir, "participants")
    manifest = write_feather_shards(participants, out_dir, "district", "gs_participant",
                                    ["district", "caseid", "id"]).select("file").collect()
    shards = read_feather_shards(spark, out_dir, files=[r["file"] for r in manifest])
    return shards.orderBy("_file", "_batch", "_row").withColumnRenamed("_file", "shard_file").drop("_batch", "_row")


# Expected-result SQL (DuckDB dialect) for the masked participant table.
REDACTED_PARTICIPANTS_SQL = "SELECT " + ", ".join(
    f"CAST(CASE WHEN {c} IS NOT NULL THEN '*' END AS VARCHAR) AS {c}" if c in REDACTION_POLICY["participants"] else c
    for c in ("district", "caseid", "id", "agency", "sys_init_date", "type", "role", "gender", "country",
              "home_city", "home_county", "crim_hist", "home_zipcode", "employer_desc", "cats_asset_id",
              "off_city")) + " FROM participants"
