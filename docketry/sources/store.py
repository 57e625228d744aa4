"""Versioned table store: every write goes to a fresh folder, a catalog names the current one.

Writing "under its table name, overwriting" would delete the previous
version in place, and a reader caught in the middle would see a half-written
table.  Instead each write lands in a new folder ``<root>/<table>/v-<stamp>``
and, only after the data is complete, one row (table, path, written_at) is
appended to ``<root>/_catalog``.  Readers take the newest catalogued version,
so a table is replaced atomically and a failed write is never visible.
Nothing is ever deleted.
"""

from __future__ import annotations

import threading
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.session import new_run_dir, output_root

CATALOG = "_catalog"

# Appends to one catalog folder share its commit area, so jobs of one process append one at a time.
_CATALOG_LOCK = threading.Lock()


def catalog_path(root: str) -> str:
    return f"{root.rstrip('/')}/{CATALOG}"


def write_table(df: DataFrame, name: str, out_root: str | None = None,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the new current version of ``name`` and return the written table."""
    spark = df.sparkSession
    root = out_root or output_root(spark)
    path = new_run_dir(f"{root.rstrip('/')}/{name}", "v")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stamp = datetime.now(timezone.utc).isoformat()
    with _CATALOG_LOCK:
        (spark.createDataFrame([(name, path, stamp)], "table_name string, path string, written_at string")
              .coalesce(1).write.mode("append").json(catalog_path(root)))
    return spark.read.parquet(path)


def write_tables(frames: dict[str, DataFrame], out_root: str | None = None,
                 parallel: int = 8) -> dict[str, DataFrame]:
    """Write several tables as concurrent Spark jobs; return the written tables by name.

    Small tables then no longer leave the cluster idle while they run one
    after another.  Any failed write is raised after the others finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_table, df, name, out_root) for name, df in frames.items()}
    return {name: f.result() for name, f in futures.items()}


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest version of ``name``, or None when it was never written."""
    try:
        cat = spark.read.schema("table_name string, path string, written_at string").json(catalog_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a storage fault must not pass for a table never written
        return None
    rows = (cat.filter(F.col("table_name") == name).orderBy(F.col("written_at").desc(), F.col("path").desc())
               .limit(1).collect())
    return rows[0]["path"] if rows else None


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no version under {root}")
    return spark.read.parquet(path)
