"""Typed release tables stored as Parquet.

Each table is a Parquet file or folder named ``<name>.parquet`` under a base
folder.  Several operators depend on the order rows had in their source files
("first in file order"); that order is captured directly on the scan as the
file's number, in the order of the paths, and the row's index within the file, which Spark exposes for
Parquet through the hidden ``_metadata`` column.  The order survives any later
shuffle and costs little when unused, since Catalyst prunes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COL = "_file_order"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one table; with ``with_order`` add ``_file_order`` (number of the file, row index)."""
    df = spark.read.parquet(table_path(base_dir, name))
    if not with_order:
        return df
    row = F.col("_metadata.row_index").alias("row")
    if len(df.inputFiles()) < 2:
        return df.withColumn(ORDER_COL, F.struct(F.lit(0).alias("file"), row))
    # Paths are long: numbered here, they are neither shuffled nor compared with every row.
    paths = sorted(r[0] for r in df.select("_metadata.file_path").distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), "_number int, _path string")
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), row.alias("_row"))
    return (placed.join(F.broadcast(files), F.col("_file") == F.col("_path"))
            .select(*df.columns, F.struct(F.col("_number").alias("file"), F.col("_row").alias("row")).alias(ORDER_COL)))


def place_in_table(order: str = ORDER_COL) -> Column:
    """``_file_order`` as one number, which Spark aggregates by hash instead of sorting all rows."""
    return F.shiftleft(F.col(order)["file"].cast("long"), 40) + F.col(order)["row"]
