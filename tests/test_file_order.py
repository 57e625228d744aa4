"""The order of rows in tables of one and of several files."""

from pyspark.sql import functions as F

from docketry.sources.tables import ORDER_COL, place_in_table, read_table


def test_rows_are_numbered_by_file_path_and_place(spark, scratch):
    """Files of made-up rows: paths sort as text, and the order holds numbers only, whatever the paths' length."""
    for name, first in (("part 10", 20), ("part 9", 30), ("a", 10)):
        spark.range(first, first + 3).coalesce(1).write.parquet(f"{scratch}/many.parquet/kind={name}")
    spark.range(3).coalesce(1).write.parquet(f"{scratch}/one.parquet")
    for table, want in (("many", [10, 11, 12, 20, 21, 22, 30, 31, 32]), ("one", [0, 1, 2])):
        rows = read_table(spark, scratch, table, with_order=True).repartition(4)
        assert rows.schema[ORDER_COL].dataType.simpleString() == "struct<file:int,row:bigint>"
        for order in (F.col(ORDER_COL), place_in_table()):
            assert [r.id for r in rows.orderBy(order).collect()] == want
