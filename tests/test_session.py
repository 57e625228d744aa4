import os

from pyspark.sql import functions as F

from docketry.session import SHUFFLE_CLEANUP_CONF, cut_lineage, remove_stages


def shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(k).getName().startswith("shuffle_") for k in range(files.size()))


def folder(table) -> str:
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_a_written_step_leaves_no_shuffle_files(spark):
    spark.sparkContext._jvm.System.gc()
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    written = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevenths")
    assert shuffle_files(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
    assert {r["count"] for r in written.collect()} == {142, 143}


def test_only_tables_of_written_steps_are_removed(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/given")
    given, kept, used = spark.read.parquet(f"{scratch}/given"), cut_lineage(spark.range(4)), cut_lineage(spark.range(5))
    gone = folder(used)
    remove_stages(given, used, used)
    assert not os.path.exists(gone)
    assert given.count() == 3 and kept.count() == 4
