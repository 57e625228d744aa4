"""Session helpers: building a session and finding durable storage for lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Largest measured join side that Spark may copy to every executor.
BROADCAST_LIMIT = "10MB"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folder of every table that ``cut_lineage`` wrote in this process and that is still in use.
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(app_name: str = "docketry", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that Spark coalesces small shuffle partitions, splits skewed
    join partitions and turns joins into broadcasts only after measuring the
    smaller side at run time.  The broadcast bound is stated here rather than
    left implicit: a side is broadcast only when its measured size is at most
    ``BROADCAST_LIMIT``, so a table that grows with the data falls back to a
    shuffled join instead of being shipped to every executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python line of every column expression costs more than planning the jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder the cluster names in ``spark.checkpoint.dir`` is used as is.  Only
    a local-mode session without one (a laptop or a test) gets a fresh private
    folder; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="docketry-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of a write as soon as it is done.

    Otherwise they stay until the driver's garbage collector finds them unused, and a job
    of many written steps holds the shuffles of all of them on disk at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def cut_lineage(df: DataFrame, name: str = "stage", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    A written table survives the loss of any executor, is computed in a single
    pass (unlike ``checkpoint()``, which evaluates an unpersisted plan twice),
    and gives AQE exact sizes for the joins that follow.  With ``partition_by``
    the table is written in one folder per value, so a later filter on those
    columns reads only the matching folders.  ``remove_stages`` deletes the table
    once nothing reads it any more.
    """
    spark = df.sparkSession
    path = new_run_dir(f"{checkpoint_dir(spark).rstrip('/')}/docketry-stages", name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    with shuffles_removed(spark):
        writer.parquet(path)
    table = spark.read.parquet(path)
    _stage_folders[table] = path
    return table


def remove_stages(*tables: DataFrame) -> None:
    """Delete tables that ``cut_lineage`` returned; other tables are left alone.

    Only for tables whose every reader has been written itself.
    """
    for table in tables:
        folder = _stage_folders.pop(table, None)
        if folder:
            context = table.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def new_run_dir(root: str, name: str) -> str:
    """A folder name under ``root`` that no earlier run used.

    Jobs that publish tables write each run into its own folder, so nothing an
    earlier run wrote is ever deleted or overwritten.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def output_root(spark: SparkSession) -> str:
    """Default root for tables a job writes: a subfolder of the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/docketry-tables"
