"""Feather (Arrow IPC file) shards written and read by Spark tasks.

Writing: the table is range-partitioned on its keys, so a very large district
is split over several tasks instead of landing in one, and every task streams
its rows, record batch by record batch, into one Feather file per district it
holds.  The files of a district sort by name in key order.  Each task returns
one manifest row per file; the manifest of the committed stage is the list of
files that make up the table (every file name carries its task attempt, so
files left by a failed attempt are never listed nor overwritten).

Reading: the Spark driver lists the shard names (or takes them from the
writer's manifest); Spark tasks read the footers for record-batch counts, then
one task reads each record batch, so a single large shard is read in parallel.
File name and row index are kept, so the table can be ordered as the shards
were.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from docketry.sources.files import file_system, qualified

MANIFEST_SCHEMA = "file string, shard string, n_rows bigint, n_bytes bigint"


def write_feather_shards(df: DataFrame, folder: str, shard_col: str, prefix: str,
                         sort_keys: Sequence[str], n_partitions: int | None = None) -> DataFrame:
    """Write ``df`` as ``<prefix>_<shard>-<task>.feather`` files under ``folder``; return the manifest.

    The manifest (file, shard, n_rows, n_bytes) is computed by the writing tasks
    themselves, so the data is scanned once.  ``n_partitions`` fixes the number
    of range partitions (writing tasks); by default the shuffle setting applies.
    """
    keys = [shard_col, *[k for k in sort_keys if k != shard_col]]
    # Without a count the range shuffle takes the session's shuffle partitions, which are sized to the
    # data, and AQE merges ranges that turn out small; a core count would not grow with the table.
    ranged = df.repartitionByRange(n_partitions, *keys) if n_partitions else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    place = qualified(df.sparkSession, folder)
    fs, base = file_system(*place)
    fs.create_dir(base, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        fs, base = file_system(*place)
        # The task attempt id is unique within the application, so a retried task or stage never
        # writes over a file of an earlier attempt; names still sort by partition first.
        tag = f"{ctx.partitionId():05d}-t{ctx.taskAttemptId()}"
        current, writer, sink, rows, name = None, None, None, 0, None
        done: list[tuple[str, str, int, int]] = []

        def close():
            if writer is not None:
                writer.close()
                sink.close()
                done.append((name, current, rows, fs.get_file_info(f"{base}/{name}").size))

        for batch in batches:
            runs = pc.run_end_encode(batch.column(shard_col))
            for start, end, value in zip([0, *runs.run_ends.to_pylist()], runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if writer is None or value != current:
                    close()
                    current, rows = value, 0
                    name = f"{prefix}_{value}-{tag}.feather"
                    sink = fs.open_output_stream(f"{base}/{name}")
                    writer = ipc.new_file(sink, batch.schema)
                writer.write_batch(batch.slice(start, end - start))
                rows += end - start
        close()
        yield pa.RecordBatch.from_pylist(
            [{"file": f, "shard": s, "n_rows": r, "n_bytes": b} for f, s, r, b in done],
            schema=pa.schema([("file", pa.string()), ("shard", pa.string()), ("n_rows", pa.int64()),
                              ("n_bytes", pa.int64())]))

    return ordered.mapInArrow(write, MANIFEST_SCHEMA)


def _list_files(place: tuple[str, str], pattern: str | None) -> list[str]:
    """Names of the Feather files directly in a folder (a directory listing, no file is opened)."""
    fs, base = file_system(*place)
    names = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(base))
                   if i.base_name.endswith(".feather"))
    if pattern:
        names = [n for n in names if re.search(pattern, n)]
    return names


def read_feather_shards(spark: SparkSession, folder: str, pattern: str | None = None,
                        files: Sequence[str] | None = None) -> DataFrame:
    """Feather files of ``folder`` as one table, one task per record batch.

    ``files`` names the files that make up the table, for example the manifest
    a writing job returned, so that files left by failed task attempts are not
    read; without it every Feather file of the folder (matching ``pattern``) is
    read.  Record-batch counts come from the file footers, read by Spark tasks,
    so the Spark driver only lists names and reads one footer for the schema.
    ``_file``, ``_batch`` and ``_row`` (index within the batch) give each row's
    place in the shards.
    """
    place = qualified(spark, folder)
    names = sorted(files) if files is not None else _list_files(place, pattern)
    if not names:
        raise FileNotFoundError(f"no Feather files under {folder}")
    fs, base = file_system(*place)
    with fs.open_input_file(f"{base}/{names[0]}") as f:
        arrow_schema = ipc.open_file(f).schema
    out_schema = from_arrow_schema(arrow_schema.append(pa.field("_file", pa.string()))
                                   .append(pa.field("_batch", pa.int32())).append(pa.field("_row", pa.int64())))
    slots = 4 * max(1, spark.sparkContext.defaultParallelism)

    def count_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cfs, cbase = file_system(*place)
        for chunk in chunks:
            out_files, out_batches = [], []
            for name in chunk.column("file").to_pylist():
                with cfs.open_input_file(f"{cbase}/{name}") as f:
                    n = ipc.open_file(f).num_record_batches
                out_files += [name] * n
                out_batches += list(range(n))
            yield pa.RecordBatch.from_arrays([pa.array(out_files, pa.string()), pa.array(out_batches, pa.int32())],
                                             names=["file", "batch"])

    listing = spark.createDataFrame([(n,) for n in names], "file string")
    units = (listing.repartition(min(len(names), slots))
                    .mapInArrow(count_batches, "file string, batch int")
                    .repartition(slots))

    def read(units_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rfs, rbase = file_system(*place)
        for unit in units_iter:
            for name, b in zip(unit.column("file").to_pylist(), unit.column("batch").to_pylist()):
                with rfs.open_input_file(f"{rbase}/{name}") as f:
                    batch = ipc.open_file(f).get_batch(b)
                    n = batch.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array([name] * n, pa.string()), pa.array([b] * n, pa.int32()),
                         pa.array(range(n), pa.int64())],
                        names=[*batch.schema.names, "_file", "_batch", "_row"])

    return units.mapInArrow(read, out_schema)


def ordered_shards(df: DataFrame) -> DataFrame:
    """Rows in file-name then row order."""
    return df.orderBy("_file", "_batch", "_row")
