"""Raw release files read straight from a folder into numbered lines, byte for byte.

Files are cut into byte ranges.  A first pass counts the lines that begin in each range, so every
range knows the number of its first line; a second pass reads the lines.  Neither moves lines
between tasks, and a file of any size is read by many of them.  Only a line feed ends a line:
carriage returns, blank lines, a byte order mark and invalid UTF-8 stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_BYTES = 64 << 20
READ_BYTES = 4 << 20


def qualified(spark: SparkSession, path: str) -> tuple[str, str]:
    """(file system address, plain path) of ``path``, which without a scheme lies on Spark's default file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    return f"{full.getScheme()}://{full.getAuthority() or ''}", full.getPath()


def file_system(address: str, path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system at an address that ``qualified`` gave, and the path as it names it."""
    if address == "file://":
        return pafs.LocalFileSystem(), path
    fs, root = pafs.FileSystem.from_uri(f"{address}/")
    return fs, path if root.startswith("/") or not root else f"{root.rstrip('/')}{path}"


def lines_begun(fs: pafs.FileSystem, path: str, start: int, end: int) -> int:
    """Number of lines whose first byte lies in [start, end): those after a line feed, and a file's first."""
    count, place = int(start == 0), max(0, start - 1)
    with fs.open_input_file(path) as f:
        f.seek(place)
        while place < end - 1:
            data = f.read(min(READ_BYTES, end - 1 - place))
            if not data:
                break
            count, place = count + data.count(b"\n"), place + len(data)
    return count


def lines_from(fs: pafs.FileSystem, path: str, start: int, count: int) -> Iterator[list[bytes]]:
    """The ``count`` lines that begin at or after byte ``start``, a bounded number of bytes at a time."""
    with fs.open_input_file(path) as f:
        f.seek(max(0, start - 1))
        skip, held = int(start > 0), []  # the bytes up to the first line feed belong to the range before
        while count:
            data = f.read(READ_BYTES)
            first, *rest = data.split(b"\n")
            held.append(first)
            if rest or not data:
                lines = [b"".join(held), *rest[:-1]][skip:][:count]
                skip, held, count = 0, rest[-1:], count - len(lines)
                yield lines
            if not data:
                break


def read_release_folder(spark: SparkSession, folder: str, pattern: str = "*", exclude: tuple[str, ...] = ()) -> DataFrame:
    """(file_path, line_no, line) for every line of the files under ``folder``, subfolders included.

    ``file_path`` is the path below ``folder``, for example ``disk03/gs_case.txt``.  ``pattern``
    and ``exclude`` choose files by their base name; by default all are read, also those whose
    name begins with ``_`` or ``.``.  A line feed at a file's end opens no further line.
    """
    address, root = qualified(spark, folder)
    root = root.rstrip("/")
    fs, base = file_system(address, root)
    found = [(i.path[len(base):].lstrip("/"), i.size) for i in fs.get_file_info(pafs.FileSelector(base, recursive=True)) if i.is_file and i.size
             and fnmatchcase(i.base_name, pattern) and not any(fnmatchcase(i.base_name, x) for x in exclude)]
    files = spark.createDataFrame(pa.table({"file_path": pa.array([p for p, _ in found], pa.string()), "size": pa.array([s for _, s in found], pa.int64())}))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start")
    ranges = files.select("file_path", "size", starts).withColumn("end", F.least("size", F.col("start") + RANGE_BYTES))
    ranges = ranges.repartition("file_path", "start").select("file_path", "start", "end")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = file_system(address, root)
        for batch in batches:
            n = [lines_begun(store, f"{top}/{r['file_path']}", r["start"], r["end"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("file_path"), batch.column("start"), pa.array(n, pa.int64())], ["file_path", "start", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = file_system(address, root)
        for batch in batches:
            for r in batch.to_pylist():
                number = r["first"]
                for lines in lines_from(store, f"{top}/{r['file_path']}", r["start"], r["n"]):
                    yield pa.RecordBatch.from_arrays([pa.array([r["file_path"]] * len(lines), pa.string()), pa.array(range(number, number + len(lines)), pa.int64()),
                                                      pa.array(lines, pa.binary())], ["file_path", "line_no", "line"])
                    number += len(lines)

    counted = ranges.mapInArrow(count, "file_path string, start long, n long")
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).where("n > 0")
    return placed.repartition("file_path", "start").mapInArrow(read, "file_path string, line_no long, line binary")
