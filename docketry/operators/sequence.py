"""Positional numbering of ordered lines without putting a whole file in one task.

Lines of a file are numbered 1, 2, ... in ``line_no`` order even when
``line_no`` skips values.  A plain ``row_number`` over the file would sort the
whole file in a single task; instead lines are cut into fixed ``line_no``
ranges, each range is counted (a small map-side aggregate), range offsets are
summed over the small table of counts, and ``row_number`` runs only inside a
range.  No task ever holds more than one range of one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 16


def number_lines(df: DataFrame, part: str = "file_path", order: str = "line_no", out: str = "pos",
                 chunk: int = CHUNK) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``part`` in ``order``.

    ``order`` must be unique within a ``part``.
    """
    bucket = F.floor(F.col(order) / F.lit(chunk))
    tagged = df.withColumn("_chunk", bucket)
    counts = tagged.groupBy(part, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(part, "_chunk").orderBy(order)
    return (tagged.join(offsets, [part, "_chunk"])
                  .withColumn(out, (F.col("_off") + F.row_number().over(inside)).cast("int"))
                  .drop("_chunk", "_off"))
