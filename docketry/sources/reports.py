"""Dash-ruled text reports and the export load log.

A ruled report is a title, a header line, a ruler made of dash runs and data
lines; every dash run is one column spanning its character positions, named
by the header text above it.  Two dialects exist: lookup reports (ruler
among the first 200 lines, runs of at least 3 dashes, values kept as text)
and log reports (ruler among the first 5 lines, runs of at least 2 dashes,
'*', '' and 'NA' read as missing).

The load log is a sequence of blocks ``Table name - GS_X`` ... ``*****``
holding record counters.  Only header, terminator and counter lines matter,
so they are filtered out first and matched to their block with a range join
on the file; the full log is never windowed.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.parse import bytes_as_text, first_integer, repair_utf8, strip_trailing_cr
from docketry.operators.sequence import number_lines
from docketry.session import cut_lineage
from docketry.sources.release import file_manifest_df, release_lines
from docketry.sources.store import write_table

log = logging.getLogger(__name__)

DASHES = "-–—"


@dataclass(frozen=True)
class Dialect:
    max_ruler_line: int
    min_run: int
    ruler_on_first_line: bool
    missing: tuple[str, ...] | None


LOOKUP = Dialect(max_ruler_line=200, min_run=3, ruler_on_first_line=False, missing=None)
LOG = Dialect(max_ruler_line=5, min_run=2, ruler_on_first_line=True, missing=("*", "", "NA"))


def ruler_pattern(min_run: int) -> str:
    run = f"[{DASHES}]{{{min_run},}}"
    return f"^ *{run}( +{run})* *$"


def decoded_lines(lines: DataFrame) -> DataFrame:
    """UTF-8 text of each line with a trailing CR removed, and its position ``pos`` in the file.

    A byte that is no valid UTF-8 becomes one '?', so that positions behind it still hold.
    """
    text = repair_utf8(strip_trailing_cr(bytes_as_text("line")))
    return number_lines(lines.select("file_path", "line_no", text.alias("text")))


def ruler_spans(ruler: Column) -> Column:
    """Array of (col_no, begin, end) for the dash runs of a ruler line (1-based, inclusive)."""
    tokens = F.regexp_extract_all(ruler, F.lit(f"([{DASHES}]+|[^{DASHES}]+)"), 1)
    starts = F.transform(tokens, lambda t, i: F.struct(
        t.alias("tok"),
        (F.aggregate(F.slice(tokens, 1, i), F.lit(0), lambda acc, y: acc + F.length(y)) + 1).alias("b")))
    runs = F.filter(starts, lambda s: s["tok"].rlike(f"^[{DASHES}]"))
    return F.transform(runs, lambda s, i: F.struct((i + 1).alias("col_no"), s["b"].alias("begin"),
                                                   (s["b"] + F.length(s["tok"]) - 1).alias("end")))


def find_layouts(numbered: DataFrame, dialect: Dialect) -> DataFrame:
    """One row per ruler column: file_path, ruler_line, col_no, col_name, begin, end.

    Only the first ``max_ruler_line`` lines are examined, so this works on a
    bounded slice of every file.
    """
    head = numbered.filter(F.col("pos") <= dialect.max_ruler_line)
    rulers = (head.filter(F.col("text").rlike(ruler_pattern(dialect.min_run)))
                  .groupBy("file_path").agg(F.min_by(F.struct("pos", "text"), "pos").alias("_r"))
                  .select("file_path", F.col("_r.pos").alias("ruler_line"), F.col("_r.text").alias("_ruler")))
    if not dialect.ruler_on_first_line:
        rulers = rulers.filter(F.col("ruler_line") > 1)
    above = head.select("file_path", (F.col("pos") + 1).alias("ruler_line"), F.col("text").alias("_header"))
    with_header = rulers.join(above, ["file_path", "ruler_line"], "left")
    spans = with_header.select("file_path", "ruler_line", "_header",
                               F.explode(ruler_spans(F.col("_ruler"))).alias("s"))
    name = F.trim(F.coalesce(F.substring(F.col("_header"), F.col("s.begin"),
                                         F.col("s.end") - F.col("s.begin") + 1), F.lit("")))
    return spans.select("file_path", F.col("ruler_line").cast("int"), F.col("s.col_no").cast("int").alias("col_no"),
                        name.alias("col_name"), F.col("s.begin").cast("int").alias("begin"),
                        F.col("s.end").cast("int").alias("end"))


def lookup_files(lines: DataFrame) -> DataFrame:
    """Paths of present files that the layout documents list without a declared layout."""
    manifest = file_manifest_df(lines).filter(F.col("is_lookup") & F.col("present"))
    return manifest.select(F.concat("disk", F.lit("/"), "file").alias("file_path")).distinct()


def lookup_lines(lines: DataFrame) -> DataFrame:
    # A written list has a known size: Spark broadcasts it to the release's lines while it is short.
    files = cut_lineage(lookup_files(lines), "report-files")
    return decoded_lines(lines.join(files, "file_path", "left_semi"))


def lookup_layouts_df(lines: DataFrame) -> DataFrame:
    return find_layouts(lookup_lines(lines), LOOKUP).filter(F.col("col_name") != "")


def lookup_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_layouts_df(release_lines(spark, base_dir))


def _slice(text: Column, begin: Column, end: Column) -> Column:
    return F.coalesce(F.substring(text, begin, end - begin + 1), F.lit(""))


def values_from(numbered: DataFrame, layout: DataFrame) -> DataFrame:
    """(file_path, line_no, col_name, value) for every non-blank line after a file's ruler."""
    rulers = layout.select("file_path", "ruler_line").distinct()
    data = (numbered.join(rulers, "file_path")
                    .filter((F.col("pos") > F.col("ruler_line")) & (F.trim("text") != "")))
    cells = data.join(layout.drop("ruler_line"), "file_path")
    value = F.regexp_replace(_slice(F.col("text"), F.col("begin"), F.col("end")), r"(?U)\s+$", "")
    return cells.select("file_path", "line_no", "col_name", value.alias("value"))


def lookup_values_df(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, col_name, value) for every data line after the ruler of a lookup report."""
    return values_from(lookup_lines(lines), lookup_layouts_df(lines))


def read_lookup_tables(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write one table per lookup report under its base name; return all values, one row per line and column."""
    numbered = cut_lineage(lookup_lines(release_lines(spark, base_dir)), "report-lines")
    layout = find_layouts(numbered, LOOKUP).filter(F.col("col_name") != "")
    failed = write_reports(numbered, layout, out_root)
    if failed:
        raise RuntimeError(f"lookup tables not written: {', '.join(sorted(failed))}")
    return values_from(numbered, layout)


def distinct_names(names: list[str]) -> list[str]:
    """Column names of a table: a name that is taken (in any case) gets the next free number."""
    taken, out = set(), []
    for name in names:
        free, k = name, 1
        while free.lower() in taken:
            k += 1
            free = f"{name}_{k}"
        taken.add(free.lower())
        out.append(free)
    return out


def write_reports(numbered: DataFrame, layout: DataFrame, out_root: str | None = None, parallel_writes: int = 8) -> set[str]:
    """Write each laid-out report as a table named by its base name, as concurrent jobs.

    A report that cannot be written is logged and skipped; returns the paths of those.
    """
    columns: dict[str, list] = {}
    # One row per report column: the layouts stay as small as the reports' headers.
    for r in layout.orderBy("file_path", "col_no").collect():
        columns.setdefault(r["file_path"], []).append((r["col_name"], r["begin"], r["end"], r["ruler_line"]))

    def write_one(path: str) -> str | None:
        names = distinct_names([c[0] for c in columns[path]])
        data = numbered.filter((F.col("file_path") == path) & (F.col("pos") > columns[path][0][3]) & (F.trim("text") != ""))
        table = data.select("line_no", *[
            F.regexp_replace(_slice(F.col("text"), F.lit(b), F.lit(e)), r"(?U)\s+$", "").alias(n if n.lower() != "line_no" else f"{n}_2")
            for n, (_, b, e, _) in zip(names, columns[path], strict=True)])
        try:
            write_table(table, path.rsplit("/", 1)[-1].removesuffix(".txt"), out_root)
        except Exception:
            log.exception("report %s was not written", path)
            return path
        return None

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        return {path for path in pool.map(write_one, columns) if path}


def ruled_report_values(lines: DataFrame, path_pattern: str = r"^disk27/table_gs_[^/]*\.txt$",
                        dialect: Dialect = LOG) -> DataFrame:
    """Cells of ruled reports in the log dialect; unnamed columns are called X<col_no>."""
    numbered = decoded_lines(lines.filter(F.col("file_path").rlike(path_pattern)))
    layout = find_layouts(numbered, dialect)
    layout = layout.withColumn("col_name", F.when(F.col("col_name") == "", F.concat(F.lit("X"), F.col("col_no")))
                               .otherwise(F.col("col_name")))
    rulers = layout.select("file_path", "ruler_line").distinct()
    data = (numbered.join(rulers, "file_path")
                    .withColumn("text", F.regexp_replace("text", r" +$", ""))
                    .filter((F.col("pos") > F.col("ruler_line")) & (F.trim("text") != "")))
    cells = data.join(layout.drop("ruler_line"), "file_path")
    value = F.trim(_slice(F.col("text"), F.col("begin"), F.col("end")))
    missing = list(dialect.missing or ())
    return cells.select("file_path", "line_no", "col_name",
                        F.when(~value.isin(missing), value).alias("value"))


def read_ruled_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return ruled_report_values(release_lines(spark, base_dir))


def status_from(files: DataFrame, numbered: DataFrame) -> DataFrame:
    """Per lookup file in ``files``: status (no_ruler, no_data, empty, parsed), n_rows, n_columns."""
    layout = find_layouts(numbered, LOOKUP).filter(F.col("col_name") != "")
    ncols = layout.groupBy("file_path").agg(F.count(F.lit(1)).cast("int").alias("n_columns"))
    per_file = values_from(numbered, layout).groupBy("file_path").agg(
        F.count_distinct("line_no").alias("_lines"), F.count_if(F.col("value") != "").alias("_filled"))
    out = files.join(ncols, "file_path", "left").join(per_file, "file_path", "left")
    status = (F.when(F.col("n_columns").isNull(), "no_ruler")
               .when(F.coalesce("_lines", F.lit(0)) == 0, "no_data")
               .when(F.col("_filled") == 0, "empty")
               .otherwise("parsed"))
    return out.select("file_path", status.alias("status"),
                      F.when(status == "parsed", F.col("_lines")).otherwise(0).cast("bigint").alias("n_rows"),
                      F.coalesce("n_columns", F.lit(0)).cast("int").alias("n_columns"))


def report_status_df(lines: DataFrame) -> DataFrame:
    """Per present lookup file: status (no_ruler, no_data, empty, parsed), n_rows, n_columns."""
    return status_from(lookup_files(lines), lookup_lines(lines))


def ingest_reports(spark: SparkSession, base_dir: str, out_root: str | None = None,
                   parallel_writes: int = 8) -> DataFrame:
    """Report each lookup file's status and write every parsed report as a table named by its base name.

    The lookup reports' numbered lines are written once under the checkpoint
    folder; the status, the layouts and the per-report writes read that small
    table instead of scanning the whole release again for every report, and
    the writes run as concurrent Spark jobs.  A file that fails to write is logged, gets
    the status not_written and is skipped; the others are still written.
    """
    lines = release_lines(spark, base_dir)
    # The lookup reports are cut out of the release once; everything below reads these two small tables.
    files = cut_lineage(lookup_files(lines), "report-files")
    numbered = cut_lineage(decoded_lines(lines.join(files, "file_path", "left_semi")), "report-lines")
    status = cut_lineage(status_from(files, numbered), "report-status")
    parsed = status.filter(F.col("status") == "parsed").select("file_path")
    layout = (find_layouts(numbered, LOOKUP).filter(F.col("col_name") != "").join(parsed, "file_path", "left_semi"))
    failed = write_reports(numbered, layout, out_root, parallel_writes)
    if not failed:
        return status
    lost = F.col("file_path").isin(*failed)
    return status.withColumns({"status": F.when(lost, "not_written").otherwise(F.col("status")),
                               "n_rows": F.when(lost, 0).otherwise(F.col("n_rows"))})


# Load log ------------------------------------------------------------------------------------

HEADER_RE = f"^Table name\\s*[{DASHES}]\\s*(GS_[A-Z0-9_]+)"
TERMINATOR_RE = r"^\s*\*{5,}\s*$"
SHARD_RE = r"written to file\s+GS_[A-Z0-9_]+\s*\(([A-Z]{2,4})\)\s*:\s*([+-]?[0-9][0-9,]*)"


def load_counts_df(lines: DataFrame) -> DataFrame:
    """Record counts per table (district NULL) and per district shard from ``*_detailed_log.txt`` files."""
    log = lines.filter(F.col("file_path").endswith("_detailed_log.txt")).select(
        "file_path", "line_no", F.regexp_replace(F.decode("line", "UTF-8"), r"\r$", "").alias("text"))
    header = F.when(F.col("text").rlike(HEADER_RE), F.regexp_extract("text", HEADER_RE, 1))
    markers = (log.filter(F.col("text").rlike(HEADER_RE) | F.col("text").rlike(TERMINATOR_RE))
                  .select("file_path", "line_no", header.alias("table_name")))
    # Markers are two per block, so this window runs over a few rows per file.
    nxt = Window.partitionBy("file_path").orderBy("line_no")
    blocks = (markers.withColumn("_next_line", F.lead("line_no").over(nxt))
                     .withColumn("_next_is_end", F.lead(F.col("table_name").isNull()).over(nxt))
                     .filter(F.col("table_name").isNotNull() & F.coalesce("_next_is_end", F.lit(False)))
                     .select("file_path", F.col("line_no").alias("_open"), F.col("_next_line").alias("_close"),
                             "table_name"))
    counters = log.filter(F.col("text").rlike("Number of records|deleted:|written to file")).select(
        F.col("file_path").alias("_f"), F.col("line_no").alias("_ln"),
        first_integer("text", r"Number of records imported:").alias("imported"),
        first_integer("text", r"deleted:").alias("deleted"),
        first_integer("text", r"written to file:").alias("written_all"),
        F.when(F.col("text").rlike(SHARD_RE), F.regexp_extract("text", SHARD_RE, 1)).alias("shard"),
        F.when(F.col("text").rlike(SHARD_RE),
               first_integer(F.regexp_extract("text", SHARD_RE, 0), r"\)\s*:")).alias("written_shard"))
    inside = counters.join(blocks, (counters["_f"] == blocks["file_path"]) & (counters["_ln"] > blocks["_open"])
                           & (counters["_ln"] < blocks["_close"]))
    keys = ["file_path", "_open", "table_name"]
    per_block = inside.groupBy(*keys).agg(
        F.min_by("imported", F.when(F.col("imported").isNotNull(), F.col("_ln"))).alias("imported"),
        F.min_by("deleted", F.when(F.col("deleted").isNotNull(), F.col("_ln"))).alias("deleted"),
        F.min_by("written_all", F.when(F.col("written_all").isNotNull(), F.col("_ln"))).alias("written_all"),
        F.count_if(F.col("written_shard").isNotNull()).alias("_n_shards"))
    complete = per_block.filter(F.col("imported").isNotNull() & F.col("deleted").isNotNull()
                                & (F.col("written_all").isNotNull() | (F.col("_n_shards") > 0)))
    undivided = complete.filter(F.col("written_all").isNotNull()).select(
        "table_name", "imported", "deleted", F.col("written_all").alias("written"),
        F.lit(None).cast("string").alias("district"))
    shards = (inside.filter(F.col("written_shard").isNotNull())
                    .select(*keys, F.col("written_shard").alias("written"), F.col("shard").alias("district"))
                    .join(complete.select(*keys, "imported", "deleted"), keys)
                    .select("table_name", "imported", "deleted", "written", "district"))
    return undivided.unionByName(shards).select(
        "table_name", F.col("imported").cast("bigint"), F.col("deleted").cast("bigint"),
        F.col("written").cast("bigint"), "district")


def load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_counts_df(release_lines(spark, base_dir))

