"""Raw release files: inventory, layout documents and fixed-width data files.

A release is a set of disks (``diskNN`` folders) whose files arrive line by
line in the ``release_lines`` table.  Each disk's ``README.txt`` names its
files and declares, per table, the byte positions and types of every column.
That layout is metadata of fixed size (it does not grow with the data), so it
is collected once to the Spark driver and turned into one projection per table;
the data lines themselves are only ever sliced and typed by Spark column
expressions, inside whole-stage code generation.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.clean import normalize_missing, trim_unicode
from docketry.functions.parse import (
    bytes_as_text, count_invalid_utf8, parse_dmy_date, parse_double, parse_int, parse_iso_timestamp_utc,
    parse_long, repair_utf8, strip_trailing_cr,
)
from docketry.sources.tables import read_table

README = "README.txt"
SECTION_RE = r"^(GS_[A-Z0-9_]+) - [0-9]+"
# Name, optional NOT NULL, optional type such as VARCHAR2(10), then the positions; a remark may follow.
COLUMN_RE = (r"^ *([A-Z0-9_]+)\s+(NOT NULL\s*)?"
             r"(?:([A-Z0-9_]+(?:\([^):]*\))?)\s*)?\(([0-9]+):([0-9]+)\)")
REDACTED = "*"


class LayoutError(RuntimeError):
    """A layout document declares a type the loader cannot convert."""


def release_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "release_lines")


def with_parts(lines: DataFrame) -> DataFrame:
    """Add ``disk`` (folder before the last '/') and ``file`` (the part after it)."""
    return (lines.withColumn("disk", F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1))
                 .withColumn("file", F.regexp_extract("file_path", r"([^/]*)$", 1)))


def table_name_of(file: Column | str) -> Column:
    """'gs_participant_TXS.txt' -> 'GS_PARTICIPANT'; NULL when the name does not end in '.txt'."""
    f = F.col(file) if isinstance(file, str) else file
    stem = F.regexp_replace(F.regexp_replace(F.regexp_replace(f, r"^gs_", ""), r"\.txt$", ""), r"_[A-Z]{2,4}$", "")
    return F.when(f.endswith(".txt"), F.concat(F.lit("GS_"), F.upper(stem)))


def text_of(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line's bytes, one character per byte, trailing CR removed."""
    return lines.withColumn("text", strip_trailing_cr(bytes_as_text("line")))


def scan_release_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per file: folder, base name, derived table name, line and blank-line counts."""
    lines = text_of(release_lines(spark, base_dir))
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("text").rlike(r"^ *$")).alias("n_blank"))
    return with_parts(per_file).select("file_path", "disk", "file", table_name_of("file").alias("table_name"),
                                       "n_lines", "n_blank")


def readme_lines(lines: DataFrame) -> DataFrame:
    """README lines decoded as UTF-8 with a trailing CR removed."""
    docs = with_parts(lines.filter(F.col("file_path").endswith("/" + README) | (F.col("file_path") == README)))
    return docs.withColumn("text", F.regexp_replace(F.decode("line", "UTF-8"), r"\r$", ""))


def col_type_of(raw: Column) -> Column:
    """Loader type code of a declared type: c, d, n, i, D, T or '?'."""
    return (F.when(raw.rlike(r"^(VARCHAR2|CHAR|CLOB|BLOB|LONG)"), "c")
             .when(raw.rlike(r"^NUMBER\([^)]*,[^)]*\)"), "d")
             .when(raw.rlike(r"^NUMBER"), "n")
             .when(raw.isin("INT", "INTEGER"), "i")
             .when(raw.rlike(r"^FLOAT"), "d")
             .when(raw == "DATE", "D")
             .when(raw.rlike(r"^TIMESTAMP"), "T")
             .otherwise("?"))


def layout_catalog_df(lines: DataFrame) -> DataFrame:
    """Declared columns of every README section: disk, table_name, col_name, nullable, raw_type,
    begin, end, col_type.

    A section runs from its heading to the next heading of the same file; each
    line learns its section from the last heading at or above it, a window over
    one layout document at a time (these documents have a fixed, small size).
    """
    docs = readme_lines(lines)
    heading = F.when(F.col("text").rlike(SECTION_RE), F.regexp_extract("text", SECTION_RE, 1))
    upto = Window.partitionBy("file_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    sectioned = docs.withColumn("table_name", F.last(heading, ignorenulls=True).over(upto))
    cols = sectioned.filter(F.col("table_name").isNotNull() & F.col("text").rlike(COLUMN_RE))
    raw_type = F.regexp_extract("text", COLUMN_RE, 3)
    return cols.select(
        "disk", "table_name",
        F.regexp_extract("text", COLUMN_RE, 1).alias("col_name"),
        (F.regexp_extract("text", COLUMN_RE, 2) == "").alias("nullable"),
        F.when(raw_type != "", raw_type).alias("raw_type"),
        F.regexp_extract("text", COLUMN_RE, 4).cast("int").alias("begin"),
        F.regexp_extract("text", COLUMN_RE, 5).cast("int").alias("end"),
        col_type_of(raw_type).alias("col_type"))


def layout_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return layout_catalog_df(release_lines(spark, base_dir))


def file_manifest_df(lines: DataFrame) -> DataFrame:
    """Files named by the layout documents, joined with the catalog: disk, file, table_name,
    is_lookup, n_columns, present."""
    docs = readme_lines(lines)
    named = (docs.filter(F.col("text").endswith(".txt"))
                 .select("disk", F.element_at(F.split(F.trim("text"), r"\s+"), -1).alias("file"))
                 .distinct()
                 .withColumn("table_name", table_name_of("file")))
    catalog = (layout_catalog_df(lines).groupBy(F.col("disk").alias("_cd"), F.col("table_name").alias("_ct"))
               .agg(F.count(F.lit(1)).cast("int").alias("_n")))
    both = named.join(catalog, (named["disk"] == catalog["_cd"]) & (named["table_name"] == catalog["_ct"]), "full")
    files = lines.select(F.col("file_path").alias("_fp")).distinct()
    disk = F.coalesce("disk", "_cd")
    listed = both.select(disk.alias("disk"), "file", F.coalesce("table_name", "_ct").alias("table_name"),
                         F.col("_n").isNull().alias("is_lookup"), F.coalesce("_n", F.lit(0)).alias("n_columns"),
                         F.concat(disk, F.lit("/"), F.col("file")).alias("_path"))
    out = listed.join(files, listed["_path"] == files["_fp"], "left")
    return out.select("disk", "file", "table_name", "is_lookup", "n_columns",
                      F.coalesce(F.col("_fp").isNotNull() & F.col("file").isNotNull(), F.lit(False)).alias("present"))


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_manifest_df(release_lines(spark, base_dir))


# Fixed-width files ---------------------------------------------------------------------------

@dataclass(frozen=True)
class FieldSpec:
    name: str
    begin: int
    end: int
    col_type: str
    raw_type: str | None = None


# Spark type of each loader type code.
SPARK_TYPES = {"c": "string", "d": "double", "n": "double", "i": "int", "D": "date", "T": "timestamp"}


def cleaned_field(text: Column, spec: FieldSpec) -> Column:
    """The declared byte slice, repaired to UTF-8, trimmed, with missing-value sentinels made NULL."""
    piece = F.substring(text, spec.begin, spec.end - spec.begin + 1)
    return normalize_missing(repair_utf8(piece))


def typed_field(clean: Column, col_type: str, integral: bool = False) -> Column:
    """Convert a cleaned field to its loader type; '*' and unparsable text give NULL.

    With ``integral`` a general number is read as a 64-bit integer (for
    identifier columns declared NUMBER(p) without a scale).
    """
    value = F.when(clean != REDACTED, clean)
    if col_type == "c":
        return clean
    if col_type in ("d", "n"):
        return parse_long(value) if integral else parse_double(value)
    if col_type == "i":
        return parse_int(value)
    if col_type == "D":
        return parse_dmy_date(value)
    if col_type == "T":
        return parse_iso_timestamp_utc(value)
    raise LayoutError(f"unknown declared type code {col_type!r}")


def is_integral(spec: FieldSpec) -> bool:
    """NUMBER(p) without a scale holds whole numbers (ids, counts)."""
    return bool(spec.raw_type) and spec.col_type == "n" and "," not in spec.raw_type and "(" in spec.raw_type


def data_lines(lines: DataFrame, file_paths: list[str]) -> DataFrame:
    """Non-blank lines of the given files with ``text`` (bytes as characters, trailing CR removed)."""
    picked = text_of(lines.filter(F.col("file_path").isin(file_paths)))
    return picked.filter(trim_unicode(repair_utf8("text")) != "")


def read_fixed_width(lines: DataFrame, file_paths: list[str], specs: list[FieldSpec],
                     integral_ids: bool = True, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Typed rows of fixed-width files: ``keep`` columns then one column per field, lower-cased.

    Slicing, cleaning and typing are three projections, so every field's
    cleaned text is computed once even though typing reads it several times
    (Catalyst does not merge projections that would repeat costly expressions).
    """
    for s in specs:
        if s.col_type not in SPARK_TYPES:
            raise LayoutError(f"{s.name}: unknown declared type {s.raw_type!r}")
    src = data_lines(lines, file_paths)
    cleaned = src.select(*keep, *[cleaned_field(F.col("text"), s).alias(f"_f{i}") for i, s in enumerate(specs)])
    return cleaned.select(*keep, *[typed_field(F.col(f"_f{i}"), s.col_type, integral_ids and is_integral(s))
                                   .alias(s.name.lower()) for i, s in enumerate(specs)])


def table_layouts(catalog: DataFrame) -> dict[tuple[str, str], list[FieldSpec]]:
    """(disk, table_name) -> field specs in position order; the layout documents are small."""
    out: dict[tuple[str, str], list[FieldSpec]] = defaultdict(list)
    for r in catalog.orderBy("disk", "table_name", "begin", "col_name").collect():
        out[(r["disk"], r["table_name"])].append(FieldSpec(r["col_name"], r["begin"], r["end"], r["col_type"],
                                                           r["raw_type"]))
    return dict(out)


def layout_for(catalog: DataFrame, table_name: str, disk: str | None = None) -> list[FieldSpec]:
    layouts = table_layouts(catalog.filter(F.col("table_name") == table_name))
    for (d, _), specs in sorted(layouts.items()):
        if disk is None or d == disk:
            return specs
    raise LayoutError(f"no layout declared for {table_name}")


def present_files(lines: DataFrame, pattern: str) -> list[str]:
    """Paths of files matching a regex; the file list is metadata, bounded by the release format."""
    return [r["file_path"] for r in lines.select("file_path").distinct()
            .filter(F.col("file_path").rlike(pattern)).orderBy("file_path").collect()]


def ingest_case_file_df(lines: DataFrame, path: str = "disk03/gs_case.txt") -> DataFrame:
    catalog = layout_catalog_df(lines)
    disk = path.rsplit("/", 1)[0]
    return read_fixed_width(lines, [path], layout_for(catalog, "GS_CASE", disk))


def ingest_case_file(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """The typed case table, written under its table name in a new version folder and read back."""
    from docketry.sources.store import write_table
    typed = ingest_case_file_df(release_lines(spark, base_dir))
    return write_table(typed, "GS_CASE", out_root)


def ingest_participant_shards_df(lines: DataFrame) -> DataFrame:
    catalog = layout_catalog_df(lines)
    shards = present_files(lines, r"(^|/)gs_participant_[A-Z]{2,4}\.txt$")
    specs = layout_for(catalog, "GS_PARTICIPANT")
    typed = read_fixed_width(lines, shards, specs, keep=("file_path", "line_no"))
    shard = F.regexp_extract("file_path", r"gs_participant_([A-Z]{2,4})\.txt$", 1)
    return typed.select("file_path", "line_no", shard.alias("shard"), *[s.name.lower() for s in specs])


def ingest_participant_shards(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """All participant shards as one typed table, written partitioned by district."""
    from docketry.sources.store import write_table
    typed = ingest_participant_shards_df(release_lines(spark, base_dir))
    written = write_table(typed, "GS_PARTICIPANT", out_root, partition_by=("district",))
    return written.select(*typed.columns)


def ingest_sentence_file_df(lines: DataFrame, path: str = "disk07/gs_sentence.txt") -> DataFrame:
    catalog = layout_catalog_df(lines)
    return read_fixed_width(lines, [path], layout_for(catalog, "GS_SENTENCE", path.rsplit("/", 1)[0]))


def ingest_sentence_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_sentence_file_df(release_lines(spark, base_dir))


def encoding_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are not valid UTF-8, with their count of bad bytes and repaired text."""
    lines = release_lines(spark, base_dir).withColumn("_t", bytes_as_text("line"))
    bad = lines.withColumn("n_bad", count_invalid_utf8("_t")).filter(F.col("n_bad") > 0)
    return bad.select("file_path", "line_no", "n_bad", repair_utf8(strip_trailing_cr("_t")).alias("repaired"))


# Whole-release loading -----------------------------------------------------------------------

def _data_file_plan(lines: DataFrame):
    """Manifest data files, their layouts, and the present files grouped by (table, layout)."""
    manifest = file_manifest_df(lines).filter(~F.col("is_lookup") & F.col("file").isNotNull())
    rows = manifest.orderBy("table_name", "disk", "file").collect()
    layouts = table_layouts(layout_catalog_df(lines))
    for r in rows:
        specs = layouts.get((r["disk"], r["table_name"]), [])
        unknown = [s.name for s in specs if s.col_type not in SPARK_TYPES]
        if unknown:
            raise LayoutError(f"{r['table_name']} on {r['disk']}: unknown declared type for {unknown}")
    groups: dict[tuple[str, tuple], list[str]] = defaultdict(list)
    for r in rows:
        if r["present"]:
            specs = tuple(layouts[(r["disk"], r["table_name"])])
            groups[(r["table_name"], specs)].append(f"{r['disk']}/{r['file']}")
    return rows, groups


STAGE_TABLE = "_table"


def staged_data_lines(lines: DataFrame, groups) -> DataFrame:
    """The lines of every present data file, written once under the checkpoint folder by table name.

    A release declares many tables; reading each from the whole release would
    scan all of it once per table.  Instead the release is scanned once, each
    line is tagged with its table through the small file list (one row per
    data file), and every table later reads only its own folder.
    """
    from docketry.session import cut_lineage
    spark = lines.sparkSession
    files = spark.createDataFrame([(p, table) for (table, _), paths in groups.items() for p in paths],
                                  f"file_path string, {STAGE_TABLE} string")
    files = cut_lineage(files, "data-files")  # a written table has a known size, so a short list is broadcast
    return cut_lineage(lines.join(files, "file_path"), "data_lines", partition_by=(STAGE_TABLE,))


def ingest_release_tables(lines: DataFrame) -> tuple[list, dict[str, DataFrame]]:
    """Manifest rows and one typed DataFrame per table name (shards and disks combined)."""
    rows, groups = _data_file_plan(lines)
    per_table: dict[str, list[DataFrame]] = defaultdict(list)
    if not groups:
        return rows, {}
    staged = staged_data_lines(lines, groups)
    for (table, specs), paths in groups.items():
        own = staged.filter(F.col(STAGE_TABLE) == table).drop(STAGE_TABLE)
        per_table[table].append(read_fixed_width(own, paths, list(specs), integral_ids=False,
                                                 keep=("file_path", "line_no")))
    tables = {t: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
              for t, frames in per_table.items()}
    return rows, tables


def ingest_release(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Load every declared data file into typed tables; one status row per manifest data file."""
    from docketry.sources.store import write_tables
    lines = release_lines(spark, base_dir)
    rows, tables = ingest_release_tables(lines)
    counts = [written.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
              for written in write_tables(tables, out_root).values()]
    status = spark.createDataFrame(
        [(r["table_name"], f"{r['disk']}/{r['file']}", "written" if r["present"] else "missing") for r in rows],
        "table_name string, file_path string, status string")
    if not counts:
        return status.withColumn("n_rows", F.lit(None).cast("bigint"))
    per_file = reduce(DataFrame.unionByName, counts)
    out = status.join(per_file, "file_path", "left")
    return out.select("table_name", "file_path", "status",
                      F.when(F.col("status") == "written", F.coalesce("n_rows", F.lit(0)))
                       .cast("bigint").alias("n_rows"))


def type_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared column: non-blank lines read, non-NULL cleaned values, values that failed to convert."""
    lines = release_lines(spark, base_dir)
    _, groups = _data_file_plan(lines)
    parts = []
    staged = staged_data_lines(lines, groups) if groups else None
    for (table, specs), paths in groups.items():
        src = data_lines(staged.filter(F.col(STAGE_TABLE) == table).drop(STAGE_TABLE), paths)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, s in enumerate(specs):
            clean = cleaned_field(F.col("text"), s)
            failed = F.lit(False) if s.col_type == "c" else typed_field(clean, s.col_type).isNull()
            aggs += [F.count_if(clean.isNotNull()).alias(f"_v{i}"),
                     F.count_if(clean.isNotNull() & failed).alias(f"_f{i}")]
        wide = src.agg(*aggs)
        entries = F.explode(F.array(*[F.struct(F.lit(s.name).alias("col_name"), F.lit(s.col_type).alias("col_type"),
                                               F.col(f"_v{i}").alias("v"), F.col(f"_f{i}").alias("f"))
                                      for i, s in enumerate(specs)]))
        parts.append(wide.select(F.lit(table).alias("table_name"), F.col("_rows"), entries.alias("e")))
    if not parts:
        return spark.createDataFrame([], "table_name string, col_name string, col_type string, n_rows bigint, "
                                         "n_values bigint, n_failed bigint")
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("table_name", F.col("e.col_name").alias("col_name")).agg(
        F.first("e.col_type").alias("col_type"), F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("e.v").cast("bigint").alias("n_values"), F.sum("e.f").cast("bigint").alias("n_failed"))
