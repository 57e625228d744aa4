"""Streams over arriving release lines.

The jobs read ``release_lines`` with the Parquet file stream source, so new
files dropped into the table's folder are picked up in order of arrival and
in batches of any size.  They write with the Parquet file sink, whose commit
log under the checkpoint makes every batch land exactly once: after a stop,
the query restarts from its checkpoint without losing or repeating rows.

* Case lines are typed row by row with the same field rules as the batch
  loader; typing needs no state, so each batch is appended as it comes.
* Load-log counts depend on whole blocks, whose lines may come in any order
  and any batch.  The stream keeps the raw log lines (the log is a short file
  of fixed size) and the counts are the batch rule applied to the lines that
  have arrived: a block appears once its header, counters and terminator are
  all present, and the result over all lines equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketry.session import new_run_dir, output_root
from docketry.functions.clean import trim_unicode
from docketry.functions.parse import repair_utf8
from docketry.sources.release import (
    cleaned_field, is_integral, layout_catalog_df, layout_for, release_lines, text_of, typed_field,
)
from docketry.sources.reports import load_counts_df
from docketry.sources.tables import table_path as _table_path

CASE_FILE = "disk03/gs_case.txt"
FILES_PER_BATCH = 1000


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def line_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``release_lines`` as a stream of rows; new Parquet files are read as they appear.

    A table stored as a folder is watched as it is; a table stored as a single
    file is watched through its folder, restricted to that file name.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def typed_case_lines(stream: DataFrame, specs) -> DataFrame:
    """The case file's non-blank lines typed by the declared layout; other files are ignored."""
    lines = text_of(stream.filter(F.col("file_path") == CASE_FILE))
    lines = lines.filter(trim_unicode(repair_utf8("text")) != "")
    return lines.select("line_no", *[typed_field(cleaned_field(F.col("text"), s), s.col_type, is_integral(s))
                                     .alias(s.name.lower()) for s in specs])


def start_case_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      specs, available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    stream = typed_case_lines(line_stream(spark, source, files_per_batch), specs)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def stream_case_lines_to(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """Run the case-line stream over everything that has arrived and return the typed case table.

    Calling it again with the same ``work_dir`` resumes from the checkpoint and
    appends only lines that arrived since.
    """
    source = _table_path(base_dir, "release_lines")
    specs = layout_for(layout_catalog_df(release_lines(spark, base_dir)), "GS_CASE", CASE_FILE.rsplit("/", 1)[0])
    query = start_case_stream(spark, source, f"{work_dir}/cases", f"{work_dir}/_checkpoint_cases", specs)
    query.awaitTermination()
    return spark.read.parquet(f"{work_dir}/cases")


def stream_case_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_case_lines_to(spark, base_dir, new_run_dir(output_root(spark), "case_stream"))


def start_log_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    stream = line_stream(spark, source, files_per_batch).filter(F.col("file_path").endswith("_detailed_log.txt"))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def current_load_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Load counts over the log lines that have arrived so far."""
    return load_counts_df(spark.read.parquet(sink))


def stream_load_counts_to(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    source = _table_path(base_dir, "release_lines")
    query = start_log_stream(spark, source, f"{work_dir}/log_lines", f"{work_dir}/_checkpoint_log")
    query.awaitTermination()
    return current_load_counts(spark, f"{work_dir}/log_lines")


def stream_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_load_counts_to(spark, base_dir, new_run_dir(output_root(spark), "log_stream"))


# The newest row per case ---------------------------------------------------------------------

PARTICIPANT_FILES = r"(^|/)gs_participant_[A-Z]{2,4}\.txt$"
SENTENCE_FILE = "disk07/gs_sentence.txt"
CASE_FIELDS = ("status", "lead_charge", "offense_from", "close_date", "dcmns_number")


def case_events(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each line of the case, participant and sentence files as an event of its case: (district, caseid, case, participant, sentence).

    Only the part that the line's file fills is not NULL.  One pass over the lines types all three.
    """
    text = text_of(lines).where(trim_unicode(repair_utf8("text")) != "")

    def fields(table: str, disk: str | None = None) -> dict:
        return {s.name.lower(): typed_field(cleaned_field(F.col("text"), s), s.col_type, is_integral(s)) for s in layout_for(catalog, table, disk)}

    case, participant, sentence = fields("GS_CASE", CASE_FILE.rsplit("/", 1)[0]), fields("GS_PARTICIPANT"), fields("GS_SENTENCE", SENTENCE_FILE.rsplit("/", 1)[0])
    kinds = ((F.col("file_path") == CASE_FILE, "case", case, "id", F.struct("line_no", *[case[c].alias(c) for c in CASE_FIELDS])),
             (F.col("file_path").rlike(PARTICIPANT_FILES), "participant", participant, "caseid", participant["id"]),
             (F.col("file_path") == SENTENCE_FILE, "sentence", sentence, "caseid", F.struct(sentence["partid"].alias("partid"), sentence["sent_date"].alias("sent_date"))))
    events = text.select(F.coalesce(*[F.when(mine, f["district"]) for mine, _, f, _, _ in kinds]).alias("district"),
                         F.coalesce(*[F.when(mine, f[key]) for mine, _, f, key, _ in kinds]).cast("long").alias("caseid"),
                         *[F.when(mine, value).alias(name) for mine, name, _, _, value in kinds])
    return events.where("district IS NOT NULL AND caseid IS NOT NULL")


def latest_per_case(events: DataFrame) -> DataFrame:
    """What is known of each case: its case line with the highest number, its participants and sentenced participants.

    All of it is independent of the order of the events, and an event that comes twice changes nothing.
    """
    return events.groupBy("district", "caseid").agg(
        F.max("case").alias("case"), F.collect_set("participant").alias("participants"), F.collect_set("sentence.partid").alias("sentenced"),
        F.max("sentence.sent_date").alias("last_sent_date"))


def start_latest_cases(spark: SparkSession, source: str, catalog: DataFrame, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
                       available_now: bool = True) -> StreamingQuery:
    """Keep ``sink`` current while lines arrive in ``source``.

    The stream holds each case in its state and appends the cases that a batch changed, marked
    with the batch's number.  A batch repeated after a stop appends the same rows again, which
    ``current_cases`` counts once.
    """
    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(sink)

    latest = latest_per_case(case_events(line_stream(spark, source, files_per_batch), catalog))
    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_cases(spark: SparkSession, sink: str) -> DataFrame:
    """One row per case whose case line has arrived, from the last batch that changed it."""
    changes = spark.read.parquet(sink)
    last = changes.groupBy("district", "caseid").agg(F.max_by(F.struct("case", "participants", "sentenced", "last_sent_date"), "batch").alias("r")).where("r.case IS NOT NULL")
    return last.select("district", F.col("caseid").alias("id"), *[F.col(f"r.case.{c}").alias(c) for c in CASE_FIELDS],
                       F.size("r.participants").cast("long").alias("n_participants"), F.size("r.sentenced").cast("long").alias("n_sentenced"), "r.last_sent_date")


def stream_latest_cases_to(spark: SparkSession, base_dir: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take in all lines that have arrived and return the current cases; a later call with the same folder goes on from there."""
    catalog = layout_catalog_df(release_lines(spark, base_dir))
    start_latest_cases(spark, _table_path(base_dir, "release_lines"), catalog, f"{work_dir}/cases", f"{work_dir}/_checkpoint_latest", files_per_batch).awaitTermination()
    return current_cases(spark, f"{work_dir}/cases")


def stream_latest_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_latest_cases_to(spark, base_dir, new_run_dir(output_root(spark), "latest-cases"))
