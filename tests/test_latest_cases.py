"""The stream of newest case rows against the batch readers, in any order of arrival and with a stop in between."""

from pyspark.sql import functions as F

from docketry.sources import release
from docketry.streaming import lines as streams


def from_batches(lines):
    """The wanted rows from the three typed files."""
    cases = {}
    for r in release.ingest_case_file_df(lines).orderBy("line_no").collect():
        if r.district is not None and r.id is not None:
            cases[r.district, r.id] = tuple(r[c] for c in streams.CASE_FIELDS)
    people, sentenced, last = {}, {}, {}
    for r in release.ingest_participant_shards_df(lines).where("id IS NOT NULL").collect():
        people.setdefault((r.district, r.caseid), set()).add(r.id)
    for r in release.ingest_sentence_file_df(lines).collect():
        k = (r.district, r.caseid)
        if r.partid is not None:
            sentenced.setdefault(k, set()).add(r.partid)
        if r.sent_date is not None:
            last[k] = max(last.get(k, r.sent_date), r.sent_date)
    return {(*k, *row, len(people.get(k, ())), len(sentenced.get(k, ())), last.get(k)) for k, row in cases.items()}


def test_any_order_and_a_stop_give_the_batch_result(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/release_lines.parquet")
    want = from_batches(lines)
    catalog = release.layout_catalog_df(lines)
    source, sink, checkpoint = f"{scratch}/lines", f"{scratch}/cases", f"{scratch}/checkpoint"
    shuffled = lines.withColumn("part", F.pmod(F.xxhash64("file_path", "line_no"), F.lit(6))).repartition(3, F.rand(5))
    for k in range(3):  # arrives in three lots, the stream stopping after each; the last lot comes again
        shuffled.where(F.col("part") % 3 == k).drop("part").write.mode("append").parquet(source)
        streams.start_latest_cases(spark, source, catalog, sink, checkpoint, files_per_batch=2).awaitTermination()
    shuffled.where("part = 5").drop("part").write.mode("append").parquet(source)
    streams.start_latest_cases(spark, source, catalog, sink, checkpoint).awaitTermination()
    got = [tuple(r) for r in streams.current_cases(spark, sink).collect()]
    assert want and len(got) == len(want) and set(got) == want
    # A batch written twice, as after a stop between writing and recording it, counts once.
    spark.read.parquet(sink).where(F.col("batch") == 1).write.mode("append").parquet(sink)
    assert {tuple(r) for r in streams.current_cases(spark, sink).collect()} == want


def test_many_small_files_need_few_batches(spark, odd_dir, scratch):
    spark.read.parquet(f"{odd_dir}/release_lines.parquet").repartition(40).write.parquet(f"{scratch}/lines")
    query = streams.start_log_stream(spark, f"{scratch}/lines", f"{scratch}/log", f"{scratch}/checkpoint", files_per_batch=20)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 2
