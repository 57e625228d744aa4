"""The monthly refresh: masked publication, resuming after a stop, and no rerun of a recorded release."""

from pyspark.sql import functions as F

from docketry.plans import publish, refresh
from docketry.sources.feather import read_feather_shards

MASKED = ("home_city", "home_county", "home_zipcode", "court_number")


def published_rows(spark, publish_dir):
    files = [r["file"] for r in spark.read.parquet(f"{publish_dir}/manifest.parquet").collect()]
    return read_feather_shards(spark, f"{publish_dir}/shards", files=files)


def assert_masked(shards):
    for c in MASKED:
        values = {r[0] for r in shards.select(c).distinct().collect()} - {None}
        assert values <= {"*"}, (c, sorted(values)[:5])
    names = {r[0] for r in shards.select(F.explode(F.split("judge_list", ", "))).distinct().collect()}
    names |= {r[0] for r in shards.select("judge_name_first").distinct().collect()}
    assert names - {None, ""} <= {"* *"}, sorted(names - {None, ""})[:5]


def test_refresh_publishes_masked_columns_and_resumes(spark, small_dir, scratch):
    state = f"{scratch}/state"
    steps = {r["step"]: r["path"] for r in refresh.monthly_refresh(spark, small_dir, state).collect()}
    assert set(steps) == {"ingest", "redact", "cohort", "publish"}
    shards = published_rows(spark, steps["publish"])
    assert shards.count() > 0
    assert_masked(shards)
    # The release is recorded, so a second run finds nothing to do.
    assert refresh.monthly_refresh(spark, small_dir, state).count() == 0

    # A run stopped after ingesting and masking resumes with the remaining steps only.
    stopped = f"{scratch}/stopped"
    tag = refresh.pending_releases_df(refresh.read_table(spark, small_dir, "release_pages"), None).first()[0]
    masked_dir = f"{stopped}/masked"
    publish.redact_tables_to(spark, small_dir, masked_dir)
    for step, path in (("ingest", f"{stopped}/ingested"), ("redact", masked_dir)):
        refresh._append(spark, f"{stopped}/steps", (tag, step, path, refresh._now()), refresh.STEP_SCHEMA)
    resumed = refresh.monthly_refresh(spark, small_dir, stopped).collect()
    assert sorted(r["step"] for r in resumed) == ["cohort", "ingest", "publish", "redact"]
    publish_dir = [r["path"] for r in resumed if r["step"] == "publish"][0]
    assert_masked(published_rows(spark, publish_dir))


def test_published_table_is_masked_without_a_redaction_step(spark, small_dir, scratch):
    out = f"{scratch}/published"
    manifest = publish.publish_defendant_table_to(spark, small_dir, out).collect()
    assert sum(r["n_rows"] for r in manifest) > 0
    assert_masked(published_rows(spark, out))
