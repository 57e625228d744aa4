"""The monthly refresh: check for a new release, ingest, redact, select the cohort, publish.

State lives in two append-only logs under a state folder: ``steps`` records
each finished step of a release (with the folder it wrote) and ``release_tag``
records the tag of every fully processed release.  A step writes into a fresh
folder and is logged only after its write completed, so a run stopped at any
point leaves no half-step in the log; the next run skips the logged steps of
the same release and redoes the rest.  The release tag is appended only after
every step is logged, so a failed or stopped run leaves the recorded tag
unchanged and the release is retried.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.plans.cohort import write_cohort
from docketry.plans.publish import publish_defendant_table_to, redact_tables_to
from docketry.session import new_run_dir, output_root
from docketry.sources.pages import pending_releases_df
from docketry.sources.release import ingest_release
from docketry.sources.tables import read_table

log = logging.getLogger(__name__)

STEP_SCHEMA = "release_tag string, step string, path string, finished_at string"
TAG_SCHEMA = "release_tag string, recorded_at string"


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a storage fault must not pass for an empty log
        return spark.createDataFrame([], schema)


def recorded_tag(spark: SparkSession, state_dir: str) -> str | None:
    """Tag of the last fully processed release, or None before the first run."""
    rows = (_read_log(spark, f"{state_dir}/release_tag", TAG_SCHEMA)
            .orderBy(F.col("recorded_at").desc()).limit(1).collect())
    return rows[0]["release_tag"] if rows else None


def _append(spark: SparkSession, path: str, row: tuple, schema: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").json(path)


def refresh_steps(spark: SparkSession, base_dir: str) -> list[tuple[str, Callable[[str, dict[str, str]], None]]]:
    """(name, run) of every step; ``run`` gets the folder to write under and the folders of the finished steps.

    The published defendant table masks the redaction policy's columns as it
    reads the tables, the same masking the redaction step writes, so personal
    columns never leave unmasked while rows keep their exact file order.
    """
    return [
        ("ingest", lambda d, _: ingest_release(spark, base_dir, out_root=d).collect()),
        ("redact", lambda d, _: redact_tables_to(spark, base_dir, d)),
        ("cohort", lambda d, _: write_cohort(spark, base_dir, f"{d}/cohort.parquet")),
        ("publish", lambda d, done: publish_defendant_table_to(spark, base_dir, d, spark.read.parquet(f"{done['cohort']}/cohort.parquet"))),
    ]


def monthly_refresh_in(spark: SparkSession, base_dir: str, state_dir: str) -> DataFrame:
    """Process the newest release if it is new, resuming its unfinished steps; return its step log."""
    pages = read_table(spark, base_dir, "release_pages")
    pending = pending_releases_df(pages, recorded_tag(spark, state_dir)).collect()
    steps_path = f"{state_dir}/steps"
    if not pending:
        log.info("no new release")
        return spark.createDataFrame([], STEP_SCHEMA)
    tag = pending[0]["release_tag"]
    done = {r["step"]: r["path"] for r in _read_log(spark, steps_path, STEP_SCHEMA).filter(F.col("release_tag") == tag).collect()}
    for name, run in refresh_steps(spark, base_dir):
        if name in done:
            log.info("%s: %s already done", tag, name)
            continue
        out = new_run_dir(f"{state_dir}/releases/{tag}", name)
        run(out, done)
        done[name] = out
        _append(spark, steps_path, (tag, name, out, _now()), STEP_SCHEMA)
    _append(spark, f"{state_dir}/release_tag", (tag, _now()), TAG_SCHEMA)
    return _read_log(spark, steps_path, STEP_SCHEMA).filter(F.col("release_tag") == tag)


def monthly_refresh(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the refresh with its state in ``state_dir``.

    By default that is one fixed folder per table folder under the session's output root, so
    that a later call resumes a stopped run and knows the releases already done.
    """
    name = hashlib.sha256(base_dir.encode()).hexdigest()[:16]
    return monthly_refresh_in(spark, base_dir, state_dir or f"{output_root(spark)}/refresh-{name}")
