"""When defendants were in custody, and which custody status held on the days that matter."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.clean import normalize_missing, squish
from docketry.plans.attributes import SPINE_KEYS
from docketry.plans.spine import spine_plan
from docketry.plans.timing import milestone_dates
from docketry.sources.tables import ORDER_COL, read_table

IN_CUSTODY = ("CUST", "DET")
STATUS_KEYS = ("_d", "_c", "_i")


def dated_statuses(defend_stat: DataFrame) -> DataFrame:
    """Statuses that have a start and don't end before it, keyed by squished district, case and participant."""
    keys = [c.alias(k) for c, k in zip((squish("district"), F.col("caseid"), F.col("partid")), STATUS_KEYS)]
    return (defend_stat.where("start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)")
            .select(*keys, *[c for c in defend_stat.columns if c not in ("district", "caseid", "partid")]))


def merge_periods(periods: DataFrame, keys: Sequence[str], start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Merge each key's periods that overlap or touch: one row per merged period, numbered by date in ``spell``.

    Give at most one period per key and start, so that a key's rows are bounded by the days there are.
    """
    in_order = Window.partitionBy(*keys).orderBy(start)
    apart = F.col(start) > F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = periods.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("spell", F.sum("_new").over(in_order).cast("int"))
    return numbered.groupBy(*keys, "spell").agg(F.min(start).alias(start), F.max(end).alias(end))


def spells_df(statuses: DataFrame, as_of: dt.date, types: Sequence[str] = IN_CUSTODY) -> DataFrame:
    """Custody spells of every key of ``dated_statuses``.

    All statuses of a key that start on one day become one row, by an aggregation that Spark
    starts before the shuffle; however often rows repeat, a history is at most a row per day.
    """
    held = normalize_missing("type").isin(*types)
    per_day = statuses.where(F.col("start_date") <= F.lit(as_of)).groupBy(*STATUS_KEYS, "start_date").agg(
        F.max(F.when(held, F.col("end_date"))).alias("end_date"), F.bool_or(held & F.col("end_date").isNull()).alias("open"))
    later = F.coalesce(F.lead("start_date").over(Window.partitionBy(*STATUS_KEYS).orderBy("start_date")), F.lit(as_of))
    # greatest() passes over NULL: the end of open custody, or of dated custody, or of neither.
    until = F.least(F.greatest(F.col("end_date"), F.when(F.col("open"), later)), F.lit(as_of))
    return merge_periods(per_day.withColumn("end_date", F.when(F.col("end_date").isNotNull() | F.col("open"), until)).where("end_date IS NOT NULL"), STATUS_KEYS)


def custody_spells(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 6, 30), types: Sequence[str] = IN_CUSTODY) -> DataFrame:
    """Each cohort defendant's times in custody, overlapping records merged, so that no day counts twice.

    A status without an end lasts until the defendant's next later start, or ``as_of``.
    """
    defendants = spine_plan(spark, base_dir).select(*SPINE_KEYS).distinct().withColumn("_sd", squish("district"))
    spells = spells_df(dated_statuses(read_table(spark, base_dir, "defend_stat")), as_of, types)
    match = [defendants[a] == spells[b] for a, b in zip(("_sd", "caseid", "id"), STATUS_KEYS)]
    return defendants.join(spells, match).select(*SPINE_KEYS, "spell", "start_date", "end_date", F.datediff("end_date", "start_date").alias("days"))


def statuses_on(events: DataFrame, statuses: DataFrame, day: str = "event_date") -> DataFrame:
    """The rows of ``events`` (with district, caseid, id) with the status in force on ``day``, NULLs without one.

    Of several in force the latest start counts, then the last in file order.  A status without an
    end is in force until the next later start, that day included: only the latest open one can be,
    and only if no other status starts between it and the day.  One aggregation finds all of this,
    so no history is sorted or gathered.
    """
    fields = {"type": normalize_missing("type"), "custody_loc": normalize_missing("custody_loc"), "deten_reason": normalize_missing("deten_reason")}
    right = statuses.select(*STATUS_KEYS, F.struct("start_date", F.col(ORDER_COL).alias("place"), *[c.alias(n) for n, c in fields.items()]).alias("status"),
                            "start_date", "end_date")
    match = [squish(events["district"]) == right["_d"], events["caseid"] == right["_c"], events["id"] == right["_i"], right["start_date"] <= events[day]]
    last = events.join(right, match, "left").groupBy(*events.columns).agg(
        F.max(F.when(F.col("end_date") >= F.col(day), F.col("status"))).alias("closed"),
        F.max(F.when(F.col("end_date").isNull(), F.col("status"))).alias("open"),
        F.max(F.when(F.col("start_date") < F.col(day), F.col("start_date"))).alias("before"))
    still_open = F.when(F.col("before").isNull() | (F.col("open.start_date") >= F.col("before")), F.col("open"))
    return (last.withColumn("_s", F.greatest("closed", still_open))
            .select(*events.columns, *[F.col(f"_s.{c}").alias(c) for c in (*fields, "start_date")], F.datediff(day, "_s.start_date").alias("days_in_status")))


def status_at_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each cohort defendant was detained, on bond or free on the day of disposition and of sentence."""
    reached = milestone_dates(spark, base_dir).where("event_date IS NOT NULL AND milestone IN ('disposition', 'sentence')")
    events = reached.select(*SPINE_KEYS, "milestone", "event_date")
    return statuses_on(events, dated_statuses(read_table(spark, base_dir, "defend_stat", with_order=True)))
