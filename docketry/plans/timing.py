"""How cases and defendants move through time: changes between releases, caseload, waiting times and timelines."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.clean import normalize_missing, squish
from docketry.plans.attributes import SPINE_KEYS, latest_judges, latest_row_attributes
from docketry.plans.cohort import cohort_keys
from docketry.plans.spine import CUTOFF, load_spine, spine_plan
from docketry.session import cut_lineage
from docketry.sources.tables import ORDER_COL, read_table


def _as_text(df: DataFrame, name: str) -> Column:
    """A column as cleaned text; dates read YYYY-MM-DD."""
    return normalize_missing(F.col(name).cast("string"))


def case_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cases added or removed between two case tables in file order, and each value changed.

    Both tables are grouped together by case, so one shuffle finds the last row of either side.
    """
    names = [c for c in after.columns if c not in ("district", "id", ORDER_COL)]

    def rows(df: DataFrame, side: str) -> DataFrame:
        values = F.array(*[_as_text(df, c) for c in names])
        return df.select(squish("district").alias("district"), "id", F.lit(side).alias("side"), F.col(ORDER_COL), values.alias("row"))

    both = rows(before, "before").unionByName(rows(after, "after"))
    last = both.groupBy("district", "id").agg(*[
        F.max_by("row", F.when(F.col("side") == side, F.col(ORDER_COL))).alias(side) for side in ("before", "after")])
    none = F.lit(None).cast("string")

    def change(kind: str, name: Column = none, old: Column = none, new: Column = none) -> Column:
        return F.struct(F.lit(kind).alias("change"), name.alias("col_name"), old.alias("old_value"), new.alias("new_value"))

    changed = F.filter(F.array(*[change("changed", F.lit(c), F.col("before")[i], F.col("after")[i]) for i, c in enumerate(names)]),
                       lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    found = F.when(F.col("before").isNull(), F.array(change("added"))).when(F.col("after").isNull(), F.array(change("removed")))
    return last.select("district", "id", F.explode(found.otherwise(changed)).alias("c")).select("district", "id", "c.*")


def release_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the new release changed in the case table."""
    return case_changes(*[read_table(spark, base_dir, t, with_order=True) for t in ("prior_cases", "cases")])


def monthly_caseload(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Cases opened, closed and pending per district and month, from 1996 to ``as_of``.

    A case opens with its first participant and closes on the date of its latest case row.  Cases are
    counted per month before anything is numbered, so the running totals see one row per month.
    """
    key = squish("district").alias("district")
    opened = (read_table(spark, base_dir, "participants").groupBy(key, "caseid").agg(F.min("sys_init_date").alias("opened"))
              .where(F.col("opened").between(F.lit(CUTOFF), F.lit(as_of))))
    closed = (read_table(spark, base_dir, "cases", with_order=True).groupBy(key, F.col("id").alias("caseid"))
              .agg(F.max_by("close_date", ORDER_COL).alias("closed")))
    cohort = cohort_keys(read_table(spark, base_dir, "charges")).select(key, "caseid").distinct().withColumn("cohort", F.lit(1))
    cases = opened.join(closed, ["district", "caseid"], "left").join(cohort, ["district", "caseid"], "left")
    end = F.when(F.col("closed") <= F.lit(as_of), F.greatest("opened", "closed"))
    events = F.array(F.struct(F.trunc("opened", "month").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")),
                     F.struct(F.trunc(end, "month").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")))
    counts = (cases.select("district", F.coalesce("cohort", F.lit(0)).alias("cohort"), F.explode(events).alias("e")).where("e.month IS NOT NULL")
              .groupBy("district", F.col("e.month").alias("month"))
              .agg(F.sum("e.o").alias("opened"), F.sum("e.c").alias("closed"), F.sum(F.expr("cohort * (e.o - e.c)")).alias("cohort")))
    months = F.sequence(F.lit(CUTOFF), F.trunc(F.lit(as_of), "month"), F.expr("INTERVAL 1 MONTH"))
    empty = counts.select("district").distinct().select(
        "district", F.explode(months).alias("month"), *[F.lit(0).cast("bigint").alias(c) for c in ("opened", "closed", "cohort")])
    every = counts.unionByName(empty).groupBy("district", "month").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "cohort")])
    so_far = Window.partitionBy("district").orderBy("month")
    return every.select("district", "month", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("pending"),
                        F.sum("cohort").over(so_far).alias("pending_cohort"))


# Where each dated event of a defendant is: table, key columns after the district, dates, and the column that details it.
DATED_TABLES = (
    ("cases", ("id",), ("offense_from", "offense_to", "close_date"), None),
    ("sentences", ("caseid", "partid"), ("sent_date",), "incar_type"),
    ("court_hist", ("caseid", "id"), ("disp_date",), "disposition"),
    ("defend_stat", ("caseid", "partid"), ("start_date", "end_date"), "type"),
    ("court_judge", ("caseid", "id"), ("start_date",), "judgeid"),
)
MILESTONES = {("court_hist", "disp_date"): "disposition", ("sentences", "sent_date"): "sentence", ("cases", "close_date"): "closing"}


def dated_events(spark: SparkSession, base_dir: str, defendants: DataFrame, wanted: set[tuple[str, str]] | None = None) -> DataFrame:
    """The columns of ``defendants`` with source, event, event_date and detail of each date in their records."""
    parts = []
    for table, keys, dates, detail in DATED_TABLES:
        dates = [d for d in dates if wanted is None or (table, d) in wanted]
        if not dates:
            continue
        df = read_table(spark, base_dir, table)
        text = _as_text(df, detail) if detail else F.lit(None).cast("string")
        events = F.array(*[F.struct(F.lit(d).alias("event"), F.col(d).alias("event_date")) for d in dates])
        rows = (df.select(squish("district").alias("_d"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                          text.alias("detail"), F.explode(events).alias("_e")).where("_e.event_date IS NOT NULL"))
        match = [squish(defendants["district"]) == rows["_d"], *[defendants[a] == rows[f"_k{i}"] for i, a in enumerate(("caseid", "id")[:len(keys)])]]
        parts.append(defendants.join(rows, match).select(*defendants.columns, F.lit(table).alias("source"), "_e.event", "_e.event_date", "detail"))
    return reduce(DataFrame.unionByName, parts)


def milestone_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort defendant's start and, per milestone, the first date on or after it; NULL if never reached."""
    defendants = load_spine(spark, base_dir).groupBy(*SPINE_KEYS).agg(F.min("sys_init_date").alias("start"))
    names = F.create_map(*[F.lit(x) for (t, c), name in MILESTONES.items() for x in (f"{t}.{c}", name)])
    reached = (dated_events(spark, base_dir, defendants, set(MILESTONES)).where("event_date >= start")
               .select(*defendants.columns, names[F.concat_ws(".", "source", "event")].alias("milestone"), "event_date"))
    every = defendants.select("*", F.explode(F.array(*[F.lit(m) for m in MILESTONES.values()])).alias("milestone"),
                              F.lit(None).cast("date").alias("event_date"))
    return every.unionByName(reached).groupBy(*defendants.columns, "milestone").agg(F.min("event_date").alias("event_date"))


def processing_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from a cohort defendant's start to disposition, sentence and closing, by district and year.

    The percentiles are read off the counts per number of days, so no group's values are gathered.
    """
    first = milestone_dates(spark, base_dir)
    group = ["district", "year", "milestone"]
    counts = (first.select(F.explode(F.array("district", F.lit("ALL"))).alias("district"), F.year("start").alias("year"), "milestone",
                           F.datediff("event_date", "start").alias("days"))
              .groupBy(*group, "days").agg(F.count("*").alias("n")))
    n = F.when(F.col("days").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy(*group)
    ranked = counts.withColumns({"upto": F.sum(n).over(whole.orderBy("days")), "all": F.sum(n).over(whole)})

    def days_of(share: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * share, F.col("days")))

    return ranked.groupBy(*group).agg(F.sum("n").alias("n_defendants"), F.sum(n).alias("n_reached"),
                                      days_of(50).alias("median_days"), days_of(90).alias("p90_days"))


def waiting_time_curves(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """The chance that a cohort defendant still waits for a milestone after so many days, by district.

    The Kaplan-Meier estimate lets defendants who still wait at ``as_of`` count for as long as they
    have waited; leaving them out would make the waits look shorter.  Defendants are counted per
    number of days first, so a group's running product sees at most one row per day.
    """
    wait = milestone_dates(spark, base_dir).where(F.col("start") <= F.lit(as_of)).withColumn("reached", F.coalesce(F.col("event_date") <= F.lit(as_of), F.lit(False)))
    days = F.datediff(F.when(F.col("reached"), F.col("event_date")).otherwise(F.lit(as_of)), "start")
    group = ["district", "milestone"]
    counts = (wait.select(F.explode(F.array("district", F.lit("ALL"))).alias("district"), "milestone", days.alias("days"), "reached")
              .groupBy(*group, "days").agg(F.count("*").alias("n"), F.count_if("reached").alias("n_reached")))
    from_here = Window.partitionBy(*group).orderBy(F.desc("days"))
    upto = Window.partitionBy(*group).orderBy("days")
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(from_here)).where("n_reached > 0")
    return at_risk.select(*group, "days", "n_at_risk", "n_reached", F.product(1 - F.col("n_reached") / F.col("n_at_risk")).over(upto).alias("still_waiting"))


def defendant_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dated event of each cohort defendant in order, equal events once."""
    spine = load_spine(spark, base_dir)
    events = dated_events(spark, base_dir, spine.select(*SPINE_KEYS).distinct())
    started = spine.where("sys_init_date IS NOT NULL").select(
        *SPINE_KEYS, F.lit("participants").alias("source"), F.lit("sys_init_date").alias("event"),
        F.col("sys_init_date").alias("event_date"), F.lit(None).cast("string").alias("detail"))
    order = Window.partitionBy(*SPINE_KEYS).orderBy("event_date", "source", "event", F.col("detail").asc_nulls_last())
    return events.unionByName(started).distinct().select(
        *SPINE_KEYS, F.row_number().over(order).alias("seq"), "event_date", "source", "event", "detail",
        F.datediff("event_date", F.lag("event_date").over(order)).alias("days_since_previous"))


def judge_sentencing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median prison term of each judge beside the district's for the same lead charge."""
    parts = ("incar_years", "incar_months", "incar_days")
    years, months, days = (F.coalesce(F.col(c), F.lit(0.0)) for c in parts)
    sentences = (latest_row_attributes(spark, base_dir).where(F.col("sent_date").isNotNull() & F.coalesce(*parts).isNotNull())
                 .select(*SPINE_KEYS, "lead_charge", "sent_date", (years * 365 + months * 30 + days).alias("term")).distinct())
    assigned = read_table(spark, base_dir, "court_judge").where("judgeid IS NOT NULL").select(
        squish("district").alias("_d"), F.col("caseid").alias("_c"), F.col("id").alias("_i"), "judgeid", "start_date")
    match = ((squish(sentences["district"]) == assigned["_d"]) & (sentences["caseid"] == assigned["_c"]) & (sentences["id"] == assigned["_i"])
             & (assigned["start_date"] <= sentences["sent_date"]))
    judged = (sentences.join(assigned, match).groupBy(*sentences.columns)
              .agg(F.max(F.struct("start_date", "judgeid")).alias("last")).withColumn("judgeid", F.col("last.judgeid")))
    # Terms are counted per value first; the running counts then give both medians.
    counts = cut_lineage(judged.groupBy("district", "lead_charge", "judgeid", "term").agg(F.count("*").alias("n")), "judge-terms")

    def medians(keys: list[str], name: str) -> DataFrame:
        per = counts.groupBy(*keys, "term").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*keys)
        per = per.withColumns({"upto": F.sum("n").over(group.orderBy("term")), "all": F.sum("n").over(group)})
        return per.groupBy(*keys).agg(F.sum("n").alias("n_sentences"), F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("term"))).alias(name))

    mine = medians(["district", "lead_charge", "judgeid"], "median_days")
    whole = medians(["district", "lead_charge"], "district_median_days").select(
        F.col("district").alias("_wd"), F.col("lead_charge").alias("_wl"), "district_median_days")
    judges = latest_judges(*[read_table(spark, base_dir, t, with_order=True) for t in ("judges", "judge_types")])
    out = (mine.join(whole, (mine["district"] == whole["_wd"]) & mine["lead_charge"].eqNullSafe(whole["_wl"]))
           .join(judges, (squish(mine["district"]) == judges["_jd"]) & (mine["judgeid"].cast("string") == judges["_jid"]), "left"))
    return out.select("district", "lead_charge", "judgeid", "judge_name", "n_sentences", "median_days", "district_median_days",
                      (F.col("median_days") - F.col("district_median_days")).alias("difference_days"))
