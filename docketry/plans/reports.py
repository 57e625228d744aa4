"""Analytic reports over the cohort and audits of the stored tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.clean import clean_lookup_value, normalize_missing, squish
from docketry.operators.aggregate import duplicate_keys
from docketry.operators.history import dated_order, first_last_snapshot
from docketry.operators.joins import harmonize_keys, key_audit
from docketry.plans.attributes import _restrict_to_spine, decoded_assignments
from docketry.plans.cohort import with_statute
from docketry.plans.spine import CUTOFF, load_spine, spine_plan
from docketry.sources.tables import ORDER_COL, read_table


def _defendants(spine: DataFrame) -> DataFrame:
    """Distinct (district, caseid, id) of the spine."""
    return spine.select("district", "caseid", "id").distinct()


def sentence_by_statute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentences of cohort defendants grouped by the normalised lead charge of their case."""
    d = _defendants(spine_plan(spark, base_dir))
    s = read_table(spark, base_dir, "sentences").select(
        squish("district").alias("_sd"), F.col("caseid").alias("_sc"), F.col("partid").alias("_sp"),
        "fine", "incar_months")
    c = with_statute(read_table(spark, base_dir, "cases"), "lead_charge", "_lead").select(
        squish("district").alias("_cd"), F.col("id").alias("_ci"), F.col("_lead").alias("lead_charge"))
    ds = d.join(s, (squish(d["district"]) == s["_sd"]) & (d["caseid"] == s["_sc"]) & (d["id"] == s["_sp"]))
    pairs = ds.join(c, (ds["_sd"] == c["_cd"]) & (ds["caseid"] == c["_ci"]))
    return pairs.groupBy("lead_charge").agg(
        F.count(F.lit(1)).alias("n_sentences"),
        F.count_distinct("district", "caseid", "id").alias("n_defendants"),
        F.avg("incar_months").alias("avg_incar_months"),
        F.avg("fine").alias("avg_fine"))


def disposition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Court dispositions of cohort defendants by district (NULL disposition is its own group)."""
    spine = spine_plan(spark, base_dir)
    ch = _restrict_to_spine(read_table(spark, base_dir, "court_hist"), _defendants(spine), "id")
    return ch.groupBy("district", normalize_missing("disposition").alias("disposition")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("caseid", "id").alias("n_defendants"))


def status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days each cohort defendant spent in each custody status type (exact repeats counted once)."""
    spine = spine_plan(spark, base_dir)
    ds = _restrict_to_spine(read_table(spark, base_dir, "defend_stat"), _defendants(spine), "partid")
    ds = ds.drop("_d").distinct()
    dated = (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
             & (F.col("end_date") >= F.col("start_date")))
    return ds.groupBy("district", "caseid", F.col("partid").alias("id"), "type").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if(dated).alias("dated_periods"),
        F.coalesce(F.sum(F.when(dated, F.datediff("end_date", "start_date"))), F.lit(0))
         .cast("bigint").alias("total_days"))


def custody_location_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-known custody location of each cohort defendant, counted per district."""
    spine = spine_plan(spark, base_dir)
    ds = _restrict_to_spine(read_table(spark, base_dir, "defend_stat", with_order=True),
                            _defendants(spine), "partid")
    snap = first_last_snapshot(ds, ["_d", "caseid", "partid"],
                               {"custody_loc": normalize_missing("custody_loc")},
                               dated_order("start_date", F.col(ORDER_COL)), "n_status")
    last = F.when(F.col("n_status") > 1, F.col("custody_loc_last")).otherwise(F.col("custody_loc_first"))
    return snap.groupBy(F.col("_d").alias("district"), last.alias("custody_loc")).agg(
        F.count(F.lit(1)).alias("n_defendants"))


def judge_caseload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judges ranked (dense, within district) by distinct cohort defendants assigned to them."""
    spine = spine_plan(spark, base_dir)
    decoded = decoded_assignments(spark, base_dir)
    mine = _restrict_to_spine(decoded.filter(F.col("judgeid").isNotNull()), _defendants(spine), "id")
    per_judge = mine.groupBy("unique_judge_id").agg(
        F.first("district").alias("district"), F.max("judge_name").alias("judge_name"),
        F.max("judge_type").alias("judge_type"),
        F.count_distinct("caseid", "id").alias("n_defendants"), F.count(F.lit(1)).alias("n_assignments"))
    w = Window.partitionBy("district").orderBy(F.col("n_defendants").desc())
    return per_judge.withColumn("rank", F.dense_rank().over(w).cast("int"))


def lookup_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignments whose judge is not in the judge lookup, and judge types missing from the type lookup."""
    cj = read_table(spark, base_dir, "court_judge").filter(F.col("judgeid").isNotNull())
    judges = read_table(spark, base_dir, "judges")
    jclean = judges.select(squish(clean_lookup_value("district")).alias("_jd"),
                           clean_lookup_value("id").alias("_jid"), clean_lookup_value("type").alias("type"))
    per_assign = cj.groupBy("district", "judgeid").agg(F.count(F.lit(1)).alias("n_rows"))
    cond = (squish(per_assign["district"]) == jclean["_jd"]) & (per_assign["judgeid"].cast("string") == jclean["_jid"])
    missing_judges = per_assign.join(jclean, cond, "left_anti").select(
        F.lit("judge").alias("kind"), "district", F.col("judgeid").cast("string").alias("code"), "n_rows")
    types = read_table(spark, base_dir, "judge_types").select(
        squish(clean_lookup_value("district")).alias("_td"), clean_lookup_value("code").alias("_tc"))
    per_type = (judges.select(clean_lookup_value("district").alias("district"), clean_lookup_value("type").alias("code"))
                      .filter(F.col("code").isNotNull())
                      .groupBy("district", "code").agg(F.count(F.lit(1)).alias("n_rows")))
    tcond = (squish(per_type["district"]) == types["_td"]) & (per_type["code"] == types["_tc"])
    missing_types = per_type.join(types, tcond, "left_anti").select(
        F.lit("judge_type").alias("kind"), "district", "code", "n_rows")
    return missing_judges.unionByName(missing_types)


# Date columns checked by the range audit, per table.
AUDITED_DATES = {
    "participants": ["sys_init_date"],
    "cases": ["offense_from", "offense_to", "close_date"],
    "sentences": ["sent_date"],
    "court_hist": ["disp_date"],
    "defend_stat": ["start_date", "end_date"],
    "court_judge": ["start_date"],
}


def date_range_audit(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per date column: rows, dates within [1996-01-01, as_of], other dates, and NULLs.

    Each table is scanned once, reading only its date columns.
    """
    hi = F.lit(as_of) if as_of else F.current_date()
    parts = []
    for table, cols in AUDITED_DATES.items():
        df = read_table(spark, base_dir, table).select(*cols)
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(cols):
            ok = F.col(c).between(F.lit(CUTOFF), hi)
            aggs += [F.count_if(ok).alias(f"_p{i}"), F.count_if(F.col(c).isNotNull() & ~ok).alias(f"_f{i}"),
                     F.count_if(F.col(c).isNull()).alias(f"_z{i}")]
        wide = df.agg(*aggs)
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(f"_p{i}").alias("passes"),
                                            F.col(f"_f{i}").alias("fails"), F.col(f"_z{i}").alias("n_null"))
                                   for i, c in enumerate(cols)]))
        parts.append(wide.select(F.lit(table).alias("table_name"), F.col("_n").alias("n_rows"), rows.alias("r"))
                         .select("table_name", "r.col_name", "n_rows", "r.passes", "r.fails", "r.n_null"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_child_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys occurring more than once in the tables expected to hold one row per case or participant."""
    specs = [
        ("cases", F.col("id"), F.lit(None).cast("bigint")),
        ("sentences", F.col("caseid"), F.col("partid")),
        ("prog_cats", F.col("caseid"), F.col("id")),
        ("court_hist", F.col("caseid"), F.col("id")),
    ]
    parts = []
    for table, caseid, pid in specs:
        keyed = read_table(spark, base_dir, table).select("district", caseid.alias("caseid"), pid.alias("id"))
        parts.append(duplicate_keys(keyed, ["district", "caseid", "id"])
                     .select(F.lit(table).alias("table_name"), "district", "caseid", "id", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def join_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-level audit of each guarded join of the defendant table, one row per join."""
    spine = load_spine(spark, base_dir).select("district", "caseid", "id")
    specs = [
        ("case", "cases", ["district", "caseid"], ["district", "id"]),
        ("sentence", "sentences", ["district", "caseid", "id"], ["district", "caseid", "partid"]),
        ("prog_cat", "prog_cats", ["district", "caseid", "id"], ["district", "caseid", "id"]),
        ("court_hist", "court_hist", ["district", "caseid", "id"], ["district", "caseid", "id"]),
    ]
    parts = []
    for name, table, lkeys, rkeys in specs:
        right = read_table(spark, base_dir, table).select(*[F.col(k).alias(f"_r_{k}") for k in rkeys])
        left, right = harmonize_keys(spine.select(*lkeys), right, lkeys, [f"_r_{k}" for k in rkeys])
        parts.append(key_audit(left, right, lkeys, [f"_r_{k}" for k in rkeys])
                     .select(F.lit(name).alias("join_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Expected-result SQL (DuckDB dialect) stating what the reports return, over the tables as views.

def _defendants_sql() -> str:
    from docketry.plans.spine import SPINE_SQL
    return f"(SELECT DISTINCT district, caseid, id FROM ({SPINE_SQL}))"


_SQUISH = "trim(regexp_replace({x}, '[\\s\\x{{A0}}]+', ' ', 'g'))"


def _clean(x: str) -> str:
    from docketry.plans.spine import clean_sql
    return clean_sql(x)


DATE_RANGE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS col_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} BETWEEN DATE '1996-01-01' AND current_date) AS passes, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN DATE '1996-01-01' AND current_date)) AS fails, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
    for t, cols in AUDITED_DATES.items() for c in cols)

DUPLICATE_CHILD_KEYS_SQL = """
SELECT 'cases' AS table_name, district, id AS caseid, CAST(NULL AS BIGINT) AS id, count(*) AS n_rows
FROM cases GROUP BY district, id HAVING count(*) > 1
UNION ALL SELECT 'sentences', district, caseid, partid, count(*) FROM sentences GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'prog_cats', district, caseid, id, count(*) FROM prog_cats GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'court_hist', district, caseid, id, count(*) FROM court_hist GROUP BY ALL HAVING count(*) > 1
"""


def _status_durations_sql() -> str:
    return f"""
SELECT s.district, s.caseid, s.partid AS id, s.type, count(*) AS n_periods,
       count(*) FILTER (WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
         AS dated_periods,
       coalesce(sum(CASE WHEN end_date >= start_date THEN date_diff('day', start_date, end_date) END), 0)
         AS total_days
FROM (SELECT DISTINCT * FROM defend_stat) s
WHERE EXISTS (SELECT 1 FROM {_defendants_sql()} d
              WHERE {_SQUISH.format(x='d.district')} = {_SQUISH.format(x='s.district')}
                AND d.caseid = s.caseid AND d.id = s.partid)
GROUP BY s.district, s.caseid, s.partid, s.type
"""


def _disposition_summary_sql() -> str:
    return f"""
SELECT h.district, {_clean('h.disposition')} AS disposition, count(*) AS n_rows,
       count(DISTINCT (h.caseid, h.id)) AS n_defendants
FROM court_hist h
WHERE EXISTS (SELECT 1 FROM {_defendants_sql()} d
              WHERE {_SQUISH.format(x='d.district')} = {_SQUISH.format(x='h.district')}
                AND d.caseid = h.caseid AND d.id = h.id)
GROUP BY ALL
"""


def _sentence_by_statute_sql() -> str:
    from docketry.plans.cohort import citation_sql
    return f"""
SELECT {citation_sql('k.lead_charge')} AS lead_charge, count(*) AS n_sentences,
       count(DISTINCT (d.district, d.caseid, d.id)) AS n_defendants,
       avg(s.incar_months) AS avg_incar_months, avg(s.fine) AS avg_fine
FROM {_defendants_sql()} d
JOIN sentences s ON {_SQUISH.format(x='s.district')} = {_SQUISH.format(x='d.district')}
                AND s.caseid = d.caseid AND s.partid = d.id
JOIN cases k ON {_SQUISH.format(x='k.district')} = {_SQUISH.format(x='d.district')} AND k.id = d.caseid
GROUP BY 1
"""


STATUS_DURATIONS_SQL = _status_durations_sql()
DISPOSITION_SUMMARY_SQL = _disposition_summary_sql()
SENTENCE_BY_STATUTE_SQL = _sentence_by_statute_sql()


def _lookup(x: str) -> str:
    return f"(CASE WHEN trim({x}) IN ('', 'NA') THEN NULL ELSE trim({x}) END)"


LOOKUP_COVERAGE_SQL = f"""
WITH j AS (SELECT {_SQUISH.format(x=_lookup('district'))} AS district, {_lookup('id')} AS id,
                  {_lookup('type')} AS type, {_lookup('district')} AS raw_district FROM judges),
t AS (SELECT {_SQUISH.format(x=_lookup('district'))} AS district, {_lookup('code')} AS code FROM judge_types),
a AS (SELECT district, judgeid, count(*) AS n_rows FROM court_judge WHERE judgeid IS NOT NULL GROUP BY ALL)
SELECT 'judge' AS kind, a.district, CAST(a.judgeid AS VARCHAR) AS code, a.n_rows FROM a
WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.district = {_SQUISH.format(x='a.district')}
                  AND j.id = CAST(a.judgeid AS VARCHAR))
UNION ALL
SELECT 'judge_type', raw_district, type, count(*) FROM j
WHERE type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t WHERE t.district = {_SQUISH.format(x='j.raw_district')}
                                       AND t.code = j.type)
GROUP BY raw_district, type
"""


def _join_audit_sql() -> str:
    from docketry.plans.spine import SPINE_SQL
    sq = _SQUISH
    parts = []
    for name, table, lkeys, rkeys in (
            ("case", "cases", ("caseid",), ("id",)),
            ("sentence", "sentences", ("caseid", "id"), ("caseid", "partid")),
            ("prog_cat", "prog_cats", ("caseid", "id"), ("caseid", "id")),
            ("court_hist", "court_hist", ("caseid", "id"), ("caseid", "id"))):
        lsel = ", ".join(f"{k} AS k{i}" for i, k in enumerate(lkeys))
        rsel = ", ".join(f"{k} AS k{i}" for i, k in enumerate(rkeys))
        on = " AND ".join(["l.d = r.d"] + [f"l.k{i} = r.k{i}" for i in range(len(lkeys))])
        parts.append(f"""
SELECT '{name}' AS join_name, sum(l.n) AS left_rows,
       coalesce(sum(l.n) FILTER (WHERE r.n IS NOT NULL), 0) AS matched_rows,
       count(*) FILTER (WHERE r.n IS NULL) AS unmatched_keys,
       (SELECT count(*) FROM (SELECT {sq.format(x='district')} AS d, {rsel}, count(*) AS n FROM {table}
                              GROUP BY ALL HAVING count(*) > 1)) AS duplicate_right_keys,
       sum(l.n * greatest(coalesce(r.n, 0), 1)) AS rows_after
FROM (SELECT {sq.format(x='district')} AS d, {lsel}, count(*) AS n FROM ({SPINE_SQL}) GROUP BY ALL) l
LEFT JOIN (SELECT {sq.format(x='district')} AS d, {rsel}, count(*) AS n FROM {table} GROUP BY ALL) r ON {on}""")
    return " UNION ALL ".join(parts)


JOIN_AUDIT_SQL = _join_audit_sql()
