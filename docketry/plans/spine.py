"""The defendant spine: cohort defendants since 1996, one row per kept participant row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.clean import clean_strings
from docketry.functions.keys import display_key
from docketry.operators import quality as Q
from docketry.operators.aggregate import missing_profile
from docketry.plans.cohort import cohort_keys
from docketry.session import cut_lineage
from docketry.sources.tables import read_table

CUTOFF = dt.date(1996, 1, 1)
# Roles kept in the spine: any role containing D, except juveniles and these two codes.
DEFENDANT_MARK = "D"
EXCLUDED_ROLES = ("DJ", "VD")
SPINE_COLUMNS = ("participant_id", "case_id", "district", "caseid", "id", "agency", "sys_init_date",
                 "participant_type", "role", "gender", "country", "home_city", "home_county",
                 "crim_hist", "home_zipcode", "n_participants")
PARTICIPANT_KEYS = ("district", "caseid", "id")


def is_defendant(role: Column) -> Column:
    """Role as stored contains 'D' and is neither 'DJ' nor 'VD' (case-sensitive; NULL drops)."""
    return role.contains(DEFENDANT_MARK) & ~role.isin(*EXCLUDED_ROLES)


def spine_df(participants: DataFrame, cohort: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The spine as a lazy plan.

    Row filters run first and reach the Parquet scan; the cohort restriction is
    a semi join that AQE turns into a broadcast only once it has measured the
    cohort keys.  The per-case defendant count is an aggregate joined back on
    the case key, which AQE can split when one case is very large.  ``extra``
    names further columns of the participants to keep as they are.
    """
    kept = (participants
            .filter(F.col("sys_init_date") >= F.lit(CUTOFF))
            .filter(is_defendant(F.col("role")))
            .join(cohort, ["district", "caseid"], "left_semi"))
    per_case = kept.groupBy("district", "caseid").agg(F.count_distinct("id").alias("n_participants"))
    keyed = (kept.join(per_case, ["district", "caseid"])
                 .withColumn("case_id", display_key("district", "caseid"))
                 .withColumn("participant_id", display_key("district", "caseid", "id"))
                 .withColumnRenamed("type", "participant_type"))
    cleaned = clean_strings(keyed.select(*SPINE_COLUMNS, *extra),
                            [c for c in SPINE_COLUMNS if c not in ("participant_id", "case_id")])
    return cleaned.withColumn("n_participants", F.col("n_participants").cast("bigint"))


def spine_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spine as a lazy plan over the tables, for queries that read it once."""
    participants = read_table(spark, base_dir, "participants")
    charges = read_table(spark, base_dir, "charges")
    return spine_df(participants, cohort_keys(charges))


def load_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spine, materialised in the checkpoint folder so later joins and checks reuse it."""
    return cut_lineage(spine_plan(spark, base_dir), "spine")


def build_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_spine(spark, base_dir)


def spine_rules(as_of: dt.date | None = None) -> list[Q.Rule]:
    as_of_col = F.lit(as_of) if as_of else F.current_date()
    return [
        Q.not_null("participant_id"), Q.not_null("case_id"), Q.not_null("district"),
        Q.not_null("sys_init_date"),
        Q.distinct_count_is("district", 93, "districts_93"),
        Q.in_range("sys_init_date", F.lit(CUTOFF), as_of_col, "init_date_range"),
    ]


def spine_report(spine: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Row and table rules in one aggregation, plus the two group rules from key-level aggregates."""
    return (Q.validate(spine, spine_rules(as_of))
            .unionByName(Q.unique_rule(spine, ["participant_id"], "participant_unique"))
            .unionByName(Q.group_count_rule(spine, ["district", "caseid"], "id", "n_participants",
                                            "count_matches")))


def validate_spine(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                   stop: bool = False) -> DataFrame:
    """The spine's rule report; with ``stop`` the job stops listing every failed rule."""
    report = spine_report(load_spine(spark, base_dir), as_of)
    return Q.enforce(report, "spine") if stop else report


def spine_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_profile(spine_plan(spark, base_dir))


def case_participant_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    spine = spine_plan(spark, base_dir)
    return spine.groupBy("district", "caseid").agg(
        F.count_distinct("id").cast("bigint").alias("n_participants"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def cohort_by_district_year(spark: SparkSession, base_dir: str) -> DataFrame:
    spine = spine_plan(spark, base_dir)
    return spine.groupBy("district", F.year("sys_init_date").alias("year")).agg(
        F.count_distinct("caseid").cast("bigint").alias("n_cases"),
        F.count_distinct("caseid", "id").cast("bigint").alias("n_defendants"))


def approx_defendants_by_district(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """HLL-sketch estimate of distinct defendants per district (about 0.8% relative error at
    ``lg_k`` 14); sketches merge map-side, so the hot district is never gathered in one task."""
    spine = spine_plan(spark, base_dir)
    key = F.concat_ws("\u0001", F.col("caseid").cast("string"), F.col("id").cast("string"))
    return spine.groupBy("district").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("bigint").alias("n_defendants"))


def key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display participant ids that more than one distinct (district, caseid, id) prints as."""
    participants = read_table(spark, base_dir, "participants").select(*PARTICIPANT_KEYS).distinct()
    return (participants.groupBy(display_key(*PARTICIPANT_KEYS).alias("participant_id"))
                        .agg(F.count(F.lit(1)).alias("n_keys"))
                        .filter(F.col("n_keys") > 1))


def dedupe_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct participant rows (NULL equal to NULL, strings compared exactly) with their copy count.

    Grouping by every column is a hash aggregation with map-side combine, so
    the copies of a very frequent row are counted before they are shuffled.
    """
    participants = read_table(spark, base_dir, "participants")
    cols = participants.columns
    return participants.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).select(*cols, "n_copies")


def clean_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_strings(read_table(spark, base_dir, "participants"))


# Expected-result SQL (DuckDB dialect) stating what the spine queries return, over the tables as views.

_SPACE = "[\\s\\x{A0}\\x{85}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def clean_sql(x: str) -> str:
    """SQL text of the missing-value cleaning of a string expression."""
    t = f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    return f"(CASE WHEN lower({t}) IN ('', 'na', 'n/a', 'null', '.') THEN NULL ELSE {t} END)"


def _spine_sql() -> str:
    from docketry.plans.cohort import CODE_LIST_SQL, citation_sql
    out = []
    for name in SPINE_COLUMNS:
        if name == "participant_id":
            out.append("k.district || CAST(k.caseid AS VARCHAR) || CAST(k.id AS VARCHAR) AS participant_id")
        elif name == "case_id":
            out.append("k.district || CAST(k.caseid AS VARCHAR) AS case_id")
        elif name in ("caseid", "id", "sys_init_date"):
            out.append(f"k.{name}")
        elif name == "n_participants":
            out.append("n.n_participants")
        else:
            source = "type" if name == "participant_type" else name
            out.append(f"{clean_sql('k.' + source)} AS {name}")
    return f"""
WITH cohort AS (SELECT DISTINCT district, caseid FROM charges WHERE {citation_sql('charge')} IN {CODE_LIST_SQL}),
kept AS (SELECT p.* FROM participants p
         WHERE p.sys_init_date >= DATE '1996-01-01' AND strpos(p.role, 'D') > 0 AND p.role NOT IN ('DJ', 'VD')
           AND EXISTS (SELECT 1 FROM cohort c WHERE c.district = p.district AND c.caseid = p.caseid)),
counts AS (SELECT district, caseid, count(DISTINCT id) AS n_participants FROM kept GROUP BY district, caseid)
SELECT {", ".join(out)}
FROM kept k JOIN counts n ON n.district = k.district AND n.caseid = k.caseid
"""


SPINE_SQL = _spine_sql()

CASE_PARTICIPANT_COUNTS_SQL = f"""
SELECT district, caseid, count(DISTINCT id) AS n_participants, count(*) AS n_rows FROM ({SPINE_SQL})
GROUP BY district, caseid
"""

COHORT_BY_DISTRICT_YEAR_SQL = f"""
SELECT district, CAST(year(sys_init_date) AS INTEGER) AS year, count(DISTINCT caseid) AS n_cases,
       count(DISTINCT (caseid, id)) AS n_defendants
FROM ({SPINE_SQL}) GROUP BY district, year(sys_init_date)
"""

KEY_COLLISIONS_SQL = """
SELECT participant_id, count(*) AS n_keys
FROM (SELECT DISTINCT district, caseid, id, district || CAST(caseid AS VARCHAR) || CAST(id AS VARCHAR) AS participant_id
      FROM participants)
GROUP BY participant_id HAVING count(*) > 1
"""

DEDUPED_PARTICIPANTS_SQL = """
SELECT district, caseid, id, agency, sys_init_date, type, role, gender, country, home_city, home_county, crim_hist,
       home_zipcode, employer_desc, cats_asset_id, off_city, count(*) AS n_copies
FROM participants GROUP BY ALL
"""

CLEAN_PARTICIPANTS_SQL = "SELECT district, caseid, id, " + ", ".join(
    f"{clean_sql(c)} AS {c}" if c != "sys_init_date" else c
    for c in ("agency", "sys_init_date", "type", "role", "gender", "country", "home_city", "home_county",
              "crim_hist", "home_zipcode", "employer_desc", "cats_asset_id", "off_city")) + " FROM participants"
CLEAN_PARTICIPANTS_SQL = CLEAN_PARTICIPANTS_SQL.replace("SELECT district,", f"SELECT {clean_sql('district')} AS district,", 1)

VALIDATE_SPINE_SQL = f"""
WITH s AS ({SPINE_SQL}),
ids AS (SELECT participant_id, count(*) AS n FROM s GROUP BY participant_id),
cases AS (SELECT district, caseid, count(DISTINCT id) AS d FROM s GROUP BY district, caseid)
SELECT 'not_null_participant_id' AS rule, count(*) AS items, count(participant_id) AS passes,
       count(*) - count(participant_id) AS fails, 0 AS n_null FROM s
UNION ALL SELECT 'not_null_case_id', count(*), count(case_id), count(*) - count(case_id), 0 FROM s
UNION ALL SELECT 'not_null_district', count(*), count(district), count(*) - count(district), 0 FROM s
UNION ALL SELECT 'not_null_sys_init_date', count(*), count(sys_init_date), count(*) - count(sys_init_date), 0 FROM s
UNION ALL SELECT 'districts_93', 1,
       CASE WHEN count(DISTINCT district) + max(CASE WHEN district IS NULL THEN 1 ELSE 0 END) = 93 THEN 1 ELSE 0 END,
       CASE WHEN count(DISTINCT district) + max(CASE WHEN district IS NULL THEN 1 ELSE 0 END) = 93 THEN 0 ELSE 1 END,
       0 FROM s
UNION ALL SELECT 'init_date_range', count(*),
       count(*) FILTER (WHERE sys_init_date BETWEEN DATE '1996-01-01' AND current_date),
       count(*) FILTER (WHERE NOT (sys_init_date BETWEEN DATE '1996-01-01' AND current_date)),
       count(*) FILTER (WHERE sys_init_date IS NULL) FROM s
UNION ALL SELECT 'participant_unique', sum(n), coalesce(sum(n) FILTER (WHERE participant_id IS NOT NULL AND n = 1), 0),
       coalesce(sum(n) FILTER (WHERE participant_id IS NOT NULL AND n > 1), 0),
       coalesce(sum(n) FILTER (WHERE participant_id IS NULL), 0) FROM ids
UNION ALL SELECT 'count_matches', count(*), count(*) FILTER (WHERE s.n_participants = c.d),
       count(*) FILTER (WHERE s.n_participants <> c.d), count(*) FILTER (WHERE s.n_participants IS NULL)
FROM s JOIN cases c ON c.district IS NOT DISTINCT FROM s.district AND c.caseid = s.caseid
"""
