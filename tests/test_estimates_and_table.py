"""Estimating queries against exact counts, and the defendant table against its parts."""

import pytest
from pyspark.sql import functions as F

from docketry.plans import cohort, spine, wide_table
from tests.helpers import duckdb_over


def test_statute_frequency_within_two_percent(spark, odd_dir, small_dir):
    for base in (small_dir, odd_dir):
        con = duckdb_over(base)
        statute = cohort.citation_sql("charge")
        exact = dict(con.sql(f"SELECT {statute} AS s, count(DISTINCT (district, caseid)) FROM charges "
                             f"WHERE charge IS NOT NULL GROUP BY s").fetchall())
        total = con.sql("SELECT count(DISTINCT (district, caseid)) FROM charges").fetchall()[0][0]
        got = {r["statute"]: r["n_cases"] for r in cohort.approx_statute_frequency(spark, base).collect()}
        for s, n in exact.items():
            if s is None:
                continue
            if n >= 0.001 * total:
                assert s in got and abs(got[s] - n) <= 0.02 * n
            if n < 0.0005 * total:
                assert s not in got


def test_defendants_by_district_within_five_percent(spark, small_dir):
    exact = {r["district"]: r["n"] for r in spine.build_spine(spark, small_dir)
             .groupBy("district").agg(F.count_distinct("caseid", "id").alias("n")).collect()}
    got = {r["district"]: r["n_defendants"] for r in spine.approx_defendants_by_district(spark, small_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_defendant_table_keeps_the_spine_and_its_columns(spark, odd_dir):
    wide, report = wide_table.build_wide_table_df(spark, odd_dir)
    sp = spine.build_spine(spark, odd_dir)
    assert wide.columns == list(wide_table.WIDE_COLUMNS) and len(wide.columns) == 59
    assert wide.count() == sp.count()
    shared = [c for c in spine.SPINE_COLUMNS if c in wide.columns]
    assert len(shared) == 14
    assert sorted(map(tuple, wide.select(*shared).collect()), key=repr) == \
        sorted(map(tuple, sp.select(*shared).collect()), key=repr)
    rules = {r["rule"] for r in report.collect()}
    assert "districts_93" in rules and "unique_case_participant" in rules


def test_defendant_table_rules_stop_the_build_only_when_asked(spark, odd_dir):
    from docketry.operators.quality import RuleViolation

    _, report = wide_table.build_wide_table_df(spark, odd_dir)
    rows = report.collect()
    assert all(r["passes"] + r["fails"] + r["n_null"] == r["items"] for r in rows)
    failed = [r["rule"] for r in rows if r["fails"] > 0]
    if failed:
        with pytest.raises(RuleViolation) as err:
            wide_table.build_wide_table_df(spark, odd_dir, stop_on_rule_failure=True)
        assert all(rule in str(err.value) for rule in failed)
    else:
        wide_table.build_wide_table_df(spark, odd_dir, stop_on_rule_failure=True)
