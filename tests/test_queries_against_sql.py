"""Each query with a expected-result SQL statement returns exactly the rows DuckDB computes from it,
on the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from docketry.plans import attributes, cohort, publish, reports, spine
from docketry.operators.joins import JoinGuardError
from tests.helpers import assert_same_rows, duckdb_over

CASES = [
    ("normalize_citations", cohort.normalize_citations, cohort.NORMALIZED_CITATIONS_SQL),
    ("cohort_charge_rows", cohort.cohort_charge_rows, cohort.COHORT_CHARGE_ROWS_SQL),
    ("unmatched_case_keys", cohort.unmatched_case_keys, cohort.UNMATCHED_CASE_KEYS_SQL),
    ("build_spine", spine.build_spine, spine.SPINE_SQL),
    ("validate_spine", spine.validate_spine, spine.VALIDATE_SPINE_SQL),
    ("case_participant_counts", spine.case_participant_counts, spine.CASE_PARTICIPANT_COUNTS_SQL),
    ("cohort_by_district_year", spine.cohort_by_district_year, spine.COHORT_BY_DISTRICT_YEAR_SQL),
    ("key_collisions", spine.key_collisions, spine.KEY_COLLISIONS_SQL),
    ("dedupe_participants", spine.dedupe_participants, spine.DEDUPED_PARTICIPANTS_SQL),
    ("clean_participants", spine.clean_participants, spine.CLEAN_PARTICIPANTS_SQL),
    ("judge_lookup_report", attributes.judge_lookup_report, attributes.JUDGE_LOOKUP_REPORT_SQL),
    ("lookup_coverage", reports.lookup_coverage, reports.LOOKUP_COVERAGE_SQL),
    ("join_audit", reports.join_audit, reports.JOIN_AUDIT_SQL),
    ("redact_tables", publish.redact_tables, publish.REDACTED_PARTICIPANTS_SQL),
    ("date_range_audit", reports.date_range_audit, reports.DATE_RANGE_AUDIT_SQL),
    ("duplicate_child_keys", reports.duplicate_child_keys, reports.DUPLICATE_CHILD_KEYS_SQL),
    ("status_durations", reports.status_durations, reports.STATUS_DURATIONS_SQL),
    ("disposition_summary", reports.disposition_summary, reports.DISPOSITION_SUMMARY_SQL),
    ("sentence_by_statute", reports.sentence_by_statute, reports.SENTENCE_BY_STATUTE_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, base), sql, base)
    assert n >= 0


GUARDED = [
    ("court_history_attributes", attributes.court_history_attributes, attributes.COURT_HISTORY_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,query,sql", GUARDED, ids=[c[0] for c in GUARDED])
def test_guarded_attachment_matches_sql_or_refuses(spark, request, folder, name, query, sql):
    """Where the plain left join keeps the spine's row count the rows agree; where a matched key
    is repeated the guarded job refuses to run."""
    base = request.getfixturevalue(folder)
    con = duckdb_over(base)
    joined = con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
    spine_rows = con.sql(f"SELECT count(*) FROM ({spine.SPINE_SQL})").fetchall()[0][0]
    if joined == spine_rows:
        assert_same_rows(query(spark, base), sql, base)
    else:
        with pytest.raises(JoinGuardError):
            query(spark, base)
