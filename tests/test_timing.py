"""Queries over time, and last rows of repeated keys, against plain Python over the same tables."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docketry.plans import attributes, timing, wide_table
from docketry.plans.spine import load_spine
from docketry.sources.tables import ORDER_COL, read_table

FOLDERS = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])


def squished(text):
    return None if text is None else " ".join(text.split())


def cleaned(value):
    text = None if value is None else str(value).strip()
    return None if text is None or text.lower() in ("", "na", "n/a", "null", ".") else text


def in_order(spark, base, table):
    return read_table(spark, base, table, with_order=True).orderBy(F.col(ORDER_COL)).drop(ORDER_COL).collect()


@FOLDERS
def test_release_changes(spark, request, folder):
    base = request.getfixturevalue(folder)
    old, new = ({(squished(r.district), r.id): r.asDict() for r in in_order(spark, base, t)} for t in ("prior_cases", "cases"))
    want = {(*k, "removed", None, None, None) for k in old.keys() - new.keys()} | {(*k, "added", None, None, None) for k in new.keys() - old.keys()}
    for k in old.keys() & new.keys():
        for c in old[k]:
            a, b = cleaned(old[k][c]), cleaned(new[k][c])
            if c not in ("district", "id") and a != b:
                want.add((*k, "changed", c, a, b))
    got = [tuple(r) for r in timing.release_changes(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


@FOLDERS
def test_monthly_caseload(spark, request, folder):
    base = request.getfixturevalue(folder)
    as_of, opened = dt.date(2025, 6, 30), {}
    for r in in_order(spark, base, "participants"):
        if r.sys_init_date:
            k = (squished(r.district), r.caseid)
            opened[k] = min(opened.get(k, r.sys_init_date), r.sys_init_date)
    closed = {(squished(r.district), r.id): r.close_date for r in in_order(spark, base, "cases")}
    want = defaultdict(lambda: [0, 0])
    for k, day in opened.items():
        if dt.date(1996, 1, 1) <= day <= as_of:
            want[k[0], day.replace(day=1)][0] += 1
            if closed.get(k) and closed[k] <= as_of:
                want[k[0], max(day, closed[k]).replace(day=1)][1] += 1
    got = timing.monthly_caseload(spark, base).orderBy("district", "month").collect()
    assert {(r.district, r.month): [r.opened, r.closed] for r in got if r.opened or r.closed} == want
    assert len(got) == 354 * len({k[0] for k in want})
    pending = defaultdict(int)
    for r in got:
        pending[r.district] += r.opened - r.closed
        assert r.pending == pending[r.district] and 0 <= r.pending_cohort <= r.pending


@FOLDERS
def test_timeline_and_processing_times(spark, request, folder):
    base = request.getfixturevalue(folder)
    start = {}
    for r in load_spine(spark, base).collect():
        k = (r.district, r.caseid, r.id)
        start[k] = min(start.get(k, r.sys_init_date), r.sys_init_date)
    sentenced = defaultdict(set)
    for r in in_order(spark, base, "sentences"):
        if r.sent_date:
            sentenced[squished(r.district), r.caseid, r.partid].add((r.sent_date, cleaned(r.incar_type)))
    events = defaultdict(list)
    for r in timing.defendant_timeline(spark, base).orderBy("seq").collect():
        events[r.district, r.caseid, r.id].append(r)
    assert events.keys() == start.keys()
    for k, rows in events.items():
        assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
        assert [r.days_since_previous for r in rows] == [None] + [(b.event_date - a.event_date).days for a, b in zip(rows, rows[1:])]
        assert {(r.event_date, r.detail) for r in rows if r.source == "sentences"} == sentenced.get(k, set())
    waits = defaultdict(list)
    for k, day in start.items():
        after = [d for d, _ in sentenced.get(k, ()) if d >= day]
        for district in (k[0], "ALL"):
            waits[district, day.year].append((min(after) - day).days if after else None)
    got = {(r.district, r.year): r for r in timing.processing_times(spark, base).where("milestone = 'sentence'").collect()}
    assert got.keys() == waits.keys()
    for k, days in waits.items():
        reached = sorted(d for d in days if d is not None)
        want = [reached[-(-len(reached) * p // 100) - 1] if reached else None for p in (50, 90)]
        assert [got[k].n_defendants, got[k].n_reached, got[k].median_days, got[k].p90_days] == [len(days), len(reached), *want]


@FOLDERS
def test_last_rows_of_repeated_keys_count(spark, request, folder):
    base = request.getfixturevalue(folder)
    last = {(squished(r.district), r.id): r for r in in_order(spark, base, "cases")}
    spine = sorted((r.participant_id, cleaned(last[r.district, r.caseid].status) or "" if (r.district, r.caseid) in last else "")
                   for r in load_spine(spark, base).collect())
    assert sorted((r.participant_id, r.case_status or "") for r in attributes.case_attributes(spark, base).collect()) == spine
    trim = {c: {} for c in ("judges", "judge_types")}
    for table, key in (("judges", "id"), ("judge_types", "code")):
        for r in in_order(spark, base, table):
            row = {c: None if v is None or v.strip(" ") in ("", "NA") else v.strip(" ") for c, v in r.asDict().items()}
            trim[table][squished(row["district"]), row[key]] = row
    for r in attributes.judge_decode(spark, base).collect():
        judge = trim["judges"].get((squished(r.district), str(r.judgeid))) if r.district and r.judgeid is not None else None
        names = [judge["firstname"], judge["lastname"]] if judge else [None]
        assert r.judge_name == (None if None in names else " ".join(names))
        kind = trim["judge_types"].get((squished(r.district), judge["type"])) if judge and judge["type"] else None
        assert r.judge_type == (kind["description"] if kind else None)


def test_judges_terms_add_up(spark, small_dir):
    rows = timing.judge_sentencing(spark, small_dir).collect()
    assert rows and all(r.difference_days == r.median_days - r.district_median_days and r.n_sentences > 0 for r in rows)
    assert len({(r.district, r.lead_charge, r.judgeid) for r in rows}) == len(rows)


def test_audit_of_columns(spark):
    table = spark.createDataFrame([("a", "", None, "x"), ("b", None, None, None)], "participant_id string, gender string, sent_date string, role string")
    got = {r.col_name: (r.type_ok, r.percent_missing, r.rule_ok) for r in wide_table.audit_columns(table).collect()}
    assert got == {"participant_id": (None, 0.0, True), "gender": (None, 100.0, False), "sent_date": (False, 100.0, False), "role": (None, 50.0, None)}
