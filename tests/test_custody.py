"""Custody, waiting times and statute overlaps against plain Python over the same tables."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from test_timing import FOLDERS, cleaned, in_order, squished

from docketry.functions.citations import IMMIGRATION_CODES
from docketry.plans import cohort, custody, statutes, timing
from docketry.plans.spine import load_spine

AS_OF = dt.date(2025, 6, 30)


def statuses_of(spark, base):
    """Per squished key, the valid statuses in file order: (start, end, next later start, row)."""
    held = defaultdict(list)
    for r in in_order(spark, base, "defend_stat"):
        if r.start_date and (r.end_date is None or r.end_date >= r.start_date):
            held[squished(r.district), r.caseid, r.partid].append(r)
    return {k: [(r.start_date, r.end_date, min((o.start_date for o in rows if o.start_date > r.start_date), default=None), r) for r in rows]
            for k, rows in held.items()}


@FOLDERS
def test_custody_spells(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = set()
    statuses = statuses_of(spark, base)
    for k in {(r.district, r.caseid, r.id) for r in load_spine(spark, base).collect()}:
        periods = []
        for start, end, _, r in statuses.get((squished(k[0]), *k[1:]), ()):
            later = min((s for s, *_ in statuses[squished(k[0]), *k[1:]] if start < s <= AS_OF), default=AS_OF)
            if start <= AS_OF and cleaned(r.type) in ("CUST", "DET"):
                periods.append((start, min(end or later, AS_OF)))
        spells = []
        for start, end in sorted(periods):
            if spells and start <= spells[-1][1]:
                spells[-1][1] = max(spells[-1][1], end)
            else:
                spells.append([start, end])
        want |= {(*k, n, a, b, (b - a).days) for n, (a, b) in enumerate(spells, 1)}
    got = [tuple(r) for r in custody.custody_spells(spark, base).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_long_overlapping_history_is_one_spell(spark):
    day = dt.date(2001, 1, 1)
    # Made up: one defendant with 30,000 rows over 300 days, each period reaching into the next.
    rows = [("TXS", 1, 1, "CUST", day + dt.timedelta(k % 300), day + dt.timedelta(k % 300 + 1)) for k in range(30_000)]
    rows += [("TXS", 1, 1, " DET ", dt.date(2003, 1, 1), None), ("TXS", 1, 1, "BOND", dt.date(2003, 2, 1), None)]
    table = spark.createDataFrame(rows, "district string, caseid long, partid long, type string, start_date date, end_date date")
    got = custody.spells_df(custody.dated_statuses(table), AS_OF).orderBy("spell").select("spell", "start_date", "end_date").collect()
    assert [tuple(r) for r in got] == [(1, day, day + dt.timedelta(300)), (2, dt.date(2003, 1, 1), dt.date(2003, 2, 1))]


def milestones_of(spark, base):
    return [r for r in timing.milestone_dates(spark, base).collect()]


@FOLDERS
def test_status_at_event(spark, request, folder):
    base = request.getfixturevalue(folder)
    statuses, want = statuses_of(spark, base), []
    for r in milestones_of(spark, base):
        if r.event_date is None or r.milestone == "closing":
            continue
        best = None
        for start, end, later, s in statuses.get((squished(r.district), r.caseid, r.id), ()):
            until = end or later or dt.date.max
            if start <= r.event_date <= until and (best is None or start >= best.start_date):
                best = s
        status = (cleaned(best.type), cleaned(best.custody_loc), cleaned(best.deten_reason), best.start_date, (r.event_date - best.start_date).days) if best else (None,) * 5
        want.append((r.district, r.caseid, r.id, r.milestone, r.event_date, *status))
    got = [tuple(r) for r in custody.status_at_event(spark, base).collect()]
    assert want and sorted(map(repr, got)) == sorted(map(repr, want))


@FOLDERS
def test_waiting_time_curves(spark, request, folder):
    base = request.getfixturevalue(folder)
    waits = defaultdict(list)
    for r in milestones_of(spark, base):
        if r.start <= AS_OF:
            reached = r.event_date is not None and r.event_date <= AS_OF
            for district in (r.district, "ALL"):
                waits[district, r.milestone].append((((r.event_date if reached else AS_OF) - r.start).days, reached))
    want = {}
    for k, rows in waits.items():
        chance = 1.0
        for days in sorted({d for d, reached in rows if reached}):
            n, hit = sum(d >= days for d, _ in rows), sum(d == days and reached for d, reached in rows)
            chance *= 1 - hit / n
            want[*k, days] = (n, hit, pytest.approx(chance))
    got = {(r.district, r.milestone, r.days): (r.n_at_risk, r.n_reached, r.still_waiting) for r in timing.waiting_time_curves(spark, base).collect()}
    assert want and got == want


@FOLDERS
def test_subsection_cohort(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    normal = {r.raw: r.normalized for r in cohort.normalize_citations(spark, base).collect()}
    found = defaultdict(lambda: (set(), set()))
    for r in in_order(spark, base, "charges"):
        statute = normal.get(r.charge)
        for code in IMMIGRATION_CODES:
            if statute is not None and (statute == code or statute.startswith(code + "(")):
                found[r.district, r.caseid][0].add(code)
                found[r.district, r.caseid][1].add(statute)
    want = {(f"{d}{c}", d, c, tuple(sorted(codes)), tuple(sorted(charges)), bool(charges & set(IMMIGRATION_CODES))) for (d, c), (codes, charges) in found.items()}
    got = [(*r[:3], tuple(r.statutes), tuple(r.charges), r.in_exact_cohort) for r in cohort.subsection_cohort(spark, base, scratch).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {r[0] for r in got if r[5]} == {r.case_id for r in cohort.select_cohort(spark, base, scratch).collect()}


def exact_overlap(spark, base, first, second):
    normal = {r.raw: r.normalized for r in cohort.normalize_citations(spark, base).collect()}
    opened, carried = {}, defaultdict(set)
    for r in in_order(spark, base, "participants"):
        k = (squished(r.district), r.caseid)
        if r.sys_init_date:
            opened[k] = min(opened.get(k, r.sys_init_date), r.sys_init_date)
    for r in in_order(spark, base, "charges"):
        day = opened.get((squished(r.district), r.caseid))
        if day and normal.get(r.charge) in (first, second):
            for district in (r.district, "ALL"):
                carried[district, day.year, normal[r.charge]].add((r.district, r.caseid))
    keys = {k[:2] for k in carried}
    return {k: tuple(len(x) for x in (carried[*k, first], carried[*k, second], carried[*k, first] & carried[*k, second])) for k in keys}


@FOLDERS
def test_statute_overlap_also_when_cases_arrive_later(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    first, second = "8 U.S.C. § 1326", "8 U.S.C. § 1325(a)"
    want = exact_overlap(spark, base, first, second)
    assert {(r.district, r.year): tuple(r[2:]) for r in statutes.statute_overlap(spark, base).collect()} == want
    # The same store, filled in three steps, the last with nothing new.
    participants, charges = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("participants", "charges"))
    for until in (dt.date(2010, 5, 5), None, None):
        statutes.add_summaries(participants, charges, f"{scratch}/store", until)
    swapped = {(r.district, r.year): (r.n_second, r.n_first, r.n_both) for r in statutes.overlap(spark, f"{scratch}/store", second, first).collect()}
    assert swapped == want


def test_large_overlaps_are_close(spark, scratch):
    # Made up: 120,000 cases of one district and year; a third carries both statutes.
    cases = spark.range(120_000).select(F.lit("TXS").alias("district"), F.col("id").alias("caseid"), F.lit(dt.date(2020, 1, 1)).alias("sys_init_date"))
    charges = cases.select("district", "caseid", F.explode(F.expr("CASE caseid % 3 WHEN 0 THEN array('08:1326') WHEN 1 THEN array('08:1325a') ELSE array('08:1326', '08:1325a') END")).alias("charge"))
    statutes.add_summaries(cases, charges, f"{scratch}/store")
    rows = statutes.overlap(spark, f"{scratch}/store", "8 U.S.C. § 1326", "8 U.S.C. § 1325(a)").collect()
    for r in rows:
        assert max(abs(r.n_first - 80_000), abs(r.n_second - 80_000), abs(r.n_both - 40_000)) <= 6_000
    assert {r.district for r in rows} == {"TXS", "ALL"}
