"""Judges' caseloads and sentences, custody locations and one-table attachments against plain Python."""

from collections import Counter, defaultdict

from test_defendant_table import dated_first, rows_of
from test_timing import FOLDERS, cleaned, in_order, squished

from docketry.plans import attributes, reports, timing
from docketry.plans.spine import load_spine


def defendants(spark, base):
    return {(squished(r.district), r.caseid, r.id) for r in load_spine(spark, base).collect()}


@FOLDERS
def test_judge_caseload(spark, request, folder):
    base = request.getfixturevalue(folder)
    people, judges = defendants(spark, base), defaultdict(list)
    for r in attributes.decoded_assignments(spark, base).collect():
        if r.judgeid is not None and (squished(r.district), r.caseid, r.id) in people:
            judges[r.unique_judge_id].append(r)
    loads = {j: (rows[0].district, len({(r.caseid, r.id) for r in rows}), len(rows)) for j, rows in judges.items()}
    levels = defaultdict(set)
    for district, n, _ in loads.values():
        levels[district].add(n)
    want = {(j, d, judges[j][0].judge_name, judges[j][0].judge_type, n, rows, 1 + sum(more > n for more in levels[d])) for j, (d, n, rows) in loads.items()}
    got = reports.judge_caseload(spark, base).select("unique_judge_id", "district", "judge_name", "judge_type", "n_defendants", "n_assignments", "rank")
    got = [tuple(r) for r in got.collect()]
    assert want and len(got) == len(want) and set(got) == want


@FOLDERS
def test_custody_locations(spark, request, folder):
    base = request.getfixturevalue(folder)
    people, statuses = defendants(spark, base), defaultdict(list)
    for r in in_order(spark, base, "defend_stat"):
        statuses[squished(r.district), r.caseid, r.partid].append(r)
    want = Counter((k[0], cleaned(sorted(rows, key=dated_first)[-1].custody_loc)) for k, rows in statuses.items() if k in people)
    got = {(r.district, r.custody_loc): r.n_defendants for r in reports.custody_location_counts(spark, base).collect()}
    assert want and got == want


@FOLDERS
def test_single_attachments_equal_the_latest_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    latest = attributes.latest_row_attributes(spark, base)
    for query in (attributes.sentence_attributes, attributes.program_category_attributes):
        got = query(spark, base)
        assert len(got.columns) > 1 and rows_of(got, got.columns) == rows_of(latest, got.columns)


@FOLDERS
def test_judge_sentencing(spark, request, folder):
    """The judge last assigned by the day of the sentence; medians are the lower of two middle terms."""
    base = request.getfixturevalue(folder)
    assigned = defaultdict(list)
    for r in in_order(spark, base, "court_judge"):
        if r.judgeid is not None and r.start_date:
            assigned[squished(r.district), r.caseid, r.id].append((r.start_date, r.judgeid))
    sentences = set()
    for r in attributes.latest_row_attributes(spark, base).collect():
        parts = (r.incar_years, r.incar_months, r.incar_days)
        if r.sent_date and any(p is not None for p in parts):
            sentences.add((r.district, r.caseid, r.id, r.lead_charge, r.sent_date, sum((p or 0) * days for p, days in zip(parts, (365, 30, 1)))))
    by_judge, by_charge = defaultdict(list), defaultdict(list)
    for district, case, person, charge, day, term in sentences:
        before = [a for a in assigned[squished(district), case, person] if a[0] <= day]
        if before:
            by_judge[district, charge, max(before)[1]].append(term)
            by_charge[district, charge].append(term)
    middle = {k: sorted(terms)[(len(terms) - 1) // 2] for k, terms in (by_judge | by_charge).items()}
    want = {(*k, len(terms), middle[k], middle[k[:2]]) for k, terms in by_judge.items()}
    got = timing.judge_sentencing(spark, base).select("district", "lead_charge", "judgeid", "n_sentences", "median_days", "district_median_days")
    got = [tuple(r) for r in got.collect()]
    assert want and len(got) == len(want) and set(got) == want
