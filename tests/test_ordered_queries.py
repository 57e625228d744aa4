"""Queries that depend on file order, checked against plain-Python versions over the Parquet rows."""

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketry.functions.citations import IMMIGRATION_CODES
from docketry.plans import attributes, cohort, spine

CODES = set(IMMIGRATION_CODES)


def py_normalize(r):
    if r is None:
        return None
    title = re.match(r"^([0-9]+)", r)
    t = title.group(1).lstrip("0") if title else None
    m = re.match(r"^[^:]*:\s*([0-9A-Za-z()]+)", r)
    section = None
    if m:
        sec = m.group(1).lstrip("0")
        if "(" in sec:
            section = sec
        else:
            lead = re.match(r"^([0-9]+)", sec)
            if lead:
                rest = sec[len(lead.group(1)):]
                section = lead.group(1) + "".join(f"({p})" for p in re.findall(r"[A-Za-z]|[0-9]+", rest))
    return f"{t} U.S.C. § {section}" if t is not None and section is not None else r


def rows_of(base, table):
    return pq.read_table(Path(base) / f"{table}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_select_cohort_lists_charges_in_file_order(spark, request, folder):
    base = request.getfixturevalue(folder)
    lists, hit = defaultdict(list), set()
    for r in rows_of(base, "charges"):
        key = (r["district"], r["caseid"])
        s = py_normalize(r["charge"])
        shown = "NA" if s is None else s
        if shown not in lists[key]:
            lists[key].append(shown)
        if s in CODES:
            hit.add(key)
    want = {(f"{d}{c}", d, c, ", ".join(lists[(d, c)])) for d, c in hit}
    got = cohort.select_cohort(spark, base, out_root=request.getfixturevalue("scratch")).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_first_charge_per_case(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {}
    for r in rows_of(base, "charges"):
        s = py_normalize(r["charge"])
        key = (r["district"], r["caseid"])
        if s in CODES and key not in want:
            want[key] = (r["district"], r["caseid"], r["id"], r["crthisid"], r["charge"], s)
    got = cohort.first_charge_per_case(spark, base).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want.values(), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_status_sequence_orders_dates_then_file_order(spark, request, folder):
    base = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for i, r in enumerate(rows_of(base, "defend_stat")):
        groups[(r["district"], r["caseid"], r["partid"])].append((r["start_date"] is None, r["start_date"], i, r))
    want = set()
    for key, items in groups.items():
        items.sort(key=lambda x: (x[0], x[1] or 0, x[2]) if x[1] is not None else (x[0], 0, x[2]))
        for seq, (_, _, i, r) in enumerate(items, start=1):
            want.add((*key, seq, len(items), r["type"], r["start_date"], r["end_date"]))
    got = {tuple(r) for r in spine_rows(attributes.status_sequence(spark, base))}
    assert got == want


def spine_rows(df):
    return df.select("district", "caseid", "partid", "seq", "n_status", "type", "start_date", "end_date").collect()


def test_charge_summary_against_python(spark, small_dir):
    sp = spine.build_spine(spark, small_dir).select("participant_id", "district", "caseid", "id").collect()
    charges = defaultdict(list)
    for r in rows_of(small_dir, "charges"):
        charges[(" ".join(r["district"].split()), r["caseid"], r["id"])].append(r)
    want = []
    for s in sp:
        rows = charges.get((s["district"], s["caseid"], s["id"]), [])
        if not rows:
            want.append((s["participant_id"], 0, 0, None, None))
            continue
        cats, provs = [], []
        for r in rows:
            if r["category"] is not None and r["category"] not in cats:
                cats.append(r["category"])
            p = py_normalize(r["pent_prov"])
            if p is not None and p not in provs:
                provs.append(p)
        want.append((s["participant_id"], len({r["crthisid"] for r in rows if r["crthisid"] is not None}),
                     len({r["instid"] for r in rows if r["instid"] is not None}), ", ".join(cats), ", ".join(provs)))
    got = attributes.charge_summary(spark, small_dir).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
