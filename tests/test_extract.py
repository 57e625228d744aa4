"""The public extract and the release's record counts against plain Python."""

from collections import Counter

from test_timing import FOLDERS

from docketry.plans import arrivals, extract
from docketry.plans.attributes import latest_row_attributes
from docketry.plans.cohort import cohort_keys
from docketry.plans.spine import load_spine, spine_df
from docketry.sources.tables import ORDER_COL, read_table


def coarsened(people, k):
    """The published traits of each person, regrouped one trait after the other."""
    people = [list(p) for p in people]
    for place, value in ((3, "*"), (2, "*"), (1, None)):
        sizes = Counter(map(tuple, people))
        people = [[*p[:place], value, *p[place + 1:]] if sizes[tuple(p)] < k else p for p in people]
    sizes = Counter(map(tuple, people))
    return [tuple(p) if sizes[tuple(p)] >= k else None for p in people]


@FOLDERS
def test_extract(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    participants = read_table(spark, base, "participants", with_order=True)
    rows = spine_df(participants, cohort_keys(read_table(spark, base, "charges")), (ORDER_COL,)).collect()
    last = {(r.district, r.caseid, r.id): r for r in sorted(rows, key=lambda r: tuple(r[ORDER_COL]))}
    assert len(rows) == load_spine(spark, base).count()
    attributes = {(r.district, r.caseid, r.id): (r.lead_charge, r.disposition, r.incar_type) for r in latest_row_attributes(spark, base).collect()}
    traits = [(r.district, r.sys_init_date.year, r.gender and r.gender.upper(), r.country and r.country.upper()) for r in last.values()]
    public = coarsened(traits, 5)
    got = extract.anonymize_defendants(spark, base, scratch)
    assert got.columns == [*extract.TRAITS, *extract.ATTRIBUTES]
    want = Counter((*p, *attributes[key]) for key, p in zip(last, public) if p)
    assert Counter(map(tuple, got.collect())) == want and want


def test_traits_are_given_up_in_turn(spark):
    """Made-up people: a group that is large enough, ones that lose one, two or three traits, and one that is too small for any."""
    people = ([("A", 2001, "F", None)] * 3 + [("A", 2001, "M", "X"), ("A", 2001, "M", None), ("A", 2001, "M", "Y")]
              + [("B", 2001, None, "X"), ("B", 2001, "F", "X"), ("B", 2001, "M", "X")] + [("C", 2001 + n, "F", "X") for n in range(3)] + [("D", 2001, "F", "X")])
    groups = extract.coarser_traits(spark.createDataFrame(people, "district string, year int, gender string, country string"), 3).collect()
    got = {tuple(r.own): r.public and tuple(r.public) for r in groups}
    assert got == dict(zip(people, coarsened(people, 3)))
    assert got["A", 2001, "F", None] == ("A", 2001, "F", None) and got["D", 2001, "F", "X"] is None
    assert got["C", 2003, "F", "X"] == ("C", None, "*", "*")
    assert sum(r.n for r in groups) == len(people)


def test_record_counts(spark):
    """Made-up counts: tables counted as a whole, by district, both ways, only in the log and only as files."""
    log = [("GS_A", None, 5), ("GS_A", "TX", 2), ("GS_B", "TX", 2), ("GS_B", "TX", 1), ("GS_B", "NM", 4), ("GS_LOG", None, 7)]
    files = [("GS_A", "d1/gs_a_TX.txt", 2), ("GS_A", "d1/gs_a_NM.txt", 3), ("GS_B", "d1/gs_b_TX.txt", 2), ("GS_B", "d1/gs_b_AZ.txt", None),
             ("GS_B", "gs_b.txt", 1), ("GS_FILE", "d/gs_file_TX.txt", 1), ("GS_FILE", "d/gs_file_NM.txt", None), ("GS_LOST", "d/gs_TX.txt", None)]
    got = arrivals.reconcile(spark.createDataFrame(log, "table_name string, district string, written long"),
                             spark.createDataFrame(files, "table_name string, file_path string, n_rows long"))
    assert {tuple(r) for r in got.collect()} == {
        ("GS_A", None, 5, 5, 0), ("GS_B", "TX", 3, 2, -1), ("GS_B", "NM", 4, None, None), ("GS_B", "AZ", None, None, None),
        ("GS_B", None, None, 1, None), ("GS_LOG", None, 7, None, None), ("GS_FILE", None, None, 1, None), ("GS_LOST", None, None, None, None)}
    assert got.columns == ["table_name", "district", "written", "loaded", "difference"]


def test_counts_of_a_release(spark, small_dir, scratch):
    rows = arrivals.reconcile_release_counts(spark, small_dir, scratch).collect()
    assert len({(r.table_name, r.district) for r in rows}) == len(rows) and any(r.difference is not None for r in rows)
