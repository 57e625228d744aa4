"""The defendant table's attribute columns against the queries that compute them one table at a time."""

import datetime as dt
from collections import Counter, defaultdict
from test_timing import FOLDERS, cleaned, in_order, squished

from docketry.operators.aggregate import missing_profile
from docketry.plans import attributes, cohort, wide_table
from docketry.plans.spine import load_spine
from docketry.sources.tables import read_table


def dated_first(row):
    return (True,) if row.start_date is None else (False, row.start_date)


def rows_of(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@FOLDERS
def test_columns_equal_the_single_queries(spark, request, folder):
    base = request.getfixturevalue(folder)
    built = wide_table.build_wide_table(spark, base)
    latest = wide_table.CASE_COLS + wide_table.SENTENCE_COLS + ("prog_cat",) + wide_table.COURT_COLS
    for query, columns in ((attributes.latest_row_attributes, latest), (attributes.charge_summary, wide_table.CHARGE_COLS),
                           (attributes.status_snapshot, wide_table.STATUS_COLS), (attributes.judge_summary, wide_table.JUDGE_COLS)):
        assert rows_of(built, ("participant_id", *columns)) == rows_of(query(spark, base), ("participant_id", *columns))


@FOLDERS
def test_snapshots_and_judges(spark, request, folder):
    """The last custody status and the judges of every defendant, from the rows in order."""
    base = request.getfixturevalue(folder)
    statuses, judges = defaultdict(list), defaultdict(list)
    for r in in_order(spark, base, "defend_stat"):
        statuses[squished(r.district), r.caseid, r.partid].append(r)
    for r in attributes.decoded_assignments(spark, base).orderBy("_file_order").collect():
        judges[squished(r.district), r.caseid, r.id].append(r)
    want, judged = Counter(), Counter()
    for r in load_spine(spark, base).collect():
        k = (squished(r.district), r.caseid, r.id)
        rows = sorted(statuses.get(k, ()), key=dated_first)
        last = rows[-1] if len(rows) > 1 else None
        want[r.participant_id, len(rows), cleaned(rows[0].type) if rows else None, last and last.start_date, cleaned(last.custody_loc) if last else None] += 1
        mine = sorted(judges.get(k, ()), key=dated_first)
        listed = ", ".join(dict.fromkeys(s.judge_name for s in mine if s.judge_name is not None)) if mine else None
        judged[r.participant_id, len({s.judgeid for s in mine} - {None}), listed, mine[0].judge_name if mine else None, mine[0].judge_type if mine else None] += 1
    assert rows_of(attributes.status_snapshot(spark, base), ("participant_id", "n_status", "status_type_first", "start_date_last", "custody_loc_last")) == want
    assert rows_of(attributes.judge_summary(spark, base), ("participant_id", *wide_table.JUDGE_COLS)) == judged


def test_missing_by_join(spark, odd_dir):
    table = [r.asDict() for r in wide_table.clean_strings(wide_table.build_wide_table(spark, odd_dir)).collect()]
    got = {(r.district, r.source, r.col_name): r for r in wide_table.missing_by_join(spark, odd_dir).collect()}
    by_district = defaultdict(list)
    for r in table:
        by_district[r["district"]].append(r)
        by_district["ALL"].append(r)
    columns = [(s, c) for s, (_, cols) in wide_table.JOINED_TABLES.items() for c in cols]
    assert got.keys() == {(d, *sc) for d in by_district for sc in columns}
    for (district, source, column), r in got.items():
        rows = by_district[district]
        missing = sum(x[column] is None for x in rows)
        assert (r.n_rows, r.n_missing, r.percent_missing) == (len(rows), missing, 100.0 * missing / len(rows))
        if source == "defend_stat":
            assert r.n_unmatched == sum(x["n_status"] == 0 for x in rows)


def test_missing_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert {tuple(r) for r in missing_profile(empty).collect()} == {("a", None), ("b", None)}
    assert {tuple(r) for r in missing_profile(spark.createDataFrame([(1, None), (2, "x")], "a int, b string")).collect()} == {("a", 0.0), ("b", 50.0)}


def test_the_cohort_reads_each_charge_as_one_row(spark, small_dir, capsys):
    """Charge lists and the statute check come from the same rows, not from a copy of the charges for each."""
    cohort.select_cohort_df(read_table(spark, small_dir, "charges", with_order=True)).explain()
    assert "Generate" not in capsys.readouterr().out


def test_judges_in_order_of_their_first_assignment(spark, small_dir, scratch):
    """Made-up assignments of one defendant: repeated, undated and unknown judges."""
    one = spark.read.parquet(f"{small_dir}/court_judge.parquet").schema
    spine = spark.createDataFrame([("p", "D1", 1, 1)], "participant_id string, district string, caseid long, id long")
    days = [dt.date(2001, 5, day) for day in (1, 2, 3)]
    rows = [(7, None), (8, days[1]), (9, days[2]), (8, days[0]), (8, days[0]), (5, days[1]), (None, days[2])]
    spark.createDataFrame([("D1", 1, 1, 0, judge, day) for judge, day in rows], one).coalesce(1).write.parquet(f"{scratch}/court_judge.parquet")
    names = spark.createDataFrame([("D1", "7", "A", "X", "M"), ("D1", "8", "B", "Y", "M"), ("D1", "9", "A", "X", "M")],
                                  "district string, id string, firstname string, lastname string, type string")
    names.coalesce(1).write.parquet(f"{scratch}/judges.parquet")
    spark.createDataFrame([("D1", "M", "Magistrate")], "district string, code string, description string").coalesce(1).write.parquet(f"{scratch}/judge_types.parquet")
    row = attributes.judge_summary_df(spine, *attributes._assignment_tables(spark, scratch)).first()
    assert row.asDict() == {"participant_id": "p", "n_judges": 4, "judge_list": "B Y, A X", "judge_name_first": "B Y", "judge_type_first": "Magistrate"}
