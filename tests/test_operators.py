"""Generic operators on small frames built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketry.functions.citations import normalize_citation
from docketry.functions.clean import normalize_missing, squish
from docketry.functions.parse import bytes_as_text, count_invalid_utf8, parse_dmy_date, repair_utf8
from docketry.operators import quality as Q
from docketry.operators.aggregate import missing_profile, ordered_distinct_lists
from docketry.operators.history import dated_order, first_last_snapshot, number_in_order
from docketry.operators.joins import JoinGuardError, guarded_join
from docketry.operators.redact import redact_columns
from docketry.operators.sequence import number_lines


def test_citation_examples(spark):
    raw = ["08 :1326", "08:1324a1Aii", "42:1320a-7b", "8 :1324(a)(2)", "18 :0911", "1326", "00:1326",
           "08:abc", "*", "", None]
    out = spark.createDataFrame([(r,) for r in raw], "r string").select(normalize_citation("r").alias("n")).collect()
    assert [r["n"] for r in out] == [
        "8 U.S.C. § 1326", "8 U.S.C. § 1324(a)(1)(A)(i)(i)", "42 U.S.C. § 1320(a)", "8 U.S.C. § 1324(a)(2)",
        "18 U.S.C. § 911", "1326", " U.S.C. § 1326", "08:abc", "*", "", None]


def test_missing_values_and_squish(spark):
    vals = ["  N/A ", "na", "NULL", ".", "", " *", " Texas ", "Mixed Case", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(normalize_missing("v")).collect()]
    assert got == [None, None, None, None, None, "*", "Texas", "Mixed Case", None]
    assert df.select(squish(F.lit(" a    b "))).first()[0] == "a b"


def test_dates_and_utf8_repair(spark):
    dates = ["06-AUG-1995", "6-august-1995", "14-DECEMBER19", "06-AUG-95", "31-FEB-2000", "*", None]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in dates], "d string")
           .select(parse_dmy_date("d")).collect()]
    assert got == [dt.date(1995, 8, 6), dt.date(1995, 8, 6), None, None, None, None, None]
    # Made-up bytes: a valid two-byte letter, a stray Latin-1 byte and a truncated sequence.
    raw = [b"Co\xc3\xa9r", b"Co\xe9r", b"ab\xe2\x82", b"plain"]
    df = spark.createDataFrame([(bytearray(b),) for b in raw], "b binary").select(bytes_as_text("b").alias("t"))
    rows = df.select(repair_utf8("t").alias("r"), count_invalid_utf8("t").alias("n")).collect()
    assert [(r["r"], r["n"]) for r in rows] == [("Coér", 0), ("Co?r", 1), ("ab??", 2), ("plain", 0)]


def test_guarded_join_refuses_added_rows_and_no_match(spark):
    left = spark.createDataFrame([(" TXS", 1), ("AK", 2), ("AK", None)], "d string, k long")
    good = spark.createDataFrame([("TXS", 1, "x")], "d string, k long, v string")
    joined, audit = guarded_join(left, good, ["d", "k"], name="good")
    assert joined.count() == 3 and audit.matched_rows == 1 and audit.unmatched_keys == 2
    dup = spark.createDataFrame([("TXS", 1, "x"), ("TXS", 1, "y")], "d string, k long, v string")
    with pytest.raises(JoinGuardError):
        guarded_join(left, dup, ["d", "k"], name="dup")
    none = spark.createDataFrame([("ZZ", 9, "x")], "d string, k long, v string")
    with pytest.raises(JoinGuardError):
        guarded_join(left, none, ["d", "k"], name="none")


def test_ordered_distinct_lists_against_python(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 2, "x"), ("a", 4, None), ("b", 1, None), ("c", 5, "z"),
            ("c", 5, "z")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r["k"]: (r["v"], r["n"]) for r in ordered_distinct_lists(
        df, ["k"], {"v": F.col("v")}, "o", counts={"n": F.col("v")}).collect()}
    assert got == {"a": ("y, x", 2), "b": ("", 0), "c": ("z", 1)}


def test_first_last_snapshot_puts_undated_last(spark):
    rows = [(1, None, "u", 0), (1, dt.date(2001, 1, 1), "b", 1), (1, dt.date(2000, 1, 1), "a", 2), (2, None, "s", 3)]
    df = spark.createDataFrame(rows, "k int, d date, t string, o int")
    snap = {r["k"]: r for r in first_last_snapshot(df, ["k"], {"t": "t"}, dated_order("d", "o")).collect()}
    assert (snap[1]["n_status"], snap[1]["t_first"], snap[1]["t_last"]) == (3, "a", "u")
    assert (snap[2]["n_status"], snap[2]["t_first"], snap[2]["t_last"]) == (1, "s", None)


def test_number_lines_matches_sorting(spark):
    rows = [("f", n) for n in (7, 1, 200, 3, 65536, 65537, 10 ** 6)] + [("g", 5), ("g", 2)]
    df = spark.createDataFrame(rows, "file_path string, line_no long")
    got = {(r["file_path"], r["line_no"]): r["pos"] for r in number_lines(df, chunk=4).collect()}
    want = {}
    for f in ("f", "g"):
        for i, n in enumerate(sorted(n for p, n in rows if p == f), start=1):
            want[(f, n)] = i
    assert got == want


def test_rules_count_null_as_no_verdict(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    report = {r["rule"]: r for r in Q.validate(df, [Q.Rule("positive", F.col("x") > 0), Q.not_null("x"),
                                                    Q.distinct_count_is("x", 3)]).collect()}
    assert (report["positive"]["passes"], report["positive"]["fails"], report["positive"]["n_null"]) == (2, 0, 1)
    assert report["not_null_x"]["fails"] == 1
    assert report["distinct_x_3"]["passes"] == 1
    with pytest.raises(Q.RuleViolation):
        Q.enforce(Q.validate(df, [Q.not_null("x")]))


def test_redaction_keeps_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([("a", "", 1), (None, "b", 2)], "name string, city string, n int")
    once = redact_columns(df, ["name", "city", "absent"])
    assert [tuple(r) for r in once.collect()] == [("*", "*", 1), (None, "*", 2)]
    assert [tuple(r) for r in redact_columns(once, ["name", "city"]).collect()] == [tuple(r) for r in once.collect()]


def test_missing_profile(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x"), (4, "y")], "a int, b string")
    got = {r["variable"]: r["percent_missing"] for r in missing_profile(df).collect()}
    assert got == {"a": 25.0, "b": 50.0}


def test_numbering_splits_a_hot_group_over_pieces(spark):
    # Made-up rows: one group holds most rows, NULL keys form their own group, undated rows and
    # repeated dates occur, and the position column tells every two rows apart.
    rows = [("H", i % 7 if i % 5 else None, i) for i in range(400)]
    rows += [("a", 3, 1000), ("a", None, 1001), ("a", 3, 1002), (None, 1, 1003), (None, None, 1004)]
    df = spark.createDataFrame(rows, "k string, d int, pos int")
    got = {(r["k"], r["pos"]): (r["seq"], r["n"]) for r in
           number_in_order(df, ["k"], [F.col("d").asc_nulls_last(), F.col("pos")], "seq", "n", pieces=6).collect()}
    want = {}
    for key in {k for k, _, _ in rows}:
        items = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        for seq, r in enumerate(items, start=1):
            want[(key, r[2])] = (seq, len(items))
    assert got == want


def test_session_states_its_broadcast_bound(spark):
    from docketry.session import BROADCAST_LIMIT, build_session

    session = build_session()
    for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        assert session.conf.get(key) == BROADCAST_LIMIT
