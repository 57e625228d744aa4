"""Odd release files, page links and repeated keys; all inputs are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketry.plans.attributes import latest_row_attributes
from docketry.plans.spine import load_spine
from docketry.sources import release, reports, store
from docketry.sources.tables import ORDER_COL, read_table
from test_sources import make_lines

LAYOUT = ["GS_CASE - 4", "DISTRICT NOT NULL VARCHAR2(4)(1:4)", "OPENED DATE(5:15)", "CLOSED DATE (16:26) old format", "NOTE (27:30)", "notes (1:2)"]


def test_layout_lines_with_other_spacing_and_remarks(spark):
    rows = release.layout_catalog_df(make_lines(spark, {"disk01/README.txt": LAYOUT})).orderBy("begin").collect()
    assert [(r.col_name, r.nullable, r.raw_type, r.begin, r.end) for r in rows] == [
        ("DISTRICT", False, "VARCHAR2(4)", 1, 4), ("OPENED", True, "DATE", 5, 15), ("CLOSED", True, "DATE", 16, 26), ("NOTE", True, None, 27, 30)]


@pytest.fixture()
def report_dir(spark, scratch):
    listing = ["Disk 01", "Lookup: table_gs_unit.txt", "Lookup: table_gs_twin.txt"]
    unit = ["UNIT DESCRIPTION", "---- -----------", "CR   Crimé", b"CV   Civ\xffil"]
    twin = ["CODE CODE", "---- ----", "A    B"]
    lines = make_lines(spark, {"disk01/README.txt": listing, "disk01/table_gs_unit.txt": unit, "disk01/table_gs_twin.txt": twin})
    lines.write.parquet(f"{scratch}/release_lines.parquet")
    return scratch


def test_reports_with_a_bad_byte_and_equal_column_names_are_written(spark, report_dir):
    out = f"{report_dir}/tables"
    status = {r.file_path: (r.status, r.n_rows) for r in reports.ingest_reports(spark, report_dir, out).collect()}
    assert status == {"disk01/table_gs_unit.txt": ("parsed", 2), "disk01/table_gs_twin.txt": ("parsed", 1)}
    assert [r.DESCRIPTION for r in store.read_current(spark, out, "table_gs_unit").orderBy("line_no").collect()] == ["Crimé", "Civ?il"]
    assert store.read_current(spark, out, "table_gs_twin").columns == ["line_no", "CODE", "CODE_2"]


def test_a_report_that_cannot_be_written_says_so(spark, report_dir, monkeypatch):
    def refuse(table, name, root):
        if name == "table_gs_unit":
            raise OSError("no space")
        return store.write_table(table, name, root)

    monkeypatch.setattr(reports, "write_table", refuse)
    status = {r.file_path: r.status for r in reports.ingest_reports(spark, report_dir, f"{report_dir}/some").collect()}
    assert status == {"disk01/table_gs_unit.txt": "not_written", "disk01/table_gs_twin.txt": "parsed"}


def test_lookup_tables_are_written_under_their_names(spark, report_dir):
    out = f"{report_dir}/lookups"
    assert reports.read_lookup_tables(spark, report_dir, out).count() == 6
    assert store.read_current(spark, out, "table_gs_unit").count() == 2


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_latest_rows_match_plain_reading(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = latest_row_attributes(spark, base).toPandas()
    assert len(got) == load_spine(spark, base).count()
    for table, keys, column, name, count in (("sentences", ("caseid", "partid"), "sent_date", "sent_date", "n_sentence_rows"),
                                             ("court_hist", ("caseid", "id"), "disp_date", "disp_date", "n_court_rows")):
        latest, seen = {}, {}
        for r in read_table(spark, base, table, with_order=True).orderBy(F.col(ORDER_COL)).collect():
            key = (" ".join((r["district"] or "").split()), r[keys[0]], r[keys[1]])
            latest[key], seen[key] = r[column], seen.get(key, 0) + 1
        for r in got.itertuples():
            key = (r.district, r.caseid, r.id)
            value = getattr(r, name)
            assert getattr(r, count) == seen.get(key, 0)
            assert (value if isinstance(value, dt.date) else None) == latest.get(key)
