"""Raw-release queries against plain-Python readings of the same release lines."""

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from docketry.sources import release, reports

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]
MISSING = {"", "na", "n/a", "null", "."}


def lines_by_file(base):
    files = defaultdict(list)
    for r in pq.read_table(f"{base}/release_lines.parquet").to_pylist():
        files[r["file_path"]].append((r["line_no"], bytes(r["line"])))
    return {k: sorted(v) for k, v in files.items()}


def py_repair(raw: bytes) -> str:
    out, i = [], 0
    while i < len(raw):
        for n in (4, 3, 2, 1):
            piece = raw[i:i + n]
            try:
                ch = piece.decode("utf-8")
            except UnicodeDecodeError:
                continue
            if len(ch) == 1:
                out.append(ch)
                i += n
                break
        else:
            out.append("?")
            i += 1
    return "".join(out)


def py_field(raw: bytes):
    text = py_repair(raw).strip()
    return None if text.lower() in MISSING else text


def py_date(v):
    if v is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})-([A-Za-z]+)-([0-9]{4})", v)
    if not m:
        return None
    name = m.group(2).lower()
    month = next((i for i, full in enumerate(MONTHS, 1) if name in (full, full[:3])), None)
    try:
        return dt.date(int(m.group(3)), month, int(m.group(1))) if month else None
    except ValueError:
        return None


def py_long(v):
    if v is None or v == "*":
        return None
    t = v.replace(",", "")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_case_file_fields(spark, request, folder):
    base = request.getfixturevalue(folder)
    files = lines_by_file(base)
    want = []
    for line_no, raw in files.get("disk03/gs_case.txt", []):
        raw = raw[:-1] if raw.endswith(b"\r") else raw
        if py_repair(raw).strip() == "":
            continue
        f = {name: py_field(raw[b - 1:e]) for name, b, e in (
            ("district", 1, 4), ("id", 5, 14), ("status", 15, 16), ("lead_charge", 17, 36),
            ("offense_from", 37, 47), ("close_date", 48, 58), ("dcmns_number", 59, 70))}
        want.append((line_no, f["district"], py_long(f["id"]), f["status"], f["lead_charge"],
                     py_date(None if f["offense_from"] == "*" else f["offense_from"]),
                     py_date(None if f["close_date"] == "*" else f["close_date"]), f["dcmns_number"]))
    got = [tuple(r) for r in release.ingest_case_file_df(release.release_lines(spark, base)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_encoding_repairs_and_inventory(spark, small_dir):
    files = lines_by_file(small_dir)
    want = set()
    for path, lines in files.items():
        for line_no, raw in lines:
            repaired = py_repair(raw)
            n_bad = repaired.count("?") - raw.count(b"?")
            if n_bad:
                want.add((path, line_no, n_bad, repaired[:-1] if repaired.endswith("\r") else repaired))
    assert {tuple(r) for r in release.encoding_repairs(spark, small_dir).collect()} == want
    inventory = {r["file_path"]: (r["n_lines"], r["n_blank"]) for r in release.scan_release_files(spark, small_dir)
                 .collect()}
    blank = {p: sum(1 for _, b in v if re.fullmatch(rb" *", b[:-1] if b.endswith(b"\r") else b))
             for p, v in files.items()}
    assert inventory == {p: (len(v), blank[p]) for p, v in files.items()}


def test_load_counts(spark, small_dir):
    files = lines_by_file(small_dir)
    want = set()
    for path, lines in files.items():
        if not path.endswith("_detailed_log.txt"):
            continue
        block = None
        for _, raw in lines:
            text = raw.decode("utf-8").rstrip("\r")
            head = re.match(r"^Table name\s*[-–—]\s*(GS_[A-Z0-9_]+)", text)
            if head:
                block = {"table": head.group(1), "imported": None, "deleted": None, "all": None, "shards": []}
                continue
            if block is None:
                continue
            if re.match(r"^\s*\*{5,}\s*$", text):
                if block["imported"] is not None and block["deleted"] is not None and (
                        block["all"] is not None or block["shards"]):
                    if block["all"] is not None:
                        want.add((block["table"], block["imported"], block["deleted"], block["all"], None))
                    for d, n in block["shards"]:
                        want.add((block["table"], block["imported"], block["deleted"], n, d))
                block = None
                continue
            num = lambda s: int(s.replace(",", ""))
            m = re.search(r"Number of records imported:\s*([+-]?[0-9][0-9,]*)", text)
            if m and block["imported"] is None:
                block["imported"] = num(m.group(1))
            m = re.search(r"deleted:\s*([+-]?[0-9][0-9,]*)", text)
            if m and block["deleted"] is None:
                block["deleted"] = num(m.group(1))
            m = re.search(r"written to file:\s*([+-]?[0-9][0-9,]*)", text)
            if m and block["all"] is None:
                block["all"] = num(m.group(1))
            m = re.search(r"written to file\s+GS_[A-Z0-9_]+\s*\(([A-Z]{2,4})\)\s*:\s*([+-]?[0-9][0-9,]*)", text)
            if m:
                block["shards"].append((m.group(1), num(m.group(2))))
    got = {tuple(r) for r in reports.load_counts(spark, small_dir).collect()}
    assert got == want and len(got) > 0


def test_ingested_reports_and_tables_hold_what_the_readers_give(spark, small_dir, scratch):
    from collections import defaultdict

    from docketry.sources import release, reports
    from docketry.sources.store import read_current

    lines = release.release_lines(spark, small_dir)
    status = {r["file_path"]: r for r in reports.ingest_reports(spark, small_dir, out_root=scratch).collect()}
    cells = defaultdict(dict)
    for r in reports.lookup_values_df(lines).collect():
        cells[r["file_path"]][(r["line_no"], r["col_name"])] = r["value"]
    parsed = [p for p, r in status.items() if r["status"] == "parsed"]
    assert parsed
    for path in parsed:
        table = read_current(spark, scratch, path.rsplit("/", 1)[-1].removesuffix(".txt"))
        rows = table.collect()
        assert len(rows) == status[path]["n_rows"]
        got = {(r["line_no"], c): r[c] for r in rows for c in table.columns if c != "line_no"}
        assert got == cells[path]

    out = f"{scratch}/release"
    per_file = {r["file_path"]: r for r in release.ingest_release(spark, small_dir, out_root=out).collect()}
    for r in release.file_manifest_df(lines).filter("present AND NOT is_lookup").collect():
        name = f"{r['disk']}/{r['file']}"
        table = read_current(spark, out, r["table_name"])
        assert per_file[name]["status"] == "written"
        assert table.filter(table.file_path == name).count() == per_file[name]["n_rows"]


def test_load_count_stream_resumes_over_lines_in_any_order(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from docketry.sources import release, reports
    from docketry.streaming import lines as streams

    log_lines = release.release_lines(spark, small_dir).filter(F.col("file_path").endswith("_detailed_log.txt"))
    src, sink, ckpt = f"{scratch}/release_lines", f"{scratch}/log_lines", f"{scratch}/ckpt"
    # The later half of the log arrives first, so the first batch misses every block of the earlier half.
    mid = log_lines.agg(F.max("line_no")).first()[0] // 2
    log_lines.filter(F.col("line_no") > mid).write.parquet(src)
    streams.start_log_stream(spark, src, sink, ckpt).awaitTermination()
    partial = {tuple(r) for r in streams.current_load_counts(spark, sink).collect()}
    log_lines.filter(F.col("line_no") <= mid).write.mode("append").parquet(src)
    streams.start_log_stream(spark, src, sink, ckpt).awaitTermination()
    got = [tuple(r) for r in streams.current_load_counts(spark, sink).collect()]
    expected = [tuple(r) for r in reports.load_counts_df(log_lines).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)
    assert spark.read.parquet(sink).count() == log_lines.count()
    assert len(partial) < len(expected)


def test_type_conformance_agrees_with_the_typed_tables(spark, small_dir):
    from pyspark.sql import functions as F

    from docketry.sources import release

    lines = release.release_lines(spark, small_dir)
    _, tables = release.ingest_release_tables(lines)
    audit = release.type_conformance(spark, small_dir).collect()
    assert audit and {r["table_name"] for r in audit} == set(tables)
    for table, df in tables.items():
        mine = [r for r in audit if r["table_name"] == table]
        non_null = df.agg(F.count(F.lit(1)).alias("_rows"),
                          *[F.count(r["col_name"].lower()).alias(r["col_name"]) for r in mine]).first()
        for r in mine:
            assert r["n_rows"] == non_null["_rows"]
            assert 0 <= r["n_failed"] <= r["n_values"] <= r["n_rows"]
            assert r["n_values"] - r["n_failed"] == non_null[r["col_name"]], (table, r["col_name"])
