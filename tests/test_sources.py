"""Release-file readers on small made-up release files, odd lines included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketry.sources import feather, release, reports
from docketry.streaming import lines as streams

README = [
    "Disk 03 of 28 - made-up export for tests",
    "Files on this disk:",
    "    gs_case.txt",
    "    gs_missing.txt",
    "Lookup: table_gs_unit.txt",
    "GS_CASE - 4",
    "DISTRICT         NOT NULL  VARCHAR2(4)    (1:4)",
    "ID               NOT NULL  NUMBER(10)     (5:14)",
    "OPENED                     DATE           (15:25)",
    "FINE                       NUMBER(10,2)   (26:35)",
    "see note (4:5)",
    "GS_MISSING - 1",
    "DISTRICT                   VARCHAR2(4)    (1:4)",
]


def fixed(district: str, caseid: str, opened: str, fine: str) -> bytes:
    return (district.ljust(4) + caseid.rjust(10) + opened.ljust(11) + fine.rjust(10)).encode("latin-1")


# Made-up fixed-width case lines: padding, a short line, a blank line, '*', grouping commas, a stray byte.
CASE_LINES = [
    fixed("TXS", "12", "06-AUG-1995", "1,234.50") + b"\r",
    fixed("AK", "13", "01-jan-2001", "*"),
    b"   ",
    fixed("GU", "1,000", "*", "").rstrip(),
    fixed("N/A", "14", "06-AUG-95", "abc"),
    fixed("Co\xe9", "15", "", ""),
]
UNIT_REPORT = ["Report generated for tests", "", "UNIT DESCRIPTION", "---- --------------", "CR   Criminal",
               "CV   *", "     ", "XX"]


def make_lines(spark, files: dict[str, list]):
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            data = line if isinstance(line, bytes) else line.encode("utf-8")
            rows.append((path, i * 10, bytearray(data)))
    return spark.createDataFrame(rows, "file_path string, line_no long, line binary")


@pytest.fixture()
def lines(spark):
    return make_lines(spark, {"disk03/README.txt": README, "disk03/gs_case.txt": CASE_LINES,
                              "disk03/table_gs_unit.txt": UNIT_REPORT})


def test_layout_catalog_and_manifest(lines):
    cat = {r["col_name"]: r for r in release.layout_catalog_df(lines).filter(F.col("table_name") == "GS_CASE")
           .collect()}
    assert sorted(cat) == ["DISTRICT", "FINE", "ID", "OPENED"]
    assert (cat["ID"]["nullable"], cat["ID"]["begin"], cat["ID"]["end"], cat["ID"]["col_type"]) == (False, 5, 14, "n")
    assert cat["FINE"]["col_type"] == "d" and cat["OPENED"]["col_type"] == "D"
    man = {r["file"]: r for r in release.file_manifest_df(lines).collect()}
    assert man["gs_case.txt"]["present"] and not man["gs_missing.txt"]["present"]
    assert man["table_gs_unit.txt"]["is_lookup"] and man["table_gs_unit.txt"]["n_columns"] == 0


def test_fixed_width_fields(lines):
    specs = release.layout_for(release.layout_catalog_df(lines), "GS_CASE")
    rows = release.read_fixed_width(lines, ["disk03/gs_case.txt"], specs).orderBy("line_no").collect()
    assert len(rows) == 5
    assert tuple(rows[0])[1:] == ("TXS", 12, dt.date(1995, 8, 6), 1234.5)
    assert tuple(rows[1])[1:] == ("AK", 13, dt.date(2001, 1, 1), None)
    assert tuple(rows[2])[1:] == ("GU", 1000, None, None)
    assert tuple(rows[3])[1:] == (None, 14, None, None)
    assert rows[4]["district"] == "Co?"


def test_lookup_report(lines):
    layout = reports.lookup_layouts_df(lines).collect()
    assert [(r["col_name"], r["begin"], r["end"], r["ruler_line"]) for r in layout] == [
        ("UNIT", 1, 4, 4), ("DESCRIPTION", 6, 19, 4)]
    values = {(r["line_no"], r["col_name"]): r["value"] for r in reports.lookup_values_df(lines).collect()}
    assert values[(50, "DESCRIPTION")] == "Criminal" and values[(60, "DESCRIPTION")] == "*"
    assert values[(80, "UNIT")] == "XX" and values[(80, "DESCRIPTION")] == ""
    assert (70, "UNIT") not in values


def test_log_dialect_report_with_ruler_on_first_line(spark):
    lines = make_lines(spark, {"disk27/table_gs_case_type.txt": ["-------- ----", "CR       NA", "CV       Civil"]})
    got = {(r["line_no"], r["col_name"]): r["value"] for r in reports.ruled_report_values(lines).collect()}
    assert got == {(20, "X1"): "CR", (20, "X2"): None, (30, "X1"): "CV", (30, "X2"): "Civi"}


def test_load_log_blocks(spark):
    log = ["Table name - GS_CASE", "Number of records imported: 4,055,787",
           "Marked and sealed civil records deleted: -467", "Number of records written to file: 4,055,320",
           "******", "Table name – GS_PART", "Number of records imported: 10",
           "Marked and sealed civil records deleted: -1", "Number of records written to file GS_PART (AK) : 4",
           "Number of records written to file GS_PART (TXS): 5", "*****",
           "Table name — GS_OPEN", "Number of records imported: 3", "Table name - GS_LAST",
           "Number of records imported: 1", "Marked and sealed civil records deleted: 0",
           "Number of records written to file: 1"]
    lines = make_lines(spark, {"disk28/JUNFY2025_detailed_log.txt": log})
    got = {tuple(r) for r in reports.load_counts_df(lines).collect()}
    assert got == {("GS_CASE", 4055787, -467, 4055320, None), ("GS_PART", 10, -1, 4, "AK"),
                   ("GS_PART", 10, -1, 5, "TXS")}


def test_feather_round_trip_keeps_every_row_in_order(spark, scratch):
    rows = [("TXS" if i % 3 else "AK", i, f"v{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "district string, id long, v string")
    manifest = feather.write_feather_shards(df, f"{scratch}/shards", "district", "t", ["district", "id"],
                                            n_partitions=4).collect()
    assert sum(r["n_rows"] for r in manifest) == 1000
    # The district holding two thirds of the rows is written by several tasks, not one.
    assert len([r for r in manifest if r["shard"] == "TXS"]) > 1
    back = feather.ordered_shards(feather.read_feather_shards(spark, f"{scratch}/shards")).collect()
    assert [(r["district"], r["id"], r["v"]) for r in back] == sorted(rows)
    default = feather.write_feather_shards(df, f"{scratch}/default", "district", "t", ["district", "id"]).collect()
    back = feather.read_feather_shards(spark, f"{scratch}/default", files=[r["file"] for r in default])
    assert [(r["district"], r["id"], r["v"]) for r in feather.ordered_shards(back).collect()] == sorted(rows)


def test_case_stream_resumes_without_loss_or_repeats(spark, scratch, lines):
    src = f"{scratch}/release_lines"
    lines.filter(F.col("file_path") == "disk03/README.txt").write.parquet(src)
    specs = release.layout_for(release.layout_catalog_df(lines), "GS_CASE")
    case_lines = lines.filter(F.col("file_path") == "disk03/gs_case.txt")
    case_lines.filter(F.col("line_no") <= 30).write.mode("append").parquet(src)
    q = streams.start_case_stream(spark, src, f"{scratch}/out", f"{scratch}/ckpt", specs)
    q.awaitTermination()
    first = spark.read.parquet(f"{scratch}/out").count()
    case_lines.filter(F.col("line_no") > 30).write.mode("append").parquet(src)
    q = streams.start_case_stream(spark, src, f"{scratch}/out", f"{scratch}/ckpt", specs)
    q.awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    batch = release.read_fixed_width(lines, ["disk03/gs_case.txt"], specs)
    assert first == 2
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_release_folder_reader_keeps_bytes_and_order(spark, scratch):
    import os
    root = f"{scratch}/release"
    os.makedirs(f"{root}/disk03")
    os.makedirs(f"{root}/disk27")
    # Made-up release files: a stray Latin-1 byte, a trailing CR, an empty line and no final line end.
    case = [b"TXS    1 06-AUG-1995\r", b"Co\xe9 2", b"", b"AK 3"]
    with open(f"{root}/disk03/gs_case.txt", "wb") as f:
        f.write(b"\n".join(case))
    with open(f"{root}/disk27/table_gs_unit.txt", "wb") as f:
        f.write(b"UNIT DESCRIPTION\n---- ----\nCR   Criminal\n")
    from docketry.sources.files import read_release_folder
    got = sorted((r["file_path"], r["line_no"], bytes(r["line"])) for r in read_release_folder(spark, root).collect())
    assert got == [("disk03/gs_case.txt", i, b) for i, b in enumerate(case, start=1)] + [
        ("disk27/table_gs_unit.txt", 1, b"UNIT DESCRIPTION"), ("disk27/table_gs_unit.txt", 2, b"---- ----"),
        ("disk27/table_gs_unit.txt", 3, b"CR   Criminal")]


def test_release_folder_reader_numbers_lines_across_ranges(spark, scratch, monkeypatch):
    import os
    import random
    from docketry.sources import files
    monkeypatch.setattr(files, "RANGE_BYTES", 100)
    rng, want = random.Random(2), set()
    # Made-up files: hidden and spaced names, a byte order mark, zero bytes, bad UTF-8, lines longer than a range.
    parts = [b"\n", b"\n", b"\r\n", b"\xef\xbb\xbf", b"\x00", b"\xff", b" ", b"abc", b"x" * 90, b"y" * 250]
    for name in ("_hidden.txt", ".dot", "a b/c%20d é.log", "deep/er/_x=1/plain", "empty", "one"):
        content = {"empty": b"", "one": b"\n"}.get(name, b"\xef\xbb\xbf" + b"".join(rng.choices(parts, k=300)))
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(content)
        lines = content.split(b"\n")
        want |= {(name, k, line) for k, line in enumerate(lines if lines[-1] else lines[:-1], 1)}
    got = [(r["file_path"], r["line_no"], bytes(r["line"])) for r in files.read_release_folder(spark, scratch).collect()]
    assert len(got) == len(want) and set(got) == want
    chosen = files.read_release_folder(spark, f"file://{scratch}", "*.*", exclude=("*.log",))
    assert {r["file_path"] for r in chosen.collect()} == {"_hidden.txt", ".dot"}
