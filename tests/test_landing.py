"""Landing-file parsing and the idempotent load, against brute-force Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import tempfile

import pytest
from helpers import FIELDS, UTC, requests_frame, write_landing

from tracklake.plans import landing_reports
from tracklake.sources import landing

GOOD = FIELDS + "\n41;taxi;903.25;22.5;8.97;38.71;19.5;0.02;0.05;2025-11-04T06:15:00\n57;minibus;77.5;40.5;8.99;38.72;38.25;0.04;0.01;2025-11-04T06:15:30"

# Made-up files exercising the dialect: quoted delimiters, doubled quotes, a
# quoted line break, blank lines, short and trailing-empty rows, a header with
# a leading-space name, an extra column and a repeated name.
ODD = {
    "in/a/odd1.csv": 'time;track_id; type;speed;speed;avg_speed;extra\n'
    '2026-01-01 00:00:00;7;"Medium; ""Van""";1;2;3.5;x\n'
    '\n'
    '2026-01-01 00:00:01;8;"two\nlines";3;4;;\n'
    '2026-01-01 00:00:02;9\n'
    ';;;;;;',
    "in/a/odd2.csv": FIELDS + "\n\n\n1;car;1;2;3;4;5;6;7;2026-01-01T00:00:00\n",
    "in/a/header_only.csv": FIELDS,
}


def _python_rows(text: str, delimiter: str = ";"):
    reader = csv.DictReader(io.StringIO(text, newline=""), delimiter=delimiter)
    return [dict(r) for r in reader]


def _read(spark, files):
    root = tempfile.mkdtemp(prefix="landing-")
    write_landing(root, files)
    reqs = requests_frame(spark, [(1, "in/a", "*.csv", None, None, "r1", ";", dt.datetime(2026, 1, 1))])
    return root, landing_reports.LandingRead(spark, root, reqs)


def test_records_match_python_csv(spark):
    _, read = _read(spark, ODD)
    got = {(r.source_path, r.row_number): r.fields for r in landing_reports.read_trajectory_csv(read).collect()}
    want = {}
    for path, text in ODD.items():
        for i, row in enumerate(_python_rows(text), 1):
            want[(path, i)] = row
    assert got == want


def test_pack_payload_round_trips(spark):
    _, read = _read(spark, ODD)
    fields = {(r.source_path, r.row_number): r.fields for r in landing_reports.read_trajectory_csv(read).collect()}
    for r in landing_reports.pack_payloads(read).collect():
        assert json.loads(r.raw_payload) == fields[(r.source_path, r.row_number)]
        keys = list(json.loads(r.raw_payload))
        assert keys == sorted(keys)


def test_row_numbers_and_counts(spark):
    _, read = _read(spark, ODD)
    starts = sorted((r.source_path, r.line_number, r.row_number) for r in landing_reports.number_rows(read).collect())
    assert [s for s in starts if s[0] == "in/a/odd1.csv"] == [
        ("in/a/odd1.csv", 2, 1),
        ("in/a/odd1.csv", 4, 2),
        ("in/a/odd1.csv", 6, 3),
        ("in/a/odd1.csv", 7, 4),
    ]
    counts = {r.source_path: r.row_count for r in landing_reports.file_row_counts(read).collect()}
    assert counts == {"in/a/odd1.csv": 4, "in/a/odd2.csv": 1, "in/a/header_only.csv": 0}


def test_row_numbers_do_not_depend_on_split_size(spark):
    lines = [FIELDS] + [f"{i};car;1;2;3;4;5;6;7;2026-01-01T00:00:00" for i in range(3000)]
    lines[1500] = '1500;"a\nb";1;2;3;4;5;6;7;2026-01-01T00:00:00'
    files = {"in/a/big.csv": "\n".join(lines)}
    root = tempfile.mkdtemp(prefix="landing-")
    write_landing(root, files)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        scan = landing.read_lines(spark, root, ["in/a/big.csv"]).withColumn("delimiter", landing.F.lit(";"))
        assert scan.select("_split").distinct().count() > 5
        rows, _ = landing.parse_files(scan)
        got = {r.row_number: r.fields["track_id"] for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {i: r["track_id"] for i, r in enumerate(_python_rows(files["in/a/big.csv"]), 1)}
    assert got == want


def test_header_profile(spark):
    _, read = _read(spark, ODD)
    p = {r.source_path: r for r in landing_reports.profile_headers(read).collect()}["in/a/odd1.csv"]
    assert p.header_fields == 7
    assert p.missing == ["type", "traveled_d", "lat", "lon", "lon_acc", "lat_acc"]
    assert p.extra == [" type", "extra"]
    assert p.repeated == ["speed"]
    assert p.reordered is True


def test_glob_matches_case_and_classes(spark):
    listing = spark.createDataFrame(
        [("d/a1.csv", 1, None), ("d/a2.CSV", 1, None), ("d/b1.csv.tmp", 1, None), ("d/sub/a3.csv", 1, None)],
        landing.LISTING_SCHEMA,
    )
    req = requests_frame(spark, [(1, "d/", "a[0-9].csv", None, None, "r", ";", dt.datetime(2026, 1, 1))])
    got = [(r.source_file, r.position) for r in landing.match_requests(req, listing).collect()]
    assert got == [("a1.csv", 1)]


@pytest.mark.parametrize(
    ("pattern", "name", "fits"),
    [
        ("a[*]csv", "a*csv", True), ("a[*]csv", "a.csv", False), ("a[.csv", "a[.csv", True), ("[!a-c]?.csv", "dx.csv", True),
        ("[!a-c]?.csv", "bx.csv", False), ("*.csv", "a+b(1).csv", True), ("a+b(1).*", "aab1.csv", False), ("[]]", "]", True),
    ],
)
def test_globs_on_base_names(spark, pattern, name, fits):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(pattern, name)], "pattern string, name string")
    assert row.select(F.rlike(F.col("name"), landing.glob_regex(F.col("pattern")))).first()[0] is fits


# Made-up texts: quotes inside unquoted fields, after closed ones, and over several lines.
STRAY = {
    "q/a.csv": 'id;type;note\n1;van 5" bed;x\n2;"a;b";"two\nlines"\n3;5";6"\n4;"say ""hi""";""\n',
    "q/b.csv": 'id;type;note\n1;"x"y";z\n2;"first\n\nthird "" ;\n"";""" tail";w\n3;a"";""\n4;"\n";"\n"\n',
}


@pytest.mark.parametrize("split_bytes", ["7", "20", "1m"])
def test_stray_quotes_are_read_as_python_reads_them(spark, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        _, read = _read(spark, STRAY)
        rows = landing_reports.read_trajectory_csv(read).collect()
        got = {(r.source_path, r.row_number): r.fields for r in rows}
        assert got == {(path, i): row for path, text in STRAY.items() for i, row in enumerate(_python_rows(text), 1)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_scanned_for_the_rows_and_the_split_totals_only(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    write_landing(root, ODD)
    numbered = landing.number_lines(landing.read_file_lines(spark, root, [(path, ";") for path in ODD]))
    assert numbered._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 2
