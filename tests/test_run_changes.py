"""Comparison of a file's runs, and names written in several ways."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, duckdb_rows
from helpers import UTC, raw_frame, raw_row, record

from tracklake import jobs
from tracklake.operators import run_changes, spellings
from tracklake.sql import statement


def _compared(rows):
    """The same comparison in plain Python over (file, run, row number, payload, load time)."""
    loads = defaultdict(lambda: defaultdict(set))
    for file, run, number, payload, at in rows:
        loads[file, run][at].add((number, tuple(sorted(json.loads(payload).items(), key=str))))
    runs = defaultdict(list)
    for (file, run), times in loads.items():
        runs[file].append((max(times), run, times[max(times)]))
    for file, known in runs.items():
        known.sort(key=lambda r: (r[0], r[1].encode()))
        for (_, before, old_rows), (_, run, new_rows) in zip(known, known[1:], strict=False):
            old, new = defaultdict(set), defaultdict(set)
            for side, content in ((old, old_rows), (new, new_rows)):
                for number, payload in content:
                    side[number].add(payload)
            both = old.keys() & new.keys()
            changed = [n for n in both if old[n] != new[n]]
            values = lambda payloads: {field for payload in payloads for field in payload}
            keys = {key for n in changed for key, _ in values(old[n]) ^ values(new[n])}
            yield file, run, before, len(new.keys() - both), len(old.keys() - both), len(changed), len(both) - len(changed), sorted(keys)


def test_each_run_is_compared_with_the_one_before(spark):
    day = lambda d: dt.datetime(2026, 1, d, tzinfo=UTC)
    base = {i: record(str(i), "car", "10", "1", "2026-01-01T00:00:00") for i in range(1, 6)}
    late = {**base, 2: {**base[2], "speed": "2", "lane": None}, 6: base[1]}
    late.pop(5)
    rows = [raw_row("a.csv", "r1", i, p, loaded_at=day(3)) for i, p in base.items()]
    rows += [raw_row("a.csv", "r1", 1, {"old": "x"}, loaded_at=day(1))]
    # the run with the smaller id is the later one, and one of its rows has two versions
    rows += [raw_row("a.csv", "r0", i, p, loaded_at=day(4)) for i, p in late.items()] * 2
    rows += [raw_row("a.csv", "r0", 3, {**base[3], "lat": "8"}, loaded_at=day(4))]
    rows += [raw_row("a.csv", "r2", i, p, loaded_at=day(4)) for i, p in late.items()]
    rows += [raw_row("alone.csv", "r1", 1, base[1])]
    got = sorted(tuple(r) for r in run_changes.compare_runs(raw_frame(spark, rows)).collect())
    assert got == [
        ("a.csv", "r0", "r1", 1, 1, 2, 2, ["lane", "lat", "speed"]),
        ("a.csv", "r2", "r0", 0, 0, 1, 4, ["lat"]),
    ]
    assert got == sorted(_compared([(r[0], r[1], r[4], r[5], r[10]) for r in rows]))
    assert run_changes.compare_runs(raw_frame(spark, [])).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_comparison_matches_a_plain_program(spark, request, which):
    folder = request.getfixturevalue(which)
    columns = ["source_file", "run_identifier", "row_number", "raw_payload", "loaded_at"]
    table = pq.read_table(f"{folder}/trajectory_records.parquet", columns=columns)
    expected = list(_compared(zip(*(table[c].to_pylist() for c in columns), strict=True)))
    assert_same_rows(jobs.compare_runs(spark, folder), expected)


def test_spellings_that_match_share_a_suggestion(spark):
    areas = ["Médium ", "médium", "MEDIUM", "MEDIUM", "me-dium", "alone", None, "b", "B", "　b"]
    rows = spark.createDataFrame([(a, None) for a in areas], "area string, vehicle_type string")
    got = {r.spelling: (r.column_name, r.record_count, r.suggested) for r in spellings.spelling_variants(rows).collect()}
    same = {a: ("area", areas.count(a), "MEDIUM") for a in areas[:4]}
    assert got == same | {a: ("area", 1, "B") for a in ("b", "B", "　b")}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_spellings_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duckdb_rows(folder, statement("operators/spelling_variants.sql"))
    assert_same_rows(jobs.find_spelling_variants(spark, folder), expected)
