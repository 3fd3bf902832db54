"""Load audit reports: ledger rows beside stored records, and late loads."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duckdb_rows
from helpers import UTC, ledger_frame, raw_frame, raw_row, record

from tracklake import jobs
from tracklake.operators import audit
from tracklake.sql import statement


def _tables(spark):
    def rec(i):
        return record(str(i), "car", "10", "1", "2026-01-01T00:00:00")

    rows = [raw_row("a.csv", "r1", i, rec(i)) for i in range(1, 4)]
    rows += [raw_row("b.csv", "r1", 1, rec(1))]
    # the same file under a second run, and records of a load with no ledger row
    rows += [raw_row("a.csv", "r2", 1, rec(1)), raw_row("z.csv", "r1", 1, rec(1))]
    ledger = [
        ("a.csv", "r1", dt.date(2026, 1, 1), "north", 3, dt.datetime(2026, 1, 1, 23, 59, tzinfo=UTC)),
        # a repeated ledger row of the same load
        ("a.csv", "r1", dt.date(2026, 1, 1), "north", 3, dt.datetime(2026, 1, 4, 0, 1, tzinfo=UTC)),
        ("b.csv", "r1", None, "north", 2, dt.datetime(2026, 1, 9, tzinfo=UTC)),
        ("a.csv", "r2", dt.date(2026, 1, 1), None, 1, dt.datetime(2026, 1, 2, 12, tzinfo=UTC)),
        ("c.csv", "r1", dt.date(2026, 1, 5), None, 0, dt.datetime(2026, 1, 5, tzinfo=UTC)),
    ]
    return raw_frame(spark, rows), ledger_frame(spark, ledger)


def test_history_matches_each_ledger_row_with_its_records(spark):
    raw, ledger = _tables(spark)
    got = sorted(
        (r.source_file, r.run_identifier, r.loaded_at.day, r.record_rows, r.counts_match, r.lateness_days)
        for r in audit.load_history(raw, ledger).collect()
    )
    assert got == [
        ("a.csv", "r1", 1, 3, True, 0),
        ("a.csv", "r1", 4, 3, True, 3),
        ("a.csv", "r2", 2, 1, True, 1),
        ("b.csv", "r1", 9, 1, False, None),
        ("c.csv", "r1", 5, 0, True, 0),
    ]


def test_late_loads_per_area(spark):
    raw, ledger = _tables(spark)
    got = [tuple(r) for r in audit.late_loads(audit.load_history(raw, ledger)).collect()]
    assert got == [(None, 2, 2, 0, 1), ("north", 3, 2, 1, 3)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["load_history", "late_loads"])
def test_audit_reports_match_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_rows(folder, statement(f"operators/{name}.sql")))
