"""Not-null rules, stored failures and the run gate."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from helpers import UTC, ledger_frame, raw_frame, raw_row, record

from tracklake import jobs


def _tables(spark, with_ledger: bool):
    rows = [raw_row("a.csv", "001", 1, record("1", "car", "1", "1", "2026-01-01T00:00:00"))] * 2
    ledger = [("a.csv", "001", None, None, 1, dt.datetime(2026, 1, 2, tzinfo=UTC))] if with_ledger else []
    return raw_frame(spark, rows), ledger_frame(spark, ledger)


def test_duplicate_keys_and_check_counts(spark, small_dir):
    dups = jobs.enforce_keys(spark, small_dir)
    assert dups.filter("copies < 2").count() == 0
    checks = jobs.check_not_null(spark, small_dir).collect()
    assert len(checks) == 31 and {r.severity for r in checks} == {"error"}
