"""Loads that are stored, refused, taken out and set aside as a whole."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import FIELDS, UTC, raw_frame, raw_row, record, write_landing
from tracklake.plans import commits

DAYS = [dt.datetime(2026, 1, day, tzinfo=UTC) for day in range(1, 8)]


def _row(file, run, number, day, **changes):
    return raw_row(file, run, number, record("1", "car", "1", "1", "2026-01-01T00:00:00") | changes, loaded_at=DAYS[day])


def _loads():
    good = [_row("a.csv", "001", n, 0) for n in (1, 2)] + [_row("a.csv", "1", 1, 0)]
    again = [_row("a.csv", "001", n, 1) for n in (1, 2, 3)]
    doubled = [_row("b.csv", "001", 1, 2)] * 2
    mended = [_row("b.csv", "001", 1, 3), _row("b.csv", "001", 2, 3)]
    return good + again + doubled + mended


def _landing(root):
    good = f"{FIELDS}\n1;car;1;1;9;38;5;0;0;2026-01-01T00:00:00"
    files = {
        "d/bad.csv": good.replace("9;38", "north;38") + "\n2;car;1;1;9;38;5;0;0;2026-01-01T00:00:00",
        "d/day.csv": good.replace("2026-01-01", "2026-02-30"),
        "d/good.csv": good,
    }
    write_landing(root, files)
    return files


def test_records_of_removed_loads_are_not_shuffled(spark, capsys):
    rows = raw_frame(spark, _loads()).checkpoint()
    picked = commits.records_of(rows.where("source_file = 'a.csv'").checkpoint(), rows)
    picked.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out and picked.count() == 6
