"""Staging, marts and reports on small built tables and on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import UTC, ledger_frame, raw_frame, raw_row, record

from tracklake import jobs
from tracklake.operators import marts, reports, staging


def _two_row_tables(spark):
    rows = [
        raw_row("hub_7.csv", "early", 1, record("41", "taxi", "22.5", "19.5", "2025-11-04T06:15:00", "903.25"),
                dt.date(2025, 11, 4), "harbour"),
        raw_row("hub_7.csv", "early", 2, record("57", "minibus", "40.5", "38.5", "2025-11-04T06:15:30", "77.5"),
                dt.date(2025, 11, 4), "harbour"),
    ]
    ledger = [("hub_7.csv", "early", dt.date(2025, 11, 4), "harbour", 2, dt.datetime(2026, 1, 2, tzinfo=UTC))]
    return raw_frame(spark, rows), ledger_frame(spark, ledger)


def test_run_mart_of_two_row_file(spark):
    raw, ledger = _two_row_tables(spark)
    row = marts.fct_trajectory_runs(staging.stg_trajectory_records(raw), ledger).collect()[0]
    assert row.trajectory_record_count == 2 and row.vehicle_count == 2
    assert row.average_track_speed == pytest.approx(31.5)
    assert row.average_observed_speed == pytest.approx(29.0)
    assert row.first_observed_at == dt.datetime(2025, 11, 4, 6, 15, 0)
    assert row.last_observed_at == dt.datetime(2025, 11, 4, 6, 15, 30)
    assert row.metadata_row_count == 2


def test_type_mart_of_two_row_file(spark):
    raw, _ = _two_row_tables(spark)
    got = {r.vehicle_type: r for r in marts.vehicle_type_metrics(staging.stg_trajectory_records(raw)).collect()}
    assert (got["taxi"].trajectory_record_count, got["taxi"].vehicle_count) == (1, 1)
    assert got["minibus"].average_track_speed == pytest.approx(40.5)
    assert got["minibus"].average_observed_speed == pytest.approx(38.5)


def test_track_speed_weighs_rows_and_vehicles_count_once(spark):
    rows = [raw_row("a.csv", "r", i, record("1", "car", "10", "1", "2026-01-01 00:00:0%d" % i)) for i in range(1, 4)]
    rows.append(raw_row("a.csv", "r", 4, record("2", "car", "50", "1", "2026-01-01 00:00:09")))
    rows.append(raw_row("b.csv", "r", 1, record("1", "car", "10", "1", "2026-01-01 00:00:09")))
    staged = staging.stg_trajectory_records(raw_frame(spark, rows))
    runs = {r.source_file: r for r in marts.file_run_metrics(staged).collect()}
    assert runs["a.csv"].average_track_speed == pytest.approx(20.0)
    assert runs["b.csv"].vehicle_count == 1
    types = marts.vehicle_type_metrics(staged).collect()
    assert len(types) == 1 and types[0].vehicle_count == 2


def test_blank_ids_offsets_and_missing_keys(spark):
    odd = record("", "", "", "", "2026-01-01T03:00:00+03:00")
    del odd["lat"]
    odd[" type"] = "bus"  # a header name with a leading space is a different key
    staged = staging.stg_trajectory_records(raw_frame(spark, [raw_row("x.csv", "001", 1, odd)])).collect()[0]
    assert staged.track_id is None and staged.vehicle_type is None
    assert staged.latitude is None and staged.observed_speed is None
    assert staged.observed_at == dt.datetime(2026, 1, 1, 3, 0, 0)


@pytest.mark.parametrize("bad", ["north", "NaN", " "])
def test_strict_measure_cast_fails(spark, bad):
    rec = record("1", "car", "1", "1", "2026-01-01T00:00:00", lat=bad)
    staged = staging.stg_trajectory_records(raw_frame(spark, [raw_row("x.csv", "1", 1, rec)]))
    with pytest.raises(Exception):
        staged.select("latitude").collect()
    assert staged.count() == 1


def test_elapsed_seconds_time_fails(spark):
    rec = record("1", "car", "1", "1", "0.04")
    staged = staging.stg_trajectory_records(raw_frame(spark, [raw_row("x.csv", "1", 1, rec)]))
    with pytest.raises(Exception):
        staged.select("observed_at").collect()


def test_reports_put_null_dates_first(spark):
    rows = [
        raw_row("a.csv", "001", 1, record("1", "car", "1", "1", "2026-01-01T00:00:00"), dt.date(2026, 1, 1)),
        raw_row("b.csv", "002", 1, record("1", "car", "1", "1", "2026-01-01T00:00:00"), None),
        raw_row("c.csv", "010", 1, record("1", "car", "1", "1", "2026-01-01T00:00:00"), dt.date(2026, 1, 3)),
        raw_row("d.csv", "009", 1, record("1", "car", "1", "1", "2026-01-01T00:00:00"), dt.date(2026, 1, 3)),
    ]
    staged = staging.stg_trajectory_records(raw_frame(spark, rows))
    mart = marts.fct_trajectory_runs(staged, ledger_frame(spark, []))
    order = [(r.dataset_date, r.run_identifier) for r in reports.runs_summary(mart).collect()]
    assert order == [(None, "002"), (dt.date(2026, 1, 3), "010"), (dt.date(2026, 1, 3), "009"), (dt.date(2026, 1, 1), "001")]
    cov = [r.dataset_date for r in reports.trajectory_coverage(mart).collect()]
    assert cov[0] is None
    types = [r.dataset_date for r in reports.vehicle_type_counts(marts.vehicle_type_metrics(staged)).collect()]
    assert types[0] is None


def test_approximate_counts_within_bounds(spark, small_dir):
    exact = {tuple(r[:4]): r.vehicle_count for r in jobs.file_run_metrics(spark, small_dir).collect()}
    for r in jobs.approx_vehicle_count_runs(spark, small_dir).collect():
        want = exact[tuple(r[:4])]
        bound = 1 if want < 20 else 0.05 * want
        assert abs(r.approx_vehicle_count - want) <= bound
        assert (r.approx_vehicle_count == 0) == (want == 0)
