"""Raw layer, views, mart upserts, streaming marts and the JDBC target."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from compare import assert_same_rows, spark_rows
from helpers import UTC, ledger_frame, raw_frame, raw_row, record

from tracklake.operators import marts, staging
from tracklake.plans import merge
from tracklake.sources import jdbc
from tracklake.streaming import marts as mart_stream


def _rows():
    t1 = dt.datetime(2026, 1, 2, tzinfo=UTC)
    t2 = dt.datetime(2026, 1, 9, tzinfo=UTC)
    return [
        raw_row("a b+c.csv", "001", 1, record("1", "car", "10", "5", "2026-01-01T00:00:00"), dt.date(2026, 1, 1), "marché_nord", t1),
        raw_row("a b+c.csv", "001", 2, record("2", "car", "20", "6", "2026-01-01T00:00:01"), dt.date(2026, 1, 1), "marché_nord", t1),
        raw_row("x.csv", "manual__2025-03-05T08:12:11+00:00", 1, record("1", "bus", "30", "", "2026-01-02T00:00:00"), None, None, t2),
    ]


def test_upserts_equal_full_rebuild_and_are_idempotent(spark, tmp_path):
    raw = raw_frame(spark, _rows())
    ledger = ledger_frame(spark, [])
    path = str(tmp_path / "mart")
    first = raw.filter("loaded_at < '2026-01-05'")
    merge.upsert_run_mart(first, first, ledger, path)
    merge.upsert_run_mart(raw, raw.filter("loaded_at >= '2026-01-05'"), ledger, path)
    merge.upsert_run_mart(raw, raw.filter("loaded_at >= '2026-01-05'"), ledger, path)
    full = marts.fct_trajectory_runs(staging.stg_trajectory_records(raw), ledger)
    assert_same_rows(merge.read_run_mart(spark, path), spark_rows(full))


def test_an_upsert_writes_few_files_for_many_loads(spark, tmp_path):
    rows = [raw_row(f"{i}.csv", "001", 1, record("1", "car", "1", "1", "2026-01-01T00:00:00")) for i in range(60)]
    raw, path = raw_frame(spark, rows), tmp_path / "mart"
    merge.upsert_run_mart(raw, raw, ledger_frame(spark, []), str(path))
    assert merge.read_run_mart(spark, str(path)).count() == 60
    assert len(list(path.rglob("*.parquet"))) < 30


def test_streaming_mart_survives_restart(spark, tmp_path):
    raw = raw_frame(spark, _rows())
    staging_dir, arrivals = str(tmp_path / "staged"), str(tmp_path / "arrivals")
    raw.coalesce(1).write.partitionBy("source_file").parquet(staging_dir)
    os.makedirs(arrivals)
    parts = sorted(
        os.path.join(d, f) for d, _, fs in os.walk(staging_dir) for f in fs if f.endswith(".parquet")
    )
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    from tracklake.schemas import RUN_KEY

    for i, part in enumerate(parts):
        shutil.copy(part, os.path.join(arrivals, f"{i}.parquet"))
        os.utime(os.path.join(arrivals, f"{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
        stream = mart_stream.raw_record_stream(spark, arrivals).drop("source_file")
        stream = stream.withColumn("source_file", stream.run_identifier.substr(1, 0))
        for q in mart_stream.start_mart_streams(stream, RUN_KEY, True, out, ckpt):
            q.awaitTermination()
    got = mart_stream.read_mart(spark, out, RUN_KEY, True)
    want = marts.file_run_metrics(staging.stg_trajectory_records(raw.withColumn("source_file", raw.run_identifier.substr(1, 0))))
    assert_same_rows(got, spark_rows(want))


def test_jdbc_targets_and_rejection():
    pg = jdbc.target_for("postgresql://user:pw@db:5433/warehouse")
    assert pg.jdbc_url == "jdbc:postgresql://db:5433/warehouse" and pg.records_table == "raw.trajectory_records"
    lite = jdbc.target_for("sqlite:////tmp/w.db")
    assert lite.jdbc_url == "jdbc:sqlite://tmp/w.db" and lite.ledger_table == "raw_load_metadata"
    with pytest.raises(jdbc.UnsupportedDatabase):
        jdbc.target_for("mysql://db/warehouse")


def test_jdbc_parts_cover_every_row_number_once():
    assert jdbc.part_predicates(2) == ["row_number % 2 = 0 OR row_number IS NULL", "row_number % 2 = 1"]
