"""Builders of small raw tables and landing folders for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from tracklake.schemas import LOAD_LEDGER, RAW_RECORDS

UTC = dt.timezone.utc
FIELDS = "track_id;type;traveled_d;avg_speed;lat;lon;speed;lon_acc;lat_acc;time"


def raw_row(source_file, run, row_number, payload, date=None, area=None, loaded_at=None):
    payload = dict(payload)

    def num(v):
        return None if v in (None, "") else Decimal(v)

    return (
        source_file,
        run,
        date,
        area,
        row_number,
        json.dumps(payload, sort_keys=True),
        payload.get("track_id"),
        payload.get("type"),
        num(payload.get("traveled_d")),
        num(payload.get("avg_speed")),
        loaded_at or dt.datetime(2026, 1, 2, tzinfo=UTC),
    )


def record(track_id, vtype, avg_speed, speed, time, traveled="1.0", lat="9.0", lon="38.0"):
    return {
        "track_id": track_id,
        "type": vtype,
        "traveled_d": traveled,
        "avg_speed": avg_speed,
        "lat": lat,
        "lon": lon,
        "speed": speed,
        "lon_acc": "0.1",
        "lat_acc": "0.2",
        "time": time,
    }


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_RECORDS)


def ledger_frame(spark, rows):
    return spark.createDataFrame(rows, LOAD_LEDGER)


def write_landing(root: str, files: dict[str, str]) -> None:
    """Write ``{relative path: content}`` below ``root``."""
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as handle:
            handle.write(content)


def requests_frame(spark, rows):
    schema = (
        "request_id bigint, data_path string, file_pattern string, dataset_date string, area string, "
        "run_identifier string, delimiter string, requested_at timestamp"
    )
    return spark.createDataFrame(rows, schema)
