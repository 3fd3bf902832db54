"""Wide recordings: tracks, tails, samples and cleaning on a small built file."""

from __future__ import annotations

from decimal import Decimal

from tracklake.operators import wide

LINES = [
    "track_id;type;traveled_d;avg_speed;lat;lon;speed;lon_acc;lat_acc;time",
    "1;car;40.0;20.0;9.1;38.1;19.0;0.1;0.2;0.00;9.2;38.2;21.0;0.1;0.2;0.04",
    "2;bus;10.0;5.0;9.3;38.3;5.0;0.0;0.0;0.00;",
    "3;taxi;0.0;0.0;0;0;0;0;0;0;9.4;38.4",
    "4;van;1.0;1.0",
]


def _lines(spark, rows=LINES, name="w.csv"):
    return spark.createDataFrame(
        [(i + 1, name, i + 1, line) for i, line in enumerate(rows)],
        "line_id bigint, source_file string, line_number int, line string",
    )


def test_tracks_and_tails(spark):
    lines = _lines(spark)
    tracks = {r.track_id: r for r in wide.read_wide_tracks(lines).collect()}
    assert tracks["1"].traveled_d == Decimal("40.000000000") and tracks["4"].type == "van"
    tails = {r.track_id: r.tail_size for r in wide.read_wide_tail(lines).collect()}
    assert tails == {"1": 12, "2": 7, "3": 8, "4": 0}
    width = wide.max_row_width(lines).collect()[0]
    assert (width.max_tail, width.slots) == (12, 2)
    padded = wide.pad_ragged(lines).collect()
    assert {len(r.padded) for r in padded} == {12}


def test_unpivot_and_cleaning(spark):
    lines = _lines(spark)
    samples = wide.unpivot_samples(lines)
    assert samples.count() == 6
    kept_null = wide.drop_all_null_rows(samples)
    assert kept_null.count() == 5
    kept = wide.drop_all_zero_rows(kept_null).collect()
    assert sorted((r.track_id, r.sample_index) for r in kept) == [("1", 0), ("1", 1), ("2", 0), ("3", 1)]
    partial = [r for r in kept if r.track_id == "3"][0]
    assert (partial.lat, partial.lon, partial.time) == ("9.4", "38.4", None)


def test_unpivot_loses_no_element(spark):
    lines = _lines(spark)
    tails = {r.line_number: r.tail for r in wide.read_wide_tail(lines).collect()}
    groups = {}
    for r in wide.unpivot_samples(lines).orderBy("line_number", "sample_index").collect():
        groups.setdefault(r.line_number, []).extend([r.lat, r.lon, r.speed, r.lon_acc, r.lat_acc, r.time])
    for line, tail in tails.items():
        got = groups.get(line, [])
        assert got[: len(tail)] == list(tail) and all(v is None for v in got[len(tail):])


def test_spaced_separator_and_metrics(spark):
    rows = ["h", "7; car; 2.0; 10.0; 9.1; 38.1; 4.0; 0; 0; 0.5;", "7; car; 2.0; 30.0; 9.1; 38.1; 6.0; 0; 0; 1.5"]
    metrics = wide.wide_file_metrics(_lines(spark, rows)).collect()[0]
    assert (metrics.track_lines, metrics.vehicle_count, metrics.sample_count) == (2, 1, 2)
    assert metrics.average_track_speed == 20.0 and metrics.max_elapsed_seconds == 1.5
    narrow = wide.wide_to_narrow_records(_lines(spark, rows)).collect()
    assert sorted(r.elapsed_seconds for r in narrow) == [Decimal("0.500000000"), Decimal("1.500000000")]


def test_file_without_data_lines(spark):
    metrics = wide.wide_file_metrics(_lines(spark, ["header"])).collect()[0]
    assert (metrics.track_lines, metrics.sample_count, metrics.average_track_speed) == (0, 0, None)
