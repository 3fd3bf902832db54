"""Vehicle tracks, traffic reports and resampling against plain loops and SQL."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from compare import assert_same_rows, spark_rows
from helpers import UTC, raw_frame, raw_row, record
from tracklake.operators import staging, tracks

START = dt.datetime(2026, 3, 29, 1, 59, 50)


def _rows():
    """Tracks around a full hour, with ties, missing values, gaps and ids that repeat between files."""
    pick = random.Random(3)
    rows = []
    for number in range(1, 240):
        moment = START + dt.timedelta(seconds=pick.choice([0, 1, 2, 3.5, 4.25, 9.999999, 10, 12.5, 30, 31, 3700]))
        place = {"lat": pick.choice(["9.0", "9.003", "-0.0004", "9.0031", ""]), "lon": pick.choice(["38.7", "38.7021", "-0.001"])}
        payload = record(pick.choice(["1", "2", "3", ""]), pick.choice(["Car", "Bus", ""]), "1", pick.choice(["5", "7.5", ""]), "" if number % 17 == 0 else moment.isoformat(), traveled=pick.choice(["10", "12.5", ""]), **place)
        area = pick.choice(["old", None])
        rows.append(raw_row(pick.choice(["a.csv", "b.csv"]), "001", number, payload, None, area))
    return rows


@pytest.fixture(scope="module")
def staged(spark):
    return staging.stg_trajectory_records(raw_frame(spark, _rows())).cache()


def _tracks(rows):
    found = defaultdict(list)
    for r in rows:
        if r.track_id is not None:
            found[r.source_file, r.run_identifier, r.dataset_date, r.area, r.track_id].append(r)
    for key, members in found.items():
        placed = [r for r in members if None not in (r.observed_at, r.latitude, r.longitude)]
        yield key, members, sorted(placed, key=lambda r: (r.observed_at, r.row_number, r.latitude, r.longitude))


def _metres(a, b):
    p, q, east = map(math.radians, map(float, (a.latitude, b.latitude, b.longitude - a.longitude)))
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(east / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def test_tracks_equal_a_plain_loop(staged):
    want = {}
    for key, members, placed in _tracks(staged.collect()):
        path = sum(map(_metres, placed, placed[1:])) if placed else None
        kinds = [r.vehicle_type for r in members if r.vehicle_type]
        distances = [r.traveled_distance for r in members if r.traveled_distance is not None]
        want[key] = (len(members), min(kinds, default=None), max(distances, default=None), path and pytest.approx(path, rel=1e-9))
    found = tracks.vehicle_tracks(staged).collect()
    assert {r[0:5]: (r.record_count, r.vehicle_type, r.traveled_distance, r.path_length) for r in found} == want
    twice = {r[0:5]: r.path_length for r in tracks.vehicle_tracks(staged.union(staged)).collect()}
    assert twice == {r[0:5]: r.path_length and pytest.approx(r.path_length) for r in found}


def test_map_equals_a_plain_loop(staged):
    cells = defaultdict(lambda: [set(), 0.0, 0.0])
    floor = lambda value: Decimal(math.floor(value * 1000)) / 1000
    for key, _, placed in _tracks(staged.collect()):
        for here, there in zip(placed, [*placed[1:], None]):
            cell = cells[here.area, here.observed_at.replace(minute=0, second=0, microsecond=0), floor(here.latitude), floor(here.longitude)]
            cell[0].add((here.source_file, here.track_id))
            if there:
                cell[1] += _metres(here, there)
                cell[2] += (there.observed_at - here.observed_at).total_seconds()
    want = {k: (len(v), pytest.approx(m), pytest.approx(s), pytest.approx(3.6 * m / s) if s else None) for k, (v, m, s) in cells.items()}
    got = tracks.traffic_map(staged.union(staged)).collect()
    assert {(r.area, *r[2:5]): (r.vehicle_count, r.travelled_metres, r.travelled_seconds, r.mean_speed) for r in got} == want


def test_seconds_equal_a_plain_loop(staged):
    want = {}
    for key, _, placed in _tracks(staged.collect()):
        points = {}
        for r in sorted(placed, key=lambda r: (r.row_number, r.latitude, r.longitude, r.observed_speed is None, r.observed_speed or 0)):
            points.setdefault(r.observed_at, r)
        times = sorted(points)
        for here, there in zip(times, [*times[1:], None]):
            second = here.replace(microsecond=0) + dt.timedelta(seconds=here.microsecond > 0)
            near = there is not None and there - here <= dt.timedelta(seconds=5)
            while second == here or (near and second < there):
                a, b = points[here], points[there if second > here else here]
                share = (second - here) / (there - here) if second > here else 0
                values = [(getattr(a, n), getattr(b, n)) for n in ("latitude", "longitude", "observed_speed")]
                want[(*key, second)] = [None if None in v else pytest.approx(float(v[0]) + float(v[1] - v[0]) * share) for v in values]
                second += dt.timedelta(seconds=1)
    got = tracks.resampled_tracks(staged.union(staged)).collect()
    assert len(got) == len(want) > 20 and {r[0:6]: list(r[6:]) for r in got} == want


def test_written_times_hold_in_any_time_zone(spark, staged):
    row = raw_row("a.csv", "1", 1, record("1", "car", "1", "1", "2026-03-29T08:15:00"), loaded_at=dt.datetime(2026, 4, 1, tzinfo=UTC))
    exact = staging.stg_trajectory_records(raw_frame(spark, [row]))
    seen = []
    for zone in ("UTC", "Europe/Berlin", "Asia/Kathmandu"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert tracks.traffic_by_interval(exact).first().interval_start == dt.datetime(2026, 3, 29, 8, 15)
        seen.append([sorted(map(str, job(staged).collect())) for job in (tracks.traffic_by_interval, tracks.traffic_map, tracks.resampled_tracks)])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen[0] == seen[1] == seen[2]


@pytest.mark.parametrize("job", [tracks.vehicle_tracks, tracks.traffic_map, tracks.traffic_by_interval, tracks.resampled_tracks])
def test_filters_do_not_parse_payloads_again(spark, capsys, job):
    job(staging.stg_trajectory_records(raw_frame(spark, _rows()))).explain()
    parsing = [line for line in capsys.readouterr().out.splitlines() if "from_json" in line]
    assert parsing and all("Project" in line and line.count("from_json") == 1 for line in parsing)


def test_distance_ignores_repeated_loads(spark, staged):
    assert_same_rows(tracks.distance_traveled(staged.union(staged)), spark_rows(tracks.distance_traveled(staged)))
