"""Single vehicles: their tracks, the distance they cover and where and when they slow down.

A track is one track id in one file, run, date and area.  Its positions are the
observations with a time, a latitude and a longitude, in the order of time, row
number, latitude and longitude.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.marts import exact_mean
from tracklake.schemas import RUN_KEY, TYPE_KEY

TRACK_KEY = [*RUN_KEY, "track_id"]
EARTH_RADIUS = 6_371_000.0
LONGEST_GAP = 5
"""Seconds between two positions beyond which a vehicle counts as lost from view."""

_ORDER = ["observed_at", "row_number", "latitude", "longitude"]


def distance_traveled(staged: DataFrame) -> DataFrame:
    """Per date, area, run and vehicle type, the vehicles with a distance and the sum of their distances.

    Every record of a vehicle repeats its whole distance, so each vehicle counts
    with its greatest one.  Latest date first, then longest distance, NULLs first.
    """
    distance = F.max(F.when(F.col("track_id").isNotNull(), F.col("traveled_distance"))).alias("distance")
    vehicles = staged.groupBy(*TYPE_KEY, "source_file", "track_id").agg(distance)
    totals = vehicles.groupBy(*TYPE_KEY).agg(
        F.count("distance").alias("vehicle_count"), F.sum("distance").alias("distance_traveled")
    )
    return totals.orderBy(F.desc_nulls_first("dataset_date"), F.desc_nulls_first("distance_traveled"))


def traffic_by_interval(staged: DataFrame, interval: str = "15 minutes") -> DataFrame:
    """Vehicles and mean speed per area, run and interval of the written time, whatever the session's time zone."""
    timed = _started(_read_once(staged).where("observed_at is not null"), interval, "interval_start")
    return timed.groupBy("area", "run_identifier", "interval_start").agg(
        F.count_distinct(F.when(F.col("track_id").isNotNull(), _vehicle())).alias("vehicle_count"),
        exact_mean("observed_speed").alias("average_observed_speed"),
    )


def vehicle_tracks(staged: DataFrame) -> DataFrame:
    """One row per track: its type, records, distances by file and by positions, speeds and times.

    ``path_length`` adds up the metres between neighbouring positions; it is 0 for
    a single position and NULL without any.
    """
    tracked = _read_once(staged.where("track_id is not null"))
    placed = _is_position()
    steps = followed(tracked.where(placed))
    steps = steps.select(*tracked.columns, F.coalesce(_metres(), F.lit(0.0)).alias("metres"))
    others = tracked.where(~placed).withColumn("metres", F.lit(None).cast("double"))
    return steps.unionByName(others).groupBy(*TRACK_KEY).agg(
        F.min("vehicle_type").alias("vehicle_type"),
        F.count(F.lit(1)).alias("record_count"),
        F.max("traveled_distance").alias("traveled_distance"),
        F.sum("metres").alias("path_length"),
        exact_mean("observed_speed").alias("average_observed_speed"),
        F.max("observed_speed").alias("top_speed"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def traffic_map(staged: DataFrame, decimals: int = 3) -> DataFrame:
    """Vehicles, metres, seconds and mean speed per area, run, hour and map cell.

    A cell is named by its south-west corner, latitude and longitude rounded down
    to ``decimals``.  The way from a position to the next one counts where it starts.
    """
    steps = _started(followed(_read_once(staged.where("track_id is not null")).where(_is_position())), "1 hour", "hour_start")
    corner = lambda name: F.floor(name, F.lit(decimals)).cast(f"decimal(18,{decimals})").alias(f"cell_{name}")
    seconds = _seconds(F.col("next.observed_at") - F.col("observed_at"))
    cells = steps.groupBy("area", "run_identifier", "hour_start", corner("latitude"), corner("longitude")).agg(
        F.count_distinct(_vehicle()).alias("vehicle_count"),
        F.coalesce(F.sum(_metres()), F.lit(0.0)).alias("travelled_metres"),
        F.coalesce(F.sum(seconds), F.lit(0)).cast("double").alias("travelled_seconds"),
    )
    speed = 3.6 * F.col("travelled_metres") / F.nullif(F.col("travelled_seconds"), F.lit(0.0))
    return cells.withColumn("mean_speed", speed)


def resampled_tracks(staged: DataFrame) -> DataFrame:
    """One position per whole second of every track, interpolated where it was not observed.

    Of positions with the same time, the first by row number, latitude, longitude
    and speed counts.  Seconds in a gap longer than ``LONGEST_GAP`` get no row, and
    a speed between positions is NULL if one of them lacks it.
    """
    speed = F.col("observed_speed")
    first = F.min(F.struct("row_number", "latitude", "longitude", speed.isNull().alias("slow"), speed)).alias("p")
    read = _read_once(staged.where("track_id is not null"))
    points = read.where(_is_position()).groupBy(*TRACK_KEY, "observed_at").agg(first)
    steps = followed(points.select(*TRACK_KEY, "observed_at", "p.row_number", "p.latitude", "p.longitude", "p.observed_speed"))

    second = F.expr("interval 1 second")
    gap = F.col("next.observed_at") - F.col("observed_at")
    near = F.coalesce(gap <= F.expr(f"interval {LONGEST_GAP} seconds"), F.lit(False))
    # From the whole second at or before a position to the last one before the next position.
    whole = _started(steps, "1 second", "from_second")
    last = F.when(near, F.col("next.observed_at") - F.expr("interval 1 microsecond")).otherwise(F.col("observed_at"))
    seconds = F.explode(F.sequence("from_second", last, second)).alias("second_at")
    rows = whole.select("*", seconds).where("second_at >= observed_at")
    share = F.coalesce(_seconds(F.col("second_at") - F.col("observed_at")).cast("double") / _seconds(gap).cast("double"), F.lit(0.0))

    def between(name: str) -> Column:
        here, there = F.col(name).cast("double"), F.col(f"next.{name}").cast("double")
        return F.when(F.col("second_at") == F.col("observed_at"), here).otherwise(here + (there - here) * share).alias(name)

    return rows.select(*TRACK_KEY, "second_at", *map(between, ("latitude", "longitude", "observed_speed")))


def followed(points: DataFrame) -> DataFrame:
    """``points`` with ``next``: time, place and speed of the next position of the track, NULL for the last.

    Neighbours are found within each hour of a track, and then from hour to hour,
    so that no task has to sort the whole of a very long track.
    """
    hourly = _started(points, "1 hour", "_hour")
    point = F.struct("observed_at", "latitude", "longitude", "observed_speed")
    within = Window.partitionBy(*TRACK_KEY, "_hour").orderBy(*_ORDER)
    marked = hourly.withColumn("next", F.lead(point).over(within)).withColumn("_first", F.first(point).over(within))
    along = Window.partitionBy(*TRACK_KEY).orderBy("_hour")
    ends = marked.where("next is null").withColumn("next", F.lead("_first").over(along))
    return marked.where("next is not null").unionByName(ends).drop("_hour", "_first")


def _vehicle() -> Column:
    """Track ids repeat between files."""
    return F.struct("source_file", "track_id")


def _read_once(staged: DataFrame) -> DataFrame:
    """``staged`` with times, places and speeds that are read from the payload once a record.

    Spark moves a filter on a column below the column's own expression and repeats
    that in it, here the parsing of the payload.  It can't do so with exploded values.
    """
    measures = ["observed_at", "latitude", "longitude", "observed_speed"]
    others = [name for name in staged.columns if name not in measures]
    return staged.select(*others, F.explode_outer(F.array(F.struct(*measures))).alias("_read")).select(*others, "_read.*")


def _is_position() -> Column:
    return reduce(Column.__and__, (F.col(name).isNotNull() for name in ("observed_at", "latitude", "longitude")))


def _started(rows: DataFrame, interval: str, name: str) -> DataFrame:
    """``rows`` with the start of the interval that holds ``observed_at``, as written."""
    return rows.withColumn(name, F.window("observed_at", interval)).withColumn(name, F.col(name)["start"])


def _metres() -> Column:
    """Great-circle distance from a position to the next one."""
    a, b = F.radians(F.col("latitude").cast("double")), F.radians(F.col("next.latitude").cast("double"))
    east = F.radians(F.col("next.longitude").cast("double") - F.col("longitude").cast("double"))
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def _seconds(span: Column) -> Column:
    return span.cast("interval second").cast("decimal(18,6)")
