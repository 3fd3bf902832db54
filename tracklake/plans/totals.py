"""Dashboard totals of distinct vehicles, kept current from what each batch adds.

A batch of records is reduced to one row per vehicle, date, area and type, and
only these rows are stored.  Totals are built from them, so no batch reads the
records of earlier ones.  All measures are distinct counts, greatest and least
values, which a row that is stored twice doesn't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = ["dataset_date", "area", "vehicle_type"]
LEVELS = ["type", "area", "date", "all"]
"""Levels by how many columns of ``GROUPS`` they leave out, from the right."""

_VEHICLES = (
    "dataset_date date, area string, vehicle_type string, source_file string, track_id string, "
    "top_speed decimal(24,9), first_observed_at timestamp_ntz, last_observed_at timestamp_ntz, batch string"
)


def _measures(speed: str, first: str, last: str) -> list:
    return [
        F.max(speed).alias("top_speed"), F.min(first).alias("first_observed_at"), F.max(last).alias("last_observed_at")
    ]


def add_batch(staged: DataFrame, batch: str, path: str) -> None:
    """Store the vehicles of one batch of staged records; a batch of the same name is replaced."""
    vehicles = staged.where("track_id is not null").groupBy(*GROUPS, "source_file", "track_id").agg(
        *_measures("observed_speed", "observed_at", "observed_at")
    )
    (
        vehicles.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Vehicles, top speed and observation span per type, area and date, and of all.

    A vehicle is a track id in a file, whatever runs loaded it.  It counts once in
    every group that it is seen in.
    """
    vehicles = spark.read.schema(_VEHICLES).parquet(path)
    levels = [GROUPS[: len(GROUPS) - i] for i in range(len(LEVELS))]
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.bit_count(F.grouping_id()).cast("int") + 1)
    totals = vehicles.groupingSets([[F.col(name) for name in names] for names in levels], *GROUPS).agg(
        level.alias("level"),
        F.count_distinct(F.struct("source_file", "track_id")).alias("vehicle_count"),
        *_measures("top_speed", "first_observed_at", "last_observed_at"),
    )
    return totals.where("vehicle_count > 0").select(
        "level", *GROUPS, "vehicle_count", "top_speed", "first_observed_at", "last_observed_at"
    )
