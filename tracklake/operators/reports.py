"""Dashboard reports over the marts.

Report order puts NULL dates first when sorting newest first, as the warehouse
the dashboards were written for does, and compares run ids as binary text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def runs_summary(run_mart: DataFrame) -> DataFrame:
    """The run mart without load times, newest date first, then run descending."""
    return run_mart.select(
        "dataset_date",
        "area",
        "run_identifier",
        "source_file",
        "trajectory_record_count",
        "metadata_row_count",
        "vehicle_count",
        "average_track_speed",
        "average_observed_speed",
        "first_observed_at",
        "last_observed_at",
    ).orderBy(F.desc_nulls_first("dataset_date"), F.desc_nulls_first("run_identifier"))


def vehicle_type_counts(type_mart: DataFrame) -> DataFrame:
    """Vehicles and records per type, date, area and run; newest date first,
    then most vehicles first."""
    return type_mart.select(
        "dataset_date",
        "area",
        "run_identifier",
        "vehicle_type",
        "vehicle_count",
        "trajectory_record_count",
        "average_track_speed",
        "average_observed_speed",
    ).orderBy(F.desc_nulls_first("dataset_date"), F.desc_nulls_first("vehicle_count"))


def trajectory_coverage(run_mart: DataFrame) -> DataFrame:
    """Earliest and latest observation and total records per date, area and run."""
    return (
        run_mart.groupBy("dataset_date", "area", "run_identifier")
        .agg(
            F.min("first_observed_at").alias("first_observed_at"),
            F.max("last_observed_at").alias("last_observed_at"),
            F.sum("trajectory_record_count").cast("bigint").alias("trajectory_record_count"),
        )
        .orderBy(F.desc_nulls_first("dataset_date"), F.desc_nulls_first("run_identifier"))
    )
