"""Marts: per-run and per-vehicle-type aggregates of the staged records.

Means are exact decimal sums divided by counts, as doubles, so they agree with
any engine that sums decimals exactly.  Distinct vehicle counts stay exact;
Spark plans a single distinct aggregate as two partial aggregations, so a hot
group (one file holding a third of all rows) is first reduced per partition by
(group, track) before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.schemas import LOAD_KEY, RUN_KEY, TYPE_KEY


def exact_mean(col: str) -> Column:
    """Mean of non-NULL values: decimal sum over count, as a double; NULL when empty."""
    return F.sum(col).cast("double") / F.nullif(F.count(col), F.lit(0))


def _measures(with_load_times: bool) -> list[Column]:
    measures = [
        F.count(F.lit(1)).alias("trajectory_record_count"),
        F.countDistinct("track_id").alias("vehicle_count"),
        exact_mean("avg_speed").alias("average_track_speed"),
        exact_mean("observed_speed").alias("average_observed_speed"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    ]
    if with_load_times:
        measures += [F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")]
    return measures


def file_run_metrics(staged: DataFrame) -> DataFrame:
    """Per file, run, date and area: counts, distinct vehicles, mean speeds and
    first/last observation and load times.  NULL keys form their own groups."""
    return staged.groupBy(*RUN_KEY).agg(*_measures(with_load_times=True))


def ledger_counts(ledger: DataFrame) -> DataFrame:
    """One ledger count per (file, run); repeated identical ledger rows count once."""
    return ledger.groupBy(*LOAD_KEY).agg(F.max("row_count").alias("metadata_row_count"))


def fct_trajectory_runs(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """The run mart: file_run_metrics plus the row count the ledger recorded.

    Aggregation happens before the join, so the join sees one row per load on
    each side; Spark picks a broadcast join from the measured size of the
    ledger side when it is small and a shuffle join otherwise.
    """
    metrics = file_run_metrics(staged)
    return metrics.join(ledger_counts(ledger), LOAD_KEY, "left").select(
        *RUN_KEY,
        "trajectory_record_count",
        "vehicle_count",
        "average_track_speed",
        "average_observed_speed",
        "first_observed_at",
        "last_observed_at",
        "first_loaded_at",
        "last_loaded_at",
        "metadata_row_count",
    )


def vehicle_type_metrics(staged: DataFrame) -> DataFrame:
    """The vehicle-type mart: per date, area, run and type, without a file key,
    so one track id seen in two files of a group counts once."""
    return staged.groupBy(*TYPE_KEY).agg(*_measures(with_load_times=False))


def approx_vehicle_counts(staged: DataFrame, keys: list[str], rsd: float = 0.01) -> DataFrame:
    """Record counts with a HyperLogLog++ estimate of distinct vehicles.

    ``rsd`` 0.01 keeps the estimate well inside 5 % of the exact count, and
    HyperLogLog++ counts small cardinalities exactly (sparse/linear counting).
    The sketch is merged map-side, so a hot group never ships its track ids.
    """
    return staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trajectory_record_count"),
        F.approx_count_distinct("track_id", rsd).alias("approx_vehicle_count"),
    )
