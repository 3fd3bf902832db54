"""Load audit reports over the ledger and the raw records.

The ledger says what each load claimed (file, run, rows, when); the raw table
holds what was stored.  These reports put the two side by side per load and
measure how long after its observation date each load arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_KEY = ["source_file", "run_identifier"]


def load_history(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per ledger row, with the stored records of its (file, run).

    ``record_rows`` counts raw records of the load (0 when none are stored),
    ``counts_match`` compares it with the ledger's ``row_count`` and
    ``lateness_days`` is the load day (UTC) minus the dataset date, NULL when
    the load has no date.  Records are counted per load before the join, so
    a file holding most of the records is reduced map-side and the join sees
    one row per load on each side.
    """
    stored = raw.groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("_stored"))
    record_rows = F.coalesce(F.col("_stored"), F.lit(0)).cast("bigint")
    return ledger.join(stored, LOAD_KEY, "left").select(
        "source_file",
        "run_identifier",
        "dataset_date",
        "area",
        "row_count",
        "loaded_at",
        record_rows.alias("record_rows"),
        (F.col("row_count") == record_rows).alias("counts_match"),
        F.datediff(F.to_date("loaded_at"), F.col("dataset_date")).alias("lateness_days"),
    )


def late_loads(history: DataFrame, min_days: int = 1) -> DataFrame:
    """Per area: loads, loads with a date, loads more than ``min_days`` days
    late, and the greatest lateness; areas in binary order, NULL first."""
    late = F.col("lateness_days") > F.lit(min_days)
    return (
        history.groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.count("lateness_days").alias("dated_loads"),
            F.count_if(late).alias("late_loads"),
            F.max("lateness_days").alias("max_lateness_days"),
        )
        .orderBy(F.asc_nulls_first("area"))
    )
