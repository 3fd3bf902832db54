"""Loads as units: stored whole or not at all, and taken out again whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.casts import fails_staging
from tracklake.functions.payload import payload_field, payload_struct
from tracklake.schemas import LOAD_KEY
from tracklake.session import checkpoint_root
from tracklake.sources import raw_layer

_FIELDS = ["lat", "lon", "speed", "lon_acc", "lat_acc", "time"]


def commit_loads(records: DataFrame, warehouse_root: str) -> DataFrame:
    """Store the loads in ``records``: the rows of one file, run and load time, in the order of load times.

    A load is skipped if its file and run are in the ledger by then, and refused if
    two of its rows share a row number.  The others are stored: all records, then
    all ledger rows in one file, which is the commit.  A run stopped before it
    leaves nothing that :func:`~tracklake.sources.raw_layer.read_committed` shows,
    and the next run stores the same loads over what is left.

    Returns one row per load: source_file, run_identifier, loaded_at, status and
    record_count, its rows with repeats.
    """
    checkpoint_root(records.sparkSession)
    load = [*LOAD_KEY, "loaded_at"]
    # Rows are counted per row number first, so that a load of most rows is spread over many tasks.
    loads = records.groupBy(*load, "row_number").agg(F.count(F.lit(1)).alias("rows")).groupBy(*load).agg(
        F.sum("rows").alias("record_count"), (F.max("rows") > 1).alias("repeats")
    )
    known = raw_layer.read_ledger(records.sparkSession, warehouse_root).select(*LOAD_KEY, F.lit(True).alias("known")).distinct()
    first = F.min(F.when(~F.col("repeats"), F.col("loaded_at"))).over(Window.partitionBy(*LOAD_KEY))
    skipped = F.col("known") | (F.col("loaded_at") > first)
    status = F.when(skipped, "skipped").when(F.col("repeats"), "refused").otherwise("loaded")
    judged = loads.join(known, LOAD_KEY, "left").select(*load, status.alias("status"), "record_count").checkpoint()

    stored = records.join(judged.where("status = 'loaded'").select(load), load, "left_semi")
    raw_layer.write_records(stored, warehouse_root)
    settings = stored.groupBy(*load).agg(
        F.max("dataset_date").alias("dataset_date"), F.max("area").alias("area"), F.count(F.lit(1)).cast("int").alias("row_count")
    )
    raw_layer.append_ledger(settings, warehouse_root)
    return judged


def retract_unreadable_loads(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Take every load out of the warehouse that has a payload value on which the staging view fails.

    Its records, good ones included, are kept aside below ``raw/retracted``, and its
    file can be loaded again for the same run.  Stopped at any point, the next run
    ends the work: loads stay until their records are aside, and those are written
    by load, so they are replaced and not repeated.

    Returns one row per load: source_file, run_identifier, removed_records and
    bad_records, both with repeats.
    """
    checkpoint_root(spark)
    records = raw_layer.read_records(spark, warehouse_root)
    payload = payload_struct(F.col("raw_payload"), _FIELDS)
    checked = records.withColumn("_payload", payload)
    fails = F.lit(False)
    for name in _FIELDS:
        fails = fails | fails_staging(F.lit(name), payload_field(F.col("_payload"), name))
    loads = checked.groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("removed_records"), F.count_if(fails).alias("bad_records"))
    removed = loads.where("bad_records > 0").checkpoint()
    (
        records_of(removed, records)
        .hint("rebalance", *LOAD_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_identifier", "source_file")
        .parquet(f"{warehouse_root.rstrip('/')}/raw/retracted")
    )
    raw_layer.remove_loads(removed, warehouse_root)
    return removed


def records_of(loads: DataFrame, records: DataFrame) -> DataFrame:
    """The ``records`` of ``loads``, picked where they are read: shuffled by load, a large one would meet in one task."""
    return records.join(F.broadcast(loads.select(*LOAD_KEY)), LOAD_KEY, "left_semi")
