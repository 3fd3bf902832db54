"""Incremental maintenance of the stored run mart.

A new batch of raw records touches some loads (file and run).  Only their
groups are recomputed, over every record of those loads stored so far, and
added to the mart under the next version number.  Readers take each load's
rows of its latest version.  Rows of untouched groups stay as stored, and
applying a batch twice changes nothing.  An upsert writes a few files however
many loads the mart holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tracklake.operators import marts, staging
from tracklake.schemas import FCT_TRAJECTORY_RUNS, LOAD_KEY
from tracklake.sources import raw_layer

_COLUMNS = [f.name for f in FCT_TRAJECTORY_RUNS.fields]


def upsert_run_mart(records_so_far: DataFrame, batch: DataFrame, ledger: DataFrame, mart_path: str) -> None:
    """Recompute the groups ``batch`` touches and merge them into the mart.

    ``records_so_far`` has to hold all records of the loads in ``batch``; others are passed over.
    """
    # One row per load, so the records are filtered where they are read and not shuffled.
    touched = F.broadcast(batch.select(*LOAD_KEY).distinct())
    scope = records_so_far.join(touched, LOAD_KEY, "left_semi")
    fresh = marts.fct_trajectory_runs(staging.stg_trajectory_records(scope), staging.stg_load_metadata(ledger))
    spark = batch.sparkSession
    latest = _versions(spark, mart_path).agg(F.max("version")).first()[0] if raw_layer.exists(spark, mart_path) else None
    fresh.select(*_COLUMNS, F.lit((latest or 0) + 1).cast("bigint").alias("version")).write.mode("append").parquet(mart_path)


def read_run_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The mart's current rows."""
    versions = _versions(spark, mart_path)
    latest = F.max("version").over(Window.partitionBy(*LOAD_KEY))
    return versions.withColumn("latest", latest).where("version = latest").select(_COLUMNS)


def _versions(spark: SparkSession, mart_path: str) -> DataFrame:
    return spark.read.schema(StructType([*FCT_TRAJECTORY_RUNS.fields, StructField("version", LongType())])).parquet(mart_path)
