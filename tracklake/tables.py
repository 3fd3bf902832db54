"""Access to input tables stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet carries its own schema; the raw tables are additionally cast to
    their declared schema by the callers that need exact types.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tracklake.schemas import RAW_RECORDS

    return conform(read_table(spark, tables_dir, "trajectory_records"), RAW_RECORDS)


def wide_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the wide recordings; each line is parsed on its own."""
    return read_table(spark, tables_dir, "wide_lines")


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tracklake.schemas import LOAD_LEDGER

    return conform(read_table(spark, tables_dir, "load_metadata"), LOAD_LEDGER)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
