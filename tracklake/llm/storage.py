"""Intermediate tables in the shared work folder, and joins with checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
ROW_KEY = "_row_key"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and read it back.

    The written table cuts the lineage and survives the loss of any executor.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast only if it is counted to hold at most ``rows`` rows.

    Meant for stored tables of a few numbers a row.  A larger one is returned
    unmarked, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def row_keyed(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with ``ROW_KEY``: a number that no other row has and that every reading gives again.

    It is the row's place in the Parquet files that ``rows`` reads, which must not
    change meanwhile.  Rows that are more than plain Parquet files are written
    below ``folder`` first, as a computed row has no lasting place.
    """
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString().lower() != "parquet":
        rows = stored(rows, folder, "rows")
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    files = stored(placed.groupBy("_file").agg((F.max("_at") + 1).alias("n")), folder, "files")
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    starts = small(stored(starts, folder, "starts"))
    return placed.join(starts, "_file").select(*rows.columns, (F.col("_start") + F.col("_at")).alias(ROW_KEY))
