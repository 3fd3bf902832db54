"""Staging models: typed views over the raw tables.

The staging view never filters or deduplicates.  Blank ids and types become
NULL and six payload fields are read strictly into decimals and a zoneless
timestamp.  Casts are lazy: a query that does not read a cast column (for
example a not-null rule on ``source_file``) never evaluates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.casts import (
    blank_to_null,
    lenient_decimal,
    lenient_timestamp_ntz,
    strict_decimal,
    strict_timestamp_ntz,
)
from tracklake.functions.payload import payload_field, payload_struct

PAYLOAD_MEASURES = [
    ("latitude", "lat"),
    ("longitude", "lon"),
    ("observed_speed", "speed"),
    ("longitude_accuracy", "lon_acc"),
    ("latitude_accuracy", "lat_acc"),
]
"""Staging column and the payload key it is read from."""


def stg_trajectory_records(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Typed 17-column staging view of the raw records.

    Without ``strict``, payload text that is no number or date-time reads as
    NULL.  The quality checks need this: they store failing rows whole, and a
    bad measure must not keep a missing key from being reported.
    """
    keys = [key for _, key in PAYLOAD_MEASURES] + ["time"]
    parsed = raw.withColumn("_payload", payload_struct(F.col("raw_payload"), keys))
    measures = [
        (strict_decimal(field, key) if strict else lenient_decimal(field)).alias(name)
        for name, key in PAYLOAD_MEASURES
        for field in [payload_field(F.col("_payload"), key)]
    ]
    time = payload_field(F.col("_payload"), "time")
    return parsed.select(
        "source_file",
        "run_identifier",
        "dataset_date",
        "area",
        "row_number",
        "raw_payload",
        blank_to_null(F.col("track_id")).alias("track_id"),
        blank_to_null(F.col("vehicle_type")).alias("vehicle_type"),
        "traveled_distance",
        "avg_speed",
        *measures,
        (strict_timestamp_ntz(time, "time") if strict else lenient_timestamp_ntz(time)).alias("observed_at"),
        "loaded_at",
    )


def stg_load_metadata(ledger: DataFrame) -> DataFrame:
    """The ledger without a surrogate id: six columns, all rows kept."""
    return ledger.select("source_file", "run_identifier", "dataset_date", "area", "row_count", "loaded_at")


def payload_fields(raw: DataFrame) -> DataFrame:
    """The ten standard payload fields of every raw record as text.

    An absent key or a JSON null gives NULL; ``''`` stays ``''``.
    """
    from tracklake.schemas import STANDARD_FIELDS

    parsed = raw.withColumn("_payload", payload_struct(F.col("raw_payload"), list(STANDARD_FIELDS)))
    return parsed.select(
        "source_file",
        "run_identifier",
        "row_number",
        *[payload_field(F.col("_payload"), name).alias(name) for name in STANDARD_FIELDS],
    )


def numeric_texts(raw: DataFrame) -> DataFrame:
    """Distinct (field, text) of the five payload measurements with their strict
    decimal value; a non-number fails the query."""
    parsed = raw.select(payload_struct(F.col("raw_payload"), [k for _, k in PAYLOAD_MEASURES]).alias("p"))
    stacked = parsed.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("field_name"), F.col("p")[k].alias("text")) for _, k in PAYLOAD_MEASURES])
        ).alias("e")
    ).select("e.field_name", "e.text")
    distinct = stacked.filter(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
    return distinct.select("field_name", "text", strict_decimal(F.col("text")).alias("value"))


def time_texts(raw: DataFrame) -> DataFrame:
    """Distinct payload time texts with their zoneless timestamp."""
    texts = raw.select(payload_struct(F.col("raw_payload"), ["time"])["time"].alias("text"))
    distinct = texts.filter(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
    return distinct.select("text", strict_timestamp_ntz(F.col("text")).alias("observed_at"))
