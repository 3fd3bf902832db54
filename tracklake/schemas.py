"""Declared schemas of the warehouse tables, models and reports.

Tables are always read with these schemas, never inferred ones, so that a
run id such as ``001`` stays text and decimals keep nine places.
"""

from pyspark.sql import types as T

DEC = T.DecimalType(24, 9)
"""Measurement type: unbounded numeric in the source, nine decimal places here."""

RAW_RECORDS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("run_identifier", T.StringType()),
        T.StructField("dataset_date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("traveled_distance", DEC),
        T.StructField("avg_speed", DEC),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LOAD_LEDGER = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("run_identifier", T.StringType()),
        T.StructField("dataset_date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("row_count", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FCT_TRAJECTORY_RUNS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("run_identifier", T.StringType()),
        T.StructField("dataset_date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("trajectory_record_count", T.LongType()),
        T.StructField("vehicle_count", T.LongType()),
        T.StructField("average_track_speed", T.DoubleType()),
        T.StructField("average_observed_speed", T.DoubleType()),
        T.StructField("first_observed_at", T.TimestampNTZType()),
        T.StructField("last_observed_at", T.TimestampNTZType()),
        T.StructField("first_loaded_at", T.TimestampType()),
        T.StructField("last_loaded_at", T.TimestampType()),
        T.StructField("metadata_row_count", T.IntegerType()),
    ]
)

RUN_KEY = ["source_file", "run_identifier", "dataset_date", "area"]
"""Grain of the run mart."""

TYPE_KEY = ["dataset_date", "area", "run_identifier", "vehicle_type"]
"""Grain of the vehicle-type mart."""

LOAD_KEY = ["source_file", "run_identifier"]
"""Idempotency key of a load: file base name and run, never content."""

STANDARD_FIELDS = [
    "track_id",
    "type",
    "traveled_d",
    "avg_speed",
    "lat",
    "lon",
    "speed",
    "lon_acc",
    "lat_acc",
    "time",
]
"""The ten field names of a trajectory file header, in standard order."""

SAMPLE_FIELDS = ["lat", "lon", "speed", "lon_acc", "lat_acc", "time"]
"""The six measurements of one sample of a wide recording, in line order."""

TRACK_FIELDS = ["track_id", "type", "traveled_d", "avg_speed"]
"""The four leading track fields of a wide recording line."""
