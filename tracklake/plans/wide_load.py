"""Loading of wide recordings into the raw records, so that all marts cover them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.payload import pack_payload
from tracklake.operators import wide
from tracklake.operators.ordering import positions
from tracklake.schemas import LOAD_KEY, STANDARD_FIELDS
from tracklake.sources import raw_layer

#: What the standard fields before the time are called in the samples.
_COLUMNS = [
    "track_id",
    "vehicle_type",
    "traveled_distance",
    "avg_speed",
    "latitude",
    "longitude",
    "observed_speed",
    "longitude_accuracy",
    "latitude_accuracy",
]


def recording_start(name: Column) -> Column:
    """When a recording began, by its file name: ``YYYYMMDD`` at the start, then the first part ``HHMM``.

    Parts stand between ``_`` or ``.``.  A name without a date and time that exist gives NULL.
    """
    day = F.regexp_extract(name, r"^([0-9]{8})", 1)
    time = F.get(F.filter(F.split(name, "[_.]"), lambda part, i: (i > 0) & part.rlike("^[0-9]{4}$")), 0)
    text = F.concat_ws(" ", F.regexp_replace(day, "^(....)(..)(..)$", "$1-$2-$3"), F.regexp_replace(time, "^(..)(..)$", "$1:$2:00"))
    return F.when((day != "") & time.isNotNull(), text.try_cast("timestamp_ntz"))


def load_wide_recordings(lines: DataFrame, warehouse_root: str, run: str = "manual") -> DataFrame:
    """Store each recording's kept samples as raw records of ``run``, once per file, and return them.

    A file whose name and run are in the ledger is skipped.  Records are numbered
    per file by line and sample.  All records are written first and then a ledger
    row per file, 0 records included, which commits the load: a run stopped in
    between is repeated over what it left.
    """
    spark = lines.sparkSession
    known = raw_layer.read_ledger(spark, warehouse_root).where(F.col("run_identifier") == run).select("source_file")
    files = lines.select("source_file").distinct().join(known, "source_file", "left_anti")
    files = files.select("source_file", F.lit(run).alias("run_identifier"), F.current_timestamp().alias("loaded_at")).checkpoint()

    # The samples keep their file's name as it is, so it can carry the line's id along.
    pending = lines.join(files, "source_file", "left_semi").withColumn("source_file", F.struct("source_file", "line_id"))
    samples = wide.wide_to_narrow_records(pending).select("source_file.*", "line_number", "sample_index", "elapsed_seconds", *_COLUMNS)
    # Ordering reads its input twice, so the samples are cut out of their lines once and stored.
    samples = samples.checkpoint()
    numbered = positions(samples, ["source_file"], [F.col("line_number"), F.col("line_id"), F.col("sample_index")], "row_number")
    elapsed = F.make_dt_interval(secs=F.round("elapsed_seconds", 6).cast("decimal(18,6)"))
    time = F.date_format(F.col("started_at") + elapsed, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    texts = [F.coalesce(column.cast("string"), F.lit("")) for column in (*map(F.col, _COLUMNS), time)]
    payload = F.create_map(*[part for name, text in zip(STANDARD_FIELDS, texts, strict=True) for part in (F.lit(name), text)])
    started = files.withColumn("started_at", recording_start(F.col("source_file")))
    records = numbered.join(started, "source_file").select(
        *LOAD_KEY,
        F.lit(None).cast("date").alias("dataset_date"),
        F.lit(None).cast("string").alias("area"),
        "row_number",
        pack_payload(payload).alias("raw_payload"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("track_id", "vehicle_type")],
        "traveled_distance",
        "avg_speed",
        "loaded_at",
    )
    raw_layer.write_records(records, warehouse_root)
    stored = raw_layer.read_records(spark, warehouse_root).join(files, [*LOAD_KEY, "loaded_at"], "left_semi")
    counts = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    ledger = files.join(counts, "source_file", "left").select(
        "*", F.lit(None).cast("date").alias("dataset_date"), F.lit(None).cast("string").alias("area"), F.coalesce("n", F.lit(0)).cast("int").alias("row_count")
    )
    raw_layer.append_ledger(ledger, warehouse_root)
    return stored
