"""The run and vehicle-type marts kept current over a stream of raw records.

Raw records arrive as a stream (a folder of Parquet files picked up in order).
Nothing is dropped as late: there is no watermark, because a load can arrive
weeks after its observations and every row must count.

An exact distinct vehicle count cannot be a streaming ``countDistinct``, so
each mart is two stateful streaming queries over the staged records:

* additive measures per group (counts, decimal sums, minima and maxima);
* distinct (group, track) pairs via streaming ``dropDuplicates``, counted
  per group.

Both run in complete mode into ``foreachBatch`` writers that replace the
stored result, and both keep their state in a checkpoint, so a stopped query
resumes without losing or double-counting a row.  The mart is the join of the
two stored results (plus the ledger count for the run mart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import marts, staging
from tracklake.schemas import RAW_RECORDS, RUN_KEY, TYPE_KEY

BATCH_BYTES = 1 << 30


def raw_record_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw records of the Parquet files of ``folder`` as a stream, oldest file first.

    A micro-batch takes up to ``batch_bytes`` of files, however many they are.
    """
    return (
        spark.readStream.schema(RAW_RECORDS)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def _measures(staged: DataFrame, keys: list[str], with_load_times: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("trajectory_record_count"),
        F.sum("avg_speed").alias("_track_sum"),
        F.count("avg_speed").alias("_track_n"),
        F.sum("observed_speed").alias("_obs_sum"),
        F.count("observed_speed").alias("_obs_n"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    ]
    if with_load_times:
        aggs += [F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")]
    return staged.groupBy(*keys).agg(*aggs)


def _vehicles(staged: DataFrame, keys: list[str]) -> DataFrame:
    pairs = staged.filter(F.col("track_id").isNotNull()).select(*keys, "track_id").dropDuplicates([*keys, "track_id"])
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("vehicle_count"))


def _overwrite(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_mart_streams(
    stream: DataFrame, keys: list[str], with_load_times: bool, out_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start the two stateful queries; returns them (call ``awaitTermination``)."""
    staged = staging.stg_trajectory_records(stream)
    queries = []
    for name, frame in (
        ("measures", _measures(staged, keys, with_load_times)),
        ("vehicles", _vehicles(staged, keys)),
    ):
        writer = (
            frame.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .foreachBatch(_overwrite(f"{out_dir}/{name}"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def read_mart(spark: SparkSession, out_dir: str, keys: list[str], with_load_times: bool) -> DataFrame:
    """The current mart from the two stored streaming results."""
    m = spark.read.parquet(f"{out_dir}/measures")
    v = spark.read.parquet(f"{out_dir}/vehicles")
    cond = [m[k].eqNullSafe(v[k]) for k in keys]
    joined = m.join(v, cond, "left")
    cols = [m[k].alias(k) for k in keys] + [
        m["trajectory_record_count"],
        F.coalesce(v["vehicle_count"], F.lit(0)).cast("bigint").alias("vehicle_count"),
        (m["_track_sum"].cast("double") / F.nullif(m["_track_n"], F.lit(0))).alias("average_track_speed"),
        (m["_obs_sum"].cast("double") / F.nullif(m["_obs_n"], F.lit(0))).alias("average_observed_speed"),
        m["first_observed_at"],
        m["last_observed_at"],
    ]
    if with_load_times:
        cols += [m["first_loaded_at"], m["last_loaded_at"]]
    return joined.select(*cols)


def read_run_mart(spark: SparkSession, out_dir: str, ledger: DataFrame) -> DataFrame:
    metrics = read_mart(spark, out_dir, RUN_KEY, with_load_times=True)
    return metrics.join(marts.ledger_counts(ledger), ["source_file", "run_identifier"], "left")


def read_type_mart(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_mart(spark, out_dir, TYPE_KEY, with_load_times=False)
