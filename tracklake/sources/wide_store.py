"""Storage of the wide-recording outputs: one track table and one sample table.

Samples are stored as a single long table, never a table or folder per
vehicle; rows of one file and line are written together, in sample order, so
a reader of one vehicle's series touches one row group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRACKS_SCHEMA = (
    "source_file string, line_number int, track_id string, type string, "
    "traveled_d decimal(24,9), avg_speed decimal(24,9)"
)
SAMPLES_SCHEMA = (
    "source_file string, line_number int, track_id string, sample_index int, lat decimal(24,9), "
    "lon decimal(24,9), speed decimal(24,9), lon_acc decimal(24,9), lat_acc decimal(24,9), time string"
)


def append_tracks(tracks: DataFrame, path: str) -> None:
    """Append track rows to the one track table; never replaces it."""
    tracks.write.mode("append").parquet(path)


def read_tracks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACKS_SCHEMA).parquet(path)


def write_samples(samples: DataFrame, path: str, cluster: tuple[str, ...] = ("source_file", "line_number")) -> None:
    """Write all samples as one table clustered by ``cluster``, ordered by
    sample_index inside each cluster."""
    (
        samples.repartition(*cluster)
        .sortWithinPartitions(*cluster, "sample_index")
        .write.mode("overwrite")
        .parquet(path)
    )


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SAMPLES_SCHEMA).parquet(path)


def union_tables_like(spark: SparkSession, database: str, pattern: str) -> DataFrame:
    """Rows of every table of ``database`` whose name matches the SQL LIKE
    ``pattern``, concatenated with repeats kept.

    Only table names reach the driver; the tables are scanned by Spark.
    """
    from pyspark.sql import functions as F

    names = [
        r.tableName
        for r in spark.sql(f"SHOW TABLES IN {database}").filter(F.col("tableName").like(pattern)).collect()
    ]
    if not names:
        raise ValueError(f"no table in {database} matches {pattern!r}")
    frames = [spark.table(f"{database}.{n}") for n in sorted(names)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
