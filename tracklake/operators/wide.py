"""Wide one-line-per-vehicle recordings: tracks, ragged tails and long samples.

A wide line is ``track_id; type; traveled_d; avg_speed`` followed by groups of
six sample fields ``lat; lon; speed; lon_acc; lat_acc; time``.  Lines can carry
tens of thousands of fields, so a line's fields stay one array and samples are
produced by exploding that array; no column, table or folder is made per field
or per vehicle.  Line 1 of every file is a header and is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.casts import NUMBER_PATTERN, strict_decimal
from tracklake.schemas import DEC, SAMPLE_FIELDS

SEPARATOR = ";"


def split_fields(line: Column) -> Column:
    """Split on ';' without quoting; trim spaces; an empty field is NULL."""
    return F.transform(F.split(line, SEPARATOR, -1), lambda x: F.nullif(F.trim(x), F.lit("")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 1 is the header) with their field array."""
    return lines.filter(F.col("line_number") > 1).select(
        "source_file", "line_number", split_fields(F.col("line")).alias("fields")
    )


def _tail(fields: Column) -> Column:
    return F.when(F.size(fields) > 4, F.slice(fields, 5, F.size(fields) - 4)).otherwise(
        F.array().cast("array<string>")
    )


def read_wide_tracks(lines: DataFrame) -> DataFrame:
    """The four track fields of every data line; measures strictly decimal."""
    d = data_lines(lines)
    f = F.col("fields")
    return d.select(
        "source_file",
        "line_number",
        F.get(f, 0).alias("track_id"),
        F.get(f, 1).alias("type"),
        strict_decimal(F.get(f, 2), "traveled_d").alias("traveled_d"),
        strict_decimal(F.get(f, 3), "avg_speed").alias("avg_speed"),
    )


def read_wide_tail(lines: DataFrame) -> DataFrame:
    """Fields 5 onward of every data line as one ordered list of texts."""
    d = data_lines(lines)
    return d.select(
        "source_file",
        "line_number",
        F.get(F.col("fields"), 0).alias("track_id"),
        _tail(F.col("fields")).alias("tail"),
    ).withColumn("tail_size", F.size("tail"))


def max_row_width(lines: DataFrame) -> DataFrame:
    """Per file: the widest tail and the number of six-field slots it implies."""
    tails = read_wide_tail(lines).select("source_file", "tail_size")
    files = lines.select("source_file").distinct()
    widths = tails.groupBy("source_file").agg(F.max("tail_size").alias("max_tail"))
    return (
        files.join(widths, "source_file", "left")
        .select("source_file", F.coalesce("max_tail", F.lit(0)).cast("int").alias("max_tail"))
        .withColumn("slots", F.ceil(F.col("max_tail") / 6).cast("int"))
    )


def pad_ragged(lines: DataFrame) -> DataFrame:
    """Each tail padded with NULLs to its file's widest tail.

    The per-file widths are one row per file; the join back to the lines is
    planned by Spark (broadcast when that side is measured small).
    """
    tails = read_wide_tail(lines)
    widths = max_row_width(lines).select("source_file", "max_tail")
    padded = F.concat(
        F.col("tail"),
        F.array_repeat(F.lit(None).cast("string"), F.col("max_tail") - F.col("tail_size")),
    )
    return tails.join(widths, "source_file").select("source_file", "line_number", padded.alias("padded"))


def _sample_arrays(tail: Column) -> list[Column]:
    """Six strided arrays: element k of each six-field group, in group order.

    Each is one linear pass over the tail; zipping them gives the groups, and
    a partial last group is padded with NULL by the zip.
    """

    def position(k: int):
        return lambda x, i: i % 6 == k

    return [F.filter(tail, position(k)).alias(name) for k, name in enumerate(SAMPLE_FIELDS)]


def _exploded(lines: DataFrame, with_track: bool) -> DataFrame:
    """Data lines exploded into six-field groups, numbered from 0 by position."""
    d = data_lines(lines)
    f = F.col("fields")
    track = ["type", "traveled_d", "avg_speed"] if with_track else []
    cols = ["source_file", "line_number", F.get(f, 0).alias("track_id")]
    cols += [F.get(f, i + 1).alias(name) for i, name in enumerate(track)]
    names = ["source_file", "line_number", "track_id"] + track
    with_tail = d.select(*cols, _tail(f).alias("tail"))
    strided = with_tail.select(*names, *_sample_arrays(F.col("tail")))
    zipped = strided.select(*names, F.arrays_zip(*[F.col(c) for c in SAMPLE_FIELDS]).alias("groups"))
    # The outer form keeps Spark from inferring a "groups is not empty" filter
    # from the generator and pushing it, with the whole split of the line, below
    # the scan's exchange; the one NULL row it gives an empty tail is dropped.
    exploded = zipped.select(*names, F.posexplode_outer("groups").alias("sample_index", "g")).filter(
        F.col("sample_index").isNotNull()
    )
    return exploded.select(*names, "sample_index", *[F.col("g")[c].alias(c) for c in SAMPLE_FIELDS])


def unpivot_samples(lines: DataFrame) -> DataFrame:
    """One row per line and six-field group, keyed by its line's track id."""
    return _exploded(lines, with_track=False).select(
        "source_file", "line_number", "track_id", F.col("sample_index").cast("int"), *SAMPLE_FIELDS
    )


def _all_null(cols: list[str]) -> Column:
    return F.coalesce(*[F.col(c) for c in cols]).isNull()


def _is_zero(col: Column) -> Column:
    return col.rlike(NUMBER_PATTERN) & ~col.rlike("^[^eE]*[1-9]")


def _all_zero(cols: list[str]) -> Column:
    out = None
    for c in cols:
        z = F.coalesce(_is_zero(F.col(c)), F.lit(False))
        out = z if out is None else (out & z)
    return out


def drop_all_null_rows(samples: DataFrame) -> DataFrame:
    """Samples minus those whose six measurements are all NULL."""
    return samples.filter(~_all_null(SAMPLE_FIELDS))


def drop_all_zero_rows(samples: DataFrame) -> DataFrame:
    """Samples minus those whose six measurements all read as zero."""
    return samples.filter(~_all_zero(SAMPLE_FIELDS))


def kept_samples(lines: DataFrame, with_track: bool = False) -> DataFrame:
    """Exploded samples after dropping all-NULL and all-zero groups."""
    ex = _exploded(lines, with_track)
    return ex.filter(~_all_null(SAMPLE_FIELDS) & ~_all_zero(SAMPLE_FIELDS))


def reshape_samples(lines: DataFrame) -> DataFrame:
    """Kept samples with decimal measures and trimmed text time."""
    k = kept_samples(lines)
    return k.select(
        "source_file",
        "line_number",
        "track_id",
        F.col("sample_index").cast("int"),
        *[strict_decimal(F.col(c), c).alias(c) for c in SAMPLE_FIELDS[:5]],
        F.col("time"),
    )


def wide_file_metrics(lines: DataFrame) -> DataFrame:
    """Per wide file: data lines, vehicles, kept samples, mean speeds and the
    longest elapsed time."""
    files = lines.select("source_file").distinct()
    tracks = (
        data_lines(lines)
        .select("source_file", F.get(F.col("fields"), 0).alias("track_id"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("track_lines"), F.countDistinct("track_id").alias("vehicle_count"))
    )
    k = kept_samples(lines, with_track=True).select(
        "source_file",
        strict_decimal(F.col("avg_speed"), "avg_speed").alias("avg_speed"),
        strict_decimal(F.col("speed"), "speed").alias("speed"),
        strict_decimal(F.col("time"), "time").cast("double").alias("seconds"),
    )
    samples = k.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("sample_count"),
        (F.sum("avg_speed").cast("double") / F.nullif(F.count("avg_speed"), F.lit(0))).alias("average_track_speed"),
        (F.sum("speed").cast("double") / F.nullif(F.count("speed"), F.lit(0))).alias("average_observed_speed"),
        F.max("seconds").alias("max_elapsed_seconds"),
    )
    return (
        files.join(tracks, "source_file", "left")
        .join(samples, "source_file", "left")
        .select(
            "source_file",
            F.coalesce("track_lines", F.lit(0)).cast("bigint").alias("track_lines"),
            F.coalesce("vehicle_count", F.lit(0)).cast("bigint").alias("vehicle_count"),
            F.coalesce("sample_count", F.lit(0)).cast("bigint").alias("sample_count"),
            "average_track_speed",
            "average_observed_speed",
            "max_elapsed_seconds",
        )
    )


def wide_to_narrow_records(lines: DataFrame) -> DataFrame:
    """One narrow observation row per kept sample, with its track's fields."""
    k = kept_samples(lines, with_track=True)
    return k.select(
        "source_file",
        "line_number",
        F.col("sample_index").cast("int"),
        "track_id",
        F.col("type").alias("vehicle_type"),
        strict_decimal(F.col("traveled_d"), "traveled_d").alias("traveled_distance"),
        strict_decimal(F.col("avg_speed"), "avg_speed").alias("avg_speed"),
        strict_decimal(F.col("lat"), "lat").alias("latitude"),
        strict_decimal(F.col("lon"), "lon").alias("longitude"),
        strict_decimal(F.col("speed"), "speed").alias("observed_speed"),
        strict_decimal(F.col("lon_acc"), "lon_acc").alias("longitude_accuracy"),
        strict_decimal(F.col("lat_acc"), "lat_acc").alias("latitude_accuracy"),
        strict_decimal(F.col("time"), "time").alias("elapsed_seconds"),
    )


def tracks_table(lines: DataFrame) -> DataFrame:
    """Rows of the stored track table: one per data line."""
    return read_wide_tracks(lines).select("source_file", "line_number", "track_id", "type", "traveled_d", "avg_speed")
