"""Jobs over a landing folder that read files without loading them.

Each function takes the landing root (a folder of ``<date>/<batch>/<file>``
paths), the load requests (which give each folder's delimiter) and returns a
DataFrame.  They share one parse of the files (see
:mod:`tracklake.sources.landing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.casts import fails_staging, optional_float_decimal
from tracklake.functions.payload import pack_payload
from tracklake.schemas import STANDARD_FIELDS
from tracklake.sources import landing


def folder_delimiters(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Each listed file with the delimiter of the earliest request naming its
    folder, ';' when no request does."""
    first = requests.groupBy(F.regexp_replace("data_path", "/+$", "").alias("folder")).agg(
        F.min_by("delimiter", F.struct("requested_at", "request_id")).alias("delimiter")
    )
    files = listing.select("source_path", "byte_size", landing.folder_of(F.col("source_path")).alias("folder"))
    return files.join(first, "folder", "left").select(
        "source_path", "byte_size", F.coalesce("delimiter", F.lit(";")).alias("delimiter")
    )


class LandingRead:
    """The parse of every '.csv' landing file with its folder's delimiter."""

    def __init__(self, spark: SparkSession, landing_root: str, requests: DataFrame):
        self.listing = landing.list_files(spark, landing_root)
        files = folder_delimiters(requests, self.listing).filter(
            landing.base_name(F.col("source_path")).endswith(".csv")
        )
        self.files = files
        # One row per (file, delimiter): file metadata, not records.
        pairs = [(r.source_path, r.delimiter) for r in files.filter(F.col("byte_size") > 0).select(*landing.FILE).collect()]
        self.rows, facts = landing.parse_files(landing.read_file_lines(spark, landing_root, pairs))
        self.facts = facts.checkpoint()

    def readable(self) -> DataFrame:
        """Files that give rows: not zero-byte, no record longer than the header."""
        return self.files.filter(F.col("byte_size") > 0).join(
            self.facts.filter(F.col("long_rows") == 0).select(*landing.FILE), landing.FILE, "left_semi"
        )

    def records(self) -> DataFrame:
        return self.rows.join(self.readable(), landing.FILE, "left_semi")


def read_trajectory_csv(read: LandingRead) -> DataFrame:
    """One row per data record: source_path, row_number, fields by header name."""
    return read.records().select("source_path", F.col("row_number").cast("int"), "fields")


def number_rows(read: LandingRead) -> DataFrame:
    """Lines that start a data record, with the record's number, for every
    '.csv' file including those a load would reject."""
    return read.rows.select("source_path", F.col("line_number").cast("int"), F.col("row_number").cast("int"))


def pack_payloads(read: LandingRead) -> DataFrame:
    """Each data record as JSON text with sorted keys and string values."""
    return read.records().select("source_path", F.col("row_number").cast("int"), pack_payload(F.col("fields")).alias("raw_payload"))


def promote_track_fields(read: LandingRead) -> DataFrame:
    """Track id, type, distance and mean speed of each record, from files
    whose track measures are all blank or numeric."""
    good = read.facts.filter(F.col("bad_number_rows") == 0).select(*landing.FILE)
    rows = read.records().join(good, landing.FILE, "left_semi")
    f = F.col("fields")
    return rows.select(
        "source_path",
        F.col("row_number").cast("int"),
        f["track_id"].alias("track_id"),
        f["type"].alias("vehicle_type"),
        optional_float_decimal(f["traveled_d"]).alias("traveled_distance"),
        optional_float_decimal(f["avg_speed"]).alias("avg_speed"),
    )


def _field_values(rows: DataFrame, names: list[str]) -> DataFrame:
    f = F.col("fields")
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("field_name"), f[n].alias("value")) for n in names]))
    return rows.select("source_path", F.col("row_number").cast("int"), stacked.alias("e")).select(
        "source_path", "row_number", "e.field_name", "e.value"
    )


def optional_float_failures(read: LandingRead) -> DataFrame:
    """traveled_d / avg_speed values that are neither blank nor a number."""
    from tracklake.functions.casts import is_float_text

    vals = _field_values(read.records(), ["traveled_d", "avg_speed"])
    v = F.col("value")
    return vals.filter(v.isNotNull() & (v != "") & ~is_float_text(v))


def cast_failures(read: LandingRead) -> DataFrame:
    """Payload measurement and time texts the staging view would fail on."""
    values = _field_values(read.records(), ["lat", "lon", "speed", "lon_acc", "lat_acc", "time"])
    return values.filter(fails_staging(F.col("field_name"), F.col("value")))


def file_row_counts(read: LandingRead) -> DataFrame:
    """Data records per non-empty '.csv' file; long records are counted."""
    return (
        read.files.filter(F.col("byte_size") > 0)
        .join(read.facts, landing.FILE, "left")
        .select("source_path", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("row_count"))
    )


def profile_headers(read: LandingRead) -> DataFrame:
    """How each file's header departs from the ten standard names."""
    std = F.array(*[F.lit(n) for n in STANDARD_FIELDS])
    h = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    present_std = F.filter(h, lambda x: F.array_contains(std, x))
    first_std = F.array_distinct(present_std)
    in_order = F.filter(std, lambda x: F.array_contains(h, x))
    repeated = F.array_distinct(
        F.filter(h, lambda x, i: F.array_contains(F.slice(h, F.lit(1), F.greatest(i, F.lit(1))), x) & (i > 0))
    )
    repeated_ordered = F.filter(F.array_distinct(h), lambda x: F.array_contains(repeated, x))
    return (
        read.files.filter(F.col("byte_size") > 0)
        .join(read.facts, landing.FILE, "left")
        .select(
            "source_path",
            F.size(h).cast("int").alias("header_fields"),
            F.filter(std, lambda x: ~F.array_contains(h, x)).alias("missing"),
            F.array_distinct(F.filter(h, lambda x: ~F.array_contains(std, x))).alias("extra"),
            repeated_ordered.alias("repeated"),
            (first_std != in_order).alias("reordered"),
        )
    )
