"""Landing folders of delimited trajectory files: listing, matching and parsing.

Parsing follows the common CSV dialect: the first record is the header, whose
names are taken exactly (spaces and case kept); blank lines are skipped; a
field starting with a double quote may hold the delimiter, line breaks and
doubled quotes.  Fields bind to the header by name, the last of a repeated
name winning; an empty field is ``''`` and a field a short record lacks is
NULL.

Everything is a DataFrame job over the files' lines:

* line numbers are counts inside each split plus the counts of earlier splits,
  so lines are shuffled by split and no task holds a whole file;
* whether a line continues a quoted field follows from what each earlier line
  does to the quoted state, combined along the file in the same way;
* a record's fields are cut by one regular expression and bound to its file's
  header by a join on the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.functions.casts import is_float_text
from tracklake.operators.ordering import positions
from tracklake.session import checkpoint_root

FILE = ["source_path", "delimiter"]
"""A file is parsed once per delimiter it is read with."""

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


# --- listing and matching ---------------------------------------------------


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its size and modification time.

    ``source_path`` is relative to ``root``.  The listing uses the Hadoop file
    system, which (unlike a file scan) also reports zero-byte files.  Folders are
    listed one by one, as a recursive listing would look up each file's owner and
    blocks as well.
    """
    import datetime as dt

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    prefix = fs.makeQualified(base).toUri().getPath().rstrip("/") + "/"
    folders = [base]
    rows = []
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
                continue
            path = status.getPath().toUri().getPath()
            rows.append(
                (
                    path[len(prefix):] if path.startswith(prefix) else path,
                    int(status.getLen()),
                    dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc),
                )
            )
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def glob_regex(pattern: Column) -> Column:
    """A shell glob on base names as an anchored regular expression.

    ``*`` is any run of characters, ``?`` one character and ``[...]`` a
    character class (``[!...]`` negated); every other character is literal.
    """

    def translated(part: Column) -> Column:
        inner = F.regexp_replace(part, r"(?s)^\[!?|\]$", "")
        members = F.regexp_replace(inner, r"([\\\[\]^&])", r"\\$1")
        opening = F.when(part.startswith("[!"), "[^").otherwise("[")
        return (
            F.when(part == "*", "(?s:.*)")
            .when(part == "?", "(?s:.)")
            .when((F.length(part) > 1) & (inner != ""), F.concat(opening, members, F.lit("]")))
            .otherwise(F.regexp_replace(part, r"([.^$+(){}|\\\[\]])", r"\\$1"))
        )

    # A class ends at the next bracket after its first member; an unclosed one is plain text.
    parts = F.regexp_extract_all(pattern, F.lit(r"(?s)\[!?.[^\]]*\]|."), 0)
    return F.concat(F.lit("^"), F.array_join(F.transform(parts, translated), ""), F.lit("$"))


def request_order(requests: DataFrame) -> Column:
    """Requests run in requested_at, request_id order."""
    return F.struct(F.col("requested_at"), F.col("request_id"))


def match_requests(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Files of each request: directly in its folder, base name matching its
    pattern (case-sensitive), numbered from 1 in binary order of base names.

    A request matching nothing gives one row with NULL path and position 0.
    """
    req = requests.select(
        "request_id",
        F.regexp_replace(F.col("data_path"), "/+$", "").alias("folder"),
        glob_regex(F.col("file_pattern")).alias("name_regex"),
    )
    files = listing.select(
        "source_path", folder_of(F.col("source_path")).alias("folder"), base_name(F.col("source_path")).alias("source_file")
    )
    matched = req.join(files, "folder").filter(F.expr("regexp_like(source_file, name_regex)"))
    numbered = positions(
        matched.select("request_id", "source_path", "source_file"),
        ["request_id"],
        [F.col("source_file"), F.col("source_path")],
    )
    unmatched = requests.select("request_id").join(numbered.select("request_id"), "request_id", "left_anti")
    return numbered.unionByName(
        unmatched.select(
            "request_id",
            F.lit(None).cast("string").alias("source_path"),
            F.lit(None).cast("string").alias("source_file"),
            F.lit(0).alias("position"),
        )
    )


# --- reading lines ----------------------------------------------------------


def read_lines(spark: SparkSession, root: str, source_paths: list[str]) -> DataFrame:
    """Physical lines of the given files, unnumbered: source_path, _split (the
    split's start offset), _mono (scan order) and line.

    Rows of one split are consecutive in the scan, so ``(_split, _mono)``
    orders a file's lines; :func:`number_lines` turns that into line numbers.
    """
    root = root.rstrip("/")
    if not source_paths:
        return spark.createDataFrame([], "source_path string, _split bigint, _mono bigint, line string")
    scan = spark.read.text([f"{root}/{p}" for p in source_paths]).select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_uri"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_mono"),
        F.col("value").alias("line"),
    )
    marker = _abs_path(root) + "/"
    return scan.select(
        F.col("_uri").substr(F.instr(F.col("_uri"), marker) + len(marker), F.lit(1 << 30)).alias("source_path"),
        "_split",
        "_mono",
        "line",
    )


def read_file_lines(spark: SparkSession, root: str, files: list[tuple[str, str | None]]) -> DataFrame:
    """Physical lines of each (source_path, delimiter) pair: the FILE columns,
    _split, _mono and line.

    The files of one delimiter are read by one scan that carries the delimiter
    as a literal, so the lines never meet the per-file table in a join, which
    would shuffle or broadcast every line.  A file read with two delimiters is
    scanned twice.
    """
    by_delimiter: dict[str | None, list[str]] = {}
    for path, delimiter in files:
        by_delimiter.setdefault(delimiter, []).append(path)
    scans = [
        read_lines(spark, root, sorted(set(paths))).select(
            "source_path", F.lit(delimiter).cast("string").alias("delimiter"), "_split", "_mono", "line"
        )
        for delimiter, paths in sorted(by_delimiter.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))
    ]
    if not scans:
        return spark.createDataFrame(
            [], "source_path string, delimiter string, _split bigint, _mono bigint, line string"
        )
    out = scans[0]
    for scan in scans[1:]:
        out = out.unionByName(scan)
    return out


def _abs_path(root: str) -> str:
    if "://" in root:
        return "/" + root.split("://", 1)[1].split("/", 1)[1]
    if root.startswith("file:"):
        return root[len("file:"):]
    import os

    return os.path.abspath(root)


def _ends_quoted(text: Column, delimiter: Column) -> Column:
    """Whether ``text``, begun outside a quoted field, ends inside one.

    A quote opens a field only at the field's start; elsewhere it is plain text.
    """
    opening = F.concat(F.lit("(^|"), _escaped(F.coalesce(delimiter, F.lit(","))), F.lit(')"'))
    closed = F.concat(opening, F.lit('[^"]*+(?:""[^"]*+)*+"'))
    return F.rlike(F.regexp_replace(text, closed, F.lit("$1x")), opening)


def number_lines(scan: DataFrame, keys: list[str] = FILE) -> DataFrame:
    """Number lines and classify them for record parsing.

    Adds line_number (from 1), cont (the line continues a quoted field), open
    (a quoted field is still open at its end),
    start (the line starts a record: not a continuation, not blank),
    start_index (records started up to this line, from 1) and record_line
    (the first line of the record this line belongs to).

    One window per (file, split) ordered by scan position gives running
    counts inside a split, both for a split entered outside a quoted field and
    for one entered inside it.  A table of one row per split then tells which of
    them holds and what earlier splits add.  Lines are shuffled once, by split;
    splits are bounded in size, so no task holds a whole file.
    """
    in_split = Window.partitionBy(*keys, "_split").orderBy("_mono")
    before = in_split.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_split.rowsBetween(Window.unboundedPreceding, 0)
    # What a line does to the quoted state: it may keep it, flip it (_flip) or
    # end in the same state (_set) whatever came before.  An anchor is a set state
    # with the flips up to it taken out, so later flips can be added back.
    quoted = F.contains(F.col("line"), F.lit('"'))
    outside = _ends_quoted(F.col("line"), F.col("delimiter")).cast("int")
    inside = _ends_quoted(F.concat(F.lit('"'), F.col("line")), F.col("delimiter")).cast("int")
    effects = scan.withColumn("_ends", F.when(quoted, F.struct(outside.alias("o"), inside.alias("i")))).select(
        *scan.columns,
        F.when(F.col("_ends.o") > F.col("_ends.i"), 1).otherwise(0).alias("_flip"),
        F.when(F.col("_ends.o") == F.col("_ends.i"), F.col("_ends.o")).alias("_set"),
    )
    local = effects.select("*", F.row_number().over(in_split).alias("_idx"), F.sum("_flip").over(upto).alias("_flips"))
    local = local.withColumn("_anchor", (F.col("_set") + F.col("_flips")) % 2)
    local = local.withColumn("_anchor_local", F.last("_anchor", ignorenulls=True).over(before))

    def continues(entered: Column) -> Column:
        return (F.coalesce(F.col("_anchor_local"), entered) + F.col("_flips") - F.col("_flip")) % 2 == 1

    starts = [~continues(F.lit(entered)) & (F.col("line") != "") for entered in (0, 1)]
    local = local.select(
        "*",
        *[F.sum(start.cast("int")).over(upto).alias(f"_starts{i}") for i, start in enumerate(starts)],
        *[F.max(F.when(start, F.col("_idx"))).over(upto).alias(f"_last{i}") for i, start in enumerate(starts)],
    )
    running = ["_starts0", "_starts1", "_last0", "_last1"]
    per_split = local.groupBy(*keys, "_split").agg(
        F.max("_idx").alias("_n"),
        F.max("_flips").alias("_flips"),
        F.max_by("_anchor", F.when(F.col("_anchor").isNotNull(), F.col("_idx"))).alias("_anchor"),
        *[F.max(c).alias(c) for c in running],
    )
    earlier = Window.partitionBy(*keys).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = per_split.select(
        "*",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_flips").over(earlier), F.lit(0)).alias("_flips_before"),
    ).withColumn("_anchor", (F.col("_anchor") + F.col("_flips_before")) % 2)
    last_anchor = F.coalesce(F.last("_anchor", ignorenulls=True).over(earlier), F.lit(0))
    splits = splits.withColumn("_entered", (last_anchor + F.col("_flips_before")) % 2)
    inside_first = F.col("_entered") == 1
    splits = splits.select(
        *keys,
        "_split",
        "_n_before",
        "_entered",
        F.when(inside_first, F.col("_starts1")).otherwise(F.col("_starts0")).alias("_ns"),
        (F.col("_n_before") + F.when(inside_first, F.col("_last1")).otherwise(F.col("_last0"))).alias("_ls"),
    )
    splits = splits.select(
        *keys,
        "_split",
        "_n_before",
        "_entered",
        F.coalesce(F.sum("_ns").over(earlier), F.lit(0)).alias("_ns_before"),
        F.max("_ls").over(earlier).alias("_ls_before"),
    )
    numbered = (
        local.join(splits, [*keys, "_split"])
        .withColumn("cont", continues(F.col("_entered")))
        .withColumn("start", ~F.col("cont") & (F.col("line") != ""))
    )
    last_start = F.col("_n_before") + F.when(inside_first, F.col("_last1")).otherwise(F.col("_last0"))
    return numbered.select(
        *keys,
        (F.col("_n_before") + F.col("_idx")).cast("int").alias("line_number"),
        "line",
        "cont",
        (F.coalesce(F.col("_set"), (F.col("cont").cast("int") + F.col("_flip")) % 2) == 1).alias("open"),
        "start",
        (F.col("_ns_before") + F.when(inside_first, F.col("_starts1")).otherwise(F.col("_starts0"))).cast("int").alias("start_index"),
        F.when(F.col("start") | F.col("cont"), F.coalesce(last_start, F.col("_ls_before"))).cast("int").alias("record_line"),
    )


def assemble_records(numbered: DataFrame) -> DataFrame:
    """Records (FILE, line_number of the first line, start_index, text, unclosed).

    A record is one line unless a quoted field spans lines; only the lines of
    such multi-line records are grouped to join their text.  A record is unclosed
    when its file ends inside one of its quoted fields.
    """
    single = F.col("start") & ~F.col("open")
    alone = numbered.filter(single).select(*FILE, "line_number", "start_index", F.col("line").alias("text"), F.lit(False).alias("unclosed"))
    joined = (
        numbered.filter(~single & (F.col("start") | F.col("cont")))
        .groupBy(*FILE, F.col("record_line").alias("line_number"))
        .agg(
            F.min("start_index").alias("start_index"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("line_number", "line"))), lambda s: s["line"]), "\n"
            ).alias("text"),
            F.max_by("open", "line_number").alias("unclosed"),
        )
    )
    return alone.unionByName(joined)


def _escaped(delimiter: Column) -> Column:
    return F.regexp_replace(delimiter, r"([^A-Za-z0-9])", r"\\$1")


def split_record(text: Column, delimiter: Column) -> Column:
    """The record's fields, unquoted.

    A field is either quoted - ``"..."`` with ``""`` for a quote, then any
    text up to the delimiter - or any text without the delimiter.  The text
    gets a trailing delimiter so that every field, the last included, ends in
    one.
    """
    d = _escaped(delimiter)
    pattern = F.concat(
        F.lit('(?s)("(?:[^"]++|"")*+"[^'), d, F.lit(']*|(?!")[^'), d, F.lit("]*)"), d
    )
    raw = F.regexp_extract_all(F.concat(text, delimiter), pattern, F.lit(1))
    plain = ~F.contains(text, F.lit('"')) & (F.length(delimiter) == 1)
    return F.when(plain, F.split(text, d, -1)).otherwise(F.transform(raw, _unquote))


def _unquote(field: Column) -> Column:
    quoted = r'^(?s)"((?:[^"]++|"")*+)"(.*)$'
    return F.when(
        field.startswith('"') & field.rlike(quoted),
        F.concat(
            F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(field, quoted, 2),
        ),
    ).otherwise(field)


def parse_files(scan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse files into data records and per-file facts.

    ``scan``: FILE columns, _split, _mono, line (see :func:`read_lines`).
    Returns ``(rows, files)``:

    * rows - FILE, row_number, line_number, fields (map of header name to
      text), n_values (fields in the record), n_names (header fields);
    * files - FILE, header (array of names), unclosed_quote, data_rows,
      long_rows and bad_number_rows.
    """
    # Split records feed the headers, the rows and the facts, so they are stored once.
    checkpoint_root(scan.sparkSession)
    split = assemble_records(number_lines(scan)).select(
        *FILE, "line_number", "start_index", "unclosed", split_record(F.col("text"), F.col("delimiter")).alias("values")
    ).checkpoint()
    header = F.col("header")
    # The last of a repeated name wins.
    kept = F.filter(
        F.sequence(F.lit(0), F.size(header) - 1),
        lambda i: ~F.array_contains(F.slice(header, i + 2, F.greatest(F.size(header), F.lit(1))), F.get(header, i)),
    )
    headers = split.filter(F.col("start_index") == 1).select(*FILE, F.col("values").alias("header"), "unclosed")
    names = headers.select(*FILE, "header", kept.alias("_kept"))
    names = names.withColumn("_names", F.transform("_kept", lambda i: F.get(header, i)))
    rows = split.filter(F.col("start_index") > 1).join(names, FILE).select(
        *FILE,
        (F.col("start_index") - 1).cast("int").alias("row_number"),
        "line_number",
        F.map_from_arrays("_names", F.transform("_kept", lambda i: F.get("values", i))).alias("fields"),
        F.size("values").alias("n_values"),
        F.size("header").alias("n_names"),
        "unclosed",
    )
    bad_number = ~(_passes_float(F.col("fields")["traveled_d"]) & _passes_float(F.col("fields")["avg_speed"]))
    facts = rows.groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("n_values") > F.col("n_names")).alias("long_rows"),
        F.count_if(bad_number).alias("bad_number_rows"),
        F.bool_or("unclosed").alias("_unclosed_row"),
    )
    files = headers.join(facts, FILE, "left").select(
        *FILE,
        "header",
        (F.col("unclosed") | F.coalesce("_unclosed_row", F.lit(False))).alias("unclosed_quote"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("data_rows", "long_rows", "bad_number_rows")],
    )
    return rows.drop("unclosed"), files


def _passes_float(value: Column) -> Column:
    """Missing, exactly '', or text a float parser accepts."""
    return value.isNull() | (value == "") | is_float_text(value)
