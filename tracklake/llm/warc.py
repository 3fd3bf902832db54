"""WARC archives as a Spark data source, and the archiving of pages without repeats.

Reading lists the files of a folder, groups small ones into partitions, and
reads each record's header first.  Where a filter on the record's type, target
or digest rules it out, or only headers are wanted, the reader seeks past the
payload without decoding it.  Archives may be compressed (``.warc.gz``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from tracklake.llm.storage import small, stored
from tracklake.session import work_dir

PARTITION_BYTES = 64 << 20
_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "refers_to string, payload_bytes bigint, payload binary"
)
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcSource(DataSource):
    """Format ``warc``: ``spark.read.format("warc").load(folder)``; writing appends new files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only appended to")
        return WarcWriter(self.options["path"], schema.names)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(None)
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for held in filters:
            column = held.attribute[0] if isinstance(held, EqualTo | In) else None
            if column in _HEADERS:
                values = {held.value} if isinstance(held, EqualTo) else set(held.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield held

    def partitions(self) -> list[Files]:
        """Files in groups of about PARTITION_BYTES; only those that a finished write lists."""
        system, folder = fs.FileSystem.from_uri(_uri(self.path))
        found = system.get_file_info(fs.FileSelector(folder))
        listed = [json.loads(system.open_input_file(f.path).read()) for f in found if f.base_name.startswith("_written-")]
        names = {name for part in listed for name in part} if listed else None
        groups, held = [[]], 0
        for file in sorted(found, key=lambda f: f.path):
            if file.base_name.endswith((".warc", ".warc.gz")) and (names is None or file.base_name in names):
                if groups[-1] and held + file.size > PARTITION_BYTES:
                    groups, held = [*groups, []], 0
                groups[-1].append(file.path)
                held += file.size
        return [Files(group) for group in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = fs.FileSystem.from_uri(_uri(self.path))
        for path in partition.paths:
            with system.open_input_file(path) as source:
                plain = gzip.GzipFile(fileobj=source) if path.endswith(".gz") else source
                yield from records(io.BufferedReader(plain, 1 << 20), self.wanted, self.payloads)


def records(stream: io.BufferedReader, wanted: dict[str, set], payloads: bool = True) -> Iterator[tuple]:
    """The records whose headers have the ``wanted`` values, in the source's columns.

    Without ``payloads``, these are null and their digests are not verified.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {version[:40]!r}")
        headers = _headers(stream)
        row = {column: headers.get(header) for column, header in _HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        length = int(headers["content-length"])
        if any(row[column] not in values for column, values in wanted.items()):
            stream.seek(length + 4, io.SEEK_CUR)
            continue
        size = left = length
        if headers.get("content-type", "").startswith("application/http"):
            http = io.BytesIO(_http_header(stream, length))
            http.readline()
            left = length - len(http.getbuffer())
            size = int(_headers(http).get("content-length", left))
        if not payloads:
            stream.seek(left + 4, io.SEEK_CUR)
            yield (*row.values(), size, None)
            continue
        payload = stream.read(left)
        stream.read(4)
        if row["record_type"] == "revisit":
            payload = None
        elif row["payload_digest"] not in (None, f"sha1:{_base32(hashlib.sha1(payload).digest())}"):
            raise ValueError(f"the payload of {row['record_id']} does not have its digest")
        yield (*row.values(), size, payload)


def _http_header(stream: io.BufferedReader, length: int) -> bytes:
    """The lines of a block of ``length`` bytes up to the first empty one, which is included."""
    found = b""
    while len(found) < length and (line := stream.readline(length - len(found))):
        found += line
        if not line.rstrip(b"\r\n"):
            break
    return found


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip(" \t")
    return found


class Written(WriterCommitMessage):
    def __init__(self, name: str):
        self.name = name


class WarcWriter(DataSourceWriter):
    """Each task writes a file; those of failed or repeated tasks are never listed."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns

    def write(self, iterator: Iterator) -> Written:
        system, folder = fs.FileSystem.from_uri(_uri(self.path))
        system.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc"
        with system.open_output_stream(f"{folder}/{name}") as sink:
            for row in iterator:
                sink.write(record(dict(zip(self.columns, row, strict=True))))
        return Written(name)

    def commit(self, messages: list[Written]) -> None:
        system, folder = fs.FileSystem.from_uri(_uri(self.path))
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/_written-{uuid.uuid4().hex}") as sink:
            sink.write(json.dumps([m.name for m in messages if m]).encode())


def record(row: dict) -> bytes:
    """One response or revisit record; a revisit has the response's HTTP header only."""
    payload = bytes(row["payload"] or b"")
    size = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    # Line breaks in a value would end the header.
    target = row["target_uri"] and "".join(c if c.isprintable() else "%20" for c in row["target_uri"])
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": row["payload_digest"],
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": _REVISIT if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _uri(path: str) -> str:
    return path if ":" in path.split("/")[0] else f"file://{path}"


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the cluster's default file system, if it has none."""
    if ":" in path.split("/")[0]:
        return path
    system = spark._jvm.org.apache.hadoop.fs.FileSystem.get(spark._jsc.hadoopConfiguration())
    found = system.makeQualified(spark._jvm.org.apache.hadoop.fs.Path(path)).toString()
    return _uri(found.removeprefix("file:"))


def warc_reader(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the archives in ``path``; filters on header columns are pushed down.

    Without ``payloads``, only headers are decoded, and ``payload`` is null.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(_qualified(spark, path))


def archive_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record per page to ``path``, with one payload for equal pages.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty); other columns
    are ignored.  Of pages with equal payloads of ``least_bytes`` or more, that
    with the largest page_id is the response and the others are revisits that
    refer to it.  Rows that repeat this page_id are responses too.  A page
    without page_id has no response to be, if another equal one has one.  The
    record ids are ``urn:page:<page_id>``.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "archive")
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("payload"))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.length("payload").cast("bigint")})
    # Only payloads of several pages matter, so the pages themselves need no shuffle while these are few.
    equal = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("response"), F.count("*").alias("n")
    )
    equal = stored(equal.where("n > 1 and response is not null").drop("n"), folder, "equal")
    joined = rows.join(small(equal), "sha1", "left")
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    spark.dataSource.register(WarcSource)
    joined.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        F.concat(F.lit("sha1:"), _base32_of_hex(F.col("sha1"))).alias("payload_digest"),
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("response"))).alias("refers_to"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(_qualified(spark, path))


def _base32_of_hex(digest):
    """Base32 of a 160-bit hexadecimal number: 5 bits a character, 20 bits a step."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    letters = []
    for start in range(1, 41, 5):
        number = F.conv(F.substring(digest, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(alphabet), F.shiftright(number, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)
