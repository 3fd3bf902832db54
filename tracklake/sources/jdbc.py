"""Raw tables in an external relational database named by a connection URL.

Supported schemes are ``postgres``/``postgresql`` (tables ``raw.trajectory_records``
and ``raw.load_metadata``) and ``sqlite`` (tables ``raw_trajectory_records`` and
``raw_load_metadata``, since SQLite has no schemas).  Any other scheme is
rejected.  Reads are split over ``num_partitions`` ranges of ``row_number`` so
that a large table is read in parallel; the driver jar for the database must
be on Spark's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tracklake.schemas import LOAD_LEDGER, RAW_RECORDS


class UnsupportedDatabase(ValueError):
    """Raised for a connection URL whose scheme is not supported."""


@dataclass(frozen=True)
class Target:
    jdbc_url: str
    records_table: str
    ledger_table: str
    properties: dict


def target_for(connection_url: str) -> Target:
    """Map a connection URL to a JDBC URL and the raw table names."""
    parsed = urlparse(connection_url)
    scheme = parsed.scheme.lower()
    if scheme in ("postgres", "postgresql"):
        host = parsed.hostname or "localhost"
        port = f":{parsed.port}" if parsed.port else ""
        props = {"driver": "org.postgresql.Driver"}
        if parsed.username:
            props["user"] = parsed.username
        if parsed.password:
            props["password"] = parsed.password
        query = f"?{parsed.query}" if parsed.query else ""
        return Target(
            f"jdbc:postgresql://{host}{port}{parsed.path}{query}",
            "raw.trajectory_records",
            "raw.load_metadata",
            props,
        )
    if scheme == "sqlite":
        in_process = parsed.path.strip("/") == ":memory:"
        location = ":memory:" if in_process else parsed.path
        return Target(f"jdbc:sqlite:{location}", "raw_trajectory_records", "raw_load_metadata", {"driver": "org.sqlite.JDBC"})
    raise UnsupportedDatabase(f"no JDBC target for URLs that start with {scheme}:")


def write_raw_tables(records: DataFrame, ledger: DataFrame, connection_url: str, mode: str = "append") -> None:
    """Write both raw tables, records first, then the ledger."""
    t = target_for(connection_url)
    records.select([f.name for f in RAW_RECORDS.fields]).write.jdbc(t.jdbc_url, t.records_table, mode, t.properties)
    ledger.select([f.name for f in LOAD_LEDGER.fields]).write.jdbc(t.jdbc_url, t.ledger_table, mode, t.properties)


def part_predicates(parts: int) -> list[str]:
    """Conditions that deal the records out by row number; a missing one goes to the first part."""
    conditions = [f"row_number % {parts} = {part}" for part in range(parts)]
    return [f"{conditions[0]} OR row_number IS NULL", *conditions[1:]]


def read_raw_tables(
    spark: SparkSession, connection_url: str, num_partitions: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Read both raw tables; records in ``num_partitions`` parts of equal size."""
    t = target_for(connection_url)
    records = spark.read.jdbc(
        t.jdbc_url,
        t.records_table,
        predicates=part_predicates(num_partitions),
        properties=t.properties,
    )
    ledger = spark.read.jdbc(t.jdbc_url, t.ledger_table, properties=t.properties)
    return records, ledger
