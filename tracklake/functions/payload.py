"""Lookups in the raw payload: the whole source row as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PAYLOAD_MAP = "map<string,string>"


def payload_map(raw_payload: Column) -> Column:
    """Parse the payload into a map of exact header name to text.

    A JSON null value stays a NULL map value, so ``map[key]`` is NULL both for
    an absent key and a null one, while an empty field stays ``''``.
    """
    return F.from_json(raw_payload, PAYLOAD_MAP)


def payload_struct(raw_payload: Column, keys: list[str]) -> Column:
    """Parse only the payload fields ``keys`` into a struct of texts.

    The parser skips every other field instead of building a map of all of
    them, which is several times cheaper per record.  Field names match
    exactly (case and spaces count), and absent keys, JSON nulls and
    unparsable payloads give NULL, as with :func:`payload_map`.
    """
    schema = StructType([StructField(key, StringType()) for key in keys])
    return F.from_json(raw_payload, schema)


def payload_field(payload: Column, key: str) -> Column:
    """Top-level field ``key`` (exact text, case and spaces count) as text."""
    return payload.getItem(key)


def pack_payload(fields: Column) -> Column:
    """Serialise a map of header name to text as JSON with sorted keys.

    ``to_json`` keeps NULL map values as JSON null, which marks a field that a
    short record lacks, apart from an empty field ``""``.
    """
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(fields))))
