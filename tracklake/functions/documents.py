"""JSON document helpers: canonical text, secret-key redaction, reference ids."""

from __future__ import annotations

import json
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SECRET_KEYS = frozenset({"api_key", "secret", "token", "password"})
"""Object keys removed by redaction, compared lower-cased and whole."""


def _writer(dropped: frozenset[str], written_numbers: bool):
    """A function that writes JSON text again: compact, keys in code point order, members ``dropped`` left out.

    With ``written_numbers`` numbers keep their text; otherwise equal numbers get
    equal text, without loss of digits.  The functions are nested so that Spark
    ships them to Python workers by value; executors need no installed copy of
    this package.
    """

    class Number(str):
        """A number as text, so that no digit is lost."""

    def number(text):
        value = Decimal(text)
        short = repr(float(text))
        return Number(short if short not in ("inf", "-inf") and Decimal(short) == value else f"{value.normalize(exact):e}")

    def kept(pairs):
        return {key: value for key, value in pairs if key.lower() not in dropped}

    def quoted(text):
        return json.dumps(text, ensure_ascii=any("\ud800" <= c <= "\udfff" for c in text))

    def written(value):
        if isinstance(value, Number):
            return value
        if isinstance(value, dict):
            return "{" + ",".join(f"{quoted(key)}:{written(value[key])}" for key in sorted(value)) + "}"
        if isinstance(value, list):
            return "[" + ",".join(map(written, value)) + "]"
        return quoted(value) if isinstance(value, str) else json.dumps(value)

    exact = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN)
    decimal = Number if written_numbers else number
    whole = Number if written_numbers else lambda text: Number("0" if text == "-0" else text)
    read = lambda text: json.loads(text, object_pairs_hook=kept, parse_float=decimal, parse_int=whole)
    return lambda text: None if text is None else written(read(text))


redact_text = _writer(SECRET_KEYS, written_numbers=True)
"""Remove secret-named members at any depth from one JSON text."""


def _rewritten(body: Column, dropped: frozenset[str], written_numbers: bool) -> Column:
    write = _writer(dropped, written_numbers)

    def rewrite(bodies: pd.Series) -> pd.Series:
        return bodies.map(write)

    return F.pandas_udf(rewrite, "string")(body)


def canonical_json(body: Column) -> Column:
    """Compact JSON with object keys sorted at every depth, arrays in order; equal documents give equal text."""
    return _rewritten(body, frozenset(), written_numbers=False)


def redact_secrets(body: Column) -> Column:
    """``body`` without secret-named members at any depth (see :func:`redact_text`)."""
    return _rewritten(body, SECRET_KEYS, written_numbers=True)


def widget_query_ids(body: Column) -> Column:
    """Array of ``widgets[].visualization.query.id`` values as text.

    Widgets whose visualization, query or id is absent or JSON null give
    NULL entries, which callers drop; id 0 is kept.
    """
    widgets = F.try_variant_get(F.parse_json(body), "$.widgets", "array<variant>")
    return F.transform(
        widgets, lambda w: F.try_variant_get(w, "$.visualization.query.id", "string")
    )


def is_archived(body: Column) -> Column:
    return F.try_variant_get(F.parse_json(body), "$.is_archived", "boolean")
