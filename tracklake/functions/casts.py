"""Strict text-to-value casts used by the staging view and the loader.

The warehouse reads payload text strictly: text that is present, not empty and
not a valid number or date-time makes the query fail instead of silently
becoming NULL.  The checks are explicit regular expressions, so the behaviour
does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.schemas import DEC

NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
"""A decimal number: optional spaces and sign, digits with an optional point,
optional exponent.  ``NaN``, ``inf`` and blank text do not match."""

FLOAT_SPECIAL_PATTERN = r"^\s*[+-]?(?i:nan|inf|infinity)\s*$"
"""Non-finite spellings that a float parser accepts in addition to numbers."""

TIMESTAMP_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:\s*(?:Z|[+-]\d{2}(?::?\d{2})?))?)?\s*$"
)
"""A written date, then optionally 'T' or a space, a time of day and an offset
such as +03:00 or Z.  The offset is ignored, not applied; other text after the
date is an error."""

TIMESTAMP_FULL_PATTERN = (
    r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
    r"(\s*(Z|[+-]\d{2}(:?\d{2})?))?\s*$"
)
"""A complete date-time text with optional fraction and offset."""

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def blank_to_null(col: Column) -> Column:
    """Exactly ``''`` becomes NULL; no trimming."""
    return F.nullif(col, F.lit(""))


def is_number_text(col: Column) -> Column:
    return col.rlike(NUMBER_PATTERN)


def lenient_decimal(col: Column) -> Column:
    """Read text as ``decimal(24,9)``; text that is no number gives NULL."""
    return F.when(is_number_text(col), F.trim(col).try_cast(DEC))


def lenient_timestamp_ntz(col: Column) -> Column:
    """Read a written date and time as strict reading does; other text gives NULL."""
    return F.when(col.rlike(TIMESTAMP_PATTERN), _stamp(col).try_cast("timestamp_ntz"))


def fails_staging(field: Column, value: Column) -> Column:
    """Whether payload text ``value`` of the field named ``field`` makes the staging view fail.

    Absent and empty values never do.  A time has to be a date and a time of day,
    and both have to exist.
    """
    time = value.rlike(TIMESTAMP_FULL_PATTERN) & _stamp(value).try_cast("timestamp_ntz").isNotNull()
    number = is_number_text(value) & F.trim(value).try_cast(DEC).isNotNull()
    return value.isNotNull() & (value != "") & ~F.when(field == "time", time).otherwise(number)


def _stamp(text: Column) -> Column:
    return F.regexp_replace(text, TIMESTAMP_PATTERN, "$1 $2")


def strict_decimal(col: Column, what: str = "value") -> Column:
    """Read text as ``decimal(24,9)``; NULL or '' give NULL, other non-numbers fail."""
    text = blank_to_null(col)
    return (
        F.when(text.isNull(), F.lit(None).cast(DEC))
        .when(is_number_text(text), F.trim(text).cast(DEC))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid number in {what}: '"), text, F.lit("'"))).cast(DEC)
        )
    )


def strict_timestamp_ntz(col: Column, what: str = "time") -> Column:
    """Read a written date and time as ``timestamp_ntz``, ignoring any offset.

    NULL or '' give NULL; text that is not a date-time as a whole fails.  A date
    alone is midnight.
    """
    text = blank_to_null(col)
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(text.rlike(TIMESTAMP_PATTERN), _stamp(text).cast("timestamp_ntz"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid timestamp in {what}: '"), text, F.lit("'"))).cast(
                "timestamp_ntz"
            )
        )
    )


def strict_date(col: Column, what: str = "dataset_date") -> Column:
    """Configured date text to a date: NULL, '' and 'None' are no date; other
    text must be YYYY-MM-DD or the query fails."""
    unset = col.isNull() | col.isin("", "None")
    return (
        F.when(unset, F.lit(None).cast("date"))
        .when(col.rlike(DATE_PATTERN), F.to_date(col, "yyyy-MM-dd"))
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid date in {what}: '"), col, F.lit("'"))).cast("date"))
    )


def is_float_text(col: Column) -> Column:
    """True when a float parser accepts the text (numbers, nan, inf)."""
    return col.rlike(NUMBER_PATTERN) | col.rlike(FLOAT_SPECIAL_PATTERN)


def optional_float_decimal(col: Column) -> Column:
    """Track measure as stored by the loader: NULL when missing or '', otherwise
    the number rounded to nine places.  Non-finite values have no decimal form
    and are stored as NULL; callers reject non-numbers before this runs."""
    text = blank_to_null(col)
    return F.when(is_number_text(text), F.trim(text).cast(DEC)).otherwise(F.lit(None).cast(DEC))


def seconds_decimal(col: Column) -> Column:
    """Elapsed-seconds text (trimmed) as a decimal; non-numbers fail."""
    return strict_decimal(col, "elapsed seconds")
