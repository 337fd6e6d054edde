"""Rules that turn the feeds' text into typed values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Text the feeds use for "no value" in modifiers and cancellation reasons.
NULL_TEXT = "null"
NAN_TEXT = "NaN"
MISSING_CANCELLATION = ("", NULL_TEXT, NAN_TEXT)

MEASURE_TYPE = T.DecimalType(12, 2)
PICKUP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def blank_if_missing(c: Column) -> Column:
    """NULL and the exact text 'null' become ''; everything else is kept as is."""
    return F.when(c.isNull() | (c == F.lit(NULL_TEXT)), F.lit("")).otherwise(c)


def measure_digits(c: Column) -> Column:
    """Keep only digits and dots, so units vanish ('23.4 km' -> '23.4')."""
    return F.regexp_replace(c, r"[^0-9.]", "")


def measure_from_text(c: Column, dtype: T.DecimalType = MEASURE_TYPE, strict: bool = False) -> Column:
    """Distance or duration text as a decimal rounded half up; NULL when empty
    after stripping units. Text that is not a number (for example two dots)
    gives NULL, or fails the query when ``strict``."""
    digits = F.nullif(measure_digits(c), F.lit(""))
    return digits.cast(dtype) if strict else digits.try_cast(dtype)


def timestamp_from_text(c: Column, strict: bool = False) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as a zoneless timestamp; anything else gives NULL,
    or fails the query when ``strict`` (except the text 'null')."""
    if strict:
        return F.when(c != F.lit(NULL_TEXT), c.cast(T.TimestampNTZType()))
    return F.when(c.rlike(PICKUP_PATTERN), c.try_cast(T.TimestampNTZType()))


def cancellation_or_null(c: Column) -> Column:
    """'', 'null' and 'NaN' mean "not cancelled" and become NULL."""
    return F.when(~c.isin(*MISSING_CANCELLATION), c)


def pickup_unparsed(raw: Column) -> Column:
    """True when a present pickup text failed to parse."""
    return (raw.isNotNull() & (raw != F.lit(NULL_TEXT))
            & timestamp_from_text(raw).isNull())


def measure_unparsed(raw: Column) -> Column:
    """True when a measure had digits left after stripping units but no number."""
    digits = measure_digits(raw)
    return (digits.isNotNull() & (digits != F.lit(""))
            & measure_from_text(raw).isNull())
