"""Safely parse numbers and timestamps from strings, and format numbers for display."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone are too permissive: they accept '4d', 'NaN' and '2025'.
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"
_ISO_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    return F.regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1).try_cast(
        data_type
    )


def to_decimal(text: Column | str) -> Column:
    """Parse the trimmed text as a finite double; null if invalid."""
    parsed = _cast_if_matches(text, _DECIMAL, "double")
    return F.when(F.abs(parsed) < math.inf, parsed)


def to_integer(text: Column | str) -> Column:
    """Parse the trimmed text as a 64-bit integer; null if invalid."""
    return _cast_if_matches(text, _INTEGER, "bigint")


def to_instant(text: Column | str) -> Column:
    """The trimmed text as an instant written like 2025-01-31T23:59:59Z, else null."""
    return _cast_if_matches(text, _ISO_TIMESTAMP, "timestamp")


def strip_number_formatting(text: Column | str) -> Column:
    """Remove percent signs, plus-minus signs and thousands separators from a formatted number."""
    return F.translate(text, "%±,", "")


def total(values: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(
    numerator: Column, denominator: Column, decimals: int | None = None
) -> Column:
    """Compute a percentage with optional half-even rounding; null if ``denominator`` is 0."""
    unrounded = F.try_divide(numerator * 100.0, denominator)
    return unrounded if decimals is None else F.bround(unrounded, decimals)


def format_percentage(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage with one decimal place, e.g. '12.3%'."""
    return F.concat(
        F.format_number(percentage(numerator, denominator, 1), 1), F.lit("%")
    )


def format_thousands(number: Column | str) -> Column:
    """Format a number with thousands separators and no decimals, e.g. '1,234'."""
    return F.format_number(number, 0)
