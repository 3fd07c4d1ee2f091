"""Validation, parsing and rounding helpers for numbers, years and timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "NaN" and surrounding whitespace.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
YEAR_PATTERN = r"\A[0-9]{1,4}\z"

SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def has_value(value: Column | str) -> Column:
    """Return true if the value is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def spells_number(text: Column) -> Column:
    """Return true if the string is a finite decimal number."""
    return text.rlike(DECIMAL_PATTERN) & is_finite(text.try_cast("double"))


def is_year_string(text: Column) -> Column:
    """Return true if the string consists of one to four digits."""
    return text.rlike(YEAR_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid."""
    return F.when(spells_number(text), text.try_cast("double"))


def parse_year(text: Column) -> Column:
    """Parse a string as a year, returning null if invalid."""
    return F.when(is_year_string(text), text.try_cast("int"))


def round_half_even(value: Column | str, places: int) -> Column:
    """Round a double as NumPy does: scale it, then round to the nearest integer with ties to even."""
    value = F.col(value) if isinstance(value, str) else value
    scale = 10.0**places
    return F.when(F.abs(value) < 2.0**52, F.rint(value * scale) / scale).otherwise(
        value
    )


def rounded_percent(count: Column, total: Column, places: int) -> Column:
    """Return `100 * count / total` for integer counts, rounded half to even, or 0 if `total` is 0.

    Rounding uses integer arithmetic so that floating-point error cannot affect ties.
    """
    scaled = count.cast("decimal(19,0)") * 10 ** (places + 2)
    quotient = F.call_function("div", scaled, total)
    rounds_up = 2 * (scaled % total) + quotient % 2 > total
    return F.when(
        total > 0, (quotient + rounds_up.cast("int")) / 10**places
    ).otherwise(0.0)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def prevent_inlining(value: Column) -> Column:
    """Stop Spark from inlining a value into later filters and lambdas. Must be a top-level select expression."""
    return F.explode(F.array(value))
