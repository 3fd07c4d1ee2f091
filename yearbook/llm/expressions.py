"""Column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result does not depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it multiple times."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles. It is sent to the JVM as one string, as `lit` makes a call per element."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
