"""Building blocks for Spark SQL expressions.

Operators that repeat an expression for every column of a wide table build it as a SQL string, which
takes one JVM call instead of one call per expression node.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StringType, StructField


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces, backticks or Spark's ${variable} syntax."""
    quoted = "`" + name.replace("`", "``") + "`"
    return f"IDENTIFIER({literal(quoted)})" if "${" in name else quoted


def literal(value: str | float | list | tuple) -> str:
    """Build a SQL literal for a string, a double, or an array of these."""
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    if isinstance(value, str):
        # Escape the dollar sign so that Spark does not substitute ${variables}.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"double('{float(value)!r}')"


def array_literal(value: list, data_type: str) -> str:
    """Build an array literal from a single JSON string to avoid adding a plan node per element."""
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an `array_literal` of strings."""
    return array_literal(list(values), "array<string>")


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def finite(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN and infinity with null."""
    value = f"double({quote(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def without_nan(field: StructField) -> str:
    """Return SQL that replaces NaN in the column with null."""
    name = quote(field.name)
    return f"if(isnan({name}), NULL, {name})" if is_floating(field) else name


def without_missing(field: StructField) -> str:
    """Return SQL that replaces NaN and empty strings in the column with null."""
    if isinstance(field.dataType, StringType):
        return f"nullif({quote(field.name)}, '')"
    return without_nan(field)
