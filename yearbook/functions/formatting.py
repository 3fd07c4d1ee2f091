"""Number and string formatting for reports and SQL scripts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.functions.values import is_finite

# Below this magnitude, a double's shortest representation matches its exact value to two decimal places.
_LARGE_VALUE_THRESHOLD = 1e12
# At or above this magnitude, every double is an integer.
_INTEGRAL_THRESHOLD = 2.0**52


def format_display_number(value: Column) -> Column:
    """Format a finite double like `1,234,567.50`, rounding its exact value half to even."""
    exact = _format_exact_digits(value)
    grouped = F.regexp_replace(exact, r"(?<=[0-9])(?=(?:[0-9]{3})+$)", ",")
    return (
        F.when(F.abs(value) < _LARGE_VALUE_THRESHOLD, F.format_number(value, 2))
        .when(
            F.abs(value) < _INTEGRAL_THRESHOLD,
            F.format_number(exact.try_cast("decimal(38,18)"), 2),
        )
        .when(is_finite(value), F.concat(grouped, F.lit(".00")))
    )


def format_fixed_point(value: Column, places: int) -> Column:
    """Format a double's shortest representation to exactly `places` decimals, rounding half away from zero.

    The output never uses scientific notation or a signed zero. Non-finite values return null.
    """
    decimals = "." + "0" * places if places else ""
    decimal_str = value.try_cast(f"decimal(38,{places})").try_cast("string")
    integral_str = F.concat(_format_shortest_integer(value), F.lit(decimals))
    return F.when(F.abs(value) < _INTEGRAL_THRESHOLD, decimal_str).when(
        is_finite(value), integral_str
    )


def _format_exact_digits(value: Column) -> Column:
    """Return the exact decimal expansion of a large double. Spark's casts and formats stop at about 17 digits."""
    return F.java_method(F.lit("scala.math.BigDecimal"), F.lit("exact"), value)


def _format_shortest_integer(value: Column) -> Column:
    """Format a large double with the fewest significant digits that round-trip. Java 17 emits too many for 2e23."""

    def find_shortest(exact: Column) -> Column:
        def build_candidates(n_digits: Column) -> Column:
            prefix = F.left(exact, n_digits).try_cast("bigint")
            nearest = prefix + (F.substring(exact, n_digits + 1, 1) >= "5").cast("int")
            zeros = F.repeat(F.lit("0"), F.length(exact) - n_digits)
            return F.array(F.concat(nearest, zeros), F.concat(prefix + 1, zeros))

        candidates = F.flatten(
            F.transform(F.expr("array(15, 16, 17)"), build_candidates)
        )
        return F.get(
            F.filter(candidates, lambda text: text.try_cast("double") == F.abs(value)),
            0,
        )

    digits = F.transform(F.array(_format_exact_digits(F.abs(value))), find_shortest)[0]
    return F.concat(F.when(value < 0, "-").otherwise(""), digits)


def quote_sql_string(text: Column) -> Column:
    """Quote a standard SQL string literal, doubling single quotes and escaping nothing else."""
    quote_char = F.lit("'")
    return F.concat(quote_char, F.replace(text, quote_char, F.lit("''")), quote_char)


def sql_identifier(name: str) -> str:
    """Quote a table or column name with standard SQL double quotes."""
    return '"' + name.replace('"', '""') + '"'
