"""Descriptive statistics with exact quartiles, for groups of any size.

One range sort assigns each value its position within its group. A single aggregation then computes the moments and selects
the values adjacent to each quartile. No group has to fit in one task, and nothing is joined back to the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import quote, string_array_literal
from yearbook.functions.values import is_finite
from yearbook.operators.ordering import number_rows_in_groups

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SUMMARY_STATS = ("mean", "std", "min", *QUARTILES, "max")


def describe(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Run `describe_values` per group and `column_name` of a wide table, including columns with no values."""
    values_sql = f"cast(array({', '.join(f'double({quote(name)})' for name in columns)}) AS array<double>)"
    values_df = df.selectExpr(
        *map(quote, by), f"posexplode({values_sql}) AS (_column, value)"
    )
    groups = (
        df.selectExpr(*map(quote, by)).distinct()
        if by
        else df.sparkSession.range(0, 1, 1, 1)
    )
    expected_groups = groups.selectExpr(
        *map(quote, by), f"posexplode(array_repeat(0, {len(columns)})) AS (_column, _)"
    )
    return describe_values(values_df, [*by, "_column"], expected_groups).selectExpr(
        *map(quote, by),
        f"{string_array_literal(columns)}[_column] AS column_name",
        "n_values",
        *SUMMARY_STATS,
    )


def describe_values(
    df: DataFrame, by: Sequence[str], expected_groups: DataFrame | None = None
) -> DataFrame:
    """Compute `n_values` and `SUMMARY_STATS` per group over the finite numbers in the `value` column.

    `std` is the sample standard deviation, and quartiles are linearly interpolated. Groups with no finite values are
    returned only if they appear in `expected_groups`.
    """
    keys = list(map(quote, by))
    numbered_df = number_rows_in_groups(
        df.where(is_finite("value")).selectExpr(*keys, "value"), by, ["value"]
    )
    if expected_groups is not None:
        numbered_df = numbered_df.union(
            expected_groups.selectExpr(
                *keys, "double(NULL)", "bigint(NULL)", "bigint(NULL)"
            )
        )
    is_constant = "min(value) = max(value)"
    agg_exprs = [
        "count(value) AS n_values",
        f"if({is_constant}, min(value), sum(value / group_size)) AS mean",
        f"if({is_constant} AND count(value) > 1, 0, stddev_samp(value)) AS std",
        "min(value) AS min",
        *(
            f"{_quantile_sql(probability)} AS {name}"
            for name, probability in QUARTILES.items()
        ),
        "max(value) AS max",
    ]
    return numbered_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def estimate_quartiles(
    df: DataFrame, by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max of `value`, plus approximate quartiles within `rank_error`, in one pass."""
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    quartile_cols = [
        approx_quartiles[position].alias(name)
        for position, name in enumerate(QUARTILES)
    ]
    return df.groupBy(*by).agg(
        F.count("value").alias("n_values"),
        F.min("value").alias("min"),
        *quartile_cols,
        F.max("value").alias("max"),
    )


def _quantile_sql(probability: float) -> str:
    """Build a SQL aggregate that computes a quantile by interpolating between the values at the two nearest positions."""
    lower, upper = (
        f"max(if(place = {round_fn}({probability}D * (group_size - 1)), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"({probability}D * (count(value) - 1) % 1)"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
