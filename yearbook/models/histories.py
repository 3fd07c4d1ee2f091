"""Level and drift estimates for each time series, based on its own history.

Each transformed series is modelled as a random walk with drift plus measurement noise. The step
and noise variances are pooled across all entities for each indicator.
An indicator is identified by its index in the `indicators` list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.models.scales import is_signed, to_scale
from yearbook.standards import KEYS

EPSILON = 1e-12

# On a log or logit scale, a value further than this from two mutually consistent neighbours is a data error.
_SPIKE_THRESHOLD = 1.0

# Error variances of a linear trend fitted to a random walk over `span` years, per unit of `walk_var`:
# 6 / (5 * span) for the slope and 2 * span / 15 for the endpoint. Noise adds about 4 / n to the latter.
_SLOPE_VAR = "noise_var / year_spread + walk_var * 6 / (5 * span)"
_LINE_END_VAR = (
    "noise_var * least(4 / greatest(n_values, 1), 1) + walk_var * 2 * span / 15"
)


def summarize_histories(panel: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return summary statistics per entity and `indicator`, including pairs with no observations."""
    means = ", ".join(f"avg({to_scale(name)})" for name in indicators)
    # Aggregating to one row per entity and year keeps the window partitions below small.
    yearly = (
        panel.groupBy(*KEYS).agg(F.expr(f"array({means}) AS xs")).repartition("entity")
    )
    cleaned = _despike_and_normalize(
        yearly.selectExpr(*KEYS, "posexplode(xs) AS (indicator, x)"),
        F.expr(is_signed(indicators)),
    )
    return (
        cleaned.withColumns(
            {
                "change_1": _lagged_difference(1),
                "change_2": _lagged_difference(2),
                "seen": F.expr("nvl2(x, year, NULL)"),
            }
        )
        .groupBy("entity", "indicator")
        .agg(
            F.expr("count(x) AS n_values"),
            F.expr("max(nvl2(x, unit, NULL)) AS unit"),
            F.expr("max(seen) AS last_year"),
            F.expr("max(seen) - min(seen) AS span"),
            F.expr("max_by(x, seen) AS last_x"),
            F.expr("regr_slope(x, year) AS slope"),
            F.expr("regr_sxx(x, year) AS year_spread"),
            F.expr(
                "avg(x) + coalesce(regr_slope(x, year) * (max(seen) - avg(seen)), 0) AS line_end"
            ),
            F.expr("count(change_2) AS n_changes"),
            F.expr("var_samp(change_1) AS variance_1"),
            F.expr("var_samp(change_2) AS variance_2"),
        )
    )


def with_series_estimates(histories: DataFrame) -> DataFrame:
    """Add `walk_var`, `noise_var`, the latest `level` and its `level_var`, and the slope's `precision`.

    The level is an inverse-variance weighted mean of the last value, which is noisy, and the trend's endpoint,
    which lags.
    """
    return (
        histories.join(F.broadcast(_variances_by_indicator(histories)), "indicator")
        .withColumn("line_var", F.expr(_LINE_END_VAR))
        .selectExpr(
            "*",
            "(last_x * line_var + line_end * noise_var) / (line_var + noise_var) AS level",
            "least(line_var, noise_var) AS level_var",
            f"if(n_values > 1, 1 / ({_SLOPE_VAR}), 0) AS precision",
        )
    )


def _variances_by_indicator(histories: DataFrame) -> DataFrame:
    """Estimate pooled variances per indicator, using Var(k-year difference) = k * walk_var + 2 * noise_var."""

    def pool_variance(variance_col: str) -> Column:
        total_weight = f"sum(nvl2({variance_col}, n_changes, 0))"
        return F.expr(
            f"coalesce(try_divide(sum(n_changes * {variance_col}), {total_weight}), 0) AS {variance_col}"
        )

    return (
        histories.groupBy("indicator")
        .agg(pool_variance("variance_1"), pool_variance("variance_2"))
        .selectExpr(
            "indicator",
            f"greatest(variance_2 - variance_1, variance_1 / 100, {EPSILON}) AS walk_var",
            f"greatest(variance_1 - variance_2 / 2, {EPSILON}) AS noise_var",
        )
    )


def _despike_and_normalize(df: DataFrame, signed: Column) -> DataFrame:
    """Null out spikes in log and logit series, and normalize signed series.

    Signed series scale with the size of the entity, so they are divided by their mean absolute value, `unit`.
    """
    x = F.col("x")
    neighbours = F.array_compact(
        F.array(*[_lag("x", offset) for offset in (1, -1, 2, -2)])
    )
    first = F.get("neighbours", 0)
    second = F.get("neighbours", 1)
    is_spike = (F.abs(first - second) < _SPIKE_THRESHOLD) & (
        F.least(F.abs(x - first), F.abs(x - second)) > _SPIKE_THRESHOLD
    )
    mean_abs = F.avg(F.abs(x)).over(Window.partitionBy("entity", "indicator"))
    return df.withColumns(
        {
            "neighbours": neighbours,
            "unit": F.when(signed, F.greatest(mean_abs, F.lit(EPSILON))).otherwise(1.0),
        }
    ).withColumn(
        "x", F.when(signed, x / F.col("unit")).when(is_spike, None).otherwise(x)
    )


def _lagged_difference(n_years: int) -> Column:
    return F.when(
        _lag("year", n_years) == F.col("year") - n_years,
        F.col("x") - _lag("x", n_years),
    )


def _lag(column: str, offset: int) -> Column:
    return F.lag(column, offset).over(
        Window.partitionBy("entity", "indicator").orderBy("year")
    )
