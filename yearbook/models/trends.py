"""Per-series forecasts from long-format `(entity, code, year, value)` rows."""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal
from yearbook.operators.selection import filter_years
from yearbook.operators.series import with_previous_value
from yearbook.standards import KEYS, YEARS, YearRange
from yearbook.storage.workspace import materialize

# Year-over-year log growth above this magnitude is treated as a data error.
_MAX_LOG_GROWTH = 0.5
# Years of history at which a series' own mean growth gets a weight of 0.5.
_HALF_TRUST_YEARS = 10
_RIDGE = 1e-2

_GROWTH_FEATURES = (
    "1D",
    "trust",
    "trust * coalesce(mean_growth, 0)",
    "coalesce(last_growth - mean_growth, 0)",
)


def project_trends(cells: DataFrame, horizon: int) -> DataFrame:
    """Fit a least-squares line to each series and forecast `horizon` years past its last observation."""
    trends = cells.groupBy("entity", "code").agg(
        F.count("*").alias("n_values"),
        F.max("year").alias("last_year"),
        F.avg("year").alias("mean_year"),
        F.avg("value").alias("mean_value"),
        F.regr_slope("value", "year").alias("slope"),
    )
    return (
        trends.where("n_values >= 2")
        .withColumn(
            "year", F.expr(f"explode(sequence(last_year + 1, last_year + {horizon:d}))")
        )
        .selectExpr(
            "entity",
            "code",
            "year",
            "n_values",
            "mean_value + slope * (year - mean_year) AS forecast",
        )
    )


def backtest_next_year(cells: DataFrame, years: YearRange) -> DataFrame:
    """Backtest one-year-ahead forecasts of a positive indicator over `years`, using only prior data.

    Annual growth is regressed, pooled across entities, on each series' historical mean growth and its latest
    deviation from that mean. The model is refit for each forecast year on all preceding years.
    """
    series_window = Window.partitionBy("entity", "code").orderBy("year")
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    growth = "ln(value) - ln(previous_value)"
    examples = materialize(
        with_previous_value(
            filter_years(cells, YEARS.first, years.last).where("value > 0")
        )
        .where("previous_value IS NOT NULL")
        .withColumn(
            "growth", F.expr(f"if(abs({growth}) <= {_MAX_LOG_GROWTH}, {growth}, NULL)")
        )
        .withColumns(
            {
                "trust": 1
                - _HALF_TRUST_YEARS
                / (F.count("growth").over(history_window) + _HALF_TRUST_YEARS),
                "mean_growth": F.avg("growth").over(history_window),
                "last_growth": F.lag("growth").over(series_window),
            }
        )
        .selectExpr(
            *KEYS,
            "value",
            "previous_value",
            "growth",
            f"array({', '.join(_GROWTH_FEATURES)}) AS x",
        )
    )
    weights = (
        f"{literal(_weights_by_year(examples, years).tolist())}[year - {years.first}]"
    )
    predicted_growth = " + ".join(
        f"weights[{i}] * x[{i}]" for i in range(len(_GROWTH_FEATURES))
    )
    growth_factor = f"exp(greatest(-{_MAX_LOG_GROWTH}, least({_MAX_LOG_GROWTH}, {predicted_growth})))"
    forecast = f"least(previous_value * {growth_factor}, {literal(sys.float_info.max)})"
    return (
        filter_years(examples, *years)
        .withColumn("weights", F.expr(weights))
        .selectExpr(
            *KEYS, "value AS actual", "previous_value", f"{forecast} AS forecast"
        )
    )


def _weights_by_year(examples: DataFrame, years: YearRange) -> np.ndarray:
    """Fit ridge weights for each year from the normal equations of prior years, aggregated in a single pass."""
    n_features = len(_GROWTH_FEATURES)
    terms = [*[f"x[{i}]" for i in range(n_features)], "growth"]
    sums = ", ".join(f"sum({left} * {right})" for left in terms[:-1] for right in terms)
    yearly_sums = (
        examples.where("growth IS NOT NULL")
        .groupBy("year")
        .agg(F.expr(f"array({sums}) AS sums"))
        .collect()
    )

    def fit(year: int) -> np.ndarray:
        equations = np.zeros((n_features, n_features + 1))
        for row in sorted(yearly_sums):
            if row["year"] < year:
                equations += np.reshape(row["sums"], equations.shape)
        return np.linalg.solve(
            equations[:, :-1] + _RIDGE * np.eye(n_features), equations[:, -1]
        )

    return np.array([fit(year) for year in range(years.first, years.last + 1)])
