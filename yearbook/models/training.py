"""Model-agnostic training data: lagged features, imputed and standardized without leakage from test years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.sql_text import finite, literal, quote
from yearbook.limits import MAX_COLUMNS, collect_with_limit
from yearbook.operators.quantiles import describe
from yearbook.operators.selection import filter_years
from yearbook.standards import KEYS, YearRange

PREFIX = "prior_"


def lagged_rows(
    panel: DataFrame, target: str, features: Sequence[str], years: YearRange
) -> DataFrame:
    """Return each feature's latest value from any earlier year (null if none) per entity and year with a `target`.

    Rows are first deduplicated by taking each column's maximum finite value per entity and year. This keeps the
    window partitions small regardless of how many input rows an entity has.
    """
    names = list(dict.fromkeys([target, *features]))
    max_exprs = [
        F.expr(f"max({finite(name)}) AS _cell_{i}") for i, name in enumerate(names)
    ]
    window = (
        Window.partitionBy("entity")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged_cols = [
        F.last(f"_cell_{names.index(name)}", True).over(window).alias(PREFIX + name)
        for name in features
    ]
    yearly = filter_years(panel, *years).groupBy(*KEYS).agg(*max_exprs)
    return yearly.select(*KEYS, F.col("_cell_0").alias("target"), *lagged_cols).where(
        "target IS NOT NULL"
    )


def fit_scaling(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return, per `feature`, the exact `median` for imputation and the `mean` and sample `deviation` after imputing.

    All imputed values equal the median, so their contribution to the moments follows from their count. The standard
    deviation is 0 for a feature with fewer than two distinct values.
    """
    n_rows = train_df.count()
    imputed_fraction = f"(1 - try_divide(n_values, {n_rows}))"
    sum_of_squares = f"(n_values - 1) * pow(std, 2) + n_values * {imputed_fraction} * pow(q50 - mean, 2)"
    return describe(train_df, (), [PREFIX + name for name in features]).selectExpr(
        f"substring(column_name, {len(PREFIX) + 1}) AS feature",
        "q50 AS median",
        f"mean + (q50 - mean) * {imputed_fraction} AS mean",
        f"if(min < max, sqrt(({sum_of_squares}) / ({n_rows} - 1)), 0) AS deviation",
    )


def apply_scaling(df: DataFrame, scaling: DataFrame) -> DataFrame:
    """Impute and standardize `lagged_rows` features using `fit_scaling` output, and add the count `n_imputed`."""

    def build_scaling_sql(name: str, median: float, mean: float, stddev: float) -> str:
        return (
            f"(nvl({name}, {literal(median)}) - {literal(mean)}) / {literal(stddev)}"
            if stddev
            else "0D"
        )

    feature_stats = collect_with_limit(
        scaling.select("feature", "median", "mean", "deviation"),
        MAX_COLUMNS,
        "features",
    )
    columns = {
        PREFIX + feature: build_scaling_sql(quote(PREFIX + feature), *stats)
        for feature, *stats in feature_stats
    }
    n_imputed = " + ".join(["0", *(f"int({quote(name)} IS NULL)" for name in columns)])
    return df.withColumns(
        {name: F.expr(sql) for name, sql in {**columns, "n_imputed": n_imputed}.items()}
    )
