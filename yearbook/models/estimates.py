"""Prediction of one indicator from the others, with a holdout set for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import finite, quote
from yearbook.models.regression import fit_linear
from yearbook.operators.columns import numeric_columns
from yearbook.operators.selection import filter_years
from yearbook.operators.skew import salted_join
from yearbook.standards import KEY_FEATURES, KEYS, RECENT_YEARS, YEARS, YearRange
from yearbook.storage.workspace import materialize

_DEFAULT_LIFE_EXPECTANCY = 70.0
_MAX_LIFE_EXPECTANCY = 125


def predict_life_spans(panel: DataFrame, years: YearRange = RECENT_YEARS) -> DataFrame:
    """Return `actual` and `predicted` life expectancy for each row in `years`, training on earlier years."""
    df = panel.withColumn("actual", F.expr(finite("life_expectancy")))
    # Clip the target so that a value in the wrong unit cannot distort the whole fit.
    train_df = (
        filter_years(df, YEARS.first, years.first - 1)
        .where("actual IS NOT NULL")
        .withColumn(
            "actual", F.expr(f"greatest(0, least(actual, {_MAX_LIFE_EXPECTANCY}))")
        )
    )
    features = ["year", *[name for name in KEY_FEATURES if name != "life_expectancy"]]
    model = fit_linear(train_df, features, "actual", fallback=_DEFAULT_LIFE_EXPECTANCY)
    return model.predict(filter_years(df, *years), "predicted").select(
        *KEYS, "actual", "predicted"
    )


def estimate_percentage(
    panel: DataFrame, column: str, holdout_interval: int = 5
) -> DataFrame:
    """Return an `estimate` of a sparse percentage column for every row outside the training set.

    These are the rows without a valid value and those in holdout years (every fifth by default), whose `actual`
    can be used for evaluation. A regression on the other indicators gives a base prediction. The entity's mean
    residual is then added, with less shrinkage toward zero the more training rows the entity has.
    """
    df = panel.withColumn(
        "actual",
        F.expr(f"if({quote(column)} BETWEEN 0 AND 100, {quote(column)}, NULL)"),
    )
    is_training = F.expr(f"actual IS NOT NULL AND year % {holdout_interval:d} != 0")
    features = [name for name in numeric_columns(panel) if name != column]
    model = fit_linear(df.where(is_training), features, "actual", fallback=50.0)

    predictions = materialize(
        model.predict(df, "guess").select(*KEYS, "actual", "guess")
    )
    offsets = (
        predictions.where(is_training)
        .groupBy("entity")
        .agg(F.expr("sum(actual - guess) / (count(1) + 1) AS offset"))
    )
    return salted_join(
        [predictions.where(~is_training), offsets], ["entity"], "left"
    ).selectExpr(
        *KEYS,
        "actual",
        "greatest(0D, least(100D, guess + coalesce(offset, 0))) AS estimate",
    )
