"""Linear regression on indicators that are often missing and sometimes invalid.

Development indicators are correlated, so missing features are imputed from the row's other
features with a single-factor model rather than with the overall mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal
from yearbook.functions.values import prevent_inlining
from yearbook.models.scales import as_feature

_MAX_DEVIATIONS = 5
_RIDGE = 1e-3
# Floor on the fraction of a feature's variance treated as noise, which caps the feature's weight.
_MIN_NOISE = 0.01


class _Feature(NamedTuple):
    """Training statistics for a feature. `loading` is its correlation with the target."""

    name: str
    mean: float
    deviation: float
    loading: float

    @property
    def weight(self) -> float:
        """The feature's weight in the common factor estimate."""
        return self.loading / max(1 - self.loading**2, _MIN_NOISE)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear regression. `weights` are the coefficients of the standardized features, in order."""

    features: list[_Feature]
    weights: list[float]
    intercept: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. It is finite for any feature values."""
        if not self.features:
            return df.withColumn(output_col, F.lit(self.intercept))
        terms = [
            f"{literal(weight)} * _filled[{i}]" for i, weight in enumerate(self.weights)
        ]
        prediction = F.expr(" + ".join([literal(self.intercept), *terms]))
        return (
            _with_imputed_features(df, self.features)
            .withColumn(output_col, prediction)
            .drop("_filled")
        )


def fit_linear(
    train_df: DataFrame, features: Sequence[str], target: str, fallback: float
) -> LinearModel:
    """Fit a ridge regression for `target`, which must be finite. With no rows, the model predicts `fallback`."""
    moments = _feature_moments(train_df, features, target)
    if not moments:
        return LinearModel([], [], fallback)
    target_mean = moments[0]["y_mean"]
    target_stddev = moments[0]["y_deviation"]
    usable_features = [
        _Feature(name, row["mean"], row["deviation"], row["loading"])
        for name, row in zip(features, moments)
        if row["varies"] and target_stddev > 0
    ]
    if not usable_features:
        return LinearModel([], [], target_mean)

    examples = _with_imputed_features(train_df, usable_features).select(
        array_to_vector("_filled").alias("features"), target
    )
    model = LinearRegression(
        labelCol=target, solver="normal", regParam=_RIDGE * target_stddev
    ).fit(examples)
    return LinearModel(
        usable_features, model.coefficients.toArray().tolist(), model.intercept
    )


def _feature_moments(
    train_df: DataFrame, features: Sequence[str], target: str
) -> list[Row]:
    """Return one row of statistics per feature, in order, or an empty list if there are no training rows."""
    long_df = train_df.selectExpr(
        f"{target} AS y", f"posexplode({_feature_array(features)}) AS (position, x)"
    )
    correlation = (
        "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(nvl2(x, y, NULL)))"
    )
    moments = long_df.groupBy("position").agg(
        F.expr("avg(x) AS mean"),
        F.expr("stddev_pop(x) AS deviation"),
        F.expr("min(x) < max(x) AND stddev_pop(x) > 0 AS varies"),
        F.expr(f"coalesce({correlation}, 0) AS loading"),
        F.expr("avg(y) AS y_mean"),
        F.expr("stddev_pop(y) AS y_deviation"),
    )
    return sorted(moments.collect())


def _feature_array(names: Sequence[str]) -> str:
    return f"array({', '.join(map(as_feature, names))})"


def _with_imputed_features(df: DataFrame, features: Sequence[_Feature]) -> DataFrame:
    """Add `_filled`, an array of the standardized, clipped and imputed features."""
    names, means, stddevs, loadings = zip(*features)
    z_score = f"(x - {literal(means)}[i]) / {literal(stddevs)}[i]"
    clipped = f"nvl2(x, greatest(-{_MAX_DEVIATIONS}, least({_MAX_DEVIATIONS}, {z_score})), NULL)"
    # Posterior mean of the factor given the observed features; it shrinks to 0 when they are uninformative.
    weighted_sum = " + ".join(
        f"coalesce({literal(f.weight)} * _scores[{i}], 0)"
        for i, f in enumerate(features)
    )
    precision = " + ".join(
        f"nvl2(_scores[{i}], {literal(f.weight * f.loading)}, 0)"
        for i, f in enumerate(features)
    )
    imputed = f"transform(_scores, (score, i) -> coalesce(score, {literal(loadings)}[i] * _factor))"
    return (
        df.withColumn(
            "_scores",
            F.expr(f"transform({_feature_array(names)}, (x, i) -> {clipped})"),
        )
        .withColumn(
            "_factor", prevent_inlining(F.expr(f"({weighted_sum}) / (1 + {precision})"))
        )
        .withColumn("_filled", F.expr(imputed))
        .drop("_scores", "_factor")
    )
