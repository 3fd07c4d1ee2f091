"""Joint forecasts of all of an entity's indicators, with prediction intervals.

Each series is a noisy random walk with drift (see `histories`). An entity's drifts have a
multivariate normal prior centred on its peer group's drifts, so its forecasts draw on:

- its own trend, when it has a long history;
- its other indicators, to the extent that their trends are correlated across entities;
- its peers, when it has little history. With no history, they also supply the level.
"""

from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.shipping import register_module_by_value
from yearbook.functions.sql_text import literal
from yearbook.models.histories import (
    EPSILON,
    summarize_histories,
    with_series_estimates,
)
from yearbook.models.peers import peer_groups
from yearbook.models.scales import is_signed, from_scale
from yearbook.operators.columns import indicator_columns
from yearbook.operators.selection import filter_years
from yearbook.standards import YEARS, YearRange
from yearbook.storage.workspace import materialize

register_module_by_value(__name__)

_PROFILE_YEARS = 10
# Sentinel group covering all entities; also the peer group for entities with no recent profile.
_GLOBAL_GROUP_ID = -1
_MATRIX_CELLS_PER_BATCH = 4_000_000

_SERIES_FIELDS = """
    indicator, n_values, unit, last_year, level, level_var, walk_var, noise_var, peer_drift, surplus, precision
"""


def forecast_paths(
    panel: DataFrame, years: YearRange = YEARS, horizon: int = 5, coverage: float = 0.9
) -> DataFrame:
    """Fit on `years` and forecast every entity and indicator for the following `horizon` years.

    Returns `entity`, `column_name`, `year`, `forecast`, the prediction interval `lower` to `upper` at the
    nominal `coverage`, the observation count `n_values` and the entity's `peer_group`. Indicators with no
    observations for any entity are omitted.
    """
    indicators = indicator_columns(panel)
    clusters = peer_groups(
        panel, years=YearRange(years.last - _PROFILE_YEARS, years.last)
    ).select("entity", "cluster")
    histories = summarize_histories(filter_years(panel, *years), indicators).join(
        clusters, "entity", "left"
    )
    series = _with_peer_priors(
        with_series_estimates(
            materialize(histories.fillna(_GLOBAL_GROUP_ID, ["cluster"]))
        ),
        years.last,
    )
    entities = materialize(
        series.groupBy("entity", "cluster").agg(
            F.expr(f"sort_array(collect_list(struct({_SERIES_FIELDS}))) AS series")
        )
    )
    posterior_udf = F.arrow_udf(
        _make_posterior_fn(_drift_covariance(entities, len(indicators))),
        "array<struct<surplus: double, variance: double>>",
    )
    estimates = (
        entities.withColumn(
            "posterior", posterior_udf("series.surplus", "series.precision")
        )
        .selectExpr("entity", "cluster", "posterior", "inline(series)")
        .where("level IS NOT NULL")
        .selectExpr("*", "peer_drift + posterior[indicator].surplus AS drift")
        .selectExpr("*", "posterior[indicator].variance AS drift_var")
    )
    return _project(
        estimates, indicators, YearRange(years.last + 1, years.last + horizon), coverage
    )


def _with_peer_priors(series: DataFrame, origin_year: int) -> DataFrame:
    """Add `peer_drift` and `surplus` (slope minus peer drift). Empty series fall back to their peers' level."""
    return series.join(
        F.broadcast(_peer_priors(series, origin_year)), ["cluster", "indicator"]
    ).withColumns(
        {
            "surplus": F.expr("coalesce(slope - peer_drift, 0)"),
            "level": F.expr("coalesce(level, peer_level)"),
            "level_var": F.expr("if(n_values > 0, level_var, peer_var)"),
            "last_year": F.expr(f"coalesce(last_year, {origin_year})"),
            "unit": F.expr("coalesce(unit, peer_unit)"),
        }
    )


def _peer_priors(series: DataFrame, origin_year: int) -> DataFrame:
    """Compute priors per peer group and indicator, falling back to the global value where a group has none."""
    level_at_origin = (
        f"level + coalesce(slope, 0) * least({origin_year} - last_year, span)"
    )
    aggregations = {
        "peer_drift": "try_divide(sum(precision * slope), sum(precision))",
        "peer_level": f"avg({level_at_origin})",
        "peer_var": f"var_pop({level_at_origin})",
        "peer_unit": "avg(unit)",
    }

    def with_global_fallback(name: str) -> Column:
        return F.coalesce(
            name, F.min_by(name, "cluster").over(Window.partitionBy("indicator"))
        )

    return (
        series.withColumn(
            "cluster",
            F.expr(f"explode(array_distinct(array(cluster, {_GLOBAL_GROUP_ID})))"),
        )
        .groupBy("cluster", "indicator")
        .agg(
            *[F.expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregations.items()]
        )
        .withColumns({name: with_global_fallback(name) for name in aggregations})
        .fillna(0.0, ["peer_drift"])
    )


def _drift_covariance(entities: DataFrame, n_indicators: int) -> np.ndarray:
    """Estimate the covariance of the true drifts around the peer means, corrected for estimation error."""

    def build_moment_sql(index: int) -> str:
        weight = f"sqrt(precision * series[{index}].precision)"
        error_var = f"if(indicator = {index}, 1 / precision, 0)"
        return f"coalesce(try_divide(sum({weight} * (surplus * series[{index}].surplus - {error_var})), sum({weight})), 0)"

    moments_df = (
        entities.selectExpr("series", "inline(series)")
        .where("precision > 0")
        .groupBy("indicator")
        .agg(
            F.expr(
                f"array({', '.join(map(build_moment_sql, range(n_indicators)))}) AS moments"
            )
        )
    )
    covariance = np.zeros((n_indicators, n_indicators))
    for indicator, moments in moments_df.collect():
        covariance[indicator] = moments
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return (eigenvectors * np.maximum(eigenvalues, EPSILON)) @ eigenvectors.T


def _make_posterior_fn(
    covariance: np.ndarray,
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a batch function that computes posterior means and variances from each entity's observed surpluses."""
    prior_precision = np.linalg.inv(covariance)
    n_indicators = len(covariance)
    batch_size = max(1, _MATRIX_CELLS_PER_BATCH // n_indicators**2)

    def compute_posterior(surpluses: pa.Array, precisions: pa.Array) -> pa.Array:
        surplus, precision = (
            column.flatten().to_numpy().reshape(-1, n_indicators)
            for column in (surpluses, precisions)
        )
        means = np.empty_like(surplus)
        variances = np.empty_like(surplus)
        for start in range(0, len(surplus), batch_size):
            batch = slice(start, start + batch_size)
            posterior_cov = np.linalg.inv(
                prior_precision + precision[batch, :, None] * np.eye(n_indicators)
            )
            means[batch] = np.einsum(
                "eij,ej->ei", posterior_cov, precision[batch] * surplus[batch]
            )
            variances[batch] = np.einsum("eii->ei", posterior_cov)
        entries = pa.StructArray.from_arrays(
            [means.ravel(), variances.ravel()], ["surplus", "variance"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(surplus) + 1) * n_indicators, entries
        )

    return compute_posterior


def _project(
    estimates: DataFrame, indicators: Sequence[str], years: YearRange, coverage: float
) -> DataFrame:
    stddev = (
        "sqrt(level_var + noise_var + walk_var * steps + drift_var * steps * steps)"
    )
    return (
        estimates.selectExpr(
            "*", f"explode(sequence({years.first}, {years.last})) AS year"
        )
        .selectExpr("*", "year - last_year AS steps")
        .selectExpr(
            "*",
            "level + drift * steps AS centre",
            f"{_band_factor(coverage, indicators)} * {stddev} AS margin",
        )
        .selectExpr(
            "entity",
            f"{literal(indicators)}[indicator] AS column_name",
            "year",
            f"unit * {from_scale('centre', indicators)} AS forecast",
            f"unit * {from_scale('centre - margin', indicators)} AS lower",
            f"unit * {from_scale('centre + margin', indicators)} AS upper",
            "n_values",
            f"nullif(cluster, {_GLOBAL_GROUP_ID}) AS peer_group",
        )
    )


def _band_factor(coverage: float, indicators: Sequence[str]) -> str:
    """Return SQL for the critical value: the prediction interval's half-width in standard deviations.

    A signed series' magnitude is estimated from only its own few values, so it uses a Student's t
    quantile, approximated by the Cornish-Fisher expansion.
    """
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    first_order = (z**3 + z) / 4
    second_order = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    correction = f"{literal(first_order)} / greatest(n_values, 1) + {literal(second_order)} / pow(greatest(n_values, 1), 2)"
    return f"({literal(z)} + if({is_signed(indicators)}, {correction}, 0))"
