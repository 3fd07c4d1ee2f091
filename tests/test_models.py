"""Tests that validate models against brute-force solutions and held-out years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.samples import INDICATORS, PANEL_SCHEMA, make_panel_row
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    frame,
    collect_sorted_rows,
)
from yearbook.definitions import get_sql_definition
from yearbook.models.components import first_component_scores
from yearbook.models.effects import fit_two_way_effects
from yearbook.models.estimates import estimate_percentage, predict_life_spans
from yearbook.models.paths import forecast_paths
from yearbook.models.peers import peer_groups
from yearbook.models.trends import backtest_next_year, project_trends
from yearbook.plans.analysis import modelling
from yearbook.sources.tables import load_table
from yearbook.standards import DEVELOPMENT_FEATURES, RECENT_YEARS, YEARS, YearRange

FEATURES = list(DEVELOPMENT_FEATURES)
CELLS_SCHEMA = "entity string, code string, year int, value double"


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def panel(spark, folder):
    return load_table(spark, folder, "panel")


@pytest.fixture(scope="module")
def local_panel(folder):
    return pd.read_parquet(f"{folder}/panel.parquet")


def rmse(errors):
    return np.sqrt((errors.dropna() ** 2).mean())


def standardize(pdf):
    return (pdf - pdf.mean()) / pdf.std()


def make_profile_row(entity, feature_value, year=2020):
    return make_panel_row(entity, year, **dict.fromkeys(FEATURES, feature_value))


def test_two_way_effects_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(8)
    chain_keys = [
        (f"chain{n}", 1960 + n + offset) for n in range(40) for offset in range(2)
    ]
    disconnected_keys = [
        (f"island{n}", int(year))
        for n in range(9)
        for year in rng.choice(range(2015, 2026), 4, replace=False)
    ]
    keys = [*chain_keys, *disconnected_keys, ("alone", 2010)]
    actual = rng.normal(60, 10, len(keys))
    rows = [
        make_panel_row(*key, life_expectancy=value + delta)
        for key, value in zip(keys, actual)
        for delta in (-1, 1)
    ]
    rows += [
        make_panel_row("alone", 2011, life_expectancy=INF),
        make_panel_row("alone", 2201, life_expectancy=1.0),
    ]

    dummies = pd.get_dummies(pd.DataFrame(keys).astype(str)).to_numpy(float)
    fitted = dummies @ np.linalg.lstsq(dummies, actual)[0]
    result = fit_two_way_effects(
        frame(spark, PANEL_SCHEMA, rows), "life_expectancy", YEARS
    )
    assert_same_rows(
        result, [(*key, *values) for key, *values in zip(keys, actual, fitted)]
    )


def test_fixed_effects_residuals_have_zero_mean_by_entity_and_year(spark, folder):
    result = modelling.entity_year_effects(spark, folder).toPandas()
    for key in ("entity", "year"):
        assert (result.actual - result.fitted).groupby(
            result[key]
        ).mean().abs().max() < 1e-9


def test_composite_index_matches_first_principal_component(spark, folder, local_panel):
    rows = local_panel[np.isfinite(local_panel[FEATURES]).all(axis=1)]
    z_scores = standardize(rows[FEATURES]).to_numpy()
    weights = np.linalg.svd(z_scores, full_matrices=False).Vh[0]
    expected = zip(rows.entity, rows.year, z_scores @ weights * np.sign(weights[-1]))
    assert_same_rows(modelling.composite_index(spark, folder), list(expected))


def test_pca_gives_constant_column_zero_weight(spark):
    df = frame(
        spark, "a double, b double", [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (NAN, 9.0)]
    )
    assert_same_rows(
        first_component_scores(df, "ab", "a").select("score"), [(-1.0,), (0.0,), (1.0,)]
    )
    assert_same_rows(
        first_component_scores(df.limit(1), "ab", "a").select("score"), [(0.0,)]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_peer_groups_converge_and_beat_quartile_baseline(spark, scale):
    rows = pd.read_parquet(f"{get_data_dir(scale)}/panel.parquet")
    rows = rows[rows.year.between(2015, 2025) & np.isfinite(rows[FEATURES]).all(axis=1)]
    points = standardize(rows.groupby("entity")[FEATURES].mean())
    result = (
        modelling.cluster_entities(spark, get_data_dir(scale))
        .toPandas()
        .set_index("entity")
        .sort_index()
    )
    assert result.n_rows.to_dict() == rows.groupby("entity").size().to_dict()
    assert set(result.cluster) == {0, 1, 2, 3}

    centroids = points.groupby(result.cluster).mean().to_numpy()
    nearest_cluster = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster == result.cluster).mean() >= 0.99

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(result.cluster) <= compute_inertia(
        pd.qcut(points.life_expectancy, 4, labels=False)
    )


@pytest.mark.parametrize(
    "levels", [[], [0.1] * 7, [0.1] * 6 + [0.3], [0.1] * 30 + [0.2, 0.3, 0.7]]
)
def test_peer_group_count_matches_distinct_profile_count(spark, levels):
    groups = peer_groups(
        frame(
            spark,
            PANEL_SCHEMA,
            [make_profile_row(f"E{n}", level) for n, level in enumerate(levels)],
        )
    )
    assert collect_sorted_rows(groups.select("cluster").distinct()) == [
        (cluster_id,) for cluster_id in range(len(set(levels)))
    ]


def test_life_expectancy_predictions_beat_baseline_without_target_leakage(
    spark, folder, panel, local_panel
):
    result = modelling.predict_life_expectancy(spark, folder)
    result_pdf = result.toPandas()
    assert len(result_pdf) == local_panel.year.between(2015, 2025).sum()
    assert np.isfinite(result_pdf.predicted).all()
    training_mean = local_panel[
        local_panel.year.between(1960, 2014)
    ].life_expectancy.mean()
    assert rmse(result_pdf.actual - result_pdf.predicted) < 0.25 * rmse(
        result_pdf.actual - training_mean
    )

    perturbed_df = panel.withColumn(
        "life_expectancy", F.expr("if(year >= 2015, 1D, life_expectancy)")
    )
    assert_same_rows(
        predict_life_spans(perturbed_df).drop("actual"), result.drop("actual")
    )


@pytest.mark.parametrize("n_training", [0, 1, 40])
def test_predictions_are_finite_with_invalid_features_and_small_training_set(
    spark, n_training
):
    rows = [make_profile_row("A", 40.0 + n, 1970 + n) for n in range(n_training)]
    rows += [
        make_profile_row("B", level)
        for level in (None, NAN, INF, -INF, -5.0, 0.0, 1e308)
    ]
    predicted = (
        predict_life_spans(frame(spark, PANEL_SCHEMA, rows)).toPandas().predicted
    )
    assert len(predicted) == 7
    assert predicted.between(-100, 250).all()


def test_literacy_estimates_beat_baseline_without_target_leakage(
    spark, folder, panel, local_panel
):
    result = modelling.estimate_missing_literacy(spark, folder)
    result_pdf = result.toPandas()
    rows = local_panel[local_panel.year.between(1960, 2025)]
    is_training = rows.literacy_rate.between(0, 100) & (rows.year % 5 != 0)
    assert len(result_pdf) == (~is_training).sum()
    assert result_pdf.estimate.between(0, 100).all()
    assert rmse(result_pdf.actual - result_pdf.estimate) < 0.3 * rmse(
        result_pdf.actual - rows[is_training].literacy_rate.mean()
    )

    perturbed_df = panel.withColumn(
        "literacy_rate", F.expr("if(year % 5 = 0, 1D, literacy_rate)")
    )
    perturbed_result = estimate_percentage(
        perturbed_df.where("year BETWEEN 1960 AND 2025"), "literacy_rate"
    )
    assert_same_rows(perturbed_result.drop("actual"), result.drop("actual"))


def test_trend_requires_two_observations_and_is_not_clipped(spark):
    observations = frame(
        spark,
        CELLS_SCHEMA,
        [("A", "X", 2000, 4.0), ("A", "X", 2003, 1.0), ("B", "X", 2000, 1.0)],
    )
    assert_same_rows(
        project_trends(observations, 2),
        [("A", "X", 2004, 2, 0.0), ("A", "X", 2005, 2, -1.0)],
    )


def test_next_year_forecasts_beat_naive_baseline(spark, folder):
    result = modelling.forecast_next_year_gdp(spark, folder)
    expected = connect_duckdb(folder).sql(get_sql_definition("gdp_backtest_rows"))
    assert_same_rows(result.drop("forecast"), expected.fetchall())
    result_pdf = result.toPandas()
    errors = (
        result_pdf[["forecast", "previous_value"]]
        .div(result_pdf.actual, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert errors.forecast < 0.95 * errors.previous_value


def test_backtest_has_no_lookahead_bias(spark):
    rng = np.random.default_rng(9)
    rows = [
        (f"E{n}", "X", year, rng.uniform(90, 110))
        for n in range(5)
        for year in range(2008, 2026)
    ]
    observations = frame(spark, CELLS_SCHEMA, rows)
    perturbed_df = observations.withColumn(
        "value", F.expr("if(year >= 2020, value * 1.2, value)")
    )
    before, after = (
        backtest_next_year(df, RECENT_YEARS).where("year <= 2020")
        for df in (observations, perturbed_df)
    )
    assert_same_rows(before.drop("actual"), after.drop("actual"))


def test_forecast_paths_beat_naive_baseline_and_intervals_cover_holdout(
    panel, local_panel
):
    forecasts = forecast_paths(panel, YearRange(1960, 2020)).toPandas()
    history = local_panel[local_panel.year.between(1960, 2020)]
    assert len(forecasts) == history.entity.nunique() * len(INDICATORS) * 5
    assert np.isfinite(forecasts[["lower", "forecast", "upper"]]).all(axis=None)
    assert (
        (forecasts.lower <= forecasts.forecast)
        & (forecasts.forecast <= forecasts.upper)
    ).all()

    def unpivot(pdf, value_name):
        return pdf.melt(
            ["entity", "year"], list(INDICATORS), "column_name", value_name
        ).dropna()

    last_values = (
        unpivot(history, "last_value")
        .sort_values("year")
        .groupby(["entity", "column_name"])
        .last_value.last()
    )
    evaluation = forecasts.merge(unpivot(local_panel, "actual")).merge(
        last_values.reset_index()
    )
    coverage = (
        evaluation.actual.between(evaluation.lower, evaluation.upper)
        .groupby(evaluation.column_name)
        .mean()
    )
    assert coverage.between(0.8, 0.99).all(), coverage
    errors = (
        evaluation[["forecast", "last_value"]]
        .sub(evaluation.actual, axis=0)
        .abs()
        .groupby(evaluation.column_name)
        .median()
    )
    assert (errors.forecast / errors.last_value).mean() < 0.8, errors


def test_short_history_uses_peer_trend_with_wider_prediction_intervals(spark):
    rng = np.random.default_rng(10)

    def make_history(entity, level, growth, years):
        features = {name: level for name in FEATURES}
        populations = np.exp(
            10 + growth * (years - 2025) + rng.normal(0, 0.002, len(years))
        )
        return [
            make_panel_row(entity, int(year), total_population=population, **features)
            for year, population in zip(years, populations)
        ]

    growth_by_level = {20.0: 0.04, 40.0: 0.02, 60.0: 0.0, 80.0: -0.02}
    rows = []
    for level, growth in growth_by_level.items():
        rows += make_history(f"new{level}", level, growth, np.array([2025]))
        for n in range(8):
            rows += make_history(
                f"old{level}-{n}",
                level,
                growth + rng.normal(0, 0.005),
                np.arange(2000, 2026),
            )
    forecasts = forecast_paths(frame(spark, PANEL_SCHEMA, rows)).where(
        "column_name = 'total_population' AND year = 2030"
    )
    log_forecasts = np.log(
        forecasts.toPandas().set_index("entity")[["lower", "forecast", "upper"]]
    )
    for level, growth in growth_by_level.items():
        new_entity = log_forecasts.loc[f"new{level}"]
        old_entity = log_forecasts.loc[f"old{level}-0"]
        assert (new_entity.forecast - 10) / 5 == pytest.approx(growth, abs=0.006)
        assert new_entity.upper - new_entity.lower > 2 * (
            old_entity.upper - old_entity.lower
        )
