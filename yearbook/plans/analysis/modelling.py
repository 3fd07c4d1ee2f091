"""Modelling and forecasting jobs that consume the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearbook.models.components import first_component_scores
from yearbook.models.effects import fit_two_way_effects
from yearbook.models.estimates import estimate_percentage, predict_life_spans
from yearbook.models.paths import forecast_paths
from yearbook.models.peers import peer_groups
from yearbook.models.training import apply_scaling, fit_scaling, lagged_rows
from yearbook.models.trends import backtest_next_year, project_trends
from yearbook.operators.selection import filter_years
from yearbook.operators.series import latest_cells
from yearbook.sources.catalog import Catalog
from yearbook.sources.tables import load_series, load_table
from yearbook.standards import (
    DEVELOPMENT_FEATURES,
    KEY_FEATURES,
    KEYS,
    RECENT_YEARS,
    YEARS,
)
from yearbook.storage.editions import new_edition
from yearbook.storage.workspace import materialize, resolve_output_folder


def build_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "life_expectancy",
    features: Sequence[str] = KEY_FEATURES,
    first_test_year: int = RECENT_YEARS.first,
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Pair each year's target with lagged features, fitting imputation and scaling on the training split only.

    Writes `train` and `test` to `training/`, along with a `scaling` table for preprocessing new data the same way.
    """
    features = list(dict.fromkeys(features))
    lagged_df = lagged_rows(
        load_table(spark, data_dir, "panel"), target, features, YEARS.up_to(last_year)
    )
    split_sql = f"if(year < {first_test_year:d}, 'train', 'test') AS split"
    split_df = materialize(
        lagged_df.selectExpr(*KEYS, split_sql, f"* EXCEPT ({', '.join(KEYS)})")
    )
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/training"
    ) as edition:
        edition.write(
            "scaling", fit_scaling(split_df.where("split = 'train'"), features)
        )
        scaled_df = apply_scaling(split_df, edition.read("scaling"))
        for split_name in ("train", "test"):
            edition.write(split_name, scaled_df.where(f"split = '{split_name}'"))
    return edition.read("train").union(edition.read("test"))


def entity_year_effects(
    spark: SparkSession,
    data_dir: str,
    column: str = "life_expectancy",
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Fit a two-way (entity and year) fixed effects model to an indicator as a baseline for panel analysis."""
    return fit_two_way_effects(
        load_table(spark, data_dir, "panel"), column, YEARS.up_to(last_year)
    )


def cluster_entities(
    spark: SparkSession,
    data_dir: str,
    n_groups: int = 4,
    last_year: int | None = RECENT_YEARS.last,
) -> DataFrame:
    """Cluster entities into peer groups by their recent demographic and economic profile."""
    return peer_groups(
        load_table(spark, data_dir, "panel"),
        years=RECENT_YEARS.up_to(last_year),
        n_groups=n_groups,
    )


def composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score development as the first principal component of five key indicators, increasing with life expectancy."""
    scored = first_component_scores(
        load_table(spark, data_dir, "panel"), DEVELOPMENT_FEATURES, "life_expectancy"
    )
    return scored.select(*KEYS, "score")


def predict_life_expectancy(
    spark: SparkSession, data_dir: str, last_year: int | None = RECENT_YEARS.last
) -> DataFrame:
    """Train on the key features of earlier years and predict life expectancy for recent years."""
    return predict_life_spans(
        load_table(spark, data_dir, "panel"), RECENT_YEARS.up_to(last_year)
    )


def estimate_missing_literacy(
    spark: SparkSession, data_dir: str, last_year: int | None = YEARS.last
) -> DataFrame:
    """Estimate the sparsely reported literacy rate, holding out every fifth year as a test set."""
    return estimate_percentage(
        filter_years(load_table(spark, data_dir, "panel"), *YEARS.up_to(last_year)),
        "literacy_rate",
    )


def forecast_series_trend(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "main",
    horizon: int = 5,
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Fit a linear trend to each series in a dataset and extrapolate `horizon` years past its last observation."""
    catalog = Catalog.load(spark, data_dir)
    cells = latest_cells(
        load_series(spark, data_dir, catalog.names(dataset), YEARS.up_to(last_year))
    )
    forecasts = project_trends(cells, horizon)
    return catalog.label(forecasts, [dataset]).select(
        "entity", "column_name", "year", "n_values", "forecast"
    )


def forecast_next_year_gdp(
    spark: SparkSession, data_dir: str, last_year: int | None = YEARS.last
) -> DataFrame:
    """Backtest one-year-ahead GDP per capita forecasts from a model trained across all entities."""
    codes = [
        code
        for code, name in Catalog.load(spark, data_dir).names("main").items()
        if name == "gdp_per_capita_usd"
    ]
    cells = latest_cells(load_series(spark, data_dir, codes, YEARS.up_to(last_year)))
    return backtest_next_year(cells, RECENT_YEARS.up_to(last_year))


def forecast_indicator_paths(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 5,
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Jointly forecast each entity's indicators with 90% prediction intervals, using peer data where needed."""
    return forecast_paths(
        load_table(spark, data_dir, "panel"), YEARS.up_to(last_year), horizon
    )
