"""Jobs that compare years, entities and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.analysis import correlate_columns, total_output_by_year
from yearbook.operators.columns import indicator_columns
from yearbook.operators.ordering import rank_descending
from yearbook.operators.selection import filter_years
from yearbook.operators.series import compute_growth_rates, latest_cells
from yearbook.sources.catalog import Catalog
from yearbook.sources.tables import load_series, load_table
from yearbook.standards import YEARS


def yearly_growth(
    spark: SparkSession, data_dir: str, last_year: int | None = YEARS.last
) -> DataFrame:
    """Compute year-over-year growth for each series, using consecutive years only."""
    return compute_growth_rates(
        latest_cells(
            filter_years(
                load_table(spark, data_dir, "observations"), *YEARS.up_to(last_year)
            )
        )
    )


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total population, total output and population-weighted output per capita for each year."""
    return total_output_by_year(load_table(spark, data_dir, "panel"))


def rank_entities(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "main",
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Rank entities by descending value for each indicator and year in a dataset."""
    catalog = Catalog.load(spark, data_dir)
    observations = load_series(
        spark, data_dir, catalog.names(dataset), YEARS.up_to(last_year)
    )
    ranked = rank_descending(
        latest_cells(observations).drop("fetched_at"), ["code", "year"], "value"
    )
    return catalog.label(ranked, [dataset]).selectExpr(
        "column_name", "year", "entity", "value", "rank", "group_size AS n_entities"
    )


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the panel's indicators for feature selection."""
    panel = load_table(spark, data_dir, "panel", spread=True)
    return correlate_columns(panel, indicator_columns(panel))
