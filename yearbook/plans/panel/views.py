"""Views and queries over the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.columns import nan_to_null, select_features
from yearbook.operators.ordering import first_rows, number_rows
from yearbook.operators.profile import latest_year
from yearbook.operators.reshape import melt
from yearbook.operators.selection import drop_missing, filter_years
from yearbook.sinks.named_table import store_named_table
from yearbook.sources.tables import load_table
from yearbook.standards import KEY_FEATURES, KEYS, RECENT_YEARS
from yearbook.storage.workspace import resolve_output_folder

RECENT_OUTPUT_QUERY = """
    SELECT id, entity, year, total_population, gdp_per_capita_usd
    FROM IDENTIFIER(:table)
    WHERE year >= 2020
"""


def recent_features(
    spark: SparkSession, data_dir: str, since: int = RECENT_YEARS.first
) -> DataFrame:
    """Select the key prediction features for recent years."""
    return nan_to_null(
        select_features(
            filter_years(load_table(spark, data_dir, "panel"), since), KEY_FEATURES
        )
    )


def melt_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the panel's indicators to long format, dropping missing values."""
    return drop_missing(melt(load_table(spark, data_dir, "panel")))


def latest_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's rows for its latest year."""
    return nan_to_null(latest_year(load_table(spark, data_dir, "panel"), ["entity"]))


def first_panel_rows(
    spark: SparkSession, data_dir: str, n_rows: int = 1_000
) -> DataFrame:
    """Return the first `n_rows` rows of the sorted panel, for a size-limited export."""
    return first_rows(nan_to_null(load_table(spark, data_dir, "panel")), n_rows)


def query_panel_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = RECENT_OUTPUT_QUERY,
    table: str = "yearbook_panel",
) -> DataFrame:
    """Save the full panel as a named table with a sequential `id` and run a SQL query against it."""
    panel = nan_to_null(load_table(spark, data_dir, "panel"))
    panel_with_id = number_rows(
        panel, [*KEYS, "total_population", "gdp_per_capita_usd"], "id"
    )
    store_named_table(
        panel_with_id,
        table,
        f"{resolve_output_folder(spark, output_dir)}/tables/{table}",
    )
    return spark.sql(query, args={"table": table})
