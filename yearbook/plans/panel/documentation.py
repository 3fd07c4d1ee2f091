"""Profile and document the panel's columns and entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import profile
from yearbook.operators.measures import measure_columns
from yearbook.sources.tables import load_descriptions, load_table
from yearbook.storage.editions import new_edition
from yearbook.storage.workspace import materialize, resolve_output_folder


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and year range for each entity."""
    return profile.dataset_overview(load_table(spark, data_dir, "panel"), ["entity"])


def completeness_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the completeness of each column per entity."""
    return profile.grade_completeness(load_table(spark, data_dir, "panel"), ["entity"])


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary with each column's type, fill rate and description."""
    return profile.build_dictionary(
        load_table(spark, data_dir, "panel"), load_descriptions(spark, data_dir)
    )


def missing_value_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null, NaN, empty string and infinity counts, along with its min and max."""
    return measure_columns(load_table(spark, data_dir, "panel"))


def summary_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for each numeric column per entity. Only the stored copy is rounded."""
    statistics = materialize(
        profile.column_statistics(load_table(spark, data_dir, "panel"), ["entity"])
    )
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/statistics"
    ) as edition:
        edition.write("by_entity", profile.round_statistics(statistics), "csv")
    return statistics


def latest_key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's values for its latest year, formatted for a report."""
    return profile.latest_figures(load_table(spark, data_dir, "panel"), ["entity"])
