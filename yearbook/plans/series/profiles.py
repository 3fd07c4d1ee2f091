"""Jobs that profile the observation log: year ranges, gaps, coverage and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.values import is_finite
from yearbook.operators.quantiles import describe_values, estimate_quartiles
from yearbook.operators.selection import drop_missing, filter_years
from yearbook.operators.series import (
    compute_code_coverage,
    estimate_entity_counts,
    find_gaps,
    find_sign_and_scale_errors,
    latest_cells,
    summarize_series,
)
from yearbook.sources.tables import load_table
from yearbook.standards import YEARS
from yearbook.storage.workspace import materialize


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first year, last year, value count and latest value of each series."""
    return summarize_series(latest_cells(load_table(spark, data_dir, "observations")))


def series_gaps(
    spark: SparkSession, data_dir: str, last_year: int | None = YEARS.last
) -> DataFrame:
    """List the ranges of consecutive missing years within each series."""
    return find_gaps(
        load_table(spark, data_dir, "observations"), YEARS.up_to(last_year)
    )


def suspect_figures(
    spark: SparkSession, data_dir: str, last_year: int | None = YEARS.last
) -> DataFrame:
    """Find current values with sign or scale errors, which fixed range checks usually miss."""
    return find_sign_and_scale_errors(
        latest_cells(
            filter_years(
                load_table(spark, data_dir, "observations"), *YEARS.up_to(last_year)
            )
        )
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog codes have data, which have none, and which observed codes are not in the catalog."""
    catalog_df = load_table(spark, data_dir, "indicator_catalog").where(
        "provider = 'wb'"
    )
    return compute_code_coverage(
        load_table(spark, data_dir, "observations"), catalog_df
    )


def indicator_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each indicator's latest values across all entities and years, with exact quartiles."""
    values = materialize(
        latest_cells(load_table(spark, data_dir, "observations")).select(
            "code", "value"
        )
    )
    return describe_values(values, ["code"])


def approx_indicator_quartiles(
    spark: SparkSession, data_dir: str, last_year: int | None = YEARS.last
) -> DataFrame:
    """Estimate the quartiles of all finite observations per indicator and decade in a single pass."""
    observations = load_table(spark, data_dir, "observations").where(is_finite("value"))
    filtered_df = filter_years(observations, *YEARS.up_to(last_year))
    return estimate_quartiles(
        filtered_df.withColumn("decade", F.expr("year - pmod(year, 10)")),
        ["code", "decade"],
    )


def approx_entity_coverage(
    spark: SparkSession, data_dir: str, last_year: int | None = YEARS.last
) -> DataFrame:
    """Estimate how many entities report each indicator, per year and over all years."""
    return estimate_entity_counts(
        drop_missing(
            filter_years(
                load_table(spark, data_dir, "observations"), *YEARS.up_to(last_year)
            )
        )
    )
