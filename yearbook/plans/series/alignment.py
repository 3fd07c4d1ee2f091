"""Jobs that filter observations and align them by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.reshape import widen_latest, widen_with_conflicts
from yearbook.operators.selection import drop_missing, filter_requested
from yearbook.operators.series import compute_cell_stats
from yearbook.sources.catalog import Catalog
from yearbook.sources.tables import load_series, load_table
from yearbook.standards import KEYS, STAGED_YEARS, YEARS
from yearbook.storage.editions import new_edition
from yearbook.storage.workspace import materialize, resolve_output_folder


def select_requested_series(
    spark: SparkSession, data_dir: str, last_year: int | None = YEARS.last
) -> DataFrame:
    """Return the non-missing observations that match at least one `wb` request."""
    observations = drop_missing(load_table(spark, data_dir, "observations"))
    requests = load_table(spark, data_dir, "series_requests").where("provider = 'wb'")
    return filter_requested(
        observations, requests, current_year=YEARS.up_to(last_year).last
    )


def mean_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the observations of each series into a yearly mean, minimum and maximum."""
    return compute_cell_stats(load_table(spark, data_dir, "observations"))


def align_series(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "main",
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Pivot a dataset's latest values to one row per entity and year, using the catalog's column names."""
    names_by_code = Catalog.load(spark, data_dir).names(dataset)
    return widen_latest(
        load_series(spark, data_dir, names_by_code, YEARS.up_to(last_year)),
        names_by_code,
    )


def pivot_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "population",
    last_year: int | None = STAGED_YEARS.last,
) -> DataFrame:
    """Pivot a dataset to wide format, quarantining entity-years with conflicting values instead of resolving them."""
    names_by_code = dict(
        sorted(
            Catalog.load(spark, data_dir).names(dataset).items(),
            key=lambda item: item[1],
        )
    )
    observations = drop_missing(
        load_series(spark, data_dir, names_by_code, STAGED_YEARS.up_to(last_year))
    )
    wide_df = materialize(widen_with_conflicts(observations, names_by_code))
    with new_edition(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/quarantine/conflicts/{dataset}",
    ) as edition:
        edition.write(
            "observations",
            observations.join(wide_df.where("has_conflict"), list(KEYS), "left_semi"),
        )
    return wide_df.where("NOT has_conflict").drop("has_conflict")
