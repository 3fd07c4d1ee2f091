"""Filters for selecting the requested years, entities and indicators."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import quote
from yearbook.functions.values import has_value
from yearbook.operators.skew import lookup_join


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def drop_missing(observations: DataFrame) -> DataFrame:
    """Drop the rows whose value is null or NaN."""
    return observations.where(has_value("value"))


def filter_years(
    df: DataFrame, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """Keep rows from `start_year` to `end_year`, inclusive. `None` leaves that end unbounded."""
    if start_year is not None:
        df = df.where(f"year >= {start_year:d}")
    if end_year is not None:
        df = df.where(f"year <= {end_year:d}")
    return df


def filter_series(
    df: DataFrame,
    entities: Collection[str] | None = None,
    codes: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that exactly match the given entities and codes. `None` disables that filter."""
    for column, allowed_values in (("entity", entities), ("code", codes)):
        if allowed_values is not None:
            df = df.where(F.col(column).isin(list(allowed_values)))
    return df


def filter_requested(
    observations: DataFrame, requests: DataFrame, current_year: int
) -> DataFrame:
    """Keep observations covered by at least one request. A null `end_year` defaults to `current_year`.

    Before the join, requests are aggregated to one row per series, with one range per start year.
    """
    join_keys = ["entity", "code"]
    year_ranges = (
        requests.groupBy(*join_keys, "start_year")
        .agg(F.max(F.coalesce("end_year", F.lit(current_year))).alias("end_year"))
        .groupBy(*join_keys)
        .agg(F.expr("collect_list(struct(start_year, end_year)) AS _ranges"))
    )
    matched_df = lookup_join(observations, year_ranges, join_keys).where(
        "exists(_ranges, r -> year BETWEEN r.start_year AND r.end_year)"
    )
    return matched_df.selectExpr(*map(quote, observations.columns))
