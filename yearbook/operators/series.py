"""Operators on the observation log `(entity, code, year, value, fetched_at)`.

A *cell* is identified by entity, code and year. The log contains one row per cell per download, so
processing starts with an aggregation by cell or series. After that, a series has at most one row
per calendar year, regardless of how often its entity was refreshed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal
from yearbook.functions.values import has_value, is_finite
from yearbook.operators.selection import drop_missing, filter_years
from yearbook.standards import YearRange

CELL_KEYS = ("entity", "code", "year")

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def latest_cells(observations: DataFrame) -> DataFrame:
    """Deduplicate to the latest finite value per cell by `fetched_at`, breaking ties by the largest value."""
    return (
        observations.where(is_finite("value"))
        .groupBy(*CELL_KEYS)
        .agg(F.expr("max(struct(fetched_at, value)) AS latest"))
        .selectExpr(*CELL_KEYS, "latest.value", "latest.fetched_at")
    )


def compute_cell_stats(observations: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each cell's finite values."""
    return (
        observations.where(is_finite("value"))
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def summarize_series(cells: DataFrame, series_col: str = "code") -> DataFrame:
    """Return the first and last year, value count and latest value per entity and `series_col`."""
    return cells.groupBy("entity", series_col).agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count("*").alias("n_values"),
        F.max_by("value", "year").alias("latest_value"),
    )


def find_gaps(observations: DataFrame, years: YearRange) -> DataFrame:
    """Find ranges of missing years between consecutive observations of each series within `years`."""
    series_years = (
        filter_years(drop_missing(observations), *years)
        .groupBy("entity", "code")
        .agg(F.expr("sort_array(collect_set(year)) AS years"))
    )
    exploded = series_years.selectExpr(
        "entity", "code", "years", "posexplode(years) AS (position, before)"
    )
    return (
        exploded.withColumn("after", F.expr("get(years, position + 1)"))
        .where("after > before + 1")
        .selectExpr("entity", "code", "before + 1 AS gap_start", "after - 1 AS gap_end")
        .withColumn("n_years", F.expr("gap_end - gap_start + 1"))
    )


def with_previous_value(cells: DataFrame) -> DataFrame:
    """Add `previous_value` from the preceding calendar year, or null if that year is missing."""
    window = Window.partitionBy("entity", "code").orderBy("year")
    is_consecutive = F.lag("year").over(window) == F.col("year") - 1
    return cells.withColumn(
        "previous_value", F.when(is_consecutive, F.lag("value").over(window))
    )


def compute_growth_rates(cells: DataFrame) -> DataFrame:
    """Compute year-over-year growth as a percentage of the absolute previous value; null if that value is 0."""
    return (
        with_previous_value(cells)
        .where("previous_value IS NOT NULL")
        .selectExpr(
            *CELL_KEYS,
            "value",
            "previous_value",
            "try_divide(100 * (value - previous_value), abs(previous_value)) AS growth_pct",
        )
    )


def find_sign_and_scale_errors(cells: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Find cells that differ from their neighbours by a sign flip or a power of ten.

    The neighbours are the previous and next observations, or the two nearest ones at either end of a series.
    Both must be within the relative `tolerance` of their mean, `expected`. A cell is flagged if it is within the
    same tolerance of `factor * expected`, where `factor` is -1 (`kind` is 'sign') or a power of ten ('unit').
    """
    window = Window.partitionBy("entity", "code").orderBy("year")
    first_neighbour = F.coalesce(
        F.lag("value").over(window), F.lead("value", 2).over(window)
    )
    second_neighbour = F.coalesce(
        F.lead("value").over(window), F.lag("value", 2).over(window)
    )
    return (
        cells.withColumns(
            {
                "neighbour": first_neighbour,
                "expected": first_neighbour / 2 + second_neighbour / 2,
            }
        )
        .where(f"2 * abs(neighbour - expected) <= {literal(tolerance)} * abs(expected)")
        .withColumn("ratio", F.try_divide("value", "expected"))
        .withColumn("factor", F.expr("if(ratio < 0, -1, pow(10, rint(log10(ratio))))"))
        .where(
            f"factor != 1 AND abs(try_divide(ratio, factor) - 1) <= {literal(tolerance)}"
        )
        .selectExpr(
            *CELL_KEYS,
            "value",
            "expected",
            "factor",
            "if(factor < 0, 'sign', 'unit') AS kind",
        )
    )


def compute_code_coverage(observations: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute coverage statistics and a `state` for each code in the log or the catalog."""
    year_with_value = F.when(has_value("value"), F.col("year"))
    per_entity = observations.groupBy("code", "entity").agg(
        F.count("*").alias("n_rows"),
        F.count(year_with_value).alias("n_values"),
        F.min(year_with_value).alias("min_year"),
        F.max(year_with_value).alias("max_year"),
    )
    per_code = (
        per_entity.unionByName(
            catalog_df.select("code", "dataset"), allowMissingColumns=True
        )
        .groupBy("code")
        .agg(
            F.expr("count(dataset) AS n_datasets"),
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
            F.expr("coalesce(sum(n_values), 0) AS n_values"),
            F.expr("count(min_year) AS n_entities"),
            F.expr("min(min_year) AS min_year"),
            F.expr("max(max_year) AS max_year"),
        )
    )
    state_sql = "CASE WHEN n_datasets = 0 THEN 'uncatalogued' WHEN n_values = 0 THEN 'no_data' ELSE 'ok' END"
    return per_code.withColumn("state", F.expr(state_sql))


def estimate_entity_counts(observations: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct entity counts per code and `period` (each year, plus `all`).

    The yearly HyperLogLog sketches are merged for `all`, so the log is scanned only once.
    """
    # Hash the entities because the sketch ignores empty strings.
    yearly_sketches = observations.groupBy("code", "year").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("entity"), _SKETCH_BITS).alias("entities"),
    )
    return (
        yearly_sketches.withColumn(
            "period", F.explode(F.expr("array(string(year), 'all')"))
        )
        .groupBy("code", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("n_entities"),
        )
    )
