"""Data profiling for wide tables: shape, completeness, summary statistics and latest values.

`by=()` profiles the whole table and `by=("entity",)` profiles each entity. Profiles include `year`
but exclude `entity` and the `by` columns. Null, NaN and empty strings count as missing. Very wide
tables are unpivoted and aggregated through `measures`, with identical results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from yearbook.functions.formatting import format_display_number
from yearbook.functions.sql_text import (
    finite,
    literal,
    quote,
    string_array_literal,
    without_missing,
)
from yearbook.functions.values import round_half_even, rounded_percent
from yearbook.limits import is_wide
from yearbook.operators.columns import indicator_columns, numeric_columns
from yearbook.operators.measures import cell_measures, measure_columns
from yearbook.operators.quantiles import SUMMARY_STATS, describe
from yearbook.operators.skew import lookup_join
from yearbook.operators.sparse import SparsePanel

# A column gets the first grade whose completeness threshold, in percent, it exceeds.
GRADES = {"OK": 80, "LOW": 50}
LOWEST_GRADE = "VERY LOW"


def profiled_fields(df: DataFrame, by: Sequence[str] = ()) -> list[StructField]:
    """Return the schema fields to profile, excluding `entity` and the `by` columns."""
    return [field for field in df.schema if field.name not in ("entity", *by)]


def dataset_overview(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_rows`, `n_columns`, `min_year` and `max_year` for each group."""
    return df.groupBy(*by).agg(*_shape(df, by))


def profile_aggregates(df: DataFrame, by: Sequence[str] = ()) -> list[Column]:
    """Return the `dataset_overview` aggregates plus `columns`, an array of per-column non-missing counts."""
    return [*_shape(df, by), _value_counts(df, by)]


def completeness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `ordinal`, `dtype`, `n_rows`, `non_null_count` and the unrounded `complete_pct` for each column."""
    if is_wide(df):
        non_null_expr = "n_rows - n_null - n_nan - n_empty AS non_null_count"
        metrics = measure_columns(df, by, profiled_fields(df, by))
        counts = metrics.selectExpr(
            *map(quote, by), "n_rows", "column_name", "ordinal", "dtype", non_null_expr
        )
    else:
        aggregated_df = df.groupBy(*by).agg(
            F.count("*").alias("n_rows"), _value_counts(df, by)
        )
        counts = aggregated_df.select(*by, "n_rows", F.inline("columns"))
    return counts.withColumn(
        "complete_pct", F.expr("try_divide(100D * non_null_count, n_rows)")
    )


def grade(non_null_count: str, n_rows: str) -> str:
    """Build SQL for a completeness grade. Comparing counts ensures a rate exactly on a threshold gets the lower grade."""
    when_clauses = " ".join(
        f"WHEN 100 * ({non_null_count}) > {pct} * {n_rows} THEN '{name}'"
        for name, pct in GRADES.items()
    )
    return f"CASE {when_clauses} ELSE '{LOWEST_GRADE}' END"


def grade_completeness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's completeness and `grade`."""
    return completeness(df, by).selectExpr(
        *by,
        "column_name",
        "ordinal",
        "non_null_count",
        "complete_pct",
        f"{grade('non_null_count', 'n_rows')} AS grade",
    )


def grade_entity_columns(panel: SparsePanel, entity_columns: DataFrame) -> DataFrame:
    """Grade each entity's completeness on only the columns it supplied.

    `entity_columns` lists them as `(entity, dataset, column_name, panel_column)` rows.
    """
    join_keys = ["entity", "panel_column"]
    counts = (
        panel.cells()
        .groupBy("entity", "column_name")
        .count()
        .toDF(*join_keys, "non_null_count")
    )
    entity_counts = panel.rows.groupBy("entity").agg(
        F.count("*").alias("n_rows"), F.count_distinct("year").alias("n_years")
    )
    joined_df = (
        entity_columns.join(counts, join_keys, "left")
        .fillna(0, ["non_null_count"])
        .join(entity_counts, "entity")
    )
    metric_exprs = (
        "n_rows",
        "n_years",
        "non_null_count",
        f"{grade('non_null_count', 'n_rows')} AS grade",
    )
    return joined_df.selectExpr("entity", "dataset", "column_name", *metric_exprs)


def describe_columns(
    profile: DataFrame, descriptions: DataFrame | None, column_names: Sequence[str]
) -> DataFrame:
    """Add each column's `description`, defaulting to an empty string. Only `column_names` are looked up."""
    if descriptions is None:
        return profile.withColumn("description", F.lit(""))
    # `column_name` is unique in `descriptions`, so at most one row per column is broadcast.
    lookup_df = descriptions.where(
        f"column_name IN ({', '.join([*map(literal, column_names), 'NULL'])})"
    )
    joined_df = profile.join(
        F.broadcast(lookup_df.select("column_name", "description")),
        "column_name",
        "left",
    )
    return joined_df.selectExpr(
        *map(quote, profile.columns), "coalesce(description, '') AS description"
    )


def build_dictionary(
    df: DataFrame, descriptions: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Build a data dictionary with each column's type, non-missing count, rounded fill rates and description."""
    return describe_columns(
        _fill_rates(completeness(df, by), by), descriptions, df.columns
    )


def dictionary_of(
    counts: DataFrame, descriptions: DataFrame | None, column_names: Sequence[str]
) -> DataFrame:
    """Build the same data dictionary as `build_dictionary` from precomputed `profile_aggregates`."""
    return describe_columns(
        _fill_rates(counts.select("n_rows", F.inline("columns")), ()),
        descriptions,
        column_names,
    )


def column_statistics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of each numeric column's finite values."""
    columns = [name for name in numeric_columns(df) if name not in ("entity", *by)]
    return describe(df, by, columns)


def round_statistics(statistics: DataFrame, places: int | None = 4) -> DataFrame:
    """Round `column_statistics` output for publication using half-even rounding. `places=None` disables rounding."""
    return statistics.withColumns(
        {
            stat: round_half_even(stat, places)
            for stat in SUMMARY_STATS
            if places is not None
        }
    )


def latest_year(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows for each group's latest year. Uses a join because a window would sort a large entity in one task."""
    max_years = df.groupBy(*by).agg(F.max("year").alias("year"))
    return lookup_join(df, max_years, [*by, "year"]).selectExpr(*map(quote, df.columns))


def latest_figures(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each indicator's maximum finite value in the latest year, with a formatted `display` string."""
    indicators = [name for name in indicator_columns(df) if name not in by]
    get_latest = _latest_by_cell if is_wide(df) else _latest_by_row
    return (
        get_latest(df, by, indicators)
        .withColumn(
            "column_name", F.expr(f"{string_array_literal(indicators)}[_position]")
        )
        .where("value IS NOT NULL")
        .select(
            *by,
            "column_name",
            "year",
            "value",
            format_display_number(F.col("value")).alias("display"),
        )
    )


def entity_summaries(panel: DataFrame) -> DataFrame:
    """Return each entity's overview, per-column `completeness` percentages and `latest_figures`."""
    counts = panel.groupBy("entity").agg(*profile_aggregates(panel, ["entity"]))
    return _summaries(counts, latest_figures(panel, ["entity"]))


def sparse_entity_summaries(panel: SparsePanel) -> DataFrame:
    """Compute `entity_summaries` for a sparse panel of any width.

    An entity's `completeness` omits indicators for which it has no values.
    """
    keys_df = panel.rows.drop("cells")
    latest_agg = F.expr(
        f"max(if({finite('value')} IS NULL, NULL, struct(year, value))) AS latest"
    )
    series_stats = (
        panel.cells()
        .groupBy("entity", "column_name")
        .agg(F.count("*").alias("non_null_count"), latest_agg)
    )
    entity_stats = series_stats.groupBy("entity").agg(
        F.expr("sort_array(collect_list(struct(* EXCEPT (entity)))) AS own")
    )
    counts = (
        keys_df.groupBy("entity")
        .agg(*profile_aggregates(keys_df, ["entity"]))
        .join(entity_stats, "entity", "left")
    )
    latest_values = counts.selectExpr("entity", "max_year", "inline(own)").where(
        "latest.year = max_year"
    )
    count_arrays = (
        f"transform({name}, c -> struct(c.column_name, c.non_null_count))"
        for name in ("columns", "own")
    )
    columns = F.expr("concat({}, nvl({}, array()))".format(*count_arrays))
    return _summaries(
        counts.withColumns(
            {"n_columns": F.col("n_columns") + len(panel.names), "columns": columns}
        ).drop("own"),
        latest_values.withColumn(
            "display", format_display_number(F.col("latest.value"))
        ),
    )


def _fill_rates(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    non_null_count = F.col("non_null_count")
    n_rows = F.col("n_rows")
    return counts.select(
        *by,
        "column_name",
        "ordinal",
        "dtype",
        non_null_count,
        rounded_percent(n_rows - non_null_count, n_rows, 2).alias("null_pct"),
        rounded_percent(non_null_count, n_rows, 1).alias("non_null_pct"),
    )


def _latest_by_row(
    df: DataFrame, by: Sequence[str], indicators: Sequence[str]
) -> DataFrame:
    max_exprs = ", ".join(f"max({finite(name)})" for name in indicators)
    return (
        df.groupBy(*by, "year")
        .agg(F.expr(f"cast(array({max_exprs}) AS array<double>) AS figures"))
        .groupBy(*by)
        .agg(F.max("year").alias("year"), F.max_by("figures", "year").alias("figures"))
        .select(*by, "year", F.posexplode("figures").alias("_position", "value"))
    )


def _latest_by_cell(
    df: DataFrame, by: Sequence[str], indicators: Sequence[str]
) -> DataFrame:
    fields_by_name = {field.name: field for field in df.schema}
    return (
        cell_measures(df, [*by, "year"], [fields_by_name[name] for name in indicators])
        .groupBy(*by, "_position")
        .agg(F.expr(f"max(struct(year, {finite('_measure')} AS value)) AS latest"))
        .select(*by, "latest.year", "_position", "latest.value")
        .where("year IS NOT NULL")
    )


def _summaries(counts: DataFrame, latest_values: DataFrame) -> DataFrame:
    percentages = F.transform(
        "columns.non_null_count",
        lambda count: rounded_percent(count, F.col("n_rows"), 1),
    )
    display_values = latest_values.groupBy("entity").agg(
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(column_name, display)))) AS latest_figures"
        )
    )
    return (
        counts.withColumn(
            "completeness", F.map_from_arrays("columns.column_name", percentages)
        )
        .drop("columns")
        .join(display_values, "entity", "left")
    )


def _shape(df: DataFrame, by: Sequence[str]) -> list[Column]:
    year_aggs = (
        [F.min("year").alias("min_year"), F.max("year").alias("max_year")]
        if "year" in df.columns
        else []
    )
    return [
        F.count("*").alias("n_rows"),
        F.lit(len(profiled_fields(df, by))).alias("n_columns"),
        *year_aggs,
    ]


def _value_counts(df: DataFrame, by: Sequence[str]) -> Column:
    """Build the `columns` aggregate, an array with each column's metadata and non-missing count."""
    column_structs = ", ".join(
        f"struct({literal(field.name)} AS column_name, {ordinal} AS ordinal, "
        f"{literal(field.dataType.simpleString())} AS dtype, count({without_missing(field)}) AS non_null_count)"
        for ordinal, field in enumerate(profiled_fields(df, by), start=1)
    )
    element_type = "struct<column_name: string, ordinal: int, dtype: string, non_null_count: bigint>"
    return F.expr(f"cast(array({column_structs}) AS array<{element_type}>) AS columns")
