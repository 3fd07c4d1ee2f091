"""Panel cleaning for prediction: nullify invalid values, deduplicate years and interpolate gaps within each series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import finite, literal, quote
from yearbook.functions.values import has_value, is_finite
from yearbook.operators.columns import indicator_columns
from yearbook.operators.quality import cells_out_of_range
from yearbook.operators.reshape import melt
from yearbook.operators.selection import filter_years
from yearbook.operators.skew import lookup_join
from yearbook.standards import KEYS, YearRange


def nullify_invalid_values(
    panel: DataFrame, rules: DataFrame, years: YearRange
) -> DataFrame:
    """Select the keys and indicators of the rows in `years`, replacing non-finite and out-of-range values with null."""
    columns = indicator_columns(panel)
    bounds = _collect_strictest_bounds(rules, columns)

    def build_valid_value_sql(name: str) -> str:
        lo, hi = (
            "NULL" if bound is None else literal(bound)
            for bound in bounds.get(name, (None, None))
        )
        return f"if({quote(name)} < {lo} OR {quote(name)} > {hi}, NULL, {finite(name)}) AS {quote(name)}"

    return filter_years(panel, *years).selectExpr(
        *KEYS, *map(build_valid_value_sql, columns)
    )


def deduplicate_years(valid_df: DataFrame) -> DataFrame:
    """Deduplicate by entity and year, keeping each indicator's maximum and flagging duplicates in `was_repeated`."""
    max_exprs = [
        F.expr(f"max({quote(name)}) AS {quote(name)}")
        for name in indicator_columns(valid_df)
    ]
    return valid_df.groupBy(*KEYS).agg(
        *max_exprs, F.expr("count(1) > 1 AS was_repeated")
    )


def interpolate_gaps(deduplicated_df: DataFrame) -> DataFrame:
    """Linearly interpolate missing years within each series. `filled` lists each row's interpolated columns.

    All series of an entity share one shuffle, and its window partition holds one row per calendar year.
    """
    columns = indicator_columns(deduplicated_df)
    next_year = "lead(year, 1, year + 1) OVER (PARTITION BY entity ORDER BY year)"
    year_spine = (
        deduplicated_df.selectExpr("*", f"sequence(year, {next_year} - 1) AS _years")
        .selectExpr("*", "explode(_years) AS _year")
        .selectExpr(
            "entity",
            "_year AS year",
            *[
                f"if(_year = year, {quote(name)}, NULL) AS {quote(name)}"
                for name in columns
            ],
        )
    )

    def build_nearest_points_sql(direction: str) -> str:
        window = (
            f"PARTITION BY entity ORDER BY year {direction} ROWS UNBOUNDED PRECEDING"
        )
        points = (
            f"nvl2({quote(name)}, struct(year, {quote(name)} AS value), NULL)"
            for name in columns
        )
        return f"array({', '.join(f'last({point}, true) OVER ({window})' for point in points)})"

    def build_interpolation_sql(position: int) -> str:
        before = f"_before[{position}]"
        after = f"_after[{position}]"
        weight = f"((year - {before}.year) / greatest({after}.year - {before}.year, 1))"
        interpolated = f"{before}.value * (1 - {weight}) + {after}.value * {weight}"
        # Clamp so that rounding error cannot push a value past its neighbours, which may lie exactly on a rule's bound.
        endpoints = f"{before}.value, {after}.value"
        return f"if({before}.year <= {after}.year, least(greatest({interpolated}, least({endpoints})), greatest({endpoints})), NULL)"

    filled_sql = f"filter({literal(columns)}, (name, i) -> _before[i].year < year AND year < _after[i].year)"
    return (
        year_spine.selectExpr(
            *KEYS,
            f"{build_nearest_points_sql('ASC')} AS _before",
            f"{build_nearest_points_sql('DESC')} AS _after",
        )
        .where(
            "array_contains(zip_with(_before, _after, (a, b) -> a.year <= b.year), true)"
        )
        .selectExpr(
            *KEYS,
            *[
                f"{build_interpolation_sql(i)} AS {quote(name)}"
                for i, name in enumerate(columns)
            ],
            f"{filled_sql} AS filled",
        )
    )


def rejected_values(
    panel: DataFrame,
    valid_df: DataFrame,
    deduplicated_df: DataFrame,
    rules: DataFrame,
    years: YearRange,
) -> DataFrame:
    """Return the rejected values in `years`, with `entity`, `year`, `column_name`, `value`, `reason` and `rule`."""
    filtered_df = filter_years(panel, *years)
    out_of_range_df = (
        cells_out_of_range(filtered_df, rules)
        .where(is_finite("value"))
        .withColumn("reason", F.lit("breaks_rule"))
    )
    infinite_df = (
        melt(filtered_df)
        .where("abs(value) = double('inf')")
        .withColumn("reason", F.lit("not_finite"))
    )
    retained_fields = ", ".join(
        f"{literal(name)}, {quote(name)}" for name in indicator_columns(valid_df)
    )
    retained_df = deduplicated_df.where("was_repeated").selectExpr(
        *KEYS, f"named_struct({retained_fields}) AS _winners"
    )
    discarded_exprs = [
        f"nullif({quote(name)}, _winners.{quote(name)}) AS {quote(name)}"
        for name in indicator_columns(valid_df)
    ]
    discarded_df = melt(
        lookup_join(valid_df, retained_df, KEYS).selectExpr(*KEYS, *discarded_exprs)
    ).where("value IS NOT NULL")
    other_rejected_df = infinite_df.union(
        discarded_df.withColumn("reason", F.lit("lost_in_repeated_year"))
    )
    return other_rejected_df.unionByName(
        out_of_range_df.drop("severity"), allowMissingColumns=True
    )


def _collect_strictest_bounds(
    rules: DataFrame, columns: list[str]
) -> Mapping[str, tuple[float | None, float | None]]:
    """Return each column's strictest bounds. Only one row per column is collected, regardless of the number of rules."""
    lo, hi = (F.when(has_value(bound), F.col(bound)) for bound in ("lo", "hi"))
    bounds_df = (
        rules.where(F.col("column_name").isin(columns))
        .groupBy("column_name")
        .agg(F.max(lo), F.min(hi))
    )
    return {name: (low, high) for name, low, high in bounds_df.collect()}
