"""Pivoting and unpivoting between long-format observations and wide tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal, quote, string_array_literal
from yearbook.functions.values import is_finite
from yearbook.limits import MAX_COLUMNS, collect_with_limit
from yearbook.operators.columns import indicator_columns
from yearbook.operators.selection import filter_series
from yearbook.operators.sparse import COLLECT_CELLS_SQL, SparsePanel, build_slot_lookup
from yearbook.standards import KEYS

# Up to this many codes, conditional aggregation is cheaper than a second shuffle.
MAX_CONDITIONS = 64

# Restricts a SQL value expression to the observations of one cell.
_CellFilter = Callable[[str], str]
# Builds a cell's SQL aggregate from a `_CellFilter` and a SQL expression for the cell's column name.
_CellAggregate = Callable[[_CellFilter, str], str]


def pivot_wide(
    long: DataFrame,
    names: Mapping[str, str] | None = None,
    repeats: Literal["raise", "avg", "max"] = "raise",
) -> DataFrame:
    """Pivot series into one row per entity and year, with one column per code in `names`.

    Equivalent to chaining full outer joins over any number of series. Codes with no data become all-null
    columns. If `names` is omitted, the columns are the distinct codes in sorted order. Multiple values for
    one cell raise an error unless `repeats` specifies an aggregate function.
    """
    if names is None:
        codes = collect_with_limit(
            long.select("code").dropna().distinct(),
            MAX_COLUMNS,
            "codes to make columns of",
        )
        names = {code: code for (code,) in sorted(codes)}

    def aggregate_cell(cell_filter: _CellFilter, name_sql: str) -> str:
        if repeats != "raise":
            return f"{repeats}({cell_filter('value')})"
        message = (
            f"concat('Several values of ', {name_sql}, ' for ', entity, ' in ', year)"
        )
        return f"if(count({cell_filter('value')}) > 1, raise_error({message}), max({cell_filter('value')}))"

    return _pivot_by_entity_year(long, names, aggregate_cell)


def widen_latest(observations: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Pivot like `pivot_wide`, keeping each cell's most recently fetched finite value. Ties use the largest value."""
    finite_df = observations.where(is_finite("value"))
    return _pivot_by_entity_year(
        finite_df,
        names,
        lambda cell_filter, _: f"max({cell_filter('struct(fetched_at, value)')}).value",
    )


def widen_with_conflicts(long: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Pivot like `pivot_wide`, keeping each cell's maximum and setting `has_conflict` on rows with conflicting values."""
    flags = {
        "has_conflict": lambda cell_filter, _: f"nvl(min({cell_filter('value')}) < max({cell_filter('value')}), false)"
    }
    return _pivot_by_entity_year(
        long, names, lambda cell_filter, _: f"max({cell_filter('value')})", **flags
    )


def melt(
    wide: DataFrame, ids: Sequence[str] = KEYS, columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot `columns` (default: all indicators) into one `(*ids, column_name, value)` row per cell, including nulls."""
    columns = (
        [name for name in indicator_columns(wide) if name not in ids]
        if columns is None
        else columns
    )
    cell_structs = ", ".join(
        f"struct({literal(name)} AS column_name, double({quote(name)}) AS value)"
        for name in columns
    )
    return wide.selectExpr(
        *map(quote, ids),
        f"inline(cast(array({cell_structs}) AS array<struct<column_name: string, value: double>>))",
    )


def _pivot_by_entity_year(
    long: DataFrame,
    names: Mapping[str, str],
    cell: _CellAggregate,
    **flags: _CellAggregate,
) -> DataFrame:
    """Pivot each code into its named column using the `cell` aggregate. A flag is true if any cell in the row sets it."""
    pivot_fn = (
        _pivot_by_conditional_agg
        if len(names) <= MAX_CONDITIONS
        else _pivot_by_slot_lookup
    )
    return pivot_fn(filter_series(long, codes=names), names, cell, flags)


def _pivot_by_conditional_agg(
    long: DataFrame,
    names: Mapping[str, str],
    cell: _CellAggregate,
    flags: Mapping[str, _CellAggregate],
) -> DataFrame:
    """Pivot with conditional aggregation, which needs one shuffle but compares every observation with every code."""

    def build_agg_sql(aggregate: _CellAggregate, code: str) -> str:
        return aggregate(
            lambda value: f"if(code = {literal(code)}, {value}, NULL)",
            literal(names[code]),
        )

    agg_exprs = [
        f"{build_agg_sql(cell, code)} AS {quote(name)}" for code, name in names.items()
    ]
    for name, flag in flags.items():
        agg_exprs.append(
            f"{' OR '.join(build_agg_sql(flag, code) for code in names) or 'false'} AS {name}"
        )
    return (
        long.groupBy(*KEYS).agg(*map(F.expr, agg_exprs))
        if agg_exprs
        else long.select(*KEYS)
    )


def _pivot_by_slot_lookup(
    long: DataFrame,
    names: Mapping[str, str],
    cell: _CellAggregate,
    flags: Mapping[str, _CellAggregate],
) -> DataFrame:
    """Pivot with one lookup per observation for any number of codes. Cells are aggregated, then collected into rows."""
    name_sql = f"{string_array_literal(names.values())}[slot]"
    agg_exprs = [
        F.expr(f"{aggregate(str, name_sql)} AS {alias}")
        for alias, aggregate in {"value": cell, **flags}.items()
    ]
    cells = (
        long.join(build_slot_lookup(long.sparkSession, list(names), "code"), "code")
        .groupBy(*KEYS, "slot")
        .agg(*agg_exprs)
    )
    rows = cells.groupBy(*KEYS).agg(
        *(F.bool_or(flag).alias(flag) for flag in flags), F.expr(COLLECT_CELLS_SQL)
    )
    wide = SparsePanel(rows, list(names.values())).select()
    return wide.selectExpr(f"* EXCEPT ({', '.join(flags)})", *flags) if flags else wide
