"""Sparse representation of panels with any number of indicator columns.

Spark's query planning, code generation and row comparison work per column and do not scale beyond a few thousand
columns. A `SparsePanel` therefore stores all indicators of a row in one array. Plan size is independent of the column
count, and row size depends only on the number of populated cells.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from yearbook.functions.sql_text import quote, string_array_literal
from yearbook.functions.values import prevent_inlining, has_value, is_finite
from yearbook.limits import MAX_HEADER_NAMES, collect_with_limit
from yearbook.operators.columns import distinct_names, indicator_columns
from yearbook.operators.ordering import number_rows

# Aggregate expression that collects `(slot, value)` rows into the `cells` column.
COLLECT_CELLS_SQL = (
    "sort_array(collect_list(if(value IS NULL, NULL, struct(slot, value)))) AS cells"
)


@dataclass(frozen=True)
class SparsePanel:
    """A panel whose `rows` hold the key columns followed by `cells`, an array of `(slot, value)` structs.

    The array contains only populated cells, sorted by slot. A slot is a zero-based index into `names`.
    """

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def from_cells(
        cls,
        cells: DataFrame,
        keys: Sequence[str],
        column_names: Sequence[str] | None = None,
    ) -> SparsePanel:
        """Build a panel from `(*keys, column_name, value)` with one row per cell, dropping non-finite values.

        `column_names` defaults to the result of `collect_column_names`. An underscore is added to any name that
        collides case-insensitively with an earlier one.
        """
        column_names = (
            collect_column_names(cells) if column_names is None else column_names
        )
        key_cols = list(map(quote, keys))
        finite_cells = cells.selectExpr(
            *key_cols, "column_name", "double(value) AS value"
        ).where(is_finite("value"))
        indexed_cells = finite_cells.join(
            build_slot_lookup(cells.sparkSession, column_names, "column_name"),
            "column_name",
        )
        return cls(
            indexed_cells.groupBy(*key_cols).agg(F.expr(COLLECT_CELLS_SQL)),
            distinct_names(column_names, keys),
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> SparsePanel:
        """Pack a wide table's numeric indicators. Other columns become keys; a key named `cells` becomes `cells_`."""
        names = dict.fromkeys(indicator_columns(df))
        keys = [name for name in df.columns if name not in names]
        # The leading 0D coerces all elements to double, avoiding a cast per column.
        values = F.expr(
            f"slice(array({', '.join(['0D', *map(quote, names)])}), 2, {len(names)})"
        )
        rows = df.select(*(F.expr(quote(key)) for key in keys), pack_cells(values))
        return cls(rows.toDF(*distinct_names(keys, ["cells"]), "cells"), list(names))

    @property
    def keys(self) -> list[str]:
        return self.rows.columns[:-1]

    @property
    def schema(self) -> StructType:
        """The schema of the panel in wide format."""
        return StructType(
            [
                *self.rows.schema[:-1],
                *(StructField(name, DoubleType()) for name in self.names),
            ]
        )

    def cells(self) -> DataFrame:
        """Return the panel in long format, with one `(*keys, column_name, value)` row per populated cell."""
        keys = list(map(quote, self.keys))
        name_sql = f"{string_array_literal(self.names)}[slot] AS column_name"
        # With plain `inline`, Spark adds a filter for empty arrays that evaluates each array a second time.
        exploded = self.rows.selectExpr(*keys, "inline_outer(cells)").where(
            "slot IS NOT NULL"
        )
        return exploded.selectExpr(*keys, name_sql, "value")

    def labelled_rows(self) -> DataFrame:
        """Return the rows with `cells` as a human-readable map from column name to value."""
        entries_sql = f"transform(cells, c -> struct({string_array_literal(self.names)}[c.slot], c.value))"
        return self.rows.withColumn("cells", F.map_from_entries(F.expr(entries_sql)))

    def select(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return a wide DataFrame with the keys and the named columns (all columns by default)."""
        slots = {name: slot for slot, name in enumerate(self.names)}
        columns = [
            f"get(cells, {slots[name]}) AS {quote(name)}"
            for name in (self.names if names is None else names)
        ]
        dense = self.rows.withColumn("cells", prevent_inlining(dense_values()))
        return dense.selectExpr(*map(quote, self.keys), *columns)

    def with_product(self, name: str, left: str, right: str) -> SparsePanel:
        """Add or replace column `name` with `left * right`. Return the panel unchanged if either input is missing."""
        if left not in self.names or right not in self.names:
            return self
        names = list(dict.fromkeys([*self.names, name]))
        a, b = (
            F.expr(f"get(filter(cells, c -> c.slot = {names.index(operand)}), 0).value")
            for operand in (left, right)
        )
        other_cells = F.filter("cells", lambda cell: cell.slot != names.index(name))
        cells = F.sort_array(
            F.concat(other_cells, pack_cells(F.array(a * b), names.index(name)))
        )
        return SparsePanel(self.rows.withColumn("cells", cells), names)

    def delimited(
        self, separator: str, formatter: Callable[[Column], Column]
    ) -> Column:
        """Serialize a row's indicators, each prefixed with `separator`. Each run of empty cells uses one `repeat`."""

        def padding(n: Column) -> Column:
            return F.repeat(F.lit(separator), n)

        segments = F.transform(
            "cells",
            lambda cell, i: F.concat(
                padding(_gap_size(cell, i) + 1), formatter(cell.value)
            ),
        )
        return F.concat_ws(
            "", segments, padding(len(self.names) - 1 - _previous_slot(F.size("cells")))
        )

    def numbered(self) -> SparsePanel:
        """Materialize a copy sorted by the keys, prepending a `row_no` key that is unique even for duplicate rows."""
        row_no_col = distinct_names(["row_no"], [*self.keys, *self.names])[0]
        keys = list(map(quote, self.keys))
        return SparsePanel(
            number_rows(self.rows, keys, row_no_col).selectExpr(
                row_no_col, *keys, "cells"
            ),
            self.names,
        )

    def column_groups(self, group_size: int) -> DataFrame:
        """Partition the rows vertically into `(*keys, column_group, cells)`, with `group_size` columns per group.

        Group 0 contains every row; other groups contain only rows with a value in that group. Call `numbered` first.
        """
        if group_size < 1:
            raise ValueError("A column group needs room for a column.")
        is_group_start = f"cells[i].slot div {group_size} > nvl(get(cells, i - 1).slot div {group_size}, 0)"
        starts_sql = f"array_prepend(filter(transform(cells, (_, i) -> i), i -> {is_group_start}), 0)"
        groups_sql = f"""
            transform(starts, (start, n) -> struct(
                if(n = 0, 0, int(cells[start].slot div {group_size})) AS column_group,
                slice(cells, start + 1, nvl(get(starts, n + 1), size(cells)) - start) AS cells))
        """
        with_starts = self.rows.withColumn(
            "starts", prevent_inlining(F.expr(starts_sql))
        )
        return with_starts.selectExpr(*map(quote, self.keys), f"inline({groups_sql})")


def collect_column_names(cells: DataFrame) -> list[str]:
    """Collect the sorted, distinct column names that have at least one finite `value`."""
    names_df = cells.where(is_finite("value")).select("column_name").dropna().distinct()
    return sorted(
        name
        for (name,) in collect_with_limit(names_df, MAX_HEADER_NAMES, "column names")
    )


def pack_cells(values: Column, first_slot: int = 0) -> Column:
    """Build the `cells` column from an array of doubles in consecutive slots, dropping nulls and NaNs."""
    cells = F.transform(
        values,
        lambda value, i: F.struct((i + first_slot).alias("slot"), value.alias("value")),
    )
    return F.filter(cells, lambda cell: has_value(cell.value)).alias("cells")


def dense_values() -> Column:
    """Convert `cells` to a dense array up to the last populated slot, filling gaps with null."""
    null = F.lit(None).cast("double")
    segments = F.transform(
        "cells",
        lambda cell, i: F.array_append(
            F.array_repeat(null, _gap_size(cell, i)), cell.value
        ),
    )
    return F.flatten(segments)


def concat_cells(columns: Sequence[str]) -> Column:
    """Concatenate cell arrays into one sorted `cells` column, treating null arrays as empty."""
    return F.sort_array(
        F.concat(*(F.coalesce(name, F.array()) for name in columns))
    ).alias("cells")


def build_slot_lookup(
    spark: SparkSession, names: Sequence[str], name_col: str
) -> DataFrame:
    """Build a name-to-`slot` lookup table. It is no larger than a header row, so it is safe to broadcast."""
    return F.broadcast(
        spark.range(0, 1, 1, 1).selectExpr(
            f"posexplode({string_array_literal(names)}) AS (slot, {name_col})"
        )
    )


def _gap_size(cell: Column, index: Column) -> Column:
    return cell.slot - _previous_slot(index) - 1


def _previous_slot(index: Column) -> Column:
    return F.coalesce(F.get("cells", index - 1).slot, F.lit(-1))
