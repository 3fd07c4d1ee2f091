"""Publish a sparse panel of any width: CSV, data dictionary, statistics and SQL script.

Indicators are never expanded into Spark columns. Output lines are built from each row's array of cells, and
per-indicator metadata is derived from a single long-format statistics table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearbook.functions.formatting import sql_identifier
from yearbook.functions.sql_text import quote, string_array_literal
from yearbook.functions.values import is_finite
from yearbook.operators import profile
from yearbook.operators.columns import numeric_columns
from yearbook.operators.ordering import sort_rows
from yearbook.operators.quantiles import SUMMARY_STATS, describe_values
from yearbook.operators.sparse import SparsePanel
from yearbook.sinks import sql_script
from yearbook.sinks.bundle import (
    DICTIONARY_TABLE,
    OVERVIEW_KEY,
    PANEL_TABLE,
    STATISTICS_TABLE,
)
from yearbook.sinks.csv_lines import sparse_csv_line, write_csv_lines
from yearbook.sinks.sql_script import ScriptFormat
from yearbook.sources.wide_csv import scan_csv
from yearbook.storage.editions import EditionWriter, Edition
from yearbook.storage.workspace import materialize


def publish_sparse_panel(
    edition: EditionWriter,
    panel: SparsePanel,
    descriptions: DataFrame | None,
    script: ScriptFormat = ScriptFormat(),
    table_columns: int | None = None,
) -> SparsePanel:
    """Write the same outputs as `publish_panel`, sorted by key, and return the materialized panel they came from.

    Statistics are rounded to the same precision as the script. Each `INSERT` omits indicators its row has no value for.
    Databases limit tables to one or two thousand columns, so `table_columns` splits the script's table into
    `<table>_1`, `<table>_2` and so on, each with up to that many indicators, the key columns and a `row_no` join key.
    """
    if table_columns is None:
        materialized = panel = replace(
            panel, rows=materialize(sort_rows(panel.rows, list(map(quote, panel.keys))))
        )
        table_slices = {script.table: slice(None)}
        groups_df = materialized.rows.withColumn("column_group", F.lit(0))
    else:
        materialized = panel.numbered()
        panel = replace(panel, rows=materialized.rows.drop(materialized.keys[0]))
        groups_df = materialized.column_groups(table_columns)
        offsets = enumerate(range(0, max(len(panel.names), 1), table_columns), start=1)
        table_slices = {
            f"{script.table}_{n}": slice(start, start + table_columns)
            for n, start in offsets
        }
    metrics = _write_csv(edition, panel, script.places)
    edition.write(
        sql_script.INSERTS_PATH,
        _build_insert_statements(
            groups_df, panel.names, list(table_slices), script.places
        ),
        "text",
    )

    statistics = materialize(_compute_statistics(panel))
    output_stats = statistics.select("column_name", "n_values", *SUMMARY_STATS)
    edition.write(
        STATISTICS_TABLE, profile.round_statistics(output_stats, script.places), "csv"
    )
    indicator_stats = statistics.where("slot >= 0").withColumn("n_infinite", F.lit(0))
    if metrics.first()["has_infinities"]:
        infinite_counts = (
            panel.rows.select(F.inline("cells"))
            .where(~is_finite("value"))
            .groupBy("slot")
            .count()
        )
        indicator_stats = indicator_stats.join(
            infinite_counts, "slot", "left"
        ).withColumn("n_infinite", F.expr("nvl(count, 0)"))
    summary = _append_indicator_metadata(
        metrics.drop("has_infinities"), indicator_stats, script.places
    )
    edition.write(
        DICTIONARY_TABLE,
        profile.dictionary_of(summary, descriptions, [*panel.keys, *panel.names]),
        "csv",
    )
    overview = summary.drop("columns").first().asDict()
    edition.write_text(
        sql_script.DDL_PATH,
        _build_ddl(materialized, overview.pop("definitions"), table_slices),
    )
    edition.notes[OVERVIEW_KEY] = overview
    return panel


def read_sparse_panel(edition: Edition, keys: Sequence[str]) -> SparsePanel:
    """Read a published CSV of any width as a sparse panel, splitting each file across multiple tasks."""
    key_fields = edition.tables[PANEL_TABLE]["schema"]["fields"][: len(keys)]
    return scan_csv(edition.spark, f"{edition.path}/{PANEL_TABLE}").sparse(
        StructType.fromJson({"fields": key_fields})
    )


def _write_csv(
    edition: EditionWriter, panel: SparsePanel, places: int | None
) -> DataFrame:
    """Write the CSV and return the key column metrics and `has_infinities` flag observed during the write."""
    keys_df = panel.rows.drop("cells")
    aggregates = [
        *profile.profile_aggregates(keys_df),
        sql_script.definitions_aggregate(keys_df, True, places),
    ]
    has_infinities = F.bool_or(
        ~is_finite(F.greatest(F.array_max("cells.value"), -F.array_min("cells.value")))
    )
    aggregates.append(has_infinities.alias("has_infinities"))
    return write_csv_lines(
        edition,
        PANEL_TABLE,
        panel.rows,
        sparse_csv_line(panel),
        panel.schema,
        *aggregates,
    )


def _build_insert_statements(
    groups_df: DataFrame,
    names: Sequence[str],
    tables: Sequence[str],
    places: int | None,
) -> DataFrame:
    """Build one `INSERT` statement per `(*keys, column_group, cells)` row."""
    key_schema = groups_df.drop("column_group", "cells").schema

    def to_identifiers(raw_names: Sequence[str]) -> Column:
        return F.expr(string_array_literal(map(sql_identifier, raw_names)))

    cell_literals = F.transform(
        "cells", lambda cell: sql_script.number_literal(cell.value, places)
    )
    statement = F.format_string(
        "INSERT INTO %s (%s) VALUES (%s);",
        to_identifiers(tables)[F.col("column_group")],
        F.concat_ws(
            ", ",
            to_identifiers(key_schema.names),
            F.transform("cells", lambda cell: to_identifiers(names)[cell.slot]),
        ),
        F.concat_ws(
            ", ", *sql_script.value_literals(key_schema, places), cell_literals
        ),
    )
    return groups_df.select(statement.alias("statement"))


def _compute_statistics(panel: SparsePanel) -> DataFrame:
    """Compute summary statistics for each numeric column, keyed by `slot`. Numeric key columns use negative slots."""
    keys = [name for name in numeric_columns(panel.rows) if name != "entity"]
    key_cells = [
        f"struct({i - len(keys)} AS slot, double({quote(key)}) AS value)"
        for i, key in enumerate(keys)
    ]
    values = panel.rows.selectExpr(
        f"inline(concat(array({', '.join(key_cells)}), cells))"
    )
    slots = values.sparkSession.range(-len(keys), len(panel.names), 1, 1).selectExpr(
        "int(id) AS slot"
    )
    name = F.expr(f"{string_array_literal([*keys, *panel.names])}[slot + {len(keys)}]")
    return describe_values(values, ["slot"], slots).withColumn("column_name", name)


def _append_indicator_metadata(
    metrics: DataFrame, statistics: DataFrame, places: int | None
) -> DataFrame:
    """Append one entry per indicator to the key columns' metadata arrays, so they cover every CSV column."""
    indicator_struct = "struct(slot, column_name, n_values, n_values + n_infinite AS non_null_count, greatest(-min, max) AS largest)"
    indicators = statistics.selectExpr(f"{indicator_struct} AS own")
    combined_df = metrics.unionByName(indicators, allowMissingColumns=True).agg(
        *(F.first(name, True).alias(name) for name in metrics.columns),
        F.expr("sort_array(collect_list(own)) AS own"),
    )
    column_struct = "struct(c.column_name, n_columns + c.slot + 1 AS ordinal, 'double' AS dtype, c.non_null_count)"
    definition_struct = f"""
        struct(c.column_name, size(definitions) + c.slot + 1 AS ordinal,
               {sql_script.number_type("c.largest", places)} AS sql_type,
               if(c.n_values < n_rows, 'NULL', 'NOT NULL') AS nullability)
    """
    updates = {
        "n_columns": "n_columns + size(own)",
        "columns": f"concat(columns, transform(own, c -> {column_struct}))",
        "definitions": f"concat(definitions, transform(own, c -> {definition_struct}))",
    }
    return combined_df.withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    ).drop("own")


def _build_ddl(
    panel: SparsePanel, columns: list[Row], table_slices: dict[str, slice]
) -> str:
    """Build the DDL for each table: the row number (if any), the key columns, then its slice of the indicators."""
    n_keys = len(columns) - len(panel.names)
    row_no = [
        Row(column_name=name, sql_type="BIGINT", nullability="NOT NULL")
        for name in panel.keys[:-n_keys]
    ]
    key_columns = [*row_no, *columns[:n_keys]]
    indicators = columns[n_keys:]
    return "".join(
        sql_script.format_table_ddl([*key_columns, *indicators[col_slice]], table)
        for table, col_slice in table_slices.items()
    )
