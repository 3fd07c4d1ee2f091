"""Publish wide panels with one column per series, scaling to thousands of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.sql_text import quote
from yearbook.operators.selection import filter_years
from yearbook.operators.series import latest_cells
from yearbook.operators.sparse import SparsePanel, collect_column_names
from yearbook.sinks.bundle import DICTIONARY_TABLE, STATISTICS_TABLE
from yearbook.sinks.sparse_bundle import publish_sparse_panel, read_sparse_panel
from yearbook.sinks.sql_script import ScriptFormat
from yearbook.sources.catalog import Catalog
from yearbook.sources.sql_script import read_script_cells
from yearbook.sources.tables import load_table
from yearbook.standards import KEYS, YEARS
from yearbook.storage.column_groups import (
    COLUMNS_PER_GROUP,
    read_columns,
    write_column_groups,
)
from yearbook.storage.editions import new_edition
from yearbook.storage.workspace import materialize, resolve_output_folder


def publish_all_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "all_series",
    places: int | None = None,
    table_columns: int | None = COLUMNS_PER_GROUP,
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Publish the latest observations with one column per code and return the cells read back from the output."""
    cells = _load_latest_values(spark, data_dir, last_year)
    return publish_cells(
        cells, KEYS, output_dir, ScriptFormat(table, places), table_columns
    )


def select_stored_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "population",
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Write the latest values of every code in column groups, and read back one dataset's columns for all rows."""
    cells = materialize(_load_latest_values(spark, data_dir, last_year))
    codes = collect_column_names(cells)
    panel = SparsePanel.from_cells(cells, KEYS, codes)
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/stored/all_series"
    ) as edition:
        write_column_groups(edition, panel.numbered())
    output_names = Catalog.load(spark, data_dir).names(dataset)
    stored_names = dict(zip(codes, panel.names))
    matched_codes = [code for code in output_names if code in stored_names]
    selected = read_columns(edition, list(map(stored_names.get, matched_codes))).toDF(
        "_row_no", *KEYS, *map(output_names.get, matched_codes)
    )
    missing_columns = {
        name: F.lit(None).cast("double")
        for code, name in output_names.items()
        if code not in matched_codes
    }
    return selected.withColumns(missing_columns).select(
        *KEYS, *map(quote, output_names.values())
    )


def publish_cells(
    cells: DataFrame,
    keys: Sequence[str],
    output_dir: str | None = None,
    script_format: ScriptFormat = ScriptFormat(places=None),
    table_columns: int | None = None,
) -> DataFrame:
    """Publish `(*keys, column_name, value)` rows as one wide panel under `exports/wide`, and reconcile the outputs.

    Returns each cell with its `csv_value`, its `sql_value` and `table_name` from the SQL script, and its column's
    `non_null_count` from the data dictionary and `q50` from the statistics. If a cell is missing from an output,
    that output's columns are null.
    """
    spark = cells.sparkSession
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/exports/wide"
    ) as edition:
        publish_sparse_panel(
            edition,
            SparsePanel.from_cells(materialize(cells), keys),
            None,
            script_format,
            table_columns,
        )
    csv_cells = (
        read_sparse_panel(edition, keys).cells().withColumnRenamed("value", "csv_value")
    )
    sql_cells = read_script_cells(spark, edition.path, keys).withColumnRenamed(
        "value", "sql_value"
    )
    # Small enough to broadcast: one row per panel column.
    column_metadata = F.broadcast(
        edition.read(DICTIONARY_TABLE).join(
            edition.read(STATISTICS_TABLE), "column_name"
        )
    )
    reconciled = csv_cells.join(sql_cells, [*keys, "column_name"], "full").join(
        column_metadata, "column_name", "left"
    )
    return reconciled.select(
        *keys,
        "column_name",
        "csv_value",
        "sql_value",
        "table_name",
        "non_null_count",
        "q50",
    )


def _load_latest_values(
    spark: SparkSession, data_dir: str, last_year: int | None
) -> DataFrame:
    observations = filter_years(
        load_table(spark, data_dir, "observations"), *YEARS.up_to(last_year)
    )
    return latest_cells(observations).selectExpr(*KEYS, "code AS column_name", "value")
