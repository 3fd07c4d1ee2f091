"""Write CSV as preformatted text lines, for tables too wide for Spark's built-in CSV writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearbook.functions.csv_text import csv_cell
from yearbook.functions.sql_text import quote, string_array_literal
from yearbook.operators.ordering import IDS_PER_PARTITION
from yearbook.operators.sparse import SparsePanel
from yearbook.storage.editions import EditionWriter


def write_csv_lines(
    edition: EditionWriter,
    table: str,
    df: DataFrame,
    line: Column,
    schema: StructType,
    *aggregates: Column,
) -> DataFrame:
    """Write each row's `line` to a CSV table that can be read back with `schema`, with a header in every file.

    Returns the `aggregates`, which are computed during the write. An empty table still gets a header.
    """
    header = _header_line(schema.names)
    is_first_in_partition = F.monotonically_increasing_id() % IDS_PER_PARTITION == 0
    text = F.concat_ws("\n", F.when(is_first_in_partition, header), line)
    n_lines = F.count("*").alias("_n_lines")
    get_metrics = edition.write_measured(
        table, df, "text", n_lines, *aggregates, render=lambda rows: rows.select(text)
    )
    edition.declare(table, "csv", schema)
    if not get_metrics().first()["_n_lines"]:
        edition.write_text(
            f"{table}/part-header.csv",
            edition.spark.range(1).select(header).first()[0] + "\n",
        )
    return get_metrics().drop("_n_lines")


def sparse_csv_line(panel: SparsePanel) -> Column:
    """Build an expression that formats a sparse panel row as a CSV line with all its columns."""
    key_cells = F.concat_ws(
        ",", *(csv_cell(F.col(quote(key)).cast("string")) for key in panel.keys)
    )
    return F.concat(key_cells, panel.delimited(",", lambda value: value.cast("string")))


def _header_line(column_names: Sequence[str]) -> Column:
    return F.concat_ws(
        ",", F.transform(F.expr(string_array_literal(column_names)), csv_cell)
    )
