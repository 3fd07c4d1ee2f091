"""Copy-on-write replacement of entities in a stored panel.

The panel is stored sorted, so each entity spans only a few files. The affected files are found by scanning two narrow
columns. Only those are rewritten; the next edition reuses all other files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.ordering import sort_rows
from yearbook.operators.skew import lookup_join
from yearbook.storage.editions import EditionWriter, Edition
from yearbook.storage.formats import read_table


def write_initial_panel(writer: EditionWriter, table: str, panel: DataFrame) -> None:
    """Write the first version of a panel, with `refreshed` set to false on every row."""
    writer.write(table, sort_rows(panel).withColumn("refreshed", F.lit(False)))


def replace_entities(
    writer: EditionWriter, previous: Edition, table: str, updates: DataFrame
) -> None:
    """Write a new version of the table in `previous`, replacing all rows of the entities in `updates`.

    Only rows from `updates` are flagged `refreshed`, so files with previously flagged rows are also rewritten. Columns
    missing from `updates` are filled with nulls. `updates` is read more than once, so materialize it first. Collects
    one row per file to the driver.
    """
    existing = previous.read(table)
    updated_entities = updates.select(
        "entity", F.lit(True).alias("_is_replaced")
    ).distinct()
    file_col = F.substring_index(
        "_metadata.file_path", "/", -3 - table.count("/")
    ).alias("file")
    entity_files = (
        existing.select("entity", "refreshed", file_col)
        .distinct()
        .join(updated_entities, "entity", "left")
    )
    rewrite_flags = dict(
        entity_files.groupBy("file")
        .agg(F.bool_or(F.col("refreshed") | F.isnotnull("_is_replaced")))
        .collect()
    )
    rewrite_paths = [
        f"{previous.root}/{file}"
        for file, needs_rewrite in rewrite_flags.items()
        if needs_rewrite
    ]
    affected_rows = (
        read_table(writer.spark, rewrite_paths, "parquet", existing.schema)
        if rewrite_paths
        else existing.limit(0)
    )
    retained_rows = (
        lookup_join(affected_rows, updated_entities, ["entity"], "left")
        .where("_is_replaced IS NULL")
        .drop("_is_replaced")
    )
    old_rows = retained_rows.withColumn("refreshed", F.lit(False))
    new_rows = sort_rows(updates).withColumn("refreshed", F.lit(True))
    writer.write(table, old_rows.unionByName(new_rows, allowMissingColumns=True))
    writer.keep_files(
        table,
        [file for file, needs_rewrite in rewrite_flags.items() if not needs_rewrite],
    )
