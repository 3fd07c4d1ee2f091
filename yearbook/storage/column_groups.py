"""Parquet storage for very wide panels, partitioned by column group so that reads can skip unneeded columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.errors import MissingInputError
from yearbook.functions.sql_text import quote
from yearbook.operators.sparse import SparsePanel
from yearbook.storage.editions import EditionWriter, Edition

COLUMN_GROUPS_TABLE = "column_groups"
COLUMNS_PER_GROUP = 1_000


def write_column_groups(
    edition: EditionWriter, numbered_panel: SparsePanel, size: int = COLUMNS_PER_GROUP
) -> None:
    """Write a `SparsePanel.numbered` panel with one partition per `size` columns, linked by row number."""
    edition.notes[COLUMN_GROUPS_TABLE] = {
        "size": size,
        "names": list(numbered_panel.names),
    }
    edition.write(
        COLUMN_GROUPS_TABLE,
        numbered_panel.column_groups(size),
        partition_by=["column_group"],
    )


def read_columns(edition: Edition, column_names: Sequence[str]) -> DataFrame:
    """Read the row number, keys and requested columns for all rows, including duplicates.

    Scans only the partitions holding these columns, plus the keys of the first partition, which contains every row.
    """
    stored_df = edition.read(COLUMN_GROUPS_TABLE)
    layout = edition.notes[COLUMN_GROUPS_TABLE]
    slots = {name: slot for slot, name in enumerate(layout["names"])}
    if missing_columns := [name for name in column_names if name not in slots]:
        raise MissingInputError(
            f"The panel in {edition.path} has no column {', '.join(missing_columns)}."
        )
    selected_slots = sorted({slots[name] for name in column_names})
    keys = list(map(quote, stored_df.columns[:-2]))
    groups_df = stored_df.where(
        F.col("column_group").isin([slot // layout["size"] for slot in selected_slots])
    )
    cells_df = groups_df.select(
        *keys,
        F.filter("cells", lambda cell: cell.slot.isin(selected_slots)).alias("cells"),
    )
    all_keys_df = stored_df.where("column_group = 0").select(*keys, F.lit(None))
    df = (
        cells_df.union(all_keys_df)
        .groupBy(*keys)
        .agg(F.expr("sort_array(flatten(collect_list(cells))) AS cells"))
    )
    return SparsePanel(df, layout["names"]).select(column_names)
