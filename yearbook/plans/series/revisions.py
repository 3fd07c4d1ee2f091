"""Jobs that upsert revised values and track their revision history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.history import cell_versions, merge_actions
from yearbook.operators.series import CELL_KEYS, latest_cells
from yearbook.sources.tables import load_table
from yearbook.standards import MID_YEAR
from yearbook.storage.incremental import UpsertTable
from yearbook.storage.workspace import resolve_output_folder


def current_values_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table that stores each cell's latest value. Merges are idempotent and order-independent."""
    schema = "entity string, code string, year int, value double, fetched_at timestamp"
    return UpsertTable(
        spark, f"{output_dir}/current_values", schema, CELL_KEYS, latest_cells
    )


def upsert_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = MID_YEAR,
) -> DataFrame:
    """Upsert observations fetched since `cutoff` into the current values table and return each cell's merge action.

    If the table does not exist yet, it is first backfilled with the observations fetched before `cutoff`.
    """
    observations = load_table(spark, data_dir, "observations")
    is_new = F.col("fetched_at") >= cutoff
    table = current_values_table(spark, resolve_output_folder(spark, output_dir))
    if not table.parts:
        table.merge(observations.where(~is_new))
    previous_df = table.read()
    table.merge(observations.where(is_new))
    return merge_actions(previous_df, table.read())


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each cell with its validity interval."""
    return cell_versions(load_table(spark, data_dir, "observations"))
