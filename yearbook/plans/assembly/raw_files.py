"""Jobs that process raw CSV files, with one file per entity and dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.file_merge import MergedFiles, merge_files
from yearbook.operators.profile import grade_entity_columns
from yearbook.operators.quality import entity_column_reports
from yearbook.plans.panel.validation import REPORTS_TABLE, SUMMARY_FOLDER
from yearbook.sinks.bundle import PANEL_TABLE, PROCESSED_FOLDER
from yearbook.sinks.sparse_bundle import publish_sparse_panel, read_sparse_panel
from yearbook.sinks.sql_script import DECIMAL_PLACES, ScriptFormat
from yearbook.sources.csv_files import (
    source_files_from_table,
    infer_column_types,
    build_source_inventory,
    parse_files,
    read_cells,
    scan_source_files,
    unreadable_parts,
)
from yearbook.sources.tables import load_descriptions, load_table
from yearbook.standards import KEYS, SINGLE_RUN
from yearbook.storage.editions import EditionWriter, new_edition
from yearbook.storage.workspace import materialize, resolve_output_folder

COLUMNS_TABLE = "columns"


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of an entity's sources can be loaded, as a check before processing."""
    return build_source_inventory(
        load_table(spark, data_dir, "source_files"), SINGLE_RUN.datasets
    )


def infer_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to reveal schema drift between files."""
    return infer_column_types(load_table(spark, data_dir, "source_files", spread=True))


def read_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the files into typed, long-format cells and quarantine unreadable files, rows and cells."""
    parsed_files = materialize(
        parse_files(load_table(spark, data_dir, "source_files", spread=True))
    )
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/quarantine/source_files"
    ) as edition:
        edition.write("unreadable", unreadable_parts(parsed_files))
    return read_cells(parsed_files)


def process_source_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = PANEL_TABLE,
    places: int | None = DECIMAL_PLACES,
    table_columns: int | None = None,
) -> DataFrame:
    """Merge each entity's files by year, publish a panel of any width and return its populated cells."""
    merged = merge_files(
        source_files_from_table(
            load_table(spark, data_dir, "source_files", spread=True)
        ),
        SINGLE_RUN,
    )
    descriptions = load_descriptions(spark, data_dir)
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{PROCESSED_FOLDER}"
    ) as edition:
        return _publish(
            edition, merged, descriptions, ScriptFormat(table, places), table_columns
        ).cells()


def process_raw_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = PANEL_TABLE,
    places: int | None = DECIMAL_PLACES,
    table_columns: int | None = None,
) -> DataFrame:
    """Merge the `<entity>/<dataset>.csv` files in `data_dir`, publish the panel and grade each entity's columns.

    If an entity has several files for one dataset, the first by path is read and the rest are reported as
    skipped. Grades are computed from the published panel, and per-entity reports are written to `summary/`.
    """
    output_root = resolve_output_folder(spark, output_dir)
    files = scan_source_files(spark, data_dir)
    merged = merge_files(
        files._replace(headers=files.headers.where("is_first")), SINGLE_RUN
    )
    duplicates = files.headers.where("NOT is_first").selectExpr(
        "file_path", "entity", "dataset", "'second_file' AS reason"
    )
    merged = replace(
        merged, skipped=merged.skipped.unionByName(duplicates, allowMissingColumns=True)
    )
    with new_edition(spark, f"{output_root}/{PROCESSED_FOLDER}") as processed:
        _publish(processed, merged, None, ScriptFormat(table, places), table_columns)
    grades = grade_entity_columns(
        read_sparse_panel(processed, KEYS), processed.read(COLUMNS_TABLE)
    )
    with new_edition(spark, f"{output_root}/{SUMMARY_FOLDER}") as summary:
        summary.write(REPORTS_TABLE, entity_column_reports(grades), "json")
    return (
        summary.read(REPORTS_TABLE)
        .select("entity", "n_rows", "n_years", F.inline("columns"))
        .select(*grades.columns)
    )


def _publish(
    edition: EditionWriter,
    merged: MergedFiles,
    descriptions: DataFrame | None,
    script: ScriptFormat,
    table_columns: int | None,
) -> MergedFiles:
    """Write the skipped report, column metadata and panel, and return a copy of `merged` with the published panel."""
    edition.write("skipped", merged.skipped, "json")
    edition.write(COLUMNS_TABLE, merged.columns, "csv")
    return replace(
        merged,
        panel=publish_sparse_panel(
            edition, merged.panel, descriptions, script, table_columns
        ),
    )
