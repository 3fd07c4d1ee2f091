"""Export the panel for downstream consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.columns import derive_product, missing_to_null, nan_to_null
from yearbook.operators.ordering import sort_rows
from yearbook.operators.quantiles import SUMMARY_STATS
from yearbook.sinks.bundle import (
    DICTIONARY_TABLE,
    PANEL_TABLE,
    STATISTICS_TABLE,
    write_bundle,
)
from yearbook.sinks.sql_script import (
    DECIMAL_PLACES,
    column_definitions,
    insert_statement,
    write_ddl,
    write_inserts,
    write_script,
)
from yearbook.sources.sql_script import read_sql_script
from yearbook.sources.tables import load_descriptions, load_table
from yearbook.standards import KEYS, STAGED_RUN
from yearbook.storage.editions import new_edition
from yearbook.storage.workspace import materialize, resolve_output_folder


def export_panel_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel as lossless CSV, sorted by entity and year, and read it back."""
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/exports/csv"
    ) as edition:
        edition.write(
            PANEL_TABLE,
            sort_rows(missing_to_null(load_table(spark, data_dir, "panel"))),
            "csv",
        )
    return edition.read(PANEL_TABLE)


def export_sql_inserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = PANEL_TABLE,
    places: int | None = DECIMAL_PLACES,
) -> DataFrame:
    """Export the full panel as DDL and INSERT statements, and return each row's statement.

    Doubles are rounded to `places` decimal places, or written at full precision if it is `None`.
    """
    panel = load_table(spark, data_dir, "panel")
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/exports/script"
    ) as edition:
        write_inserts(edition, sort_rows(panel), table, places)
        write_ddl(
            edition, column_definitions(panel, as_inserted=True, places=places), table
        )
    return panel.select(*KEYS, insert_statement(panel, table, places))


def restore_sql_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "indicator_archive",
    places: int | None = None,
) -> DataFrame:
    """Archive the panel, with derived total economic output, as a SQL script and parse it back into a DataFrame.

    At the default full precision the round trip is lossless, except that non-finite values become null.
    """
    panel = load_table(spark, data_dir, "panel")
    for name, factors in STAGED_RUN.products.items():
        panel = derive_product(panel, name, *factors)
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/exports/archive"
    ) as edition:
        write_script(edition, panel, table, places)
    return read_sql_script(spark, edition.path)


def infer_sql_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer a SQL schema from the panel's values and write it as DDL."""
    definitions = materialize(column_definitions(load_table(spark, data_dir, "panel")))
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/exports/definition"
    ) as edition:
        write_ddl(edition, definitions, PANEL_TABLE)
    return definitions


def publish_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Publish the panel with its data dictionary and statistics, and return the dictionary joined to the statistics."""
    panel = nan_to_null(load_table(spark, data_dir, "panel"))
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/exports/bundle"
    ) as edition:
        write_bundle(edition, panel, load_descriptions(spark, data_dir), fmt)
    column_metadata = edition.read(DICTIONARY_TABLE).join(
        edition.read(STATISTICS_TABLE), "column_name", "left"
    )
    return column_metadata.select(
        "column_name", "non_null_count", "description", *SUMMARY_STATS
    )
