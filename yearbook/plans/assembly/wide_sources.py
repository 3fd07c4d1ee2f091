"""Jobs that process the staged run's wide `source_<dataset>` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.assembly import (
    add_absent_years,
    assemble_bucketed_panel,
    dated_rows,
    find_disagreements,
    join_with_origin,
    spine_rows,
    undated_rows,
    usable_sources,
)
from yearbook.operators.sparse import SparsePanel
from yearbook.plans.assembly.publishing import assemble_and_publish
from yearbook.sinks.bundle import PANEL_TABLE, PROCESSED_FOLDER
from yearbook.sinks.sql_script import DECIMAL_PLACES, ScriptFormat
from yearbook.sources.tables import (
    load_descriptions,
    load_existing_tables,
    load_table,
    table_fingerprint,
)
from yearbook.sources.wide_csv import read_sources
from yearbook.standards import STAGED_RUN
from yearbook.storage.buckets import write_bucketed_table
from yearbook.storage.editions import new_edition
from yearbook.storage.workspace import resolve_output_folder

# For each secondary source, maps the main source's column names to their equivalents in that source.
OVERLAPPING_COLUMNS = {
    "population": {"population_total": "total_population"},
    "housing": {
        name: name
        for name in (
            "electricity_access_pct",
            "co2_emissions_per_capita",
            "energy_use_per_capita",
        )
    },
}

_SOURCE_TABLES = {dataset: f"source_{dataset}" for dataset in STAGED_RUN.datasets}


def build_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = PANEL_TABLE,
    places: int | None = DECIMAL_PLACES,
) -> DataFrame:
    """Merge the available sources into the panel and publish it with its documentation."""
    sources = load_existing_tables(spark, data_dir, _SOURCE_TABLES)
    return _build_and_publish(
        spark,
        sources,
        load_descriptions(spark, data_dir),
        output_dir,
        ScriptFormat(table, places),
    )


def build_panel_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = PANEL_TABLE,
    places: int | None = DECIMAL_PLACES,
    entity: str | None = None,
) -> DataFrame:
    """Build the panel as in `build_panel`, reading from CSV files or directories named `<dataset>.csv`.

    Schemas are inferred. Rows from sources without an entity column are assigned to `entity`.
    """
    paths = {dataset: f"{data_dir}/{dataset}.csv" for dataset in _SOURCE_TABLES}
    sources = read_sources(spark, paths, entity or "", pack_wide=True)
    return _build_and_publish(
        spark,
        sources,
        load_descriptions(spark, data_dir),
        output_dir,
        ScriptFormat(table, places),
    )


def merge_stored_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int = 0,
) -> DataFrame:
    """Write each source bucketed by entity and year, then merge them into the panel without a shuffle.

    A source is rewritten only if its files have changed, so refreshing one source shuffles only that source.
    """
    root = f"{resolve_output_folder(spark, output_dir)}/stored"
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources = usable_sources(
        load_existing_tables(spark, data_dir, _SOURCE_TABLES), STAGED_RUN
    )
    fingerprints = {
        dataset: table_fingerprint(spark, data_dir, _SOURCE_TABLES[dataset])
        for dataset in sources
    }
    bucketed = {
        name: write_bucketed_table(df, f"{root}/{name}", n_buckets, fingerprints[name])
        for name, df in sources.items()
    }
    if (spine := spine_rows(bucketed, STAGED_RUN)) is not None:
        spine = write_bucketed_table(
            spine, f"{root}/spine", n_buckets, repr((fingerprints, STAGED_RUN.years))
        )
    return assemble_bucketed_panel(bucketed, spine, STAGED_RUN)


def merge_sources(
    spark: SparkSession, data_dir: str, side: str = "housing"
) -> DataFrame:
    """Join the main source to a secondary source as is, tagging each row with its origin."""
    main_df, secondary_df = (
        dated_rows(load_table(spark, data_dir, f"source_{dataset}"))
        for dataset in ("main", side)
    )
    return join_with_origin(main_df, secondary_df, side)


def year_spine(
    spark: SparkSession, data_dir: str, dataset: str = "population"
) -> DataFrame:
    """Add rows for each entity's missing years so that gaps in the source are explicit."""
    return add_absent_years(
        dated_rows(load_table(spark, data_dir, f"source_{dataset}")), STAGED_RUN.years
    )


def compare_overlapping_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in secondary sources that conflict with or are missing from the main source."""
    secondary = [
        (load_table(spark, data_dir, f"source_{dataset}"), mapping)
        for dataset, mapping in OVERLAPPING_COLUMNS.items()
    ]
    return find_disagreements(load_table(spark, data_dir, "source_main"), secondary)


def _build_and_publish(
    spark: SparkSession,
    sources: dict[str, DataFrame | SparsePanel],
    descriptions: DataFrame | None,
    output_dir: str | None,
    script: ScriptFormat,
) -> DataFrame:
    tables = {
        name: source.labelled_rows() if isinstance(source, SparsePanel) else source
        for name, source in sources.items()
    }
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{PROCESSED_FOLDER}"
    ) as edition:
        edition.build_and_write("undated_rows", lambda: undated_rows(tables), "json")
        assemble_and_publish(
            edition, sources, STAGED_RUN, descriptions, script, summaries=True
        )
    return edition.read(PANEL_TABLE)
