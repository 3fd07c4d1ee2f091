"""Fetch stages that ingest stored responses into wide source tables under `raw/`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.history import compare_editions
from yearbook.operators.ingest import (
    Decoder,
    build_manifest,
    rows_per_source,
    wide_source,
    wide_sources,
)
from yearbook.operators.reshape import melt
from yearbook.operators.selection import drop_missing, union_all
from yearbook.operators.series import summarize_series
from yearbook.sources.catalog import Catalog
from yearbook.sources.responses import (
    decode_responses,
    filter_error_responses,
    get_latest_downloads,
)
from yearbook.sources.tables import load_payloads
from yearbook.standards import (
    MID_YEAR,
    SINGLE_RUN,
    STAGED_YEARS,
    THEMES,
    YEARS,
    YearRange,
)
from yearbook.storage.editions import (
    EditionWriter,
    Edition,
    get_current_edition,
    new_edition,
)
from yearbook.storage.workspace import materialize, resolve_output_folder

SOURCES_FOLDER = "raw/sources"
MAIN_FOLDER = "raw/main"
THEMES_FOLDER = "raw/themes"


def write_single_run_sources(
    edition: EditionWriter, decoder: Decoder, years: YearRange
) -> None:
    """Write the single run's three source tables, plus per-entity metadata with the run timestamp and row counts."""
    sources = _write_sources(edition, decoder, SINGLE_RUN.datasets, years)
    metadata = rows_per_source(sources, decoder.payloads).select(
        F.lit(datetime.now(UTC)).alias("run_at"), "*"
    )
    edition.write("metadata", metadata, "json")


def write_main_source(
    edition: EditionWriter, decoder: Decoder, years: YearRange
) -> None:
    """Write the staged run's main source table and a summary of each of its series."""
    sources = _write_sources(edition, decoder, ["main"], years)
    edition.write(
        "series_summary",
        summarize_series(drop_missing(melt(sources["main"])), "column_name"),
        "json",
    )


def write_theme_sources(
    edition: EditionWriter, decoder: Decoder, years: YearRange
) -> None:
    """Write the staged run's four theme source tables, with columns sorted alphabetically."""
    _write_sources(edition, decoder, THEMES, years, sort_columns=True)


def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Decode responses into the single run's three wide source tables and return the non-missing cells."""
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{SOURCES_FOLDER}"
    ) as edition:
        write_single_run_sources(
            edition, _load_decoder(spark, data_dir), YEARS.up_to(last_year)
        )
    return drop_missing(_read_written_cells(edition, SINGLE_RUN.datasets))


def ingest_main_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int | None = STAGED_YEARS.last,
) -> DataFrame:
    """Decode the main indicators into one wide table and return the year range and latest value of each series."""
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{MAIN_FOLDER}"
    ) as edition:
        write_main_source(
            edition, _load_decoder(spark, data_dir), STAGED_YEARS.up_to(last_year)
        )
    return edition.read("series_summary")


def ingest_theme_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int | None = STAGED_YEARS.last,
) -> DataFrame:
    """Decode each theme's indicators into a wide table and return all written cells, including nulls."""
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{THEMES_FOLDER}"
    ) as edition:
        write_theme_sources(
            edition, _load_decoder(spark, data_dir), STAGED_YEARS.up_to(last_year)
        )
    return _read_written_cells(edition, THEMES)


def ingest_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Write a manifest of ingested data volume per dataset and entity, so that empty sources can be detected."""
    manifest = build_manifest(
        load_payloads(spark, data_dir),
        Catalog.load(spark, data_dir),
        YEARS.up_to(last_year),
    )
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/raw/manifest"
    ) as edition:
        edition.write("manifest", manifest, "json")
    return edition.read("manifest").select("entity", F.inline("sources"), "fetched_at")


def refresh_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "wb_main",
    cutoff: datetime = MID_YEAR,
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Rebuild a source table from all responses and return a cell-level diff against the previous edition.

    This is a full refresh rather than an append, so values withdrawn upstream are removed. If the table does
    not exist yet, it is first initialized from the responses fetched before `cutoff`.
    """
    catalog = Catalog.load(spark, data_dir)
    years = YEARS.up_to(last_year)
    decoded = materialize(
        decode_responses(load_payloads(spark, data_dir).where(catalog.lists([dataset])))
    )
    root = f"{resolve_output_folder(spark, output_dir)}/refreshed/{dataset}"
    decoded_before_cutoff = decoded.where(F.col("fetched_at") < cutoff)
    previous = get_current_edition(spark, root) or _replace_source(
        decoded_before_cutoff, catalog, dataset, years, root
    )
    refreshed = _replace_source(decoded, catalog, dataset, years, root)
    return compare_editions(previous.read(dataset), refreshed.read(dataset))


def _load_decoder(spark: SparkSession, data_dir: str) -> Decoder:
    return Decoder(load_payloads(spark, data_dir), Catalog.load(spark, data_dir))


def _replace_source(
    decoded: DataFrame, catalog: Catalog, dataset: str, years: YearRange, root: str
) -> Edition:
    with new_edition(decoded.sparkSession, root) as edition:
        edition.write(
            dataset, wide_source(get_latest_downloads(decoded), catalog, dataset, years)
        )
    return edition


def _write_sources(
    edition: EditionWriter,
    decoder: Decoder,
    datasets: Sequence[str],
    years: YearRange,
    sort_columns: bool = False,
) -> dict[str, DataFrame]:
    """Write one CSV table per dataset, plus a JSON table of error responses."""
    decoded = decoder.decoded(datasets)
    edition.write("bad_responses", filter_error_responses(decoded), "json")
    sources = wide_sources(
        decoded, decoder.catalog, datasets, years, sort_columns=sort_columns
    )
    for dataset, source in sources.items():
        edition.write(dataset, source, "csv")
    return sources


def _read_written_cells(edition: Edition, datasets: Sequence[str]) -> DataFrame:
    return union_all(
        *[
            melt(edition.read(name)).select(F.lit(name).alias("dataset"), "*")
            for name in datasets
        ]
    )
