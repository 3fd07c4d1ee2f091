"""The single-run pipeline: fetch, process and validate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans.assembly.publishing import assemble_and_publish
from yearbook.plans.fetch.ingest import SOURCES_FOLDER, write_single_run_sources
from yearbook.plans.panel.validation import (
    REPORTS_TABLE,
    SUMMARY_FOLDER,
    write_basic_reports,
)
from yearbook.plans.runs.stages import FETCH_TABLES, PUBLISH_TABLES, Run, Stage
from yearbook.sinks.bundle import PANEL_TABLE, PROCESSED_FOLDER
from yearbook.sinks.sql_script import DECIMAL_PLACES, ScriptFormat
from yearbook.sources.tables import load_descriptions
from yearbook.standards import SINGLE_RUN
from yearbook.storage.editions import EditionWriter, Edition
from yearbook.storage.workspace import resolve_output_folder


def _run_fetch(
    edition: EditionWriter, run: Run, _earlier: Mapping[str, Edition]
) -> None:
    write_single_run_sources(edition, run.decoder, run.recipe.years)


def _run_process(
    edition: EditionWriter, run: Run, earlier: Mapping[str, Edition]
) -> None:
    sources = {
        dataset: earlier["fetch"].read(dataset) for dataset in run.recipe.datasets
    }
    descriptions = load_descriptions(run.spark, run.data_dir)
    assemble_and_publish(
        edition, sources, run.recipe, descriptions, run.script, unique_keys=True
    )


def _run_validate(
    edition: EditionWriter, _run: Run, earlier: Mapping[str, Edition]
) -> None:
    write_basic_reports(edition, earlier["process"].read(PANEL_TABLE))


FETCH = Stage(
    "fetch", SOURCES_FOLDER, _run_fetch, shows="metadata", tables=FETCH_TABLES
)
PROCESS = Stage(
    "process",
    PROCESSED_FOLDER,
    _run_process,
    PANEL_TABLE,
    PUBLISH_TABLES,
    after=[FETCH],
    writes_script=True,
)
VALIDATE = Stage(
    "validate", SUMMARY_FOLDER, _run_validate, shows=REPORTS_TABLE, after=[PROCESS]
)
STAGES = (FETCH, PROCESS, VALIDATE)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    resume: bool = False,
    last_year: int | None = SINGLE_RUN.years.last,
    entities: Sequence[str] = (),
    drop_folder: str | None = None,
    table: str = PANEL_TABLE,
    places: int | None = DECIMAL_PLACES,
) -> DataFrame:
    """Build, publish and validate a panel from provider responses, and return it with each entity's `n_warnings`.

    Sources are written to `raw/`, the panel and its documentation to `processed/`, and reports to `summary/`.
    `stage` runs only `fetch`, `process` or `validate` against the upstream stage's stored output, and returns
    the selected stage's main table. `resume` skips completed stages.
    `entities` limits the run to the given entities. `drop_folder` reads responses from files, one body per file.
    The SQL script inserts into `table`, with doubles rounded to `places` decimal places (full precision if `None`).
    """
    output_root = resolve_output_folder(spark, output_dir)
    script_format = ScriptFormat(table, places)
    run = Run(
        spark,
        STAGES,
        SINGLE_RUN.up_to(last_year),
        data_dir,
        output_root,
        entities,
        drop_folder,
        script_format,
    )
    if stage is not None:
        return run.one_stage(stage)
    editions = run.all_stages(resume)
    warning_counts = (
        editions[VALIDATE.name].read(REPORTS_TABLE).select("entity", "n_warnings")
    )
    return editions[PROCESS.name].read(PANEL_TABLE).join(warning_counts, "entity")
