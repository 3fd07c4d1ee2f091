"""The staged pipeline: ingest the main and theme sources, then build and validate the panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans.assembly.publishing import assemble_and_publish
from yearbook.plans.fetch.ingest import (
    MAIN_FOLDER,
    THEMES_FOLDER,
    write_main_source,
    write_theme_sources,
)
from yearbook.plans.panel.validation import (
    REPORTS_TABLE,
    SUMMARY_FOLDER,
    write_full_reports,
)
from yearbook.plans.runs.stages import FETCH_TABLES, PUBLISH_TABLES, Run, Stage
from yearbook.sinks.bundle import PANEL_TABLE, PROCESSED_FOLDER
from yearbook.sinks.sql_script import DECIMAL_PLACES, ScriptFormat
from yearbook.sources.tables import load_descriptions
from yearbook.standards import STAGED_RUN
from yearbook.storage.editions import EditionWriter, Edition
from yearbook.storage.workspace import resolve_output_folder


def _run_main(
    edition: EditionWriter, run: Run, _earlier: Mapping[str, Edition]
) -> None:
    write_main_source(edition, run.decoder, run.recipe.years)


def _run_themes(
    edition: EditionWriter, run: Run, _earlier: Mapping[str, Edition]
) -> None:
    write_theme_sources(edition, run.decoder, run.recipe.years)


def _run_build(
    edition: EditionWriter, run: Run, earlier: Mapping[str, Edition]
) -> None:
    sources = {
        name: upstream.read(name)
        for upstream in earlier.values()
        for name in run.recipe.datasets
        if name in upstream.tables
    }
    descriptions = load_descriptions(run.spark, run.data_dir)
    assemble_and_publish(
        edition,
        sources,
        run.recipe,
        descriptions,
        run.script,
        summaries=True,
        unique_keys=True,
    )


def _run_validate(
    edition: EditionWriter, _run: Run, earlier: Mapping[str, Edition]
) -> None:
    write_full_reports(edition, earlier["build"].read(PANEL_TABLE))


MAIN = Stage(
    "main", MAIN_FOLDER, _run_main, shows="series_summary", tables=FETCH_TABLES
)
THEMES = Stage(
    "themes", THEMES_FOLDER, _run_themes, shows="population", tables=FETCH_TABLES
)
BUILD = Stage(
    "build",
    PROCESSED_FOLDER,
    _run_build,
    PANEL_TABLE,
    PUBLISH_TABLES,
    after=[MAIN, THEMES],
    writes_script=True,
)
VALIDATE = Stage(
    "validate", SUMMARY_FOLDER, _run_validate, shows=REPORTS_TABLE, after=[BUILD]
)
STAGES = (MAIN, THEMES, BUILD, VALIDATE)


def run_staged_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    resume: bool = True,
    last_year: int | None = STAGED_RUN.years.last,
    entities: Sequence[str] = (),
    drop_folder: str | None = None,
    table: str = PANEL_TABLE,
    places: int | None = DECIMAL_PLACES,
) -> DataFrame:
    """Run the four stages, resuming after the last completed one, and return the published panel.

    A completed stage is rerun only if its input has changed or `resume` is false. `stage` runs only `main`,
    `themes`, `build` or `validate`, even if already completed, and returns that stage's main table.
    `entities` limits the run to the given entities. `drop_folder` reads responses from files, one body per file.
    The SQL script inserts into `table`, with doubles rounded to `places` decimal places (full precision if `None`).
    """
    output_root = resolve_output_folder(spark, output_dir)
    script_format = ScriptFormat(table, places)
    run = Run(
        spark,
        STAGES,
        STAGED_RUN.up_to(last_year),
        data_dir,
        output_root,
        entities,
        drop_folder,
        script_format,
    )
    if stage is not None:
        return run.one_stage(stage)
    return run.all_stages(resume)[BUILD.name].read(PANEL_TABLE)
