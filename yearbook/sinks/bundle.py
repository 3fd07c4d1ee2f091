"""Write a panel together with its data dictionary and statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.limits import is_wide
from yearbook.operators import profile
from yearbook.operators.columns import numeric_columns
from yearbook.operators.ordering import sort_rows
from yearbook.sinks.sql_script import (
    ScriptFormat,
    column_definitions,
    definitions_aggregate,
    write_ddl,
    write_inserts,
)
from yearbook.storage.editions import EditionWriter
from yearbook.storage.workspace import materialize

PROCESSED_FOLDER = "processed"

PANEL_TABLE = "panel"
DICTIONARY_TABLE = "dictionary"
STATISTICS_TABLE = "statistics"
SUMMARIES_TABLE = "entity_summaries"
OVERVIEW_KEY = "overview"


def write_bundle(
    edition: EditionWriter,
    panel: DataFrame,
    descriptions: DataFrame | None,
    fmt: str,
    script: ScriptFormat | None = None,
) -> None:
    """Write the panel, its data dictionary, statistics if any column is numeric, and an optional SQL `script`.

    The dictionary, the DDL and the edition's `overview` metadata come from metrics observed during the write, so
    they need no extra scan and describe exactly what was published. Only very wide panels are scanned
    separately. Statistics are rounded to the same precision as the script.
    """
    if numeric_columns(panel):
        round_stats = partial(
            profile.round_statistics, places=(script or ScriptFormat()).places
        )
        edition.build_and_write(
            STATISTICS_TABLE, lambda: round_stats(profile.column_statistics(panel)), fmt
        )
    if script:
        write_inserts(edition, panel, script.table, script.places)
    write_with_metadata = _write_and_scan if is_wide(panel) else _write_and_observe
    write_with_metadata(edition, panel, descriptions, fmt, script)


def publish_panel(
    edition: EditionWriter,
    panel: DataFrame,
    descriptions: DataFrame | None,
    script: ScriptFormat = ScriptFormat(),
    summaries: bool = False,
) -> None:
    """Write the CSV bundle and SQL script, sorted by entity and year, and optionally the entity `summaries`.

    The panel is sorted and materialized once, so all outputs are consistent with each other.
    """
    sorted_df = materialize(sort_rows(panel))
    if summaries:
        edition.build_and_write(
            SUMMARIES_TABLE, lambda: profile.entity_summaries(sorted_df), "json"
        )
    write_bundle(edition, sorted_df, descriptions, "csv", script)


def _write_and_observe(
    edition: EditionWriter,
    panel: DataFrame,
    descriptions: DataFrame | None,
    fmt: str,
    script: ScriptFormat | None,
) -> None:
    ddl_aggregates = (
        [definitions_aggregate(panel, as_inserted=True, places=script.places)]
        if script
        else []
    )
    get_metrics = edition.write_measured(
        PANEL_TABLE, panel, fmt, *profile.profile_aggregates(panel), *ddl_aggregates
    )
    edition.build_and_write(
        DICTIONARY_TABLE,
        lambda: profile.dictionary_of(get_metrics(), descriptions, panel.columns),
        fmt,
    )
    if script:
        write_ddl(edition, get_metrics().select(F.inline("definitions")), script.table)
    edition.notes[OVERVIEW_KEY] = (
        get_metrics().drop("columns", "definitions").first().asDict()
    )


def _write_and_scan(
    edition: EditionWriter,
    panel: DataFrame,
    descriptions: DataFrame | None,
    fmt: str,
    script: ScriptFormat | None,
) -> None:
    edition.write(PANEL_TABLE, panel, fmt)
    edition.build_and_write(
        DICTIONARY_TABLE, lambda: profile.build_dictionary(panel, descriptions), fmt
    )
    if script:
        write_ddl(
            edition,
            column_definitions(panel, as_inserted=True, places=script.places),
            script.table,
        )
    edition.notes[OVERVIEW_KEY] = profile.dataset_overview(panel).first().asDict()
