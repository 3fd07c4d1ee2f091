"""Incrementally refresh a published panel and clean it for predictive modeling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import YearbookError
from yearbook.functions.sql_text import quote, string_array_literal
from yearbook.operators import quality, repair
from yearbook.operators.columns import indicator_columns, nan_to_null
from yearbook.operators.ingest import decode_newest, wide_source
from yearbook.operators.reshape import melt
from yearbook.operators.skew import lookup_join
from yearbook.sinks.bundle import PANEL_TABLE
from yearbook.sources.catalog import Catalog
from yearbook.sources.responses import filter_error_responses
from yearbook.sources.tables import load_payloads, load_table
from yearbook.standards import ISSUE, JANUARY_RUN, KEYS, MID_YEAR, STAGED_RUN, YEARS
from yearbook.storage.editions import Edition, get_current_edition, new_edition
from yearbook.storage.replacement import replace_entities, write_initial_panel
from yearbook.storage.workspace import materialize, resolve_output_folder


def refresh_chosen_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entities: Sequence[str] | None = None,
    cutoff: datetime = MID_YEAR,
    run_date: datetime | None = JANUARY_RUN,
) -> DataFrame:
    """Overwrite the selected entities' published rows from their latest responses and return the stored panel.

    Refreshes `entities`, or if it is `None`, all entities requested at or after `cutoff`. The year range ends at
    the year of `run_date`, or the current year if it is `None`. Entities with no incoming values keep their existing
    rows and are reported, as are error responses. If no edition exists yet, the input panel is published first.
    Only affected files are rewritten.
    """
    root = f"{resolve_output_folder(spark, output_dir)}/published"
    current_edition = get_current_edition(spark, root) or _publish(
        load_table(spark, data_dir, "panel"), root
    )
    if entities is not None:
        target_entities = spark.range(1).selectExpr(
            f"explode(array_distinct({string_array_literal(entities)})) AS entity"
        )
    else:
        requests = load_table(spark, data_dir, "series_requests")
        target_entities = (
            requests.where(F.col("requested_at") >= cutoff).select("entity").distinct()
        )
    catalog = Catalog.load(spark, data_dir)
    decoded = decode_newest(
        lookup_join(
            load_payloads(spark, data_dir).where(catalog.lists(["main"])),
            target_entities,
            ["entity"],
        )
    )
    main = wide_source(
        decoded, catalog, "main", YEARS.up_to((run_date or datetime.now(UTC)).year)
    )
    updates = materialize(
        _to_panel_rows(main, indicator_columns(current_edition.read(PANEL_TABLE)))
    )
    with new_edition(spark, root) as edition:
        edition.write("bad_responses", filter_error_responses(decoded), "json")
        edition.write(
            "entities_without_values",
            target_entities.join(updates, "entity", "left_anti"),
            "json",
        )
        replace_entities(edition, current_edition, PANEL_TABLE, updates)
    return edition.read(PANEL_TABLE)


def repair_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Nullify invalid values, deduplicate by entity and year, and interpolate interior gaps in each series.

    The repaired panel and all rejected rows and values are committed to `repaired/` only if post-write
    validation passes. Returns the non-null cells, with `is_filled` flagging interpolated values.
    """
    panel = load_table(spark, data_dir, "panel")
    years = YEARS.up_to(last_year)
    is_applicable = (F.col("severity") == ISSUE) & F.col("column_name").isin(
        indicator_columns(panel)
    )
    rules = load_table(spark, data_dir, "range_rules").where(is_applicable)
    cleaned = repair.nullify_invalid_values(panel, rules, years)
    deduplicated = materialize(repair.deduplicate_years(cleaned))
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/repaired"
    ) as edition:
        edition.write(PANEL_TABLE, repair.interpolate_gaps(deduplicated))
        edition.write(
            "stray_rows",
            panel.where(~F.col("year").between(*years)).selectExpr(
                "*", "'stray_year' AS reason"
            ),
        )
        edition.write(
            "rejected_values",
            repair.rejected_values(panel, cleaned, deduplicated, rules, years),
        )
        repaired = edition.read(PANEL_TABLE)
        duplicates = quality.list_findings(repaired, quality.check_unique_key())
        if (
            issue := duplicates.select("rule")
            .union(quality.cells_out_of_range(repaired, rules).select("rule"))
            .first()
        ):
            raise YearbookError(
                f"The repaired panel still breaks the rule {issue['rule']}."
            )
    cells = melt(repaired, [*KEYS, "filled"]).where("value IS NOT NULL")
    return cells.selectExpr(
        "entity",
        "column_name",
        "year",
        "value",
        "array_contains(filled, column_name) AS is_filled",
    )


def _publish(panel: DataFrame, root: str) -> Edition:
    with new_edition(panel.sparkSession, root) as edition:
        write_initial_panel(edition, PANEL_TABLE, nan_to_null(panel))
    return edition


def _to_panel_rows(main: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Map the main source's columns to the panel's column names and drop rows where all indicators are null."""
    source_names = {name: name for name in indicators} | {
        new: old for old, new in STAGED_RUN.renames.items()
    }
    available_columns = [
        name for name in indicators if source_names[name] in main.columns
    ]
    rows = main.selectExpr(
        *KEYS,
        *[
            f"{quote(source_names[name])} AS {quote(name)}"
            for name in available_columns
        ],
    )
    return rows.where(
        f"coalesce({', '.join([*map(quote, available_columns), 'NULL'])}) IS NOT NULL"
    )
