"""Run data quality checks on the panel. Findings are reported under `summary/` and never fail a run.

Very wide panels are converted to a sparse representation on read and produce the same reports.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.limits import MAX_PLAIN_COLUMNS, MAX_RANGE_RULES, collect_with_limit
from yearbook.operators import quality
from yearbook.operators.columns import missing_to_null
from yearbook.operators.profile import latest_year
from yearbook.operators.series import latest_cells
from yearbook.operators.sparse import SparsePanel, collect_column_names
from yearbook.operators.sparse_quality import build_sparse_validation_report
from yearbook.sinks.csv_lines import sparse_csv_line, write_csv_lines
from yearbook.sources.tables import load_existing_tables, load_table
from yearbook.sources.wide_csv import CsvTable, scan_csv
from yearbook.standards import ISSUE, KEYS, RANGE_RULES, STAGED_RUN, WARNING, RangeRule
from yearbook.storage.editions import EditionWriter, Edition, new_edition
from yearbook.storage.workspace import (
    materialize,
    resolve_output_folder,
    materialize_as_parquet,
)

SUMMARY_FOLDER = "summary"
REPORTS_TABLE = "reports"
PREVIEW_TABLE = "latest_year_preview"


def write_basic_reports(edition: EditionWriter, panel: DataFrame) -> None:
    """Write a per-entity report on duplicate years and low-completeness columns."""
    if len(panel.columns) > MAX_PLAIN_COLUMNS:
        _write_sparse_reports(
            edition, _materialize_sparse_panel(panel), quality.basic_checks, rules=()
        )
    else:
        _write_reports(
            edition,
            quality.validation_report(panel, quality.basic_checks(panel), ["entity"]),
        )


def write_full_reports(edition: EditionWriter, panel: DataFrame) -> None:
    """Write a per-entity report on all standard checks, plus a latest-year preview for manual review."""
    if len(panel.columns) > MAX_PLAIN_COLUMNS:
        write_full_sparse_reports(edition, _materialize_sparse_panel(panel))
        return
    _write_reports(
        edition,
        quality.validation_report(panel, quality.standard_checks(panel), ["entity"]),
    )
    if "year" in panel.columns:
        edition.write(
            PREVIEW_TABLE, missing_to_null(latest_year(panel, ["entity"])), "csv"
        )


def write_full_sparse_reports(
    edition: EditionWriter, panel: SparsePanel, rules: Iterable[RangeRule] = RANGE_RULES
) -> None:
    """Write the same output as `write_full_reports` for a materialized sparse panel of any width."""
    _write_sparse_reports(edition, panel, quality.standard_checks, rules)
    if "year" in panel.keys:
        latest_rows = missing_to_null(latest_year(panel.rows, ["entity"]))
        write_csv_lines(
            edition, PREVIEW_TABLE, latest_rows, sparse_csv_line(panel), panel.schema
        )


def validate_panel_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each entity for duplicate years and low-completeness columns, and return the report summaries."""
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{SUMMARY_FOLDER}"
    ) as edition:
        write_basic_reports(edition, load_table(spark, data_dir, "panel"))
    return _read_report_summaries(edition).drop("n_preview_rows")


def validate_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all standard checks on each entity, write a latest-year preview and return the report summaries."""
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{SUMMARY_FOLDER}"
    ) as edition:
        write_full_reports(edition, load_table(spark, data_dir, "panel"))
    return _read_report_summaries(edition)


def validate_panel_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer a panel CSV's schema, run the `validate_panel` checks and return column profiles with finding counts.

    `data_dir` is a CSV file or directory of any size and width. A file without an entity column is treated as a single
    entity. Records that do not match the header are parsed permissively and also written to `corrupt_records`.
    """
    csv_table = scan_csv(spark, data_dir)
    column_profiles = materialize(csv_table.profile())
    column_types = dict(
        column_profiles.select("column_name", "inferred_type").collect()
    )
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{SUMMARY_FOLDER}"
    ) as edition:
        edition.write("corrupt_records", csv_table.corrupt_records(), "json")
        _write_file_reports(edition, csv_table.with_entity(), column_types)
    severities = {"n_issues": ISSUE, "n_warnings": WARNING}
    count_exprs = [
        F.count_if(F.col("severity") == severity).alias(name)
        for name, severity in severities.items()
    ]
    finding_counts = (
        edition.read(REPORTS_TABLE)
        .select(F.inline("findings"))
        .groupBy("column_name")
        .agg(*count_exprs)
    )
    return column_profiles.join(finding_counts, "column_name", "left").fillna(
        0, list(severities)
    )


def validate_all_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the `validate_panel` checks on the latest observations, pivoted by code, and return all findings.

    This catches invalid values before a panel is built from them. Each rule in `range_rules` applies to every
    code that maps to the rule's column name in any catalog dataset.
    """
    observations = load_table(spark, data_dir, "observations")
    cells = materialize(
        latest_cells(observations).selectExpr(*KEYS, "code AS column_name", "value")
    )
    codes = collect_column_names(cells)
    panel = SparsePanel.from_cells(cells, KEYS, codes)
    column_by_code = dict(zip(codes, panel.names))
    rules = [
        rule._replace(column_name=column_by_code[code])
        for code, rule in _load_rules_by_code(spark, data_dir)
        if code in column_by_code
    ]
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/{SUMMARY_FOLDER}/all_series"
    ) as edition:
        write_full_sparse_reports(
            edition, SparsePanel(materialize(panel.rows), panel.names), rules
        )
    return edition.read(REPORTS_TABLE).select("entity", F.inline("findings"))


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all issues and warnings from the standard checks for each entity."""
    panel = load_table(spark, data_dir, "panel")
    if len(panel.columns) > MAX_PLAIN_COLUMNS:
        return _build_standard_reports(panel).select("entity", F.inline("findings"))
    return quality.list_findings(panel, quality.standard_checks(panel), ["entity"])


def validation_report_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each entity's validation report as plain text to send to the data provider."""
    reports = _build_standard_reports(load_table(spark, data_dir, "panel"))
    return reports.select("entity", quality.report_text().alias("report"))


def check_range_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the panel against `range_rules`, quarantine out-of-range cells and return a summary per rule."""
    panel = load_table(spark, data_dir, "panel")
    rules = load_table(spark, data_dir, "range_rules")
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/quarantine/out_of_range"
    ) as edition:
        edition.write("cells", quality.cells_out_of_range(panel, rules))
    return quality.summarize_rules(panel, rules, edition.read("cells"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (entity, year) keys in the sources and panel, distinguishing exact duplicates from conflicts."""
    sources = load_existing_tables(
        spark,
        data_dir,
        {f"source_{name}": f"source_{name}" for name in STAGED_RUN.datasets},
    )
    return quality.find_duplicate_keys(
        {**sources, "panel": load_table(spark, data_dir, "panel")}
    )


def _load_rules_by_code(
    spark: SparkSession, data_dir: str
) -> list[tuple[str, RangeRule]]:
    """Join the range rules to the catalog on column name and return `(code, rule)` pairs."""
    code_mapping = (
        load_table(spark, data_dir, "indicator_catalog")
        .selectExpr("code", "name AS column_name")
        .distinct()
    )
    rules_with_codes = (
        load_table(spark, data_dir, "range_rules")
        .join(code_mapping, "column_name")
        .orderBy("rule", "code")
    )
    rows = collect_with_limit(
        rules_with_codes.select("code", *RangeRule._fields),
        MAX_RANGE_RULES,
        "range rules",
    )
    return [(code, RangeRule(*rule_fields)) for code, *rule_fields in rows]


def _build_standard_reports(panel: DataFrame) -> DataFrame:
    if len(panel.columns) <= MAX_PLAIN_COLUMNS:
        return quality.validation_report(
            panel, quality.standard_checks(panel), ["entity"]
        )
    sparse_panel = _materialize_sparse_panel(panel)
    return build_sparse_validation_report(
        sparse_panel, quality.standard_checks(sparse_panel.rows.drop("cells"))
    )


def _materialize_sparse_panel(panel: DataFrame) -> SparsePanel:
    """Materialize the panel in sparse form, so that only one job's query plan includes all the columns."""
    sparse_panel = SparsePanel.from_table(panel)
    return SparsePanel(materialize(sparse_panel.rows), sparse_panel.names)


def _write_file_reports(
    edition: EditionWriter, text: CsvTable, column_types: dict[str, str]
) -> None:
    if len(text.names) <= MAX_PLAIN_COLUMNS:
        write_full_reports(edition, materialize_as_parquet(text.typed(column_types)))
        return
    text = CsvTable(text.names, materialize(text.rows.select("cells")))
    _write_sparse_reports(
        edition, text.packed(column_types), quality.standard_checks, RANGE_RULES
    )
    if "year" in text.names:
        latest_rows = latest_year(text.keyed(column_types), ["entity"])
        write_csv_lines(
            edition,
            PREVIEW_TABLE,
            latest_rows,
            text.line(column_types),
            text.schema(column_types),
        )


def _write_sparse_reports(
    edition: EditionWriter,
    panel: SparsePanel,
    build_checks: Callable[[DataFrame], list[quality.Check]],
    rules: Iterable[RangeRule],
) -> None:
    _write_reports(
        edition,
        build_sparse_validation_report(
            panel, build_checks(panel.rows.drop("cells")), rules
        ),
    )


def _write_reports(edition: EditionWriter, reports: DataFrame) -> None:
    edition.write(
        REPORTS_TABLE,
        reports.select(F.lit(datetime.now(UTC)).alias("run_at"), "*"),
        "json",
    )


def _read_report_summaries(edition: Edition) -> DataFrame:
    return edition.read(REPORTS_TABLE).drop("run_at", "findings", "completeness")
