"""Tests for panel profiling and data quality checks."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.samples import PANEL_SCHEMA, make_panel_row
from tests.support import (
    INF,
    NAN,
    add_table_file,
    assert_same_rows,
    frame,
    collect_sorted_rows,
)
from yearbook.errors import MissingInputError
from yearbook.functions.values import rounded_percent
from yearbook.operators import profile, quality
from yearbook.operators.analysis import correlate_columns, total_output_by_year
from yearbook.operators.ordering import first_rows
from yearbook.plans.panel.documentation import summary_statistics
from yearbook.plans.panel.validation import (
    check_range_rules,
    validate_panel,
    validate_panel_basic,
)
from yearbook.storage.editions import require_edition

SCHEMA = "entity string, year int, total_population double, gdp_per_capita_usd double, literacy_rate double"
GDP = [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0, 8.0, 10.0, NAN]
LITERACY = [80.0, None, 82.0, None, 84.0, None, 86.0, NAN, 100.0, None]
DECADE_ROWS = [("A", 2015 + n, 100.0 + 10 * n, GDP[n], LITERACY[n]) for n in range(10)]


def run_quality_checks(spark, rows, by=("entity",)):
    panel = frame(spark, SCHEMA, rows)
    return quality.list_findings(panel, quality.standard_checks(panel), by)


def test_completeness_at_threshold_gets_lower_grade_without_warning(spark):
    grades = profile.grade_completeness(frame(spark, SCHEMA, DECADE_ROWS)).select(
        "ordinal", "complete_pct", "grade"
    )
    assert_same_rows(
        grades,
        [(1, 100.0, "OK"), (2, 100.0, "OK"), (3, 80.0, "LOW"), (4, 50.0, "VERY LOW")],
    )
    assert run_quality_checks(spark, DECADE_ROWS).count() == 0


def test_range_checks_use_inclusive_bounds(spark):
    boundary_rows = [("B", 1950, 0.0, 0.0, 0.0), ("B", 2025, 2e8, 0.0, 100.0)]
    invalid_rows = [
        ("C", 1949, -1.0, -1.0, -0.1),
        ("C", 2026, INF, -2.0, 100.1),
        *[("C", 2000, 1.0, 1.0, NAN)] * 3,
    ]
    assert_same_rows(
        run_quality_checks(spark, DECADE_ROWS + boundary_rows + invalid_rows),
        [
            ("C", "duplicate_year", "year", "issue", 2, None),
            ("C", "early_year", "year", "warning", 1, 1949.0),
            ("C", "future_year", "year", "warning", 1, 2026.0),
            ("C", "negative_population", "total_population", "issue", 1, None),
            ("C", "high_population", "total_population", "warning", 1, None),
            ("C", "negative_gdp", "gdp_per_capita_usd", "issue", 2, None),
            ("C", "literacy_range", "literacy_rate", "issue", 2, None),
            ("C", "mostly_missing", "literacy_rate", "warning", 3, 60.0),
        ],
    )


def test_ungrouped_checks_allow_same_year_across_entities(spark):
    assert (
        run_quality_checks(
            spark, [("A", 2000, 1.0, 1.0, 1.0), ("B", 2000, 1.0, 1.0, 1.0)], by=()
        ).count()
        == 0
    )


def test_profiling_and_validation_handle_empty_panel(spark):
    panel = frame(spark, SCHEMA, [])
    report = quality.validation_report(panel, quality.standard_checks(panel)).drop(
        "completeness"
    )
    assert_same_rows(report, [(0, 4, None, None, 0, 0, [])])
    assert_same_rows(profile.dataset_overview(panel), [(0, 4, None, None)])
    assert_same_rows(
        profile.build_dictionary(panel).select("null_pct", "non_null_pct"),
        [(0.0, 0.0)] * 4,
    )
    assert_same_rows(
        profile.column_statistics(panel).select("n_values", "q50"), [(0, None)] * 4
    )
    assert_same_rows(
        correlate_columns(panel, ["year", "literacy_rate"]),
        [("year", "literacy_rate", 0, None)],
    )


def test_report_text(spark):
    panel = frame(
        spark,
        "entity string, year int, x double",
        [("A", 2000 + n, None if n else 1.0) for n in range(16)],
    )
    report = quality.validation_report(
        panel, quality.standard_checks(panel), ["entity"]
    )
    assert report.select(quality.report_text()).first()[0].splitlines() == [
        "A: 16 rows, 2 columns, years 2000 to 2015",
        "",
        "Issues",
        "  none",
        "",
        "Warnings",
        "  mostly_missing in x: 15 of 16 rows",
        "",
        "Completeness",
        "  year: 100.0% (OK)",
        "  x: 6.2% (VERY LOW)",
    ]


def test_only_null_or_empty_strings_are_missing_and_description_lookup_is_case_sensitive(
    spark,
):
    panel = frame(
        spark,
        "entity string, year int, note string",
        [("A", 1, note) for note in ("", " ", "NA", None)],
    )
    descriptions = frame(
        spark, "column_descriptions", [("year", "When"), ("Note", "Wrong case")]
    )
    assert_same_rows(
        profile.build_dictionary(panel, descriptions),
        [
            ("year", 1, "int", 4, 0.0, 100.0, "When"),
            ("note", 2, "string", 2, 50.0, 50.0, ""),
        ],
    )


@pytest.mark.parametrize("places", [1, 2])
def test_percentages_round_half_to_even(spark, places):
    pairs = [
        (numerator, denominator)
        for denominator in (7, 16, 80, 4_000)
        for numerator in range(denominator + 1)
    ]
    pairs += [(10**17 + offset, 16 * 10**17) for offset in (-1, 0, 1)]
    df = frame(spark, "part bigint, whole bigint", pairs)
    result = df.select("*", rounded_percent(F.col("part"), F.col("whole"), places))
    assert collect_sorted_rows(result) == collect_sorted_rows(
        [(*pair, float(round(100 * Fraction(*pair), places))) for pair in pairs]
    )


def test_latest_year_values_are_not_forward_filled(spark):
    panel = frame(
        spark,
        SCHEMA,
        [*DECADE_ROWS, ("A", 2024, 5.0, INF, None), ("B", 1990, None, None, None)],
    )
    assert_same_rows(
        profile.latest_year(panel, ["entity"]).select("year"),
        [(2024,), (2024,), (1990,)],
    )
    assert profile.latest_year(panel).count() == 2
    assert_same_rows(
        profile.latest_figures(panel, ["entity"]),
        [("A", "total_population", 2024, 190.0, "190.00")],
    )


def test_statistics_are_stored_rounded_and_returned_unrounded(spark, data, out):
    add_table_file(data, "panel", DECADE_ROWS, SCHEMA)
    gdp_filter = "column_name = 'gdp_per_capita_usd'"
    assert summary_statistics(spark, str(data), out).where(gdp_filter).first()[
        "std"
    ] == pytest.approx(3.10529501704)
    stored_stats = (
        require_edition(spark, f"{out}/statistics").read("by_entity").where(gdp_filter)
    )
    assert collect_sorted_rows(stored_stats) == [
        ("A", "gdp_per_capita_usd", 8, 5.25, 3.1053, 1.0, 2.75, 5.5, 7.25, 10.0)
    ]


@pytest.mark.parametrize("job", [validate_panel, validate_panel_basic])
def test_validation_requires_panel_and_writes_reports(spark, data, out, job):
    with pytest.raises(MissingInputError, match="'panel' is absent"):
        job(spark, str(data), out)
    add_table_file(data, "panel", DECADE_ROWS * 2, SCHEMA)
    assert job(spark, str(data), out).first()["n_issues"] == 1
    report = require_edition(spark, f"{out}/summary").read("reports").first()
    assert report["run_at"] is not None
    assert [finding["rule"] for finding in report["findings"]] == ["duplicate_year"]
    assert report["completeness"][-1] == ("literacy_rate", 50.0, "VERY LOW")


def test_applies_range_rules_from_table(spark, data, out):
    add_table_file(data, "panel", [*DECADE_ROWS, DECADE_ROWS[0]], SCHEMA)
    rules = [
        ("poor", "gdp_per_capita_usd", 3.0, 8.0, "issue"),
        ("late", "year", None, 2023.0, "warning"),
        ("unbounded", "literacy_rate", None, None, "issue"),
        ("text", "entity", 0.0, 1.0, "issue"),
        ("other case", "Year", 0.0, 1.0, "issue"),
    ]
    add_table_file(data, "range_rules", rules)
    assert_same_rows(
        check_range_rules(spark, str(data), out).drop("column_name", "severity"),
        [
            ("poor", 9, 4, 1, 1.0, 10.0),
            ("late", 11, 1, 1, 2024.0, 2024.0),
            ("unbounded", 6, 0, 0, None, None),
            ("text", 0, 0, 0, None, None),
            ("other case", 0, 0, 0, None, None),
        ],
    )
    quarantined_df = require_edition(spark, f"{out}/quarantine/out_of_range").read(
        "cells"
    )
    assert collect_sorted_rows(
        quarantined_df.where("rule = 'poor'").select("year")
    ) == [(2015,), (2015,), (2016,), (2023,)]


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    rows = [
        ("A", 1, NAN, "x"),
        ("A", 1, None, "x"),
        ("A", 2, 1.0, ""),
        ("A", 2, 1.0, None),
        ("A", 3, 1.0, ""),
    ]
    df = frame(
        spark,
        "entity string, year int, x double, note string",
        rows + [("A", None, 1.0, "")] * 2,
    )
    assert_same_rows(
        quality.find_duplicate_keys({"t": df}),
        [("t", "A", 1, 2, 1), ("t", "A", 2, 2, 2)],
    )


def test_first_rows_sort_by_code_point_with_nulls_first(spark):
    rows = [
        ("a", 1, None),
        ("B", 1, True),
        ("B", 1, None),
        ("B", 1, False),
        ("B", 1, False),
    ]
    result = first_rows(frame(spark, "entity string, year int, flag boolean", rows), 3)
    assert result.collect() == [
        (1, "B", 1, None),
        (2, "B", 1, False),
        (3, "B", 1, False),
    ]


def test_yearly_totals_deduplicate_entities(spark):
    observations = [
        ("A", 10.0, 1.0),
        ("A", 10.0, 2.0),
        ("A", 5.0, 99.0),
        ("A", 99.0, NAN),
    ]
    observations += [("B", 30.0, 4.0), ("C", 0.0, 1.0)]
    rows = [
        make_panel_row(
            entity, 2000, total_population=population, gdp_per_capita_usd=gdp
        )
        for entity, population, gdp in observations
    ]
    assert_same_rows(
        total_output_by_year(frame(spark, PANEL_SCHEMA, rows)),
        [(2000, 2, 40.0, 140.0, 3.5)],
    )


def test_correlation_is_null_when_column_is_constant_over_pairwise_complete_rows(spark):
    rows = [(float(n), -2.0 * n, 0.1) for n in range(30)] + [(None, INF, 7.0)]
    result = correlate_columns(
        frame(spark, "a double, b double, c double", rows).repartition(7), "abc"
    )
    assert_same_rows(
        result, [("a", "b", 30, -1.0), ("a", "c", 30, None), ("b", "c", 30, None)]
    )
