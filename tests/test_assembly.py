"""Tests for assembling the panel from wide-format sources."""

import pytest

from tests.support import INF, NAN, add_table_file, assert_same_rows, frame
from yearbook.errors import MissingInputError
from yearbook.operators import assembly, columns
from yearbook.plans.assembly.wide_sources import build_panel
from yearbook.standards import STAGED_RUN, YearRange
from yearbook.storage.editions import require_edition

KEY_SCHEMA = "entity string, year int"
SOURCES = {
    "main": (
        f"{KEY_SCHEMA}, population_total double, gdp_per_capita_usd double, energy double",
        [
            ("A", 2000, 10.0, 2.0, 5.0),
            ("A", 2001, 11.0, NAN, 6.0),
            ("A", None, 1.0, 1.0, 1.0),
        ],
    ),
    "population": (
        f"{KEY_SCHEMA}, total_population double",
        [("A", 2001, 99.0), ("A", 2002, 12.0)],
    ),
    "housing": (f"{KEY_SCHEMA}, energy double", [("A", 1959, 1.0), ("A", 2000, 7.0)]),
}
PANEL = [
    ("A", 1959, None, None, None, 1.0, None),
    ("A", 2000, 10.0, 2.0, 5.0, 7.0, 20.0),
    ("A", 2001, 11.0, None, 6.0, None, None),
    ("A", 2002, None, None, None, None, None),
]


@pytest.fixture
def sources(spark):
    return {dataset: frame(spark, *source) for dataset, source in SOURCES.items()}


@pytest.mark.parametrize("unique_keys", [False, True])
def test_main_source_wins_column_name_conflicts_without_coalescing(
    sources, unique_keys
):
    panel_df = assembly.assemble_panel(sources, STAGED_RUN, unique_keys)
    assert panel_df.columns[2:] == [
        "total_population",
        "gdp_per_capita_usd",
        "energy",
        "energy_housing",
        "total_gdp_usd",
    ]
    assert_same_rows(panel_df, PANEL)


def test_falls_back_to_year_spine_without_usable_main_source(sources):
    sources["main"] = sources["main"].drop("year")
    panel_df = assembly.assemble_panel(sources, STAGED_RUN)
    assert panel_df.columns == ["entity", "year", "total_population", "energy"]
    assert_same_rows(panel_df.select("year"), [(year,) for year in range(1959, 2025)])
    with pytest.raises(MissingInputError, match="no usable source"):
        assembly.assemble_panel({}, STAGED_RUN)


def test_build_panel_reports_null_years_and_summarizes_each_entity(spark, data, out):
    for dataset, (schema, rows) in SOURCES.items():
        add_table_file(data, f"source_{dataset}", rows, schema)
    add_table_file(
        data, "source_main", [("B", 2020, 1234.5, None, None)], SOURCES["main"][0]
    )
    assert_same_rows(build_panel(spark, str(data), out).where("entity = 'A'"), PANEL)

    edition = require_edition(spark, f"{out}/processed")
    assert_same_rows(
        edition.read("undated_rows").select("dataset", "entity"), [("main", "A")]
    )
    summary_a, summary_b = sorted(edition.read("entity_summaries").collect())
    assert summary_a[:5] == ("A", 4, 6, 1959, 2002)
    assert summary_a["completeness"]["total_gdp_usd"] == 25.0
    assert summary_b["latest_figures"] == {"total_population": "1,234.50"}


def test_join_fans_out_duplicate_keys_and_tags_row_origin(spark):
    main_df = frame(
        spark, f"{KEY_SCHEMA}, x double", [("A", 1, 1.0), ("A", 1, 1.0), ("A", 2, None)]
    )
    side_df = frame(
        spark, f"{KEY_SCHEMA}, x double", [("A", 1, 3.0), ("A", 1, 4.0), ("a", 2, None)]
    )
    matched_rows = [("A", 1, 1.0, value, "both") for value in (3.0, 3.0, 4.0, 4.0)]
    unmatched_rows = [("A", 2, None, None, "main"), ("a", 2, None, None, "side")]
    assert_same_rows(
        assembly.join_with_origin(main_df, side_df, "side"),
        matched_rows + unmatched_rows,
    )


def test_missing_years_are_added_with_null_values(spark):
    source_df = frame(
        spark, f"{KEY_SCHEMA}, x double", [("A", 2, 1.0), ("A", 2, 1.0), ("B", 9, 2.0)]
    )
    added_rows = [
        (entity, year, None, True) for entity, year in [("A", 1), ("B", 1), ("B", 2)]
    ]
    existing_rows = [("A", 2, 1.0, False), ("A", 2, 1.0, False), ("B", 9, 2.0, False)]
    assert_same_rows(
        assembly.add_absent_years(source_df, YearRange(1, 2)),
        existing_rows + added_rows,
    )


def test_find_disagreements_compares_max_finite_value_per_key(spark):
    main_df = frame(
        spark,
        f"{KEY_SCHEMA}, x double",
        [("A", 1, 1.0), ("A", 1, 2.0), ("A", 2, INF), ("A", 3, 1.0), ("A", 4, 1.0)],
    )
    side_df = frame(
        spark,
        f"{KEY_SCHEMA}, y double",
        [("A", 1, 2.0), ("A", 2, 5.0), ("A", 3, 1.5), ("A", None, 1.0)],
    )
    assert_same_rows(
        assembly.find_disagreements(main_df, [(side_df, {"x": "y"})]),
        [("A", 2, "x", None, 5.0, "only_side"), ("A", 3, "x", 1.0, 1.5, "differs")],
    )


def test_column_operators(spark):
    df = frame(
        spark,
        "entity string, year string, a int, b float, flag boolean",
        [("A", "2000.0", 2, NAN, True)],
    )
    normalized_df = columns.normalize_types(df)
    assert_same_rows(normalized_df, [("A", 2000, 2.0, None, True)])
    assert columns.select_numeric(normalized_df).dtypes == [
        ("year", "int"),
        ("a", "double"),
        ("b", "double"),
    ]
    assert columns.select_features(normalized_df, ["b", "a"]).columns == [
        "entity",
        "year",
        "b",
        "a",
    ]
    assert columns.rename_columns(
        normalized_df, {"a": "b", "b": "c", "absent": "d"}
    ).columns[2:] == ["b", "c", "flag"]
    assert_same_rows(
        columns.dedupe_columns(columns.rename_columns(normalized_df, {"b": "a"})),
        [("A", 2000, 2.0, True)],
    )
    assert (
        columns.derive_product(normalized_df, "p", "a", "absent").columns
        == normalized_df.columns
    )
