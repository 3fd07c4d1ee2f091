"""Tests for operators and jobs on the observation log."""

from bisect import bisect_left, bisect_right
from functools import reduce

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.samples import CATALOG
from tests.support import (
    INF,
    NAN,
    add_table_file,
    assert_same_rows,
    at,
    get_data_dir,
    connect_duckdb,
    frame,
    collect_sorted_rows,
)
from yearbook.definitions import get_sql_definition
from yearbook.operators import series
from yearbook.operators.history import cell_versions, compare_editions
from yearbook.operators.reshape import melt, pivot_wide
from yearbook.operators.selection import (
    drop_missing,
    filter_series,
    filter_years,
    filter_requested,
    union_all,
)
from yearbook.plans.series.alignment import pivot_indicators
from yearbook.plans.series.profiles import (
    approx_entity_coverage,
    approx_indicator_quartiles,
)
from yearbook.plans.series.revisions import upsert_observations
from yearbook.standards import YEARS
from yearbook.storage.editions import require_edition


def create_observations_df(spark, *observations):
    """Create a DataFrame for one series from `(year, value)` or `(year, value, day)` tuples."""
    return frame(
        spark,
        "observations",
        [("A", year, "X", value, at(*day)) for year, value, *day in observations],
    )


def test_latest_cells_keeps_latest_finite_value_and_breaks_ties_by_max(spark):
    df = create_observations_df(
        spark,
        (1, 9.0, 0),
        (1, 2.0, 1),
        (1, 3.0, 1),
        (1, NAN, 2),
        (1, None, 3),
        (1, INF, 4),
        (2, NAN),
    )
    assert_same_rows(series.latest_cells(df), [("A", "X", 1, 3.0, at(1))])


def test_filters_and_union(spark):
    df = union_all(
        create_observations_df(spark, (1999, 0.0), (2000, NAN)),
        create_observations_df(spark, (2001, None), (2002, 1.0)),
    )
    assert collect_sorted_rows(drop_missing(df).select("year")) == [(1999,), (2002,)]
    assert collect_sorted_rows(filter_years(df, 2000, 2001).select("year")) == [
        (2000,),
        (2001,),
    ]
    assert filter_series(df, entities=["A"], codes=["X"]).count() == 4
    assert (
        filter_series(df, codes=["x"]).count()
        == filter_series(df, entities=[]).count()
        == 0
    )


def test_overlapping_requests_do_not_duplicate_rows(spark):
    year_ranges = [(1990, 2000), (1990, 1995), (2000, 2001), (2024, None)]
    requests = frame(
        spark,
        "series_requests",
        [
            (n, "wb", "A", "X", *year_range, at())
            for n, year_range in enumerate(year_ranges)
        ],
    )
    df = create_observations_df(
        spark, *[(year, 1.0) for year in (1989, 2000, 2000, 2002, 2025, 2026)]
    )
    assert collect_sorted_rows(filter_requested(df, requests, 2025).select("year")) == [
        (2000,),
        (2000,),
        (2025,),
    ]


cell_keys = st.tuples(
    st.sampled_from(["A", "007"]),
    st.integers(2000, 2003),
    st.sampled_from(["a", "b'", "${c}"]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(cell_keys, st.floats(-9, 9), min_size=3))
def test_pivot_matches_chained_outer_joins_and_melt_inverts_it(spark, cells):
    column_by_code = {
        "a": "first.one",
        "b'": "second `one`",
        "${c}": "third",
        "d": "without data",
    }
    rows = [(*key, value) for key, value in cells.items()]
    wide_df = pivot_wide(
        frame(spark, "entity string, year int, code string, value double", rows),
        column_by_code,
    )

    long_pdf = pd.DataFrame(rows, columns=["entity", "year", "code", "value"])
    indicator_pdfs = [
        long_pdf[long_pdf.code == code]
        .drop(columns="code")
        .rename(columns={"value": column_by_code[code]})
        for code in column_by_code
    ]
    joined_pdf = reduce(
        lambda left, right: left.merge(right, how="outer", on=["entity", "year"]),
        indicator_pdfs,
    )
    assert wide_df.columns == ["entity", "year", *column_by_code.values()]
    assert_same_rows(
        wide_df,
        joined_pdf[wide_df.columns]
        .astype(object)
        .where(joined_pdf.notna(), None)
        .values.tolist(),
    )
    assert_same_rows(
        drop_missing(melt(wide_df)),
        [
            (entity, year, column_by_code[code], value)
            for entity, year, code, value in rows
        ],
    )


def test_pivot_rejects_duplicate_keys_without_aggregation(spark):
    df = create_observations_df(spark, (2000, 1.0), (2000, 2.0))
    with pytest.raises(PySparkException, match="Several values of x for A in 2000"):
        pivot_wide(df, {"X": "x"}).collect()
    assert_same_rows(pivot_wide(df, {"X": "x"}, repeats="avg"), [("A", 2000, 1.5)])


def test_pivot_columns_default_to_sorted_codes(spark):
    df = frame(
        spark, "observations", [("A", 2000, code, 1.0, at()) for code in ("X.P", "X.G")]
    )
    assert pivot_wide(df).columns == ["entity", "year", "X.G", "X.P"]


def test_conflicting_values_quarantine_entire_year(spark, data, out):
    consistent_rows = [
        ("A", 2000, "POP", 1.0, at(0)),
        ("A", 2000, "POP", 1.0, at(1)),
        ("A", 2000, "POP", NAN, at(2)),
    ]
    conflicting_rows = [
        ("A", 2001, "POP", 1.0, at(0)),
        ("A", 2001, "POP", 2.0, at(1)),
        ("A", 2001, "FEM", 3.0, at(0)),
    ]
    add_table_file(data, "indicator_catalog", CATALOG)
    add_table_file(data, "observations", consistent_rows + conflicting_rows)
    assert_same_rows(pivot_indicators(spark, str(data), out), [("A", 2000, None, 1.0)])
    assert_same_rows(
        require_edition(spark, f"{out}/quarantine/conflicts/population").read(
            "observations"
        ),
        conflicting_rows,
    )


def test_upsert_ignores_nulls_and_is_idempotent(spark, data, out):
    observations = [
        (1, 1.0, 0),
        (1, 2.0, 200),
        (2, 1.0, 0),
        (2, None, 200),
        (3, 1.0, 181),
        (4, 1.0, 0),
        (4, 1.0, 200),
    ]
    add_table_file(
        data,
        "observations",
        [("A", year, "X", value, at(day)) for year, value, day in observations],
    )
    first_run_rows = collect_sorted_rows(
        upsert_observations(spark, str(data), out).drop("entity", "code")
    )
    assert first_run_rows == [
        (1, 2.0, at(200), "updated"),
        (2, 1.0, at(0), "unchanged"),
        (3, 1.0, at(181), "inserted"),
        (4, 1.0, at(200), "unchanged"),
    ]
    rerun_df = upsert_observations(spark, str(data), out).drop("entity", "code")
    assert_same_rows(rerun_df, [(*row[:-1], "unchanged") for row in first_run_rows])


def test_reverting_to_earlier_value_creates_new_version(spark):
    df = create_observations_df(
        spark,
        (1, 5.0, 0),
        (1, 5.0, 1),
        (1, 4.0, 2),
        (1, 6.0, 2),
        (1, NAN, 3),
        (1, 5.0, 4),
    )
    expected = [(1, 5.0, at(0), at(2)), (2, 6.0, at(2), at(4)), (3, 5.0, at(4), None)]
    assert_same_rows(cell_versions(df).drop(*series.CELL_KEYS), expected)


def test_compare_editions_ignores_rounding_differences(spark):
    schema = "entity string, year int, a double, b double, c double"
    old_df, new_df = (
        frame(spark, schema, [("A", 1, *row)])
        for row in [(1e9, 1.0, None), (1e9 + 0.5, 1.00001, None)]
    )
    assert_same_rows(
        compare_editions(old_df, new_df).select("column_name", "change"),
        [("a", "unchanged"), ("b", "revised")],
    )


def test_compare_editions_handles_added_and_removed_columns(spark):
    old_df, new_df = (
        frame(spark, f"entity string, year int, {name} double", [("A", 1, 1.0)])
        for name in "ab"
    )
    assert_same_rows(
        compare_editions(old_df, new_df).select("column_name", "change"),
        [("a", "removed"), ("b", "added")],
    )


def test_gaps_are_detected_and_excluded_from_growth_rates(spark):
    df = create_observations_df(
        spark,
        (1950, 1.0),
        (2000, -4.0),
        (2001, 0.0),
        (2002, 3.0),
        (2003, NAN),
        (2005, 1.0),
        (2009, None),
    )
    assert_same_rows(series.find_gaps(df, YEARS), [("A", "X", 2003, 2004, 2)])
    growth_df = series.compute_growth_rates(series.latest_cells(df)).select(
        "year", "growth_pct"
    )
    assert_same_rows(growth_df, [(2001, 100.0), (2002, None)])


def test_sign_and_scale_errors_are_distinguished_from_real_changes(spark):
    values = [10.0, -10.5, 11.0, 1150.0, 12.0, 40.0, 13.0, 0.0, 13.0, 130.0, 131.0]
    errors_df = series.find_sign_and_scale_errors(
        create_observations_df(spark, *enumerate(values, start=2000))
    ).select("year", "expected", "factor", "kind")
    assert_same_rows(
        errors_df, [(2001, 10.5, -1.0, "sign"), (2003, 11.5, 100.0, "unit")]
    )


@pytest.mark.parametrize("slipped_year", [2000, 2003, 2010, 2013])
def test_sign_errors_are_detected_at_series_and_gap_boundaries(spark, slipped_year):
    years = [*range(2000, 2004), *range(2010, 2014)]
    errors_df = series.find_sign_and_scale_errors(
        create_observations_df(
            spark, *[(year, -10.0 if year == slipped_year else 10.0) for year in years]
        )
    )
    assert_same_rows(
        errors_df.select("year", "expected", "kind"), [(slipped_year, 10.0, "sign")]
    )


def test_approx_quartile_rank_error_is_within_half_a_percent(spark):
    data_dir = get_data_dir("sf0.1")
    exact = connect_duckdb(data_dir).sql(get_sql_definition("readings_by_decade"))
    groups = {(code, decade): values for code, decade, values in exact.fetchall()}
    rows = collect_sorted_rows(approx_indicator_quartiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(groups)
    for code, decade, n, *quantiles in rows:
        values = groups[code, decade]
        assert (n, quantiles[0], quantiles[-1]) == (len(values), values[0], values[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.25, 0.5, 0.75), quantiles[1:4]):
            assert bisect_left(values, estimate) <= (probability + 0.005) * n + 1
            assert bisect_right(values, estimate) >= (probability - 0.005) * n - 1


def test_approx_entity_counts_are_within_five_percent(spark):
    data_dir = get_data_dir("sf0.1")
    exact = connect_duckdb(data_dir).sql(get_sql_definition("exact_entity_coverage"))
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_entity_coverage(spark, data_dir)),
        collect_sorted_rows(exact.fetchall()),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])


def test_entity_counts_include_empty_entity_code(spark):
    counts_df = series.estimate_entity_counts(
        frame(spark, "observations", [("", 2000, "X", 1.0, at())] * 3)
    )
    assert_same_rows(counts_df, [("X", "2000", 3, 1), ("X", "all", 3, 1)])
