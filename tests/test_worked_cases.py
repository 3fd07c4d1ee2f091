"""Small test cases with hand-computed expected results. All values and pages are synthetic."""

from datetime import UTC, date, datetime

import pytest

from tests.samples import (
    CATALOG,
    PANEL_SCHEMA,
    make_panel_row,
    make_response,
    make_wb_body,
)
from tests.support import INF, NAN, add_table_file, assert_same_rows, at
from yearbook.jobs import JOBS

CURRENT_YEAR = datetime.now(UTC).year


@pytest.fixture
def run(spark, data):
    add_table_file(data, "indicator_catalog", CATALOG)
    return lambda name, **options: JOBS[name](spark, str(data), **options)


def test_mean_by_year_counts_duplicates_and_ignores_non_finite_values(run, data):
    observations = [
        ("A", 2000, "POP", value, at()) for value in (1.0, 1.0, 7.0, NAN, INF, None)
    ]
    add_table_file(
        data,
        "observations",
        [*observations, ("A", 2000, "pop", 5.0, at()), ("A", 2001, "POP", NAN, at())],
    )
    assert_same_rows(
        run("mean_by_year"),
        [("A", "POP", 2000, 3, 3.0, 1.0, 7.0), ("A", "pop", 2000, 1, 5.0, 5.0, 5.0)],
    )


def test_series_summary_uses_latest_year_not_latest_fetch(run, data):
    observations = [
        (1899, 9.0, 5),
        (2001, 2.0, 1),
        (2001, 3.0, 1),
        (2001, 8.0, 0),
        (2002, NAN, 9),
    ]
    add_table_file(
        data,
        "observations",
        [("A", year, "X", value, at(day)) for year, value, day in observations],
    )
    assert_same_rows(run("series_summary"), [("A", "X", 1899, 2001, 2, 3.0)])


def test_ingest_main_series_uses_latest_successful_request(run, data):
    pages = [
        make_response(
            n, make_wb_body({1990: 1, 2000: n, 2025: 9}), request_id=2, fetched_at=at(1)
        )
        for n in (2, 4, 4)
    ]
    failed_response = make_response(
        5, make_wb_body({2010: 1}), status=500, fetched_at=at(2)
    )
    add_table_file(
        data,
        "payloads",
        [make_response(1, make_wb_body({1970: 1})), *pages, failed_response],
    )
    assert_same_rows(
        run("ingest_main_series"), [("A", "population_total", 1990, 2000, 2, 3.0)]
    )


def test_catalog_coverage_distinguishes_ok_no_data_and_uncatalogued(run, data):
    observations = [
        ("A", 1990, "POP", 1.0),
        ("A", 1990, "POP", 1.0),
        ("B", 2000, "POP", INF),
        ("C", 2010, "POP", NAN),
    ]
    observations += [("A", 2000, "KID", None), ("A", 2000, "POP ", 1.0)]
    add_table_file(
        data, "observations", [(*observation, at()) for observation in observations]
    )
    expected = [
        ("POP", 3, 4, 3, 2, 1990, 2000, "ok"),
        ("POP ", 0, 1, 1, 1, 2000, 2000, "uncatalogued"),
    ]
    expected += [
        ("KID", 1, 1, 0, 0, None, None, "no_data"),
        ("BABY", 2, 0, 0, 0, None, None, "no_data"),
    ]
    assert_same_rows(
        run("catalog_coverage").where("code NOT IN ('GDP', 'FEM', 'READ')"), expected
    )


def test_late_row_fills_gap_without_overwriting_newer_value(run, data, out):
    add_table_file(
        data,
        "observations",
        [("A", 2000, "BABY", 5.0, at(9)), ("A", 1959, "BABY", 1.0, at(9))],
    )
    run("stream_panel_upserts", output_dir=out)
    late_rows = [
        ("A", 2000, "BABY", 7.0, at(1)),
        ("A", 2001, "BABY", 6.0, at(1)),
        ("A", 2000, "BABY", NAN, at(10)),
    ]
    add_table_file(data, "observations", late_rows)
    assert_same_rows(
        run("stream_panel_upserts", output_dir=out),
        [("A", 2000, 5.0, at(9)), ("A", 2001, 6.0, at(1))],
    )


def test_late_response_is_counted_once_on_its_utc_fetch_date(run, data, out):
    first_batch = [
        make_response(1, None, fetched_at=at(0, 86_399)),
        make_response(2, None, fetched_at=at(1), status=404),
    ]
    add_table_file(data, "payloads", first_batch)
    run("stream_daily_fetch_counts", output_dir=out)
    add_table_file(
        data,
        "payloads",
        [
            first_batch[0],
            make_response(3, None, status=None),
            make_response(4, None, status=501),
        ],
    )
    expected = [
        ("wb", date(2025, 1, 1), 3, 1, 1, 1),
        ("wb", date(2025, 1, 2), 1, 0, 0, 1),
    ]
    assert_same_rows(run("stream_daily_fetch_counts", output_dir=out), expected)


def test_range_alerts_are_deduplicated_and_bounds_are_inclusive(run, data, out):
    add_table_file(
        data, "range_rules", [("share", "adult_literacy_rate", None, 100.0, "issue")]
    )
    for values in ([101.0, 100.0, -5.0, NAN], [101.0, 102.0, 99.0]):
        add_table_file(
            data,
            "observations",
            [("A", 2000, "READ", value, at(len(values))) for value in values],
        )
        alerts_df = run("stream_range_alerts", output_dir=out)
    assert_same_rows(
        alerts_df,
        [("share", "A", "READ", 2000, value, "issue") for value in (101.0, 102.0)],
    )


def test_data_link_timestamps_come_from_successful_fetches(run, data):
    site = "https://s.example"
    html = "<A HREF=/x>Census</A><a href=/about>About</a>"
    fetches = [(5, 200), (2, 200), (9, 404)]
    add_table_file(
        data,
        "portal_pages",
        [(day, site, f"{site}/", at(day), status, html) for day, status in fetches],
    )
    assert_same_rows(run("stream_data_links"), [(site, f"{site}/x", at(2), at(5))])


def test_panel_overview_counts_duplicate_rows_and_excludes_entity_column(run, data):
    add_table_file(
        data,
        "panel",
        [
            make_panel_row("A", 1999),
            make_panel_row("A", 1999),
            make_panel_row("A", 2201),
            make_panel_row("B", 2000),
        ],
        PANEL_SCHEMA,
    )
    assert_same_rows(
        run("panel_overview"), [("A", 3, 15, 1999, 2201), ("B", 1, 15, 2000, 2000)]
    )


@pytest.mark.parametrize("name", ["ingest_responses", "align_series", "rank_entities"])
def test_last_year_none_includes_data_up_to_current_year(run, data, name):
    years = (2000, CURRENT_YEAR, CURRENT_YEAR + 1)
    add_table_file(
        data, "payloads", [make_response(1, make_wb_body(dict.fromkeys(years, 1)))]
    )
    add_table_file(
        data, "observations", [("A", year, "POP", 1.0, at()) for year in years]
    )
    assert_same_rows(
        run(name, last_year=None).select("year"), [(2000,), (CURRENT_YEAR,)]
    )
