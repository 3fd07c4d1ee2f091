"""Tests for refreshing, repairing and archiving a published panel. All values and notes are synthetic."""

import sqlite3
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.samples import (
    CATALOG,
    PANEL_SCHEMA,
    make_panel_row,
    make_response,
    make_wb_body,
)
from tests.support import (
    INF,
    NAN,
    add_table_file,
    assert_same_rows,
    read_data_files,
    collect_sorted_rows,
    setting,
)
from yearbook.plans.panel.exports import export_sql_inserts, restore_sql_script
from yearbook.plans.panel.upkeep import refresh_chosen_entities, repair_panel
from yearbook.plans.runs.single import run_all_stages
from yearbook.plans.runs.staged import run_staged_jobs
from yearbook.sources.sql_script import read_sql_script
from yearbook.standards import MID_YEAR
from yearbook.storage.editions import require_edition


def test_refresh_replaces_only_selected_entities_with_values_and_is_idempotent(
    spark, data, out
):
    current_year = datetime.now(UTC).year
    unchanged_rows = [
        make_panel_row("B", 1990, note="kept"),
        make_panel_row("B", 1990, note="kept"),
        make_panel_row("C", 1990),
    ]
    add_table_file(
        data,
        "panel",
        [make_panel_row("A", 1980, note="gone"), *unchanged_rows],
        PANEL_SCHEMA,
    )
    add_table_file(data, "indicator_catalog", CATALOG)
    body = make_wb_body({1959: 1, current_year: 5, current_year + 1: 6})
    add_table_file(
        data,
        "payloads",
        [
            make_response(1, body),
            make_response(2, body, entity="B"),
            make_response(3, "[{", entity="C"),
        ],
    )
    expected = [
        (*make_panel_row("A", current_year, total_population=5.0), True),
        *[(*row, False) for row in unchanged_rows],
    ]
    for _ in range(2):
        assert_same_rows(
            refresh_chosen_entities(
                spark, str(data), out, ["A", "C", "A"], run_date=None
            ),
            expected,
        )
    edition = require_edition(spark, f"{out}/published")
    assert collect_sorted_rows(
        edition.read("bad_responses").select("response_id", "outcome")
    ) == [(3, "malformed")]
    assert collect_sorted_rows(edition.read("entities_without_values")) == [("C",)]


def test_refresh_defaults_to_entities_requested_since_cutoff_and_empty_list_selects_none(
    spark, data, out
):
    add_table_file(
        data,
        "panel",
        [make_panel_row("A", 1980), make_panel_row("B", 1980)],
        PANEL_SCHEMA,
    )
    add_table_file(data, "indicator_catalog", CATALOG)
    add_table_file(
        data,
        "payloads",
        [
            make_response(n, make_wb_body({2000: 5}), entity=entity)
            for n, entity in enumerate("AB")
        ],
    )
    request_times = {"A": MID_YEAR, "B": MID_YEAR - timedelta(microseconds=1)}
    add_table_file(
        data,
        "series_requests",
        [
            (ord(name), "who", name, "X", 1960, None, ts)
            for name, ts in request_times.items()
        ],
    )
    for entities, first_row in (([], ("A", 1980, False)), (None, ("A", 2000, True))):
        refreshed_df = refresh_chosen_entities(spark, str(data), out, entities)
        assert collect_sorted_rows(
            refreshed_df.select("entity", "year", "refreshed")
        ) == [first_row, ("B", 1980, False)]


def test_repair_panel_rejects_invalid_values_and_interpolates_gaps(spark, data, out):
    rates = [
        (1899, 1.0),
        (2000, 10.0),
        (2000, 40.0),
        (2000, 140.0),
        (2001, INF),
        (2003, 100.0),
        (2004, NAN),
    ]
    rows = [make_panel_row("A", year, literacy_rate=rate) for year, rate in rates]
    add_table_file(
        data,
        "panel",
        [
            *rows,
            make_panel_row("A", 2010, fertility_rate=-2.0),
            make_panel_row("B", 2000),
        ],
        PANEL_SCHEMA,
    )
    rules = [
        ("share", "literacy_rate", NAN, 100.0, "issue"),
        ("odd", "fertility_rate", 0.0, None, "warning"),
    ]
    add_table_file(
        data, "range_rules", [*rules, ("early", "year", 2005.0, None, "issue")]
    )
    interpolated = [
        (2000, 40.0, False),
        (2001, 60.0, True),
        (2002, 80.0, True),
        (2003, 100.0, False),
    ]
    expected = [
        *[("A", "literacy_rate", *cell) for cell in interpolated],
        ("A", "fertility_rate", 2010, -2.0, False),
    ]
    assert_same_rows(repair_panel(spark, str(data), out), expected)

    edition = require_edition(spark, f"{out}/repaired")
    expected_filled = [
        (2000, []),
        (2001, ["literacy_rate"]),
        (2002, ["literacy_rate"]),
        (2003, []),
        (2010, []),
    ]
    assert (
        collect_sorted_rows(edition.read("panel").select("year", "filled"))
        == expected_filled
    )
    assert collect_sorted_rows(edition.read("stray_rows").select("year", "reason")) == [
        (1899, "stray_year")
    ]
    expected_rejected = [
        (10.0, "lost_in_repeated_year", None),
        (140.0, "breaks_rule", "share"),
        (INF, "not_finite", None),
    ]
    assert (
        collect_sorted_rows(
            edition.read("rejected_values").select("value", "reason", "rule")
        )
        == expected_rejected
    )


def test_archive_round_trips_across_file_splits(spark, data, out):
    notes = [
        "",
        " NULL ",
        "NULL",
        "a', 'b",
        "x'); -- row 'end'\nINSERT INTO \"t\" VALUES (1);\r\n",
        "\\' /* 中文",
        None,
    ]
    values = [0.00004, 5e-324, -1.7976931348623157e308, 0.1 + 0.2, NAN, INF, 2e23]
    rows = [
        make_panel_row("007", 2000, i % 2 == 0, notes[i], net_migration=values[i])
        for i in range(7)
    ] * 3
    add_table_file(data, "panel", rows, PANEL_SCHEMA)
    table = 'my "old" (archive) VALUES ('
    expected = [
        (table, *[None if value in (NAN, INF) else value for value in row], None)
        for row in rows
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", 333):
        assert collect_sorted_rows(
            restore_sql_script(spark, str(data), out, table)
        ) == collect_sorted_rows(expected)

    archive_dir = require_edition(spark, f"{out}/exports/archive").path
    conn = sqlite3.connect(":memory:")
    conn.executescript(
        Path(archive_dir, "sql/create_table.sql").read_text()
        + read_data_files(f"{archive_dir}/sql/inserts")
    )
    stored_notes = conn.execute(
        'SELECT note FROM "my ""old"" (archive) VALUES ("'
    ).fetchall()
    assert collect_sorted_rows(stored_notes) == collect_sorted_rows(
        [(note,) for note in notes] * 3
    )

    Path(archive_dir, "sql/inserts/part-cut.txt").write_text(
        'INSERT INTO "t" ("entity") VALUES (\'cut off'
    )
    with pytest.raises(PySparkException, match="does not fit"):
        read_sql_script(spark, archive_dir).collect()


def test_sql_export_uses_given_table_name_and_decimal_places(spark, data, out):
    add_table_file(
        data, "panel", [("A", 2000, 0.00004)], "entity string, year int, v double"
    )
    (row,) = export_sql_inserts(spark, str(data), out, table="tiny", places=6).collect()
    assert (
        row.statement
        == """INSERT INTO "tiny" ("entity", "year", "v") VALUES ('A', 2000, 0.000040);"""
    )
    assert (
        "DECIMAL(14,6)"
        in Path(
            require_edition(spark, f"{out}/exports/script").path, "sql/create_table.sql"
        ).read_text()
    )
    restored_df = read_sql_script(
        spark, require_edition(spark, f"{out}/exports/script").path
    )
    assert collect_sorted_rows(restored_df) == [
        ("tiny", "A", 2000, Decimal("0.000040"))
    ]


@pytest.mark.parametrize("run", [run_all_stages, run_staged_jobs])
def test_pipeline_sql_script_round_trips_and_respects_parameters(spark, data, out, run):
    add_table_file(data, "indicator_catalog", CATALOG)
    add_table_file(
        data,
        "payloads",
        [make_response(1, make_wb_body({2000: 1 / 3}), entity="it's\nhere")],
    )
    for table, places, value in (
        ("panel", 4, Decimal("0.3333")),
        ("exact", None, 1 / 3),
    ):
        run(spark, str(data), out, resume=True, table=table, places=places)
        (row,) = read_sql_script(
            spark, require_edition(spark, f"{out}/processed").path
        ).collect()
        assert row[:3] == (table, "it's\nhere", 2000) and value in tuple(row)
