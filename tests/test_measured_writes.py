"""Tests that metadata for a published panel is collected during the write."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.samples import PANEL_SCHEMA, make_panel_row
from tests.support import (
    INF,
    add_table_file,
    with_row_counter,
    read_data_files,
    frame,
    collect_sorted_rows,
)
from yearbook import limits
from yearbook.operators.columns import derive_product
from yearbook.plans.panel import exports
from yearbook.session import build_session
from yearbook.sinks.bundle import write_bundle
from yearbook.sinks.sql_script import (
    ScriptFormat,
    column_definitions,
    create_table_statement,
)
from yearbook.sources.tables import load_table
from yearbook.storage.editions import new_edition, require_edition


def test_data_dictionary_and_ddl_require_no_extra_scan(spark, out):
    panel, rows_read = with_row_counter(
        frame(
            spark,
            "entity string, note string",
            [("A", "x" * 300), ("B", None), ("C", "")],
        )
    )
    with new_edition(spark, out) as edition:
        write_bundle(edition, panel, None, "csv", ScriptFormat())
    # Expect two scans: one for the data files and one for the INSERT statements.
    assert rows_read.value == 2 * 3
    assert collect_sorted_rows(
        edition.read("dictionary").select("column_name", "non_null_count")
    ) == [("note", 1)]
    assert '"note" TEXT NULL' in Path(edition.path, "sql/create_table.sql").read_text()


def test_writes_metadata_for_empty_panel(spark, out):
    with new_edition(spark, out) as edition:
        write_bundle(
            edition,
            frame(spark, "entity string, year int", []).limit(0),
            None,
            "csv",
            ScriptFormat(),
        )
    assert edition.notes["overview"] == {
        "n_rows": 0,
        "n_columns": 1,
        "min_year": None,
        "max_year": None,
    }
    assert collect_sorted_rows(
        edition.read("dictionary").select("column_name", "non_null_count")
    ) == [("year", 0)]


def test_archive_ddl_requires_no_extra_scan(spark, out, monkeypatch):
    panel, rows_read = with_row_counter(
        frame(spark, PANEL_SCHEMA, [make_panel_row(entity, 2000) for entity in "CAB"])
    )
    monkeypatch.setattr(exports, "load_table", lambda *_: panel)
    assert exports.restore_sql_script(spark, "unused", out).count() == 3
    # The sort scans twice: once to sample range partition bounds and once to shuffle the rows.
    assert rows_read.value == 2 * 3
    inserts = read_data_files(
        f"{require_edition(spark, f'{out}/exports/archive').path}/sql/inserts"
    )
    assert inserts.split("'")[1::2] == ["A", "B", "C"]


EDGE_CASE_ROWS = [
    *[
        make_panel_row(
            "B",
            2000,
            True,
            "x" * 300,
            total_population=1e9,
            gdp_per_capita_usd=1.0,
            net_migration=1.0,
        )
    ]
    * 2,
    make_panel_row(
        None,
        None,
        False,
        None,
        total_population=2.0,
        gdp_per_capita_usd=3.0,
        net_migration=INF,
    ),
]


@pytest.mark.parametrize(
    ("rows", "places", "max_columns"),
    [
        (EDGE_CASE_ROWS, None, 300),
        (EDGE_CASE_ROWS, 4, 300),
        (EDGE_CASE_ROWS, 4, 3),
        ([], None, 300),
    ],
)
def test_archive_ddl_matches_ddl_from_full_scan(
    spark, data, out, monkeypatch, rows, places, max_columns
):
    monkeypatch.setattr(limits, "MAX_PLAIN_COLUMNS", max_columns)
    add_table_file(data, "panel", rows, PANEL_SCHEMA)
    restored = exports.restore_sql_script(spark, str(data), out, "t", places)
    assert collect_sorted_rows(
        restored.select("entity", "year", "note")
    ) == collect_sorted_rows([(*row[:2], row[-1]) for row in rows])
    panel = load_table(spark, str(data), "panel")
    panel = derive_product(
        panel, "total_gdp_usd", "total_population", "gdp_per_capita_usd"
    )
    ddl = Path(
        require_edition(spark, f"{out}/exports/archive").path, "sql/create_table.sql"
    ).read_text()
    assert ddl == create_table_statement(
        column_definitions(panel, as_inserted=True, places=places), "t"
    )


def test_task_retries_do_not_double_count_rows(spark, out):
    # Use a subprocess because the shared test session does not retry failed tasks.
    code = f"from tests.test_measured_writes import publish_with_failures; publish_with_failures({out!r})"
    subprocess.run(
        [sys.executable, "-c", code],
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
    )
    edition = require_edition(spark, out)
    assert (
        edition.notes["overview"]["n_rows"] == edition.read("panel").count() == 60_000
    )
    assert collect_sorted_rows(edition.read("panel").select("attempt").distinct()) == [
        ("1",)
    ]
    assert collect_sorted_rows(edition.read("dictionary").select("non_null_count")) == [
        (60_000,)
    ]


def publish_with_failures(output_dir):
    def fail_on_first_attempt(batches):
        attempt = TaskContext.get().attemptNumber()
        for batch in batches:
            yield batch.append_column(
                "attempt", [str(attempt)] * batch.num_rows
            ).drop_columns("id")
        if attempt == 0:
            raise RuntimeError(
                "This task fails on purpose, after it has handed over its rows."
            )

    spark = build_session("local[2,2]")
    with new_edition(spark, output_dir) as edition:
        write_bundle(
            edition,
            spark.range(0, 60_000, 1, 2).mapInArrow(
                fail_on_first_attempt, "attempt string"
            ),
            None,
            "csv",
        )
