"""Tests for CSV and SQL exports. The `note` values are synthetic edge cases."""

import csv
import io
import random
import sqlite3
import struct
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.samples import PANEL_SCHEMA, make_panel_row
from tests.support import (
    INF,
    NAN,
    add_table_file,
    assert_same_rows,
    read_data_files,
    frame,
    collect_sorted_rows,
)
from yearbook.errors import YearbookError
from yearbook.functions.formatting import format_display_number, format_fixed_point
from yearbook.plans.panel.exports import (
    export_panel_csv,
    export_sql_inserts,
    publish_bundle,
)
from yearbook.plans.panel.views import query_panel_sql
from yearbook.sinks.bundle import write_bundle
from yearbook.sinks.sql_script import (
    column_definitions,
    create_table_statement,
    insert_statement,
)
from yearbook.storage.editions import new_edition, require_edition

SCHEMA = "entity string, year int, v double, flag boolean, note string"
NOTES = [
    *(
        "NA",
        "null",
        " ",
        " padded\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "O'Neil",
        "back\\slash\\",
        '\\"',
        "# no comment",
    ),
    *(
        "two\nlines",
        "\n",
        "\r",
        "a\r\nb",
        "\n\nentity,year\n",
        "日本語 🙂",
        "${x}",
        "long " * 20_000,
    ),
]


def generate_edge_case_doubles():
    rng = random.Random(5)
    full_range_values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    typical_values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 19), rng.randint(0, 5))
        for _ in range(3_000)
    ]
    boundary_values = [
        0.0,
        0.125,
        2.675,
        0.005,
        5e-5,
        -4e-5,
        1.00005,
        2e23,
        1e23,
        2.0**52,
        1e15 + 0.125,
        5e-324,
        1.7e308,
    ]
    return [
        value
        for value in full_range_values + typical_values + boundary_values
        if abs(value) < INF
    ]


def test_csv_export_round_trips_through_spark_and_python_csv(spark, data, out):
    rows = [("007", year, None, year % 2 == 0, note) for year, note in enumerate(NOTES)]
    rows += [
        ("#B", year, value, None, None)
        for year, value in enumerate([*generate_edge_case_doubles(), INF, -INF])
    ]
    add_table_file(data, "panel", [*rows[::-1], ("C", 1, NAN, None, "")], SCHEMA)
    assert collect_sorted_rows(
        export_panel_csv(spark, str(data), out)
    ) == collect_sorted_rows([*rows, ("C", 1, None, None, None)])

    csv_text = read_data_files(
        f"{require_edition(spark, f'{out}/exports/csv').path}/panel"
    )
    records = list(csv.DictReader(io.StringIO(csv_text, newline="")))
    assert [record["note"] for record in records if record["entity"] == "007"] == NOTES
    assert csv_text.endswith("C,1,,,\n")


def test_csv_export_is_globally_sorted_across_part_files(spark, data, out, tiny_tasks):
    keys = [
        (f"E{entity:02d}", year) for entity in range(40) for year in range(2000, 2010)
    ]
    add_table_file(
        data,
        "panel",
        random.Random(6).sample(keys, len(keys)),
        "entity string, year int",
    )
    export_panel_csv(spark, str(data), out)
    lines = read_data_files(
        f"{require_edition(spark, f'{out}/exports/csv').path}/panel"
    ).splitlines()
    assert lines.count("entity,year") > 1
    assert [line for line in lines if line != "entity,year"] == [
        f"{entity},{year}" for entity, year in keys
    ]


def test_sql_script_loads_into_sqlite(spark, data, out):
    rows = [
        ("007", year, year / 8, year % 2 == 0, note)
        for year, note in enumerate([*NOTES, ""])
    ]
    add_table_file(data, "panel", [("B", 1, INF, None, None), *rows[::-1]], SCHEMA)
    export_sql_inserts(spark, str(data), out)
    script_dir = require_edition(spark, f"{out}/exports/script").path
    connection = sqlite3.connect(":memory:")
    connection.executescript(
        Path(f"{script_dir}/sql/create_table.sql").read_text()
        + read_data_files(f"{script_dir}/sql/inserts")
    )
    loaded_rows = connection.execute("SELECT * FROM panel ORDER BY id").fetchall()
    assert [row[1:] for row in loaded_rows] == [*rows, ("B", 1, None, None, None)]


def test_insert_statement_quotes_identifiers_and_formats_literals(spark):
    df = frame(spark, SCHEMA, [("A", 2000, 1 / 3, True, "O'Neil")]).withColumnRenamed(
        "v", 'the "v"'
    )
    rounded_sql, full_precision_sql = df.select(
        insert_statement(df, "t"), insert_statement(df, "t", places=None)
    ).first()
    column_list = '"entity", "year", "the ""v""", "flag", "note"'
    assert (
        rounded_sql
        == f"""INSERT INTO "t" ({column_list}) VALUES ('A', 2000, 0.3333, TRUE, 'O''Neil');"""
    )
    assert "0.3333333333333333," in full_precision_sql


def test_number_formatting_matches_exact_arithmetic(spark):
    def format_four_decimals(value):
        context = Context(prec=400, rounding=ROUND_HALF_UP)
        return f"{context.plus(context.quantize(Decimal(repr(value)), Decimal('0.0001'))):f}"

    df = frame(spark, "v double", [(value,) for value in generate_edge_case_doubles()])
    for value, fixed, display in df.select(
        "v", format_fixed_point(F.col("v"), 4), format_display_number(F.col("v"))
    ).collect():
        assert (fixed, display) == (format_four_decimals(value), f"{value:,.2f}")


def test_column_types_widen_only_when_values_overflow(spark):
    schema = (
        "id bigint, narrow double, wide double, short string, long string, flag boolean"
    )
    rows = [
        (1, 99_999_999.99994, -99_999_999.99995, "🙂" * 255, "x" * 256, True),
        (2, INF, NAN, "", None, False),
    ]
    assert create_table_statement(
        column_definitions(frame(spark, schema, rows)), "t"
    ).splitlines() == [
        'CREATE TABLE "t" (',
        '  "row_id" INTEGER PRIMARY KEY AUTOINCREMENT,',
        '  "id" BIGINT NOT NULL,',
        '  "narrow" DECIMAL(12,4) NOT NULL,',
        '  "wide" DECIMAL(38,4) NULL,',
        '  "short" VARCHAR(255) NOT NULL,',
        '  "long" TEXT NULL,',
        '  "flag" BOOLEAN NOT NULL',
        ");",
    ]


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_rerun_replaces_entire_bundle(spark, data, out, fmt):
    for n_rows in (1, 2):
        add_table_file(data, "panel", [("A", 2000, 1.0, True, "")], SCHEMA)
        publish_bundle(spark, str(data), out, fmt)
        bundle = require_edition(spark, f"{out}/exports/bundle")
        assert bundle.read("panel").count() == n_rows
        assert (
            bundle.read("dictionary")
            .where("column_name = 'v'")
            .first()["non_null_count"]
            == n_rows
        )
        assert (
            bundle.read("statistics").where("column_name = 'v'").first()["n_values"]
            == n_rows
        )


def test_bundle_omits_statistics_without_numeric_columns(spark, out):
    with new_edition(spark, out) as edition:
        write_bundle(
            edition,
            frame(spark, "entity string, note string", [("A", "x")]),
            None,
            "csv",
        )
    assert list(edition.tables) == ["panel", "dictionary"]


def test_query_panel_sql_runs_custom_queries_and_rejects_view_name_conflicts(
    spark, data, out
):
    add_table_file(
        data,
        "panel",
        [
            make_panel_row("B", 2021),
            make_panel_row("A", 1999),
            make_panel_row("A", 2020),
        ],
        PANEL_SCHEMA,
    )
    default_query_df = query_panel_sql(spark, str(data), out, table="mine")
    assert_same_rows(
        query_panel_sql(spark, str(data), out, "SELECT max(id) FROM mine", "mine"),
        [(3,)],
    )
    assert_same_rows(default_query_df.select("id", "entity"), [(2, "A"), (3, "B")])
    spark.range(1).createOrReplaceTempView("theirs")
    with pytest.raises(YearbookError, match="choose another"):
        query_panel_sql(spark, str(data), out, table="theirs")
