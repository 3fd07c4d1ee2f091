"""Wide panels (thousands of columns) get the same documentation and exports as narrow ones. All data is synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from tests.hostile_tables import write_edge_case_tables
from tests.support import (
    INF,
    NAN,
    add_table_file,
    assert_matches_sql_definition,
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)
from yearbook import limits
from yearbook.operators.measures import measure_columns
from yearbook.plans.panel import documentation, exports, validation
from yearbook.sinks.bundle import write_bundle
from yearbook.sinks.sql_script import DDL_PATH, ScriptFormat
from yearbook.storage.editions import new_edition

MIXED_SCHEMA = "entity string, year int, `a.b` float, min decimal(5,2), n_rows bigint, dtype string, flag boolean, day date"
MIXED_ROWS = [
    ("A", 2000, NAN, Decimal("-1.50"), 0, "", False, date(2020, 1, 1)),
    ("A", None, -INF, None, 7, "é" * 256, None, date(2021, 1, 1)),
    (None, 2001, 1e9, Decimal("0.00"), 7, None, True, None),
]


@pytest.mark.parametrize(
    "name",
    [
        "completeness_grades",
        "data_dictionary",
        "latest_key_statistics",
        "infer_sql_schema",
        "publish_bundle",
        "validation_findings",
    ],
)
def test_wide_panel_code_path_matches_sql_definition(
    spark, data, out, monkeypatch, name
):
    write_edge_case_tables(data, seed=2)
    for module in (limits, validation):
        monkeypatch.setattr(module, "MAX_PLAIN_COLUMNS", 0)
    assert_matches_sql_definition(spark, name, data, out)


def test_measure_columns_profiles_mixed_data_types(spark):
    df = frame(spark, MIXED_SCHEMA, MIXED_ROWS)
    expected = [
        ("entity", 1, "string", 3, 1, 0, 0, 0, None, None, 1),
        ("year", 2, "int", 3, 1, 0, 0, 0, 2000.0, 2001.0, None),
        ("a.b", 3, "float", 3, 0, 1, 0, 1, 1e9, 1e9, None),
        ("min", 4, "decimal(5,2)", 3, 1, 0, 0, 0, -1.5, 0.0, None),
        ("n_rows", 5, "bigint", 3, 0, 0, 0, 0, 0.0, 7.0, None),
        ("dtype", 6, "string", 3, 1, 0, 1, 0, None, None, 256),
        ("flag", 7, "boolean", 3, 1, 0, 0, 0, None, None, None),
        ("day", 8, "date", 3, 1, 0, 0, 0, None, None, None),
    ]
    assert_same_rows(measure_columns(df), expected)
    assert_same_rows(
        measure_columns(df.limit(0)),
        [(*row[:3], *[0] * 5, *[None] * 3) for row in expected],
    )
    year_stats_df = (
        measure_columns(df, ["entity"])
        .where("ordinal = 1")
        .select("entity", "n_rows", "n_null", "max")
    )
    assert collect_sorted_rows(year_stats_df) == [
        (None, 1, 0, 2001.0),
        ("A", 2, 1, 2000.0),
    ]


@pytest.mark.parametrize(
    "rows", [MIXED_ROWS, MIXED_ROWS[1:], []], ids=["mixed", "infinite", "empty"]
)
def test_scanned_and_observed_metrics_produce_same_bundle(
    spark, out, monkeypatch, rows
):
    def write_and_read_bundle():
        with new_edition(spark, out) as edition:
            write_bundle(
                edition,
                frame(spark, MIXED_SCHEMA, rows),
                None,
                "parquet",
                ScriptFormat(),
            )
        return (
            edition.notes,
            Path(edition.path, DDL_PATH).read_text(),
            collect_sorted_rows(edition.read("dictionary")),
        )

    observed_bundle = write_and_read_bundle()
    monkeypatch.setattr(limits, "MAX_PLAIN_COLUMNS", 0)
    assert write_and_read_bundle() == observed_bundle


def test_documents_all_columns_of_5k_column_panel(spark, data, out):
    indices = range(5_000)
    keys = {"entity": ["A", "A"], "year": pa.array([2001, 2000], pa.int32())}
    add_table_file(
        data,
        "panel",
        pa.table(keys | {f"x{n}": [n * 1e5, NAN if n % 2 else -1] for n in indices}),
    )
    dictionary_df = documentation.data_dictionary(spark, str(data)).select(
        "column_name", "non_null_count"
    )
    assert get_physical_plan(dictionary_df).count("count(") < 20
    assert dict(dictionary_df.collect()) == {
        "year": 2,
        **{f"x{n}": 2 - n % 2 for n in indices},
    }

    latest_df = documentation.latest_key_statistics(spark, str(data))
    assert dict(latest_df.select("column_name", "value").collect()) == {
        f"x{n}": n * 1e5 for n in indices
    }
    column_defs = sorted(
        exports.infer_sql_schema(spark, str(data), out).collect(),
        key=lambda column: column.ordinal,
    )
    expected = [
        (f"DECIMAL({12 if n < 1_000 else 38},4)", "NULL" if n % 2 else "NOT NULL")
        for n in indices
    ]
    assert [column[2:] for column in column_defs[2:]] == expected

    bundle_df = exports.publish_bundle(spark, str(data), out).select(
        "column_name", "min"
    )
    assert dict(bundle_df.collect()) == {
        "year": 2000,
        **{f"x{n}": n * 1e5 if n % 2 else -1 for n in indices},
    }
