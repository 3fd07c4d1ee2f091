"""Tests for reading records across input splits, using synthetic and intentionally malformed files."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    setting,
    started_tasks,
)
from yearbook.errors import MissingInputError
from yearbook.plans.panel.validation import validate_panel_file
from yearbook.sources.records import (
    CSV_QUOTING,
    SQL_QUOTING,
    read_records,
    read_unnumbered_records,
    scan_lines,
)
from yearbook.sources.wide_csv import scan_csv
from yearbook.storage.editions import require_edition


@pytest.fixture
def tiny_splits(spark):
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", 700),
        setting(spark, "spark.sql.files.openCostInBytes", 0),
        setting(spark, "spark.sql.files.maxPartitionNum", 8),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 17),
    ):
        yield


def test_multi_split_read_matches_sequential_parser(spark, tmp_path, tiny_splits):
    rng = random.Random(1)
    field_values = [
        "",
        "1",
        '5" disk',
        '12"',
        '""',
        '"a,b"',
        '"say ""hi"""',
        '"two\nlines"',
        '"\r\n\n"',
        '",\n""\n,"',
        "é",
    ]
    lines = ["a,b,c", *(",".join(rng.choices(field_values, k=3)) for _ in range(1_500))]
    lines[700] = 'x,"' + "a,b,c\n" * 500 + '",y'
    text = "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
    (tmp_path / "file.csv").write_bytes(text.encode("utf-8-sig"))
    lines_df = scan_lines(spark, str(tmp_path / "file.csv"))
    assert (
        lines_df.select("_metadata.file_block_start").distinct().count() > 40
        and lines_df.rdd.getNumPartitions() > 4
    )

    table = scan_csv(spark, str(tmp_path / "file.csv"))
    header, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert table.names == header
    assert collect_sorted_rows(table.rows.select("record_no", "cells", "fault")) == [
        (*row, None) for row in enumerate(expected, 2)
    ]


def test_sql_splitting_respects_literals_quoted_identifiers_and_comments(
    spark, tmp_path, tiny_splits
):
    statements = [
        f'INSERT INTO "it\'s" VALUES (-{n}, \'";\n{"--\n" * n}\'\'\'); -- don\'t'
        for n in range(80)
    ]
    (tmp_path / "script.sql").write_text("\n".join(statements))
    records = read_records(scan_lines(spark, str(tmp_path)), SQL_QUOTING).rows
    assert collect_sorted_rows(records.select("record_no", "record")) == list(
        enumerate(statements, start=1)
    )


def test_open_quote_detection_short_circuits_on_first_match(
    spark, tmp_path, tiny_splits, monkeypatch
):
    (tmp_path / "script.sql").write_text("VALUES ('two\nlines');\n" * 500)
    lines_df = scan_lines(spark, str(tmp_path))
    reassembled_records = read_records(lines_df, SQL_QUOTING)
    monkeypatch.setattr(
        "yearbook.sources.records.read_records", lambda *_: reassembled_records
    )
    with started_tasks(spark) as n_tasks:
        result = read_unnumbered_records(lines_df, SQL_QUOTING)
    assert n_tasks() == 1 < lines_df.rdd.getNumPartitions()
    assert collect_sorted_rows(result) == [("VALUES ('two\nlines');",)] * 500


def test_detects_open_quote_in_last_split(spark, tmp_path, tiny_splits):
    statements = [*["VALUES ('one line');"] * 500, "VALUES ('two\nlines');"]
    (tmp_path / "script.sql").write_text("\n".join(statements))
    result = read_unnumbered_records(scan_lines(spark, str(tmp_path)), SQL_QUOTING)
    assert collect_sorted_rows(result) == [(statement,) for statement in statements]


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    (tmp_path / "file.csv").write_text('a,b\n1,"x,y"\n')
    assert "Exchange hash" not in get_physical_plan(scan_csv(spark, str(tmp_path)).rows)


def test_unclosed_quote_exceeding_max_record_size_raises(spark, tmp_path):
    (tmp_path / "file.csv").write_text('a\n"open\n' + "1\n" * 100)
    with pytest.raises(PySparkException, match="Record 2 of .* never closed"):
        read_records(
            scan_lines(spark, str(tmp_path)), CSV_QUOTING, max_record_bytes=100
        ).rows.collect()


def test_unions_files_by_column_name_and_reports_corrupt_records(spark, tmp_path):
    contents = {
        "1.csv": "year,a,a\n1,2,3\n4\n",
        "2.csv": 'b,year,Year\n5,6,7,8\n9,"cut\noff',
        "3.csv": "year,a,a",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    table = scan_csv(spark, str(tmp_path))
    assert table.names == ["year", "a", "a_", "b", "Year_"]
    assert_same_rows(
        table.typed(dict.fromkeys(table.names, "int")),
        [
            (1, 2, 3, None, None),
            (4, *[None] * 4),
            (6, None, None, 5, 7),
            (None, None, None, 9, None),
        ],
    )
    assert_same_rows(
        table.corrupt_records().drop("file_path"),
        [
            (3, "too_few_cells", "4"),
            (2, "too_many_cells", "5,6,7,8"),
            (3, "unclosed_quote", '9,"cut\noff'),
        ],
    )


def test_panel_file_validation_matches_hand_computed_results(spark, tmp_path, out):
    lines = [
        "entity,year,total_population,literacy_rate,flag,padded,long,none",
        f'NA,1949,-5,"NA",TRUE, 1,{10**18},',
        "NA,1949,+7,,false,2,1,null",
        ',2026,200000001,100.5,N/A,"3\n",1,NaN',
    ]
    (tmp_path / "panel.csv").write_text("\n".join(lines))
    assert_same_rows(
        validate_panel_file(spark, str(tmp_path / "panel.csv"), out),
        [
            ("entity", 1, "string", 3, None, None, 0, 0),
            ("year", 2, "bigint", 3, 1949.0, 2026.0, 1, 2),
            ("total_population", 3, "bigint", 3, -5.0, 200_000_001.0, 1, 1),
            ("literacy_rate", 4, "double", 1, 100.5, 100.5, 1, 1),
            ("flag", 5, "boolean", 2, None, None, 0, 1),
            ("padded", 6, "string", 3, None, None, 0, 0),
            ("long", 7, "double", 3, 1.0, 1e18, 0, 0),
            ("none", 8, "double", 0, None, None, 0, 2),
        ],
    )
    summary = require_edition(spark, f"{out}/summary")
    assert collect_sorted_rows(
        summary.read("reports").select("entity", "n_issues", "n_warnings")
    ) == [("", 1, 4), ("NA", 2, 3)]
    assert collect_sorted_rows(
        summary.read("latest_year_preview").select("year", "flag")
    ) == [(1949, 0), (1949, 1), (2026, None)]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            "year,literacy_rate\n2020Q1,high\n2020Q1,5",
            [("literacy_rate", "string", 0), ("year", "string", 1)],
        ),
        (
            "entity,gdp_per_capita_usd\nA,-1\nA,-1",
            [("entity", "string", 0), ("gdp_per_capita_usd", "bigint", 1)],
        ),
        ("entity,year\n", [("entity", "string", 0), ("year", "string", 0)]),
        ("entity\nA\n", [("entity", "string", 0)]),
    ],
)
def test_skips_checks_for_missing_columns(spark, tmp_path, out, content, expected):
    (tmp_path / "panel.csv").write_text(content)
    result = validate_panel_file(spark, str(tmp_path / "panel.csv"), out)
    assert (
        collect_sorted_rows(result.select("column_name", "inferred_type", "n_issues"))
        == expected
    )


def test_missing_or_empty_file_raises(spark, tmp_path, out):
    with pytest.raises(MissingInputError, match="no CSV file"):
        validate_panel_file(spark, str(tmp_path / "panel.csv"), out)
    (tmp_path / "panel.csv").write_text("\n")
    with pytest.raises(MissingInputError, match="no header"):
        validate_panel_file(spark, str(tmp_path / "panel.csv"), out)
