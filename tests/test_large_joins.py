"""Tests for joins too large to broadcast and for high-cardinality pivots."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    INF,
    NAN,
    add_table_file,
    assert_same_rows,
    at,
    with_row_counter,
    get_data_dir,
    frame,
    get_physical_plan,
)
from yearbook import limits
from yearbook.operators import bloom, reshape
from yearbook.operators.assembly import assemble_panel
from yearbook.operators.selection import filter_requested
from yearbook.plans.assembly.wide_sources import merge_stored_sources
from yearbook.sources.tables import load_table
from yearbook.standards import STAGED_RUN
from yearbook.storage.editions import require_edition

DATASETS = ("main", "population", "housing")
SOURCE_SCHEMA = "entity string, year int, x double"


def add_sources(data_dir, make_rows):
    for n, dataset in enumerate(DATASETS):
        add_table_file(data_dir, f"source_{dataset}", make_rows(n), SOURCE_SCHEMA)


def reference_panel(spark, data_dir):
    return assemble_panel(
        {name: load_table(spark, str(data_dir), f"source_{name}") for name in DATASETS},
        STAGED_RUN,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    probe_df = spark.range(3_000_000).selectExpr(
        "string(id div 7) AS entity", "int(id % 7) AS code", "id"
    )
    build_df = probe_df.where("id % 5 = 0").selectExpr("entity", "bigint(code)")
    filtered_df = bloom.probable_matches(
        probe_df, build_df, ["entity", "code"], 600_000
    )
    n_matches, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 5 = 0)", "count_if(id % 5 > 0)"
    ).first()
    assert n_matches == 600_000 and n_false_positives < 0.01 * 2_400_000
    assert len(
        re.findall(r"\bExchange ", get_physical_plan(filtered_df))
    ) == 1 and "Python" not in get_physical_plan(filtered_df)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 10)
    assert (
        bloom.probable_matches(probe_df, build_df, ["entity", "code"], 600_000)
        is probe_df
    )


def test_observations_are_scanned_once_when_requests_exceed_broadcast_limit(
    spark, monkeypatch, tiny_tasks
):
    observations_df, requests_df = (
        load_table(spark, get_data_dir("sf0.001"), name)
        for name in ("observations", "series_requests")
    )
    expected_df = filter_requested(observations_df, requests_df, 2025)
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", 0)
    instrumented_df, rows_read = with_row_counter(observations_df)
    assert_same_rows(filter_requested(instrumented_df, requests_df, 2025), expected_df)
    assert rows_read.value == observations_df.count()


def test_bucketed_merge_avoids_shuffle_and_rewrites_only_changed_sources(
    spark, data, out
):
    add_sources(
        data,
        lambda n: [
            (f"E{e}", year, e + n / 2)
            for e in range(n, 9 + n)
            for year in range(1958 + n, 1964)
        ],
    )
    tables_before = spark.catalog.listTables()
    merged_df = merge_stored_sources(spark, str(data), out, n_buckets=3)
    assert_same_rows(merged_df, reference_panel(spark, data))
    assert "Exchange" not in get_physical_plan(
        merged_df
    ) and "Bucketed: true" in get_physical_plan(merged_df)

    editions_before = [
        require_edition(spark, f"{out}/stored/{dataset}").name for dataset in DATASETS
    ]
    add_table_file(data, "source_housing", [("new", 2000, 1.0)], SOURCE_SCHEMA)
    assert_same_rows(
        merge_stored_sources(spark, str(data), out, n_buckets=3),
        reference_panel(spark, data),
    )
    editions_after = [
        require_edition(spark, f"{out}/stored/{dataset}").name for dataset in DATASETS
    ]
    assert [old == new for old, new in zip(editions_before, editions_after)] == [
        True,
        True,
        False,
    ]
    assert spark.catalog.listTables() == tables_before


def test_bucketed_merge_fans_out_duplicate_keys_and_handles_skew(
    spark, data, out, tiny_tasks
):
    edge_case_rows = [(None, 2000, 1.0), ("A", None, 2.0), ("B", 2000, NAN)]
    add_sources(
        data,
        lambda n: [
            *edge_case_rows,
            *[("A", 2000, float(k % 3)) for k in range(9 // (n + 1))],
            *[("C", 1, 0.0)] * n,
        ],
    )
    assert_same_rows(
        merge_stored_sources(spark, str(data), out, n_buckets=2),
        reference_panel(spark, data),
    )


def test_high_cardinality_pivot_uses_one_aggregate_per_cell(spark):
    code_to_column = {f"code{n}": f"name.{n}" for n in range(2_000)}
    rows = [
        ("A", 2000 + n % 2, f"code{n}", float(n + day), at(day))
        for n in range(1, 2_005)
        for day in (0, 1)
    ]
    wide_df = reshape.widen_latest(frame(spark, "observations", rows), code_to_column)
    assert wide_df.columns == ["entity", "year", *code_to_column.values()]
    assert get_physical_plan(wide_df).count("max(") == 2
    expected = [
        (
            "A",
            2000 + parity,
            *(n + 1.0 if n and n % 2 == parity else None for n in range(2_000)),
        )
        for parity in (0, 1)
    ]
    assert_same_rows(wide_df.collect(), expected)


def test_pivot_strategies_return_same_results(spark, monkeypatch):
    rng = random.Random(1)
    code_to_column = {"c": "third", "a": "first", "absent": "none", "b": "cells"}
    choices = (
        "AB",
        range(1990, 2000),
        "abcd",
        [None, NAN, INF, 1.0, 1.0, 2.0],
        [at(0), at(1)],
    )
    observations_df = frame(
        spark, "observations", [tuple(map(rng.choice, choices)) for _ in range(70)]
    )
    pivot_fns = [
        reshape.widen_latest,
        reshape.widen_with_conflicts,
        lambda *args: reshape.pivot_wide(*args, "avg"),
    ]
    expected_dfs = [pivot_fn(observations_df, code_to_column) for pivot_fn in pivot_fns]
    monkeypatch.setattr(reshape, "MAX_CONDITIONS", 0)
    for pivot_fn, expected_df in zip(pivot_fns, expected_dfs):
        assert pivot_fn(observations_df, code_to_column).dtypes == expected_df.dtypes
        assert_same_rows(pivot_fn(observations_df, code_to_column), expected_df)
    with pytest.raises(
        PySparkException, match="Several values of (first|cells|third) for"
    ):
        reshape.pivot_wide(observations_df, code_to_column).collect()
