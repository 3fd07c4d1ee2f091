"""Tests that skew-aware operators match their standard equivalents and distribute work across partitions."""

import random
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    setting,
)
from yearbook import limits
from yearbook.errors import TooLargeError
from yearbook.operators.history import cell_versions
from yearbook.operators.ordering import (
    number_rows,
    number_rows_in_groups,
    rank_descending,
    sort_rows,
)
from yearbook.operators.quantiles import describe
from yearbook.operators.skew import GROUP_LIMIT_SETTING, lookup_join, salted_join

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_salted_join_splits_every_hot_key(spark):
    left_df = spark.range(3_000 * 24).selectExpr("id % 3000 AS key", "id AS a")
    joined_df = salted_join(
        [left_df, spark.range(3_000).selectExpr("id AS key")], ["key"]
    )
    partitions_per_key = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert tuple(
        partitions_per_key.selectExpr("count(1)", "min(count) > 1").first()
    ) == (3_000, True)


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_broadcast_and_salted_lookup_joins_match_standard_join(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = frame(spark, "key string", [(key,) for key in [*"aaaaaaaaabc", None]])
    lookup_df = frame(spark, "key string, v int", [("a", 1), ("b", 2), ("z", 3)])
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "left"), df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["full", "left", "inner"])
def test_salted_join_matches_standard_join(spark, how):
    sizes = {
        "a": (30, 2, 1),
        "b": (1, 20, 0),
        "c": (0, 2, 9),
        "d": (1, 1, 1),
        "e": (0, 0, 1),
        None: (5, 5, 0),
    }
    dfs = [
        frame(
            spark,
            f"key string, v{side} int",
            [(key, n % 4) for key in sizes for n in range(sizes[key][side])],
        )
        for side in range(3)
    ]
    expected_df = reduce(lambda left, right: left.join(right, "key", how), dfs)
    assert_same_rows(salted_join(dfs, ["key"], how), expected_df)


def test_salted_join_handles_mixed_int_and_long_keys(spark):
    left_df = spark.range(40).selectExpr("int(id % 2) AS key", "id AS a")
    right_df = spark.range(3).selectExpr("id AS key", "id AS b")
    assert_same_rows(
        salted_join([left_df, right_df], ["key"]), left_df.join(right_df, "key", "full")
    )


def test_joins_and_sorts_distribute_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 3_200, 1, 32).selectExpr(
        "'A' AS entity", "2000 AS year"
    )
    right_df = frame(spark, "entity string, year int, v int", [("A", 2000, 1)])
    assert (
        max_partition_rows(salted_join([duplicates_df, right_df], ["entity", "year"]))
        < 1_200
    )
    assert max_partition_rows(sort_rows(duplicates_df).checkpoint()) < 1_200


def test_salted_join_distributes_fanout_from_single_input_partition(spark):
    duplicates_df = spark.range(0, 2_000, 1, 1).selectExpr("'A' AS entity", "1.0 AS a")
    right_df = spark.range(0, 1_000, 1, 1).selectExpr("'A' AS entity", "id AS b")
    with (
        setting(spark, GROUP_LIMIT_SETTING, 20_000),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", True),
    ):
        partition_sizes = (
            salted_join([duplicates_df, right_df], ["entity"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(size for _, size in partition_sizes) == 2_000_000
    assert max(size for _, size in partition_sizes) < 500_000


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).choices([None, *range(20), *[7] * 20], k=500)
    numbered_rows = collect_sorted_rows(
        number_rows(frame(spark, "v int", [(v,) for v in values]), ["v"], "id").select(
            "id", "v"
        )
    )
    assert numbered_rows == list(
        enumerate(sorted(values, key=lambda v: -1 if v is None else v), start=1)
    )
    assert number_rows(frame(spark, "v int", []), ["v"], "id").count() == 0


def test_group_row_numbers_are_consistent_within_and_across_partitions(spark):
    rng = random.Random(5)
    sizes = {
        None: 90,
        "a": 1,
        "b": 3,
        "hot": 400,
        **{f"small{n}": n for n in range(20)},
    }
    groups = {
        name: sorted(rng.choices([7, 7, rng.random(), 9], k=size))
        for name, size in sizes.items()
    }
    df = frame(
        spark,
        "g string, v double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    numbered_df = number_rows_in_groups(df.repartition(16), ["g"], ["v"])
    assert_same_rows(
        numbered_df,
        [
            (g, v, n, len(values))
            for g, values in groups.items()
            for n, v in enumerate(values)
        ],
    )
    assert max_partition_rows(numbered_df.where("g = 'hot'").checkpoint()) < 200
    assert "Join" not in get_physical_plan(numbered_df)
    assert number_rows_in_groups(df.limit(0), ["g"], ["v"]).collect() == []


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_ranks_are_correct_for_ties_across_partitions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), rng.choice([1.0, 1.0, 0.0, -0.0, rng.random()]))
        for _ in range(200)
    ]
    rows += [("small", 1.0), ("small", 1.0), ("small", 0.5)]
    df = frame(spark, "g string, v double", rows)
    expected = [
        (
            group,
            value,
            1 + sum(g == group and v > value for g, v in rows),
            sum(g == group for g, _ in rows),
        )
        for group, value in rows
    ]
    assert_same_rows(rank_descending(df, ["g"], "v"), expected)


def test_quartiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.choice([-1, 1], 501) * 10 ** rng.uniform(-30, 30, 501),
        "narrow": 1 + rng.integers(0, 1_000, 402) * 2.0**-52,
        "clustered": np.concatenate([100 + rng.uniform(0, 1e-7, 300), [101.0]]),
        "tied": np.array([0.0] * 90 + [-0.0] * 10 + [-1.0, 5.0] * 20),
        "four": np.array([1.0, 2.0, 3.0, 10.0]),
        None: np.arange(10.0),
    }
    rows = [
        (name, float(value))
        for name, values in groups.items()
        for value in [*values, NAN, INF]
    ]
    df = frame(
        spark,
        "g string, v double",
        [*rows, ("one", 7.0), ("none", None), *[("flat", 1e9 / 7)] * 49],
    )
    expected = [
        (
            name,
            "v",
            len(xs),
            xs.mean(),
            xs.std(ddof=1),
            *np.quantile(xs, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, xs in groups.items()
    ]
    expected += [("one", "v", 1, 7.0, None, *[7.0] * 5), ("none", "v", 0, *[None] * 7)]
    expected += [("flat", "v", 49, 1e9 / 7, 0.0, *[1e9 / 7] * 5)]
    result = collect_sorted_rows(describe(df, ["g"], ["v"]))
    assert_same_rows(result, expected, abs_tol=1e-14)
    medians = {row[0]: row[7] for row in result}
    assert medians["clustered"] == np.median(groups["clustered"])


def test_cell_versions_handles_frequently_refreshed_cell(spark):
    values = random.Random(4).choices([1.0, 2.0], k=60)
    rows = [("A", 2000, "X", value, at(day)) for day, value in enumerate(values)]
    start_days = [
        day for day, value in enumerate(values) if day == 0 or value != values[day - 1]
    ]
    end_times = [*map(at, start_days[1:]), None]
    expected = [
        ("A", "X", 2000, n + 1, values[day], at(day), end_times[n])
        for n, day in enumerate(start_days)
    ]
    df = frame(spark, "observations", [*rows, *rows, ("B", 2000, "X", 5.0, at())])
    assert_same_rows(
        cell_versions(df), [*expected, ("B", "X", 2000, 1, 5.0, at(), None)]
    )


@pytest.mark.parametrize("limit", [0, 8, 1_000])
def test_cell_versions_handles_null_keys_and_duplicates_at_any_skew_threshold(
    spark, limit
):
    observations = [
        (1.0, None),
        (2.0, None),
        (2.0, at(0)),
        (0.5, at(0)),
        (3.0, at(0, 5)),
        (NAN, at(1)),
        (2.0, at(2)),
    ]
    expected_versions = [
        (1, 2.0, None, at(0, 5)),
        (2, 3.0, at(0, 5), at(2)),
        (3, 2.0, at(2), None),
    ]
    copies_by_key = {
        ("A", "X", 2000): 1,
        (None, "X", 2000): 2,
        ("A", None, None): 2,
        (None, None, 2000): 1,
        ("", "", 0): 3,
    }
    rows = [
        (entity, year, code, *row)
        for (entity, code, year), n in copies_by_key.items()
        for row in observations * n
    ]
    df = frame(
        spark,
        "observations",
        [*rows, ("B", 2000, "X", None, at()), ("B", 2001, "X", INF, at())],
    )
    with setting(spark, GROUP_LIMIT_SETTING, limit):
        assert_same_rows(
            cell_versions(df),
            [
                (*key, *version)
                for key in copies_by_key
                for version in expected_versions
            ],
        )
        assert cell_versions(df.limit(0)).collect() == []


def test_cell_versions_distributes_hot_key_across_partitions(spark):
    columns = ["'A' AS entity", "2000 AS year", "'X' AS code", "double(id) AS value"]
    observations_df = spark.range(2_400).selectExpr(
        *columns, "timestamp_seconds(id * 3600) AS fetched_at"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert max_partition_rows(cell_versions(observations_df)) < 800


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(limits.collect_with_limit(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError, match="more than 5 rows"):
        limits.collect_with_limit(spark.range(6), 5, "rows")
