"""Distributed sorting, row numbering and ranking that avoid sending a whole table or large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.sql_text import quote
from yearbook.limits import broadcast_if_small
from yearbook.operators.skew import get_max_group_rows
from yearbook.standards import KEYS
from yearbook.storage.workspace import materialize

# `monotonically_increasing_id` equals the partition ID times this value, plus the row's offset in the partition.
IDS_PER_PARTITION = 1 << 33


def sort_rows(df: DataFrame, order_by: Sequence[Column | str] = KEYS) -> DataFrame:
    """Sort a DataFrame, by default by entity and year.

    Ties are broken by source partition ID so that a skewed key is spread across several tasks.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def first_rows(df: DataFrame, n: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Return the first `n` rows, ordered by `keys` and then all other columns, with a 1-based `row_no`."""
    order_by = [quote(name) for name in dict.fromkeys([*keys, *df.columns])]
    row_no = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_no.alias("row_no"), "*")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with consecutive 1-based row numbers, ordered by `order_by`.

    Rows are numbered within each sorted partition, then offset by the sizes of the preceding
    partitions. Checkpointing keeps the numbering stable, so a task retry cannot assign duplicate IDs.
    """
    helper_cols = {
        "_part": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(sort_rows(df, order_by).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += size
    row_number = F.expr(
        f"_id + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return sorted_df.withColumn(output_col, row_number).drop(*helper_cols)


def number_rows_in_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, the row's 0-based position in its group by `order_by`, and `group_size`. Group keys may be null.

    One range sort makes each group contiguous. Groups within a single partition are numbered with a window. Groups that
    span partitions, however large, are numbered in place from a few per-partition offsets, without a join.
    """
    sorted_df = materialize(
        sort_rows(df, [*map(quote, group_cols), *order_by]).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    head_rows, head_start, head_size, tail_start, tail_size = map(
        _lookup_by_partition, _cross_partition_groups(sorted_df, group_cols)
    )
    row_offset = f"(_id % {IDS_PER_PARTITION})"
    columns = list(map(quote, df.columns))
    in_head = f"{row_offset} < {head_rows}"
    spans_partitions = f"{row_offset} < {head_rows} OR {row_offset} >= {tail_start}"
    window = f"OVER (PARTITION BY {', '.join(map(quote, group_cols))})"
    within_partition_df = sorted_df.where(f"NOT ({spans_partitions})").selectExpr(
        *columns,
        f"_id - min(_id) {window} AS place",
        f"count(1) {window} AS group_size",
    )
    cross_partition_df = sorted_df.where(spans_partitions).selectExpr(
        *columns,
        f"if({in_head}, {row_offset} + {head_start}, {row_offset} - {tail_start}) AS place",
        f"if({in_head}, {head_size}, {tail_size}) AS group_size",
    )
    return within_partition_df.union(cross_partition_df)


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `rank` (1 plus the number of larger values in the row's group) and `group_size`.

    The rank is derived from the first row numbers of the group and of the row's value, so no group or
    set of ties has to fit in one task. Group keys and values must not be null.
    """
    group_cols = list(group_cols)
    tie_keys = [*group_cols, value_col]
    block_size = get_max_group_rows(df.sparkSession)
    numbered_df = number_rows(df, [*group_cols, F.desc(value_col)], "_place")
    group_stats = materialize(
        numbered_df.groupBy(*group_cols).agg(
            F.min("_place").alias("_group_start"), F.count("*").alias("group_size")
        )
    )
    n_groups, n_rows = group_stats.agg(
        F.count("*"), F.coalesce(F.sum("group_size"), F.lit(0))
    ).first()

    # A window finds each value's first row number within a block of rows. Only a block's first
    # value can start in an earlier block, so only those few values need a cross-block lookup.
    n_blocks = n_rows // block_size + 1
    boundary_values = numbered_df.where(F.col("_place") % block_size == 0).select(
        *tie_keys
    )
    boundary_value_starts = (
        numbered_df.join(
            broadcast_if_small(boundary_values, n_blocks), tie_keys, "left_semi"
        )
        .groupBy(*tie_keys)
        .agg(F.min("_place").alias("_early_start"))
    )
    start_in_block = F.min("_place").over(
        Window.partitionBy(F.expr(f"_place div {block_size}"), *tie_keys)
    )
    return (
        numbered_df.join(
            broadcast_if_small(boundary_value_starts, n_blocks), tie_keys, "left"
        )
        .join(broadcast_if_small(group_stats, n_groups), group_cols)
        .withColumn(
            "rank",
            F.coalesce("_early_start", start_in_block) - F.col("_group_start") + 1,
        )
        .selectExpr(*map(quote, df.columns), "rank", "group_size")
    )


def _cross_partition_groups(
    sorted_df: DataFrame, group_cols: Sequence[str]
) -> list[tuple[int, ...]]:
    """Return five sequences, indexed by partition ID, that describe the groups crossing partition boundaries.

    The first three describe the partition's *head*, the rows of a group continued from an earlier partition: their
    count, the first row's position in the group, and the group size. The last two describe its *tail*, a group that
    starts here and continues into a later partition: its starting row offset and the group size.
    """
    partition_id = F.expr(f"_id div {IDS_PER_PARTITION}")
    range_aggs = [
        F.min("_id").alias("_first"),
        F.max("_id").alias("_last"),
        F.count("*").alias("_size"),
    ]
    group_ranges, partition_ranges = (
        sorted_df.groupBy(*keys).agg(*range_aggs).select("_first", "_last", "_size")
        for keys in (map(quote, group_cols), [partition_id])
    )
    cross_partition_ranges = group_ranges.where(
        f"_first div {IDS_PER_PARTITION} < _last div {IDS_PER_PARTITION}"
    )
    # Each of these groups crosses a partition boundary, so at most two rows per partition are collected.
    ranges = [
        (*divmod(first_id, IDS_PER_PARTITION), last_id // IDS_PER_PARTITION, size)
        for first_id, last_id, size in cross_partition_ranges.union(
            partition_ranges
        ).collect()
    ]
    partition_sizes = {
        first_partition: size
        for first_partition, _, last_partition, size in ranges
        if first_partition == last_partition
    }
    heads = [(0, 0, 0)] * (max(partition_sizes, default=0) + 1)
    tails = [(IDS_PER_PARTITION, 0)] * len(heads)
    for first_partition, start_offset, last_partition, size in ranges:
        n_preceding = partition_sizes[first_partition] - start_offset
        for partition in range(first_partition + 1, last_partition + 1):
            tails[first_partition] = (start_offset, size)
            heads[partition] = (size - n_preceding, n_preceding, size)
            n_preceding += partition_sizes.get(partition, 0)
    return [*zip(*heads), *zip(*tails)]


def _lookup_by_partition(numbers: Sequence[int]) -> str:
    """Build SQL that indexes `numbers` by a row's partition ID. The list is one string literal, which Spark parses once."""
    return f"cast(split('{','.join(map(str, numbers))}', ',') AS array<bigint>)[int(_id div {IDS_PER_PARTITION})]"
