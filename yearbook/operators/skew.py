"""Hot key detection and skew-aware joins.

Aggregations need no skew handling, since Spark partially aggregates before the shuffle. Joins and searches
within a group do need it, because they process the entire group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook import limits
from yearbook.functions.sql_text import quote
from yearbook.operators.bloom import probable_matches
from yearbook.storage.workspace import materialize_with_count, materialize_as_parquet

GROUP_LIMIT_SETTING = "spark.yearbook.maxGroupRows"

_DEFAULT_GROUP_LIMIT = 100_000
# A join key containing a null never matches, so its rows are split across salts on every side and never replicated.
_ALL_SIDES = -1


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `df` to a narrow lookup table with unique keys, handling key skew in `df`.

    The lookup table is counted and, if small enough, broadcast to avoid shuffling `df`. Otherwise the join is salted.
    Before a salted inner join, `df` is scanned once with a Bloom filter so only probable matches are materialized and shuffled.
    """
    lookup_df, n_rows = materialize_with_count(lookup_df)
    if n_rows <= limits.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if how == "inner":
        df = materialize_as_parquet(probable_matches(df, lookup_df, keys, n_rows))
    return salted_join([df, lookup_df], keys, how)


def co_located_join(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join tables bucketed identically by `keys`. Only hot keys are shuffled, using `salted_join`.

    Spark loses the bucket partitioning after a full outer join but preserves it after a left join. Each table is
    therefore left-joined onto the distinct keys of all tables, which are also computed per bucket.
    """
    keys, has_null_key = list(keys), " OR ".join(f"{key} IS NULL" for key in keys)
    bucketed_dfs = [df.where(f"NOT ({has_null_key})") for df in dfs]
    dfs_to_union = [df.where(has_null_key) for df in dfs]
    hot_keys, n_hot_keys = materialize_with_count(
        _find_hot_keys(bucketed_dfs, keys).select("_key.*")
    )
    if n_hot_keys:
        hot_keys = limits.broadcast_if_small(hot_keys, n_hot_keys)
        dfs_to_union.append(
            salted_join([df.join(hot_keys, keys, "semi") for df in bucketed_dfs], keys)
        )
        bucketed_dfs = [df.join(hot_keys, keys, "anti") for df in bucketed_dfs]
    all_keys = reduce(
        DataFrame.union, [df.select(keys) for df in bucketed_dfs]
    ).distinct()
    joined = reduce(
        lambda left, right: left.join(right.hint("merge"), keys, "left"),
        bucketed_dfs,
        all_keys,
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        dfs_to_union,
        joined,
    )


def salted_join(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join DataFrames from left to right, salting each hot key to spread it over as many tasks as needed.

    For each hot key, the side with the most rows is the *leader*. Its rows are split across the key's salts,
    and rows from the other sides are replicated to every salt. Adaptive query execution cannot do this for a
    full outer join or a join directly after an aggregation. The result is the same as an unsalted join.
    """
    keys = list(keys)
    hot_keys, n_hot_keys = (
        materialize_with_count(_find_hot_keys(dfs, keys)) if len(dfs) > 1 else (None, 0)
    )
    if not n_hot_keys:
        return reduce(lambda left, right: left.join(right, keys, how), dfs)
    salted_dfs = [
        _add_salt(df, side, limits.broadcast_if_small(hot_keys, n_hot_keys), keys)
        for side, df in enumerate(dfs)
    ]
    joined = reduce(
        lambda left, right: left.join(right, [*keys, "_salt"], how), salted_dfs
    )
    count_cols = [f"_copies_{side}" for side in range(len(dfs))]
    # Rows with no count belong to a salt that received no leader rows, so the explode drops them.
    repeat_expr = F.explode(F.array_repeat(F.lit(True), F.coalesce(*count_cols)))
    return joined.withColumn("_repeat", repeat_expr).drop(
        "_salt", "_repeat", *count_cols
    )


def _find_hot_keys(dfs: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    """Return each `_key` whose joined row count exceeds the limit, with its `_leader` and `_n_salts`."""
    unioned = reduce(
        DataFrame.union,
        [df.selectExpr(*keys, f"{side} AS side") for side, df in enumerate(dfs)],
    )
    counts_sql = ", ".join(f"count_if(side = {side})" for side in range(len(dfs)))
    join_size_sql = " * ".join(
        f"double(greatest(counts[{side}], 1))" for side in range(len(dfs))
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    max_rows = get_max_group_rows(unioned.sparkSession)
    return (
        unioned.groupBy(*keys)
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .where(f"{join_size_sql} > {max_rows}")
        .selectExpr(
            f"struct({', '.join(keys)}) AS _key",
            f"if({has_null_key}, {_ALL_SIDES}, array_position(counts, array_max(counts)) - 1) AS _leader",
            f"least(ceil({join_size_sql} / {max_rows}), array_max(counts)) AS _n_salts",
        )
    )


def _add_salt(
    df: DataFrame, side: int, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Add `_salt` and `_copies_<side>`, the number of input rows represented (null if replicated to all salts).

    Duplicate rows have no identifier that is stable across task retries, so the leader's duplicates are
    aggregated into one row and a count, and that count is split across salts.
    """
    columns = list(map(quote, df.columns))
    tagged = df.join(
        hot_keys,
        F.struct(*keys).cast(hot_keys.schema["_key"].dataType) == F.col("_key"),
        "left",
    )
    is_leader = f"_leader IN ({side}, {_ALL_SIDES})"
    leader_rows = (
        tagged.where(is_leader)
        .groupBy(*columns, "_n_salts")
        .agg(
            F.expr("count(1) AS _count"),
            F.expr("least(count(1), _n_salts) AS _n_shares"),
        )
        .withColumn("_share", F.expr("explode(sequence(0, _n_shares - 1))"))
        .selectExpr(
            *columns,
            f"(pmod(xxhash64({', '.join(columns)}), _n_salts) + _share) % _n_salts AS _salt",
            f"int((_count + _share) div _n_shares) AS _copies_{side}",
        )
    )
    other_rows = tagged.where(f"({is_leader}) IS NOT TRUE").selectExpr(
        *columns,
        "explode(sequence(0, coalesce(_n_salts, 1) - 1))",
        "if(_leader IS NULL, 1, NULL)",
    )
    # An explicit partition count stops Spark from coalescing small partitions before the join fans out.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return leader_rows.union(other_rows).repartition(n_partitions, *keys, "_salt")
