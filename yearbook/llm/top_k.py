"""Exact top-k maximum inner product search, based on FEXIPRO (Li et al. 2017).

Items are sorted by descending norm and searched in rounds (waves), each much larger than all earlier ones combined.
After a round, a query's k-th best score becomes its pruning threshold (the `floor` column). Each round is split into
blocks, and a query is routed only to blocks whose maximum norm could still reach its threshold. A block is replicated
only as often as its queries require, and the search stops at the first round in which every block is pruned.
`norm_scan` prunes further within each block pair. Only the rotation matrix is broadcast, no task holds more than two
blocks, and each round's result is materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import IntegralType

from yearbook.errors import TooLargeError
from yearbook.functions.sql_text import array_literal
from yearbook.functions.values import prevent_inlining, is_finite
from yearbook.llm import norm_scan
from yearbook.llm.expressions import double_array
from yearbook.operators.ordering import number_rows
from yearbook.storage.workspace import materialize, materialize_as_parquet

# Maximum number of vector components in a query or item block.
BLOCK_CELLS = 1 << 22
# Maximum number of matches per query block. Limits the block size for low-dimensional vectors or a large k.
BLOCK_MATCHES = 1 << 21
FIRST_ROUND_SIZE = 4096

_ROUND_GROWTH_FACTOR = 16
# The head is the smallest set of leading principal axes that captures this fraction of the total squared norm.
_HEAD_ENERGY = 0.9
# Rotate at most this many dimensions, which caps the rotation matrix at 8 MB.
_MAX_ROTATED_DIMS = 1024
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


@dataclass(frozen=True)
class _BlockSearch:
    """Per-task search of one query block against one item block."""

    k: int
    skip_own_id: bool
    width: int
    axes: np.ndarray
    head_width: int

    def matches(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        if not (queries.num_rows and items.num_rows):
            return pa.table({})
        query_vectors = self._vectors(queries)
        item_vectors = self._vectors(items.sort_by("place"))
        hits = norm_scan.search(
            query_vectors,
            item_vectors,
            queries["floor"].to_numpy(),
            self.k,
            self.skip_own_id,
        )
        query_keys = queries.select(["query_no", "id"]).take(hits.queries)
        return pa.table(
            [*query_keys.columns, hits.ids, hits.scores],
            ["query_no", "query_id", "item_id", "score"],
        )

    def _vectors(self, block: pa.Table) -> norm_scan.Vectors:
        values = _to_matrix(block["vector"].combine_chunks(), self.width)
        return norm_scan.rotate(
            block["id"].to_numpy(), values, self.axes, self.head_width
        )


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`, computed as a double. Null or non-finite values become null."""
    return F.transform(
        vector, lambda x: F.when(is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_cells: int = BLOCK_CELLS,
    first_wave: int = FIRST_ROUND_SIZE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to `k` top-scoring items per query row as `query_id`, `rank` (1-based), `item_id` and `score`.

    Ids are integers, and ties go to the smaller id. Integer vectors give exact `bigint` scores and all others give
    doubles; norms large enough to overflow the score type raise an error. `skip_own_id` excludes items with the same
    id as the query. Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors with
    fewer dimensions, including empty ones, are zero-padded. Neither items nor queries are deduplicated.
    Other columns are ignored, and the result is empty if either input is empty.
    `block_cells` and `first_wave` (the size of the first round) only affect performance, never the result.
    """
    if min(k, block_cells, first_wave) < 1:
        raise ValueError("k, the block size and the first wave must be at least 1.")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, items)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, items = (
        _valid_vectors(df, id_col, vector_col, score_type) for df in (queries, items)
    )
    query_stats, item_stats = _measure(queries, items)
    match_schema = (
        f"query_no bigint, query_id bigint, item_id bigint, score {score_type}"
    )
    top_k = items.sparkSession.createDataFrame([], f"{match_schema}, rank int").limit(0)
    if query_stats and item_stats:
        width = max(query_stats["width"], item_stats["width"], 1)
        downcast = F.col("vector").cast(
            f"array<{_component_type(score_type, query_stats, item_stats)}>"
        )
        queries = materialize(
            queries.withColumns(
                {"vector": downcast, "query_no": F.monotonically_increasing_id()}
            )
        )
        items = number_rows(
            items.withColumn("vector", downcast),
            [F.desc("length"), F.hash("vector"), "id"],
            "place",
        )
        search = _BlockSearch(
            k,
            skip_own_id,
            width,
            *_principal_axes(items, min(width, _MAX_ROTATED_DIMS)),
        )
        block_rows = max(min(block_cells // width, BLOCK_MATCHES // k), 1)
        for wave in _round_ranges(item_stats["n_rows"], first_wave):
            thresholds = top_k.where(F.col("rank") == k).select(
                "query_no", F.col("score").cast("double").alias("floor")
            )
            bounded_queries = queries.join(thresholds, "query_no", "left").fillna(
                -math.inf, ["floor"]
            )
            block_pairs = _pair_blocks(
                bounded_queries, query_stats["n_rows"], items, wave, block_rows
            )
            if block_pairs is None:
                break
            round_matches = block_pairs.applyInArrow(
                lambda left, right: search.matches(left, right), match_schema
            )
            top_k = materialize_as_parquet(
                _rank_top_k(top_k.drop("rank").union(round_matches), k)
            )
    return top_k.select("query_id", "rank", "item_id", "score")


def _valid_vectors(
    table: DataFrame, id_col: str, vector_col: str, score_type: str
) -> DataFrame:
    """Return `id`, `vector` and `length` (the L2 norm) for rows with a non-null id and a finite vector."""
    vector = prevent_inlining(F.col(vector_col).cast(f"array<{score_type}>"))
    df = table.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.where(
        F.isnotnull("id") & F.forall("vector", lambda x: is_finite(x.cast("double")))
    ).withColumn("length", F.sqrt(squared_norm) + norm_scan.MIN_NORM)


def _measure(*dfs: DataFrame) -> list[Row | None]:
    """Return summary statistics for each input, or None for an empty one.

    The fields are `n_rows`, `width` (max dimension), `longest` (max norm) and `largest` (max absolute component).
    """
    max_abs = F.greatest(
        F.array_max("vector"), -F.array_min("vector").cast("double"), F.lit(0.0)
    )
    queries, items = (df.withColumn("side", F.lit(i)) for i, df in enumerate(dfs))
    stats_df = (
        queries.union(items)
        .groupBy("side")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.size("vector")).alias("width"),
            F.max("length").alias("longest"),
            F.max(max_abs).alias("largest"),
        )
    )
    stats_by_side = {row["side"]: row for row in stats_df.collect()}
    return [stats_by_side.get(i) for i in range(len(dfs))]


def _component_type(score_type: str, query_stats: Row, item_stats: Row) -> str:
    """Check that scores cannot overflow `score_type`, then return the narrowest type that fits all components."""
    if not query_stats["longest"] * item_stats["longest"] < (
        2.0**62 if score_type == "bigint" else math.inf
    ):
        raise TooLargeError(
            f"The vectors are too long for their inner products to fit a {score_type}."
        )
    max_abs = (
        max(query_stats["largest"], item_stats["largest"])
        if score_type == "bigint"
        else math.inf
    )
    return next(
        (name for name, bits in _INTEGER_BITS.items() if max_abs < 2 ** (bits - 1)),
        score_type,
    )


def _principal_axes(items: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors (as columns, by descending singular value) and the head width."""
    vectors = items.select(F.slice("vector", 1, width).alias("vector"))
    partial_sums = vectors.mapInArrow(
        partial(_gram_rows, width=width), "row bigint, sums array<double>"
    )
    entries = (
        partial_sums.select("row", F.posexplode("sums"))
        .groupBy("row", "pos")
        .sum("col")
        .toArrow()
    )
    rows, columns, sums = (column.to_numpy() for column in entries.columns)
    gram = np.zeros((width, width))
    gram[rows, columns] = sums
    axes, energies, _ = np.linalg.svd(gram, hermitian=True)
    return (
        axes,
        int(np.searchsorted(np.cumsum(energies), _HEAD_ENERGY * energies.sum())) + 1,
    )


def _gram_rows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        values = _to_matrix(batch["vector"], width).astype(np.float64)
        gram += values.T @ values
    if gram.any():
        yield pa.record_batch({"row": np.arange(width), "sums": pa.array(list(gram))})


def _round_ranges(n_items: int, first_wave: int) -> Iterator[range]:
    """Yield the range of 1-based item positions for each round."""
    first, last = 1, first_wave
    while first <= n_items:
        yield range(first, min(last, n_items) + 1)
        first = last + 1
        last = last * _ROUND_GROWTH_FACTOR


def _pair_blocks(
    queries: DataFrame, n_queries: int, items: DataFrame, wave: range, block_rows: int
) -> PandasCogroupedOps | None:
    """Cogroup each item block in the round with blocks of its candidate queries. Return None if all are pruned.

    Equal-sized query and item blocks minimize replication. Blocks shrink below `block_rows` to avoid idle cores.
    Two values per item block are collected to the driver: its maximum norm and its number of candidate queries.
    """
    n_cores = items.sparkSession.sparkContext.defaultParallelism
    size = min(block_rows, math.ceil(math.sqrt(n_queries * len(wave) / n_cores)))
    n_item_blocks = math.ceil(len(wave) / size)
    item_blocks = items.where(F.col("place").between(wave[0], wave[-1])).withColumn(
        "item_block",
        F.expr(f"int((place - {wave[0]}) * {n_item_blocks} div {len(wave)})"),
    )
    max_norms = [
        norm
        for _, norm in sorted(item_blocks.groupBy("item_block").max("length").collect())
    ]
    candidate_queries = queries.select(
        "*", F.posexplode(double_array(max_norms)).alias("item_block", "longest")
    ).where(
        F.col("length") * F.col("longest") * (1 + norm_scan.MARGIN) >= F.col("floor")
    )
    query_counts = dict(candidate_queries.groupBy("item_block").count().collect())
    if not query_counts:
        return None
    offsets = list(
        accumulate(
            (math.ceil(query_counts.get(i, 0) / size) for i in range(n_item_blocks)),
            initial=0,
        )
    )
    start, end = (
        F.expr(f"{array_literal(offsets, 'array<int>')}[item_block + {step}]")
        for step in (0, 1)
    )
    candidate_queries = candidate_queries.withColumn(
        "pair", start + F.pmod(F.xxhash64("query_no"), end - start)
    )
    replicated_items = item_blocks.withColumn(
        "pair", F.explode(F.when(start < end, F.sequence(start, end - 1)))
    )

    def group_by_pair(df: DataFrame, *columns: str):
        projected_df = df.select(F.col("pair").cast("int"), "id", "vector", *columns)
        return projected_df.repartitionById(offsets[-1], "pair").groupBy("pair")

    return group_by_pair(candidate_queries, "query_no", "floor").cogroup(
        group_by_pair(replicated_items, "place")
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy(F.desc("score"), "item_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
