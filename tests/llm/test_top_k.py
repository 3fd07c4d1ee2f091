import math

import numpy as np
import pytest

from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_data_dir,
    frame,
    collect_sorted_rows,
)
from yearbook.errors import TooLargeError
from yearbook.llm import jobs, norm_scan, top_k
from yearbook.llm.top_k import quantize, top_inner_products

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, items, k, skip_own_id=True):
    rows = []
    for query_id, query in queries:
        candidates = [
            (i, item) for i, item in items if not (skip_own_id and i == query_id)
        ]
        top_matches = sorted(
            (-sum(a * b for a, b in zip(query, item)), i) for i, item in candidates
        )[:k]
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_matches, start=1)
        ]
    return rows


def generate_skewed_vectors(n, width, seed):
    """Generate vectors with widely varying norms, concentrated along a few directions."""
    rng = np.random.default_rng(seed)
    directions = (
        rng.normal(size=(n, width))
        * 0.6 ** np.arange(width)
        @ np.linalg.qr(rng.normal(size=(width,) * 2)).Q
    )
    return np.round(directions * rng.lognormal(4, 1, (n, 1))).astype(np.int64)


def test_job_matches_brute_force_on_stored_embeddings(spark):
    rows = read_table_rows("sf0.1", "embeddings")
    items = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]]) for row in rows
    ]
    result = jobs.nearest_vectors(spark, get_data_dir("sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result) == collect_sorted_rows(
        brute_force_top_k([item for item in items if item[0] % 20 == 0], items, 20)
    )


def test_multi_pass_block_search_matches_brute_force_with_ties_and_duplicates(spark):
    vectors = generate_skewed_vectors(300, 6, seed=1)
    vectors[::3], vectors[1:60:3], vectors[10] = vectors[5], np.sign(vectors[1:60:3]), 0
    items = list(
        zip(np.random.default_rng(2).permutation(300).tolist(), vectors.tolist())
    )
    result = top_inner_products(
        frame(spark, INTEGER_VECTOR_SCHEMA, items[:70]),
        frame(spark, INTEGER_VECTOR_SCHEMA, items),
        7,
        True,
        block_cells=6 * 40,
        first_wave=4,
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        brute_force_top_k(items[:70], items, 7)
    )


def test_bounds_prune_most_inner_products_without_losing_matches(monkeypatch):
    vectors = generate_skewed_vectors(5_000, 32, seed=3)
    vectors = vectors[np.argsort(-(vectors**2).sum(axis=1))]
    items = norm_scan.rotate(
        np.arange(5_000), vectors, np.linalg.svd(vectors, full_matrices=False).Vh.T, 4
    )
    product_counts = []
    exact_scores = norm_scan._exact_scores
    monkeypatch.setattr(
        norm_scan,
        "_exact_scores",
        lambda *args: product_counts.append(len(args[1])) or exact_scores(*args),
    )
    result = norm_scan.search(
        items.take(slice(0, None, 5)),
        items,
        np.full(1_000, -INF),
        10,
        skip_own_id=False,
    )
    assert (
        result.ids.reshape(-1, 10)
        == np.argsort(-vectors[::5] @ vectors.T, kind="stable")[:, :10]
    ).all()
    assert sum(product_counts) < 0.02 * 1_000 * 5_000


@pytest.mark.parametrize(
    "make",
    [
        lambda rng: 2**27 + rng.integers(0, 4, (900, 24)),
        lambda rng: rng.integers(-1, 2, (900, 4)),
        lambda rng: rng.integers(-9, 10, (900, 8))
        * 2.0 ** rng.integers(-600, 400, (900, 1)),
    ],
    ids=[
        "closer than single precision",
        "ties and zeros",
        "beyond the range of single precision",
    ],
)
def test_rounding_in_bounds_does_not_drop_matches(make):
    rng = np.random.default_rng(5)
    vectors, ids = make(rng), rng.permutation(900)
    order = np.lexsort((ids, *vectors.T, -np.linalg.norm(vectors, axis=1)))
    vectors, ids, axes = (
        vectors[order],
        ids[order],
        np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2)).Q,
    )
    for query_vectors in (vectors, -vectors):
        queries, items = (
            norm_scan.rotate(ids, matrix, axes, len(axes) - 1)
            for matrix in (query_vectors, vectors)
        )
        result = norm_scan.search(
            queries, items, np.full(900, -INF), 5, skip_own_id=False
        )
        expected = [
            ids[np.lexsort((ids, -(query * vectors).sum(axis=1)))[:5]]
            for query in query_vectors
        ]
        assert (result.ids.reshape(-1, 5) == expected).all()


def test_large_k_reduces_block_size(spark, monkeypatch):
    items = [(i, [i * 37 % 101 - 50]) for i in range(60)]
    block_sizes = set()
    pair_blocks = top_k._pair_blocks
    monkeypatch.setattr(top_k, "BLOCK_MATCHES", 1_000)
    monkeypatch.setattr(
        top_k,
        "_pair_blocks",
        lambda *args: block_sizes.add(args[-1]) or pair_blocks(*args),
    )
    df = frame(spark, INTEGER_VECTOR_SCHEMA, items)
    assert collect_sorted_rows(
        top_inner_products(df, df, 50, True)
    ) == collect_sorted_rows(brute_force_top_k(items, items, 50))
    assert block_sizes == {20}


def test_query_with_underflowing_norm_is_not_pruned_early(spark):
    queries = [(0, [2.0**-600, 0.0])]
    items = [(1, [1.0, 9.0]), (2, [2.0, 0.0])]
    result = top_inner_products(
        frame(spark, DOUBLE_VECTOR_SCHEMA, queries),
        frame(spark, DOUBLE_VECTOR_SCHEMA, items),
        1,
        first_wave=1,
    )
    assert collect_sorted_rows(result) == brute_force_top_k(queries, items, 1)


def test_pruned_blocks_are_not_shuffled(spark, monkeypatch):
    items = list(enumerate(generate_skewed_vectors(4_000, 3, seed=4).tolist()))
    shuffled_counts = []
    pair_blocks = top_k._pair_blocks

    def pair_blocks_spy(*args):
        pairs = pair_blocks(*args)
        shuffled_counts.append(
            pairs
            and pairs.applyInArrow(
                lambda _, right: right.select(["id"]), "id bigint"
            ).count()
        )
        return pairs

    monkeypatch.setattr(top_k, "_pair_blocks", pair_blocks_spy)
    result = top_inner_products(
        frame(spark, INTEGER_VECTOR_SCHEMA, items[::20]),
        frame(spark, INTEGER_VECTOR_SCHEMA, items),
        3,
        True,
        block_cells=3 * 50,
        first_wave=15,
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        brute_force_top_k(items[::20], items, 3)
    )
    # Without pruning, every item would be replicated to all four query blocks.
    assert shuffled_counts[-1] is None and sum(shuffled_counts[:-1]) < len(items) / 4


def test_integer_scores_beyond_double_precision_are_exact(spark):
    items = [(i, [2**29 + 1, i % 3, 2**29]) for i in range(12)]
    df = frame(spark, INTEGER_VECTOR_SCHEMA, items)
    assert collect_sorted_rows(
        top_inner_products(df, df, 3, True, first_wave=4)
    ) == collect_sorted_rows(brute_force_top_k(items, items, 3))
    overflow_df = frame(spark, INTEGER_VECTOR_SCHEMA, [(1, [2**40])])
    with pytest.raises(TooLargeError):
        top_inner_products(overflow_df, overflow_df, 1)


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.5, -2.0]),
        (1, [1.5, -2.0]),
        (1, [9.0]),
        (2, []),
        (-3, [0.25] * 1_500),
        (4, [-1.0, 0.0, 7.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [NAN, 1.0]),
        (8, [1.0, -INF]),
        (None, [1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        frame(spark, DOUBLE_VECTOR_SCHEMA, valid_rows + invalid_rows)
    ).selectExpr("*", "1 AS vector", "2 AS place")
    for skip_own_id in (True, False):
        assert_same_rows(
            top_inner_products(df, df, 9, skip_own_id),
            brute_force_top_k(valid_rows, valid_rows, 9, skip_own_id),
        )
    assert collect_sorted_rows(
        df.where("vec_id IN (4, 7)").select(quantize("embedding", 0.5))
    ) == [([-1, 0, 3],), ([None, 0],)]


def test_empty_queries_or_items_return_no_rows(spark):
    zeros_df = frame(spark, INTEGER_VECTOR_SCHEMA, [(1, [0]), (2, [])])
    empty_df = frame(spark, INTEGER_VECTOR_SCHEMA, [])
    assert (
        top_inner_products(zeros_df, empty_df, 3).collect()
        == top_inner_products(empty_df, zeros_df, 3).collect()
        == []
    )
    assert collect_sorted_rows(top_inner_products(zeros_df, zeros_df, 3, True)) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]
    assert (
        top_inner_products(zeros_df.limit(1), zeros_df.limit(1), 3, True).collect()
        == []
    )
