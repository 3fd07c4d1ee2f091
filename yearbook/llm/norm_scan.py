"""Top-k inner product search for one block of queries over one block of vectors sorted by descending norm.

Vectors are rotated onto their principal axes so that the leading components, the *head*, account for most of an inner
product. By Cauchy-Schwarz, the rest contributes at most the product of the two *residual* norms. Exact scores are
computed, on the original components, only for pairs whose upper bound can reach the query's k-th best score.

Bounds are computed in single precision, on vectors scaled to at most unit norm, with a tolerance for rounding error.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_QUERY_TILE_SIZE = 512
_MAX_ITEM_TILE_SIZE = 2048
_CELLS_PER_CHUNK = 1 << 17
# Relative margin added to norms, far larger than the rounding error in a bound.
MARGIN = 1e-9
# Absolute margin added to norms to cover components whose squares underflow.
MIN_NORM = 1e-150


class Vectors(NamedTuple):
    """Row vectors with their ids. The inner product of two `bounding` rows is an upper bound on cosine similarity."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(*(column[rows] for column in self))


class Matches(NamedTuple):
    """Pairs of query row index and item id, with their exact scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, rows: np.ndarray) -> Matches:
        return Matches(*(column[rows] for column in self))


def rotate(
    ids: np.ndarray, values: np.ndarray, axes: np.ndarray, head_width: int
) -> Vectors:
    """Normalize and rotate vectors for `search`. Components not covered by `axes` are added to the head unrotated."""
    norms, bounding = [], []
    for chunk in _chunks(*values.shape):
        chunk_values = values[chunk].astype(np.float64)
        norms.append(np.linalg.norm(chunk_values, axis=1) * (1 + MARGIN) + MIN_NORM)
        normalized = chunk_values / norms[-1][:, None]
        rotated = normalized[:, : len(axes)] @ axes
        residual_norms = np.linalg.norm(rotated[:, head_width:], axis=1, keepdims=True)
        bounding.append(
            np.hstack(
                [rotated[:, :head_width], normalized[:, len(axes) :], residual_norms],
                dtype=np.float32,
            )
        )
    return Vectors(ids, values, np.concatenate(norms), np.concatenate(bounding))


def search(
    queries: Vectors, items: Vectors, min_scores: np.ndarray, k: int, skip_own_id: bool
) -> Matches:
    """Return each query's top `k` items that meet its minimum score, breaking ties by smaller id."""
    candidates = np.flatnonzero(_top_k_candidate_mask(items, k))
    tiles = [
        _scale_by_max_norm(items.take(candidates[tile]))
        for tile in _growing_tiles(len(candidates), 2 * k)
    ]
    results = []
    for start in range(0, len(min_scores), _QUERY_TILE_SIZE):
        query_slice = slice(start, start + _QUERY_TILE_SIZE)
        top_k = _scan(
            queries.take(query_slice),
            tiles,
            _TopKBuffer(min_scores[query_slice], k, _score_type(items)),
            skip_own_id,
        )
        results.append(top_k._replace(queries=top_k.queries + start))
    return _concatenate(results)


class _TopKBuffer:
    """Track each query's running top `k` matches and the resulting minimum scores (`floors`).

    Sorting costs more than pruning with a slightly stale threshold, so new matches are buffered until there are as
    many as there are queries.
    """

    def __init__(self, min_scores: np.ndarray, k: int, score_type: type):
        self.floors, self._k = min_scores.copy(), k
        self._last_ids = np.full(len(min_scores), np.iinfo(np.int64).max)
        self._last_scores = np.zeros(len(min_scores), score_type)
        self._parts = [
            Matches(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type)
            )
        ]
        self._n_waiting = 0

    def offer(self, matches: Matches) -> None:
        queries, ids, scores = matches
        loses_tie = (scores == self._last_scores[queries]) & (
            ids > self._last_ids[queries]
        )
        self._parts.append(matches.take((scores >= self.floors[queries]) & ~loses_tie))
        self._n_waiting += len(self._parts[-1].ids)
        if self._n_waiting >= len(self.floors):
            self.settle()

    def settle(self) -> Matches:
        top_k, ranks = _top_k_per_query(_concatenate(self._parts), self._k)
        queries, ids, scores = top_k.take(ranks == self._k - 1)
        self.floors[queries], self._last_scores[queries], self._last_ids[queries] = (
            scores,
            scores,
            ids,
        )
        self._parts, self._n_waiting = [top_k], 0
        return top_k


def _scan(
    queries: Vectors, tiles: list[Vectors], top_k_buffer: _TopKBuffer, skip_own_id: bool
) -> Matches:
    # Twice the worst-case float32 rounding error for an inner product of vectors with norm at most 1.
    tolerance = (queries.bounding.shape[1] + 4) * float(np.finfo(np.float32).eps)
    for tile in tiles:
        max_scores = queries.lengths * tile.lengths[0]
        active_queries = np.flatnonzero(max_scores >= top_k_buffer.floors)
        if not len(active_queries):
            break
        thresholds = (
            np.clip(top_k_buffer.floors, -max_scores, max_scores) / max_scores
            - tolerance
        ).astype(np.float32)
        upper_bounds = queries.bounding[active_queries] @ tile.bounding.T
        rows, columns = np.divmod(
            np.flatnonzero(upper_bounds >= thresholds[active_queries, None]),
            len(tile.ids),
        )
        rows = active_queries[rows]
        pairs = Matches(
            rows, tile.ids[columns], _exact_scores(queries, rows, tile, columns)
        )
        top_k_buffer.offer(
            pairs.take(pairs.ids != queries.ids[rows]) if skip_own_id else pairs
        )
    return top_k_buffer.settle()


def _scale_by_max_norm(tile: Vectors) -> Vectors:
    """Rescale the `bounding` rows so that bounds are relative to the query norm times the tile's maximum norm."""
    return tile._replace(
        bounding=tile.bounding
        * (tile.lengths / tile.lengths[0]).astype(np.float32)[:, None]
    )


def _chunks(n_rows: int, width: int) -> Iterator[slice]:
    chunk_size = max(_CELLS_PER_CHUNK // width, 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _growing_tiles(n_items: int, initial_size: int) -> Iterator[slice]:
    """Yield tile slices that start small and double in size, since nothing can be pruned until a query has k scores."""
    start = 0
    while start < n_items:
        size = min(max(start, initial_size), _MAX_ITEM_TILE_SIZE)
        yield slice(start, start + size)
        start += size


def _top_k_candidate_mask(items: Vectors, k: int) -> np.ndarray:
    """Mask out duplicate vectors preceded by k + 1 smaller ids: even excluding a self-match, k of those rank higher."""
    is_run_start = np.concatenate(
        [[True], (items.values[1:] != items.values[:-1]).any(axis=1)]
    )
    n_ids = np.cumsum(np.concatenate([[True], items.ids[1:] != items.ids[:-1]]))
    return n_ids - np.maximum.accumulate(np.where(is_run_start, n_ids, 0)) <= k


def _exact_scores(
    queries: Vectors, rows: np.ndarray, items: Vectors, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), _score_type(items))
    for chunk in _chunks(len(rows), items.values.shape[1]):
        query_values = queries.values[rows[chunk]]
        item_values = items.values[columns[chunk]]
        scores[chunk] = np.multiply(query_values, item_values, dtype=scores.dtype).sum(
            axis=1
        )
    return scores


def _top_k_per_query(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    order = np.lexsort((matches.ids, -matches.scores, matches.queries))
    queries = matches.queries[order]
    ranks = np.arange(len(order)) - np.searchsorted(queries, queries)
    return matches.take(order[ranks < k]), ranks[ranks < k]


def _concatenate(parts: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts)))


def _score_type(vectors: Vectors) -> type:
    return np.int64 if vectors.values.dtype.kind == "i" else np.float64
