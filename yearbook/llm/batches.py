"""Helpers for running NumPy and Arrow code over a text column in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so Spark's batches are sliced to this size.
SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF. The texts it receives are never split or null."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(pc.binary_length(columns[0]).to_numpy())
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(text), *extra_cols)


def slice_by_bytes(sizes: np.ndarray) -> Iterator[slice]:
    """Return contiguous row slices of about `SLICE_BYTES` each. Individual rows are never split."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order: word `i` is `vocabulary[codes[i]]` and belongs to text `rows[i]`."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace and dictionary-encode the words, so each distinct word can be processed once."""
    # Trim first: Arrow reads one byte past trailing whitespace and keeps the whitespace if that byte is invalid UTF-8.
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenizedTexts(
        row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
