"""Document fingerprints as bottom-k sketches: the `k` smallest distinct hashes of a text's word shingles.

A sketch is a uniform sample of distinct shingles, drawn consistently across texts. Comparing two sketches estimates
their texts' overlap, and merging sketches gives exactly the sketch of the union. With fewer than `k` shingles all
results are exact; beyond that the relative error is about `1 / sqrt(k)`. Sketches can only be compared or merged
if they were built with the same `k` and shingle length. A null sketch is treated as empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.llm.batches import map_texts, lengths_to_offsets, splitmix64, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HASH_RANGE = 2**63
_MERGE_SALTS = 1024


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the full text's sketch as an ascending array of non-negative bigints.

    Words are lowercased and split on whitespace. A text with fewer than `shingle_words` words forms a single
    shingle; a null text or one without words gives an empty sketch.
    """
    return map_texts(
        partial(_sketches, k=k, shingle_words=shingle_words), "array<bigint>", text
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Format a sketch as hyphen-separated hexadecimal numbers."""
    return F.array_join(F.transform(_or_empty(hashes), lambda value: F.hex(value)), "-")


def estimate_distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles."""
    size = F.size(_or_empty(hashes))
    return F.when(size < k, size).otherwise(
        (k - 1) * float(_HASH_RANGE) / _sketch_threshold(hashes, k)
    )


def resemblance(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Return 1 if both sketches are empty."""
    a, b = _or_empty(a), _or_empty(b)
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    intersection = F.array_intersect(F.array_intersect(a, b), union)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def containment(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in `a` that also occur in `b`.

    Return 1 if `a` is empty, and null if `b` is so much larger that every hash in `a` exceeds its sketch threshold.
    """
    a, b = _or_empty(a), _or_empty(b)
    n_comparable = F.size(F.filter(a, lambda value: value <= _sketch_threshold(b, k)))
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.try_divide(F.size(F.array_intersect(a, b)), n_comparable)
    )


def fingerprint_documents(
    docs: DataFrame,
    against: Sequence[str] = (),
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the `keep` columns, the text's `sketch` and its estimated `n_shingles` for each input row.

    Each text column in `against`, such as an earlier revision, is returned as a struct of its own `sketch`, its
    `resemblance` to the text, and the `containment` of the text in it. Null texts are treated as empty. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output. Texts are never
    truncated. New columns replace any `keep` columns with the same name. No shuffle is required.
    """
    source_cols = {"sketch": text_col} | {name: name for name in against}
    keep = [
        name
        for name in keep
        if name.lower() not in map(str.lower, [*source_cols, "n_shingles"])
    ]
    sketched = docs.select(
        *keep,
        *(
            sketch(source, k, shingle_words).alias(name)
            for name, source in source_cols.items()
        ),
    )
    comparisons = (
        F.struct(
            F.col(name).alias("sketch"),
            resemblance("sketch", name, k).alias("resemblance"),
            containment("sketch", name, k).alias("containment"),
        ).alias(name)
        for name in against
    )
    return sketched.select(
        *keep,
        "sketch",
        estimate_distinct_shingles("sketch", k).alias("n_shingles"),
        *comparisons,
    )


def merge_sketches(
    sketches: DataFrame, by: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return the merged `sketch` and its estimated `n_shingles` for each value of `by`, including null.

    Input sketches may come from the documents of a source, or from chunks of one text that overlap by one word less
    than a shingle. The smallest hashes are selected per salt first, which spreads a skewed group across tasks.
    """
    hashes = sketches.select(
        F.struct(*by).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    for partition_cols in (["key", F.pmod("hash", F.lit(_MERGE_SALTS))], ["key"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("hash"))
        )
        hashes = hashes.withColumn("rank", rank).where(F.col("rank") <= k)
    merged = hashes.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select(
        "key.*", "sketch", estimate_distinct_shingles("sketch", k).alias("n_shingles")
    )


def _or_empty(hashes: Column | str) -> Column:
    return F.coalesce(hashes, F.array().cast("array<bigint>"))


def _sketch_threshold(hashes: Column | str, k: int) -> Column:
    """Return the inclusive upper bound up to which a sketch contains every hash of its text."""
    return F.coalesce(F.get(hashes, k - 1), F.lit(_HASH_RANGE - 1))


def _sketches(texts: pa.Array, k: int, shingle_words: int) -> pa.Array:
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    sketches = []
    for start, end in pairwise(offsets.tolist()):
        sorted_hashes = np.sort(
            hashes[start : min(end, max(start + 1, end - shingle_words + 1))]
        )
        sketches.append(sorted_hashes[np.diff(sorted_hashes, prepend=-1) > 0][:k])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array([len(values) for values in sketches])),
        np.concatenate(sketches),
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word, truncated at its text's end, and the per-text offsets."""
    words = split_words(pc.utf8_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    hashes = word_hashes.copy()
    for shift in range(1, shingle_words):
        extended_hashes = splitmix64(hashes[:-shift]) + word_hashes[shift:]
        np.copyto(
            hashes[:-shift],
            extended_hashes,
            where=words.rows[shift:] == words.rows[:-shift],
        )
    return (splitmix64(hashes) >> 1).view(np.int64), lengths_to_offsets(
        np.bincount(words.rows, minlength=len(texts))
    )
