"""Bloom filter cascade for exact set membership over a universe of keys known in advance.

The first level stores the member keys, the second stores the first level's false positives from the universe, the
third stores the members that are false positives of the second, and so on until none remain. A key is a member
if it passes an odd number of levels (CRLite, Larisch et al. 2017). This takes a few bytes per member regardless
of key length, so a set far too large for a broadcast join still fits in executor memory during a scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import TooLargeError
from yearbook.llm.batches import lengths_to_offsets
from yearbook.storage.workspace import materialize_as_parquet

MAX_CASCADE_BYTES = 256 << 20

# Later levels have a false positive rate of 1 in 2 ** 6. Fewer hashes would save memory but take many more Spark jobs.
_MIN_HASHES = 6


@dataclass(frozen=True)
class _BloomFilterLayout:
    seed: int
    n_hashes: int
    n_words: int

    def bits(self, keys: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' 64-bit word indices and bit masks for each hash function."""
        digests = b"".join(map(xxhash.xxh3_128_digest, keys, repeat(self.seed)))
        base_hash, stride = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        for i in range(self.n_hashes):
            positions = (base_hash + np.uint64(i) * (stride | 1)) % np.uint64(
                64 * self.n_words
            )
            yield (positions >> 6).view(np.int64), (
                np.uint64(1) << (positions & 63)
            ).view(np.int64)


@dataclass(frozen=True)
class BloomCascade:
    """Filter levels as (layout, bit array) pairs. Lookups are exact only for keys in the universe or member set."""

    levels: tuple[tuple[_BloomFilterLayout, np.ndarray], ...]

    @property
    def n_bytes(self) -> int:
        return sum(words.nbytes for _, words in self.levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        encoded = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
        is_member, matches = np.zeros(len(keys), bool), np.flatnonzero(keys.is_valid())
        for layout, words in self.levels:
            matches = matches[
                np.all(
                    [
                        words[idx] & masks
                        for idx, masks in layout.bits(encoded[matches])
                    ],
                    axis=0,
                )
            ]
            is_member[matches] ^= True
        return is_member

    def listed_among(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column to the keys in the member set. Nulls never match."""
        # Broadcast only plain arrays, which executors can unpickle without this package installed.
        layouts = [layout for layout, _ in self.levels]
        broadcast_words = spark.sparkContext.broadcast(
            [words for _, words in self.levels]
        )

        def filter_members(key_lists: pa.Array) -> pa.Array:
            is_member = BloomCascade(
                tuple(zip(layouts, broadcast_words.value))
            ).contains(key_lists.flatten())
            offsets = lengths_to_offsets(is_member)[
                lengths_to_offsets(key_lists.value_lengths().to_numpy())
            ]
            return pa.ListArray.from_arrays(
                offsets, key_lists.flatten().filter(is_member)
            )

        return F.arrow_udf(filter_members, "array<string>")(F.coalesce(keys, F.array()))


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that separates `members(key)` from the rest of `universe(key)`, ignoring nulls and duplicates.

    Executors hash the keys and merge the bits; only the bit arrays are collected. Each level's size is checked
    before it is built, and exceeding `max_bytes` in total raises `TooLargeError`. The universe is scanned twice,
    and only its false positives are shuffled.
    """
    spark = members.sparkSession
    included = materialize_as_parquet(members.select("key").dropna().distinct())
    excluded = universe.select("key")
    n_included = included.count()
    n_excluded = excluded.agg(F.approx_count_distinct("key")).first()[0]
    levels = []
    while n_included:
        n_hashes = max(
            _MIN_HASHES, math.ceil(math.log2(max(n_excluded / n_included, 1))) + 1
        )
        layout = _BloomFilterLayout(
            len(levels), n_hashes, math.ceil(n_included * n_hashes / math.log(2) / 64)
        )
        if BloomCascade(tuple(levels)).n_bytes + 8 * layout.n_words > max_bytes:
            raise TooLargeError(
                f"The cascade would take more than {max_bytes:,} bytes."
            )
        levels.append((layout, _fill(included, layout)))
        matches = BloomCascade((levels[-1],)).listed_among(spark, F.array("key"))
        false_positives = (
            excluded.select(F.explode(matches).alias("key"))
            .distinct()
            .join(included, "key", "anti")
        )
        included, excluded = materialize_as_parquet(false_positives), included
        n_included, n_excluded = included.count(), n_included
    return BloomCascade(tuple(levels))


def _fill(keys: DataFrame, layout: _BloomFilterLayout) -> np.ndarray:
    masks = keys.mapInArrow(
        partial(_set_bits, layout=layout), "place bigint, bits bigint"
    )
    merged = masks.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(layout.n_words, np.int64)
    words[merged["place"].to_numpy()] = merged["bits"].to_numpy()
    return words


def _set_bits(
    batches: Iterator[pa.RecordBatch], layout: _BloomFilterLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for word_indices, masks in layout.bits(
            batch["key"].cast(pa.binary()).to_pylist()
        ):
            yield pa.record_batch({"place": word_indices, "bits": masks})
