"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into `k // 2 + 1` segments, so any pair within Hamming distance `k` has a segment that
differs by at most one bit. Each segment is indexed both unchanged and with each single bit as a wildcard.
Candidate pairs are found by joining on these variants, then verified on the full fingerprints. Two 32-bit segments
give buckets a thousand times smaller than the three 21-bit segments that exact matching would need.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import map_texts
from yearbook.llm.components import connected_components
from yearbook.llm.rows import filter_by_keys, row_key, salted_lookup
from yearbook.operators.skew import lookup_join, salted_join
from yearbook.storage.workspace import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# If more distinct fingerprints than this share a segment, they are linked without pairwise comparison.
HOT_BUCKET_SIZE = 256

_BITS = 64
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's SimHash as a bigint. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words forms a single shingle; a null text or one without words gives 0.
    """
    return map_texts(
        partial(_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint` values, so any two within `max_distance` bits are connected.

    Every edge is within that distance, and edges may be duplicated. The join matches a row with at most
    `hot_bucket_size` others. Members of larger buckets are linked through variants with `max_distance` wildcards,
    which need no pairwise comparison. `hot_bucket_size` therefore affects cost but never the connected components.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("With 64 bits, the distance must be from 0 to 3.")
    hot = materialize_as_parquet(
        _hot_bucket_fingerprints(fingerprints, max_distance, hot_bucket_size)
    )
    if hot.isEmpty():
        return _join_variants(fingerprints, fingerprints, max_distance)
    cold = materialize_as_parquet(
        fingerprints.join(hot, "fingerprint", "anti").select("fingerprint")
    )
    return (
        _join_variants(cold, fingerprints, max_distance, salted=True)
        .union(_join_variants(hot, cold, max_distance, salted=True))
        .union(_link_by_wildcards(hot, max_distance))
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` (bigint) and `component_id`, the smallest id in its group.

    Fingerprints are deduplicated before the search. Null texts and texts without words have fingerprint 0 and form
    one group. Duplicate rows are preserved. Rows with null ids are grouped like any other; `component_id` is null
    only if every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, id_col, text_col)
    return grouped.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, with null ids sorted last and ties broken by text hash. Among rows with
    the same id and text, an arbitrary one is kept.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, id_col, text_col)
    key_counts = grouped.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("stays")
    ).count()
    affected = materialize_as_parquet(
        key_counts.where(~F.col("stays") | (F.col("count") > 1))
    )
    unaffected = filter_by_keys(docs, affected.select("key"), "anti", id_col, text_col)
    exact_duplicates = filter_by_keys(
        docs, affected.where("stays").select("key"), "semi", id_col, text_col
    )
    return unaffected.union(exact_duplicates.dropDuplicates([id_col, text_col]))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader`, the key of its group's representative row."""
    keyed = docs.select(row_key(id_col, text_col), fingerprint(text_col, shingle_words))
    fingerprinted = materialize_as_parquet(keyed.toDF("key", "fingerprint"))
    sort_key = F.struct(F.col("key.id").isNull().alias("lacks_id"), "key")
    min_keys = materialize_as_parquet(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        near_duplicate_edges(min_keys.select("fingerprint"), max_distance)
    )
    members = materialize_as_parquet(
        min_keys.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    linked = salted_lookup(members, representatives, "component", "fingerprint").select(
        "fingerprint", "leader"
    )
    all_fingerprints = min_keys.join(linked, "fingerprint", "left")
    lookup = all_fingerprints.select(
        "fingerprint", F.coalesce("leader.key", "first.key").alias("leader")
    )
    return salted_lookup(fingerprinted, lookup, "fingerprint", "key")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [_majority_bits(text.lower().split(), shingle_words) for text in encoded],
        pa.int64(),
    )


def _majority_bits(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while batch := b"".join(islice(hashes, _VOTE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def _segments(max_distance: int) -> list[range]:
    width = _BITS // (max_distance // 2 + 1)
    return [range(start, start + width) for start in range(0, _BITS, width)]


def _mask(bits: Iterable[int]) -> Column:
    return F.lit(
        int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)
    ).cast("bigint")


def _signatures(max_distance: int) -> Column:
    """Generate a `(mask, wildcard)` row per variant: the bits it matches on and its wildcard bit, if any."""
    segments = _segments(max_distance)
    # For an even distance, the last segment needs no wildcards: it is equal whenever all others differ by two bits.
    wildcard_segments = segments if max_distance % 2 else segments[:-1]
    variants = [(set(segment), set()) for segment in segments]
    variants += [
        (set(segment) - {bit}, {bit})
        for segment in wildcard_segments
        for bit in segment
    ]
    signatures = [
        F.struct(_mask(fixed).alias("mask"), _mask(wildcard).alias("wildcard"))
        for fixed, wildcard in variants
    ]
    return F.inline(F.array(*signatures))


def _join_variants(
    left: DataFrame, right: DataFrame, max_distance: int, salted: bool = False
) -> DataFrame:
    """Return verified pairs that share a variant. A wildcard bit must be 0 on the left and 1 on the right.

    Otherwise, equal segments would match again for every wildcard. Fingerprints in a hot bucket share variants,
    which skews the join, so set `salted` if either side contains a hot bucket.
    """
    a = F.col("a")
    b = F.col("b")
    wildcard = F.col("wildcard")
    signatures = _signatures(max_distance)
    left_variants = left.select(F.col("fingerprint").alias("a"), signatures).where(
        a.bitwiseAND(wildcard) == 0
    )
    right_variants = right.select(F.col("fingerprint").alias("b"), signatures).where(
        b.bitwiseAND(wildcard) == wildcard
    )
    mask = F.col("mask")
    other_mask = F.col("other_mask")
    if salted:
        sides = [
            side.select(col, mask, col.bitwiseAND(mask).alias("bits"))
            for side, col in ((left_variants, a), (right_variants, b))
        ]
        pairs = salted_join(sides, ["mask", "bits"], "inner")
    else:
        # Join on expressions to avoid shuffling extra key columns.
        same_variant = (a.bitwiseAND(mask) == b.bitwiseAND(other_mask)) & (
            mask == other_mask
        )
        pairs = left_variants.select(a, mask).join(
            right_variants.select(b, mask.alias("other_mask")).hint("merge"),
            same_variant,
        )
    is_whole_segment = mask.isin(
        [_mask(segment) for segment in _segments(max_distance)]
    )
    is_match = (F.bit_count(a.bitwiseXOR(b)) <= max_distance) & (
        (a < b) | ~is_whole_segment
    )
    return pairs.where(is_match).select(a, b)


def _hot_bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, hot_bucket_size: int
) -> DataFrame:
    masks = F.explode(F.array(*map(_mask, _segments(max_distance)))).alias("mask")
    segments = fingerprints.select("fingerprint", masks).withColumn(
        "bits", F.expr("fingerprint & mask")
    )
    hot_buckets = (
        segments.groupBy("bits", "mask").count().where(F.col("count") > hot_bucket_size)
    )
    return (
        lookup_join(segments, hot_buckets, ["bits", "mask"])
        .select("fingerprint")
        .distinct()
    )


def _link_by_wildcards(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build a star graph per wildcard bucket. Each has at most 2 ** max_distance fingerprints, all near-duplicates."""
    variants = fingerprints.repartition("fingerprint").withColumns(
        {"open": _mask([]), "last": F.lit(-1)}
    )
    for n_remaining in reversed(range(max_distance)):
        next_bits = F.sequence(F.col("last") + 1, F.lit(_BITS - 1 - n_remaining))
        variants = variants.withColumn("last", F.explode(next_bits)).withColumn(
            "open", F.expr("open | (1L << last)")
        )
    buckets = variants.groupBy(F.expr("fingerprint | open"), "open").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets.select(
        F.array_min("members").alias("a"), F.explode("members").alias("b")
    ).where("a != b")
