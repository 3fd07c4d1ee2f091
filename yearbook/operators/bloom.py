"""Bloom filter that prunes most non-matching rows before a join shuffles them.

This is a split-block Bloom filter: each key hashes to one block of eight words and sets one bit per word. It is built
with an aggregation and probed through a broadcast join, so it stays within whole-stage codegen. It uses about two bytes
per key, compared with about a hundred to broadcast the keys themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import quote

# Caps the broadcast at about 100 MB. The false positive rate rises beyond 20 million keys.
MAX_BLOCKS = 500_000

# Gives a false positive rate of about 0.5%.
_KEYS_PER_BLOCK = 40
# Above this many keys per block, most non-matching rows pass and the filter is not worth building.
_SATURATION_THRESHOLD = 200
_WORDS = range(8)


def probable_matches(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Keep the `rows` that match any of the `n_keys` join keys in `table`, plus false positives, without shuffling `rows`."""
    n_blocks = min(n_keys // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    if n_keys > _SATURATION_THRESHOLD * n_blocks:
        return rows
    # Cast keys to a common type, since equal values of different types can hash differently.
    key_types = (
        rows.select(*map(quote, keys)).union(table.select(*map(quote, keys))).dtypes
    )
    key_hash = f"xxhash64({', '.join(f'cast({quote(key)} AS {dtype})' for key, dtype in key_types)})"
    probe_exprs = [
        f"pmod({key_hash}, {n_blocks}) AS _block",
        f"xxhash64({key_hash}) AS _bits",
    ]
    bit_masks = [
        f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))" for word in _WORDS
    ]
    word_aggs = [F.expr(f"bit_or({bit_masks[n]}) AS _word_{n}") for n in _WORDS]
    blocks = table.selectExpr(*probe_exprs).groupBy("_block").agg(*word_aggs)
    return (
        rows.selectExpr("*", *probe_exprs)
        .join(F.broadcast(blocks), "_block")
        .where(" AND ".join(f"_word_{n} & {bit_masks[n]} != 0" for n in _WORDS))
        .selectExpr(*map(quote, rows.columns))
    )
