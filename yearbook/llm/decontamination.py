"""Finding and removing benchmark passages in training text, with built-in functions only.

The hashes of the benchmark's word windows, and nothing else of it, are broadcast as a set. Every window of every
document is hashed and looked up in the scan itself, and the few that hit are compared word for word in a join to the
distinct windows. A window names its items by one digest, so a hit costs the same however many items share it.
Short items are looked up by their *anchor*, the first word or the first three, so a place in a text is hashed at
most three times however many lengths the items have.

Words are runs of ASCII digits, ASCII letters (lower-cased) and non-ASCII characters. An item with fewer words
than a window is one window; a null or wordless item has none. Repeated items count once, and an item with a
null id causes hits without being listed.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.expressions import evaluate_once
from yearbook.llm.rows import filter_by_keys, row_key, salted_lookup
from yearbook.storage.workspace import materialize_as_parquet

WINDOW_WORDS = 13
# A document is contaminated if at least this percentage of its words is hit.
MIN_HIT_PERCENT = 5
# This holds three million hashes. A larger set is cut into shards, and the corpus is scanned once for each.
MAX_BROADCAST_BYTES = 64 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SEPARATOR_CHARACTERS = "".join(
    char for char in map(chr, range(128)) if not char.isalnum()
)
# The set is broadcast as arrays, since a row for each hash would take five times the room.
_HASHES_PER_BUCKET = 12
_BYTES_PER_HASH = 22
_BYTES_PER_ROW = 200
_ANCHOR_WORDS = 3
_WINDOW_IN_BOUNDS_SQL = "start + length - 1 <= size(words)"


def find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each distinct document with a window of `benchmark(item_id, text)`, what is hit.

    The columns are `key` (see `row_key`), `n_words` and `positions` (of the hit words, from 1).
    """
    windows = materialize_as_parquet(_build_benchmark_windows(benchmark, window_words))
    return _scan_for_hits(docs, windows, max_broadcast_bytes, id_col, text_col).select(
        "key", "n_words", "positions"
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: float = MIN_HIT_PERCENT,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id, `n_words`, `n_hit`, `item_ids` and `contaminated`.

    Null and empty texts have no words and are clean. Null ids and repeated rows are judged like any other,
    other columns are ignored, and no rows give no rows. Texts of any length are scanned to their end, and a
    share of exactly `min_percent` is contaminated.
    """
    # Every row has the empty window exactly once, which brings clean documents through the same scan.
    no_words = docs.sparkSession.sql(
        "SELECT string(NULL) AS item_id, cast(array() AS array<string>) AS words"
    )
    windows = materialize_as_parquet(
        _build_benchmark_windows(benchmark, window_words).union(
            _build_window_index(no_words, window_words)
        )
    )
    counts = ["key", "n_words", "n_hit", "n_rows"]
    scanned = _scan_for_hits(
        docs, windows, max_broadcast_bytes, id_col, text_col
    ).withColumn("n_hit", F.size("positions"))
    owners = scanned.select(*counts, F.explode_outer("owners").alias("owner"))
    item_sets = windows.select("owner", "item_ids").distinct()
    item_bytes = F.octet_length(F.concat_ws(",", "item_ids")) + 16 * F.size("item_ids")
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("item_ids")))
    ).alias("item_ids")
    listed = (
        _join_lookup_table(owners, item_sets, "owner", item_bytes, max_broadcast_bytes)
        .groupBy(*counts)
        .agg(item_ids)
    )
    rows = listed.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
    n_hit = F.col("n_hit").cast("bigint")
    contaminated = _is_contaminated(n_hit, min_percent).alias("contaminated")
    return rows.select(
        F.col("key.id").alias(id_col), "n_words", n_hit, "item_ids", contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    hits: DataFrame,
    min_percent: float = MIN_HIT_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Given `find_hits`, the rows that `contamination_report` finds clean, unchanged and with all their columns."""
    contaminated = hits.where(
        _is_contaminated(F.size("positions").cast("bigint"), min_percent)
    )
    return filter_by_keys(docs, contaminated.select("key"), "anti", id_col, text_col)


def remove_contaminated_passages(
    docs: DataFrame, hits: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All rows and columns, with every hit word and the separators after it cut out of the text.

    Texts without a hit, null ones included, are unchanged, and take no part in the join to the hits.
    """
    clean, hit = (
        filter_by_keys(docs, hits.select("key"), how, id_col, text_col)
        for how in ("anti", "semi")
    )
    packed = hit.select(
        F.struct("*").alias("doc"), row_key(id_col, text_col).alias("key")
    )
    text = F.col("doc")[text_col]

    def without_hits(pieces: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(1), F.size(pieces)), "positions")
        return F.array_join(
            F.transform(kept, lambda position: F.element_at(pieces, position)), ""
        )

    lead = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    rest = evaluate_once(
        F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
        without_hits,
    )
    cut = F.col("doc").withField(text_col, F.concat(lead, rest)).alias("doc")
    return clean.union(
        packed.join(hits.select("key", "positions"), "key").select(cut).select("doc.*")
    )


def _is_contaminated(n_hit: Column, min_percent: float) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))


def _scan_for_hits(
    docs: DataFrame,
    windows: DataFrame,
    max_broadcast_bytes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """The columns of `find_hits`, the `owners` of the windows, and `n_rows`: how often the empty window was hit."""
    n_hashes, anchors = windows.agg(
        F.count("*"), F.sort_array(F.collect_set("anchor"))
    ).first()
    n_shards = math.ceil(max(n_hashes, 1) * _BYTES_PER_HASH / max_broadcast_bytes)
    n_buckets = n_hashes // (n_shards * _HASHES_PER_BUCKET) + 1
    scanned = _explode_anchors(
        docs.select(row_key(id_col, text_col).alias("key"), _tokenize(text_col)),
        F.lit(anchors),
    )
    shards = (
        windows.where(F.pmod(F.xxhash64("hash"), F.lit(n_shards)) == shard)
        for shard in range(n_shards)
    )
    suspects = reduce(
        DataFrame.union,
        [
            materialize_as_parquet(_find_candidate_passages(scanned, shard, n_buckets))
            for shard in shards
        ],
    )
    passages = windows.select("passage", "length", "owner")
    hits = _join_lookup_table(
        suspects, passages, "passage", F.octet_length("passage"), max_broadcast_bytes
    )
    spans = F.collect_set(
        F.expr("if(length > 0, struct(start, start + length - 1 AS end), NULL)")
    )
    positions = F.array_distinct(
        F.flatten(F.transform(spans, lambda span: F.sequence(span.start, span.end)))
    )
    return (
        hits.where("owner IS NOT NULL")
        .groupBy("key", "n_words")
        .agg(
            positions.alias("positions"),
            F.collect_set("owner").alias("owners"),
            F.expr("count_if(length = 0) AS n_rows"),
        )
    )


def _join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    row_bytes: Column,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Left-join a table that is unique in `on`. A broadcast takes several times its size to build, hence the 4."""
    if (
        table.agg(F.sum(row_bytes + _BYTES_PER_ROW)).first()[0] or 0
    ) <= max_broadcast_bytes / 4:
        return rows.join(F.broadcast(table), on, "left")
    return salted_lookup(rows, table.hint("merge"), on, "key")


def _tokenize(text_col: str) -> Column:
    """One translation lowers the letters and blanks the separators, which is far cheaper than a pattern."""
    blanks = " " * len(_SEPARATOR_CHARACTERS)
    text = F.coalesce(text_col, F.lit(""))
    spaced = F.translate(
        text,
        string.ascii_uppercase + _SEPARATOR_CHARACTERS,
        string.ascii_lowercase + blanks,
    )
    return F.array_remove(F.split(spaced, " "), "").alias("words")


def _explode_anchors(texts: DataFrame, sizes: Column) -> DataFrame:
    """A row `(start, anchor, hash)` per run of `anchor` words. Generated code shares the arrays between these rows."""
    anchor, n_words = F.col("anchor"), F.size("words")
    return (
        texts.withColumn(
            "word_hashes", F.transform("words", lambda word: F.xxhash64(word))
        )
        .withColumn("anchor", F.explode(sizes.cast("array<int>")))
        .where(anchor <= n_words)
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(1), F.when(anchor > 0, n_words - anchor + 1).otherwise(1)
                )
            ),
        )
        .withColumn("hash", F.xxhash64(F.slice("word_hashes", "start", "anchor")))
    )


def _extract_passage() -> Column:
    return F.concat_ws(" ", F.slice("words", "start", "length")).alias("passage")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _tokenize("text")).where(
        F.size("words") > 0
    )
    return _build_window_index(items, window_words)


def _build_window_index(items: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window of `items(item_id, words)`, with its `item_ids` and their digest, its `owner`.

    A window is listed under the hash of its anchor. A full window is its own anchor.
    """
    length = F.col("length")
    short_anchor = F.when(length >= _ANCHOR_WORDS, _ANCHOR_WORDS).otherwise(
        F.least(length, F.lit(1))
    )
    sized = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    windows = _explode_anchors(
        sized, F.array(F.when(length == window_words, length).otherwise(short_anchor))
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    distinct = (
        windows.where(_WINDOW_IN_BOUNDS_SQL)
        .groupBy("hash", "anchor", _extract_passage(), "length")
        .agg(item_ids)
    )
    return distinct.withColumn("owner", F.unhex(F.sha2(F.to_json("item_ids"), 256)))


def _find_candidate_passages(
    scanned: DataFrame, shard: DataFrame, n_buckets: int
) -> DataFrame:
    """The passages that begin where a hash of the shard occurs and are as long as one of its windows."""
    bucket = F.pmod("hash", F.lit(n_buckets)).alias("bucket")
    entries = shard.groupBy(bucket).agg(
        F.collect_set(F.struct("hash", "length")).alias("entries")
    )
    hash_set = entries.selectExpr(
        "bucket", "entries.hash AS hashes", "entries.length AS lengths"
    )
    return (
        scanned.select("*", bucket)
        .join(F.broadcast(hash_set), "bucket")
        .where("array_contains(hashes, hash)")
        .select("*", F.posexplode("lengths").alias("entry", "length"))
        .where(f"hashes[entry] = hash AND anchor <= length AND {_WINDOW_IN_BOUNDS_SQL}")
        .select(
            "key",
            F.size("words").cast("bigint").alias("n_words"),
            "start",
            _extract_passage(),
        )
    )
