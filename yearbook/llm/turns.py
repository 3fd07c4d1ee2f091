"""Group conversation turns into rows of bounded size, regardless of conversation length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.llm.batches import sanitize_text
from yearbook.operators.ordering import number_rows
from yearbook.operators.skew import lookup_join
from yearbook.storage.workspace import materialize_with_count

_SORTED_TURNS_SQL = "sort_array(collect_list(struct(turn, role, text))) AS turns"
_TURN_BYTES_SQL = "(octet_length(role) + octet_length(text))"


def group_conversations(
    turns: DataFrame, max_turns: int, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return conversations within both limits as `(conv, turns)`, and the turns of oversized ones (or None).

    `conv` wraps `conv_id` in a struct to make it a null-safe join key. Turns are ordered by `turn`, role and text.
    Turns of oversized conversations are numbered by a range sort (`place`) and assigned a `block` of size `max_turns`.
    """
    sanitized_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    df = turns.select(F.struct("conv_id").alias("conv"), "turn", *sanitized_cols)
    sizes = df.groupBy("conv").agg(
        F.expr(
            f"count(1) > {max_turns} OR sum({_TURN_BYTES_SQL}) > {max_bytes} AS is_large"
        )
    )
    (large_convs, n_large), numbered = (
        materialize_with_count(sizes.where("is_large")),
        None,
    )
    if n_large:
        flagged = lookup_join(df, large_convs, ["conv"], "left")
        numbered = number_rows(
            flagged.where("is_large").drop("is_large"), df.columns, "place"
        )
        df = flagged.where("is_large IS NULL")
        numbered = numbered.withColumn("block", F.expr(f"place div {max_turns}"))
    return (
        df.repartition("conv").groupBy("conv").agg(F.expr(_SORTED_TURNS_SQL)),
        numbered,
    )


def chunk_conversations(numbered_turns: DataFrame, max_bytes: int) -> DataFrame:
    """Split blocks of oversized conversations into chunks of about `max_bytes`: `(conv, block, piece, before, turns)`.

    `piece` identifies a chunk by its first `place`. `before` holds the preceding turn number and role, or null
    at the start of a block.
    """
    block_window = Window.partitionBy("conv", "block").orderBy("place")
    chunk_index = F.floor(
        (F.sum(F.expr(_TURN_BYTES_SQL)).over(block_window) - F.expr(_TURN_BYTES_SQL))
        / max_bytes
    )
    return (
        numbered_turns.withColumns(
            {
                "part": chunk_index,
                "before": F.lag(F.struct("turn", "role")).over(block_window),
            }
        )
        .groupBy("conv", "block", "part")
        .agg(
            F.min("place").alias("piece"),
            F.min_by("before", "place").alias("before"),
            F.expr(_SORTED_TURNS_SQL),
        )
        .drop("part")
    )
