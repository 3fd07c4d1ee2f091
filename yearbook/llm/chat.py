"""Vectorized formatting of conversations as training data.

Spark sorts and groups the turns. Each task then renders conversations in batches: it computes offsets from the
lengths of all headers, texts and footers, and copies their bytes into one preallocated Arrow buffer.
Turn texts are never converted to Python strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.batches import lengths_to_offsets, slice_by_bytes
from yearbook.llm.chat_templates import INSTRUCT, ChatTemplate
from yearbook.llm.turns import group_conversations, chunk_conversations

MAX_TURNS = 1024
MAX_BYTES = 4 << 20

_FORMATTED_TYPE = (
    "struct<text: string, loss_spans: array<struct<start: bigint, end: bigint>>>"
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_SUMMARIES_PER_BATCH = 10_000


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Render `turns(conv_id, turn, role, text)` into `text` and `loss_spans` for each conversation.

    Spans are half-open code point ranges over the escaped texts of `loss_roles`. Each conversation produces one
    row unless it exceeds `max_turns` or `max_bytes`. In that case `is_split` is true and it is chunked across
    tasks; concatenating its rows in `(section, piece)` order gives the full text. Span offsets are relative to
    their own row.

    Turns are sorted by `turn` (nulls first), then role, then text. Null roles and texts become empty strings,
    duplicate rows are kept, and rows with a null `conv_id` form one conversation. Extra columns are ignored, and
    empty input produces empty output. A single turn's text is never split or truncated.
    """
    unsplit, oversized = group_conversations(turns, max_turns, max_bytes)
    chunks = unsplit.selectExpr(
        "conv.conv_id", "false AS is_split", "0L AS section", "0L AS piece", "turns"
    )
    if oversized is not None:
        split = chunk_conversations(oversized, max_bytes)
        chunks = chunks.union(
            split.selectExpr("conv.conv_id", "true", "block", "piece", "turns")
        )

    def render_batch(conversations: pa.Array) -> pa.Array:
        turn_bytes = pc.binary_length(conversations.flatten().field("text")).to_numpy()
        sizes = np.diff(
            lengths_to_offsets(turn_bytes)[
                lengths_to_offsets(conversations.value_lengths().to_numpy())
            ]
        )
        return pa.concat_arrays(
            [
                _render_conversations(conversations[row_slice], template, loss_roles)
                for row_slice in slice_by_bytes(sizes)
            ]
        )

    formatted = chunks.withColumn(
        "formatted", F.arrow_udf(render_batch, _FORMATTED_TYPE)("turns")
    )
    return formatted.select("conv_id", "is_split", "section", "piece", "formatted.*")


def summarize_formatted(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for reconciliation with the source.

    The output has `conv_id`, `n_turns`, `turns_sha256` (over role, newline, text, newline for each turn),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans), and `formatted_chars`. Only split
    conversations are shuffled, and their rows are hashed incrementally.
    """
    split = (
        formatted.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "piece")
    )
    chunks = (
        formatted.where("NOT is_split")
        .union(split)
        .select("conv_id", "text", "loss_spans")
    )
    schema = from_arrow_schema(_SUMMARY_SCHEMA).add(
        "conv_id", chunks.schema["conv_id"].dataType
    )
    return chunks.mapInArrow(
        partial(_summarize_batches, template=template), schema
    ).select("conv_id", *_SUMMARY_SCHEMA.names)


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate, loss_roles: Collection[str]
) -> pa.Array:
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    roles = turns.field("role").dictionary_encode()
    role_codes = roles.indices.to_numpy()
    role_names = roles.dictionary.to_pylist()

    # The string pool holds each distinct role's header and footer, then all texts. Each turn uses three entries.
    delimiters = pa.array(
        [part for role in role_names for part in template.frame(role)], pa.string()
    )
    pool = pa.concat_arrays(
        [delimiters, template.escape(turns.field("text")).cast(pa.string())]
    )
    segments = np.column_stack(
        [2 * role_codes, len(delimiters) + np.arange(len(turns)), 2 * role_codes + 1]
    ).ravel()
    pool_lengths = pc.binary_length(pool).to_numpy()
    lengths = pool_lengths[segments]
    offsets = lengths_to_offsets(lengths)
    buffer = pa.allocate_buffer(int(offsets[-1]))
    src_indices = np.repeat(
        lengths_to_offsets(pool_lengths)[segments] - offsets[:-1], lengths
    ) + np.arange(offsets[-1])
    np.take(
        np.frombuffer(pool.buffers()[2], np.uint8),
        src_indices,
        out=np.frombuffer(buffer, np.uint8),
        mode="clip",
    )
    text_offsets = pa.py_buffer(offsets[3 * turn_offsets].astype(np.int32))
    texts = pa.StringArray.from_buffers(len(conversations), text_offsets, buffer)

    char_offsets = lengths_to_offsets(pc.utf8_length(pool).to_numpy()[segments])
    row_starts = np.repeat(char_offsets[3 * turn_offsets[:-1]], np.diff(turn_offsets))
    has_loss = np.array([role in loss_roles for role in role_names])[role_codes]
    bounds = pa.StructArray.from_arrays(
        [(char_offsets[i::3] - row_starts)[has_loss] for i in (1, 2)], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(lengths_to_offsets(has_loss)[turn_offsets], bounds)
    return pa.StructArray.from_arrays([texts, spans], ["text", "loss_spans"])


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    schema = _SUMMARY_SCHEMA.append(pa.field("conv_id", first_batch["conv_id"].type))
    rows = (row for batch in chain([first_batch], batches) for row in batch.to_pylist())
    conversations = groupby(rows, itemgetter("conv_id"))
    summaries = (
        {"conv_id": conv_id, **_summarize_conversation(chunks, template)}
        for conv_id, chunks in conversations
    )
    for summary_batch in batched(summaries, _SUMMARIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(summary_batch), schema)


def _summarize_conversation(chunks: Iterable[dict], template: ChatTemplate) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for chunk in chunks:
        turns = template.parse(chunk["text"])
        loss_text = "".join(
            template.unescape(chunk["text"][span["start"] : span["end"]])
            for span in chunk["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(chunk["text"])
    values = (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_SUMMARY_SCHEMA.names, values))
