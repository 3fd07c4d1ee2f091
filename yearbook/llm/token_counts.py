"""Token counting with exact incremental updates as cleaning steps edit the text.

`index_tokens` adds a small segment tree to every document, to be stored with it. `apply_edits` then re-encodes
only the text around each edit. Neither requires a shuffle.
"""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import MissingInputError, TooLargeError
from yearbook.llm.batches import map_texts
from yearbook.llm.token_trees import TokenTree
from yearbook.llm.vocabularies import Encoder, open_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"

_MAX_VOCABULARY_BYTES = 64 << 20
_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>, stamp: bigint>"
_ARROW_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32()), "stamp": pa.int64()}
)
_EDIT_RESULT_TYPE = f"struct<text: string, tree: {_TREE_TYPE}, n_encoded: bigint>"
_ARROW_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "tree": _ARROW_TREE_TYPE, "n_encoded": pa.int64()}
)


def index_tokens(
    docs: DataFrame, vocabulary_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `token_tree` and `n_tokens` columns, replacing any existing columns with those names.

    The vocabulary file is loaded with `open_vocabulary` and only needs to exist on the driver. It defaults to
    `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory. Special tokens are treated as ordinary text. Null and empty
    texts have 0 tokens, long texts are not truncated, duplicate rows are kept, and empty input gives empty output.
    """
    counter = _create_token_counter(docs.sparkSession, vocabulary_path)
    return _with_token_count(
        docs.withColumn("token_tree", map_texts(counter.index, _TREE_TYPE, text_col))
    )


def apply_edits(
    indexed_df: DataFrame,
    vocabulary_path: str | None = None,
    edits_col: str = "edits",
    text_col: str = "text",
) -> DataFrame:
    """Apply edits to the output of `index_tokens`, updating `token_tree` and `n_tokens` with the same vocabulary.

    `edits_col` has type `EDITS_TYPE`. Edits are applied in order, each replacing the code points `[start, end)` of
    the text produced by the previous edit. Offsets are clamped to the text, and a null `start` means the end of
    the text. An `end` that is null or not after `start` inserts, and a null replacement deletes. Null edits are
    skipped. A null text is treated as empty and stays null if the result is empty. A tree that is null or stale
    (built from another text or vocabulary) is rebuilt. `n_chars_encoded` reports how many characters were re-encoded.
    """
    counter = _create_token_counter(indexed_df.sparkSession, vocabulary_path)
    edited = map_texts(
        counter.edit, _EDIT_RESULT_TYPE, text_col, "token_tree", edits_col
    )
    text = F.when(F.col(text_col).isNotNull() | (edited["text"] != ""), edited["text"])
    updated_columns = {
        text_col: text,
        "token_tree": edited["tree"],
        "n_chars_encoded": edited["n_encoded"],
    }
    return _with_token_count(indexed_df.withColumns(updated_columns))


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("bigint"))


def _create_token_counter(
    spark: SparkSession, vocabulary_path: str | None
) -> _TokenCounter:
    """Create a counter, validating the vocabulary on the driver so that an invalid one fails before any task runs."""
    path = Path(
        vocabulary_path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_VOCABULARY)
    )
    if not path.is_file():
        raise MissingInputError(
            f"There is no vocabulary at {path}. Pass its path, or set TOKENIZER_DIR."
        )
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise TooLargeError(f"{path} is too large to be a vocabulary.")
    contents = path.read_bytes()
    open_vocabulary(contents, path.suffix)
    return _TokenCounter(spark.sparkContext.broadcast(contents), path.suffix)


class _TokenCounter:
    """Token counter that is serialized to each task and lazily builds its encoder from the broadcast vocabulary."""

    def __init__(self, contents: Broadcast[bytes], suffix: str) -> None:
        self._contents, self._suffix = contents, suffix

    @cached_property
    def _encoder(self) -> Encoder:
        return open_vocabulary(self._contents.value, self._suffix)

    @cached_property
    def _seed(self) -> int:
        return xxhash.xxh3_64_intdigest(self._contents.value)

    def index(self, texts: pa.Array) -> pa.Array:
        trees = (
            self._stamped(TokenTree.of_text(text, self._encoder), text)
            for text in texts.to_pylist()
        )
        return pa.array(trees, _ARROW_TREE_TYPE)

    def edit(self, texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        *count_arrays, checksums = trees.flatten()
        chars, tokens = (
            column.to_numpy(zero_copy_only=False) for column in count_arrays
        )
        edited = map(
            self._edit_one,
            texts.to_pylist(),
            chars,
            tokens,
            checksums.to_pylist(),
            edits.to_pylist(),
        )
        return pa.array(edited, _ARROW_EDIT_RESULT_TYPE)

    def _stamp(self, text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode(), self._seed) >> 1

    def _stamped(self, tree: TokenTree, text: str) -> dict:
        return {**vars(tree), "stamp": self._stamp(text)}

    def _edit_one(
        self,
        text: str,
        chars: np.ndarray | None,
        tokens: np.ndarray | None,
        checksum: int | None,
        edits: list | None,
    ) -> tuple[str, dict, int]:
        if chars is not None and tokens is not None and checksum == self._stamp(text):
            tree = TokenTree(chars.tolist(), tokens.tolist())
            n_encoded = 0
        else:
            tree = TokenTree.of_text(text, self._encoder)
            n_encoded = len(text)
        for edit in filter(None, edits or []):
            start = (
                len(text)
                if edit["start"] is None
                else min(max(edit["start"], 0), len(text))
            )
            end = min(max(edit["end"] or 0, start), len(text))
            text = text[:start] + (edit["replacement"] or "") + text[end:]
            n_encoded += tree.follow_edit(text, start, end, self._encoder)
        return text, self._stamped(tree, text), n_encoded
