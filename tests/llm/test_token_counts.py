import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows
from yearbook.errors import MissingInputError
from yearbook.llm.token_counts import (
    DEFAULT_VOCABULARY,
    EDITS_TYPE,
    apply_edits,
    index_tokens,
)
from yearbook.llm.token_trees import TokenTree
from yearbook.llm.vocabularies import open_vocabulary

VOCABULARIES = (
    DEFAULT_VOCABULARY,
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
)


@pytest.fixture(scope="module", params=VOCABULARIES)
def vocabulary(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def count(vocabulary):
    """Return a reference token counter that encodes the full text.

    For a tiktoken rank file, use the Hugging Face version of the same vocabulary.
    """
    if vocabulary.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(vocabulary))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(vocabulary.with_suffix(".json")))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return open_vocabulary(vocabulary.read_bytes(), vocabulary.suffix)


def test_token_counts_match_full_text_encoding(spark, vocabulary, count):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "<|endoftext|>"),
        *(
            (row["doc_id"], row["text"])
            for row in read_table_rows("sf0.001", "documents")
        ),
    ]
    indexed = index_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)), str(vocabulary)
    )
    assert collect_sorted_rows(
        indexed.select("doc_id", "n_tokens", "key")
    ) == collect_sorted_rows([(i, count(text), "mine") for i, text in rows])


_PARTS = [*"'lsre  \n\t1.é中Σ\u2581\u0301\u00a0", "word", " the", "'ll", " a b c" * 15]
_TEXTS = st.lists(st.sampled_from(_PARTS), max_size=60).map("".join)


@settings(max_examples=500, deadline=None)
@given(
    _TEXTS,
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(0, 3) | st.integers(0, 400), _TEXTS),
        max_size=8,
    ),
)
def test_token_count_and_subtree_sums_are_correct_after_arbitrary_edits(
    encoder, count, text, edits
):
    tree = TokenTree.of_text(text, encoder)
    for relative_offset, n_removed, replacement in edits:
        start = round(relative_offset * len(text))
        end = min(start + n_removed, len(text))
        text = text[:start] + replacement + text[end:]
        tree.follow_edit(text, start, end, encoder)
        assert (tree.chars[1], tree.n_tokens) == (len(text), count(text))
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


@pytest.mark.parametrize("joint", ["'l", "'", "  ", " \n ", "x", "1"])
def test_edits_at_leaf_boundary(encoder, count, joint):
    for n_before in range(29, 34):
        text = " a" * n_before + joint + ".b" * 40
        for start in range(2 * n_before - 2, 2 * n_before + 6):
            for n_removed, replacement in (
                (0, "l"),
                (0, " "),
                (1, ""),
                (1, "s"),
                (2, "\n"),
            ):
                tree = TokenTree.of_text(text, encoder)
                edited = text[:start] + replacement + text[start + n_removed :]
                tree.follow_edit(edited, start, start + n_removed, encoder)
                assert tree.n_tokens == count(edited), edited


def test_token_count_after_deleting_and_restoring_any_prefix(encoder, count):
    text = "Start" + " word" * 70
    for n_removed in range(len(text) + 1):
        tree = TokenTree.of_text(text, encoder)
        tree.follow_edit(text[n_removed:], 0, n_removed, encoder)
        assert tree.n_tokens == count(text[n_removed:])
        tree.follow_edit(text, 0, 0, encoder)
        assert tree.n_tokens == count(text)


def test_stored_trees_are_updated_incrementally(spark, vocabulary, count, out):
    cases = [
        (
            LONG_TEXT,
            [(500_000, 500_010, "new"), (None, None, "!")],
            f"{LONG_TEXT[:500_000]}new{LONG_TEXT[500_010:]}!",
        ),
        (
            "Hello world",
            [(-5, 5, None), None, (99, 120, "s"), (1, 0, "new ")],
            " new worlds",
        ),
        ("Gone", [(0, 4, "")], ""),
        ("Untouched", None, "Untouched"),
        (None, [(0, 0, "From nothing")], "From nothing"),
        (None, [], None),
    ]
    docs = frame(
        spark,
        f"doc_id bigint, text string, edits {EDITS_TYPE}",
        [(i, *case[:2]) for i, case in enumerate(cases)],
    )
    index_tokens(with_conflicting_columns(docs), str(vocabulary)).write.parquet(out)
    edited = (
        apply_edits(spark.read.parquet(out), str(vocabulary))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_tokens) for row in edited] == [
        (text, count(text)) for *_, text in cases
    ]
    assert edited[0].n_chars_encoded < 1000


def test_stale_tree_is_rebuilt(spark, vocabulary, count):
    same_length_df = index_tokens(
        create_documents_df(spark, ["1 2 3 4 5 6 7 8 9 0 1 2"])
    )
    stale_df = same_length_df.withColumn("text", F.lit("changed behind its back"))
    (row,) = apply_edits(
        stale_df.withColumn("edits", F.lit(None).cast(EDITS_TYPE)), str(vocabulary)
    ).collect()
    assert row.n_tokens == count("changed behind its back")


def test_empty_input_and_missing_vocabulary(spark):
    empty_df = create_documents_df(spark, []).withColumn(
        "edits", F.lit(None).cast(EDITS_TYPE)
    )
    assert apply_edits(index_tokens(empty_df)).collect() == []
    with pytest.raises(MissingInputError, match="no vocabulary"):
        index_tokens(empty_df, "absent.tiktoken")


def test_rejects_vocabulary_with_cross_word_merges_or_unsupported_format():
    # A synthetic vocabulary that merges a letter with the following space.
    cross_word_tokenizer = Tokenizer(
        models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])
    )
    with pytest.raises(ValueError, match="span words"):
        open_vocabulary(cross_word_tokenizer.to_str().encode(), ".json")
    with pytest.raises(ValueError, match="must end in"):
        open_vocabulary(b"", ".txt")
