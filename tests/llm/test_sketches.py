import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows
from yearbook.llm.sketches import (
    sketch_to_hex,
    fingerprint_documents,
    merge_sketches,
    sketch,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compare_fingerprints(spark, pairs, k=128):
    df = frame(
        spark,
        "doc_id bigint, text string, other string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    return sorted(fingerprint_documents(df, against=["other"], k=k).collect())


def test_metrics_are_exact_for_short_texts(spark):
    pairs = [
        ("a b c d e f g", "B c d e f g h i"),
        ("a b", "a b c"),
        (None, ""),
        ("a", None),
        (None, "a"),
    ]
    metrics = [
        (row.n_shingles, row.other.resemblance, row.other.containment)
        for row in compare_fingerprints(spark, pairs)
    ]
    assert metrics == [(3, 2 / 5, 2 / 3), (1, 0, 0), (0, 1, 1), (1, 0, 0), (0, 0, 1)]


def test_estimates_are_within_tolerance_and_unbiased(spark):
    pairs = [
        (
            f"{generate_text(40 * i, i)} {generate_text(900, -i - 100)}",
            f"{generate_text(500, i + 500)} {generate_text(40 * i, i)}",
        )
        for i in range(60)
    ]
    errors = []
    for row, (a, b) in zip(
        compare_fingerprints(spark, pairs, k=256),
        (map(shingles, pair) for pair in pairs),
    ):
        intersection_size = len(a & b)
        errors.append(
            (
                row.n_shingles / len(a) - 1,
                row.other.resemblance - intersection_size / len(a | b),
                row.other.containment - intersection_size / len(a),
            )
        )
    for metric_errors, tolerance in zip(zip(*errors), (0.25, 0.12, 0.12)):
        assert max(map(abs, metric_errors)) < tolerance
        assert abs(sum(metric_errors) / len(metric_errors)) < 0.02


def test_merged_chunk_sketches_match_full_document_sketch(spark, many_partitions):
    words = generate_text(5000, seed=3).split()
    chunks = [
        ("whole", " ".join(words[start : start + 104])) for start in range(0, 5000, 100)
    ]
    chunks_df = frame(
        spark,
        "name string, text string",
        [*chunks, chunks[0], (None, "a b"), ("blank", None)],
    )
    merged = merge_sketches(fingerprint_documents(chunks_df, keep=["name"]), ["name"])
    full_docs = frame(
        spark,
        "name string, text string",
        [("whole", " ".join(words)), (None, "a b"), ("blank", "")],
    )
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        fingerprint_documents(full_docs, keep=["name"])
    )


def test_edge_case_rows(spark):
    rows = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        keep=["doc_id", "text"],
    ).collect()
    assert collect_sorted_rows([row[:2] for row in rows]) == collect_sorted_rows(
        EDGE_CASE_ROWS
    )
    for row in rows:
        assert row.n_shingles == pytest.approx(
            len(shingles(row.text)), rel=0.3 if row.text == LONG_TEXT else 0
        )


def test_sketch_is_independent_of_other_rows_in_batch(spark):
    texts = ["one two", generate_text(50, 1), "", "one two", "x", generate_text(50, 1)]
    batched = (
        create_documents_df(spark, texts)
        .coalesce(1)
        .select("text", sketch_to_hex(sketch("text")))
    )
    unbatched = [
        create_documents_df(spark, [text])
        .select("text", sketch_to_hex(sketch("text")))
        .first()
        for text in texts
    ]
    assert collect_sorted_rows(batched) == collect_sorted_rows(unbatched)


def test_empty_input(spark):
    assert (
        merge_sketches(
            fingerprint_documents(create_documents_df(spark, [])), ["doc_id"]
        ).collect()
        == []
    )


def test_duplicates_share_fingerprint_and_conflicting_columns_are_overwritten(
    spark, many_partitions
):
    duplicates = with_conflicting_columns(
        create_documents_df(spark, ["A text that ends in white space\n"] * 500)
    )
    result = fingerprint_documents(duplicates, keep=["text", "sketch", "n_shingles"])
    assert (
        result.columns == ["text", "sketch", "n_shingles"]
        and result.distinct().count() == 1
    )
