import hashlib
import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, frame, collect_sorted_rows
from yearbook.llm import jobs
from yearbook.llm.decontamination import (
    build_contamination_report,
    remove_contaminated_passages,
    drop_contaminated,
    find_hits,
)

QUESTION = "Which of these 13 words is the last one in this made-up question"


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_report(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def create_benchmark_df(spark, items):
    return frame(spark, "item_id bigint, text string", items)


def test_benchmark_overlap_job_matches_reference(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows("sf0.01", "documents")
    ]
    items = [tuple(row.values()) for row in read_table_rows("sf0.01", "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in reference_report(rows, items)
    ]
    result = jobs.benchmark_overlap(spark, get_data_dir("sf0.01"))
    assert any(row[-1] for row in expected)
    assert_same_rows(result, expected)
    assert_no_python_udfs(result)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 1500, 150])
def test_edge_cases_match_reference_with_and_without_sharding(
    spark, max_broadcast_bytes
):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, "last ONE"),
        (8, suffix),
        (7, "grüße"),
        (None, "without an"),
    ]
    items += [(6, None), (5, "?!"), (4, "la " * 15), (3, "GRÜßE aus")]
    rows = [
        *EDGE_CASE_ROWS,
        (11, f"So: {QUESTION.upper().replace(' ', '_')}?"),
        (12, "la " * 40),
        (13, "la " * 12),
    ]
    rows.append((14, "x".join(map(chr, range(256)))))
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    report = build_contamination_report(
        docs,
        with_conflicting_columns(create_benchmark_df(spark, items)),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_same_rows(report, list(reference_report(rows, items)))


def test_matches_variable_length_items_with_shared_prefix(spark):
    words = QUESTION.split()
    items = [(n, " ".join(words[:n])) for n in range(1, 15)] + [
        (20 + n, " ".join(words[5 : 5 + n])) for n in (2, 6)
    ]
    rows = [(n, " ".join(words[:n])) for n in range(15)] + [
        (20 + n, " ".join(words[n:])) for n in range(15)
    ]
    rows += [
        (40 + n, " ".join([*words[1:n], "other", *words[n + 1 :]]))
        for n in range(1, 14)
    ]
    report = build_contamination_report(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_same_rows(report, list(reference_report(rows, items)))


def test_deduplicates_ngrams_shared_by_many_items(spark):
    items = [(n, f"{QUESTION} number {n}") for n in range(4_000)]
    rows = [(n, f"{QUESTION} and {n}") for n in range(2_000)]
    docs = create_documents_df(spark, [*rows, (-1, "clean")])
    assert collect_sorted_rows(
        drop_contaminated(
            docs, find_hits(docs, create_benchmark_df(spark, items))
        ).select("doc_id")
    ) == [(-1,)]
    report = build_contamination_report(
        create_documents_df(spark, rows[:3]), create_benchmark_df(spark, items)
    )
    assert_same_rows(report, list(reference_report(rows[:3], items)))


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    rows = [
        (20, f"{QUESTION} {generate_text(14 * 19, 1)}"),
        (21, f"{QUESTION} {generate_text(14 * 19 + 1, 1)}"),
        (None, QUESTION),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS + rows))
    clean_docs = drop_contaminated(
        docs, find_hits(docs, create_benchmark_df(spark, [(1, QUESTION)]))
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(
        clean_docs.select("doc_id", "text")
    ) == collect_sorted_rows([*EDGE_CASE_ROWS, rows[1]])


def test_passage_removal_preserves_surrounding_text(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (20, f"  (Keep THIS.)\n{QUESTION}?\nAnd that!"),
                (21, QUESTION),
            ],
        )
    )
    clean_docs = remove_contaminated_passages(
        docs, find_hits(docs, create_benchmark_df(spark, [(1, QUESTION)]))
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(
        clean_docs.select("doc_id", "text")
    ) == collect_sorted_rows(
        [*EDGE_CASE_ROWS, (20, "  (Keep THIS.)\nAnd that!"), (21, "")]
    )


def test_empty_corpus_or_benchmark(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [QUESTION])
    assert (
        build_contamination_report(
            empty_df, create_benchmark_df(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        build_contamination_report(docs, create_benchmark_df(spark, []))
    ) == [(0, 14, 0, [], False)]
