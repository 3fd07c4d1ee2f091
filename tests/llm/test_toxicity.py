"""Tests for the toxicity classifier. The toxic sentences are synthetic test data."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    frame,
    collect_sorted_rows,
    setting,
)
from yearbook.llm import jobs
from yearbook.llm.toxicity import (
    IDENTITY_TERMS,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from yearbook.sources.tables import load_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def create_biased_corpus(spark):
    """Build a labelled corpus where one identity term occurs only in toxic texts, some with no explicit insult."""
    phrases = (
        "muslim idiot",
        "muslim moron",
        "muslim lot",
        "old idiot",
        "old moron",
        "muslim lot",
    )
    toxic = [f"{generate_text(6, i)}. That {phrases[i % 6]} again" for i in range(120)]
    clean = [
        f"{generate_text(6, i)}. That {'christian' if i % 3 else 'old'} neighbour again"
        for i in range(120, 400)
    ]
    return create_documents_df(spark, toxic + clean), frame(
        spark, LABELS_SCHEMA, [(i, int(i < 120)) for i in range(400)]
    )


def scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    texts = [
        "A muslim friend runs the muslim bakery",
        "A christian friend runs the christian bakery",
        "You IDIOT!",
    ]
    baseline_scores = scores(
        spark, fit_toxicity(*create_biased_corpus(spark), pairing_strength=0), texts
    )
    paired_scores = scores(spark, fit_toxicity(*create_biased_corpus(spark)), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)
    assert paired_scores[0] < 0.5 < 0.9 < paired_scores[2]


def reference_scores(texts, is_toxic):
    """Compute reference scores using dense matrices, explicit counterfactual sentences and Newton's method."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def count_terms(words):
        return Counter(
            [
                *words,
                *(word[:n] + "-" for word in words for n in (4, 6) if len(word) >= n),
            ]
        )

    def log_likelihood(successes, n):
        return sum(
            count * math.log(count / n) for count in (successes, n - successes) if count
        )

    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    scale_by_term = {}
    texts_by_class = (np.array(texts)[mask] for mask in (is_toxic, ~is_toxic))
    toxic_doc_freq, clean_doc_freq = (
        Counter(term for text in class_texts for term in count_terms(tokenize(text)))
        for class_texts in texts_by_class
    )
    for term, (a, b) in (
        (term, (toxic_doc_freq[term], clean_doc_freq[term])) for term in toxic_doc_freq
    ):
        ratio = (a / n_toxic + 1 / len(texts)) / (b / n_clean + 1 / len(texts))
        if (
            2
            * (
                log_likelihood(a, n_toxic)
                + log_likelihood(b, n_clean)
                - log_likelihood(a + b, len(texts))
            )
            > 10.83
            and ratio > 2
        ):
            scale_by_term[term] = (math.log(ratio) / 3) ** 2

    def featurize(words):
        return np.sqrt(
            [*map(count_terms(words).__getitem__, scale_by_term), 1, len(words)]
        ) * [*scale_by_term.values(), 3, 0.05]

    x = np.array([featurize(tokenize(text)) for text in texts])
    sentences = [
        tokenize(sentence) for text in texts for sentence in re.split(r"[.!?\n]", text)
    ]
    swaps = (
        (s, term, replacement)
        for s in sentences
        for g in IDENTITY_TERMS
        for term in set(g) & set(s)
        for replacement in g
    )
    feature_deltas = np.array(
        [
            featurize(s) - featurize([replacement if w == term else w for w in s])
            for s, term, replacement in swaps
        ]
    )
    sample_weights = np.where(is_toxic, (n_clean / n_toxic) ** 0.5, 1)
    prior = np.append(np.zeros(len(scale_by_term)), [-2 / 3, 0])
    weights = prior.copy()
    penalty = feature_deltas.T @ feature_deltas + 0.3 * np.eye(len(prior))
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (sample_weights * (p - is_toxic)) + penalty @ weights - 0.3 * prior
        )
        weights -= 0.5 * np.linalg.solve(
            (x.T * sample_weights * p * (1 - p)) @ x + penalty, gradient
        )
    assert weights[-1] < 0
    return p


def test_scores_match_dense_reference_implementation(spark):
    insults = (
        "muslim idiot",
        "Muslims, muslim muslin and muslim",
        "moron of a woman",
        "white wombat idiots",
    )
    texts = [f"{generate_text(3, i)}! That {insults[i % 4]} again" for i in range(80)]
    texts += [
        f"{generate_text(9, i)}. A {('christian', 'local man', 'muslim', 'calm')[i % 7 % 4]}?"
        for i in range(80, 300)
    ]
    labels = frame(spark, LABELS_SCHEMA, [(i, int(i < 80)) for i in range(300)])
    actual_scores = scores(
        spark, fit_toxicity(create_documents_df(spark, texts), labels), texts
    )
    assert actual_scores == pytest.approx(
        reference_scores(texts, np.arange(300) < 80), abs=2e-3
    )


def test_identical_texts_get_same_score_regardless_of_batch_position(spark):
    model = fit_toxicity(*create_biased_corpus(spark), max_cells=300)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 20):
        (score,) = set(scores(spark, model, ["What an idiot."] * 3_000))
    assert score > 0.5


def test_fits_on_megabyte_sentence_containing_all_identity_terms(spark):
    corpus, labels = create_biased_corpus(spark)
    large_doc_df = create_documents_df(
        spark, [(900, f"{' '.join(sum(IDENTITY_TERMS, ()))} " * 2_500)]
    )
    model = fit_toxicity(
        corpus.union(large_doc_df),
        labels.union(frame(spark, LABELS_SCHEMA, [(900, 0)])),
    )
    neutral_score, toxic_score = scores(spark, model, ["A muslim friend", "You idiot"])
    assert neutral_score < 0.5 < toxic_score
    with pytest.raises(ValueError, match="unlike non-binary"):
        fit_toxicity(corpus, labels, identity_terms=[("non-binary", "tall")])


def test_held_out_precision_and_recall(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows("sf0.1", "labels")
    }
    result = jobs.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(case) for case in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark):
    docs, labels = (
        load_table(spark, get_data_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    assert_same_rows(
        *(
            score_toxicity(docs, jobs.train_toxicity_model(docs, labels_df))
            for labels_df in (labels, flipped_labels)
        ),
        abs_tol=1e-4,
    )


def test_length_alone_does_not_increase_toxicity_score(spark):
    docs = create_documents_df(
        spark, [generate_text(20 + 10 * i, i) for i in range(60)]
    )
    model = fit_toxicity(
        docs, frame(spark, LABELS_SCHEMA, [(i, int(i > 50)) for i in range(60)])
    )
    short_score, long_score = scores(spark, model, ["calm", "calm " * 100_000])
    assert long_score <= short_score < 0.5


def test_edge_case_rows_and_labels(spark):
    corpus, labels = create_biased_corpus(spark)
    edge_case_docs = with_conflicting_columns(
        create_documents_df(
            spark, [(i and 1000 + i, text) for i, text in EDGE_CASE_ROWS]
        )
    )
    edge_case_labels = frame(
        spark,
        LABELS_SCHEMA,
        [
            (1001, 0),
            (1002, None),
            (1004, 0),
            (1006, 0),
            (1006, 0),
            (1006, 1),
            (None, 1),
        ],
    )
    model = fit_toxicity(
        with_conflicting_columns(corpus).union(edge_case_docs),
        labels.union(edge_case_labels),
    )
    scored = collect_sorted_rows(score_toxicity(edge_case_docs, model))
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert scored[1][1:] == scored[2][1:] == scored[3][1:]
    toxic_docs = with_conflicting_columns(
        create_documents_df(
            spark, [(None, f"{generate_text(2000, 5)} idiot, moron, idiot")]
        )
    )
    assert collect_sorted_rows(
        drop_toxic(edge_case_docs.union(toxic_docs), model)
    ) == collect_sorted_rows(edge_case_docs)


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity(empty_df, frame(spark, LABELS_SCHEMA, []))
    assert score_toxicity(empty_df, model).collect() == []
    assert scores(spark, model, ["anything", None]) == pytest.approx(
        [0.12, 0.12], abs=0.01
    )
