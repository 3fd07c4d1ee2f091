from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir, frame, get_physical_plan, collect_sorted_rows
from yearbook import limits
from yearbook.llm import jobs, mixing
from yearbook.llm.domains import N_BUCKETS, fit_domain_classifier
from yearbook.llm.mixing import (
    Damping,
    MixtureTargets,
    compute_smoothed_weights,
    sample_mixture,
    compute_mixing_rates,
)

SYLLABLES = {"law": "ba de ki lo", "code": "ki lo mu na", "news": "mu na pe ba"}
LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(80, i, syllables), domain)
        for domain, syllables in SYLLABLES.items()
        for i in range(60)
    ]
    return fit_domain_classifier(
        frame(spark, LABELLED_SCHEMA, [*rows, (None, "law"), ("no label", None)])
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus of short, and therefore ambiguous, texts: mostly law, with half from one source."""
    domains = ["law"] * 4 + ["code"] * 2 + ["news"]
    sources = ["hot", "hot", "hot", "a", "b", None]
    rows = [
        (
            i,
            generate_text(5 + i % 40, i, SYLLABLES[domains[i % 7]]),
            None,
            sources[i % 6],
            None,
        )
        for i in range(1200)
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def expected_tokens(rows):
    by_domain, by_source = Counter(), Counter()
    for row in rows:
        by_source[row.source] += row.rate * row.n_tokens
        by_domain.update(
            {
                domain: row.rate * row.n_tokens * posterior
                for domain, posterior in row.posteriors.items()
            }
        )
    return dict(by_domain), dict(by_source)


def test_posteriors_match_reference_naive_bayes(spark, classifier):
    words_by_domain = {
        domain: " ".join(generate_text(80, i, syllables) for i in range(60)).split()
        for domain, syllables in sorted(SYLLABLES.items())
    }
    vocabulary = frame(
        spark,
        "word string",
        [(word,) for word in set().union(*words_by_domain.values())],
    )
    bucket_by_word = dict(
        vocabulary.select("word", F.pmod(F.hash("word"), F.lit(N_BUCKETS))).collect()
    )
    counts = np.array(
        [
            np.bincount(list(map(bucket_by_word.get, words)), minlength=N_BUCKETS)
            for words in words_by_domain.values()
        ]
    )
    smoothed = counts + N_BUCKETS * (counts.sum(axis=0) + 1) / (
        counts.sum() + N_BUCKETS
    )
    log_frequencies = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    test_docs = [
        [],
        ["kilo"],
        ["kilo", "muna", "kilo"],
        words_by_domain["law"][:9] + words_by_domain["news"][:7],
    ]
    result = create_documents_df(spark, map(" ".join, test_docs)).select(
        "doc_id", classifier.classify("text")
    )
    for words, (_, (n_tokens, posteriors)) in zip(
        test_docs, sorted(result.collect()), strict=True
    ):
        scaled_log_likelihood = (
            log_frequencies[:, list(map(bucket_by_word.get, words))].sum(axis=1)
            / max(len(words), 1) ** 0.5
        )
        unnormalized = np.exp(scaled_log_likelihood) * [60, 61, 60]
        assert n_tokens == len(words) and posteriors == pytest.approx(
            unnormalized / unnormalized.sum(), abs=2e-3
        )


def test_expected_totals_match_domain_and_source_targets(corpus, classifier):
    targets = MixtureTargets(
        {"law": 3, "code": 4, "news": 3, "absent": 9},
        {"hot": 1, "a": 1, "b": 2, "gone": 5},
        20_000,
    )
    result = compute_mixing_rates(corpus, classifier, targets)
    rows = result.collect()
    by_domain, by_source = expected_tokens(rows)
    null_source_tokens = (
        20_000
        * sum(row.n_tokens for row in rows if row.source is None)
        / sum(row.n_tokens for row in rows)
    )
    tokens_per_weight = (20_000 - null_source_tokens) / 4
    assert by_domain == pytest.approx(
        {"law": 6000, "code": 8000, "news": 6000}, rel=0.005
    )
    assert by_source == pytest.approx(
        {
            None: null_source_tokens,
            "hot": tokens_per_weight,
            "a": tokens_per_weight,
            "b": 2 * tokens_per_weight,
        },
        rel=0.005,
    )
    assert min(row.rate for row in rows) >= 0
    assert sum(max(row.posteriors.values()) < 0.95 for row in rows) > 50
    assert_no_python_udfs(result)


def test_infeasible_targets_converge_to_least_squares_optimum(
    corpus, classifier, caplog, monkeypatch
):
    monkeypatch.setattr(mixing, "_STEPS_BETWEEN_SAVES", 2)
    rows = compute_mixing_rates(
        corpus, classifier, MixtureTargets({"news": 9, "code": 1}, max_rate=2)
    ).collect()
    tokens, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    memberships = np.array(
        [
            [*(row.posteriors[domain] for domain in ("law", "code", "news")), 1]
            for row in rows
        ]
    )
    target_tokens = tokens.sum() * np.array([0, 0.1, 0.9, 1])
    available_tokens = tokens @ memberships
    optimal_rates = np.ones(len(rows))
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates
            - memberships
            @ (
                (optimal_rates * tokens @ memberships - target_tokens)
                / available_tokens
            )
            / 2,
            0,
            2,
        )
    actual_loss, optimal_loss = (
        np.sum(
            (candidate_rates * tokens @ memberships - target_tokens) ** 2
            / available_tokens
        )
        for candidate_rates in (rates, optimal_rates)
    )
    assert actual_loss == pytest.approx(optimal_loss, rel=1e-3)
    assert (rates.min(), rates.max()) == (0, 2)
    assert "cannot all be met" in caplog.text


def test_damped_rates_match_gradient_descent_and_limit_tiny_source_upsampling(
    spark, corpus, classifier
):
    extra_docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(-1, "bade", None, "tiny", None), (-2, "bade", None, "a", None)],
    )
    targets = MixtureTargets(dict.fromkeys(SYLLABLES, 1), Damping(0.2))
    rows = sorted(
        compute_mixing_rates(corpus.union(extra_docs), classifier, targets).collect()
    )
    tokens, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    memberships = np.array(
        [
            [*row.posteriors.values(), row.source == "hot", row.source != "hot"]
            for row in rows
        ]
    )
    available_tokens = tokens @ memberships
    weights = np.array(
        [(available_tokens[3] * 0.2 * tokens.sum()) ** 0.5, available_tokens[4]]
    )
    target_tokens = tokens.sum() * np.array(
        [1 / 3, 1 / 3, 1 / 3, *weights / weights.sum()]
    )
    expected_rates = np.ones(len(rows))
    for _ in range(2_000):
        expected_rates = np.maximum(
            expected_rates
            - memberships
            @ (
                (expected_rates * tokens @ memberships - target_tokens)
                / available_tokens
            )
            / 2,
            0,
        )
    assert rates == pytest.approx(expected_rates, abs=0.02)
    assert rates * tokens @ memberships == pytest.approx(target_tokens, rel=0.005)
    assert rates[0] == rates[1] < 3


def test_upsampling_one_row_is_distributed_across_partitions(spark, classifier):
    mixture = sample_mixture(
        create_documents_df(spark, ["bade"]),
        classifier,
        MixtureTargets({}, token_budget=100_001),
    )
    assert (
        tuple(
            mixture.selectExpr("count(DISTINCT copy)", "count(1)", "max(copy)").first()
        )
        == (100_001,) * 3
    )
    assert (
        mixture.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000
    )


def test_mixture_matches_sampled_copy_counts_regardless_of_partitioning(
    corpus, classifier
):
    targets = MixtureTargets(
        dict.fromkeys(SYLLABLES, 1), compute_smoothed_weights(corpus)
    )
    rates = compute_mixing_rates(corpus.repartition(5), classifier, targets).collect()
    mixture = sample_mixture(corpus, classifier, targets)
    assert "Exchange" not in get_physical_plan(mixture)
    assert collect_sorted_rows(mixture.select("doc_id", "copy")) == sorted(
        (row.doc_id, i + 1) for row in rates for i in range(row.n_copies)
    )
    sampled_tokens, input_tokens = (
        sum(row.n_tokens * (row.n_copies if count_copies else 1) for row in rates)
        for count_copies in (True, False)
    )
    assert sampled_tokens == pytest.approx(input_tokens, rel=0.05)


def test_square_root_smoothing_with_many_sources(spark, classifier):
    sources = ["hot"] * 500 + [f"small{i}" for i in range(999)]
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, "ba de ki", None, source, None) for i, source in enumerate(sources)],
    )
    _, by_source = expected_tokens(
        compute_mixing_rates(
            docs, classifier, MixtureTargets({}, compute_smoothed_weights(docs))
        ).collect()
    )
    tokens_per_weight = 3 * len(sources) / (500**0.5 + 999)
    assert by_source == pytest.approx(
        {
            name: tokens_per_weight * size**0.5
            for name, size in Counter(sources).items()
        },
        rel=0.005,
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_broadcast_and_salted_joins_match_inlined_source_lookup(
    corpus, classifier, monkeypatch, broadcast_limit
):
    targets = MixtureTargets({"law": 2, "code": 1, "news": 1}, {"hot": 1, "a": 1})
    inlined = collect_sorted_rows(
        sample_mixture(corpus, classifier, targets).drop("rate")
    )
    monkeypatch.setattr(mixing, "_MAX_INLINED_SOURCES", 0)
    monkeypatch.setattr(mixing, "_STEPS_BETWEEN_SAVES", 2)
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", broadcast_limit)
    assert (
        collect_sorted_rows(sample_mixture(corpus, classifier, targets).drop("rate"))
        == inlined
    )


def test_rejects_negative_weight_in_weights_table(spark, corpus, classifier):
    weights = frame(spark, "source string, weight double", [("hot", 1.0), ("a", -1.0)])
    with pytest.raises(ValueError, match="negative"):
        compute_mixing_rates(corpus, classifier, MixtureTargets({}, weights))


def test_job_meets_domain_weights_and_predicts_languages(spark):
    rows = jobs.mixture_rates(spark, get_data_dir("sf0.01")).collect()
    n_tokens = sum(row.n_tokens for row in rows)
    shares = {
        domain: tokens / n_tokens for domain, tokens in expected_tokens(rows)[0].items()
    }
    assert shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.003)
    labelled_ids = {row["doc_id"] for row in read_table_rows("sf0.01", "labels")}
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows("sf0.01", "documents")
    }
    predictions = {
        row.doc_id: max(set(languages.values()), key=row.posteriors.get) for row in rows
    }
    assert (
        np.mean(
            [predictions[i] == languages[i] for i in languages.keys() - labelled_ids]
        )
        > 0.95
    )


def test_job_upsamples_rare_language_to_target_weight(spark):
    sizes = {"en": 52, "de": 20, "fr": 20, "es": 2, jobs.LOW_QUALITY: 6}
    labelled_rows = [
        (f"{domain} " * 100, domain)
        for domain, size in sizes.items()
        for _ in range(size)
    ]
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, None, "web", None) for i, (text, _) in enumerate(labelled_rows)],
    )
    rows = compute_mixing_rates(
        docs,
        fit_domain_classifier(frame(spark, LABELLED_SCHEMA, labelled_rows)),
        jobs.MIXTURE_TARGETS,
    ).collect()
    n_tokens = sum(row.n_tokens for row in rows)
    shares = {
        domain: tokens / n_tokens for domain, tokens in expected_tokens(rows)[0].items()
    }
    assert shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.003)


def test_edge_case_rows(spark, classifier):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    targets = MixtureTargets({"unheard of": 1})
    rates = compute_mixing_rates(docs, classifier, targets).select(
        "doc_id", "n_tokens", "rate", "n_copies"
    )
    assert collect_sorted_rows(rates) == collect_sorted_rows(
        [(i, len((text or "").split()), 1.0, 1) for i, text in EDGE_CASE_ROWS]
    )
    mixture = sample_mixture(docs, classifier, targets)
    assert mixture.columns == docs.columns
    assert collect_sorted_rows(
        mixture.select("doc_id", "text", "copy", "group")
    ) == collect_sorted_rows([(*row, 1, "mine") for row in EDGE_CASE_ROWS])


def test_empty_inputs_and_negative_domain_weight(spark):
    untrained = fit_domain_classifier(frame(spark, LABELLED_SCHEMA, []))
    assert (
        sample_mixture(
            create_documents_df(spark, []), untrained, MixtureTargets({"law": 1})
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        sample_mixture(
            create_documents_df(spark, [None, ""]),
            untrained,
            MixtureTargets({"law": 1}),
        ).select("rate")
    ) == [(1.0,), (1.0,)]
    assert (
        sample_mixture(
            create_documents_df(spark, ["two words"]),
            untrained,
            MixtureTargets({}, token_budget=6),
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="negative"):
        MixtureTargets({"law": -1})
