"""A naive Bayes classifier of a text's domain, trained and applied with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.limits import collect_with_limit
from yearbook.llm.expressions import double_array, evaluate_once

# The model is part of the query plan, with a number per domain and bucket of words.
MAX_DOMAINS = 100
N_BUCKETS = 4096
UNKNOWN_DOMAIN = "unknown"


@dataclass(frozen=True)
class DomainClassifier:
    """For each domain, its log prior and the log probability of each bucket of words."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_frequencies: np.ndarray

    def classify(self, text: Column | str) -> Column:
        """A struct of `n_tokens` (words between white space) and `posteriors`, in the order of `domains`.

        Words are far from independent, so their evidence is divided by the root of their number. That keeps
        short and mixed texts soft. A null or wordless text gets the priors.
        """
        return evaluate_once(_hash_words_to_buckets(text), self._classify_buckets)

    def _classify_buckets(self, buckets: Column) -> Column:
        damping = F.sqrt(F.greatest(F.size(buckets), F.lit(1)))
        tables = map(double_array, self.log_frequencies)
        logits = [
            float(prior) + _sum_at_indices(table, buckets) / damping
            for prior, table in zip(self.log_priors, tables)
        ]
        posteriors = evaluate_once(F.array(*logits), _softmax)
        return F.struct(
            F.size(buckets).cast("bigint").alias("n_tokens"),
            posteriors.alias("posteriors"),
        )


def fit_domain_classifier(
    labelled: DataFrame, text_col: str = "text", domain_col: str = "domain"
) -> DomainClassifier:
    """Count the words of every labelled row by domain. Only those counts are collected.

    Rows with a null domain are left out, and repeated rows count again. Without any row there is one domain,
    `unknown`. More than `MAX_DOMAINS` domains are an error.
    """
    rows = labelled.select(
        F.col(domain_col).cast("string").alias("domain"),
        _hash_words_to_buckets(text_col).alias("buckets"),
    )
    rows = rows.where(F.col("domain").isNotNull())
    sizes = dict(
        sorted(
            collect_with_limit(rows.groupBy("domain").count(), MAX_DOMAINS, "domains")
        )
    ) or {UNKNOWN_DOMAIN: 1}
    domains = tuple(sizes)
    counts = np.zeros((len(domains), N_BUCKETS))
    words = rows.select("domain", F.explode("buckets").alias("bucket"))
    for domain, bucket, count in words.groupBy("domain", "bucket").count().collect():
        counts[domains.index(domain), bucket] = count
    # Smoothing towards the pooled frequencies keeps a domain with few examples from claiming all rare words.
    pooled = counts.sum(axis=0) + 1
    smoothed = counts + pooled * N_BUCKETS / pooled.sum()
    log_frequencies = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return DomainClassifier(
        domains, np.log(list(sizes.values())), log_frequencies.round(3)
    )


def _hash_words_to_buckets(text: Column | str) -> Column:
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")
    return F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(N_BUCKETS)))


def _sum_at_indices(table: Column, places: Column) -> Column:
    return evaluate_once(
        table,
        lambda values: F.aggregate(
            places, F.lit(0.0), lambda total, place: total + values[place]
        ),
    )


def _softmax(logits: Column) -> Column:
    def normalized(odds: Column) -> Column:
        return F.transform(
            odds,
            lambda odd: odd
            / F.aggregate(odds, F.lit(0.0), lambda total, each: total + each),
        )

    return evaluate_once(
        F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits))),
        normalized,
    )
