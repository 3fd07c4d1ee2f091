"""Jobs that run the operators on a data directory with the settings used to build the corpus.

The input tables are `documents(doc_id, text, lang, source, n_chars)`, `labels(doc_id, quality, toxic)`,
`benchmark(item_id, text)`, `pages(page_id, url)` and `embeddings(vec_id, embedding)`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm import (
    decontamination,
    licences,
    mixing,
    simhash,
    top_k,
    toxicity,
    url_filter,
)
from yearbook.llm.domains import DomainClassifier, fit_domain_classifier
from yearbook.llm.pii import detector
from yearbook.llm.pii.candidates import STRICT_KINDS
from yearbook.llm.rows import labelled_sample
from yearbook.sources.tables import load_table

LOW_QUALITY = "low_quality"
# Target token share per domain: high-quality text by language, plus a small share of low-quality text.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.15, LOW_QUALITY: 0.04}
# The token budget equals the corpus size, and sources exceeding 10% of the corpus are downweighted.
MIXTURE_TARGETS = mixing.MixtureTargets(DOMAIN_WEIGHTS, mixing.Damping(0.1))
MAX_DOMAIN_LABELS = 20_000
URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)
QUANTIZING_SCALE = 64
QUERY_ID_STRIDE = 20
N_NEIGHBOURS = 20

_N_FOLDS = 5


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that domains reach their target weights and no source dominates."""
    docs = load_documents(spark, data_dir)
    classifier = train_domain_classifier(docs, load_table(spark, data_dir, "labels"))
    return mixing.compute_mixing_rates(docs, classifier, MIXTURE_TARGETS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the strict spans."""
    docs = load_documents(spark, data_dir)
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detector.find_personal_data(docs, detector.fit_detector(docs)).select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, a count and digest of matched items, and a contamination flag."""
    docs = load_documents(spark, data_dir)
    return decontamination.build_contamination_report(
        docs, load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's whole-text and contained licences, comma-separated, and the most restrictive category."""
    scanned = licences.scan_licences(load_documents(spark, data_dir))
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("whole_text_licences", "licences")}
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled page's verdict and its matching rule from `URL_RULES`. Unmatched pages are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return url_filter.classify_urls(load_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the 20% held out from training."""
    docs = load_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, train_toxicity_model(docs, load_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th id, find the exact top 20 neighbours by inner product of quantized vectors, excluding itself."""
    quantized = top_k.quantize("embedding", QUANTIZING_SCALE).alias("embedding")
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    queries = vectors.where(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    neighbours = top_k.top_inner_products(
        queries, vectors, N_NEIGHBOURS, skip_own_id=True
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `documents` table for text-processing jobs."""
    return load_table(spark, data_dir, "documents", spread=True)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, excluding the held-out labels so that its accuracy can be measured."""
    return toxicity.fit_toxicity(docs, labels.where(~_is_held_out()))


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_DOMAIN_LABELS
) -> DomainClassifier:
    """Train the domain classifier on at most `max_labels` labelled documents.

    A document's domain is `LOW_QUALITY` if its quality is 0, and its language otherwise.
    """
    quality_labels = labels.select("doc_id", "quality").dropna()
    labelled = labelled_sample(
        docs.select("doc_id", "text", "lang"), quality_labels, max_labels
    )
    return fit_domain_classifier(
        labelled.withColumn(
            "domain",
            F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang")),
        )
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS == 0
