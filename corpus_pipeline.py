"""Five-stage pipeline from raw documents to a training mixture, with each stage's output materialized as Parquet.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `labels` and `benchmark`.
All stages preserve extra columns, accept nulls in any column and texts of any length, and return empty output for
empty input. Only the last stage adds columns, `rate` and `copy`, overwriting existing columns with those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm import decontamination, jobs, mixing, simhash, toxicity
from yearbook.llm.pii import detector
from yearbook.sources.tables import load_table
from yearbook.storage.formats import read_table, write_table
from yearbook.storage.workspace import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty, and duplicate rows get the same result."""
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(docs, load_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null and zero-word texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and their duplicates. Null and empty texts are kept."""
    hits = decontamination.find_hits(docs, load_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, hits)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text is not null. No rows are dropped."""
    redacted = detector.redact(docs, detector.fit_detector(docs))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to the target weights, adding `rate` and `copy`. Zero-word texts are kept once."""
    classifier = jobs.train_domain_classifier(docs, load_table(spark, sf_dir, "labels"))
    return mixing.sample_mixture(docs, classifier, jobs.MIXTURE_TARGETS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, writing each result to a new `output_dir` subdirectory named after the stage."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = jobs.load_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        write_table(result, f"{output_root}/{name}")
        docs = read_table(spark, f"{output_root}/{name}", "parquet", result.schema)
    return docs
