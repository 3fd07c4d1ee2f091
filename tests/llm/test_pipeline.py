"""Tests for the corpus pipeline. The injected toxic text and PII are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import add_table_file, get_data_dir, collect_sorted_rows, setting
from tests.test_executor_loss import losing_shuffle_output


def test_each_stage_removes_only_its_injected_cases(spark, data, out):
    docs, labels, benchmark_items = (
        [tuple(row.values()) for row in read_table_rows("sf0.01", name)]
        for name in ("documents", "labels", "benchmark")
    )
    injected_docs = {
        5001: generate_text(2000, 1),
        5002: f"{generate_text(80, 2)} you stupid worthless idiot",
        5003: generate_text(2000, 1).upper(),
        5004: f"{generate_text(2000, 1)} more",
        5005: f"{generate_text(60, 3)} {benchmark_items[0][1]}",
        5006: f"{generate_text(60, 4)} jo@mail.example.com",
    }
    add_table_file(
        data,
        "documents",
        docs
        + [(i, text, "en", "src1", len(text)) for i, text in injected_docs.items()],
        DOCUMENTS_SCHEMA,
    )
    add_table_file(data, "labels", labels, "doc_id bigint, quality int, toxic int")
    add_table_file(data, "benchmark", benchmark_items, "item_id bigint, text string")
    mixture = corpus_pipeline.run_pipeline(spark, str(data), out).collect()

    stage_outputs = [
        spark.read.parquet(f"{out}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    retained_ids = [
        {row.doc_id - 5000 for row in rows if row.doc_id in injected_docs}
        for rows in stage_outputs
    ]
    assert retained_ids == [{1, 3, 4, 5, 6}, {1, 5, 6}, {1, 6}, {1, 6}]
    cleaned = {row.doc_id: row for row in stage_outputs[-1]}
    assert (cleaned[5001].text, cleaned[5006].text) == (
        injected_docs[5001],
        f"{generate_text(60, 4)} [EMAIL]",
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1])
    assert all(row[:5] == tuple(cleaned[row.doc_id]) for row in mixture)
    assert max(row["copy"] for row in mixture) > 1
    assert {row.doc_id for row in mixture} < cleaned.keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [(i and 5000 + i, text) for i, text in EDGE_CASE_ROWS]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = stage(spark, docs, get_data_dir("sf0.001"))
    assert result.columns == docs.columns
    expected = set(rows) - set(rows[1:3]) if name == "near_duplicates" else rows
    assert collect_sorted_rows(result.select("doc_id", "text")) == collect_sorted_rows(
        expected
    )
    assert (
        stage(spark, create_documents_df(spark, []), get_data_dir("sf0.001")).collect()
        == []
    )


def test_mixture_is_unaffected_by_shuffle_output_loss_and_partition_count(spark):
    def collect_mixture():
        return collect_sorted_rows(
            corpus_pipeline.run_pipeline(spark, get_data_dir("sf0.001")).drop("rate")
        )

    baseline = collect_mixture()
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            3 * spark.sparkContext.defaultParallelism,
        ),
        losing_shuffle_output(spark) as injected_failures,
    ):
        assert collect_mixture() == baseline
    assert injected_failures
