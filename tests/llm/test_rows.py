from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, setting
from yearbook import limits
from yearbook.llm.rows import filter_by_keys, labelled_sample, row_key, salted_lookup


def test_salted_lookup_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(8_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS value")
    lookup_df = spark.range(-1, 100).selectExpr("id AS value", "id * 2 AS twice")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = salted_lookup(skewed_df, lookup_df, "value", "id")
        partition_sizes = [
            size for _, size in result.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sorted(result.collect()) == sorted(
            skewed_df.join(lookup_df, "value", "left").collect()
        )
    assert max(partition_sizes) < 4_000


def test_filter_by_keys_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", 0)
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    keys = create_documents_df(spark, [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[-2:]]).select(
        row_key("doc_id", "text")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        filtered_df = filter_by_keys(docs, keys, "anti", "doc_id", "text")
        assert collect_sorted_rows(
            filtered_df.select("doc_id", "text")
        ) == collect_sorted_rows(EDGE_CASE_ROWS[1:-2])


def test_sample_has_requested_size_regardless_of_partitioning_and_duplicates(spark):
    docs = spark.range(20_000).toDF("doc_id")
    samples = [
        collect_sorted_rows(labelled_sample(docs, labels, 300))
        for labels in (docs, docs.union(docs).repartition(7))
    ]
    assert len(samples[0]) == 300
    assert samples[0] == samples[1]
