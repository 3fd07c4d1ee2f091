"""Filter, join and sample document rows, regardless of any additional columns in their schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.limits import broadcast_if_small
from yearbook.storage.workspace import materialize_as_parquet


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact row key. Unlike the id, it is never null and distinguishes texts that share an id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str, id_col: str, text_col: str
) -> DataFrame:
    """Keep the rows whose `row_key` is ("semi") or is not ("anti") in the single-column DataFrame `keys`.

    The keys are counted first, so texts are shuffled only if there are too many keys to broadcast.
    """
    key_col = "key"
    while key_col in map(str.lower, docs.columns):
        key_col += "_"
    keys = materialize_as_parquet(keys.toDF(key_col))
    return docs.join(
        broadcast_if_small(keys, keys.count()),
        row_key(id_col, text_col) == F.col(key_col),
        how,
    )


def salted_lookup(df: DataFrame, lookup: DataFrame, on: str, salt_by: str) -> DataFrame:
    """Left-join a narrow DataFrame to a lookup table that is unique on `on`, salting the join key to handle skew.

    The salt is a hash of `salt_by` modulo the number of shuffle partitions. Each lookup row is replicated
    only for the salts that occur with its key.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    replicated_lookup = salted.select(on, "salt").distinct().join(lookup, on)
    return salted.join(replicated_lookup, [on, "salt"], "left").drop("salt")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def take_stratified_sample(df: DataFrame, sort_key: Column, n_rows: int) -> DataFrame:
    """Return the `n_rows` rows with the lowest `sort_key`, a uniform draw times the size of the row's stratum.

    Rows far above the expected cutoff are filtered out first, or every task would send `n_rows` to the final task.
    """
    return (
        df.where(sort_key <= 2 * n_rows + 100)
        .orderBy(sort_key, *df.columns)
        .limit(n_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_labels: int, id_col: str = "doc_id"
) -> DataFrame:
    """Join documents to at most `max_labels` rows of `labels`, sampled by id hash, and materialize the result.

    Sampling happens before the join, so the corpus is scanned once and not shuffled. Rows are deduplicated,
    and null ids never match.
    """
    n_ids = labels.agg(F.approx_count_distinct(id_col)).first()[0]
    sampled_labels = take_stratified_sample(
        labels.distinct(), deterministic_uniform(id_col) * n_ids, max_labels
    )
    return materialize_as_parquet(
        docs.join(broadcast_if_small(sampled_labels, max_labels), id_col).distinct()
    )
