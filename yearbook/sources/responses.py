"""Decode stored provider responses.

Bodies are reduced to their `(year, value)` items before deduplication or aggregation.

An item is *valid* if its year has one to four digits and its value is a finite decimal number; either may be
quoted. Invalid items are dropped individually. A body that is not entirely valid JSON yields no items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.http import is_retryable_status, is_success_status
from yearbook.functions.values import spells_number, is_year_string
from yearbook.limits import estimate_num_partitions
from yearbook.sources.layouts import parse_body_content

SERIES_KEYS = ("provider", "entity", "code")

RETRYABLE = "retryable"
FAILED = "failed"
MALFORMED = "malformed"
EMPTY = "empty"
OK = "ok"

# Target response bytes per task when sorting and grouping items, and per-response overhead excluding the body.
_TASK_BYTES = 32 << 20
_KEY_BYTES = 128


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add `fault`, `items` (as strings) and the reported page count `n_pages` to each payload.

    `fault` is retryable, failed, malformed or null. `body` is retained only for error responses.
    """
    error_type = (
        F.when(is_retryable_status(), RETRYABLE)
        .when(~is_success_status(), FAILED)
        .when(F.isnull("content"), MALFORMED)
    )
    return (
        payloads.withColumn(
            "content", F.when(is_success_status(), parse_body_content())
        )
        .withColumns(
            {
                "fault": error_type,
                "items": F.expr("content.items"),
                "n_pages": F.expr("content.n_pages"),
                "body": F.expr("if(content IS NULL, body, NULL)"),
            }
        )
        .drop("content")
    )


def decode_responses(payloads: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Apply `parse_bodies` and deduplicate by `response_id`.

    The result is partitioned by `response_id` into `n_partitions` (default: `estimate_decode_partitions`), so
    grouping items by response needs no further shuffle.
    """
    repartitioned = parse_bodies(payloads).repartition(
        n_partitions or estimate_decode_partitions(payloads), "response_id"
    )
    return repartitioned.dropDuplicates(["response_id"])


def estimate_decode_partitions(payloads: DataFrame) -> int:
    """Estimate the partition count that keeps per-task memory bounded as the number of responses grows.

    Uses raw body sizes without parsing. Spark would use the compressed size, which is many times smaller than the
    decoded items.
    """
    n_bytes = payloads.agg(
        F.sum(F.coalesce(F.octet_length("body"), F.lit(0)) + _KEY_BYTES)
    ).first()[0]
    return estimate_num_partitions(payloads.sparkSession, n_bytes or 0, _TASK_BYTES)


def explode_valid_items(decoded: DataFrame) -> DataFrame:
    """Return one row per valid item, with the response columns, its original index `pos`, `year` and `value`."""
    return (
        decoded.select("*", F.posexplode("items").alias("pos", "item"))
        .where(_is_valid_item(F.col("item")))
        .selectExpr(
            "*",
            "try_cast(item.year AS int) AS year",
            "try_cast(item.value AS double) AS value",
        )
        .drop("items", "item", "body", "fault", "n_pages")
    )


def decode_provider(payloads: DataFrame, provider: str) -> DataFrame:
    """Return the valid items from all successful responses for `provider`."""
    return explode_valid_items(
        decode_responses(
            payloads.where(is_success_status() & (F.col("provider") == provider))
        )
    )


def average_items(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean `value` and the count `n_items` per group and year."""
    return items.groupBy(*by, "year").agg(
        F.avg("value").alias("value"), F.count("*").alias("n_items")
    )


def get_latest_requests(responses: DataFrame) -> DataFrame:
    """Return the `request_id` of the latest successful response for each series."""
    latest_request_id = F.expr(
        "max(struct(fetched_at, response_id, request_id)).request_id AS request_id"
    )
    return (
        responses.where(is_success_status())
        .groupBy(*SERIES_KEYS)
        .agg(latest_request_id)
    )


def get_latest_downloads(responses: DataFrame) -> DataFrame:
    """Return the successful responses from the latest successful request for each series.

    Each download is a full refresh of its series, so values withdrawn by the provider are dropped. The
    filter does not read bodies and can be applied before or after decoding.
    """
    return responses.where(is_success_status()).join(
        get_latest_requests(responses), ["request_id", *SERIES_KEYS], "left_semi"
    )


def decode_latest_items(payloads: DataFrame) -> DataFrame:
    """Return the valid items from the latest download of each series. Superseded bodies are never parsed."""
    return explode_valid_items(
        decode_responses(
            get_latest_downloads(payloads), estimate_decode_partitions(payloads)
        )
    )


def filter_error_responses(decoded: DataFrame) -> DataFrame:
    """Return the error responses, with the error type in `outcome` and the body retained for debugging."""
    return (
        decoded.where("fault IS NOT NULL")
        .drop("items", "n_pages", "is_sole")
        .withColumnRenamed("fault", "outcome")
    )


def classify(decoded: DataFrame) -> DataFrame:
    """Replace each response's items with its `outcome`, valid item count `n_usable` and array of `rejected` items.

    An item is rejected if it is invalid and its value is not null.
    """
    indexed_items = F.expr(
        "transform(coalesce(items, array()), (item, pos) -> struct(pos AS pos, item.year, item.value))"
    )
    non_null_items = F.filter(indexed_items, lambda item: item["value"].isNotNull())
    return (
        decoded.withColumn("valued", non_null_items)
        .withColumn(
            "rejected",
            F.filter("valued", lambda item: ~_is_valid_item(item).eqNullSafe(True)),
        )
        .withColumn("n_usable", F.expr("bigint(size(valued) - size(rejected))"))
        .withColumn(
            "outcome",
            F.coalesce("fault", F.when(F.col("n_usable") > 0, OK).otherwise(EMPTY)),
        )
        .drop("items", "valued", "n_pages", "fault")
    )


def _is_valid_item(item: Column) -> Column:
    return is_year_string(item["year"]) & spells_number(item["value"])
