"""Reconcile requests with responses to find incomplete downloads and measure provider reliability.

Responses are aggregated to one row per request before any join, so requests with many retries or
duplicate deliveries do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.http import MAX_ATTEMPTS, is_retryable_status, is_success_status
from yearbook.functions.values import to_utc_date
from yearbook.sources.responses import SERIES_KEYS, parse_bodies


def unfinished_downloads(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the latest request for each series if it needs to be resumed, with its `reason` and `next_page`.

    The first matching reason is reported: `unanswered` (no response), `retryable` (a page can still be retried)
    or `missing_pages` (a `wb` response reports pages that have not been received).
    """
    latest = requests.groupBy(*SERIES_KEYS).agg(
        F.expr("max(struct(requested_at, request_id)).request_id AS request_id")
    )
    reason = """
        CASE WHEN first_absent IS NULL THEN 'unanswered'
             WHEN first_retryable IS NOT NULL THEN 'retryable'
             WHEN provider = 'wb' AND first_absent <= n_pages THEN 'missing_pages' END
    """
    return (
        latest.join(_page_progress(payloads), "request_id", "left")
        .selectExpr(
            *SERIES_KEYS,
            "request_id",
            f"{reason} AS reason",
            "int(coalesce(first_retryable, first_absent, 1)) AS next_page",
        )
        .where("reason IS NOT NULL")
    )


def _page_progress(payloads: DataFrame) -> DataFrame:
    """Return the reported `n_pages` and the `first_retryable` and `first_absent` pages for each request with a response.

    The first missing page is either page 1 or directly follows a received page, so only those candidates are
    checked. The cost is therefore independent of the reported page count.
    """
    pages = (
        parse_bodies(payloads)
        .select(
            "*",
            F.explode(
                F.expr("array_distinct(array(1L, page, greatest(page + 1L, 1)))")
            ).alias("candidate"),
        )
        .withColumn("answered", F.expr("candidate = page"))
        .groupBy("request_id", "candidate")
        .agg(
            F.bool_or("answered").alias("answered"),
            F.bool_or(F.col("answered") & is_success_status()).alias("done"),
            F.bool_or(F.col("answered") & is_retryable_status()).alias("troubled"),
            F.max("n_pages").alias("n_pages"),
        )
    )
    return pages.groupBy("request_id").agg(
        F.max("n_pages").alias("n_pages"),
        F.expr(
            "min(candidate) FILTER (WHERE troubled AND NOT done) AS first_retryable"
        ),
        F.expr("min(candidate) FILTER (WHERE NOT answered) AS first_absent"),
    )


def reliability_by_month(
    requests: DataFrame, payloads: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Aggregate download outcomes and mean time to success by provider and UTC request month."""
    attempt = F.col("attempt")
    outcomes = payloads.groupBy("request_id").agg(
        F.min(F.when(is_success_status(), F.col("fetched_at"))).alias("succeeded_at"),
        F.bool_or(attempt > 1).alias("retried"),
        F.bool_or(~is_success_status() & (attempt >= max_attempts)).alias("exhausted"),
    )
    return (
        requests.join(outcomes, "request_id", "left")
        .groupBy(
            "provider", F.trunc(to_utc_date("requested_at"), "month").alias("month")
        )
        .agg(
            F.expr("count(1) AS n_requests"),
            F.expr("count_if(retried IS NULL) AS n_unanswered"),
            F.expr("count(succeeded_at) AS n_succeeded"),
            F.expr("count_if(retried) AS n_retried"),
            F.expr("count_if(exhausted) AS n_exhausted"),
            F.expr(
                "avg(unix_micros(succeeded_at) - unix_micros(requested_at)) / 1e6 AS mean_wait_seconds"
            ),
        )
    )
