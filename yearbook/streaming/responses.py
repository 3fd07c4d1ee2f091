"""Streaming jobs over provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.http import is_retryable_status, is_success_status
from yearbook.functions.values import to_utc_date
from yearbook.sources.responses import (
    SERIES_KEYS,
    average_items,
    decode_responses,
    filter_error_responses,
    explode_valid_items,
)
from yearbook.sources.tables import SCHEMAS, stream_table
from yearbook.storage.incremental import AppendOnlyTable, UpsertTable
from yearbook.storage.workspace import cached, resolve_output_folder
from yearbook.streaming.runner import run_stream

_SERIES_KEY_SCHEMA = "provider string, entity string, code string"
_VALUES_SCHEMA = f"response_id bigint, year int, {_SERIES_KEY_SCHEMA}, fetched_at timestamp, value double"
_QUARANTINE_SCHEMA = f"{SCHEMAS['payloads']}, outcome string"
_STATUSES_SCHEMA = (
    "response_id bigint, provider string, fetched_at timestamp, status int"
)
_DAILY_COUNTS_SCHEMA = "provider string, day date, n_responses bigint, n_succeeded bigint, n_retryable bigint, n_failed bigint"
_EVENTS_SCHEMA = f"is_request boolean, event_id bigint, request_id bigint, happened_at timestamp, {_SERIES_KEY_SCHEMA}, status int"
_REQUEST_OUTCOMES_SCHEMA = (
    f"request_id bigint, {_SERIES_KEY_SCHEMA}, n_timely bigint, answered boolean"
)


def stream_decode_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each response's yearly values exactly once, and quarantine responses with errors."""
    root = f"{resolve_output_folder(spark, output_dir)}/streams/decoded_responses"
    values_table = AppendOnlyTable(
        spark, f"{root}/values", _VALUES_SCHEMA, ["response_id"], "fetched_at"
    )
    quarantine_table = AppendOnlyTable(
        spark, f"{root}/quarantine", _QUARANTINE_SCHEMA, ["response_id"], "fetched_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(decode_responses(batch_df)) as decoded:
            yearly_values = average_items(
                explode_valid_items(decoded),
                ["response_id", *SERIES_KEYS, "fetched_at"],
            )
            values_table.append_new(yearly_values.drop("n_items"))
            quarantine_table.append_new(filter_error_responses(decoded))

    run_stream(
        stream_table(spark, data_dir, "payloads", spread=True), root, process_batch
    )
    return values_table.read()


def stream_daily_fetch_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count responses by provider, UTC day and status category to help detect outages."""
    root = f"{resolve_output_folder(spark, output_dir)}/streams/daily_fetch_counts"
    response_log = AppendOnlyTable(
        spark, f"{root}/responses", _STATUSES_SCHEMA, ["response_id"], "fetched_at"
    )
    counts_table = _create_monotonic_table(
        spark, f"{root}/counts", _DAILY_COUNTS_SCHEMA, ["provider", "day"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as responses:
            response_log.append_new(responses)
            # Recompute daily counts instead of incrementing them, so that batch replays are idempotent.
            affected_days = responses.select(
                "provider", to_utc_date("fetched_at").alias("day")
            ).distinct()
            daily_counts = _count_per_day(response_log.read_around(responses))
            counts_table.merge(
                daily_counts.join(affected_days, ["provider", "day"], "left_semi")
            )

    statuses = stream_table(spark, data_dir, "payloads").select(
        "response_id", "provider", "fetched_at", "status"
    )
    run_stream(statuses, root, process_batch)
    return counts_table.read()


def stream_request_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeout_seconds: int = 30,
) -> DataFrame:
    """Flag requests with no successful response within `timeout_seconds`.

    Timeouts use event time only, so a late-arriving response timestamped within the timeout clears the flag.
    A stream-stream join cannot retract rows, so both streams are appended to one event log and each batch
    recomputes the outcomes of the affected requests.
    """
    root = f"{resolve_output_folder(spark, output_dir)}/streams/request_timeouts"
    event_log = AppendOnlyTable(
        spark,
        f"{root}/events",
        _EVENTS_SCHEMA,
        ["is_request", "event_id"],
        "happened_at",
    )
    outcomes_table = _create_monotonic_table(
        spark,
        f"{root}/verdicts",
        _REQUEST_OUTCOMES_SCHEMA,
        ["request_id", *SERIES_KEYS],
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as events:
            event_log.append_new(events)
            outcomes = _compute_request_outcomes(
                event_log.read_around(events, timeout_seconds), timeout_seconds
            )
            outcomes_table.merge(
                outcomes.join(
                    events.select("request_id").distinct(), "request_id", "left_semi"
                )
            )

    requests = stream_table(spark, data_dir, "series_requests").selectExpr(
        "true AS is_request",
        "request_id AS event_id",
        "request_id",
        "requested_at AS happened_at",
        *SERIES_KEYS,
    )
    responses = stream_table(spark, data_dir, "payloads").selectExpr(
        "false AS is_request",
        "response_id AS event_id",
        "request_id",
        "fetched_at AS happened_at",
        "status",
    )
    run_stream(
        requests.unionByName(responses, allowMissingColumns=True), root, process_batch
    )
    return outcomes_table.read().where("NOT answered").drop("answered")


def _count_per_day(responses: DataFrame) -> DataFrame:
    return responses.groupBy("provider", to_utc_date("fetched_at").alias("day")).agg(
        F.count("*").alias("n_responses"),
        F.count_if(is_success_status()).alias("n_succeeded"),
        F.count_if(is_retryable_status()).alias("n_retryable"),
        F.count_if(~is_success_status() & ~is_retryable_status()).alias("n_failed"),
    )


def _compute_request_outcomes(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Count each request's responses within the timeout (`n_timely`) and flag whether any succeeded (`answered`)."""
    requests = events.where("is_request").selectExpr(
        "request_id", *SERIES_KEYS, "unix_micros(happened_at) AS asked"
    )
    responses = events.where("NOT is_request").selectExpr(
        "request_id", "status", "unix_micros(happened_at) AS replied"
    )
    # An inner join, unlike a left join, lets Spark split the skewed partition when one request has most of the responses.
    within_timeout = requests.join(responses, "request_id").where(
        f"replied - asked BETWEEN 0 AND {timeout_seconds:d} * 1e6"
    )
    return (
        within_timeout.unionByName(requests, allowMissingColumns=True)
        .groupBy("request_id", *SERIES_KEYS)
        .agg(
            F.count("replied").alias("n_timely"),
            F.bool_or(is_success_status()).alias("answered"),
        )
    )


def _create_monotonic_table(
    spark: SparkSession, root: str, schema: str, keys: list[str]
) -> UpsertTable:
    """Create an upsert table for counts and flags that never decrease, so the maximum is always the latest value."""

    def aggregate_max(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.max(name).alias(name) for name in df.columns if name not in keys]
        )

    return UpsertTable(spark, root, schema, keys, aggregate_max)
