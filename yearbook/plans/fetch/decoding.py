"""Decode stored API responses into long-format tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.sources import responses
from yearbook.sources.landing import (
    land_bodies,
    get_latest_bodies,
    scan_landed_bodies,
    scan_response_files,
)
from yearbook.sources.responses import SERIES_KEYS
from yearbook.sources.tables import load_payloads, load_table
from yearbook.storage.editions import new_edition
from yearbook.storage.workspace import materialize, resolve_output_folder


def scan_landed_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page's latest body to the partitioned landing zone and return its stored size and SHA-256 hash."""
    landing_dir = f"{resolve_output_folder(spark, output_dir)}/landing"
    land_bodies(get_latest_bodies(load_table(spark, data_dir, "payloads")), landing_dir)
    return scan_landed_bodies(spark, landing_dir).selectExpr(
        *SERIES_KEYS,
        "page",
        "bigint(octet_length(body)) AS n_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def decode_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the response files in a downloader's drop folder into yearly values per series.

    `data_dir` is the drop folder, with one response body per file under `provider=<p>/entity=<e>/code=<c>/`.
    """
    items = responses.decode_latest_items(scan_response_files(spark, data_dir))
    return responses.average_items(items, SERIES_KEYS).select(
        *SERIES_KEYS, "year", "value", "n_items"
    )


def decode_wb_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid items from all pages and refreshes of the `wb` responses (metadata-and-items format)."""
    items = responses.decode_provider(load_payloads(spark, data_dir), "wb")
    return items.select("response_id", "pos", "entity", "code", "year", "value")


def decode_who_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each `who` response's breakdowns, such as by sex or age, into one value per year."""
    items = responses.decode_provider(load_payloads(spark, data_dir), "who")
    yearly_averages = responses.average_items(items, ["response_id", "entity", "code"])
    return yearly_averages.select(
        "response_id", "year", "entity", "code", "n_items", "value"
    )


def decode_year_map_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid items from all `imf` responses (year-to-value map format)."""
    items = responses.decode_provider(load_payloads(spark, data_dir), "imf")
    return items.select("response_id", "entity", "code", "year", "value")


def current_series_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the most recently fetched values of every series to one long-format table, partitioned by provider."""
    items = responses.decode_latest_items(load_payloads(spark, data_dir))
    values = responses.average_items(items, [*SERIES_KEYS, "request_id"])
    values = values.select(*SERIES_KEYS, "year", "value", "n_items", "request_id")
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/raw/series"
    ) as edition:
        edition.write("values", values, partition_by=["provider"])
    return edition.read("values")


def classify_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each response by outcome, and quarantine failed or malformed responses and rejected items."""
    classified = materialize(
        responses.classify(responses.decode_responses(load_payloads(spark, data_dir)))
    )
    is_error = F.col("outcome").isin(responses.FAILED, responses.MALFORMED)
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/quarantine/responses"
    ) as edition:
        edition.write(
            "responses", classified.where(is_error).drop("rejected", "n_usable")
        )
        edition.write(
            "items",
            classified.select("response_id", *SERIES_KEYS, F.inline("rejected")),
        )
    n_rejected = F.size("rejected").cast("bigint").alias("n_rejected")
    return classified.select(
        "response_id", "provider", "outcome", "n_usable", n_rejected
    )
