"""Streaming extraction of data links from fetched statistics office pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.links import portal_data_links
from yearbook.sources.tables import stream_table
from yearbook.storage.incremental import UpsertTable
from yearbook.storage.workspace import resolve_output_folder
from yearbook.streaming.runner import run_stream


def stream_data_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each site's data links with their first-seen and last-seen timestamps."""
    root = f"{resolve_output_folder(spark, output_dir)}/streams/data_links"
    links = portal_data_links(
        stream_table(spark, data_dir, "portal_pages", spread=True)
    ).selectExpr("site", "url", "fetched_at AS first_seen", "fetched_at AS last_seen")
    links_table = UpsertTable(
        spark,
        f"{root}/register",
        links.schema,
        ["site", "url"],
        _aggregate_first_last_seen,
    )
    run_stream(links, root, links_table.merge)
    return links_table.read()


def _aggregate_first_last_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("site", "url").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
