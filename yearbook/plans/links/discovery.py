"""Discover data links on the websites of statistical offices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearbook.functions.html import base_url
from yearbook.operators.crawl import click_depths, link_graph
from yearbook.operators.links import (
    discover_links,
    download_candidates,
    page_links,
    portal_data_links,
    reachable_pages,
)
from yearbook.sources.tables import load_table
from yearbook.storage.editions import new_edition
from yearbook.storage.workspace import resolve_output_folder


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from each fetched page, with their position in the document."""
    return page_links(_load_portal_pages(spark, data_dir)).select(
        "page_id", "pos", "href", "text"
    )


def discover_data_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find likely data links, resolve them to absolute URLs and write them as JSON."""
    links = portal_data_links(_load_portal_pages(spark, data_dir))
    with new_edition(
        spark, f"{resolve_output_folder(spark, output_dir)}/raw/links"
    ) as edition:
        edition.write("links", links.select("page_id", "pos", "text", "url"), "json")
    return edition.read("links")


def keyword_links_in_crawl(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = ("the", "tion")
) -> DataFrame:
    """Search a general web crawl for links that match the given keywords."""
    links = discover_links(
        load_table(spark, data_dir, "pages", spread=True), base_url("url"), keywords
    )
    return links.select("page_id", "pos", "text", "url")


def data_link_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate data links into one download candidate per URL, with its current inbound link counts."""
    return download_candidates(_load_portal_pages(spark, data_dir))


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from its site's home page. Pages with no depth are unreachable by a crawl."""
    return click_depths(
        link_graph(reachable_pages(_load_portal_pages(spark, data_dir)))
    )


def _load_portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "portal_pages", spread=True)
