"""Extract links from web pages and identify those that point to data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.html import absolute_url, anchors
from yearbook.functions.http import is_success_status
from yearbook.functions.sql_text import literal
from yearbook.standards import DATA_KEYWORDS


def reachable_pages(fetches: DataFrame) -> DataFrame:
    """Keep successful fetches that returned HTML. Error pages are excluded because their links are irrelevant."""
    return fetches.where(is_success_status() & F.isnotnull("html"))


def page_links(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per link: all page columns except `html`, then zero-based `pos`, `href` and `text`."""
    links = pages.where("html IS NOT NULL").select(
        "*", F.posexplode(anchors("html")).alias("pos", "link")
    )
    return links.select("*", "link.*").drop("html", "link")


def filter_links(
    links: DataFrame, keywords: Sequence[str] = DATA_KEYWORDS
) -> DataFrame:
    """Keep links whose `href` or `text` contains a keyword (case-insensitive)."""
    predicates = [
        f"contains(lower({column}), {literal(keyword.lower())})"
        for keyword in keywords
        for column in ("href", "text")
    ]
    return links.where(" OR ".join(predicates) or "false")


def absolutize_links(links: DataFrame, base_url: Column) -> DataFrame:
    """Set `url` to the link's absolute target URL. The page's own `url` is renamed to `page_url`."""
    return links.withColumn(
        "_target", absolute_url(F.col("href"), base_url)
    ).withColumnsRenamed({"url": "page_url", "_target": "url"})


def discover_links(
    pages: DataFrame, base_url: Column, keywords: Sequence[str] = DATA_KEYWORDS
) -> DataFrame:
    """Extract links that match a keyword. URLs are resolved after filtering so that `base_url` cannot cause a match."""
    return absolutize_links(filter_links(page_links(pages), keywords), base_url)


def portal_data_links(
    fetches: DataFrame, keywords: Sequence[str] = DATA_KEYWORDS
) -> DataFrame:
    """Extract data links from reachable statistics office pages, resolving URLs against each page's `site`."""
    return discover_links(reachable_pages(fetches), F.col("site"), keywords)


def download_candidates(
    fetches: DataFrame, keywords: Sequence[str] = DATA_KEYWORDS
) -> DataFrame:
    """Count inbound links, pages and sites per data URL, and flag whether any page's latest fetch still links to it."""
    latest_fetches = (
        reachable_pages(fetches)
        .groupBy("url")
        .agg(F.expr("max(struct(fetched_at, page_id)).page_id AS page_id"))
        .selectExpr("page_id", "true AS is_newest")
    )
    return (
        portal_data_links(fetches, keywords)
        .join(latest_fetches, "page_id", "left")
        .groupBy("url")
        .agg(
            F.count("*").alias("n_links"),
            F.count_distinct("page_url").alias("n_pages"),
            F.count_distinct("site").alias("n_sites"),
            F.expr("count(is_newest) > 0 AS still_linked"),
        )
    )
