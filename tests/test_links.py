"""Tests for link extraction and click depth, using synthetic pages, some with malformed HTML."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import add_table_file, assert_same_rows, at, read_data_files, frame
from yearbook.functions.html import base_url, find_anchors
from yearbook.operators.crawl import click_depths, link_graph
from yearbook.operators.links import (
    discover_links,
    download_candidates,
    reachable_pages,
)
from yearbook.plans.links.discovery import (
    crawl_depth,
    discover_data_links,
    extract_links,
)
from yearbook.storage.editions import require_edition

SITE = "https://data.example"


def make_page_row(page_id, path, hrefs, site=SITE, status=200, day=0):
    return (
        page_id,
        site,
        site + path,
        at(day),
        status,
        "".join(f'<a href="{href}">x</a>' for href in hrefs),
    )


@pytest.mark.parametrize(
    ("html", "links"),
    [
        (
            "<A HREF='/a?x=1&amp;y=2'> Census <b>2016</b>&nbsp;</A>",
            [("/a?x=1&y=2", "Census2016")],
        ),
        (
            '<a title="a > b" data-href="/no" href = /yes>two  words</a>',
            [("/yes", "two  words")],
        ),
        (
            '<a href=" x "></a><a href>e</a><a name="n">no</a><link href="no">',
            [(" x ", ""), ("", "e")],
        ),
        ("<!-- <a href=no>x</a> --><script>'<a href=no>x</a>'</script>", []),
        ("<a href=x>a <!-- c --> b<br> c<script>code</script></a>", [("x", "abc")]),
        ("<a href=x>1 < 2 &amp; caf&#233;</a>", [("x", "1 < 2 & café")]),
        ("<ul><li><a href=x>open</li><li>outside</li></ul>", [("x", "open")]),
        (
            "<p><a href=x>one<a href=y>two</a></i>three</p>four",
            [("x", "onetwothree"), ("y", "two")],
        ),
        ('<a href="x"/>after<a href=y>to the end', [("x", ""), ("y", "to the end")]),
        ("<a href=x>kept</a><![bogus[ &#" + "9" * 5_000 + ";", [("x", "kept")]),
        (
            '<a href="/d?x=1&copy=2&region=3&amp;y&#61;4">&copy 1</a>',
            [("/d?x=1&copy=2&region=3&y=4", "© 1")],
        ),
        ("<a href=x>&#" + "0" * 5_000 + "65;</a>", [("x", "A")]),
        (None, []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_find_anchors_extracts_href_and_text(html, links):
    assert [(link["href"], link["text"]) for link in find_anchors(html)] == links


def test_data_links_preserve_position_and_do_not_match_on_site_prefix(spark, data, out):
    hrefs = [
        "/about",
        "/x.PDF",
        "table.xls",
        "HTTP://o.example/data",
        "http://o.example/data",
    ]
    pages = [
        make_page_row(1, "/", hrefs),
        make_page_row(2, "/", hrefs, status=404),
        make_page_row(3, "/", hrefs, status=None),
    ]
    add_table_file(data, "portal_pages", [*pages, (4, SITE, SITE, at(), 200, None)])
    assert_same_rows(
        discover_data_links(spark, str(data), out).select("pos", "url"),
        [
            (1, f"{SITE}/x.PDF"),
            (2, f"{SITE}table.xls"),
            (3, f"{SITE}{hrefs[3]}"),
            (4, hrefs[4]),
        ],
    )
    output_lines = read_data_files(
        f"{require_edition(spark, f'{out}/raw/links').path}/links"
    ).splitlines()
    assert json.loads(output_lines[0]) == {
        "page_id": 1,
        "pos": 1,
        "text": "x",
        "url": f"{SITE}/x.PDF",
    }


def test_links_resolve_against_page_base_url(spark):
    urls = [
        "https://h.example:8/a?b",
        "http://h.example?x=/",
        "http://h.example#/",
        "h.example/a",
        None,
    ]
    pages = frame(
        spark,
        "pages",
        [(page_id, url, "<a href=/x>The end</a>") for page_id, url in enumerate(urls)],
    )
    links = (
        discover_links(pages, base_url("url"), ["THE"])
        .orderBy("page_id")
        .select(F.col("url"))
    )
    assert [row.url for row in links.collect()] == [
        "https://h.example:8/x",
        *["http://h.example/x"] * 2,
        "/x",
        "/x",
    ]


def test_link_is_marked_stale_when_missing_from_latest_fetch(spark):
    pages = [
        make_page_row(1, "/a", ["/old.pdf", "/old.pdf", "/kept.pdf"]),
        make_page_row(2, "/a", [], day=1),
        make_page_row(3, "/b", [f"{SITE}/kept.pdf"], site="https://other.example"),
        make_page_row(4, "/b", [], site="https://other.example", status=500, day=1),
    ]
    assert_same_rows(
        download_candidates(frame(spark, "portal_pages", pages)),
        [(f"{SITE}/old.pdf", 2, 1, 1, False), (f"{SITE}/kept.pdf", 2, 2, 2, True)],
    )


@pytest.mark.parametrize(("crowded", "chain"), [(False, 300), (True, 32)])
def test_click_depth_is_unbounded_and_ignores_cross_site_links(
    spark, request, crowded, chain
):
    if crowded:
        request.getfixturevalue("tiny_tasks")
    other_site = "https://other.example"
    pages = [make_page_row(n, f"/{n}", [f"/{n + 1}", "/"]) for n in range(1, chain + 1)]
    pages += [
        make_page_row(-1, "/", ["/1", f"{other_site}/x", "/broken"]),
        make_page_row(-2, "/", ["/later"], day=1),
        make_page_row(-3, "/later", []),
        make_page_row(-4, "/broken", ["/orphan"], status=404),
        make_page_row(-5, "/orphan", ["/", "/1", "/2", "/3", "/orphan"]),
        make_page_row(-6, "/x", [], site=other_site),
    ]
    depths = click_depths(
        link_graph(reachable_pages(frame(spark, "portal_pages", pages)))
    )
    expected = [
        (f"{SITE}/", 0),
        (f"{SITE}/later", 1),
        (f"{SITE}/orphan", None),
        (f"{other_site}/x", None),
    ]
    assert_same_rows(
        depths.drop("site"),
        expected + [(f"{SITE}/{n}", n) for n in range(1, chain + 1)],
    )


def test_links_after_malformed_html_preserve_position_and_are_followed(spark, data):
    malformed_fragments = [
        "<![ x ]>",
        "<![bogus[ x ]]>",
        "&#" + "9" * 5_000 + ";",
        "<![CDATA[ never closed >",
    ]
    html = "".join(
        f"{fragment}<a href=/{pos}>x</a>"
        for pos, fragment in enumerate(malformed_fragments)
    )
    add_table_file(
        data,
        "portal_pages",
        [
            (9, SITE, f"{SITE}/", at(), 200, html),
            *[make_page_row(n, f"/{n}", []) for n in range(4)],
        ],
    )
    assert_same_rows(
        extract_links(spark, str(data)).select("pos", "href"),
        [(pos, f"/{pos}") for pos in range(4)],
    )
    assert_same_rows(crawl_depth(spark, str(data)).select("depth"), [(0,), *[(1,)] * 4])
