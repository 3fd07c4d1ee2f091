import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_data_dir,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)
from yearbook.errors import TooLargeError
from yearbook.llm import jobs
from yearbook.llm.bloom_cascade import build_cascade
from yearbook.llm.url_filter import classify_urls

RULES = [tuple(rule.values()) for rule in jobs.URL_RULES]


def reference_verdict(url, rules):
    after_scheme = (url or "").partition("://")[2]
    raw_host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(raw_host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), raw_host)
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def tables(spark, pages, rules):
    return frame(spark, "page_id bigint, url string", pages), frame(
        spark, "verdict string, host string, path string", rules
    )


def test_url_verdicts_match_reference_without_join_or_shuffle(spark):
    expected = [
        (row["page_id"], *reference_verdict(row["url"], RULES))
        for row in read_table_rows("sf0.01", "pages")
    ]
    result_df = jobs.url_verdicts(spark, get_data_dir("sf0.01"))
    assert not re.search("Join|Exchange", get_physical_plan(result_df))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("max_cascade_bytes", [1 << 20, 0], ids=["cascade", "join"])
def test_classify_urls_handles_edge_case_urls_and_rules(spark, max_cascade_bytes):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org?/",
        "x://org/",
        "http://badexample.org/es/1",
    ]
    urls += [
        "HTTP://A.Example.ORG/es/?x#y",
        "http://example.org/ES/",
        "http://example.org/en/12",
        "http://É.com/de/",
    ]
    urls += [
        "http://example.org:80/es/",
        "a?b=http://x.com/fr/\n://com/de/",
        "http://a.b.net/x/y",
        "http://tie.net/",
    ]
    urls += ["http://spam.net", "http://" + "a." * 50_000 + "com/de/" + "z" * 50_000]
    pages = [*enumerate(urls), (None, urls[8]), (8, urls[8])]
    rules = [
        *RULES,
        RULES[0],
        ("block", "b.net", "/x/"),
        ("allow", "a.b.net", "/"),
        ("block", "spam.net", ""),
    ]
    rules += [("allow", "tie.net", "/"), ("block", "tie.net", "/")]
    invalid_rules = [
        (None, "org", "/E"),
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "org", "/E"),
        ("block", "or", "g"),
    ]
    pages_df, rules_df = tables(spark, pages, rules + invalid_rules)
    classified_df = classify_urls(
        with_conflicting_columns(pages_df),
        rules_df,
        max_cascade_bytes=max_cascade_bytes,
    )
    assert_same_rows(
        classified_df,
        [(page_id, *reference_verdict(url, rules)) for page_id, url in pages],
    )


def test_classify_urls_handles_empty_pages_or_rules(spark):
    assert classify_urls(*tables(spark, [], RULES)).collect() == []
    classified_df = classify_urls(
        *tables(spark, [(1, "http://a.org/")], []), default="block"
    )
    assert collect_sorted_rows(classified_df) == [(1, "a.org", "/", None, "block")]


def test_bloom_cascade_is_exact_within_universe_and_bounded_in_size(spark):
    keys_df = spark.range(120_000).select(
        "id", F.format_string("host-%d.example", "id").alias("key")
    )
    members_df = keys_df.where("id % 6 = 0")
    universe_df = keys_df.where("id < 100000")
    cascade = build_cascade(members_df, universe_df.union(universe_df))
    probe_ids = [i for i in range(120_000) if i < 100_000 or i % 6 == 0]
    assert cascade.contains(
        pa.array([f"host-{i}.example" for i in probe_ids])
    ).tolist() == [i % 6 == 0 for i in probe_ids]
    assert len(cascade.levels) >= 3
    assert cascade.n_bytes < 2 * 20_000
    with pytest.raises(TooLargeError):
        build_cascade(members_df, universe_df, max_bytes=1000)
