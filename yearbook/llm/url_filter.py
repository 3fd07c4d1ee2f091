"""URL allowlist/blocklist filtering by host and path, using a Bloom filter cascade instead of a join.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. Each URL therefore has a few
candidate keys: its host suffixes combined with its path prefixes, at the lengths used by the rules, once per verdict.
The cascade is exact over the candidate keys of all URLs in the corpus, so classification is a scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.errors import TooLargeError
from yearbook.functions.values import prevent_inlining
from yearbook.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from yearbook.llm.expressions import ascii_lower
from yearbook.llm.rows import salted_lookup

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_VERDICT_LENGTH = 5


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the id, `host`, `path`, best matching `rule` (null if none) and `verdict` for each input row.

    `rules` has the columns `host`, `path` and `verdict`. The longest rule takes precedence; ties go to the longer
    host, then to "block". Rules with a null field, an empty host, a non-empty path without a leading slash, or an
    unknown verdict are ignored. If the cascade exceeds `max_cascade_bytes`, matching falls back to a join with the
    same result.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. The path runs from there to
    `?` or `#`. A URL that is null or lacks `://` gets an empty host and path and the `default` verdict. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output. URL length is
    unlimited.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select(
        F.col(id_col).alias("id"), ascii_lower(host).alias("host"), path.alias("path")
    )
    rules = rules.select(ascii_lower("host").alias("host"), "path", "verdict").where(
        F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isin(*VERDICTS)
    )
    rule_keys = rules.select(F.concat("verdict", "host", "path").alias("key"))
    candidate_keys = _candidate_rule_keys(rules)
    try:
        cascade = build_cascade(
            rule_keys,
            urls.select(F.explode(candidate_keys).alias("key")),
            max_cascade_bytes,
        )
    except TooLargeError:
        best_matches = _match_rules_by_join(urls, candidate_keys, rule_keys)
    else:
        keyed_urls = urls.withColumn("keys", prevent_inlining(candidate_keys))
        matches = keyed_urls.withColumn(
            "fitting", cascade.listed_among(pages.sparkSession, F.col("keys"))
        )
        best_matches = matches.withColumn(
            "best", F.array_max(F.transform("fitting", _precedence))
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_matches.select(
        F.col("id").alias(id_col), "host", "path", "best.rule", verdict
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build the array of rule keys that could match `host` and `path`, collecting only distinct lengths and verdicts."""
    rule_attributes = (
        F.size(F.split("host", r"\.")),
        F.length("path"),
        F.col("verdict"),
    )
    label_counts, path_lengths, verdicts = rules.agg(
        *map(F.collect_set, rule_attributes)
    ).first()
    depths, lengths = (
        F.lit(values).cast("array<int>") for values in (label_counts, path_lengths)
    )
    hosts = F.array_distinct(
        F.transform(
            depths, lambda n: F.call_function("substring_index", "host", F.lit("."), -n)
        )
    )
    paths = F.array_distinct(F.transform(lengths, lambda n: F.left("path", n)))
    return _all_concatenations(
        _all_concatenations(F.lit(verdicts).cast("array<string>"), hosts), paths
    )


def _all_concatenations(prefixes: Column, suffixes: Column) -> Column:
    return F.flatten(
        F.transform(
            prefixes,
            lambda prefix: F.transform(
                suffixes, lambda suffix: F.concat(prefix, suffix)
            ),
        )
    )


def _precedence(key: Column) -> Column:
    """Build a sort key struct whose maximum is the highest-precedence rule."""
    rule = F.substr(key, F.lit(_VERDICT_LENGTH + 1))
    return F.struct(
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
        F.left(key, F.lit(_VERDICT_LENGTH)).alias("verdict"),
        rule.alias("rule"),
    )


def _match_rules_by_join(
    urls: DataFrame, candidate_keys: Column, rule_keys: DataFrame
) -> DataFrame:
    urls = urls.withColumn("address", F.concat("host", "path"))
    probes = (
        urls.drop("id")
        .distinct()
        .select("address", F.explode(candidate_keys).alias("key"))
    )
    matches = salted_lookup(
        probes,
        rule_keys.distinct().withColumn("best", _precedence(F.col("key"))),
        "key",
        "address",
    )
    return salted_lookup(
        urls,
        matches.groupBy("address").agg(F.max("best").alias("best")),
        "address",
        "id",
    )
