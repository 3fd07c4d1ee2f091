"""Licence scanning by canonical digest, with built-in functions only.

A text is reduced to what matters legally, after the SPDX matching guidelines: case, spacing, punctuation, list
numbers, copyright sentences and equivalent spellings go. Its SHA-256 is then hash-joined to the digests of known
texts. There is no fuzzy matching, so a licence with one word changed is never taken for the original. Each line, each
paragraph and each run of paragraphs is looked up as an entire text too, which finds notices and headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.values import prevent_inlining
from yearbook.limits import broadcast_if_small
from yearbook.llm.licence_catalogue import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    build_default_catalogue,
)
from yearbook.storage.workspace import materialize_as_parquet

# Inside a longer text, a licence is found if it is laid out in at most this many paragraphs.
MAX_PARAGRAPH_RUN = 24
# Spellings that mean the same, as they look once spaces and punctuation are gone.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# "Copyright" needs a sign, a year or a placeholder after it: a wrapped clause may start with that word too.
_COPYRIGHT = (
    r"(?:copyright\h*+(?:\(c\)|©|[0-9]{4}|[<\[{](?:year|yyyy))|©|\(c\)\h*+[0-9]{4})"
)
# An initial or an abbreviation in the holder's name ends the sentence only if terms follow.
_SENTENCE_END = r"[.!;](?<!\b(?:\p{L}|al|co|corp|dr|inc|jr|llc|ltd|pty|st)\.)\h"
_TERMS_LOOKAHEAD = (
    r"(?=\h(?:all rights|licen[cs]ed under|permission |redistribution |released under))"
)
_COPYRIGHT_SENTENCE = rf"{_COPYRIGHT}.*?(?:{_SENTENCE_END}|{_TERMS_LOOKAHEAD}|$)"
_LIST_NUMBER = r"(?:[0-9]{1,2}\.|(?:[0-9]{1,2}|[a-z])\))\h"
_IGNORED_LINE_START = (
    rf"(?m)^[^\p{{L}}\p{{N}}\r\n]*?(?:{_COPYRIGHT_SENTENCE}|{_LIST_NUMBER})"
)
_COMMENT_MARK = r"\h*+(?:#|//|\*|--|;|%)"
_LAST_COMMENT_LINE = rf"(?m)^(?:{_COMMENT_MARK}.*+(?!\r?\n{_COMMENT_MARK})|\h*+\"\"\")"
# A paragraph of just this character stands where a comment or the text ends.
_COMMENT_END_MARKER = "\x01"
_IGNORED_CHARACTERS = rf"[^\p{{L}}\p{{N}}&\n{_COMMENT_END_MARKER}]+"


def canonical_digest(text: Column | str) -> Column:
    """The SHA-256, in hexadecimal, of a whole text's canonical form. Null counts as empty."""
    return _digest(_canonicalize_lines(text))


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: id, `digest`, `whole_text_licences`, `licences`, the strictest `category`, `partial_licences`.

    If the whole text is a licence, that alone decides the category; ties go to the last by name. A licence is partial,
    and gives no category, if only its opening is found or if further words follow it in the same text or comment: they
    may change its terms. "All rights reserved" does not count where it is part of a licence's text.

    `catalogue` has the columns `licence`, `category`, perhaps `is_opening`, and `text` or its `canonical_digest` as
    `digest`, which wins where both are filled; only a text can be found as a run of paragraphs. A category outside
    `CATEGORIES` is the strictest. Entries with a null licence or without words are ignored, and a text listed under
    two licences reports both.

    Null and empty documents match nothing and have a null category. Rows that are equal in id (null or not) and
    canonical text give one row. Other columns are ignored, and no rows give no rows. Texts of any length are
    read whole, and only digests are shuffled.
    """
    known = materialize_as_parquet(
        _build_catalogue_digests(
            build_default_catalogue(docs.sparkSession)
            if catalogue is None
            else catalogue
        )
    )
    n_known, lengths = known.agg(F.count("*"), F.collect_set("run_length")).first()
    canonical = docs.select(
        F.col(id_col).alias("id"),
        prevent_inlining(_canonicalize_lines(text_col)).alias("lines"),
    )
    units = _extract_lookup_units(
        canonical.withColumn("digest", prevent_inlining(_digest(F.col("lines")))),
        lengths,
    )
    is_whole = F.col("unit") == F.col("digest")
    is_known = F.col("licence").isNotNull()
    is_full = is_known & ~F.col("is_opening") & (F.col("is_closed") | is_whole)
    is_reservation = F.col("licence") == ALL_RIGHTS_RESERVED

    def licences(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("licence"))))

    def strictest(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct(is_whole, "strictness")))["strictness"][
            "category"
        ]

    has_own_reservation = F.bool_or(F.col("reserves") & ~is_reservation)
    category = F.when(
        has_own_reservation, strictest(is_full & ~is_reservation)
    ).otherwise(strictest(is_full))
    matched = units.join(broadcast_if_small(known, n_known), "unit", "left")
    return (
        matched.where(is_whole | is_known)
        .groupBy(F.col("id").alias(id_col), "digest")
        .agg(
            licences(is_whole & is_full).alias("whole_text_licences"),
            licences(is_known).alias("licences"),
            category.alias("category"),
            F.array_except(licences(is_known), licences(is_full)).alias(
                "partial_licences"
            ),
        )
    )


def _extract_lookup_units(texts: DataFrame, run_lengths: list[int]) -> DataFrame:
    """A row `(id, digest, unit, is_closed)` for each part of a text that is looked up.

    A run of paragraphs is digested only if it is as long as some known text, and `is_closed` if nothing follows it.
    """
    paragraphs = F.col("paragraphs")
    joined = F.array_remove(
        F.transform(F.split("lines", "\n\n"), lambda own: F.replace(own, F.lit("\n"))),
        "",
    )
    sizes = F.transform(
        paragraphs,
        lambda own: F.when(own == _COMMENT_END_MARKER, 0).otherwise(
            F.octet_length(own)
        ),
    )

    def unit(text: Column, is_closed: Column) -> Column:
        return F.struct(_digest(text).alias("unit"), is_closed.alias("is_closed"))

    def runs_from(_: Column, first: Column) -> Column:
        def has_known_length(n: Column) -> Column:
            return F.aggregate(
                F.slice("sizes", first + 1, n), F.lit(0), lambda a, b: a + b
            ).isin(run_lengths)

        def run(n: Column) -> Column:
            return unit(
                F.concat_ws("", F.slice(paragraphs, first + 1, n)),
                F.get(paragraphs, first + n) == _COMMENT_END_MARKER,
            )

        counts = F.sequence(
            F.lit(1), F.least(F.size(paragraphs) - first, F.lit(MAX_PARAGRAPH_RUN))
        )
        return F.transform(F.filter(counts, has_known_length), run)

    singles = F.transform(
        F.array_union(paragraphs, F.split("lines", "\n")),
        lambda own: unit(own, F.lit(True)),
    )
    whole = F.array(
        F.struct(F.col("digest").alias("unit"), F.lit(True).alias("is_closed"))
    )
    cut = texts.withColumn(
        "paragraphs", prevent_inlining(F.array_append(joined, _COMMENT_END_MARKER))
    )
    every = F.concat(whole, singles, F.flatten(F.transform(paragraphs, runs_from)))
    return cut.withColumn("sizes", prevent_inlining(sizes)).select(
        "id", "digest", F.inline_outer(every)
    )


def _build_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    optional = {"text": "string", "digest": "string", "is_opening": "boolean"}
    absent = {
        name: F.lit(None).cast(kind)
        for name, kind in optional.items()
        if name not in catalogue.columns
    }
    place = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    lines = F.col("lines")
    form = _join_lines(F.col("lines"))
    entries = (
        catalogue.withColumns(absent)
        .withColumn("lines", prevent_inlining(_canonicalize_lines("text")))
        .select(
            F.coalesce(F.lower("digest"), _digest(lines)).alias("unit"),
            "licence",
            F.struct(
                F.when(place > 0, place).otherwise(len(CATEGORIES) + 1).alias("rank"),
                "category",
            ).alias("strictness"),
            F.coalesce("is_opening", F.lit(False)).alias("is_opening"),
            form.contains("allrightsreserved").alias("reserves"),
            F.when(
                F.trim(lines, F.lit("\n")).contains("\n"), F.octet_length(form)
            ).alias("run_length"),
        )
    )
    return entries.where(
        F.col("licence").isNotNull() & (F.col("unit") != _digest(F.lit("")))
    ).distinct()


def _canonicalize_lines(text: Column | str) -> Column:
    """The canonical form, with the line breaks still in it and the ends of comments marked."""
    lines = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))),
        _LAST_COMMENT_LINE,
        f"$0\n\n{_COMMENT_END_MARKER}\n",
    )
    lines = F.regexp_replace(lines, _IGNORED_LINE_START, "")
    lines = F.regexp_replace(lines, _IGNORED_CHARACTERS, "")
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(spelling))
    return lines


def _join_lines(lines: Column) -> Column:
    joined = F.replace(F.replace(lines, F.lit("\n")), F.lit(_COMMENT_END_MARKER))
    # The one spelling of two words, which a line break may have kept apart until now.
    return F.replace(
        joined, F.lit("copyrightowner"), F.lit(EQUIVALENT_SPELLINGS["copyrightowner"])
    )


def _digest(lines: Column) -> Column:
    return F.sha2(_join_lines(lines), 256)
