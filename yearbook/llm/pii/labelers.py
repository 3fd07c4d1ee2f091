"""Labeling functions: noisy heuristics that vote for a candidate (1), against it (-1), or abstain (0)."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from typing import NamedTuple

from yearbook.llm.pii.candidates import Candidate, extract_digits, passes_luhn
from yearbook.llm.pii.gazetteer import Gazetteer

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_LETTERS = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"\n|(?<=\w{5})[.!?] ")
_COMMON_FORMATS = {
    "email": re.compile(r".+\W[A-Za-z]{2,}"),
    "card": re.compile(r"\d{4}([ -]\d{4,6}){2,3}"),
    "phone": re.compile(r"\+.+|\(\d+\).+|\d{3}([.-])\d{3}\1\d{4}"),
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"),
    "name": re.compile(r"\w+ \w\. \w+"),
}
# Published access key formats for AWS, GitHub, GitLab, Google, Slack and Stripe.
_KEY_FORMATS = re.compile(
    r"(?i:A[KS]IA[0-9A-Z]{16})|gh[opsur]_\w{36,}|glpat-[\w-]{20,}|AIza[\w-]{35}|xox[abpr]-[\w-]+|[rs]k_live_\w+"
)
# Entropy threshold: random hex strings score above it, and placeholders such as "xxxxxxxx" or "changeme" below.
_RANDOM_BITS_PER_CHAR = 2.9


class Mention(NamedTuple):
    """Labeler input: a candidate's text, plus its lowercased words and context words from the same sentence."""

    kind: str
    strict: bool
    value: str
    words: list[str]
    words_before: list[str]
    words_after: list[str]

    @classmethod
    def of(cls, candidate: Candidate, text: str) -> Mention:
        kind, start, end, strict = candidate
        before = _SENTENCE_END.split(text[max(start - _CONTEXT_CHARS, 0) : start])[-1]
        after = _SENTENCE_END.split(text[end : end + _CONTEXT_CHARS])[0]
        words, left, right = (
            _LETTERS.findall(part.lower()) for part in (text[start:end], before, after)
        )
        return cls(
            kind,
            strict,
            text[start:end],
            words,
            left[-_CONTEXT_WORDS:],
            right[:_CONTEXT_WORDS],
        )


def strict_form(mention: Mention, _: Gazetteer) -> int:
    return int(mention.strict)


def usual_layout(mention: Mention, _: Gazetteer) -> int:
    pattern = _COMMON_FORMATS.get(mention.kind)
    return int(bool(pattern and pattern.fullmatch(mention.value)))


def check_digits(mention: Mention, _: Gazetteer) -> int:
    if mention.kind == "card":
        return _vote(passes_luhn(extract_digits(mention.value)))
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return _vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    return 0


def valid_address(mention: Mention, _: Gazetteer) -> int:
    if mention.kind != "ip":
        return 0
    try:
        return _vote(not ipaddress.ip_address(mention.value).is_loopback)
    except ValueError:
        return -1


def filler_digits(mention: Mention, _: Gazetteer) -> int:
    digits = extract_digits(mention.value)
    return -int(len(digits) >= 8 and len(set(digits)) == 1)


def key_format(mention: Mention, _: Gazetteer) -> int:
    return int(mention.kind == "secret" and bool(_KEY_FORMATS.fullmatch(mention.value)))


def announced_randomness(mention: Mention, lists: Gazetteer) -> int:
    """Vote on secrets by entropy. A preceding cue is required, as checksums and long words also have high entropy."""
    if mention.kind != "secret" or key_format(mention, lists):
        return 0
    char_probs = [
        count / len(mention.value) for count in Counter(mention.value).values()
    ]
    is_high_entropy = (
        -sum(prob * math.log2(prob) for prob in char_probs) >= _RANDOM_BITS_PER_CHAR
    )
    return _vote(
        is_high_entropy
        and bool(extract_digits(mention.value))
        and bool(cue_before(mention, lists))
    )


def known_prefix_or_ending(mention: Mention, lists: Gazetteer) -> int:
    if mention.kind == "card":
        return _vote(mention.value.startswith(tuple(lists.card_prefixes)))
    return int(
        mention.kind == "email"
        and not lists.mail_endings.isdisjoint(mention.words[-1:])
    )


def given_name(mention: Mention, lists: Gazetteer) -> int:
    return int(
        mention.kind == "name" and not lists.given_names.isdisjoint(mention.words[:1])
    )


def family_name(mention: Mention, lists: Gazetteer) -> int:
    return int(
        mention.kind == "name" and not lists.family_names.isdisjoint(mention.words[-1:])
    )


def common_noun(mention: Mention, lists: Gazetteer) -> int:
    return -int(
        mention.kind == "name" and not lists.not_names.isdisjoint(mention.words)
    )


def street_type(mention: Mention, lists: Gazetteer) -> int:
    return (
        _vote(not lists.street_types.isdisjoint(mention.words[1:]))
        if mention.kind == "address"
        else 0
    )


def cue_before(mention: Mention, lists: Gazetteer) -> int:
    return int(
        not lists.cues.get(mention.kind, frozenset()).isdisjoint(mention.words_before)
    )


def title_before(mention: Mention, lists: Gazetteer) -> int:
    return int(
        mention.kind == "name"
        and not lists.titles.isdisjoint(mention.words_before[-1:])
    )


def unannounced_stranger(mention: Mention, lists: Gazetteer) -> int:
    """Vote against names with no known given name or cue: most capitalized pairs are headings, products or places."""
    return -int(
        mention.kind == "name"
        and not given_name(mention, lists)
        and not cue_before(mention, lists)
    )


def counter_cue_before(mention: Mention, lists: Gazetteer) -> int:
    return -int(not lists.counter_cues.isdisjoint(mention.words_before[-2:]))


PATTERN_LABELERS = (
    strict_form,
    usual_layout,
    check_digits,
    valid_address,
    filler_digits,
    key_format,
)
GAZETTEER_LABELERS = (
    known_prefix_or_ending,
    given_name,
    family_name,
    common_noun,
    street_type,
)
CONTEXT_LABELERS = (
    cue_before,
    title_before,
    unannounced_stranger,
    counter_cue_before,
    announced_randomness,
)
LABELERS = (*PATTERN_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def _vote(is_pii: bool) -> int:
    return 1 if is_pii else -1
