"""Find candidate spans of PII and secrets. Every search runs in linear time on any input."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "national_id", "iban", "address", "name", "secret")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_STRICT_NUMBERS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# These also catch values that a strict pattern misses because its match extends into an adjacent number.
_LOOSE_NUMBERS = {
    "ip": re.compile(r"\b[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){3,7}\b"),
    "card": re.compile(
        r"\b(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))\b"
    ),
    "phone": re.compile(
        r"(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b(?![.-][0-9])"
    ),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "address": re.compile(r"(?<![\w.-])[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b"),
}
_OBFUSCATED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,4}",
    re.IGNORECASE,
)
_OBFUSCATED_AT = re.compile(r"[\[(][aA][tT][\])]")
# Match the second word with a lookahead so that "Dear Mary Smith" yields both overlapping pairs.
_CAPITALISED_PAIR = re.compile(
    r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++(?=( (?:[A-Z]\. )?[A-ZÀ-Þ][a-zß-ÿ]++\b))"
)
_LONG_TOKEN = re.compile(r"[A-Za-z0-9_+/-]{20,}+=*+")
_QUOTED_VALUE = re.compile(r"""[=:] ?["']([^\s"']{6,200}+)["']""")


class Candidate(NamedTuple):
    """A `[start, end)` span in code points. It is `strict` if it has its kind's exact format and passes validation."""

    kind: str
    start: int
    end: int
    strict: bool


def find_candidates(text: str) -> list[Candidate]:
    """Return the distinct candidates in a text, sorted in `KINDS` order and then by position."""
    strict_by_span = dict.fromkeys(_loose_spans(text), False) | dict.fromkeys(
        _strict_spans(text), True
    )
    candidates = (Candidate(*span, strict) for span, strict in strict_by_span.items())
    return sorted(
        candidates, key=lambda candidate: (KINDS.index(candidate.kind), candidate)
    )


def extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_strict_check(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = extract_digits(value)
    return (
        8 <= len(digits) <= 15
        if kind == "phone"
        else 16 <= len(digits) <= 19 and passes_luhn(digits)
    )


def _strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are not retried as shorter spans."""
    previous_end = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        min_start = max(previous_end, text.rfind("@", 0, domain.start()) + 1)
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            previous_end = domain.end()
            yield "email", start, previous_end
    if _DIGIT.search(text):
        for kind, pattern in _STRICT_NUMBERS.items():
            for match in pattern.finditer(text):
                if _passes_strict_check(kind, match[0]):
                    yield kind, *match.span()


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    if _DIGIT.search(text):
        for kind, pattern in _LOOSE_NUMBERS.items():
            yield from ((kind, *match.span()) for match in pattern.finditer(text))
    if _OBFUSCATED_AT.search(text):
        yield from (
            ("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    yield from (
        ("name", match.start(), match.end(1))
        for match in _CAPITALISED_PAIR.finditer(text)
    )
    tokens = (
        match
        for match in _LONG_TOKEN.finditer(text)
        if _DIGIT.search(match[0]) or not match[0][1:].islower()
    )
    yield from (("secret", *match.span()) for match in tokens)
    yield from (("secret", *match.span(1)) for match in _QUOTED_VALUE.finditer(text))
