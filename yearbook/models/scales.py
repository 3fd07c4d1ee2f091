"""Modelling scales (log, logit or identity) and valid value ranges for each indicator."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from yearbook.functions.sql_text import quote


class Scale(NamedTuple):
    """SQL templates for a value `{0}`: a range check, a transform to the real line, and its inverse."""

    plausible: str
    forward: str
    backward: str


LOG = Scale("{0} > 0 AND {0} < double('inf')", "ln({0})", "exp(least({0}, 700))")
# Logit transform, padded by half a percentage point so that 0% and 100% stay finite.
SHARE = Scale(
    "{0} >= 0 AND {0} <= 100",
    "ln(({0} + 0.5D) / (100.5D - {0}))",
    "greatest(0, least(100, 101 / (1 + exp(-({0}))) - 0.5D))",
)
SIGNED = Scale("abs({0}) < 1e15", "{0}", "{0}")

_POSITIVE = (
    "total_population",
    "life_expectancy",
    "fertility_rate",
    "gdp_per_capita_usd",
)
_SHARES = ("unemployment_rate", "literacy_rate", "poverty_national")


def get_scale(name: str) -> Scale:
    """Return an indicator's scale, defaulting to `SIGNED` unless it is known to be positive or a percentage."""
    if name in _POSITIVE:
        return LOG
    return SHARE if name in _SHARES or name.endswith("_pct") else SIGNED


def to_scale(name: str) -> str:
    """Return SQL that transforms the column to its scale. Missing or out-of-range values become null."""
    return _if_plausible(name, get_scale(name).forward)


def as_feature(name: str) -> str:
    """Like `to_scale`, but leave percentages untransformed, since they relate linearly to most targets."""
    return _if_plausible(name, "{0}") if get_scale(name) is SHARE else to_scale(name)


def is_signed(indicators: Sequence[str]) -> str:
    """Return SQL that checks whether the row's `indicator`, an index into `indicators`, uses the signed scale."""
    return f"array({', '.join(str(get_scale(name) is SIGNED) for name in indicators)})[indicator]"


def from_scale(value: str, indicators: Sequence[str]) -> str:
    """Return SQL that inverse-transforms `value` for the row's `indicator`, an index into `indicators`."""
    indices_by_sql: dict[str, list[str]] = {}
    for index, name in enumerate(indicators):
        indices_by_sql.setdefault(
            get_scale(name).backward.format(f"({value})"), []
        ).append(str(index))
    branches = " ".join(
        f"WHEN indicator IN ({', '.join(indices)}) THEN {sql}"
        for sql, indices in indices_by_sql.items()
    )
    return f"CASE {branches} END"


def _if_plausible(name: str, template: str) -> str:
    return f"if({get_scale(name).plausible}, {template}, NULL)".format(
        f"double({quote(name)})"
    )
