"""Project defaults: year ranges, panel configurations, validation rules and link keywords.

Operators take all of these as parameters; the jobs pass the values below.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import NamedTuple

KEYS = ("entity", "year")

ISSUE = "issue"
WARNING = "warning"


class YearRange(NamedTuple):
    """Calendar years from `first` to `last`, inclusive."""

    first: int
    last: int

    def up_to(self, last_year: int | None) -> YearRange:
        """Return a copy ending at `last_year`, or at the current UTC year if None."""
        return YearRange(
            self.first, datetime.now(UTC).year if last_year is None else last_year
        )


YEARS = YearRange(1960, 2025)
STAGED_YEARS = YearRange(1960, 2024)
RECENT_YEARS = YearRange(2015, 2025)
PLAUSIBLE_YEARS = YearRange(1950, 2025)

# Cutoff for the mid-year edition of a table, which includes only data fetched before this timestamp.
MID_YEAR = datetime(2025, 7, 1, tzinfo=UTC)
# Date of the final run for that year's editions.
JANUARY_RUN = datetime(2026, 1, 15, tzinfo=UTC)


@dataclass(frozen=True)
class PanelConfig:
    """Configuration for merging wide sources into one panel.

    `suffixes` lists the datasets in merge order, main source first, each with the suffix used to
    resolve its column name collisions. `products` maps a derived column to the two columns it
    multiplies. With `spine`, entities missing from the main source get a row for each year in `years`.
    """

    years: YearRange
    suffixes: Mapping[str, str]
    renames: Mapping[str, str] = field(default_factory=dict)
    products: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    spine: bool = False

    @property
    def datasets(self) -> list[str]:
        return list(self.suffixes)

    def up_to(self, last_year: int | None) -> PanelConfig:
        """Return a copy whose year range ends at `last_year`."""
        return replace(self, years=self.years.up_to(last_year))


# Output column names for the three age bands.
AGE_BAND_NAMES = {
    "age_0_14_pct": "youth_population_pct",
    "age_15_64_pct": "working_age_population_pct",
    "age_65_plus_pct": "elderly_population_pct",
}

SINGLE_RUN = PanelConfig(
    years=YEARS,
    suffixes={"wb_main": "", "wb_extended": "_ext", "who": "_who"},
    renames=AGE_BAND_NAMES,
)

THEMES = ("population", "expenditure", "housing", "education_health")

STAGED_RUN = PanelConfig(
    years=STAGED_YEARS,
    suffixes={"main": "", **{theme: f"_{theme}" for theme in THEMES}},
    renames={
        "population_total": "total_population",
        "population_female_pct": "female_population_pct",
        **AGE_BAND_NAMES,
    },
    products={"total_gdp_usd": ("total_population", "gdp_per_capita_usd")},
    spine=True,
)


class RangeRule(NamedTuple):
    """Inclusive range of valid values for a column. `None` means unbounded."""

    rule: str
    column_name: str
    lo: float | None
    hi: float | None
    severity: str


RANGE_RULES = (
    RangeRule("negative_population", "total_population", 0.0, None, ISSUE),
    RangeRule("high_population", "total_population", None, 200_000_000.0, WARNING),
    RangeRule("negative_gdp", "gdp_per_capita_usd", 0.0, None, ISSUE),
    RangeRule("literacy_range", "literacy_rate", 0.0, 100.0, ISSUE),
)

# Development indicators that are independent of entity size.
DEVELOPMENT_FEATURES = (
    "youth_population_pct",
    "working_age_population_pct",
    "gdp_per_capita_usd",
    "urban_population_pct",
    "life_expectancy",
)
KEY_FEATURES = ("total_population", *DEVELOPMENT_FEATURES)

# Keywords that identify links to data.
DATA_KEYWORDS = (
    "excel",
    "download",
    "pdf",
    "statist",
    "household",
    "population",
    "census",
    "survey",
    "data",
    "table",
)
