"""Sample inputs shared by several test modules. All values and responses are synthetic."""

from __future__ import annotations

import json

from tests.support import at

INDICATORS = (
    "total_population",
    "youth_population_pct",
    "working_age_population_pct",
    "elderly_population_pct",
    "urban_population_pct",
    "life_expectancy",
    "fertility_rate",
    "gdp_per_capita_usd",
    "unemployment_rate",
    "literacy_rate",
    "poverty_national",
    "net_migration",
)
PANEL_SCHEMA = f"entity string, year int, {' double, '.join(INDICATORS)} double, provisional boolean, note string"

CATALOG = [
    ("wb_main", "wb", "POP", "population_total", 1),
    ("wb_main", "wb", "KID", "age_0_14_pct", 2),
    ("wb_extended", "wb", "BABY", "infant_mortality", 1),
    ("who", "who", "BABY", "who_infant_mortality", 1),
    ("main", "wb", "POP", "population_total", 1),
    ("main", "wb", "GDP", "gdp_per_capita_usd", 2),
    ("population", "wb", "POP", "total_population", 1),
    ("population", "wb", "FEM", "female_population", 2),
    ("expenditure", "wb", "BABY", "infant_mortality", 1),
    ("housing", "wb", "GDP", "gdp_per_capita_usd", 1),
    ("education_health", "wb", "READ", "adult_literacy_rate", 1),
]


def make_panel_row(
    entity: str, year: int, provisional=None, note=None, **indicator_values
) -> tuple:
    assert set(indicator_values) <= set(INDICATORS)
    return (
        entity,
        year,
        *[indicator_values.get(name) for name in INDICATORS],
        provisional,
        note,
    )


def make_wb_body(values_by_year: dict, pages: int = 1) -> str:
    return json.dumps(
        [
            {"pages": pages},
            [
                {"date": str(year), "value": value}
                for year, value in values_by_year.items()
            ],
        ]
    )


def make_response(response_id: int, body: str | None, **overrides) -> tuple:
    """Build a `payloads` row, defaulting to a successful `wb` response whose `request_id` is `response_id`."""
    defaults = {
        "response_id": response_id,
        "request_id": response_id,
        "provider": "wb",
        "entity": "A",
        "code": "POP",
        "page": 1,
        "attempt": 1,
        "fetched_at": at(),
        "status": 200,
        "body": body,
    }
    assert set(overrides) <= set(defaults)
    return tuple((defaults | overrides).values())


def make_request(
    request_id: int, code: str = "POP", requested_at=None, provider: str = "wb"
) -> tuple:
    return request_id, provider, "A", code, 1960, None, requested_at or at()
