"""Small, randomly generated test tables with many ties, duplicates and edge-case values."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.samples import INDICATORS, PANEL_SCHEMA
from tests.support import INF, NAN, add_table_file, at, get_data_dir

ENTITIES = [
    "A",
    "a",
    "A ",
    "007",
    "7",
    "",
    "NA",
    'q"uo,te',
    "line\nbreak",
    "é🙂",
    "\N{REPLACEMENT CHARACTER}",
]
YEARS = [
    1899,
    1949,
    1950,
    1959,
    1960,
    1961,
    1963,
    2014,
    2015,
    2020,
    2023,
    2024,
    2025,
    2026,
]
VALUES = [
    None,
    None,
    NAN,
    INF,
    -INF,
    0.0,
    1.0,
    1.0,
    -1.0,
    0.125,
    50.0,
    100.0,
    100.5,
    2e8,
    3e8,
    1e-7,
]
TIMESTAMPS = [
    at(0),
    at(0, 30),
    at(0, 30.000001),
    at(31, -0.000001),
    at(31),
    at(181, -0.000001),
    at(181),
    at(300),
]
STATUSES = [200, 200, 200, 200, 204, 399, 400, 429, 501, 503, None]
NOTES = [None, None, "", " ", "NA", "it's", "a\r\nb", "x" * 256]
CELLS = [
    "",
    "NA",
    "null",
    "1",
    "-2",
    "+3",
    "4.5",
    '"6"',
    ".5",
    "1e3",
    "1e999",
    "12%",
    '"1,2"',
    "inf",
]
YEAR_CELLS = ["2000", "2000", "2001.0", '"2002"', "7", "2000.5", "20001", ""]
HEADERS = ["year", "year", '"year"', "x", "y", "age_0_14_pct", "Year"]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write edge-case tables to `data_dir`. Config and page tables are copied from the smallest test dataset."""
    rng = random.Random(seed)
    table_paths = {
        path.stem: path for path in Path(get_data_dir("sf0.001")).glob("*.parquet")
    }
    for name in (
        "indicator_catalog",
        "column_descriptions",
        "range_rules",
        "portal_pages",
        "pages",
    ):
        add_table_file(data_dir, name, pq.read_table(table_paths[name]))
    catalog = pq.read_table(table_paths["indicator_catalog"]).to_pylist()
    names = (
        "population_total",
        "gdp_per_capita_usd",
        "literacy_rate",
        "female_population",
        "imf_inflation",
    )
    series = sorted(
        {
            (row["provider"], row["code"])
            for row in catalog
            if row["name"].endswith((*names, "expectancy"))
        }
    )
    series += [("wb", "uncatalogued"), ("other", series[-1][1])]

    requests = [
        (
            request_id,
            provider,
            rng.choice(ENTITIES),
            code,
            rng.choice(YEARS),
            rng.choice([None, 2015]),
            timestamp,
        )
        for request_id, (provider, code) in enumerate(rng.choices(series, k=200))
        for timestamp in [rng.choice(TIMESTAMPS)]
    ]
    add_table_file(data_dir, "series_requests", requests)
    add_table_file(
        data_dir,
        "payloads",
        _with_duplicates_and_skew(rng, _generate_payloads(rng, requests)),
    )

    codes = [code for _, code in series]
    observations = [
        tuple(map(rng.choice, (ENTITIES, YEARS, codes, VALUES, TIMESTAMPS)))
        for _ in range(4_000)
    ]
    add_table_file(
        data_dir, "observations", _with_duplicates_and_skew(rng, observations)
    )

    datasets = ("wb_main", "wb_extended", "who")
    files = [
        (f"{entity}/{name}", entity, name, _generate_csv(rng))
        for entity in ENTITIES
        for name in datasets
    ]
    add_table_file(data_dir, "source_files", rng.sample(files, len(files) - 4))

    for name in ("source_main", "source_population", "source_housing"):
        columns = pq.read_schema(table_paths[name]).names[2:]
        choices = (rng.sample(ENTITIES, 7), [*YEARS, None], *[VALUES] * len(columns))
        rows = [tuple(map(rng.choice, choices)) for _ in range(80)]
        add_table_file(
            data_dir,
            name,
            _with_duplicates_and_skew(rng, rows),
            f"entity string, year int, {' double, '.join(columns)} double",
        )

    choices = (ENTITIES, YEARS, *[VALUES] * len(INDICATORS), [None, True, False], NOTES)
    add_table_file(
        data_dir,
        "panel",
        _with_duplicates_and_skew(
            rng, [tuple(map(rng.choice, choices)) for _ in range(120)]
        ),
        PANEL_SCHEMA,
    )


def _with_duplicates_and_skew(rng: random.Random, rows: list) -> list:
    """Return the rows in random order, with some duplicated and one repeated to make up about a third of the table."""
    rows = [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *[rng.choice(rows)] * (len(rows) // 2),
    ]
    return rng.sample(rows, len(rows))


def _generate_payloads(rng: random.Random, requests: list) -> list:
    rows = []
    for payload_id, (request_id, provider, entity, code, *_) in enumerate(
        rng.choices(requests, k=400)
    ):
        items = [
            (
                rng.choice([*YEARS, "2020", "2020Q1", None]),
                rng.choice([None, 0, 1.5, "2.5", -3e2, "n/a", {"a": 1}]),
            )
            for _ in range(rng.randint(0, 9))
        ]
        document = {
            "who": {
                "value": [
                    {"TimeDim": year, "NumericValue": value} for year, value in items
                ]
            },
            "imf": {"values": {str(year): value for year, value in items}},
        }.get(
            provider,
            [
                {"pages": rng.randint(0, 4)},
                [{"date": year, "value": value} for year, value in items],
            ],
        )
        text = json.dumps(document, indent=rng.choice([None, 1]))
        body = rng.choice([*[text] * 8, None, "", text[:-1], text + "}", "[]"])
        response_metadata = (
            rng.randint(1, 3),
            rng.randint(1, 6),
            rng.choice(TIMESTAMPS),
            rng.choice(STATUSES),
        )
        rows.append(
            (payload_id, request_id, provider, entity, code, *response_metadata, body)
        )
    return rows


def _generate_csv(rng: random.Random) -> str:
    header = rng.choices(HEADERS, k=rng.randint(1, 5))
    lines = [",".join(header)]
    for _ in range(rng.randint(0, 6)):
        cells = [
            rng.choice(YEAR_CELLS if "year" in name else CELLS)
            for name in [*header, "extra"]
        ]
        lines.append(",".join(cells[: rng.choice([0, -2, -1, -1, -1, None])]))
    return rng.choice(["\n", "\r\n"]).join(lines)
