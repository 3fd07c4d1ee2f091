"""Tests for response decoding. All bodies are synthetic, and many are intentionally malformed."""

import hashlib
import json
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.samples import make_response, make_wb_body
from tests.support import (
    add_table_file,
    assert_same_rows,
    at,
    frame,
    collect_sorted_rows,
)
from yearbook.plans.fetch.decoding import (
    classify_responses,
    current_series_values,
    scan_landed_responses,
)
from yearbook.sources import layouts
from yearbook.sources.landing import scan_response_files
from yearbook.sources.responses import (
    average_items,
    classify,
    decode_latest_items,
    decode_responses,
    explode_valid_items,
)
from yearbook.storage.editions import require_edition


def decoded(spark, rows):
    return decode_responses(frame(spark, "payloads", rows))


def test_invalid_items_are_dropped_without_shifting_positions(spark):
    items = (
        '{"date":"2020","value":1.5}, {"date":"2020Q1","value":1}, 7, null, {"date":2018,"value":"0"},'
        '{"date":2017.0,"value":1}, {"date":"2016","value":1e999}, {"date":"2015","value":"1d"},'
        '{"date":"2014","value":true}, {"date":"2013","value":{"x":1}}, {"date":"12","value":-2E+2}'
    )
    result = explode_valid_items(
        decoded(spark, [make_response(1, f"[{{}},\n[{items}]]")] * 2)
    )
    assert_same_rows(
        result.select("pos", "year", "value"),
        [(0, 2020, 1.5), (4, 2018, 0.0), (10, 12, -200.0)],
    )


def test_breakdowns_are_averaged_and_year_maps_skip_invalid_entries(spark):
    breakdowns = [(2019, 70), ("2019", "75"), (2020, None), (2022, 0)]
    who_body = json.dumps(
        {
            "value": [
                {"TimeDim": year, "NumericValue": value} for year, value in breakdowns
            ]
        }
    )
    imf_body = '{"values": {"2018": 1.5, "2019": "2.5", "2020": null, "2021": "n/a", "X": {"2022": 3}}}'
    items = explode_valid_items(
        decoded(
            spark,
            [
                make_response(1, who_body, provider="who"),
                make_response(2, imf_body, provider="imf"),
            ],
        )
    )
    assert_same_rows(
        average_items(items, ["provider"]),
        [
            ("who", 2019, 72.5, 2),
            ("who", 2022, 0.0, 1),
            ("imf", 2018, 1.5, 1),
            ("imf", 2019, 2.5, 1),
        ],
    )


def test_classifies_outcomes_by_status_and_body(spark):
    valid_body = make_wb_body({2020: 1})
    cases = [
        *[
            (status, valid_body, "retryable")
            for status in (None, 429, 500, 502, 503, 504)
        ],
        *[(status, valid_body, "failed") for status in (400, 404, 501)],
        *[
            (200, body, "malformed")
            for body in (
                None,
                "",
                " ",
                "<html>",
                valid_body[:-1],
                valid_body + "]",
                valid_body + " x",
            )
        ],
        *[
            (200, body, "malformed")
            for body in (
                valid_body * 2,
                f"{valid_body},{valid_body}",
                f"{valid_body},null",
                valid_body.replace('"', "'"),
            )
        ],
        (200, '[{},[{"date":"2020","value":NaN}]]', "malformed"),
        *[
            (200, body, "empty")
            for body in (
                "[{},null]",
                "[{},[]]",
                '[{"message":"x"}]',
                "null",
                "7",
                '{"a":1}',
            )
        ],
        (200, json.dumps([{}, json.dumps([{"date": "2020", "value": 1}])]), "empty"),
        *[(status, f" {valid_body}\r\n", "ok") for status in (200, 304)],
    ]
    rows = [
        make_response(response_id, body, status=status)
        for response_id, (status, body, _) in enumerate(cases)
    ]
    outcomes = collect_sorted_rows(
        classify(decoded(spark, rows)).select("response_id", "outcome")
    )
    assert [
        (*cases[response_id][:2], outcome) for response_id, outcome in outcomes
    ] == cases


class RawJsonNumber(str):
    """A JSON number that preserves its source text."""


def reference_parse_response(provider, body):
    """Return the outcome and the valid and rejected item counts using Python's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            body,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return "malformed", 0, 0
    members = dict(enumerate(document)) if isinstance(document, list) else document
    content = (
        members.get({"wb": 1, "who": "value", "imf": "values"}[provider])
        if isinstance(members, dict)
        else None
    )
    if provider == "imf":
        items = list(content.items()) if isinstance(content, dict) else []
    else:
        keys = ("date", "value") if provider == "wb" else ("TimeDim", "NumericValue")
        raw_items = content if isinstance(content, list) else []
        items = [
            tuple(map(item.get, keys)) for item in raw_items if isinstance(item, dict)
        ]

    def is_valid(year, value):
        is_number = isinstance(value, str) and re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value
        )
        return (
            is_number
            and math.isfinite(float(value))
            and isinstance(year, str)
            and re.fullmatch(r"\d{1,4}", year)
        )

    n_valid = sum(bool(is_valid(*item)) for item in items)
    return (
        "ok" if n_valid else "empty",
        n_valid,
        sum(value is not None for _, value in items) - n_valid,
    )


years = st.sampled_from(
    [2020, "2020", "7", 2020.0, "2020Q1", "", None, 12345, -1, [2020]]
)
values = st.sampled_from(
    [
        1.5,
        0,
        "2.5",
        "-1e3",
        1e300,
        "1e999",
        "n/a",
        "NaN",
        " 1",
        "",
        None,
        True,
        {"a": 1},
        [],
    ]
)
malformed_values = st.sampled_from(
    [None, 3, "", "text", [], {}, {"a": "}"}, {"a": {"b": 1}}]
)


def item_lists(year_key, value_key):
    return (
        st.lists(
            st.fixed_dictionaries({year_key: years, value_key: values})
            | malformed_values,
            max_size=4,
        )
        | malformed_values
    )


@st.composite
def bodies(draw):
    provider, document = draw(
        st.tuples(
            st.just("wb"),
            st.tuples(
                st.just({"pages": 1}) | malformed_values, item_lists("date", "value")
            ),
        )
        | st.tuples(
            st.just("who"),
            st.fixed_dictionaries({"value": item_lists("TimeDim", "NumericValue")}),
        )
        | st.tuples(
            st.just("imf"),
            st.fixed_dictionaries({"values": st.dictionaries(years.map(str), values)}),
        )
    )
    text = json.dumps(document)
    offset = draw(st.integers(0, len(text)))
    corrupted_bodies = [
        text[:offset],
        text[offset:],
        text[:offset] + draw(st.sampled_from(',]}["\\\t')) + text[offset:],
    ]
    return provider, draw(st.sampled_from([text] * 3 + corrupted_bodies))


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_decoding_matches_reference_parser(spark, hypothesis_data):
    cases = [hypothesis_data.draw(bodies()) for _ in range(100)]
    rows = [
        make_response(response_id, body, provider=provider)
        for response_id, (provider, body) in enumerate(cases)
    ]
    result = classify(decoded(spark, rows)).selectExpr(
        "response_id", "outcome", "n_usable", "size(rejected)"
    )
    for response_id, *actual in collect_sorted_rows(result):
        assert tuple(actual) == reference_parse_response(*cases[response_id]), cases[
            response_id
        ]


@pytest.mark.parametrize(
    ("provider", "body"),
    [
        (
            "wb",
            ' [ {"pages":3, "note":"a } b"} ,\n[{"country":{"id":"A"},"date":"2020","value":1.5},{"date":"x"}]]',
        ),
        ("who", '{"@context":"x","value":[{"TimeDim":2020,"NumericValue":"1.5"}]}'),
        ("imf", '{"values":{"2020":1.5,"X":{"1":2}},"api":{}}'),
    ],
)
def test_typed_fast_path_matches_variant_parsing_for_typical_bodies(
    spark, provider, body
):
    df = frame(spark, "provider string, body string", [(provider, body)])
    typed_content, variant_content = df.selectExpr(
        layouts.typed_content_sql(), layouts.variant_content_sql()
    ).first()
    assert typed_content is not None
    assert typed_content == variant_content


def test_uses_only_latest_successful_request(spark):
    rows = [
        make_response(1, make_wb_body({1999: 1, 2000: 1}), fetched_at=at(1)),
        make_response(2, make_wb_body({2000: 2}), request_id=9, fetched_at=at(0)),
        make_response(
            3, make_wb_body({2000: 4, 2001: 5}), request_id=9, page=2, fetched_at=at(1)
        ),
        make_response(4, make_wb_body({2000: 7}), status=500, fetched_at=at(2)),
        make_response(5, make_wb_body({2000: 1}), code="GONE"),
        make_response(6, "[{", code="GONE", fetched_at=at(3)),
    ]
    items = decode_latest_items(frame(spark, "payloads", [*rows, rows[1]]))
    assert_same_rows(
        average_items(items, ["code"]), [("POP", 2000, 3.0, 2), ("POP", 2001, 5.0, 1)]
    )


def test_current_values_are_partitioned_by_provider(spark, data, out, tmp_path):
    add_table_file(
        data,
        "payloads",
        [
            make_response(1, make_wb_body({2000: 1})),
            make_response(2, '{"values":{"1":2}}', provider="imf"),
        ],
    )
    current_series_values(spark, str(data), out)
    assert sorted(path.name for path in tmp_path.rglob("provider=*")) == [
        "provider=imf",
        "provider=wb",
    ]


def test_bad_responses_and_rejected_items_are_quarantined(spark, data, out):
    rows = [
        make_response(1, make_wb_body({2000: 1, "2001M1": 2, 2002: None})),
        make_response(2, "gone", status=404),
        make_response(3, "[{"),
        make_response(4, None, status=503),
    ]
    add_table_file(data, "payloads", rows * 2)
    classify_responses(spark, str(data), out)
    quarantine = require_edition(spark, f"{out}/quarantine/responses")
    quarantined_df = quarantine.read("responses").select(
        "response_id", "outcome", "body"
    )
    assert_same_rows(quarantined_df, [(2, "failed", "gone"), (3, "malformed", "[{")])
    assert_same_rows(
        quarantine.read("items").select("response_id", "pos", "year", "value"),
        [(1, 1, "2001M1", "2")],
    )


def test_landed_bodies_and_keys_round_trip(spark, data, out):
    keys = [("007", "1.50"), ("A", "a/b=c%20"), ("A", " Pop "), ("A", "pop"), ("", "")]
    body = '{"cut off\r\n\n é \0'
    rows = [
        make_response(response_id, body, entity=entity, code=code)
        for response_id, (entity, code) in enumerate(keys, start=1)
    ]
    add_table_file(
        data,
        "payloads",
        [
            *rows,
            make_response(0, "older", code="pop"),
            make_response(9, "", code="pop"),
        ],
    )
    fingerprint = len(body.encode()), hashlib.sha256(body.encode()).hexdigest()
    assert_same_rows(
        scan_landed_responses(spark, str(data), out),
        [("wb", *key, 1, *fingerprint) for key in keys],
    )


def test_decodes_drop_folder_with_one_file_per_response(spark, tmp_path):
    folder = tmp_path / "provider=wb" / "entity=007" / "code=X.1"
    folder.mkdir(parents=True)
    (folder / "page-1.json").write_text(make_wb_body({2000: 1}).replace(",", ",\n"))
    (folder / "page-2.json").write_text(make_wb_body({2001: 2}))
    items = decode_latest_items(scan_response_files(spark, str(tmp_path))).select(
        "entity", "code", "page", "year", "value"
    )
    assert_same_rows(
        items, [("007", "X.1", 1, 2000, 1.0), ("007", "X.1", 2, 2001, 2.0)]
    )
