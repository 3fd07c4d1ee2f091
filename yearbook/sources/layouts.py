"""JSON response layouts for each provider, and the SQL expressions that parse them.

- `wb`:  `[{"pages": 2, ...}, [{"date": "2020", "value": 1.5}, ...]]`
- `who`: `{"value": [{"TimeDim": 2020, "NumericValue": 1.5}, ...]}`
- `imf`: `{"values": {"2020": 1.5, ...}}`

Most bodies match their layout exactly and are parsed in one streaming pass with its schema. However,
schema-based parsing rejects an entire array for one mismatched element, and cannot distinguish a provider
message from malformed JSON. Other bodies therefore fall back to variant parsing, which is three times slower
but accepts any valid JSON. Both paths return the same result for a body that matches the schema.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal

_ITEMS_TYPE = "array<struct<year: string, value: string>>"
_STRICT_JSON_OPTIONS = """
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')
"""

# Matches the start of a JSON array whose first element is a flat object.
_LEADING_OBJECT = r'\A[ \t\r\n]*+\[[ \t\r\n]*+\{(?:"[^"\\]*+"|[^{}"]++)*+\}'


class ResponseLayout(NamedTuple):
    """SQL expressions that extract the items and page count from a response body.

    The typed expressions read `doc`, which is `text` parsed with `schema`. The variant expressions read `variant`.
    """

    schema: str
    typed_items: str
    variant_items: str
    text: str = "body"
    typed_pages: str = "NULL"
    variant_pages: str = "NULL"


def _variant_items_sql(path: str, year_field: str, value_field: str) -> str:
    # Cast to string, the decimal 2020.0 would be indistinguishable from 2020, so check the variant's type first.
    return f"""
        transform(
            try_variant_get(variant, '$[0]{path}', 'array<struct<{year_field}: variant, {value_field}: string>>'),
            item -> struct(
                if(startswith(schema_of_variant(item.{year_field}), 'DECIMAL'),
                   string(try_cast(item.{year_field} AS double)), try_cast(item.{year_field} AS string)),
                item.{value_field}))
    """


LAYOUTS = {
    "wb": ResponseLayout(
        # Wrap the metadata in brackets to make the body an array of arrays, which a Spark schema can describe.
        text=f"regexp_replace(body, {literal(_LEADING_OBJECT)}, '[$0]')",
        schema="array<array<struct<date: string, value: string, pages: string>>>",
        typed_items="arrays_zip(get(doc, 1).date, get(doc, 1).value)",
        typed_pages="get(get(doc, 0), 0).pages",
        variant_items=_variant_items_sql("[1]", "date", "value"),
        variant_pages="try_variant_get(variant, '$[0][0].pages', 'string')",
    ),
    "who": ResponseLayout(
        schema="struct<value: array<struct<TimeDim: string, NumericValue: string>>>",
        typed_items="doc.value",
        variant_items=_variant_items_sql(".value", "TimeDim", "NumericValue"),
    ),
    "imf": ResponseLayout(
        schema="struct<values: map<string, string>>",
        typed_items="map_entries(doc.values)",
        variant_items="map_entries(try_variant_get(variant, '$[0].values', 'map<string, string>'))",
    ),
}


def parse_body_content() -> Column:
    """Parse `body` with its `provider`'s layout into `items` (as strings) and the reported page count `n_pages`.

    The result is null unless the entire body is valid JSON. An unknown layout or provider yields no items.
    """
    return F.expr(f"coalesce({typed_content_sql()}, {variant_content_sql()})")


def typed_content_sql() -> str:
    """Build SQL that parses a body with its provider's schema, returning null on a mismatch."""

    def build_parse_sql(layout: ResponseLayout) -> str:
        # Spark's parsers ignore anything after the first JSON value. An envelope makes trailing content detectable.
        envelope = f"""concat('{{"docs":[', {layout.text}, ',null],"sealed":true}}')"""
        schema = f"docs array<{layout.schema}>, sealed boolean, misfit string"
        matches_schema = "parsed.misfit IS NULL AND parsed.sealed AND size(parsed.docs) = 2 AND parsed.docs[1] IS NULL"
        content = _let(
            "doc",
            "parsed.docs[0]",
            _content_struct_sql(layout.typed_items, layout.typed_pages),
        )
        return _let(
            "parsed",
            f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})",
            f"if({matches_schema}, {content}, NULL)",
        )

    cases = " ".join(
        f"WHEN {literal(provider)} THEN {build_parse_sql(layout)}"
        for provider, layout in LAYOUTS.items()
    )
    return f"CASE provider {cases} END"


def variant_content_sql() -> str:
    """Build SQL that parses a body as a variant and extracts its content, returning null for invalid JSON."""
    cases = " ".join(
        f"WHEN {literal(provider)} THEN {_content_struct_sql(layout.variant_items, layout.variant_pages)}"
        for provider, layout in LAYOUTS.items()
    )
    # The body's hash is a sentinel: if it is the envelope's second element, the body is exactly one JSON value.
    is_single_value = (
        "try_variant_get(variant, '$[1]', 'string') = string(xxhash64(body))"
    )
    content = f"if({is_single_value}, CASE provider {cases} ELSE {_content_struct_sql('NULL', 'NULL')} END, NULL)"
    return _let(
        "variant",
        "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))",
        content,
    )


def _content_struct_sql(items_sql: str, pages_sql: str) -> str:
    return f"named_struct('items', cast({items_sql} AS {_ITEMS_TYPE}), 'n_pages', try_cast({pages_sql} AS bigint))"


def _let(name: str, value_sql: str, result_sql: str) -> str:
    """Build SQL that binds `name` to `value_sql` within `result_sql`, so the value is evaluated only once."""
    return f"transform(array({value_sql}), {name} -> {result_sql})[0]"
