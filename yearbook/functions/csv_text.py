"""Column functions for parsing and formatting CSV text.

Spark's CSV reader requires one schema for all files, but each of these files has its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.functions.values import parse_year

# Cell values that are treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_CELL_AFTER_COMMA = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_QUOTED_CELL = r'(?s)\A"(.*)"\z'


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping blank lines and any leading byte order mark."""
    text = F.concat(F.ltrim(content, F.lit(_BYTE_ORDER_MARK)), F.lit("\n"))
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.filter(lines, lambda line: line.rlike(r"[^ \t\r]"))


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA))
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def split_leading_cells(line: Column, n: int) -> tuple[Column, Column]:
    """Return the first `n` unquoted cells, padded with nulls, and the unparsed remainder with its leading comma."""
    text = F.concat(F.lit(","), line)
    prefix = F.regexp_extract(text, rf"\A(?:{_CELL_AFTER_COMMA}){{0,{n}}}", 0)
    cells = F.transform(
        F.regexp_extract_all(prefix, F.lit(_CELL_AFTER_COMMA)), _unquote
    )
    padded = F.concat(cells, F.array_repeat(F.lit(None).cast("string"), n))
    return F.slice(padded, 1, n), F.substr(text, F.length(prefix) + 1)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    return F.when(cell.rlike(_QUOTED_CELL), unquoted).otherwise(cell)


def csv_cell(text: Column) -> Column:
    """Format a CSV cell, quoting it if it is empty or contains a comma, quote or line break. Null is left blank."""
    quote_char = F.lit('"')
    quoted = F.concat(quote_char, F.replace(text, quote_char, F.lit('""')), quote_char)
    return F.when(text.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def is_missing_cell(cell: Column) -> Column:
    """Return true if the cell is a missing-value marker or null (absent from a short line)."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def parse_year_cell(cell: Column) -> Column:
    """Parse a year, also accepting values such as `1999.0` exported from a floating-point column."""
    return parse_year(F.regexp_replace(cell, r"\.0\z", ""))
