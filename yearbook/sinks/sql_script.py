"""Export a DataFrame as a SQL script: DDL inferred from its values, and one `INSERT` per row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from yearbook.functions.formatting import (
    format_fixed_point,
    sql_identifier,
    quote_sql_string,
)
from yearbook.functions.sql_text import (
    finite,
    is_floating,
    literal,
    quote,
    string_array_literal,
    without_nan,
)
from yearbook.functions.values import is_finite
from yearbook.limits import is_wide
from yearbook.operators.measures import measure_columns
from yearbook.operators.ordering import sort_rows
from yearbook.storage.editions import EditionWriter

DDL_PATH = "sql/create_table.sql"
INSERTS_PATH = "sql/inserts"
DECIMAL_PLACES = 4

_NARROW_INTEGER_DIGITS = 8
_VARCHAR_LENGTH = 255


class ScriptFormat(NamedTuple):
    """SQL script options: the target `table` and the decimal `places` for doubles (`None` for full precision)."""

    table: str = "panel"
    places: int | None = DECIMAL_PLACES


def column_definitions(
    df: DataFrame,
    as_inserted: bool = False,
    places: int | None = DECIMAL_PLACES,
    measured: DataFrame | None = None,
) -> DataFrame:
    """Return each column's `ordinal`, `nullability` and the narrowest standard `sql_type` that fits its values.

    Nulls and NaNs make a column nullable. With `as_inserted`, so do infinities, which are inserted as NULL.
    Doubles map to decimals with scale `places`, or stay doubles if it is `None`. If `measured` holds the result of
    `definitions_aggregate` from an earlier write, `df` is not scanned.
    """
    if measured is not None:
        return measured.select(F.inline("definitions"))
    if not is_wide(df):
        return df.agg(definitions_aggregate(df, as_inserted, places)).select(
            F.inline("definitions")
        )
    sql_type = f"""
        CASE WHEN dtype IN ('double', 'float') THEN {number_type("greatest(-min, max)", places)}
             WHEN startswith(dtype, 'string') THEN {_text_type("longest")}
             ELSE {string_array_literal(map(_static_sql_type, df.schema))}[ordinal - 1] END AS sql_type
    """
    nullability = f"if(n_null + n_nan > 0 OR {as_inserted} AND n_infinite > 0, 'NULL', 'NOT NULL') AS nullability"
    return measure_columns(df).selectExpr(
        "column_name", "ordinal", sql_type, nullability
    )


def definitions_aggregate(
    df: DataFrame, as_inserted: bool, places: int | None
) -> Column:
    """Build a single aggregate, `definitions`, that returns the rows of `column_definitions` as an array."""

    def build_value_expr(field: StructField) -> str:
        return (
            finite(field.name)
            if as_inserted and is_floating(field)
            else without_nan(field)
        )

    column_structs = ", ".join(
        f"struct({literal(field.name)} AS column_name, {ordinal} AS ordinal, {_sql_type(field, places)} AS sql_type, "
        f"if(count({build_value_expr(field)}) < count(1), 'NULL', 'NOT NULL') AS nullability)"
        for ordinal, field in enumerate(df.schema, start=1)
    )
    return F.expr(f"array({column_structs}) AS definitions")


def create_table_statement(definitions: DataFrame, table: str) -> str:
    """Collect the output of `column_definitions` (one row per column) and format it with `format_table_ddl`."""
    return format_table_ddl(
        sorted(definitions.collect(), key=lambda column: column["ordinal"]), table
    )


def format_table_ddl(columns: Sequence[Row], table: str) -> str:
    """Format a `CREATE TABLE` statement with an auto-increment primary key as its first column."""
    primary_key = "id"
    while primary_key in {column["column_name"].lower() for column in columns}:
        primary_key = f"row_{primary_key}"
    lines = [f"{sql_identifier(primary_key)} INTEGER PRIMARY KEY AUTOINCREMENT"]
    lines += [
        f"{sql_identifier(c['column_name'])} {c['sql_type']} {c['nullability']}"
        for c in columns
    ]
    return (
        f"CREATE TABLE {sql_identifier(table)} (\n  " + ",\n  ".join(lines) + "\n);\n"
    )


def insert_statement(
    df: DataFrame, table: str, places: int | None = DECIMAL_PLACES
) -> Column:
    """Build each row's `INSERT` statement. Doubles use `places` decimal places, or full precision if `None`."""
    prefix = f"INSERT INTO {sql_identifier(table)} ({', '.join(map(sql_identifier, df.columns))}) VALUES ("
    values = F.concat_ws(", ", *value_literals(df.schema, places))
    return F.concat(F.lit(prefix), values, F.lit(");")).alias("statement")


def value_literals(fields: Iterable[StructField], places: int | None) -> list[Column]:
    """Format columns as SQL literals. Consecutive doubles share one array to keep the plan small for wide panels."""
    literals = []
    for is_float, group in groupby(fields, key=is_floating):
        if is_float:
            doubles = ", ".join(f"double({quote(field.name)})" for field in group)
            literals.append(
                F.transform(
                    F.expr(f"array({doubles})"),
                    lambda value: number_literal(value, places),
                )
            )
        else:
            literals += [
                F.coalesce(_non_double_literal(field), F.lit("NULL")) for field in group
            ]
    return literals


def number_literal(value: Column, places: int | None) -> Column:
    """Format a double as a SQL literal, or as `NULL` if it is not finite."""
    text = (
        F.when(is_finite(value), value.cast("string"))
        if places is None
        else format_fixed_point(value, places)
    )
    return F.coalesce(text, F.lit("NULL"))


def number_type(max_abs: str, places: int | None) -> str:
    """Return a SQL expression naming the narrowest type that fits `number_literal` values up to magnitude `max_abs`."""
    if places is None:
        return literal("DOUBLE PRECISION")
    # The smallest magnitude that overflows the narrow type after rounding.
    overflow_threshold = float(f"{'9' * _NARROW_INTEGER_DIGITS}.{'9' * places}5")
    narrow_type = f"DECIMAL({_NARROW_INTEGER_DIGITS + places},{places})"
    return f"if({max_abs} >= {literal(overflow_threshold)}, 'DECIMAL(38,{places})', '{narrow_type}')"


def write_script(
    edition: EditionWriter,
    df: DataFrame,
    table: str,
    places: int | None = DECIMAL_PLACES,
) -> None:
    """Write the `INSERT` statements, sorted by entity and year, and the matching DDL.

    The DDL is inferred from metrics observed during the write. Only very wide tables need a separate scan.
    """
    ddl_aggregate = (
        None
        if is_wide(df)
        else definitions_aggregate(df, as_inserted=True, places=places)
    )
    get_metrics = write_inserts(edition, sort_rows(df), table, places, ddl_aggregate)
    definitions = column_definitions(
        df,
        as_inserted=True,
        places=places,
        measured=get_metrics() if get_metrics else None,
    )
    write_ddl(edition, definitions, table)


def write_inserts(
    edition: EditionWriter,
    df: DataFrame,
    table: str,
    places: int | None = DECIMAL_PLACES,
    aggregate: Column | None = None,
) -> Callable[[], DataFrame] | None:
    """Write the `INSERT` statements to `sql/inserts/`, preserving the row order of `df`.

    If given, `aggregate` is computed during the write and returned via a callable, as in `EditionWriter.write_measured`.
    """

    def build_statements(rows: DataFrame) -> DataFrame:
        return rows.select(insert_statement(rows, table, places))

    if aggregate is not None:
        return edition.write_measured(
            INSERTS_PATH, df, "text", aggregate, render=build_statements
        )
    edition.build_and_write(INSERTS_PATH, lambda: build_statements(df), "text")
    return None


def write_ddl(edition: EditionWriter, definitions: DataFrame, table: str) -> None:
    """Write `sql/create_table.sql` from `column_definitions`."""
    edition.write_text(DDL_PATH, create_table_statement(definitions, table))


def _sql_type(field: StructField, places: int | None) -> str:
    """Return a SQL aggregate expression that evaluates to the column's type name."""
    if is_floating(field):
        return number_type(f"max(abs({finite(field.name)}))", places)
    if isinstance(field.dataType, StringType):
        return _text_type(f"max(length({quote(field.name)}))")
    return literal(_static_sql_type(field))


def _text_type(max_length: str) -> str:
    return f"if({max_length} > {_VARCHAR_LENGTH}, 'TEXT', 'VARCHAR({_VARCHAR_LENGTH})')"


def _static_sql_type(field: StructField) -> str:
    """Return the SQL type for a column whose type depends only on the schema, not on its values."""
    data_type = field.dataType
    if isinstance(data_type, (BooleanType, LongType, DecimalType)):
        return data_type.simpleString().upper()
    return "INTEGER" if isinstance(data_type, IntegralType) else "TEXT"


def _non_double_literal(field: StructField) -> Column:
    text = F.expr(f"string({quote(field.name)})")
    return (
        F.upper(text)
        if isinstance(field.dataType, (BooleanType, NumericType))
        else quote_sql_string(text)
    )
