"""Import a SQL script (a DDL file and a folder of INSERT statements) by parsing it, without executing it.

Scripts of any size are read in parallel, even if string literals contain line breaks. A statement that does not match
the schema raises an error instead of being silently dropped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import MissingInputError
from yearbook.functions.sql_text import literal, quote, string_array_literal
from yearbook.functions.values import prevent_inlining
from yearbook.sinks.sql_script import DDL_PATH, INSERTS_PATH
from yearbook.sources.records import SQL_QUOTING, read_unnumbered_records, scan_lines
from yearbook.storage import files

_IDENTIFIER = r'"(?:[^"]++|"")*+"'
_COLUMN_DEFINITION = re.compile(
    rf"({_IDENTIFIER})(?: ([A-Z ]+?)(\([0-9,]+\))? (?:NOT )?NULL)?"
)
_INSERT_PATTERN = (
    rf"(?s)\AINSERT INTO ({_IDENTIFIER}) \(((?:{_IDENTIFIER}(?:, )?)*+)\) VALUES \("
)
_VALUES_PATTERN = rf"{_INSERT_PATTERN}((?:[^')]++|'[^']*+')*+)\);(?: --.*)?\z"
_LITERAL_PATTERN = r"('(?:[^']++|'')*+'|[^,']++)(?:, |\z)"
_SPARK_TYPES = {"DOUBLE PRECISION": "double", "VARCHAR": "string", "TEXT": "string"}
_SCHEMA_MISMATCH_ERROR_SQL = "raise_error('This statement does not fit the table definition: ' || left(record, 200))"


def read_sql_script(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per INSERT, with its `table_name` and its values named and typed according to the DDL.

    Columns omitted from an INSERT are null.
    """
    column_types = _read_column_types(spark, folder)
    ddl_columns = string_array_literal(column_types)
    literals_by_name = f"transform({ddl_columns}, name -> nvl(get(literals, int(array_position(names, name)) - 1), 'NULL'))"
    ordered_literals = f"""
        CASE WHEN names = {ddl_columns} THEN literals
             WHEN size(array_except(names, {ddl_columns})) = 0 THEN {literals_by_name}
             ELSE {_SCHEMA_MISMATCH_ERROR_SQL} END
    """
    columns = enumerate(
        zip(map(_unquote_identifier, column_types), column_types.values())
    )
    value_exprs = [
        f"{_parse_literal_sql(f'literals[{i}]', data_type)} AS {quote(name)}"
        for i, (name, data_type) in columns
    ]
    inserts = _read_insert_statements(spark, folder).withColumn(
        "literals", prevent_inlining(F.expr(ordered_literals))
    )
    return inserts.selectExpr("table_name", *value_exprs)


def read_script_cells(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Read a script in long format, with one `(table_name, *keys, column_name, value)` row per non-null value.

    Supports any number of columns, in one table or in column groups. All columns listed after the last of `keys`
    in an INSERT are treated as numeric values.
    """
    column_specs = {
        _unquote_identifier(name): (literal(name), data_type)
        for name, data_type in _read_column_types(spark, folder).items()
    }
    key_positions = {
        key: f"int(nvl(nullif(array_position(names, {column_specs[key][0]}), 0), {_SCHEMA_MISMATCH_ERROR_SQL}))"
        for key in keys
    }
    key_exprs = [
        f"{_parse_literal_sql(f'literals[{key_positions[key]} - 1]', column_specs[key][1])} AS {quote(key)}"
        for key in keys
    ]
    numbers_expr = f"slice(arrays_zip(names, literals), {key_positions[keys[-1]]} + 1, size(names)) AS numbers"
    id_columns = ["table_name", *map(quote, keys)]
    return (
        _read_insert_statements(spark, folder)
        .selectExpr("table_name", *key_exprs, numbers_expr)
        .selectExpr(*id_columns, "inline_outer(numbers)")
        .where("literals != 'NULL'")
        .selectExpr(
            *id_columns,
            f"{_unquote_sql('names', '"')} AS column_name",
            "double(literals) AS value",
        )
    )


def _read_column_types(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each double-quoted column name in the DDL to its Spark type, excluding the auto-increment ID."""
    if not files.exists(spark, f"{folder}/{DDL_PATH}"):
        raise MissingInputError(f"There is no table definition at {folder}/{DDL_PATH}.")
    column_defs = _COLUMN_DEFINITION.findall(
        files.read_text(spark, f"{folder}/{DDL_PATH}")
    )
    return {
        name: _SPARK_TYPES.get(sql_type, sql_type + type_params)
        for name, sql_type, type_params in column_defs
        if sql_type
    }


def _read_insert_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each INSERT into its raw `record`, `table_name`, quoted column `names` and matching `literals`."""
    statements = read_unnumbered_records(
        scan_lines(spark, f"{folder}/{INSERTS_PATH}"), SQL_QUOTING
    )
    parts = F.struct(
        F.regexp_extract("record", rf"\AINSERT INTO ({_IDENTIFIER})", 1).alias(
            "target"
        ),
        F.regexp_extract_all(
            F.regexp_extract("record", _INSERT_PATTERN, 2), F.lit(_IDENTIFIER), 0
        ).alias("names"),
        F.regexp_extract_all(
            F.regexp_extract("record", _VALUES_PATTERN, 3), F.lit(_LITERAL_PATTERN)
        ).alias("literals"),
    )
    return (
        statements.select("record", F.inline(F.array(parts)))
        .where(
            f"if(size(literals) = size(names) AND size(names) > 0, true, {_SCHEMA_MISMATCH_ERROR_SQL})"
        )
        .selectExpr(
            "record",
            f"{_unquote_sql('target', '"')} AS table_name",
            "names",
            "literals",
        )
    )


def _unquote_identifier(identifier: str) -> str:
    return identifier[1:-1].replace('""', '"')


def _parse_literal_sql(expr: str, data_type: str) -> str:
    nullable_expr = f"nullif({expr}, 'NULL')"
    return (
        _unquote_sql(nullable_expr, "'")
        if data_type == "string"
        else f"cast({nullable_expr} AS {data_type})"
    )


def _unquote_sql(expr: str, quote_char: str) -> str:
    return f"replace(substring({expr}, 2, length({expr}) - 2), {literal(2 * quote_char)}, {literal(quote_char)})"
