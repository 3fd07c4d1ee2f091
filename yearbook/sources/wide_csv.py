"""Readers for wide CSV files exported by other tools, with any number of rows and columns.

Quoted cells may span lines, and a single file is still read in parallel. Whitespace is not trimmed. Except in
`entity`, empty cells and markers such as `NA` are treated as missing, whether quoted or not.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from yearbook.errors import MissingInputError
from yearbook.functions.csv_numbers import parse_numeric_cells
from yearbook.functions.csv_text import (
    MISSING_MARKERS,
    INTEGER_PATTERN,
    csv_cell,
    split_leading_cells,
    is_missing_cell,
    parse_year_cell,
    split_cells,
)
from yearbook.functions.sql_text import (
    array_literal,
    literal,
    quote,
    string_array_literal,
)
from yearbook.functions.values import prevent_inlining, parse_number, spells_number
from yearbook.limits import MAX_PLAIN_COLUMNS, collect_with_limit
from yearbook.operators.columns import distinct_names
from yearbook.operators.skew import lookup_join
from yearbook.operators.sparse import SparsePanel
from yearbook.sources.records import CSV_QUOTING, read_records, scan_lines
from yearbook.standards import KEYS
from yearbook.storage import files

logger = logging.getLogger(__name__)

MAX_HEADERS = 1_000

# Bit flags for a cell's detected type, aggregated per column with bitwise OR.
_MISSING, _WHOLE, _NUMBER, _TRUTH, _TEXT = (1 << bit for bit in range(5))
_NUMERIC_TYPES = ("bigint", "double")
_INFERRED_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (LongType(), DoubleType(), BooleanType(), StringType())
}


@dataclass(frozen=True)
class CsvTable:
    """CSV data parsed as strings. `rows` holds each raw record and its `cells`, in the column order of `names`.

    If all records already use that column order, `records` holds them unsplit.
    """

    names: Sequence[str]
    rows: DataFrame
    records: DataFrame | None = None

    def corrupt_records(self) -> DataFrame:
        """Return malformed records with the reason in `fault`. They are still loaded on a best-effort basis."""
        return self.rows.where("fault IS NOT NULL").select(
            "file_path", "record_no", "fault", "record"
        )

    def profile(self) -> DataFrame:
        """Profile each column over all rows: `ordinal`, `inferred_type`, `non_null_count` and numeric `min`/`max`.

        The inferred type is the first match among bigint, double, boolean and string. As in pandas, missing values
        promote integers to doubles, and `inf` is numeric. `entity` and all columns of an empty table are strings.
        """
        text = F.col("text")
        entity_index = self.names.index("entity") if "entity" in self.names else -1
        type_flag = (
            F.when(F.col("position") == entity_index, _TEXT)
            .when(is_missing_cell(text), _MISSING)
            .when(text.rlike(INTEGER_PATTERN), _WHOLE)
            .when(
                spells_number(text) | text.rlike(r"(?i)\A[+-]?inf(?:inity)?\z"), _NUMBER
            )
            .when(text.rlike(r"(?i)\A(?:true|false)\z"), _TRUTH)
            .otherwise(_TEXT)
        )
        cells_df = self.rows.selectExpr(
            "posexplode(cells) AS (position, text)"
        ).withColumn("kind", type_flag)
        columns_df = self.rows.sparkSession.range(0, len(self.names), 1, 1).selectExpr(
            "int(id)", "string(NULL)", "0"
        )
        numeric_value = F.expr(f"if(kind IN ({_WHOLE}, {_NUMBER}), double(text), NULL)")
        type_expr = f"""
            CASE WHEN kinds = 0 THEN 'string'
                 WHEN kinds = {_WHOLE} THEN 'bigint'
                 WHEN kinds & {_TRUTH | _TEXT} = 0 THEN 'double'
                 WHEN kinds & {_WHOLE | _NUMBER | _TEXT} = 0 THEN 'boolean'
                 ELSE 'string' END AS inferred_type
        """
        stats_df = (
            cells_df.union(columns_df)
            .groupBy("position")
            .agg(
                F.bit_or("kind").alias("kinds"),
                F.count_if(F.col("kind") > _MISSING).alias("non_null_count"),
                F.min(numeric_value).alias("min"),
                F.max(numeric_value).alias("max"),
            )
        )
        min_max_exprs = [
            f"if(kinds & {_TRUTH | _TEXT} = 0, {stat}, NULL) AS {stat}"
            for stat in ("min", "max")
        ]
        name_expr = f"{string_array_literal(self.names)}[position] AS column_name"
        return stats_df.selectExpr(
            name_expr,
            "position + 1 AS ordinal",
            type_expr,
            "non_null_count",
            *min_max_exprs,
        )

    def typed(self, types: Mapping[str, str]) -> DataFrame:
        """Return a DataFrame cast to `types`. Unlisted columns remain strings, and failed casts become null."""
        return self.rows.selectExpr(
            *(
                self._column(i, types.get(name, "string"))
                for i, name in enumerate(self.names)
            )
        )

    def sparse(self, keys: StructType) -> SparsePanel:
        """Return a sparse panel of any width, parsing the leading columns as `keys` and the rest as finite numbers."""
        raw_df = self.records or self.rows.select(
            F.concat_ws(",", F.transform("cells", csv_cell)).alias("record")
        )
        key_cells, remainder = split_leading_cells(F.col("record"), len(keys))
        df = raw_df.select(key_cells.alias("cells"), remainder.alias("others"))
        key_cols = [
            F.expr(self._column(position, key.dataType.simpleString()))
            for position, key in enumerate(keys)
        ]
        names = self.names[len(keys) :]
        return SparsePanel(
            df.select(
                *key_cols,
                parse_numeric_cells(F.col("others"), len(names)).alias("cells"),
            ),
            names,
        )

    def with_entity(self) -> CsvTable:
        """Add an `entity` column of empty strings if there is none, treating the table as a single entity."""
        if "entity" in self.names:
            return self
        return CsvTable(
            ["entity", *self.names],
            self.rows.withColumn("cells", F.array_prepend("cells", "")),
        )

    def schema(self, types: Mapping[str, str]) -> StructType:
        """Return the schema of `typed` for types inferred by `profile`, without planning the full projection."""
        return StructType(
            [
                StructField(name, _INFERRED_TYPES[types.get(name, "string")])
                for name in self.names
            ]
        )

    def keyed(self, types: Mapping[str, str]) -> DataFrame:
        """Select the available key columns, cast as in `typed`, followed by `cells`."""
        keys = [
            self._column(self.names.index(key), types.get(key, "string"))
            for key in KEYS
            if key in self.names
        ]
        return self.rows.selectExpr(*keys, "cells")

    def packed(
        self, types: Mapping[str, str], keys: Collection[str] = KEYS
    ) -> SparsePanel:
        """Return a sparse panel of any width, casting the available `keys` and packing other columns into `cells`.

        Populated cells of non-numeric columns are stored with a null value, which is enough for completeness checks.
        """
        key_names = {
            position: name for position, name in enumerate(self.names) if name in keys
        }
        value_names = {
            position: name
            for position, name in enumerate(self.names)
            if position not in key_names
        }
        column_specs = [
            {
                "slot": slot,
                "position": position,
                "is_numeric": types.get(name) in _NUMERIC_TYPES,
            }
            for slot, (position, name) in enumerate(value_names.items())
        ]
        spec_array = F.expr(
            array_literal(
                column_specs,
                "array<struct<slot: int, position: int, is_numeric: boolean>>",
            )
        )
        populated_specs = F.filter(
            spec_array, lambda spec: ~is_missing_cell(F.get("cells", spec.position))
        )

        def build_cell(spec: Column) -> Column:
            value = F.when(
                spec.is_numeric, F.get("cells", spec.position).try_cast("double")
            )
            return F.struct(spec.slot.alias("slot"), value.alias("value"))

        key_cols = [
            F.expr(self._column(position, types.get(name, "string")))
            for position, name in key_names.items()
        ]
        df = self.rows.select(*key_cols, F.transform(populated_specs, build_cell))
        return SparsePanel(
            df.toDF(*distinct_names(key_names.values(), ["cells"]), "cells"),
            list(value_names.values()),
        )

    def line(self, types: Mapping[str, str]) -> Column:
        """Serialize a row's `cells` to CSV, leaving missing values empty and formatting doubles canonically."""
        dtypes = F.expr(
            string_array_literal(
                "key" if name == "entity" else types.get(name, "string")
                for name in self.names
            )
        )

        def format_cell(text: Column, kind: Column) -> Column:
            value = F.when(
                kind == "double", text.try_cast("double").cast("string")
            ).otherwise(text)
            return csv_cell(
                F.when((kind == "key") & (text != "") | ~is_missing_cell(text), value)
            )

        return F.concat_ws(",", F.zip_with("cells", dtypes, format_cell))

    def _column(self, position: int, kind: str) -> str:
        name = self.names[position]
        cell = f"cells[{position}]"
        if name == "entity":
            return f"nvl({cell}, '') AS entity"
        markers = ", ".join(map(literal, MISSING_MARKERS))
        return f"try_cast(if({cell} IN ({markers}), NULL, {cell}) AS {kind}) AS {quote(name)}"


def scan_csv(spark: SparkSession, path: str) -> CsvTable:
    """Read a CSV file with a header, or a directory of such files.

    Files are grouped by header and their columns are matched by name, in order of first appearance. Duplicate
    names within a header (case-insensitive) are disambiguated with an underscore.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no CSV file or folder at {path}.")
    record = F.col("record")
    records_df = read_records(scan_lines(spark, path), CSV_QUOTING).rows
    headers_df = records_df.where("record_no = 1").select("file_path", "record")
    distinct_df = (
        headers_df.groupBy("record")
        .agg(F.min("file_path").alias("first"))
        .withColumn("cells", split_cells(record))
    )
    headers = sorted(
        collect_with_limit(distinct_df, MAX_HEADERS, "different headers"),
        key=lambda row: row["first"],
    )
    if not headers:
        raise MissingInputError(f"There is no header in {path}: it is empty.")
    layouts = [
        {name: i for i, name in enumerate(distinct_names(row["cells"]))}
        for row in headers
    ]
    columns = list(dict.fromkeys(name for layout in layouts for name in layout))

    data_df = records_df.where("record_no > 1").withColumn("header", F.lit(0))
    if len(headers) > 1:
        header_expr = f"int(array_position({string_array_literal(row['record'] for row in headers)}, record)) - 1 AS header"
        data_df = lookup_join(
            data_df.drop("header"),
            headers_df.selectExpr("file_path", header_expr),
            ["file_path"],
        )
    positions = array_literal(
        [[layout.get(name, -1) for name in columns] for layout in layouts],
        "array<array<int>>",
    )
    expected_width = F.expr(
        f"{array_literal(list(map(len, layouts)), 'array<int>')}[header]"
    )
    parse_error = (
        F.when(record.rlike(CSV_QUOTING.leaves_open), "unclosed_quote")
        .when(F.size("own") < expected_width, "too_few_cells")
        .when(F.size("own") > expected_width, "too_many_cells")
    )
    aligned_cells = f"transform({positions}[header], position -> get(own, position))"
    cells = F.expr(
        f"if({len(headers) == 1} AND size(own) = {len(columns)}, own, {aligned_cells})"
    )
    split_df = data_df.withColumn("own", prevent_inlining(split_cells(record)))
    parsed_df = split_df.select(
        "file_path",
        "record_no",
        "record",
        parse_error.alias("fault"),
        cells.alias("cells"),
    )
    keys = [name for name in KEYS if name in columns]
    value_names = iter(
        distinct_names([name for name in columns if name not in keys], KEYS)
    )
    names = [name if name in keys else next(value_names) for name in columns]
    return CsvTable(
        names, parsed_df, data_df.select("record") if len(headers) == 1 else None
    )


def read_wide_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Read a wide CSV source into a typed DataFrame.

    `entity` remains a string and `year` is parsed as an integer. Other types come from `schema` if given, or else
    from `CsvTable.profile`. For a single-entity file with no entity column, the `entity` argument supplies the value.
    """
    table = scan_csv(spark, path)
    types = (
        {field.name: field.dataType.simpleString() for field in schema}
        if schema
        else _infer_types(table)
    )
    return _normalize_source_keys(table.typed(types | {"year": "string"}), entity)


def read_sources(
    spark: SparkSession,
    paths: Mapping[str, str],
    entity: str | None = None,
    pack_wide: bool = False,
) -> dict[str, DataFrame | SparsePanel]:
    """Read the CSV source of each dataset, skipping missing ones. At least one must exist.

    With `pack_wide`, very wide sources are returned as sparse panels to avoid a Spark column per numeric indicator.
    """
    sources = {}
    for dataset, path in paths.items():
        if files.exists(spark, path):
            sources[dataset] = _to_source_table(
                scan_csv(spark, path), entity, pack_wide
            )
        else:
            logger.info("Skipping %s: there is no %s", dataset, path)
    if not sources:
        raise MissingInputError(
            f"None of these sources exists: {', '.join(paths.values())}."
        )
    return sources


def _to_source_table(
    text: CsvTable, entity: str | None, pack_wide: bool
) -> DataFrame | SparsePanel:
    types = _infer_types(text) | {"year": "string"}
    if not pack_wide or len(text.names) <= MAX_PLAIN_COLUMNS:
        return _normalize_source_keys(text.typed(types), entity)
    panel = text.packed(
        types, {name for name, dtype in types.items() if dtype not in _NUMERIC_TYPES}
    )
    return SparsePanel(_normalize_source_keys(panel.rows, entity), panel.names)


def _infer_types(text: CsvTable) -> dict[str, str]:
    return dict(text.profile().select("column_name", "inferred_type").collect())


def _normalize_source_keys(table: DataFrame, entity: str | None) -> DataFrame:
    if "year" in table.columns:
        table = table.withColumn("year", parse_year_cell(F.col("year")))
    if entity is not None and "entity" not in table.columns:
        table = table.select(F.lit(entity).alias("entity"), "*")
    return table
