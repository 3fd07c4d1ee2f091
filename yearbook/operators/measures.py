"""Single-pass column metrics that use a fixed set of aggregates regardless of table width.

Spark cannot plan separate aggregates for thousands of columns, so each cell is reduced to one numeric *measure*:
the value for numbers, the length for strings, and 0 otherwise. Measures are pre-aggregated per column before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from yearbook.functions.sql_text import (
    array_literal,
    finite,
    quote,
    string_array_literal,
)


def measure_columns(
    df: DataFrame, by: Sequence[str] = (), fields: Sequence[StructField] | None = None
) -> DataFrame:
    """Return one row of metrics per group and field. `fields` defaults to all columns not in `by`.

    Each row has `column_name`, `ordinal`, `dtype` and the counts `n_rows`, `n_null`, `n_nan`, `n_empty` (empty strings)
    and `n_infinite`. Numeric columns report the `min` and `max` of their finite values, and string columns report their
    maximum length as `longest`. Without `by`, an empty DataFrame still yields one row per field.
    """
    fields = (
        [field for field in df.schema if field.name not in by]
        if fields is None
        else fields
    )
    keys = list(map(quote, by))
    cells = cell_measures(df, by, fields).withColumn("_is_cell", F.lit(True))
    if not by:
        cells = cells.union(
            df.sparkSession.range(0, len(fields), 1, 1).selectExpr(
                "int(id)", "double(NULL)", "false"
            )
        )
    agg_exprs = (
        "count_if(_is_cell) AS n_rows",
        "count(_measure) AS _n_present",
        "count_if(isnan(_measure)) AS n_nan",
        "count_if(_measure = 0) AS _n_zero",
        "count_if(abs(_measure) = double('inf')) AS n_infinite",
        f"min({finite('_measure')}) AS _least",
        f"max({finite('_measure')}) AS _greatest",
    )
    dtype = f"{string_array_literal(field.dataType.simpleString() for field in fields)}[_position]"
    is_numeric, is_string = (
        f"{array_literal([isinstance(field.dataType, data_type) for field in fields], 'array<boolean>')}[_position]"
        for data_type in (NumericType, StringType)
    )
    return (
        cells.groupBy(*keys, "_position")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *keys,
            f"{string_array_literal(field.name for field in fields)}[_position] AS column_name",
            "_position + 1 AS ordinal",
            f"{dtype} AS dtype",
            "n_rows",
            "n_rows - _n_present AS n_null",
            "n_nan",
            f"if({is_string}, _n_zero, 0) AS n_empty",
            "n_infinite",
            f"if({is_numeric}, _least, NULL) AS min",
            f"if({is_numeric}, _greatest, NULL) AS max",
            f"if({is_string}, bigint(_greatest), NULL) AS longest",
        )
    )


def cell_measures(
    df: DataFrame, ids: Sequence[str], fields: Sequence[StructField]
) -> DataFrame:
    """Unpivot `fields` into one `(*ids, _position, _measure)` row per cell, including nulls."""
    # The leading 0D coerces all elements to double, avoiding a cast per column.
    measures = (
        f"slice(array({', '.join(['0D', *map(_measure, fields)])}), 2, {len(fields)})"
    )
    return df.selectExpr(
        *map(quote, ids), f"posexplode({measures}) AS (_position, _measure)"
    )


def _measure(field: StructField) -> str:
    name = quote(field.name)
    if isinstance(field.dataType, NumericType):
        return name
    return (
        f"length({name})"
        if isinstance(field.dataType, StringType)
        else f"if({name} IS NULL, NULL, 0)"
    )
