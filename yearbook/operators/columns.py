"""Select, rename, clean and derive the columns of a wide table. None of these operations shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from yearbook.functions.sql_text import quote, without_missing, without_nan
from yearbook.standards import KEYS


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, including `year`."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def indicator_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric non-key columns."""
    return [name for name in numeric_columns(df) if name not in KEYS]


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns. Booleans are excluded."""
    return df.selectExpr(*map(quote, numeric_columns(df)))


def select_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the key columns, followed by `features` in the given order."""
    return df.selectExpr(*KEYS, *map(quote, features))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark would treat it as a value in counts, averages and comparisons."""
    return df.selectExpr(
        *[f"{without_nan(field)} AS {quote(field.name)}" for field in df.schema]
    )


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null."""
    return df.selectExpr(
        *[f"{without_missing(field)} AS {quote(field.name)}" for field in df.schema]
    )


def integer_year(df: DataFrame) -> str:
    """Return a SQL expression that casts `year` to an integer, yielding null if it cannot be parsed."""
    return (
        "year"
        if dict(df.dtypes)["year"] == "int"
        else "try_cast(try_cast(year AS double) AS int)"
    )


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast `year` to integer and indicators to double. Unparseable years and NaN become null."""
    casts = {name: f"double({quote(name)})" for name in indicator_columns(df)} | {
        "year": integer_year(df)
    }
    return nan_to_null(
        df.selectExpr(
            *[f"{casts.get(name, quote(name))} AS {quote(name)}" for name in df.columns]
        )
    )


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously so that renames do not chain. Missing columns are ignored."""
    return df.toDF(*[renames.get(name, name) for name in df.columns])


def suffix_collisions(
    df: DataFrame, existing_names: Collection[str], suffix: str
) -> DataFrame:
    """Append `suffix` to non-key columns that collide with `existing_names`."""
    return rename_columns(
        df, {name: name + suffix for name in existing_names if name not in KEYS}
    )


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    if len(set(names)) == len(names):
        return df
    positional_df = df.toDF(*[f"c{position}" for position in range(len(names))])
    return positional_df.selectExpr(
        *[f"c{names.index(name)} AS {quote(name)}" for name in dict.fromkeys(names)]
    )


def distinct_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Append underscores to make names non-empty and case-insensitively unique, as Spark and databases require."""
    seen = {"", *map(str.lower, reserved_names)}
    unique_names = []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def derive_product(df: DataFrame, name: str, left: str, right: str) -> DataFrame:
    """Add column `name` as `left * right`, null if either is null. Return `df` unchanged if either column is missing."""
    if left not in df.columns or right not in df.columns:
        return df
    return df.withColumn(
        name, F.expr(f"double({quote(left)}) * double({quote(right)})")
    )
