"""File format readers and writers, with options that let tables round-trip unchanged."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}

# Text output may include one header per partition, so a partition must not be split across files.
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
    "text": {"maxRecordsPerFile": 0},
}

_CSV_READ_OPTIONS = {
    "multiLine": True,
    # Defaults to the NUL character, which the reader would then drop when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
}

_READ_OPTIONS = {"csv": _CSV_OPTIONS | _CSV_READ_OPTIONS, "json": _TIMESTAMP_OPTIONS}


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Write a table to a new directory as Parquet, CSV with a header, JSON Lines, text or ORC."""
    df.write.save(
        path, fmt, partitionBy=list(partition_by) or None, **_WRITE_OPTIONS.get(fmt, {})
    )


def read_table(
    spark: SparkSession, path: str | list[str], fmt: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by `write_table`, using an explicit schema."""
    # For CSV, a random null sentinel cannot collide with the data and keeps quoted empty strings distinct from nulls.
    extra_options = (
        {"nullValue": uuid.uuid4().hex, "maxColumns": len(schema) + 1}
        if fmt == "csv"
        else {}
    )
    return spark.read.load(
        path, fmt, schema, **_READ_OPTIONS.get(fmt, {}), **extra_options
    )
