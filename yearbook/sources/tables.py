"""Input table readers. Each table is stored in the data directory as `<name>.parquet`, a file or a directory."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import MissingInputError
from yearbook.standards import YEARS, YearRange
from yearbook.storage import files

logger = logging.getLogger(__name__)

# The panel and the wide sources are omitted because their schemas depend on the indicator catalog.
SCHEMAS = {
    "indicator_catalog": "dataset string, provider string, code string, name string, ordinal int",
    "column_descriptions": "column_name string, description string",
    "range_rules": "rule string, column_name string, lo double, hi double, severity string",
    "series_requests": (
        "request_id bigint, provider string, entity string, code string, "
        "start_year int, end_year int, requested_at timestamp"
    ),
    "payloads": (
        "response_id bigint, request_id bigint, provider string, entity string, code string, "
        "page int, attempt int, fetched_at timestamp, status int, body string"
    ),
    "observations": "entity string, year int, code string, value double, fetched_at timestamp",
    "source_files": "file_path string, entity string, dataset string, content string",
    "portal_pages": "page_id bigint, site string, url string, fetched_at timestamp, status int, html string",
    "pages": "page_id bigint, url string, html string",
}

BATCH_BYTES_SETTING = "spark.yearbook.maxBatchBytes"
# Number of partitions to repartition to before parsing, for inputs with fewer row groups than cores.
PARSE_PARTITIONS_SETTING = "spark.yearbook.parsePartitions"

_BATCH_BYTES_PER_CORE = 256 << 20
# By default, a file stream skips files that are more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, table_path(data_dir, name))


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when the table is created or its files change."""
    return (
        files.fingerprint(spark, table_path(data_dir, name))
        if has_table(spark, data_dir, name)
        else "absent"
    )


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Load a table. Set `spread` to repartition expensive-to-parse rows according to `PARSE_PARTITIONS_SETTING`."""
    path = _require_table_path(spark, data_dir, name)
    df = spark.read.load(path, "parquet", SCHEMAS.get(name))
    return _repartition_for_parsing(df) if spread else df


def load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the response payloads for jobs that parse their bodies."""
    return load_table(spark, data_dir, "payloads", spread=True)


def load_series(
    spark: SparkSession, data_dir: str, codes: Collection[str], years: YearRange = YEARS
) -> DataFrame:
    """Load the observations for the given codes and years. Both filters are pushed down to the scan."""
    predicate = F.col("code").isin(list(codes)) & F.col("year").between(*years)
    return load_table(spark, data_dir, "observations").where(predicate)


def load_existing_tables(
    spark: SparkSession, data_dir: str, names: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Load the tables in a label-to-name mapping, skipping missing ones and preserving labels and order."""
    tables = {}
    for label, name in names.items():
        if has_table(spark, data_dir, name):
            tables[label] = load_table(spark, data_dir, name)
        else:
            logger.info(
                "Skipping %s: there is no %s", label, table_path(data_dir, name)
            )
    return tables


def load_descriptions(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load the optional column descriptions table, or return None if it does not exist."""
    name = "column_descriptions"
    return (
        load_table(spark, data_dir, name) if has_table(spark, data_dir, name) else None
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a file stream, limited to `spark.yearbook.maxBatchBytes` per micro-batch."""
    path = _require_table_path(spark, data_dir, name)
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # A file stream requires a directory or a glob. The glob {name} also matches a single file.
    glob_pattern = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", data_dir) + f"/{{{name}.parquet}}"
    )
    stream_df = (
        spark.readStream.schema(SCHEMAS[name])
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        )
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(path if files.is_folder(spark, path) else glob_pattern)
    )
    return _repartition_for_parsing(stream_df) if spread else stream_df


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if not has_table(spark, data_dir, name):
        raise MissingInputError(
            f"The table {name!r} is absent: there is no {table_path(data_dir, name)}."
        )
    return table_path(data_dir, name)


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    n_partitions = df.sparkSession.conf.get(PARSE_PARTITIONS_SETTING, None)
    return df.repartition(int(n_partitions)) if n_partitions else df
