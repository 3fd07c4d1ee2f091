"""Size limits for driver collects, broadcasts and partitions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import TooLargeError

MAX_BROADCAST_ROWS = 500_000
# Above this column count, query planning and code generation take longer than processing a panel's rows.
MAX_PLAIN_COLUMNS = 300
# Above this column count, a wide table is impractical and the data should stay in long format.
MAX_COLUMNS = 10_000
# A sparse panel does not need a Spark column per indicator, but its header is still a single line of text.
MAX_HEADER_NAMES = 500_000
# Like the header, a sparse panel's range rules are embedded in the query plan as literals.
MAX_RANGE_RULES = 500_000

_MIN_TASK_BYTES = 1 << 20


def is_wide(df: DataFrame) -> bool:
    """Return whether the DataFrame has too many columns for one aggregate expression per column."""
    return len(df.columns) > MAX_PLAIN_COLUMNS


def collect_with_limit(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising `TooLargeError` instead of truncating if there are more than `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"Found more than {max_rows:,} {description}.")
    return rows


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame to avoid a shuffle if `n_rows`, an upper bound on its size, is within the limit."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def estimate_num_partitions(spark: SparkSession, n_bytes: int, task_bytes: int) -> int:
    """Return a partition count that caps tasks at about `task_bytes` and uses every core if there is enough data."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES)
    return max(1, parallelism, math.ceil(n_bytes / task_bytes))
