"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import inspect
import math
import os
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearbook.definitions import get_sql_definition
from yearbook.jobs import JOBS
from yearbook.sources.tables import SCHEMAS

NAN = math.nan
INF = math.inf

# Trend lines lose precision to cancellation near zero, and values on a rounding tie may round either way.
_TOLERANCES = {"forecast_series_trend": 1e-6, "publish_bundle": 1.01e-4}


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(day: int = 0, seconds: float = 0) -> datetime:
    """Return the UTC timestamp at the given offset from 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day, seconds=seconds)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def add_table_file(
    data_dir: Path, table_name: str, rows, schema: str | None = None
) -> None:
    """Append tuples or an Arrow table to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(schema or table_name, rows)
    )
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(target_path)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


@contextmanager
def setting(spark: SparkSession, key: str, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(actual, expected, abs_tol: float = 1e-9) -> None:
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b, abs_tol)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(
    spark: SparkSession, job_name: str, data_dir: str | Path, output_dir: str
) -> None:
    """Assert that a job returns the same schema and rows as its SQL definition run in DuckDB."""
    job = JOBS[job_name]
    writes_output = "output_dir" in inspect.signature(job).parameters
    actual = job(
        spark, str(data_dir), **({"output_dir": output_dir} if writes_output else {})
    ).toArrow()
    expected = (
        connect_duckdb(data_dir).sql(get_sql_definition(job_name)).to_arrow_table()
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected, _TOLERANCES.get(job_name, 1e-9))


def read_data_files(directory: str) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(directory).glob("part-*"))
    )


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def started_tasks(spark: SparkSession):
    """Yield a function that counts the tasks completed by the block's Spark jobs. Call it after the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def count_tasks() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield count_tasks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(a, b, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: tuple) -> list:
    def value_sort_key(value):
        if value is None:
            return 0, 0
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.10g}"))
        return 1, repr(value) if isinstance(value, (list, dict)) else value

    return [value_sort_key(value) for value in row]
