"""Atomic replacement of a job's output.

A job writes its tables to a new versioned directory, an *edition*, and adds a commit marker once all
writes have completed. Readers use the latest committed edition. A rerun therefore replaces all
tables atomically, and a run that fails partway leaves the previous edition current::

    processed/
        edition-000001-5f3a9c1e/    superseded
        edition-000002-b07d44e2/    current: panel/, dictionary/, ..., _EDITION.json
        edition-000003-91c0aa37/    uncommitted, ignored

A partially updated table may reuse files from earlier editions, which are listed in the commit marker.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearbook.errors import MissingInputError
from yearbook.functions.sql_text import quote
from yearbook.storage import files
from yearbook.storage.formats import read_table, write_table

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_EDITION.json"
_EDITION_FOLDER_PATTERN = re.compile(r"edition-(\d+)-[0-9a-f]+")
_MAX_CONCURRENT_WRITES = 6


class Edition:
    """A set of tables committed together, with job metadata in `notes`."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, tables: dict, notes: dict
    ):
        self.spark = spark
        self.root = root
        self.name = name
        self.path = f"{root}/{name}"
        self.tables = tables
        self.notes = notes

    def read(self, table: str) -> DataFrame:
        """Read a table using its recorded format and schema, without schema inference."""
        if table not in self.tables:
            raise MissingInputError(f"{self.path} holds no table {table!r}.")
        entry = self.tables[table]
        schema = StructType.fromJson(entry["schema"])
        paths = [
            f"{self.path}/{table}",
            *(f"{self.root}/{file}" for file in entry.get("kept_files", ())),
        ]
        df = read_table(self.spark, paths, entry["format"], schema)
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quote, schema.names))
        )


class EditionWriter(Edition):
    """Writer for an uncommitted edition. Tables are written concurrently, each as its own Spark job."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        notes: dict,
        pool: ThreadPoolExecutor,
    ):
        super().__init__(spark, root, name, {}, notes)
        self._pool = pool
        self._writes: dict[str, Future] = {}

    def write(
        self,
        table: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a table asynchronously."""
        self.build_and_write(table, lambda: df, fmt, partition_by)

    def build_and_write(
        self,
        table: str,
        build_df: Callable[[], DataFrame],
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Build and write a table asynchronously, so that a slow build does not block other writes."""
        entry = self.tables[table] = {"format": fmt}

        def run_write() -> None:
            df = build_df()
            entry.setdefault("schema", df.schema.jsonValue())
            write_table(df, f"{self.path}/{table}", fmt, partition_by)

        self._writes[table] = self._pool.submit(
            inheritable_thread_target(self.spark)(run_write)
        )

    def write_measured(
        self,
        table: str,
        df: DataFrame,
        fmt: str,
        *aggregates: Column,
        render: Callable = lambda df: df,
    ) -> Callable[[], DataFrame]:
        """Write `render(df)`, observing `aggregates` over `df` in the same tasks. `render` must not shuffle.

        The returned function waits for the write and returns the metrics as a single-row DataFrame. They are
        collected in the job's final stage, where Spark counts each partition exactly once, even if tasks are retried.
        """
        observation = Observation()
        agg_df = df.agg(*aggregates)
        self.write(table, render(df.observe(observation, *aggregates)), fmt)

        @cache
        def get_metrics() -> DataFrame:
            self.wait_for(table)
            # Spark reports no observed metrics if it determines during planning that the input is empty.
            if not observation.get:
                return agg_df
            metrics = Row(**observation.get).asDict(recursive=True)
            return self.spark.createDataFrame(
                pa.Table.from_pylist([metrics], to_arrow_schema(agg_df.schema))
            )

        return get_metrics

    def declare(self, table: str, fmt: str, schema: StructType) -> None:
        """Set the read format and schema of a table that was written as preformatted text lines."""
        self.tables[table].update(format=fmt, schema=schema.jsonValue())

    def keep_files(self, table: str, retained_files: Sequence[str]) -> None:
        """Include files from earlier editions in a table. Paths are relative to the root."""
        self.tables[table]["kept_files"] = sorted(retained_files)

    def write_text(self, file_name: str, text: str) -> None:
        """Write a small text file to the edition."""
        files.write_text(self.spark, f"{self.path}/{file_name}", text)

    def wait_for(self, table: str) -> None:
        """Block until the table is written."""
        self._writes[table].result()

    def read(self, table: str) -> DataFrame:
        """Block until the table is written, then read it."""
        self.wait_for(table)
        return super().read(table)

    def finish(self) -> None:
        """Wait for all writes to complete, then commit the edition."""
        for future in self._writes.values():
            future.result()
        self.write_text(
            COMMIT_MARKER, json.dumps({"tables": self.tables, "notes": self.notes})
        )
        logger.info("Published %s in %s", ", ".join(self.tables), self.path)


@contextmanager
def new_edition(spark: SparkSession, root: str, **notes) -> Iterator[EditionWriter]:
    """Yield a writer for the next edition under `root`, committing only if the block exits without error."""
    next_version = (
        max((version for version, _ in _list_edition_folders(spark, root)), default=0)
        + 1
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        writer = EditionWriter(
            spark,
            root,
            f"edition-{next_version:06d}-{uuid.uuid4().hex[:8]}",
            notes,
            pool,
        )
        yield writer
        writer.finish()


def get_current_edition(spark: SparkSession, root: str) -> Edition | None:
    """Return the latest committed edition under `root`, or None if there is none."""
    for _, name in reversed(_list_edition_folders(spark, root)):
        marker_path = f"{root}/{name}/{COMMIT_MARKER}"
        if files.exists(spark, marker_path):
            return Edition(
                spark, root, name, **json.loads(files.read_text(spark, marker_path))
            )
    return None


def require_edition(spark: SparkSession, root: str, hint: str = "") -> Edition:
    """Return the current edition, or raise `MissingInputError` with `hint` appended to the message."""
    edition = get_current_edition(spark, root)
    if edition is None:
        raise MissingInputError(
            f"There is no finished output in {root}. {hint}".strip()
        )
    return edition


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List older edition directories that the current edition does not reference, for use by a retention policy."""
    current = get_current_edition(spark, root)
    if current is None:
        return []
    names = [name for _, name in _list_edition_folders(spark, root)]
    retained_files = (
        file
        for entry in current.tables.values()
        for file in entry.get("kept_files", ())
    )
    referenced_editions = {
        *current.notes.get("parts", ()),
        *(file.partition("/")[0] for file in retained_files),
    }
    return [
        f"{root}/{name}"
        for name in names[: names.index(current.name)]
        if name not in referenced_editions
    ]


def _list_edition_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    matches = map(_EDITION_FOLDER_PATTERN.fullmatch, files.list_names(spark, root))
    return sorted((int(match[1]), match[0]) for match in matches if match)
