"""Shared storage, accessible to all executors, for checkpoints and output with no explicit destination."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from yearbook.errors import YearbookError
from yearbook.storage import files
from yearbook.storage.formats import read_table, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise YearbookError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="yearbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a unique path under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/yearbook-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, for deciding whether to broadcast it."""
    materialized = materialize(df)
    return materialized, materialized.count()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so that Spark plans with its actual size rather than an estimate.

    Use this for iterative joins: a checkpoint retains its size estimate, which squares on every iteration
    until planning takes longer than execution. The files are deleted when the application exits.
    """
    path = resolve_output_folder(df.sparkSession, None)
    write_table(df, path)
    files.remove_at_exit(df.sparkSession, path)
    return read_table(df.sparkSession, path, "parquet", df.schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. No files are left behind, and lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()
