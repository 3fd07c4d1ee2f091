"""Distributed listing and reading of folders with millions of small files.

Spark's file readers hold every file status in driver memory and launch a task for every few dozen files. This module
keeps the file listing in a DataFrame instead: executors list the folders breadth-first and then read the files. Both
steps use Arrow, so filesystems that Arrow cannot open must fall back to Spark's readers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.shipping import register_module_by_value
from yearbook.limits import estimate_num_partitions
from yearbook.storage import files
from yearbook.storage.workspace import materialize_as_parquet

register_module_by_value(__name__)

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, n_bytes bigint, modified_ms bigint"
)
_CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "deflate": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
}
# Hadoop uses its own framing format for these codecs, which Arrow cannot read.
_HADOOP_CODEC_PATTERN = r"\.(?:snappy|lz4)\z"
# Opening a file or a folder takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 4 << 10
_TASK_BYTES = 64 << 20
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class FileTree:
    """The files under `url`. `listing` has columns `file_path` (a URL, not percent-encoded), `n_bytes` and `modified_at`."""

    url: str
    listing: DataFrame

    def where(self, condition: Column) -> FileTree:
        return replace(self, listing=self.listing.where(condition))

    def is_readable(self) -> bool:
        """Return whether `contents` can decompress every compressed file."""
        return self.listing.where(
            F.col("file_path").rlike(_HADOOP_CODEC_PATTERN)
        ).isEmpty()

    def contents(self) -> DataFrame:
        """Return the listing with each file's full text in a `content` column. Every action re-reads the files."""
        url, listing = self.url, self.listing
        n_bytes = (
            listing.agg(F.sum(F.col("n_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        )
        repartitioned = listing.repartition(
            estimate_num_partitions(listing.sparkSession, n_bytes, _TASK_BYTES),
            "file_path",
        )
        with_content = repartitioned.mapInArrow(
            lambda batches: _read_files(url, batches),
            f"{listing.schema.toDDL()}, content binary",
        )
        return with_content.withColumn("content", F.col("content").cast("string"))


def list_tree(spark: SparkSession, folder: str) -> FileTree | None:
    """List files recursively, skipping those Spark treats as hidden. Return None if Arrow cannot open the folder."""
    url = files.qualify_path(spark, folder)
    if not _is_open_to_arrow(url):
        return None
    folders = spark.range(0, 1, 1, 1).select(F.lit(url).alias("file_path"))
    n_folders = 1
    levels = []
    while n_folders:
        repartitioned = folders.repartition(
            estimate_num_partitions(
                spark, n_folders * _FILE_OPEN_COST_BYTES, _TASK_BYTES
            ),
            "file_path",
        )
        levels.append(
            materialize_as_parquet(
                repartitioned.mapInArrow(
                    lambda batches: _list_folders(url, batches), _ENTRY_SCHEMA
                )
            )
        )
        folders = levels[-1].where("is_folder").select("file_path")
        n_folders = folders.count()
    file_entries = reduce(DataFrame.union, levels).where("NOT is_folder")
    return FileTree(
        url,
        file_entries.selectExpr(
            "file_path", "n_bytes", "timestamp_millis(modified_ms) AS modified_at"
        ),
    )


def tree_fingerprint(spark: SparkSession, folder: str) -> str:
    """Fingerprint a folder like `files.fingerprint`, using a distributed listing where possible."""
    tree = list_tree(spark, folder)
    return (
        files.listing_fingerprint(tree.listing.where("n_bytes > 0"))
        if tree
        else files.fingerprint(spark, folder)
    )


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(url, safe=":/@"))


def _is_open_to_arrow(url: str) -> bool:
    try:
        file_system, root = _resolve_filesystem(url)
        return file_system.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _list_folders(
    url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(url)
    column_names = [column.split()[0] for column in _ENTRY_SCHEMA.split(",")]
    entries, n_bytes = [], 0
    for folder in (
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    ):
        for entry in file_system.get_file_info(
            FileSelector(root + folder.removeprefix(url))
        ):
            is_folder = entry.type == FileType.Directory
            if (is_folder or entry.is_file) and not _is_hidden(entry.base_name):
                file_path = url + entry.path.removeprefix(root)
                entries.append(
                    (
                        file_path,
                        is_folder,
                        entry.size or 0,
                        (entry.mtime_ns or 0) // 1_000_000,
                    )
                )
                n_bytes += len(file_path)
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*entries)), names=column_names)
                entries, n_bytes = [], 0
    if entries:
        yield pa.record_batch(list(zip(*entries)), names=column_names)


def _read_files(
    url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(url)
    for batch in batches:
        contents, n_bytes = [], 0
        for n_read, file_path in enumerate(batch["file_path"].to_pylist(), start=1):
            codec = _CODECS.get(file_path.rpartition(".")[2])
            with file_system.open_input_stream(
                root + file_path.removeprefix(url), codec
            ) as stream:
                contents.append(stream.read())
            n_bytes += len(contents[-1])
            if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                yield batch[n_read - len(contents) : n_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0
