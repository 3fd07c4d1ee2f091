"""Parquet tables that are loaded incrementally in batches.

Each batch is committed atomically as an edition, so a failure never leaves a partial batch, and
reloading the same rows is idempotent. A batch is stored as a new part alongside the existing ones;
parts are compacted only once enough of similar byte size have accumulated. A small batch therefore never
rewrites a large part, and each row is rewritten a logarithmic number of times. Assumes a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearbook import limits
from yearbook.functions.values import SECONDS_PER_DAY
from yearbook.storage import files
from yearbook.storage.editions import get_current_edition, new_edition
from yearbook.storage.formats import read_table
from yearbook.storage.workspace import cached

_KEY_BUCKETS = 4_096


class _IncrementalTable:
    """Base class for tables with size-tiered compaction. `parts` maps each active edition to its size in bytes."""

    parts_per_rewrite: int

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        edition = get_current_edition(spark, root)
        self.parts: dict[str, int] = edition.notes["parts"] if edition else {}

    def _read_parts(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return read_table(
            self.spark,
            [f"{self.root}/{name}/rows" for name in names],
            "parquet",
            self.schema,
        )

    def _add(
        self, batch_df: DataFrame, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._write_part(batch_df, replaces=[])
        while parts_to_compact := self._parts_of_like_size():
            self._write_part(
                compact(self._read_parts(parts_to_compact)), replaces=parts_to_compact
            )

    def _write_part(self, df: DataFrame, replaces: Sequence[str]) -> None:
        retained = {
            name: size for name, size in self.parts.items() if name not in replaces
        }
        with new_edition(self.spark, self.root) as edition:
            edition.write("rows", df)
            edition.wait_for("rows")
            edition.notes["parts"] = {
                **retained,
                edition.name: files.total_size(self.spark, f"{edition.path}/rows"),
            }
        self.parts = edition.notes["parts"]

    def _parts_of_like_size(self) -> list[str]:
        """Return the smallest `parts_per_rewrite` parts where none exceeds two thirds of their total size, if any."""
        names = sorted(self.parts, key=self.parts.get)
        for end in range(self.parts_per_rewrite, len(names) + 1):
            candidates = names[end - self.parts_per_rewrite : end]
            if 3 * self.parts[candidates[-1]] <= 2 * sum(
                map(self.parts.get, candidates)
            ):
                return candidates
        return []


class UpsertTable(_IncrementalTable):
    """A table that upserts batches, keeping one row per distinct value of `keys`.

    `combine` reduces a DataFrame with the table's schema to one row per key. Like min or max, its
    result must not depend on row order or duplicates.
    """

    parts_per_rewrite = 2

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root, schema, keys)
        self.combine = combine

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch atomically."""
        self._add(self.combine(batch_df), self.combine)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges.

        If the keys of the smaller parts can be broadcast, only rows with those keys are combined, which
        avoids shuffling the rest of the largest part.
        """
        if len(self.parts) <= 1:
            return self._read_parts(list(self.parts))
        *smaller_parts, largest_part = sorted(self.parts, key=self.parts.get)
        base_df = self._read_parts([largest_part])
        updates_df = self._read_parts(smaller_parts)
        if updates_df.count() > limits.MAX_BROADCAST_ROWS:
            return self.combine(base_df.union(updates_df))
        join_key = F.struct(*self.keys)
        update_keys_df = F.broadcast(updates_df.select(join_key.alias("_key")))
        merged_df = self.combine(
            base_df.join(update_keys_df, join_key == F.col("_key"), "left_semi").union(
                updates_df
            )
        )
        return base_df.join(
            update_keys_df, join_key == F.col("_key"), "left_anti"
        ).unionByName(merged_df)


class AppendOnlyTable(_IncrementalTable):
    """An append-only table that deduplicates by key, no matter how late a duplicate arrives.

    Batches are deduplicated against the stored rows, so no state accumulates on executors.
    Rows are sorted by bucket, and each batch reads only its own buckets. Set `time_column` only if rows with
    equal keys always share that timestamp. The bucket is then its UTC day; otherwise it is a hash of the key.
    """

    parts_per_rewrite = 32

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        time_column: str | None = None,
    ):
        super().__init__(spark, root, schema, keys)
        self.schema = StructType(list(self.schema)).add("_bucket", "integer")
        self.time_column = time_column

    def append_new(self, batch_df: DataFrame) -> None:
        """Append the rows whose keys are not in the table yet. `batch_df` must already be deduplicated."""
        if not self.parts:
            self._append(batch_df)
            return
        with cached(batch_df):
            existing_keys_df = self.read_around(batch_df).select(*self.keys).distinct()
            self._append(batch_df.join(existing_keys_df, self.keys, "left_anti"))

    def read(self) -> DataFrame:
        return self._read_parts(list(self.parts)).drop("_bucket")

    def read_around(self, batch_df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        """Read the buckets within `margin_seconds` of any row in `batch_df`. The filter is pushed down to the scan."""
        bucket_col = F.explode(
            F.sequence(self._bucket(-margin_seconds), self._bucket(margin_seconds))
        )
        buckets = sorted(
            bucket for (bucket,) in batch_df.select(bucket_col).distinct().collect()
        )
        runs = (
            [bucket for _, bucket in run]
            for _, run in groupby(enumerate(buckets), lambda pair: pair[1] - pair[0])
        )
        predicate = " OR ".join(
            f"(_bucket >= {run[0]} AND _bucket <= {run[-1]})" for run in runs
        )
        return (
            self._read_parts(list(self.parts))
            .where(predicate or "false")
            .drop("_bucket")
        )

    def _append(self, batch_df: DataFrame) -> None:
        clustered_df = batch_df.withColumn(
            "_bucket", self._bucket()
        ).sortWithinPartitions("_bucket")
        self._add(
            clustered_df,
            lambda df: df.repartitionByRange(
                "_bucket", *self.keys
            ).sortWithinPartitions("_bucket"),
        )

    def _bucket(self, offset_seconds: int = 0) -> Column:
        if self.time_column is None:
            return F.pmod(F.hash(*self.keys), F.lit(_KEY_BUCKETS))
        return F.floor(
            (F.unix_seconds(self.time_column) + offset_seconds) / SECONDS_PER_DAY
        ).cast("int")
