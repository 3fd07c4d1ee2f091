"""The indicator catalog, which maps each dataset to its series and their column names."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal
from yearbook.limits import collect_with_limit
from yearbook.sources.tables import load_table

MAX_CATALOG_ROWS = 50_000


class Indicator(NamedTuple):
    """A catalog entry that maps a provider's series to a column `name` and `ordinal` position in a dataset."""

    dataset: str
    ordinal: int
    provider: str
    code: str
    name: str


class Catalog:
    """A catalog table, collected to the driver under a row limit. It defines the columns of every wide table."""

    def __init__(self, table: DataFrame):
        self._table = table.select(*Indicator._fields)
        rows = collect_with_limit(self._table, MAX_CATALOG_ROWS, "catalog rows")
        self._indicators = sorted(Indicator(*row) for row in rows)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Catalog:
        return cls(load_table(spark, data_dir, "indicator_catalog"))

    @property
    def datasets(self) -> list[str]:
        return list(dict.fromkeys(indicator.dataset for indicator in self._indicators))

    def indicators(self, datasets: Sequence[str]) -> list[Indicator]:
        """Return the indicators of `datasets`, in the given dataset order and then by column position."""
        return [
            entry
            for dataset in datasets
            for entry in self._indicators
            if entry.dataset == dataset
        ]

    def names(self, dataset: str) -> dict[str, str]:
        """Return a dataset's mapping from indicator code to column name, in column order."""
        return {
            indicator.code: indicator.name for indicator in self.indicators([dataset])
        }

    def lists(self, datasets: Sequence[str]) -> Column:
        """Build a filter for rows whose `provider` and `code` belong to `datasets`. Supports predicate pushdown."""
        codes: dict[str, set[str]] = {}
        for indicator in self.indicators(datasets):
            codes.setdefault(indicator.provider, set()).add(literal(indicator.code))
        predicates = [
            f"provider = {literal(provider)} AND code IN ({', '.join(sorted(codes[provider]))})"
            for provider in codes
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def label(self, df: DataFrame, datasets: Sequence[str]) -> DataFrame:
        """Inner join `df` to the catalog to add `dataset` and `column_name`, with one row per matching dataset.

        The join key is `code`, plus `provider` if `df` has that column.
        """
        join_keys = [key for key in ("provider", "code") if key in df.columns]
        entries = self._table.where(F.col("dataset").isin(list(datasets)))
        lookup_df = entries.select(
            *join_keys, "dataset", F.col("name").alias("column_name")
        )
        return df.join(F.broadcast(lookup_df), join_keys)
