"""Tables bucketed by entity and year, so that joins on these keys need no shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearbook.functions.sql_text import literal
from yearbook.standards import KEYS
from yearbook.storage.editions import Edition, get_current_edition, new_edition


def write_bucketed_table(
    df: DataFrame, root: str, n_buckets: int, fingerprint: str
) -> DataFrame:
    """Write `df` as a new edition under `root`, one sorted file per bucket, and read it back as a bucketed table.

    The write is skipped if the current edition has the same input `fingerprint`, bucket count and schema.
    """
    spark = df.sparkSession
    layout = {
        "made_from": fingerprint,
        "n_buckets": n_buckets,
        "schema": df.schema.jsonValue(),
    }
    edition = get_current_edition(spark, root)
    if edition is None or edition.notes != layout:
        with new_edition(spark, root, **layout) as edition, _temp_table_name(
            spark
        ) as table_name:
            writer = (
                df.repartition(n_buckets, *KEYS)
                .write.bucketBy(n_buckets, *KEYS)
                .sortBy(*KEYS)
            )
            writer.saveAsTable(table_name, "parquet", path=f"{edition.path}/rows")
    return read_bucketed_table(edition)


def read_bucketed_table(edition: Edition) -> DataFrame:
    """Read `write_bucketed_table` output in any session. `edition.notes` has the layout, so no metastore is needed."""
    keys = ", ".join(KEYS)
    with _temp_table_name(edition.spark) as table_name:
        edition.spark.sql(f"""
            CREATE TABLE {table_name} ({StructType.fromJson(edition.notes["schema"]).toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {edition.notes["n_buckets"]:d} BUCKETS
            LOCATION {literal(f"{edition.path}/rows")}
        """)
        return edition.spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
    """
    table_name = f"yearbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
