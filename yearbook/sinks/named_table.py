"""Register a DataFrame as an external table in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.errors import YearbookError
from yearbook.functions.sql_text import literal
from yearbook.storage.editions import new_edition

_OWNER_PROPERTY = "yearbook.stored"


def store_named_table(df: DataFrame, name: str, root: str) -> None:
    """Write `df` as a new edition under `root`, and point the external table `name` at it.

    Only tables created by this function are replaced, and their data files are retained. If the schema
    is unchanged, the location is updated atomically, so the table stays available throughout.
    """
    spark = df.sparkSession

    def alter_table(clause: str) -> None:
        spark.sql(f"ALTER TABLE IDENTIFIER(:name) {clause}", args={"name": name})

    exists = spark.catalog.tableExists(name)
    if exists and not _has_owner_property(spark, name):
        raise YearbookError(
            f"The name {name!r} belongs to a view, a managed table or another's table; choose another."
        )
    with new_edition(spark, root) as edition:
        edition.write("rows", df)
    if exists and spark.table(name).dtypes == df.dtypes:
        alter_table(f"SET LOCATION {literal(f'{edition.path}/rows')}")
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
        spark.catalog.createTable(name, f"{edition.path}/rows", "parquet", df.schema)
        alter_table(f"SET TBLPROPERTIES ('{_OWNER_PROPERTY}' = 'true')")


def _has_owner_property(spark: SparkSession, name: str) -> bool:
    properties = spark.sql(
        "SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}
    ).collect()
    return any(row["key"] == _OWNER_PROPERTY for row in properties)
