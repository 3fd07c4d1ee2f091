"""Streaming jobs over observations and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal, quote
from yearbook.functions.values import is_finite
from yearbook.limits import broadcast_if_small
from yearbook.operators.quality import breaks_rule
from yearbook.operators.selection import filter_series, filter_years
from yearbook.sources.catalog import Catalog
from yearbook.sources.tables import load_table, stream_table
from yearbook.standards import KEYS, YEARS
from yearbook.storage.incremental import AppendOnlyTable, UpsertTable
from yearbook.storage.workspace import resolve_output_folder
from yearbook.streaming.runner import run_stream


def stream_panel_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "wb_extended",
    last_year: int | None = YEARS.last,
) -> DataFrame:
    """Upsert observations into a dataset's wide table, cell by cell.

    Each cell is stored with its fetch timestamp, so a late-arriving row can fill a missing value
    but never overwrites a newer one.
    """
    root = f"{resolve_output_folder(spark, output_dir)}/streams/wide/{dataset}"
    names = Catalog.load(spark, data_dir).names(dataset)
    columns = [quote(name) for name in names.values()]
    observations = filter_years(
        filter_series(stream_table(spark, data_dir, "observations"), codes=names),
        *YEARS.up_to(last_year),
    )
    cell_exprs = [
        f"if(code = {literal(code)}, struct(fetched_at, value), NULL) AS {quote(names[code])}"
        for code in names
    ]
    sparse_rows = observations.where(is_finite("value")).selectExpr(
        *KEYS, *cell_exprs, "fetched_at AS updated_at"
    )

    def get_latest_cells(df: DataFrame) -> DataFrame:
        return df.groupBy(*KEYS).agg(
            *[
                F.expr(f"max({column}) AS {column}")
                for column in [*columns, "updated_at"]
            ]
        )

    table = UpsertTable(
        spark, f"{root}/table", sparse_rows.schema, KEYS, get_latest_cells
    )
    run_stream(sparse_rows, root, table.merge)
    return table.read().selectExpr(
        *KEYS, *[f"{column}.value AS {column}" for column in columns], "updated_at"
    )


def stream_series_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the year range, distinct year count and latest value of each series.

    Streaming state holds one entry per series with its set of years, so refreshes do not grow it.
    Each batch upserts only the summaries it updated.
    """
    root = f"{resolve_output_folder(spark, output_dir)}/streams/series_summary"
    summaries = (
        stream_table(spark, data_dir, "observations")
        .where(is_finite("value"))
        .groupBy("entity", "code")
        .agg(
            F.expr("min(year) AS min_year"),
            F.expr("bigint(size(collect_set(year))) AS n_years"),
            F.expr("max(struct(year, fetched_at, value)) AS latest"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
    )

    def merge_summaries(df: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(name).alias(name) for name in ("n_years", "latest", "last_fetched_at")
        ]
        return df.groupBy("entity", "code").agg(
            F.min("min_year").alias("min_year"), *max_exprs
        )

    table = UpsertTable(
        spark,
        f"{root}/summaries",
        summaries.schema,
        ["entity", "code"],
        merge_summaries,
    )
    run_stream(summaries, root, table.merge)
    flattened = table.read().selectExpr(
        "*", "latest.year AS max_year", "latest.value AS latest_value"
    )
    return flattened.select(
        "entity",
        "code",
        "min_year",
        "max_year",
        "n_years",
        "latest_value",
        "last_fetched_at",
    )


def stream_range_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each value that violates a range rule, deduplicated across repeated fetches."""
    root = f"{resolve_output_folder(spark, output_dir)}/streams/range_alerts"
    catalog = load_table(spark, data_dir, "indicator_catalog").where("provider = 'wb'")
    rules = load_table(spark, data_dir, "range_rules").join(
        catalog.selectExpr("name AS column_name", "code").distinct(), "column_name"
    )
    alert_keys = ["rule", "entity", "code", "year", "value"]
    violations = (
        stream_table(spark, data_dir, "observations")
        .join(broadcast_if_small(rules, rules.count()), "code")
        .where(breaks_rule())
        .select(*alert_keys, "severity")
    )
    alerts_table = AppendOnlyTable(
        spark, f"{root}/alerts", violations.schema, alert_keys
    )
    run_stream(
        violations, root, lambda batch_df: alerts_table.append_new(batch_df.distinct())
    )
    return alerts_table.read()
