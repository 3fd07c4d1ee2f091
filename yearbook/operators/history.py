"""Change tracking: value version history and diffs between two editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal, quote
from yearbook.functions.values import is_finite, to_utc_date
from yearbook.limits import broadcast_if_small
from yearbook.operators.columns import indicator_columns
from yearbook.operators.series import CELL_KEYS
from yearbook.operators.skew import get_max_group_rows
from yearbook.standards import KEYS
from yearbook.storage.workspace import materialize_with_count

_SERIES_KEYS = ("entity", "code")


def cell_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per cell: one row per run of equal values, valid until the next run starts.

    Observations with the same `fetched_at` resolve to the maximum finite value. Skew is detected first by counting
    rows per series from the keys alone. Only skewed series are split by day, which takes three shuffles instead of one.
    """
    # Wrap the keys in a struct to make the join null-safe.
    series_key = F.struct(*_SERIES_KEYS)
    is_skewed = F.col("count") > get_max_group_rows(observations.sparkSession)
    row_counts = observations.groupBy(*_SERIES_KEYS).count()
    hot_keys, n_hot_keys = materialize_with_count(
        row_counts.where(is_skewed).select(series_key.alias("series"))
    )
    valid_df = observations.where(is_finite("value")).select(
        *CELL_KEYS, "fetched_at", "value"
    )
    if not n_hot_keys:
        return _versions_by_series(valid_df)
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    regular_df, skewed_df = (
        valid_df.join(hot_keys, series_key == F.col("series"), how)
        for how in ("anti", "semi")
    )
    return _versions_by_series(regular_df).unionByName(_versions_by_day(skewed_df))


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each cell in `after` with its merge `action` relative to `before`: inserted, updated or unchanged."""
    action = "CASE WHEN stored IS NULL THEN 'inserted' WHEN stored != value THEN 'updated' ELSE 'unchanged' END"
    joined = after.join(
        before.selectExpr(*CELL_KEYS, "value AS stored"), list(CELL_KEYS), "left"
    )
    return joined.withColumn("action", F.expr(action)).drop("stored")


def compare_editions(
    old: DataFrame, new: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Diff two editions of a wide table, labelling each cell's `change` as added, removed, revised or unchanged.

    Both must have one row per key, but their columns may differ. Values within `tolerance`, relative to the
    larger magnitude, count as unchanged. The editions are joined in wide format and then unpivoted.
    """

    def build_ref(alias: str, edition: DataFrame, name: str) -> str:
        return f"{alias}.{quote(name)}" if name in edition.columns else "double(NULL)"

    cells = ", ".join(
        f"struct({literal(name)} AS name, {build_ref('old', old, name)} AS old, {build_ref('new', new, name)} AS new)"
        for name in dict.fromkeys([*indicator_columns(old), *indicator_columns(new)])
    )
    cell_type = "struct<column_name: string, old_value: double, new_value: double>"
    change = f"""
        CASE WHEN old_value IS NULL THEN 'added'
             WHEN new_value IS NULL THEN 'removed'
             WHEN abs(new_value - old_value) > {literal(tolerance)} * greatest(abs(old_value), abs(new_value))
                 THEN 'revised'
             ELSE 'unchanged' END
    """
    return (
        old.alias("old")
        .join(new.alias("new"), list(KEYS), "full")
        .selectExpr(*KEYS, f"inline(cast(array({cells}) AS array<{cell_type}>))")
        .where("old_value IS NOT NULL OR new_value IS NOT NULL")
        .withColumn("change", F.expr(change))
    )


def _versions_by_series(observations: DataFrame) -> DataFrame:
    """Compute `cell_versions` for series that fit in one task. All three windows share one shuffle and one sort.

    Partitioning by series rather than by cell co-locates the rows of a download, so they compress well.
    """
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("fetched_at")
    return (
        observations.repartition(*_SERIES_KEYS)
        .withColumn(
            "value", F.max("value").over(Window.partitionBy(*CELL_KEYS, "fetched_at"))
        )
        .withColumn("previous", F.lag("value").over(cell_window))
        .where("previous IS DISTINCT FROM value")
        .select(
            *CELL_KEYS,
            F.row_number().over(cell_window).alias("version"),
            "value",
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(cell_window).alias("valid_to"),
        )
    )


def _versions_by_day(observations: DataFrame) -> DataFrame:
    """Compute `cell_versions` for series of any size.

    Runs are first detected within each day, and only each day's first run is compared across days. This avoids
    putting all observations of a hot key in a single window partition.
    """
    day_keys = [*CELL_KEYS, "day"]
    day_window = Window.partitionBy(*day_keys).orderBy("fetched_at")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = (
        observations.groupBy(*CELL_KEYS, "fetched_at")
        .agg(F.max("value").alias("value"))
        .withColumn("day", to_utc_date("fetched_at"))
        .withColumn("previous", F.lag("value").over(day_window))
        .where("previous IS DISTINCT FROM value")
        .withColumns(
            {
                "n_later": F.count("*").over(full_day_window)
                - F.row_number().over(day_window),
                "closing_value": F.last("value").over(full_day_window),
                "next_in_day": F.lead("fetched_at").over(day_window),
            }
        )
    )
    cumulative_window = Window.partitionBy(*CELL_KEYS).orderBy("day")
    later_days_window = (
        Window.partitionBy(*CELL_KEYS)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = (
        runs.where("previous IS NULL")
        .withColumn(
            "is_new",
            ~F.lag("closing_value").over(cumulative_window).eqNullSafe(F.col("value")),
        )
        .withColumns(
            {
                "closing_version": F.sum(F.expr("n_later + int(is_new)")).over(
                    cumulative_window
                ),
                "next_after_day": F.min(
                    F.expr("if(is_new, fetched_at, next_in_day)")
                ).over(later_days_window),
            }
        )
    )
    # Joining on a struct adds no null filters, so all three uses of `runs` share one scan and its shuffles.
    multi_run_days = days.where("n_later > 0").select(
        F.struct(*day_keys).alias("key"), "closing_version", "next_after_day"
    )
    intraday_runs = (
        runs.where("previous IS NOT NULL")
        .join(multi_run_days, F.struct(*day_keys) == F.col("key"))
        .drop("key")
    )
    return (
        days.where("is_new")
        .drop("is_new")
        .unionByName(intraday_runs)
        .selectExpr(
            *CELL_KEYS,
            "int(closing_version - n_later) AS version",
            "value",
            "fetched_at AS valid_from",
            "coalesce(next_in_day, next_after_day) AS valid_to",
        )
    )
