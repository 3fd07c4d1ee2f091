"""Cross-entity statistics: yearly totals and correlations between indicators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import finite, literal
from yearbook.standards import KEYS


def total_output_by_year(panel: DataFrame) -> DataFrame:
    """Compute total population, total GDP and population-weighted GDP per capita for each year.

    Only rows where both inputs are positive are included. Duplicate entity-years keep the row with the largest population.
    """
    metrics = panel.selectExpr(
        *KEYS,
        f"{finite('total_population')} AS heads",
        f"{finite('gdp_per_capita_usd')} AS per_head",
    )
    return (
        metrics.where("heads > 0 AND per_head > 0")
        .groupBy(*KEYS)
        .agg(F.expr("max(struct(heads, per_head)) AS row"))
        .groupBy("year")
        .agg(
            F.expr("count(1) AS n_entities"),
            F.expr("sum(row.heads) AS total_population"),
            F.expr("sum(row.heads * row.per_head) AS total_gdp_usd"),
        )
        .withColumn("gdp_per_capita_usd", F.expr("total_gdp_usd / total_population"))
    )


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of `columns`, using rows where both values are finite.

    The result is null for fewer than two rows or a constant column. Each task pre-aggregates its rows to a few
    moments per column pair, so only those are shuffled.
    """
    pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(columns)), 2)
    )
    pairs = f"inline(cast(array({pairs}) AS array<struct<a: int, b: int>>))"
    # Floating-point error can give a constant column a nonzero variance, so compare min and max instead.
    both_vary = "min(x) < max(x) AND min(y) < max(y)"
    pearson = "greatest(-1D, least(1D, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    correlations = (
        df.selectExpr(f"array({', '.join(map(finite, columns))}) AS row")
        .selectExpr("row", pairs)
        .selectExpr("a", "b", "row[a] AS x", "row[b] AS y")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .unionByName(df.sparkSession.sql(f"SELECT {pairs}"), allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(
            F.expr("count(x) AS n_rows"),
            F.expr(f"if({both_vary}, {pearson}, NULL) AS correlation"),
        )
    )
    names = literal(list(columns))
    return correlations.selectExpr(
        f"{names}[a] AS column_a", f"{names}[b] AS column_b", "n_rows", "correlation"
    )
