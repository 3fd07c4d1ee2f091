"""Two-way fixed effects (value = entity effect + year effect), fitted by exact least squares.

Given the year effects, an entity's effect is its mean residual. Substituting this leaves one
linear equation per calendar year, regardless of the number of entities. Unlike alternating projections,
this needs no iteration and stays exact when entities overlap in few years.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal, quote
from yearbook.functions.values import is_finite
from yearbook.operators.selection import filter_years
from yearbook.standards import KEYS, YearRange
from yearbook.storage.workspace import materialize


def fit_two_way_effects(panel: DataFrame, column: str, years: YearRange) -> DataFrame:
    """Return `actual` (the mean of the finite values) and `fitted` for each entity and year with a finite value."""
    entities = materialize(
        filter_years(panel, *years)
        .where(is_finite(quote(column)))
        .groupBy(*KEYS)
        .agg(F.avg(quote(column)).alias("actual"))
        .groupBy("entity")
        .agg(
            F.expr("collect_list(struct(year, actual)) AS cells"),
            F.avg("actual").alias("entity_mean"),
        )
    )
    effects = literal(list(_year_effects(entities, years)))
    mean_effect = f"aggregate(cells.year, 0D, (total, year) -> total + {effects}[year - {years.first}]) / size(cells)"
    return (
        entities.selectExpr(
            "entity", "cells", f"entity_mean - {mean_effect} AS entity_effect"
        )
        .selectExpr("entity", "entity_effect", "inline(cells)")
        .selectExpr(
            *KEYS,
            "actual",
            f"entity_effect + {effects}[year - {years.first}] AS fitted",
        )
    )


def _year_effects(entities: DataFrame, years: YearRange) -> np.ndarray:
    n_years = years.last - years.first + 1
    weights = f"transform(sequence({years.first}, {years.last}), y -> if(array_contains(own, y), 1 / size(own), 0))"
    normal_equations = (
        entities.selectExpr("*", "cells.year AS own")
        .selectExpr("cells", "entity_mean", f"{weights} AS weights")
        .selectExpr("entity_mean", "weights", "inline(cells)")
        .groupBy("year")
        .agg(
            F.count("*"),
            F.expr("sum(actual - entity_mean)"),
            F.expr(
                f"array({', '.join(f'sum(weights[{i}])' for i in range(n_years))})"
            ).alias("overlaps"),
        )
    )
    matrix = np.zeros((n_years, n_years))
    residual_sums = np.zeros(n_years)
    for year, n_entities, residual_sum, overlaps in normal_equations.collect():
        row = year - years.first
        matrix[row] -= overlaps
        matrix[row, row] += n_entities
        residual_sums[row] = residual_sum

    # Effects are identified only up to a constant per connected component of years, so fix each one's first at 0.
    reachable = np.linalg.matrix_power(
        (matrix != 0) | np.eye(n_years, dtype=bool), n_years
    )
    is_free = reachable.argmax(axis=1) != np.arange(n_years)
    effects = np.zeros(n_years)
    effects[is_free] = np.linalg.solve(
        matrix[np.ix_(is_free, is_free)], residual_sums[is_free]
    )
    return effects
