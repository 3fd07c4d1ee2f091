"""Peer groups from k-means clustering of the entities' recent profiles.

Clusters are initialized as equal-sized quantile buckets of one indicator, and no iteration increases the
within-cluster variance. The result is therefore deterministic and at least as good as that baseline.
Spark ML's k-means offers only randomized initialization, which cannot guarantee this.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import literal, quote
from yearbook.models.components import complete_rows, standardize
from yearbook.operators.selection import filter_years
from yearbook.standards import DEVELOPMENT_FEATURES, RECENT_YEARS, YearRange
from yearbook.storage.workspace import materialize

# Stop iterating once at most this fraction of entities is closer to another cluster's centroid.
_CONVERGENCE_FRACTION = 0.009


def peer_groups(
    panel: DataFrame,
    features: Sequence[str] = DEVELOPMENT_FEATURES,
    years: YearRange = RECENT_YEARS,
    n_groups: int = 4,
    init_col: str = "life_expectancy",
) -> DataFrame:
    """Return the complete-row count `n_rows` and zero-based `cluster` for each entity with complete rows in `years`.

    An entity's profile is its mean of each feature, standardized across entities.
    """
    means = [F.expr(f"avg({quote(name)}) AS {quote(name)}") for name in features]
    complete_df = complete_rows(filter_years(panel, *years), features)
    profiles = materialize(
        complete_df.groupBy("entity").agg(F.count("*").alias("n_rows"), *means)
    )
    scaling = standardize(profiles, features)
    points = profiles.withColumn("point", F.expr(f"array({', '.join(scaling.scores)})"))

    assignment = "0"
    if scaling.n_rows:
        assignment = _refine_clusters(
            points,
            _quantile_groups(points, init_col, scaling.n_rows, n_groups),
            len(features),
            n_groups,
        )
    return points.selectExpr("entity", "n_rows", f"{assignment} AS cluster")


def _quantile_groups(
    points: DataFrame, column: str, n_points: int, n_groups: int
) -> str:
    group_size, remainder = divmod(n_points, n_groups)
    quantiles = [
        (group_size * group + min(group, remainder) - 0.5) / n_points
        for group in range(1, n_groups + 1)
    ]
    boundaries = points.agg(F.percentile_approx(quote(column), quantiles)).first()[0]
    return " + ".join(
        [
            "0",
            *[
                f"int({quote(column)} > {literal(boundary)})"
                for boundary in boundaries[:-1]
            ],
        ]
    )


def _refine_clusters(
    points: DataFrame, assignment: str, n_features: int, n_groups: int
) -> str:
    """Run Lloyd's algorithm on a SQL cluster assignment. Each iteration aggregates to one row per cluster."""
    centroid_expr = F.expr(
        f"array({', '.join(f'avg(point[{i}])' for i in range(n_features))}) AS centre"
    )

    def evaluate_assignment(new: str, old: str) -> tuple[list[list[float]], float]:
        counts = F.expr("count(1) AS size"), F.expr("count_if(new != old) AS n_moved")
        labelled = points.selectExpr("point", f"{new} AS new", f"{old} AS old")
        groups = sorted(labelled.groupBy("new").agg(centroid_expr, *counts).collect())
        return [g["centre"] for g in groups], sum(g["n_moved"] for g in groups) / sum(
            g["size"] for g in groups
        )

    centroids, _ = evaluate_assignment(assignment, assignment)
    # Each iteration reduces within-cluster variance, so an assignment can only repeat due to rounding error.
    seen = set()
    while assignment not in seen:
        seen.add(assignment)
        seeds = (
            _find_replacement_centroid(points, assignment, centroid_expr)
            if len(centroids) < n_groups
            else []
        )
        next_assignment = _nearest_centroid(centroids + seeds)
        centroids, reassigned_fraction = evaluate_assignment(
            next_assignment, assignment
        )
        if reassigned_fraction <= _CONVERGENCE_FRACTION and not seeds:
            break
        assignment = next_assignment
    return assignment


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> str:
    def squared_distance(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{i}] - {literal(value)}, 2)" for i, value in enumerate(centroid)
        )

    candidates = ", ".join(
        f"struct({squared_distance(centroid)} AS distance, {i} AS id)"
        for i, centroid in enumerate(centroids)
    )
    return f"array_min(array({candidates})).id"


def _find_replacement_centroid(
    points: DataFrame, assignment: str, centroid_expr: Column
) -> list[list[float]]:
    """Pick a point to reseed an empty cluster, if any cluster still contains distinct points."""
    groups = (
        points.groupBy(F.expr(assignment).alias("group"))
        .agg(centroid_expr, F.min("point"), F.max("point"))
        .collect()
    )
    candidates = [
        (centroid, point)
        for _, centroid, low, high in groups
        if low != high
        for point in (low, high)
    ]
    return (
        [max(candidates, key=lambda pair: np.linalg.norm(np.subtract(*pair)))[1]]
        if candidates
        else []
    )
