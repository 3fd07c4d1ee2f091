"""Indicator standardization and first principal component (PCA) scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import finite, literal, quote


@dataclass(frozen=True)
class Standardization:
    """Z-score expressions (mean 0, sample standard deviation 1) and correlations. Constant columns map to 0."""

    n_rows: int
    scores: list[str]
    correlations: np.ndarray


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all `columns` are finite."""
    return df.where(" AND ".join(f"{finite(name)} IS NOT NULL" for name in columns))


def standardize(df: DataFrame, columns: Sequence[str]) -> Standardization:
    """Fit a standardization to `complete_rows` output in one pass. `scores` holds each column's z-score SQL."""
    names = [quote(name) for name in columns]
    upper_indices = np.triu_indices(len(names))
    n_rows, means, has_variance, upper_covariances = df.selectExpr(
        "count(1)",
        f"array({', '.join(f'coalesce(avg({name}), 0)' for name in names)})",
        f"array({', '.join(f'coalesce(min({name}) < max({name}), false)' for name in names)})",
        f"array({', '.join(f'coalesce(covar_samp({names[i]}, {names[j]}), 0)' for i, j in zip(*upper_indices))})",
    ).first()
    covariances = np.zeros((len(names), len(names)))
    covariances[upper_indices] = covariances.T[upper_indices] = upper_covariances
    stddevs = np.sqrt(np.diag(covariances))
    factors = np.divide(
        1,
        stddevs,
        out=np.zeros_like(stddevs),
        where=np.array(has_variance) & (stddevs > 0),
    )
    z_scores = [
        f"(({name} - {literal(mean)}) * {literal(factor)})"
        for name, mean, factor in zip(names, means, factors)
    ]
    return Standardization(
        n_rows, z_scores, np.nan_to_num(covariances * np.outer(factors, factors))
    )


def first_component_scores(
    df: DataFrame, columns: Sequence[str], sign_col: str
) -> DataFrame:
    """Return the complete rows with their `score` on the first principal component.

    The component has unit norm, and its sign is chosen so that the weight of `sign_col` is non-negative.
    """
    complete_df = complete_rows(df, columns)
    scaling = standardize(complete_df, columns)
    weights = np.linalg.eigh(scaling.correlations).eigenvectors[:, -1]
    if weights[list(columns).index(sign_col)] < 0:
        weights = -weights
    score_sql = " + ".join(
        f"{literal(weight)} * {z_score}"
        for weight, z_score in zip(weights, scaling.scores)
    )
    return complete_df.withColumn("score", F.expr(score_sql))
