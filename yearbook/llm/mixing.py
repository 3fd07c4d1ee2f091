"""Resampling a corpus to target mixture weights using soft domain memberships.

A classifier assigns each document posterior probabilities over the domains; its source is an additional membership
with probability 1. Every document gets a sampling rate, and the expected token count of a domain or source is the sum
of `rate * tokens * membership`. The rates are fitted by projected gradient descent to minimize the squared deviations
from the targets, each normalized by the available tokens. Each step runs one aggregation over a narrow table, then
moves every rate against its gradient and clips it to its bounds. Per-source sizes, targets and gradient terms stay in
a DataFrame, so any number of sources is supported. Only built-in functions run on the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook import limits
from yearbook.functions.values import prevent_inlining
from yearbook.llm.domains import DomainClassifier
from yearbook.llm.expressions import double_array
from yearbook.llm.rows import salted_lookup, deterministic_uniform
from yearbook.storage.workspace import materialize_as_parquet

logger = logging.getLogger(__name__)

# A document's memberships sum to 2, so a step size of 1/2 never overshoots.
_SAFE_STEP = 0.5
# Gradient descent stops when the relative change in the expected totals falls below this value.
_TOLERANCE = 5e-4
_STEPS_BETWEEN_SAVES = 16
_DEVIATION_THRESHOLD = 0.01
# Lookups in a map literal are linear scans, so use a join above this many sources.
_MAX_INLINED_SOURCES = 64
_COPIES_PER_BATCH = 1_024


@dataclass(frozen=True)
class Damping:
    """Downweight sources that have more than `dominant_share` of the tokens.

    Each such source is weighted by the geometric mean of `dominant_share` and its own share. All other sources keep
    their relative proportions. Together they grow by a factor below `sqrt(1 / dominant_share)`, so small sources
    are not heavily oversampled.
    """

    dominant_share: float = 0.1

    def __post_init__(self) -> None:
        if not 0 < self.dominant_share <= 1:
            raise ValueError("A share must be above 0 and at most 1.")


@dataclass(frozen=True)
class MixtureTargets:
    """Target composition of the mixture. Weights are normalized over the domains and sources present in the corpus.

    A domain without a weight has a target of zero. Sources without a weight and the null source are pooled and keep
    their combined share. `sources` may also be a `Damping`, or a DataFrame of `source` and `weight` in which the
    weights of duplicate sources are summed. The token budget defaults to the size of the corpus.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | DataFrame | Damping = field(default_factory=dict)
    token_budget: float | None = None
    max_rate: float = math.inf

    def __post_init__(self) -> None:
        source_weights = (
            self.sources.values() if isinstance(self.sources, Mapping) else ()
        )
        if (
            min(
                [
                    *self.domains.values(),
                    *source_weights,
                    self.token_budget or 0,
                    self.max_rate,
                ]
            )
            < 0
        ):
            raise ValueError(
                "Weights, the budget and the highest rate cannot be negative."
            )


def compute_smoothed_weights(
    docs: DataFrame, exponent: float = 0.5, source_col: str = "source"
) -> DataFrame:
    """Return each non-null `source` with a `weight` equal to its document count raised to `exponent`.

    This heavily oversamples tiny sources. Use `Damping` to downweight large sources without that side effect.
    """
    doc_counts = (
        docs.select(F.col(source_col).cast("string").alias("source"))
        .dropna()
        .groupBy("source")
        .count()
    )
    return doc_counts.select("source", (F.col("count") ** exponent).alias("weight"))


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the id, source, `n_tokens`, `posteriors` (a map), sampling `rate` and `n_copies` of each input row.

    `n_copies` is the rate stochastically rounded using a hash of id, text and `seed`, so it is unbiased and
    deterministic across retries. Null and empty texts have no tokens and get the mean rate. Null ids and duplicate
    rows are treated like any other row, other columns are ignored, and empty input produces empty output.
    Infeasible targets produce the closest mixture and log a warning. If no target domain is present, domains keep
    their current shares. All tokens of a long text are counted, and rows with equal memberships get equal rates.
    """
    memberships = _compute_memberships(
        docs, classifier, seed, id_col, text_col, source_col
    )
    projected = materialize_as_parquet(
        memberships.withColumn(
            "doc", F.struct(F.col("doc")[id_col], F.col("doc")[source_col])
        )
    )
    with_rates = _with_rate(projected, projected, classifier.domains, targets)
    posteriors = F.map_from_arrays(F.lit(list(classifier.domains)), "posteriors")
    result = with_rates.select("doc.*", "n_tokens", posteriors, "rate", _n_copies())
    return result.toDF(id_col, source_col, "n_tokens", "posteriors", "rate", "n_copies")


def sample_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row `n_copies` times (see `compute_mixing_rates`), adding `rate` and a 1-based `copy` index.

    These two columns overwrite input columns of the same name. Texts are classified once and materialized with their
    memberships. They are shuffled only if there are too many sources to broadcast, or to spread the copies of a
    heavily oversampled row across partitions.
    """
    memberships = materialize_as_parquet(
        _compute_memberships(docs, classifier, seed, id_col, text_col, source_col)
    )
    with_rates = _with_rate(
        memberships, memberships.drop("doc"), classifier.domains, targets
    )
    rows = with_rates.select("doc", "draw", "rate", _n_copies().alias("n_copies"))
    batches = rows.where(f"n_copies BETWEEN 1 AND {_COPIES_PER_BATCH}").withColumn(
        "first", F.lit(1)
    )
    if not (
        multi_batch_rows := rows.where(f"n_copies > {_COPIES_PER_BATCH}")
    ).isEmpty():
        batch_starts = F.explode(
            F.sequence(F.lit(1), "n_copies", F.lit(_COPIES_PER_BATCH))
        )
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batches = batches.union(
            multi_batch_rows.withColumn("first", batch_starts).repartition(
                n_partitions, "draw", "first"
            )
        )
    copy_index = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_BATCH - 1}, n_copies)))"
    )
    output_doc = (
        F.col("doc").withField("rate", F.col("rate")).withField("copy", F.col("copy"))
    )
    return (
        batches.withColumn("copy", copy_index)
        .select(output_doc.alias("doc"))
        .select("doc.*")
    )


def _compute_memberships(
    docs: DataFrame,
    classifier: DomainClassifier,
    seed: int,
    id_col: str,
    text_col: str,
    source_col: str,
) -> DataFrame:
    """Compute each row's source and domain memberships, keeping the original row in a `doc` struct."""
    classified = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).cast("string").alias("source"),
        deterministic_uniform(id_col, text_col, F.lit(seed)).alias("draw"),
        prevent_inlining(classifier.classify(text_col)).alias("classified"),
    )
    return classified.select("doc", "source", "draw", "classified.*")


def _n_copies() -> Column:
    return F.floor(F.col("rate") + F.col("draw"))


def _with_rate(
    rows: DataFrame,
    memberships: DataFrame,
    domains: Sequence[str],
    targets: MixtureTargets,
) -> DataFrame:
    """Fit sampling rates on the narrow `memberships` table and add a `rate` column to `rows`.

    Each row's rate is computed by replaying the gradient steps on its `posteriors` and `source`. Arrays have one
    entry per domain, plus a final entry for the pool of unweighted sources. Each weighted source has a row in
    `sources`, whose `steps` column holds its terms of the gradient steps since the last checkpoint.
    """
    n_domains, total = len(domains), F.col("total")
    source_sizes = _source_totals(
        memberships,
        F.lit(1.0),
        F.lit(1.0),
        n_domains,
        _source_weights(memberships, targets),
    )
    weight = F.when(total > 0, F.col("weight"))
    available, (n_tokens, n_sources, weight_sum, min_weight) = _aggregate_totals(
        source_sizes,
        n_domains,
        F.sum(total),
        F.count(weight),
        F.sum(weight),
        F.min("lowest_weight"),
    )
    if min_weight < 0:
        raise ValueError("Weights cannot be negative.")
    if n_tokens == 0:
        return rows.withColumn("rate", F.lit(min(1.0, targets.max_rate)).cast("double"))
    scale = 1.0 if targets.token_budget is None else targets.token_budget / n_tokens
    # Damped weights are in tokens, so the pool is weighted by its token count. Otherwise it keeps its current share.
    pool_target = available[-1] * (
        n_tokens / (weight_sum + available[-1])
        if isinstance(targets.sources, Damping)
        else 1
    )
    target_totals = scale * np.append(
        _target_token_counts(available[:-1], domains, targets), pool_target
    )
    loss_weights = np.where(available >= 1, 1 / np.maximum(available, 1), 0.0)
    mean_rate = float(min(scale, targets.max_rate))
    source_target = (
        weight * float((n_tokens - pool_target) / weight_sum) if weight_sum else total
    )
    empty_steps = F.array().cast("array<double>")
    sources = source_sizes.where(weight.isNotNull()).withColumns(
        {
            "available": total,
            "wanted": scale * source_target,
            "total": mean_rate * total,
            "steps": empty_steps,
        }
    )
    residual = total - F.col("wanted")
    metrics = (
        F.sum("squared_move"),
        F.sum(residual**2 / F.col("available")),
        F.sum((total - F.col("previous")) ** 2 / F.col("available")),
        F.max(F.abs(residual)),
    )

    def replay_steps(
        start: Column, gradient_steps: list[np.ndarray], offset: int = 0
    ) -> Column:
        return _apply_rate_steps(
            start, gradient_steps, offset, n_domains, targets.max_rate
        )

    steps = []
    n_checkpointed = 0
    checkpoint_rate = F.lit(mean_rate)
    step_size = _SAFE_STEP
    totals = mean_rate * available
    source_checkpoints, loss = [], math.inf
    while True:
        step = step_size * loss_weights * (totals - target_totals)
        source_steps = F.array_append(
            "steps", float(step_size) * residual / F.col("available")
        ).alias("steps")
        trial_sources = sources.select(
            "source",
            "weight",
            "available",
            "wanted",
            total.alias("previous"),
            source_steps,
        )
        recent_steps = steps[n_checkpointed:]
        current = _with_source_steps(
            memberships, trial_sources, n_sources, len(recent_steps) + 1
        ).withColumn("before", replay_steps(checkpoint_rate, recent_steps))
        new_rate = replay_steps(F.col("before"), [step], len(recent_steps))
        new_source_totals = _source_totals(
            current, F.col("before"), new_rate, n_domains, trial_sources
        )
        new_totals, (
            squared_update_norm,
            source_loss,
            source_curvature,
            source_deviation,
        ) = _aggregate_totals(new_source_totals, n_domains, *metrics)
        new_loss = loss_weights @ (new_totals - target_totals) ** 2 + source_loss
        if step_size > _SAFE_STEP and new_loss >= loss:
            step_size = max(_SAFE_STEP, step_size / 4)
            continue
        curvature = loss_weights @ (new_totals - totals) ** 2 + source_curvature
        sources = new_source_totals.where(F.col("weight").isNotNull())
        totals = new_totals
        loss = new_loss
        steps.append(step)
        if math.sqrt(curvature / n_tokens) <= _TOLERANCE * mean_rate:
            break
        # Use the Barzilai-Borwein step size to converge in few steps even when domains overlap.
        step_size = max(_SAFE_STEP, squared_update_norm / curvature)
        if len(steps) - n_checkpointed == _STEPS_BETWEEN_SAVES:
            memberships = materialize_as_parquet(
                current.select(
                    "source", "draw", "n_tokens", "posteriors", new_rate.alias("saved")
                )
            )
            source_checkpoints.append(sources)
            n_checkpointed = len(steps)
            checkpoint_rate = F.col("saved")
            sources = sources.withColumn("steps", empty_steps)
    if (
        max_deviation := max(np.abs(totals - target_totals).max(), source_deviation)
        / max(scale * n_tokens, 1)
    ) > _DEVIATION_THRESHOLD:
        logger.warning(
            "The targets cannot all be met: the worst miss is %.1f%% of the budget.",
            100 * max_deviation,
        )
    rate = F.when(
        F.col("n_tokens") > 0, replay_steps(F.lit(mean_rate), steps)
    ).otherwise(mean_rate)
    step_history = reduce(_concat_steps, [*source_checkpoints, sources])
    return _with_source_steps(rows, step_history, n_sources, len(steps)).withColumn(
        "rate", rate
    )


def _source_weights(memberships: DataFrame, targets: MixtureTargets) -> DataFrame:
    """Return one row per target source, with its total `weight` and its minimum input weight as `lowest_weight`."""
    source_weights = targets.sources
    if isinstance(source_weights, Damping):
        token_threshold = source_weights.dominant_share * (
            memberships.agg(F.sum("n_tokens")).first()[0] or 0
        )
        dominant_sources = (
            memberships.groupBy("source")
            .agg(F.sum("n_tokens").alias("size"))
            .where(F.col("size") > token_threshold)
        )
        source_weights = dominant_sources.select(
            "source", F.sqrt(F.col("size") * token_threshold).alias("weight")
        )
    elif not isinstance(source_weights, DataFrame):
        columns = {
            "source": pa.array(list(source_weights), pa.string()),
            "weight": pa.array(list(source_weights.values()), pa.float64()),
        }
        source_weights = memberships.sparkSession.createDataFrame(pa.table(columns))
    weight = F.col("weight").cast("double")
    by_source = source_weights.groupBy(F.col("source").cast("string").alias("source"))
    return by_source.agg(
        F.sum(weight).alias("weight"), F.min(weight).alias("lowest_weight")
    )


def _with_source_steps(
    rows: DataFrame, sources: DataFrame, n_sources: int, n_steps: int
) -> DataFrame:
    """Add the `steps` of each row's source (null for pooled sources) using a skew-resistant lookup."""
    lookup_table = sources.select("source", "steps")
    if n_sources <= _MAX_INLINED_SOURCES:
        entries = [
            part
            for source, steps in lookup_table.collect()
            for part in (F.lit(source), double_array(steps))
        ]
        steps_by_source = F.create_map(*entries).cast("map<string, array<double>>")
        return rows.withColumn("steps", F.try_element_at(steps_by_source, "source"))
    # The broadcast limit assumes narrow rows, so count a long step history as several rows.
    if (
        n_sources * math.ceil(n_steps / _STEPS_BETWEEN_SAVES)
        <= limits.MAX_BROADCAST_ROWS
    ):
        return rows.join(F.broadcast(lookup_table), "source", "left")
    return salted_lookup(rows, lookup_table, "source", "draw")


def _concat_steps(earlier: DataFrame, later: DataFrame) -> DataFrame:
    joined = earlier.join(
        later.select("source", F.col("steps").alias("later_steps")), "source"
    )
    return joined.select("source", F.concat("steps", "later_steps").alias("steps"))


def _apply_rate_steps(
    start: Column, steps: list[np.ndarray], offset: int, n_domains: int, max_rate: float
) -> Column:
    """Apply gradient `steps` to the `start` rate. Per-source terms begin at `offset` in the row's `steps` column."""

    def apply_step(rate: Column, step: Column) -> Column:
        source_term = F.coalesce(
            F.col("steps")[step[n_domains + 1].cast("int")], step[n_domains]
        )
        gradient = sum(
            (F.col("posteriors")[k] * step[k] for k in range(n_domains)), source_term
        )
        return F.least(F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(max_rate)))

    indexed_steps = [
        double_array([*step, index]) for index, step in enumerate(steps, offset)
    ]
    return F.aggregate(F.array(*indexed_steps), start, apply_step) if steps else start


def _source_totals(
    memberships: DataFrame,
    before: Column,
    after: Column,
    n_domains: int,
    sources: DataFrame,
) -> DataFrame:
    """Sum expected tokens at the `after` rates and squared rate changes by source, then left-join `sources`."""
    with_rates = memberships.withColumn("after", after)
    expected_tokens = F.col("n_tokens") * F.col("after")
    totals = with_rates.groupBy("source").agg(
        F.array(
            *(F.sum(expected_tokens * F.col("posteriors")[k]) for k in range(n_domains))
        ).alias("by_domain"),
        F.sum(expected_tokens).alias("total"),
        F.sum(F.col("n_tokens") * (F.col("after") - before) ** 2).alias("squared_move"),
    )
    return materialize_as_parquet(totals.join(sources, "source", "left"))


def _aggregate_totals(
    totals: DataFrame, n_domains: int, *metrics: Column
) -> tuple[np.ndarray, list[float]]:
    """Return the expected token counts (each domain, then the pool) and the values of `metrics`. Nulls become 0."""
    by_domain = [F.sum(F.col("by_domain")[k]) for k in range(n_domains)]
    pool_total = F.sum(F.when(F.col("weight").isNull(), F.col("total")))
    values = [
        value or 0 for value in totals.agg(*by_domain, pool_total, *metrics).first()
    ]
    return np.array(values[: n_domains + 1], float), values[n_domains + 1 :]


def _target_token_counts(
    available: np.ndarray, domains: Sequence[str], targets: MixtureTargets
) -> np.ndarray:
    """Allocate the available tokens across domains in proportion to their target weights."""
    weights = np.where(
        available >= 1, [targets.domains.get(domain, 0.0) for domain in domains], 0.0
    )
    return available.sum() * weights / weights.sum() if weights.any() else available
