"""Train a span classifier on a corpus and use it to detect and redact PII."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.limits import broadcast_if_small
from yearbook.llm.batches import map_texts, lengths_to_offsets
from yearbook.llm.logistic import SparseRows, log_loss, minimize, l2_penalty, sigmoid
from yearbook.llm.pii.candidates import find_candidates
from yearbook.llm.pii.gazetteer import Gazetteer
from yearbook.llm.pii.label_model import PRIOR_LOGIT, LabelModel, fit_label_model
from yearbook.llm.pii.labelers import LABELERS, Mention
from yearbook.llm.rows import take_stratified_sample, deterministic_uniform
from yearbook.storage.workspace import materialize_as_parquet

THRESHOLD = 0.5

_N_HASHED_FEATURES = 1 << 16
_RIDGE = 3.0
_REPEATS = re.compile(r"(.)\1+")
_SPAN_FIELDS = "kind: string, start: int, end: int, strict: boolean"
_SPANS_TYPE = f"array<struct<{_SPAN_FIELDS}, score: double>>"
_FEATURIZED_SPANS_TYPE = (
    f"array<struct<{_SPAN_FIELDS}, votes: array<tinyint>, traits: array<int>>>"
)
_ARROW_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "strict": pa.bool_(),
}
_ARROW_FEATURE_FIELDS = {"votes": pa.list_(pa.int8()), "traits": pa.list_(pa.int32())}


@dataclass(frozen=True)
class Detector:
    """A logistic regression over a candidate's labeler votes and its hashed shape and context features."""

    gazetteer: Gazetteer
    label_model: LabelModel
    weights: np.ndarray

    @property
    def reliabilities(self) -> dict[str, float]:
        return {
            labeler.__name__: float(accuracy)
            for labeler, accuracy in zip(LABELERS, self.label_model.accuracies)
        }

    def spans(self, text: Column | str, threshold: float = THRESHOLD) -> Column:
        """Return the spans that are strict or score at least `threshold`, sorted by kind and then position."""
        return map_texts(partial(self._spans, threshold=threshold), _SPANS_TYPE, text)

    def redacted(self, text: Column | str, threshold: float = THRESHOLD) -> Column:
        """Replace each span with a placeholder like `[EMAIL]`. Overlapping spans share the first one's placeholder."""
        return F.coalesce(
            map_texts(partial(self._redactions, threshold=threshold), "string", text),
            text,
        )

    def _spans(self, texts: pa.Array, threshold: float) -> pa.Array:
        featurized = _describe(texts, self.gazetteer)
        candidates = featurized.flatten()
        scores = sigmoid(
            _feature_matrix(
                _vote_matrix(candidates.field("votes")), candidates.field("traits")
            ).times(self.weights)
        )
        accepted = candidates.field("strict").to_numpy(zero_copy_only=False) | (
            scores >= threshold
        )
        spans = pa.StructArray.from_arrays(
            [*map(candidates.field, _ARROW_SPAN_FIELDS), scores],
            [*_ARROW_SPAN_FIELDS, "score"],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(accepted)[featurized.offsets], spans.filter(accepted)
        )

    def _redactions(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Redact each text, returning null if it has no spans to avoid serializing it back to the JVM."""
        spans_per_text = self._spans(texts, threshold).to_pylist()
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, spans_per_text)
            ],
            pa.string(),
        )


def fit_detector(
    docs: DataFrame,
    gazetteer: Gazetteer = Gazetteer(),
    max_examples: int = 20_000,
    text_col: str = "text",
) -> Detector:
    """Fit a detector on an unlabelled corpus in a single scan.

    Labeler accuracies are estimated from the votes on all candidates, collecting only a count per distinct vote
    pattern. Candidates are deduplicated by shape and context so that copies do not bias the estimate. The
    classifier is fitted on at most `max_examples` candidates, sampled evenly across vote patterns. If there are
    no candidates, every labeler keeps its prior accuracy.
    """
    featurized = map_texts(
        partial(_describe, gazetteer=gazetteer), _FEATURIZED_SPANS_TYPE, text_col
    )
    candidates = materialize_as_parquet(
        docs.select(F.inline(featurized)).select(*_ARROW_FEATURE_FIELDS).distinct()
    )
    pattern_counts = candidates.groupBy("votes").count()
    counts_table = pattern_counts.toArrow()
    label_model = fit_label_model(
        _vote_matrix(counts_table["votes"].combine_chunks()),
        counts_table["count"].to_numpy(),
    )
    with_counts = candidates.join(
        broadcast_if_small(pattern_counts, len(counts_table)), "votes"
    )
    sample = take_stratified_sample(
        with_counts, deterministic_uniform("traits") * F.col("count"), max_examples
    ).toArrow()
    votes = _vote_matrix(sample["votes"].combine_chunks())
    hashed_features = sample["traits"].combine_chunks()
    return Detector(
        gazetteer, label_model, _fit_classifier(votes, hashed_features, label_model)
    )


def find_personal_data(
    docs: DataFrame,
    detector: Detector,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id and detected `spans`, with fields `kind`, `start`, `end`, `strict` and `score`.

    Texts are never truncated; null and empty texts have no spans. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    return docs.select(id_col, detector.spans(text_col, threshold).alias("spans"))


def redact(
    docs: DataFrame,
    detector: Detector,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and columns. Null texts and texts without PII are unchanged."""
    return docs.withColumn(text_col, detector.redacted(text_col, threshold))


def _describe(texts: pa.Array, gazetteer: Gazetteer) -> pa.ListArray:
    def featurize_text(text: str) -> list[tuple]:
        mentions = (
            (candidate, Mention.of(candidate, text))
            for candidate in find_candidates(text)
        )
        return [
            (
                *span,
                [labeler(mention, gazetteer) for labeler in LABELERS],
                _hash_features(mention),
            )
            for span, mention in mentions
        ]

    return pa.array(
        map(featurize_text, texts.to_pylist()),
        pa.list_(pa.struct(_ARROW_SPAN_FIELDS | _ARROW_FEATURE_FIELDS)),
    )


def _hash_features(mention: Mention) -> list[int]:
    """Hash the shape and context features that labelers do not cover. The span's digit values are never included."""
    char_classes = "".join(
        "9" if char.isdigit() else "a" if char.isalpha() else char
        for char in mention.value
    )
    features = [
        f"shape {_REPEATS.sub(r'\1', char_classes)}",
        f"digits {char_classes.count('9')}",
        *(f"word {word}" for word in mention.words),
        *(f"before {word}" for word in mention.words_before),
        *(f"after {word}" for word in mention.words_after),
    ]
    return sorted(
        {
            zlib.crc32(f"{mention.kind} {feature}".encode()) % _N_HASHED_FEATURES
            for feature in features
        }
    )


def _vote_matrix(votes: pa.ListArray) -> np.ndarray:
    return votes.flatten().to_numpy().reshape(-1, len(LABELERS)).astype(float)


def _feature_matrix(votes: np.ndarray, hashed_features: pa.ListArray) -> SparseRows:
    """Build a sparse matrix whose columns are the bias, the labeler votes and the hashed features."""
    dense = np.column_stack([np.ones(len(votes)), votes])
    rows, columns = np.nonzero(dense)
    return SparseRows(
        np.concatenate([rows, pc.list_parent_indices(hashed_features).to_numpy()]),
        np.concatenate(
            [columns, hashed_features.flatten().to_numpy() + dense.shape[1]]
        ),
        np.concatenate([dense[rows, columns], np.ones(len(hashed_features.flatten()))]),
        (len(votes), dense.shape[1] + _N_HASHED_FEATURES),
    )


def _fit_classifier(
    votes: np.ndarray, hashed_features: pa.ListArray, label_model: LabelModel
) -> np.ndarray:
    """Fit to the label model's posteriors, initializing from its weights and regularizing toward them.

    Each example is included a second time with its votes zeroed. This forces the hashed features to predict the
    label, so the classifier can score candidates on which all labelers abstain. Each vote pattern's total weight
    is the square root of its example count, so frequent patterns do not dominate rare kinds of true span.
    """
    _, pattern_ids, pattern_counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    labels = label_model.posteriors(votes)
    sample_weights = pattern_counts[pattern_ids] ** -0.5
    prior = np.concatenate(
        [[PRIOR_LOGIT], label_model.vote_weights, np.zeros(_N_HASHED_FEATURES)]
    )
    losses = [
        log_loss(_feature_matrix(input_votes, hashed_features), labels, sample_weights)
        for input_votes in (votes, 0 * votes)
    ]
    return minimize([*losses, l2_penalty(_RIDGE, prior)], prior)


def _mask_spans(text: str, spans: list[dict]) -> str:
    pieces, position = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= position:
            pieces += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(pieces) + text[position:]
