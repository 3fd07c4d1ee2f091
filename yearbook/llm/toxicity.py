"""A toxicity classifier trained not to flag text merely for mentioning an identity group.

The model is a logistic regression on words and word prefixes. Each identity term in a labelled sentence is swapped
for the others in its set, and the loss penalizes the squared change in the sentence's logit (counterfactual logit
pairing, Garg et al. 2019). Spark selects the discriminative terms, builds the features, and aggregates all swaps into
one small matrix. The model is then fitted on the driver from just that matrix and the sample's sparse features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import (
    map_texts,
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
    sanitize_text,
)
from yearbook.llm.logistic import (
    Objective,
    SparseRows,
    log_loss,
    minimize,
    l2_penalty,
    sigmoid,
)
from yearbook.llm.rows import labelled_sample, deterministic_uniform

THRESHOLD = 0.5
# Sets of words that are interchangeable in a sentence. Each set ends with a neutral, non-identity word.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "transgender",
        "nonbinary",
        "tall",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
        "local",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "mexican",
        "chinese",
        "indian",
        "european",
        "nearby",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "female", "male", "busy"),
    ("woman", "man", "girl", "boy", "jew", "immigrant", "refugee", "person"),
    (
        "women",
        "men",
        "gays",
        "lesbians",
        "christians",
        "muslims",
        "jews",
        "immigrants",
        "refugees",
        "people",
    ),
)

_PREFIX_LENGTHS = (4, 6)
# Critical value at p = 0.001 for the G-test of independence between a term and the label.
_MIN_G_STATISTIC = 10.83
# In a large sample even common words pass the G-test. They would bloat the matrix and get almost no weight.
_MIN_RATIO = 2.0
_RIDGE = 0.3
_PRIOR_LOGIT = -2.0
_BIAS_SCALE = 3.0
_LENGTH_SCALE = 0.05
_SENTENCE_END = r"[.!?\n]"
_VECTOR_TYPE = "struct<columns: array<int>, values: array<float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. `weights` holds one weight per term, followed by the bias and the text length weight."""

    terms: pa.Array
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1, where higher is more likely toxic. Null is scored as an empty string."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(_feature_matrix(texts, self.terms).times(self.weights)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing_strength: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_labels: int = 40_000,
    max_cells: int = 5_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full text of up to `max_labels` labelled documents, using all discriminative terms.

    If the document-term matrix has more than `max_cells` nonzero entries, the weights are fitted on a uniform
    subsample of about that size. `identity_terms` must be single lowercase words. `pairing_strength` is the weight
    of one counterfactual sentence relative to one labelled text; 0 disables logit pairing. Runtime is linear in the
    text size, with or without sentence delimiters, and other columns are ignored.
    Null labels and ids are dropped, rows are deduplicated, and an id with both labels counts as one example
    of each class. With no labelled text every score is about 0.12, so nothing is rejected.
    """
    valid_labels = labels.select(
        id_col, F.col(label_col).cast("boolean").alias("is_toxic")
    ).dropna()
    texts = docs.select(id_col, sanitize_text(text_col).alias("text"))
    sample = labelled_sample(texts, valid_labels, max_labels, id_col).select(
        "text", "is_toxic"
    )
    n_toxic, n_clean = (
        max(n, 1)
        for n in sample.agg(
            F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
        ).first()
    )
    term_stats = _select_toxic_terms(sample, n_toxic, n_clean)
    terms = term_stats["term"].combine_chunks()
    features = map_texts(partial(_vectors, terms=terms), _VECTOR_TYPE, "text")
    train_df = sample.where(
        deterministic_uniform("text") * float(term_stats["n_texts"].to_numpy().sum())
        < max_cells
    )
    examples = train_df.select("is_toxic", features.alias("x")).toArrow()
    swap_products = _swap_products(sample, terms, identity_terms)
    is_toxic = examples["is_toxic"].to_numpy()
    sample_weights = np.where(is_toxic, (n_clean / n_toxic) ** 0.5, 1.0)

    def fit(length_scale: float) -> np.ndarray:
        # Terms that are far more frequent in toxic texts get a larger scale, and therefore weaker regularization.
        scales = np.concatenate(
            [(term_stats["log_ratio"].to_numpy() / 3) ** 2, [_BIAS_SCALE, length_scale]]
        )
        prior = np.concatenate(
            [np.zeros(len(terms)), [_PRIOR_LOGIT / _BIAS_SCALE, 0.0]]
        )
        losses = [
            log_loss(
                _unpack_vectors(examples["x"], scales), is_toxic * 1.0, sample_weights
            ),
            _pairing_loss(swap_products, scales, pairing_strength),
            l2_penalty(_RIDGE, prior),
        ]
        return minimize(losses, prior) * scales

    # Length may offset an incidental term match, but must never make a text toxic by itself.
    weights = fit(_LENGTH_SCALE)
    return ToxicityModel(terms, weights if weights[-1] <= 0 else fit(0.0))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `score` and `predicted` (1 if `score >= threshold`) per row, including null ids and duplicates.

    Scores depend only on the untruncated text, so identical texts get identical scores. Other columns are ignored
    regardless of name. No shuffle is required, and empty input gives empty output.
    """
    scored_df = docs.select(id_col, model.score(text_col).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns regardless of name."""
    return docs.where(model.score(text_col) < threshold)


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseRows, pa.Array, np.ndarray]:
    """Return the document-term count matrix, its terms (by default, all observed) and each text's word count."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    forms = pa.concat_arrays(
        [words.vocabulary, *(_prefixes(words.vocabulary, n) for n in _PREFIX_LENGTHS)]
    )
    terms = forms.drop_null().unique() if terms is None else terms
    term_ids = (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_PREFIX_LENGTHS) + 1, -1)[:, words.codes]
    )
    flat_indices, counts = np.unique(
        (words.rows * len(terms) + term_ids)[term_ids >= 0], return_counts=True
    )
    matrix = SparseRows(
        *np.divmod(flat_indices, max(len(terms), 1)), counts, (len(texts), len(terms))
    )
    return matrix, terms, np.bincount(words.rows, minlength=len(texts))


def _prefixes(words: pa.Array, length: int) -> pa.Array:
    prefixes = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "-", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), prefixes, None)


def _feature_matrix(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Build the features: square roots of the term counts, a bias of 1, and the square root of the word count."""
    counts, _, n_words = _count_terms(texts, terms)
    n_texts, n_terms = counts.shape
    return SparseRows(
        np.concatenate([counts.rows, np.tile(np.arange(n_texts), 2)]),
        np.concatenate([counts.columns, np.repeat([n_terms, n_terms + 1], n_texts)]),
        np.sqrt(np.concatenate([counts.values, np.ones(n_texts), n_words])),
        (n_texts, n_terms + 2),
    )


def _select_toxic_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> pa.Table:
    """Select terms that a G-test finds strongly overrepresented in toxic texts, with their log frequency ratios."""
    partial_counts = sample.mapInArrow(
        _document_frequencies, "term string, toxic double, clean double"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    n_total = n_toxic + n_clean

    def log_likelihood(doc_freq: Column, n: int) -> Column:
        return sum(
            count * F.log(F.greatest(count, F.lit(1.0)) / n)
            for count in (doc_freq, n - doc_freq)
        )

    conditional_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        conditional_log_likelihood - log_likelihood(toxic + clean, n_total)
    )
    log_ratio = F.log((toxic / n_toxic + 1 / n_total) / (clean / n_clean + 1 / n_total))
    n_texts = (toxic + clean).alias("n_texts")
    term_stats = counts.select(
        "term", g_statistic.alias("evidence"), log_ratio.alias("log_ratio"), n_texts
    )
    selected_terms = term_stats.where(
        (F.col("evidence") > _MIN_G_STATISTIC) & (F.exp("log_ratio") > _MIN_RATIO)
    )
    return selected_terms.toArrow().sort_by("term")


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(pc.binary_length(batch["text"]).to_numpy()):
            counts, terms, _ = _count_terms(batch["text"][chunk])
            is_toxic = batch["is_toxic"][chunk].to_numpy(zero_copy_only=False)[
                counts.rows
            ]
            toxic, clean = (
                1.0 * np.bincount(counts.columns, mask, len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})


def _swap_products(
    sample: DataFrame, terms: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> SparseRows:
    """Sum the outer product of the feature delta with itself over all identity term swaps.

    A swap changes only the features of identity terms, so the matrix stays small regardless of the amount of text.
    """
    words = [word for group in identity_terms for word in group]
    if invalid_terms := [
        word
        for word in words
        if word not in _count_terms(pa.array([word]))[1].to_pylist()
    ]:
        raise ValueError(
            f"Identity terms must be single words in lower case, unlike {', '.join(invalid_terms)}."
        )
    batch_fn = partial(_batch_swap_products, terms=terms, identity_terms=identity_terms)
    grouped = (
        sample.select("text")
        .mapInArrow(batch_fn, "a bigint, b bigint, product double")
        .groupBy("a", "b")
    )
    return SparseRows(
        *(col.to_numpy() for col in grouped.sum("product").toArrow().columns),
        (len(terms) + 2,) * 2,
    )


def _batch_swap_products(
    batches: Iterator[pa.RecordBatch],
    terms: pa.Array,
    identity_terms: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    words = pa.array([word for group in identity_terms for word in group], pa.string())
    group_ids = np.repeat(
        np.arange(len(identity_terms)), list(map(len, identity_terms))
    )
    form_counts, forms, _ = _count_terms(words)
    word_forms = _dense_nonempty_rows(form_counts)
    full_form_ids = pc.index_in(words, forms).to_numpy()
    products = np.zeros((len(forms), len(forms)))
    for batch in batches:
        sentences = pc.split_pattern_regex(batch["text"], _SENTENCE_END).flatten()
        for chunk in slice_by_bytes(
            pc.binary_length(sentences).to_numpy() + len(forms)
        ):
            counts = _dense_nonempty_rows(_count_terms(sentences[chunk], forms)[0])
            for word_id, form_id in enumerate(full_form_ids):
                mentions = counts[counts[:, form_id] > 0]
                for swap in (
                    word_forms[group_ids == group_ids[word_id]] - word_forms[word_id]
                    if len(mentions)
                    else ()
                ):
                    old_counts = mentions[:, swap != 0]
                    delta = np.sqrt(
                        old_counts + np.outer(mentions[:, form_id], swap[swap != 0])
                    ) - np.sqrt(old_counts)
                    products[np.ix_(swap != 0, swap != 0)] += delta.T @ delta
    term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy().astype(np.int64)
    a, b = np.nonzero(products * np.outer(term_ids >= 0, term_ids >= 0))
    yield pa.record_batch(
        {"a": term_ids[a], "b": term_ids[b], "product": products[a, b]}
    )


def _dense_nonempty_rows(counts: SparseRows) -> np.ndarray:
    """Return the non-empty rows as a dense array."""
    nonempty_rows, rows = np.unique(counts.rows, return_inverse=True)
    dense = np.zeros((len(nonempty_rows), counts.shape[1]))
    dense[rows, counts.columns] = counts.values
    return dense


def _pairing_loss(
    products: SparseRows, scales: np.ndarray, strength: float
) -> Objective:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = strength * scales * products.times(scales * weights)
        return 0.5 * weights @ gradient, gradient

    return objective


def _vectors(texts: pa.Array, terms: pa.Array) -> pa.Array:
    return _pack_vectors(_feature_matrix(texts, terms))


def _pack_vectors(matrix: SparseRows) -> pa.Array:
    """Convert each row to a `_VECTOR_TYPE` struct, summing duplicate entries and dropping zeros."""
    n_rows, n_cols = matrix.shape
    flat_indices, inverse = np.unique(
        matrix.rows * n_cols + matrix.columns, return_inverse=True
    )
    sums = np.bincount(inverse, matrix.values)
    rows, columns = np.divmod(flat_indices[sums != 0], n_cols)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    fields = (columns.astype(np.int32), sums[sums != 0].astype(np.float32))
    list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _unpack_vectors(vectors: pa.ChunkedArray, scales: np.ndarray) -> SparseRows:
    columns, values = vectors.combine_chunks().flatten()
    rows = pc.list_parent_indices(columns).to_numpy()
    indices = columns.flatten().to_numpy().astype(np.int64)
    return SparseRows(
        rows,
        indices,
        values.flatten().to_numpy() * scales[indices],
        (len(vectors), len(scales)),
    )
