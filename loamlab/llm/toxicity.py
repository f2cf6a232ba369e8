"""A toxicity classifier trained with counterfactual logit pairing to reduce identity term bias.

Labelled data tend to mention some identity groups mostly in abusive text, so a plain classifier learns to flag the
mention itself. To counter this, each labelled sentence containing an identity term is paired with counterfactuals that
substitute other terms, and score differences within a pair are penalised during training.

Features are whole words and word prefixes, which covers inflected forms in any language. Spark counts them over a
bounded sample of labelled documents and selects the most informative; a logistic regression is fitted on those.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.llm.counterfactuals import IDENTITY_TERMS, IdentitySwaps
from loamlab.llm.paired_logistic import Penalties, SparseRows, fit, sigmoid
from loamlab.llm.ragged import Ragged
from loamlab.llm.steps import checkpoint_step
from loamlab.llm.tasks import (
    Batches,
    Columns,
    add_text_features,
    select_id_and_text,
    map_partitions,
    iter_text_slices,
)
from loamlab.llm.words import HashFilter, WordSpans, mix64

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
MAX_FEATURES = 32_768
_STEM_BYTES = (4, 5, 6, 7, 8)
_LASSO, _RIDGE = 0.3, 0.05
# Minimum G statistic for selecting a feature; reached by chance about once in 10,000.
_MIN_G_STATISTIC = 15.0
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"


class ToxicityModel(NamedTuple):
    """A fitted model: `features` holds ascending hashes; `weights` holds the intercept, then one weight per feature."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a classifier to predict `labels.toxic` (0 or 1, joined on `doc_id`) from the full document text.

    `pairing` weights the mean squared logit difference under swaps of `identity_terms` relative to the mean log loss; 0
    disables the penalty. Training uses at most `max_examples` documents, sampled by id hash, and at most that many
    distinct counterfactual deltas. Together with `max_features`, this bounds the data collected to the driver.

    Labels that are null, not 0 or 1, or have no matching document are ignored, and conflicting labels resolve to toxic.
    Null texts are treated as empty, examples are deduplicated, and the lexicographically greatest text is used for a
    duplicate id. The model gives a constant low score if there are no toxic examples, and a constant high score if
    there are only toxic ones.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "try_cast(toxic AS int) AS toxic")
        .where("toxic IN (0, 1)")
        .dropna()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .sort(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduplicated_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    examples = checkpoint_step(
        deduplicated_docs.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if n_toxic in (0, n_examples):
        return ToxicityModel(
            np.empty(0, np.uint64), np.log([n_examples + 10.0]) * (1 if n_toxic else -1)
        )

    vectorizer = _Vectorizer(
        _select_features(examples, n_toxic, n_examples, max_features)
    )
    features_df = add_text_features(
        examples,
        lambda texts: _sparse_to_lists(vectorizer.encode(texts)),
        _SPARSE_ROW_SCHEMA,
        keep_text=False,
    )
    train_data = features_df.toArrow().sort_by("doc_id")
    delta_counts = (
        _counterfactual_deltas(examples, vectorizer, IdentitySwaps(identity_terms))
        .groupBy("columns", "values")
        .count()
    )
    top_deltas = (
        delta_counts.orderBy(F.desc("count"), "columns", "values")
        .limit(max_examples)
        .toArrow()
    )
    counts = top_deltas["count"].to_numpy()
    penalties = Penalties(_LASSO, _RIDGE, pairing)
    delta_weights = counts / max(1, counts.sum())
    n_columns = len(vectorizer.features) + 1
    weights = fit(
        _sparse_from_lists(train_data),
        train_data["toxic"].to_numpy(),
        _sparse_from_lists(top_deltas),
        delta_weights,
        n_columns,
        penalties,
    )
    is_active = weights[1:] > 0
    return ToxicityModel(
        vectorizer.features[is_active], weights[np.append(True, is_active)]
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    keep_text: bool = True,
) -> DataFrame:
    """Score each full `text`, adding or replacing `score` (0 to 1) and `predicted` (1 if `score >= threshold`).

    Null or empty texts get the model's lowest score. Rows are scored independently, without a shuffle, so null ids,
    duplicate rows and empty input need no special handling.
    """
    vectorizer = _Vectorizer(model.features)
    weights = model.weights

    def score_texts(texts: pa.Array) -> Columns:
        scores = sigmoid(vectorizer.encode(texts).times(weights))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return add_text_features(
        docs, score_texts, "score double, predicted int", keep_text=keep_text
    )


class _Vectorizer:
    """Encodes texts as sparse rows: 1 in column 0 for the intercept, then a log count of distinct words per feature."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self._filter = HashFilter(features)

    def encode(self, texts: pa.Array) -> SparseRows:
        words = WordSpans.bare(texts)
        n_columns = len(self.features) + 1
        word_hashes = words.hashes()
        index_chunks = [np.arange(len(texts)) * n_columns]
        for word_indices, hashes in _extract_features(words, word_hashes):
            candidates = np.flatnonzero(self._filter.may_hold(hashes))
            columns = np.searchsorted(self.features, hashes[candidates], "right")
            in_vocab = self.features[columns - 1] == hashes[candidates]
            matched_indices = word_indices[candidates[in_vocab]]
            flat_indices = (
                np.searchsorted(word_hashes.bounds, matched_indices, "right") - 1
            ) * n_columns + columns[in_vocab]
            index_chunks.append(
                flat_indices[
                    np.unique(
                        mix64(flat_indices.view(np.uint64))
                        ^ word_hashes.values[matched_indices],
                        return_index=True,
                    )[1]
                ]
            )
        unique_indices, counts = np.unique(
            np.concatenate(index_chunks), return_counts=True
        )
        return SparseRows(
            unique_indices // n_columns,
            unique_indices % n_columns,
            np.log2(1 + counts),
            len(texts),
        )


def _extract_features(
    words: WordSpans, word_hashes: Ragged
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes, first for whole words and then for each prefix length."""
    yield np.arange(len(word_hashes.values)), word_hashes.values
    for stem_bytes in _STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths > stem_bytes)
        yield word_indices, words.stem_hashes(word_indices, stem_bytes)


def _select_features(
    examples: DataFrame, n_toxic: int, n_examples: int, max_features: int
) -> np.ndarray:
    """Select the features most indicative of toxicity by G statistic, and return their hashes in ascending order."""

    def count_features(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches, 4 << 20):
            words = WordSpans.bare(texts)
            word_hashes = words.hashes()
            for word_indices, hashes in _extract_features(words, word_hashes):
                doc_features = Ragged(
                    hashes, np.searchsorted(word_indices, word_hashes.bounds)
                ).as_sets()
                features, inverse = np.unique(doc_features.values, return_inverse=True)
                toxic_counts = np.bincount(
                    inverse,
                    np.repeat(batch["toxic"].to_numpy(), doc_features.sizes),
                    len(features),
                )
                yield {
                    "feature": features.view(np.int64),
                    "toxic": toxic_counts,
                    "n": np.bincount(inverse),
                }

    partial_counts = map_partitions(
        examples, count_features, "feature long, toxic double, n long"
    )
    feature_counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    toxic = F.col("toxic")
    n = F.col("n")
    toxic_rate = n_toxic / n_examples
    observed_and_expected = [
        (toxic, n * toxic_rate),
        (n - toxic, n * (1 - toxic_rate)),
        (n_toxic - toxic, (n_examples - n) * toxic_rate),
        (n_examples - n_toxic - n + toxic, (n_examples - n) * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)
        for observed, expected in observed_and_expected
    )
    ranked_features = feature_counts.where(
        (toxic > n * toxic_rate) & (g_statistic >= _MIN_G_STATISTIC)
    ).orderBy(g_statistic.desc(), "feature")
    return np.sort(
        ranked_features.limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _counterfactual_deltas(
    examples: DataFrame, vectorizer: _Vectorizer, swaps: IdentitySwaps
) -> DataFrame:
    """Return the feature vector difference between each labelled sentence and each of its counterfactuals."""
    n_columns = len(vectorizer.features) + 1

    def compute_deltas(batches: Batches) -> Iterator[Columns]:
        for _, texts in iter_text_slices(batches):
            if pairs := list(swaps.pairs(texts)):
                left, right = (
                    vectorizer.encode(pa.array(sentences))
                    for sentences in zip(*pairs, strict=True)
                )
                flat_indices = np.concatenate(
                    [
                        matrix.rows * n_columns + matrix.columns
                        for matrix in (left, right)
                    ]
                )
                unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
                deltas = np.bincount(
                    inverse, np.concatenate([left.values, -right.values])
                )
                unique_indices = unique_indices[deltas != 0]
                deltas = deltas[deltas != 0]
                yield _sparse_to_lists(
                    SparseRows(
                        unique_indices // n_columns,
                        unique_indices % n_columns,
                        deltas,
                        len(pairs),
                    )
                )

    return map_partitions(examples, compute_deltas, _SPARSE_ROW_SCHEMA)


def _sparse_to_lists(matrix: SparseRows) -> Columns:
    bounds = np.searchsorted(matrix.rows, np.arange(matrix.n_rows + 1))
    return {
        "columns": Ragged(matrix.columns.astype(np.int32), bounds).to_lists(),
        "values": Ragged(matrix.values.astype(np.float32), bounds).to_lists(),
    }


def _sparse_from_lists(table: pa.Table) -> SparseRows:
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = columns.value_parent_indices().to_numpy()
    return SparseRows(
        rows, columns.flatten().to_numpy(), values.flatten().to_numpy(), table.num_rows
    )
