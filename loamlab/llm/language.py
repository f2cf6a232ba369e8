"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 seeded by its code point, so any script works without a lookup table.
A trigram is encoded by rotating each letter vector by its position and multiplying them element-wise (binding). A text
profile is the sum of its trigram vectors (bundling), and a language prototype is the sum of its text profiles. Each
text is assigned the language whose prototype has the highest cosine similarity to its profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.llm.ragged import run_starts
from loamlab.llm.tasks import (
    Batches,
    Columns,
    add_text_features,
    map_partitions,
    iter_text_slices,
)
from loamlab.llm.words import GOLDEN_GAMMA, mix64

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000
_LETTER_BITS = 18
_TEXT_BITS = 6
_TRIGRAM_BATCH_SIZE = 256
# Sum prototypes as fixed-point integers so the result does not depend on task completion order.
_FIXED_POINT_SCALE = 1 << 20


class LanguageProfiles(NamedTuple):
    """Language labels in alphabetical order, with a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_profiles(
    examples: DataFrame, *, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Train one prototype per language from (`text`, `lang`) rows, weighting all texts equally.

    Rows with a null label or no letters are ignored. `dimensions` must be a multiple of 64 and at least 256. More than
    `MAX_LANGUAGES` distinct labels raise a `ValueError`, which bounds the data collected and later broadcast.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError(
            f"dimensions must be a multiple of 64 from 256 up, not {dimensions}."
        )
    labelled = examples.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    if examples.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different languages.")

    def sum_profiles(batches: Batches) -> Iterator[Columns]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions))
        for batch, texts in iter_text_slices(batches):
            for chunk, trigrams in _count_trigrams(texts):
                labels = batch["lang"][chunk].dictionary_encode()
                language_vectors = trigrams.evenly_weighted().bundle(
                    labels.indices.to_numpy(), dimensions
                )
                for language, vector in zip(
                    labels.dictionary.to_pylist(), language_vectors, strict=True
                ):
                    sums[language] += vector
        for language, vector in sums.items():
            if vector.any():
                fixed_point = np.rint(vector * _FIXED_POINT_SCALE).astype(np.int64)
                yield {
                    "lang": [language] * dimensions,
                    "dimension": np.arange(dimensions),
                    "value": fixed_point,
                }

    partial_sums = map_partitions(
        labelled, sum_profiles, "lang string, dimension long, value long"
    )
    sums = (
        partial_sums.groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = sums["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    return LanguageProfiles(
        tuple(sums["lang"].unique().to_pylist()),
        _normalise_rows(prototypes).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, keep_text: bool = True
) -> DataFrame:
    """Predict the language of each full `text`, adding or replacing `lang_pred` and `score` (cosine similarity).

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` has no languages. Ties
    are broken alphabetically, and negative similarities are clipped to 0. Rows are processed independently, without a
    shuffle, so null ids, duplicate rows and empty inputs need no special handling.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> Columns:
        prototypes = broadcast_prototypes.value
        label_indices = np.full(len(texts), len(prototypes))
        scores = np.zeros(len(texts))
        for chunk, trigrams in _count_trigrams(texts) if len(prototypes) else ():
            text_vectors = trigrams.bundle(
                np.arange(len(texts[chunk])), prototypes.shape[1]
            )
            similarities = _normalise_rows(text_vectors) @ prototypes.T
            label_indices[chunk] = np.where(
                text_vectors.any(axis=1), similarities.argmax(axis=1), len(prototypes)
            )
            scores[chunk] = similarities.max(axis=1).clip(0, 1)
        return {"lang_pred": labels.take(label_indices), "score": scores.round(6)}

    return add_text_features(
        docs, predict, "lang_pred string, score double", keep_text=keep_text
    )


class _TrigramWeights(NamedTuple):
    """Per-text trigram weights for a chunk, sorted by trigram. Each trigram packs three code points into an integer."""

    letters: np.ndarray
    text: np.ndarray
    weight: np.ndarray

    def evenly_weighted(self) -> _TrigramWeights:
        """L2-normalise each text's weights. Trigram vectors are nearly orthogonal, so profiles get similar norms."""
        return self._replace(
            weight=self.weight
            / np.sqrt(np.bincount(self.text, self.weight**2))[self.text]
        )

    def bundle(self, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
        """Sum the weighted trigram vectors by group, where `group_ids` maps each text to its group."""
        is_first = run_starts(self.letters)
        n_groups = int(group_ids.max()) + 1
        unique_trigrams = self.letters[is_first]
        flat_indices = (np.cumsum(is_first) - 1) * n_groups + group_ids[self.text]
        weights = np.bincount(
            flat_indices, self.weight, len(unique_trigrams) * n_groups
        ).reshape(-1, n_groups)
        encoded = _encode_trigrams(unique_trigrams, dimensions)
        neg_sums = np.zeros((n_groups, dimensions), np.float32)
        for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
            chunk = slice(start, start + _TRIGRAM_BATCH_SIZE)
            neg_sums += weights[chunk].T.astype(np.float32) @ np.unpackbits(
                encoded[chunk], axis=1
            ).astype(np.float32)
        return weights.sum(axis=0)[:, None] - 2.0 * neg_sums


def _count_trigrams(texts: pa.Array) -> Iterator[tuple[slice, _TrigramWeights]]:
    """Yield the lower-case letter trigrams of each chunk of texts, weighted by the rounded square root of their counts.

    Each run of non-letters is collapsed into a single separator.
    """
    for start in range(0, len(texts), 1 << _TEXT_BITS):
        chunk = slice(start, start + (1 << _TEXT_BITS))
        lowered = pc.utf8_lower(texts[chunk])
        characters = np.frombuffer(
            f" {' '.join(lowered.to_pylist())} ".encode("utf-32-le"), "<U1"
        )
        is_letter = np.strings.isalpha(characters)
        char_indices = np.flatnonzero(is_letter | run_starts(is_letter))
        letters = (characters.view("<u4") * is_letter)[char_indices].astype(np.int64)
        text_starts = np.cumsum(pc.utf8_length(lowered).to_numpy() + 1) + 1
        text_ends = np.searchsorted(char_indices, text_starts)
        text_ids = np.repeat(np.arange(len(lowered)), np.diff(text_ends, prepend=0))
        # Only a trigram centred on a separator can cross a text boundary.
        is_within_text = (letters[1:-1] > 0) | (text_ids[:-2] == text_ids[2:])
        trigrams = (
            letters[:-2] << _LETTER_BITS | letters[1:-1]
        ) << _LETTER_BITS | letters[2:]
        keys = np.sort((trigrams << _TEXT_BITS | text_ids[1:-1])[is_within_text])
        run_offsets = np.flatnonzero(run_starts(keys))
        keys, counts = keys[run_offsets], np.diff(run_offsets, append=len(keys))
        yield chunk, _TrigramWeights(
            keys >> _TEXT_BITS, keys & (1 << _TEXT_BITS) - 1, np.rint(np.sqrt(counts))
        )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit-packed vectors. A set bit represents -1, so multiplication becomes XOR."""
    n_words = dimensions // 64
    encoded = np.zeros((len(trigrams), n_words), "<u8")
    for pos in range(3):
        alphabet, inverse = np.unique(
            trigrams >> pos * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
            return_inverse=True,
        )
        vectors = mix64(
            (alphabet[:, None] * n_words + np.arange(1, n_words + 1)).view(np.uint64)
            * GOLDEN_GAMMA
        )
        encoded ^= np.roll(vectors, pos, axis=1)[inverse]
    return encoded.view(np.uint8)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
