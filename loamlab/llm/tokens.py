"""Tokenization with the `tokenizers` library, cached per word to avoid encoding repeated words again."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loamlab.llm.ragged import Ragged
from loamlab.llm.tasks import Batches, cache_per_worker, iter_text_slices

TOKEN_DTYPE = np.dtype("<u4")
CACHE_BYTES = 64 << 20
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 512
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_PROBE_TEXT = "It's  one of the 12 345 tests, e.g. at example.com,too.\n\nOf\tword ends: \n (é), it 's\r\nDONE!\n"


class WordEncoder:
    """Encodes texts using a bounded per-word cache, producing the same ids as tokenizing each full text.

    A word includes its leading whitespace but not a trailing comma or period. Most subword tokenizers never merge
    across these boundaries; if one does on a probe text, the encoder falls back to tokenizing full texts. Special token
    strings are treated as plain text, and no special tokens are added.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = cache_bytes
        self._forget()
        self._by_word = self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ).values.tolist() == self._ids_of(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        ids = pa.array(map(self._ids_of, texts.to_pylist()), pa.list_(pa.uint32()))
        return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.from_binary(texts, "u1")
        word_offsets = _word_boundaries(text_bytes)
        words = Ragged(text_bytes.values, word_offsets).to_binary().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        bounds = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_bytes.bounds)
        ]
        return Ragged(ids.values.to_numpy(), bounds.astype(np.int64))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        word_batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, word_batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return Ragged.of_sizes(np.array(encoded.ids, TOKEN_DTYPE), sizes).to_lists()


def _word_boundaries(text_bytes: Ragged) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall at the start and end of each text, at a space or newline following a character that is definitely
    not whitespace, and at a period or comma following an ASCII letter.
    """
    data = text_bytes.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & is_letter[
        :-1
    ]
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary)


class BroadcastTokenizer:
    """A tokenizer that is read once on the driver and broadcast. It appends `end_id` to each document."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._encoder = cache_per_worker(
            spark, partial(WordEncoder, Path(path).read_text("utf-8"))
        )
        self._end_id = end_id

    def encode(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield batch slices with their token ids, appending `end_id` to each text. Call from within a task."""
        for batch, texts in iter_text_slices(batches, _SLICE_BYTES):
            ids = self._encoder().encode(texts)
            yield batch, Ragged.of_sizes(
                np.insert(ids.values, ids.bounds[1:], self._end_id), ids.sizes + 1
            )
