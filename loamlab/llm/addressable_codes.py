"""A file format for token ids using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into as few chunks as possible, least significant bits first. Level k stores the k-th chunks, a
continuation bitmap, and a rank directory with the number of set bits before each 512-bit block. The rank of a set bit
is the index of the id's chunk in the next level, so random access takes a few reads and decodes no neighbouring ids.

All numbers are little-endian, and each section is padded to a multiple of eight bytes:

    header     the magic bytes; int64 counts of documents, of leading documents with a null id, and of levels
    documents  the int64 document ids; the int64 offset of each document's first token, then the end offset
    per level  int64 chunk width and chunk count; the packed chunks; the bitmap; the uint32 rank directory

The last level has no bitmap or rank directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loamlab.llm.ragged import Ragged

MAGIC = b"LOAMDAC1"
CHUNK_BITS = (8, 4, 4, 8, 8)
_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64


class _Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def all_chunks(self) -> np.ndarray:
        if self.width == 8:
            return self.chunks.astype(np.uint32)
        return (
            np.column_stack([self.chunks & 15, self.chunks >> 4])
            .ravel()[: self.size]
            .astype(np.uint32)
        )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        ).astype(np.uint32)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each index."""
        block, word = indices // _BLOCK_BITS, indices >> 6
        low_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, _BLOCK_WORDS)[block])
        popcounts[np.arange(_BLOCK_WORDS) >= (word % _BLOCK_WORDS)[:, None]] = 0
        return (
            self.directory[block]
            + popcounts.sum(1, np.int64)
            + np.bitwise_count(self.bitmap[word] & low_mask)
        )


def encode_file(doc_ids: pa.Array, tokens: Ragged) -> Iterator[bytes]:
    """Yield the encoded file, section by section. Documents with a null id must come first."""
    ids = tokens.values
    max_id = int(tokens.values.max(initial=0))
    n_levels = 1 + int(np.searchsorted(np.cumsum(CHUNK_BITS), max_id.bit_length()))
    yield MAGIC + _to_padded_bytes([len(doc_ids), doc_ids.null_count, n_levels], "<i8")
    yield _to_padded_bytes(doc_ids.fill_null(0), "<i8") + _to_padded_bytes(
        tokens.bounds, "<i8"
    )
    for level, width in enumerate(CHUNK_BITS[:n_levels], 1):
        yield _to_padded_bytes([width, len(ids)], "<i8")
        yield _to_padded_bytes(_pack_chunks(ids.astype(np.uint8), width), "u1")
        if level < n_levels:
            has_next = ids >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(ids) % _BLOCK_BITS)), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            yield _to_padded_bytes(bitmap, "<u8") + _to_padded_bytes(
                np.cumsum(popcounts) - popcounts, "<u4"
            )
            ids = ids[has_next]
            ids >>= width


def _pack_chunks(low_bytes: np.ndarray, width: int) -> np.ndarray:
    if width == 8:
        return low_bytes
    padded = np.pad(low_bytes, (0, len(low_bytes) % 2))
    return padded[0::2] & 15 | padded[1::2] << 4


def _to_padded_bytes(values: np.ndarray | pa.Array | list[int], dtype: str) -> bytes:
    content = np.asarray(values, dtype).tobytes()
    return content + bytes(-len(content) % 8)


class TokenFile:
    """A reader over a token file's bytes, which may be memory-mapped. Only the requested data is accessed."""

    def __init__(self, content: pa.Buffer | bytes):
        self._content, self._read = content, 0
        if self._next("u1", len(MAGIC)).tobytes() != MAGIC:
            raise ValueError("This is not a file of token ids.")
        n_docs, n_null_ids, n_levels = self._next("<i8", 3).tolist()
        self.doc_ids = pa.array(
            self._next("<i8", n_docs), mask=np.arange(n_docs) < n_null_ids
        )
        self.bounds = self._next("<i8", n_docs + 1)
        self._levels = [
            self._next_level(is_last=level == n_levels - 1) for level in range(n_levels)
        ]

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up the token ids at the given positions using the rank directories."""
        indices = np.asarray(positions, np.int64)
        active = np.arange(len(positions))
        if np.any((indices < 0) | (indices >= self.bounds[-1])):
            raise IndexError(f"This file has positions 0 to {self.bounds[-1] - 1}.")
        ids, shift = np.zeros(len(indices), np.uint32), 0
        for level in self._levels:
            ids[active] |= level.chunks_at(indices) << shift
            if len(level.bitmap):
                has_next = level.continues(indices)
                active = active[has_next]
                indices = level.rank(indices[has_next])
                shift = shift + level.width
        return ids

    def documents(self) -> Ragged:
        """Decode the token ids of every document. Sequential decoding needs no rank lookups."""
        ids = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            ids <<= level.width
            expanded = np.zeros(level.size, np.uint32)
            expanded[
                np.unpackbits(
                    level.bitmap.view(np.uint8), count=level.size, bitorder="little"
                ).view(bool)
            ] = ids
            ids = np.bitwise_or(expanded, level.all_chunks(), out=expanded)
        return Ragged(ids, self.bounds)

    def _next_level(self, is_last: bool) -> _Level:
        width, size = self._next("<i8", 2).tolist()
        n_blocks = 0 if is_last else -(-size // _BLOCK_BITS)
        chunks = self._next("u1", -(-size * width // 8))
        return _Level(
            width,
            size,
            chunks,
            self._next("<u8", n_blocks * _BLOCK_WORDS),
            self._next("<u4", n_blocks),
        )

    def _next(self, dtype: str, count: int) -> np.ndarray:
        section = np.frombuffer(self._content, dtype, count, self._read)
        self._read += section.nbytes + -section.nbytes % 8
        return section
