"""Ragged arrays: variable-length rows stored in one flat array, for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


class Ragged(NamedTuple):
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Ragged:
        """Split `values` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: np.dtype | str) -> Ragged:
        """View a string or binary column as rows of fixed-width values."""
        column = column.cast(pa.large_binary())
        itemsize = np.dtype(dtype).itemsize
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(content.view(dtype), (offsets - offsets[0]) // itemsize)

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    @property
    def n_rows(self) -> int:
        """The number of rows, including empty ones."""
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.sizes)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(self.n_rows, np.int64), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return the row at `index`."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the rows at `indices`, in the given order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.bounds[indices], sizes)], sizes
        )

    def heads(self, sizes: np.ndarray) -> Ragged:
        """Return the first `sizes[i]` values of each row `i`."""
        return Ragged.of_sizes(
            self.values[concat_ranges(self.bounds[:-1], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def reduce(self, ufunc: np.ufunc, operands: np.ndarray) -> np.ndarray:
        """Reduce `operands`, which align with `values`, within each row. Empty rows reduce to 0."""
        is_nonempty = self.sizes > 0
        reduced = ufunc.reduceat(operands, self.bounds[:-1][is_nonempty])
        result = np.zeros(self.n_rows, reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def as_sets(self) -> Ragged:
        """Sort each row of 64-bit hashes in ascending order and deduplicate it."""
        row_ids = self.owners().view(np.uint64)
        row_bits = max(1, self.n_rows.bit_length())
        is_row_start = run_starts(row_ids)
        values = self.values[
            np.argsort(row_ids << (64 - row_bits) | self.values >> row_bits)
        ]
        # The packed sort key drops the lowest hash bits, so rare ties need a slower two-key sort.
        if np.any((values[1:] < values[:-1]) & ~is_row_start[1:]):
            values = values[np.lexsort((values, row_ids))]
        return Ragged(values, self.bounds).where(is_row_start | run_starts(values))
