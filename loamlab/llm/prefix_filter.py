"""Candidate filters for an exact Jaccard similarity join. None of them rejects a pair that meets the threshold.

When all sets use the same token order, rarest first, two similar sets must share tokens in short prefixes, at early
positions in both, and have similar sizes (PPJoin: Xiao et al., 2008). Larger sets use slightly longer prefixes and must
share several prefix tokens (Wang, Li and Feng, 2012). Finally, each token flips one bit of a 128-bit bitmap, and the
Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from loamlab.llm.ragged import Ragged, batch_slices, concat_ranges, run_starts
from loamlab.llm.words import min_overlap

# Each entry represents one token in a set's prefix.
ENTRY_DTYPE = np.dtype(
    [
        ("token", "<u4"),
        ("place", "<i4"),
        ("size", "<i4"),
        ("set_id", "<i8"),
        ("bits_low", "<u8"),
        ("bits_high", "<u8"),
    ]
)
_TOKENS_PER_VOTE = 64
_PAIR_BATCH_SIZE = 1 << 17


class Candidates(NamedTuple):
    """Pairs of a probe index and the id of an earlier set that passes the filters for that probe's token."""

    probe: np.ndarray
    earlier: np.ndarray
    votes_needed: np.ndarray
    distance: np.ndarray

    def shortlist(self, limit: int) -> tuple[Candidates, np.ndarray]:
        """Truncate probes with more than `limit` candidates to the nearest one by bitmap distance.

        Return the remaining candidates and a mask of the rows whose probe was truncated.
        """
        order = np.lexsort((self.earlier, self.distance, self.probe))
        is_nearest = run_starts(self.probe[order])
        counts = np.diff(np.flatnonzero(is_nearest), append=len(order))
        exceeds_limit = np.repeat(counts > limit, counts)
        mask = is_nearest | ~exceeds_limit
        return (
            Candidates(*(column[order[mask]] for column in self)),
            exceeds_limit[mask],
        )


def votes_needed(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the number of prefix tokens a pair must share, given the size of its smaller set."""
    return np.minimum(1 + sizes // _TOKENS_PER_VOTE, min_overlap(sizes, threshold))


def extract_prefixes(sets: Ragged, threshold: Fraction) -> Ragged:
    """Return the prefix of each ordered set. Tokens are truncated to 32 bits, which can only add false positives."""
    prefixes = sets.heads(
        sets.sizes
        - min_overlap(sets.sizes, threshold)
        + votes_needed(sets.sizes, threshold)
    )
    return Ragged(prefixes.values.astype(ENTRY_DTYPE["token"]), prefixes.bounds)


def compute_bitmaps(sets: Ragged) -> dict[str, np.ndarray]:
    """Return each set's 128-bit bitmap as the columns `bits_low` and `bits_high`."""
    bits = np.uint64(1) << (sets.values & 63)
    high_bits = bits * (sets.values >> 6 & 1)
    return {
        "bits_low": sets.reduce(np.bitwise_xor, bits ^ high_bits).view(np.int64),
        "bits_high": sets.reduce(np.bitwise_xor, high_bits).view(np.int64),
    }


class PrefixIndex:
    """An index of prefix entries sorted by token and size, so one range lookup applies the prefix and length filters."""

    def __init__(self, entries: np.ndarray, threshold: Fraction):
        keys = _keys(entries["token"], entries["size"])
        order = np.argsort(keys)
        self.entries = entries.take(order)
        self._keys = keys[order]
        self._share = threshold
        self._columns = {
            name: self.entries[name].copy()
            for name in ("set_id", "bits_low", "bits_high")
        }

    def candidates(self, probes: np.ndarray) -> Iterator[Candidates]:
        """Yield the earlier sets that may be similar to each probe's set. A probe's candidates stay in one batch."""
        numer = self._share.numerator
        denom = self._share.denominator
        sizes = probes["size"].astype(np.int64)
        max_overlap = np.minimum(
            sizes, sizes - probes["place"] + votes_needed(sizes, self._share) - 1
        )
        max_size = max_overlap * (numer + denom) // numer - sizes
        starts = np.searchsorted(
            self._keys, _keys(probes["token"], min_overlap(sizes, self._share))
        )
        ends = np.searchsorted(
            self._keys, _keys(probes["token"], np.clip(max_size, 0, 2**31)), "right"
        )
        counts = np.maximum(ends - starts, 0)
        max_distance = (sizes + max_size) * (denom - numer) // (numer + denom)
        for batch in batch_slices(counts, _PAIR_BATCH_SIZE):
            entry_idx = concat_ranges(starts[batch], counts[batch])
            distance = sum(
                np.bitwise_count(
                    np.repeat(probes[name][batch], counts[batch])
                    ^ self._columns[name][entry_idx]
                )
                for name in ("bits_low", "bits_high")
            )
            hits = np.flatnonzero(
                distance <= np.repeat(max_distance[batch], counts[batch])
            )
            probe_idx = batch.start + np.searchsorted(
                np.cumsum(counts[batch]), hits, "right"
            )
            is_earlier = (
                self._columns["set_id"][entry_idx[hits]] < probes["set_id"][probe_idx]
            )
            hits = hits[is_earlier]
            probe_idx = probe_idx[is_earlier]
            yield self._filter_pairs(
                probe_idx,
                probes.take(probe_idx),
                self.entries.take(entry_idx[hits]),
                distance[hits],
            )

    def _filter_pairs(
        self,
        probe_idx: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        distance: np.ndarray,
    ) -> Candidates:
        """Apply the positional and bitmap filters using the actual sizes of both sets."""
        total_size = left["size"].astype(np.int64) + right["size"]
        required_overlap = min_overlap(total_size, self._share / (1 + self._share))
        votes = votes_needed(
            np.minimum(left["size"], right["size"]).astype(np.int64), self._share
        )
        remaining_tokens = np.minimum(
            left["size"] - left["place"], right["size"] - right["place"]
        )
        mask = (remaining_tokens + votes - 1 >= required_overlap) & (
            distance <= total_size - 2 * required_overlap
        )
        return Candidates(
            probe_idx[mask],
            right["set_id"][mask],
            votes[mask],
            distance[mask].astype(np.int32),
        )


def _keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint64) << 32 | sizes.astype(np.uint64)
