"""SuperMinHash signatures (Ertl, 2017) and LSH banding.

Each element permutes the signature slots and generates the value `rank + fraction` for the slot at each rank. Each
slot keeps its minimum value. As with MinHash, two sets match in a slot with probability equal to their Jaccard
similarity, but an element's values are negatively correlated, which reduces the variance. Once every slot holds a value
at or below some rank, higher ranks cannot change the signature, so large sets stop after one value per element.
"""

from __future__ import annotations

import numpy as np

from loamlab.llm.ragged import Ragged
from loamlab.llm.words import GOLDEN_GAMMA, mix64

SIGNATURE_SIZE = 256
_FRACTION_BITS = 40
_CHOICE_BITS = 64 - _FRACTION_BITS
_ELEMENT_BATCH_SIZE = 1 << 14


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Compute a signature of `SIGNATURE_SIZE` values for each set of hashes."""
    # Batch sets of similar size together, since they terminate at about the same rank.
    size_order = np.argsort(sets.sizes)
    sorted_sets = sets.take(size_order)
    row_ids = sorted_sets.owners()
    signatures = np.full(
        (sets.n_rows, SIGNATURE_SIZE), SIGNATURE_SIZE << _FRACTION_BITS, np.uint64
    )
    for start in range(0, len(row_ids), _ELEMENT_BATCH_SIZE):
        elements, batch_rows = (
            column[start : start + _ELEMENT_BATCH_SIZE]
            for column in (sorted_sets.values, row_ids)
        )
        _update_signatures(
            elements,
            batch_rows - batch_rows[0],
            signatures[batch_rows[0] : batch_rows[-1] + 1],
        )
    return signatures[np.argsort(size_order)]


def _update_signatures(
    elements: np.ndarray, row_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Update `signatures` in place, running a Fisher-Yates shuffle for all elements in lockstep.

    An element is dropped once it can no longer lower any slot in its set's signature.
    """
    num_elements = len(elements)
    states = elements.copy()
    active = np.arange(len(elements))
    permutations = np.repeat(np.arange(SIGNATURE_SIZE, dtype=np.uint8), num_elements)
    for rank in range(SIGNATURE_SIZE):
        states += GOLDEN_GAMMA
        draws = mix64(states)
        swap_offsets = (
            (draws & (1 << _CHOICE_BITS) - 1) * (SIGNATURE_SIZE - rank) >> _CHOICE_BITS
        ).view(np.int64)
        current_idx = rank * num_elements + active
        swap_idx = current_idx + swap_offsets * num_elements
        slots, permutations[swap_idx] = (
            permutations[swap_idx],
            permutations[current_idx],
        )
        np.minimum.at(
            signatures.ravel(),
            row_ids * SIGNATURE_SIZE + slots,
            draws >> _CHOICE_BITS | rank << _FRACTION_BITS,
        )
        can_update = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[row_ids]
        if not can_update.all():
            states = states[can_update]
            row_ids = row_ids[can_update]
            active = active[can_update]
            if not len(active):
                return


def choose_rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at `threshold` is at most `max_miss_rate`, or 1 if none."""
    valid_sizes = (
        rows
        for rows in range(1, SIGNATURE_SIZE + 1)
        if (1 - threshold**rows) ** (SIGNATURE_SIZE // rows) <= max_miss_rate
    )
    return max(valid_sizes, default=1)


def band_hashes(signatures: np.ndarray, rows_per_band: int) -> Ragged:
    """Return one hash per LSH band for each signature. Hashes from different bands collide only by chance."""
    num_bands = SIGNATURE_SIZE // rows_per_band
    hashes = mix64(
        signatures + np.arange(SIGNATURE_SIZE, dtype=np.uint64) * GOLDEN_GAMMA
    )[:, : num_bands * rows_per_band]
    return Ragged.of_sizes(
        hashes.reshape(-1, rows_per_band).sum(axis=1).view(np.int64),
        np.full(len(signatures), num_bands),
    )
