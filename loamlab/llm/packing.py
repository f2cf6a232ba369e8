"""Bin packing of documents into fixed-length training sequences with best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is planned from a histogram of lengths, whose size depends
only on the capacity. This gives one global packing rather than one per partition. Spark then ranks the pieces within
each length and joins them to the placements planned for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.llm.ragged import Ragged, concat_ranges
from loamlab.llm.steps import number_rows, checkpoint_step
from loamlab.llm.tasks import Batches, Columns, select_id_and_text, map_partitions
from loamlab.llm.tokens import BroadcastTokenizer
from loamlab.session import create_local_df

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split only the documents that exceed `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). Every piece after a document's first has exactly `capacity` tokens. A null or empty text yields only
    `end_id`. Each row is treated as a separate document, even if its id is null or duplicated.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Batches) -> Iterator[Columns]:
        for batch, token_ids in tokenizer.encode(batches):
            n_pieces = -(-token_ids.sizes // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end = token_ids.sizes[doc_indices] - capacity * (
                n_pieces[doc_indices] - 1 - piece_indices
            )
            start = np.maximum(end - capacity, 0)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": start,
                "length": end - start,
                "ids": Ragged.of_sizes(token_ids.values, end - start).to_binary(),
            }

    return map_partitions(select_id_and_text(docs), split_documents, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` in it, both contiguous from 0.

    Existing columns with those two names are replaced, and others are preserved. Duplicate rows are placed separately,
    and empty input returns no rows. A piece whose length is null or outside 1 to `capacity` gets null for both;
    `tokenize_and_split` never produces such pieces. The result does not depend on input partitioning.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length")).alias(
        "length"
    )
    rows = checkpoint_step(
        pieces.drop("sequence_id", "offset").select(
            "doc_id", "piece", length, F.struct("*").alias("row")
        )
    )
    counts = dict(rows.groupBy("length").count().collect())
    histogram = np.array(
        [counts.get(length, 0) for length in range(capacity + 1)], np.int64
    )
    placements = create_local_df(
        pieces.sparkSession, _plan_placements(histogram), _PLACEMENTS_SCHEMA
    )
    ranked = number_rows(
        rows.where("length IS NOT NULL"), "length", ["doc_id", "piece"], "rank"
    )
    packed = ranked.join(F.broadcast(placements), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    packed = packed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return (
        packed.union(rows.where("length IS NULL").selectExpr("row.*", "NULL", "NULL"))
        if None in counts
        else packed
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Pack `histogram[n]` pieces of each length n into bins of capacity `len(histogram) - 1`.

    Yields a bin pattern (piece counts by length) and the number of consecutive bins that use it. A pattern is repeated
    until too few pieces of one of its lengths remain, so the number of iterations does not grow with the counts.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    while remaining.any():
        pattern, free_space = _fill_greedily(remaining, capacity)
        smallest = min(pattern)
        pair = (
            _find_best_fit_pair(remaining, smallest, free_space)
            if free_space and pattern.total() > 1
            else ()
        )
        for length in pair:
            remaining[length] -= 1
        pattern = pattern + Counter(pair) - Counter([smallest] if pair else [])
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= repeats * count
        remaining[smallest] += bool(pair)
        yield pattern, 1 + repeats


def _fill_greedily(remaining: np.ndarray, free_space: int) -> tuple[Counter[int], int]:
    """Fill one bin by repeatedly taking the longest piece that fits. Updates `remaining` in place."""
    pattern: Counter[int] = Counter()
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidates[-1])
        pattern[length] = min(free_space // length, int(remaining[length]))
        remaining[length] -= pattern[length]
        free_space -= pattern[length] * length
    return pattern, free_space


def _find_best_fit_pair(
    remaining: np.ndarray, smallest: int, free_space: int
) -> tuple[int, ...]:
    """Return the two remaining lengths that best replace the bin's smallest piece, or `()` if no pair fits tighter."""
    max_total = smallest + free_space
    available = np.flatnonzero(remaining[:max_total])
    shorter = available[2 * available <= max_total]
    longer = available[np.searchsorted(available, max_total - shorter, "right") - 1]
    totals = np.where(
        (longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0
    )
    if totals.max(initial=0) <= smallest:
        return ()
    # Break ties with the most balanced pair, which saves short pieces for filling the gaps in later bins.
    best = np.flatnonzero(totals == totals.max())[-1]
    return int(shorter[best]), int(longer[best])


def _plan_placements(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield one row per bin pattern and piece length, mapping a range of piece ranks to sequences and offsets."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, n_bins in best_two_fit(histogram):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_bins, count, sequence_id, offset
            next_rank[length] += count * n_bins
            offset += count * length
        sequence_id += n_bins
