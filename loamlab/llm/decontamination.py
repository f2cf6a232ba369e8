"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A document is contaminated if it contains enough of an item's word shingles. As in LSH Ensemble (Zhu et al., 2016),
items are partitioned by size, and each partition's sketch length is set by its largest item. A short item has
near-zero Jaccard similarity with a long document, so their signatures would not collide. Instead, the item's bottom-k
MinHash values are matched against all document hashes up to the partition's largest sketch value. Because k exceeds
the number of shingles allowed to be missing, there are no false negatives. Candidates are then verified on full sets.

A document may contain only some lines of an item, e.g. after line-level deduplication. Each item's passages are
therefore indexed in the same way as the full item, under the same id.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.llm.ragged import Ragged, concat_ranges
from loamlab.llm.steps import (
    threshold_to_fraction,
    restore_extra_columns,
    checkpoint_step,
    nest_extra_columns,
)
from loamlab.llm.tasks import Columns, add_text_features, cache_per_worker
from loamlab.llm.words import HashFilter, WordSpans, min_overlap, shingles

_EXTRA_HASHES = 3


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds and the broadcast block size for contamination detection.

    An item matches when at least `threshold` of its distinct shingles occur anywhere in a document, ignoring case and
    punctuation. Items shorter than `shingle_words` must occur in full. Items with no text, or with fewer than
    `min_words` (too common to be meaningful), never match. `block_bytes` does not affect the result.

    An item also matches when any of its passages does. A passage is a line with at least `passage_words` words, or a
    minimal run of consecutive shorter lines that reaches that word count.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 3
    block_bytes: int = 16 << 20
    passage_words: int = 8


DEFAULT_CONTAMINATION_CONFIG = ContaminationConfig()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Add a `contaminated` flag, the maximum `containment`, and the matching `item_ids` to each document.

    `benchmark` has `item_id` and `text`. It is split into blocks by size and broadcast one block per pass, so the
    documents are never shuffled. Each document is processed independently, so null or duplicate ids are safe; null or
    empty text is clean, with containment 0. Duplicate items count once, an item without an id is listed as null, and
    empty inputs produce no matches. Other columns are preserved unless they share a name with the three new ones.
    `containment` is the maximum over matching items and passages.
    """
    results = _find_contamination(
        docs.drop("contaminated", "containment", "item_ids"), benchmark, config
    )
    return restore_extra_columns(
        results,
        (F.size("item_ids") > 0).alias("contaminated"),
        "containment",
        "item_ids",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contaminated` would flag, leaving the rest unchanged."""
    return restore_extra_columns(
        _find_contamination(docs, benchmark, config).where(F.size("item_ids") == 0)
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    passage_multiplier = F.when(F.col("text").contains("\n"), 2).otherwise(1)
    item_bytes = (
        items.agg(F.sum((F.octet_length("text") + 8) * passage_multiplier)).first()[0]
        or 0
    )
    n_blocks = math.ceil(item_bytes / config.block_bytes)
    df = nest_extra_columns(docs).withColumns(
        {"item_ids": F.array().cast("array<long>"), "containment": F.lit(0.0)}
    )
    for block in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        df = _search_benchmark_block(
            checkpoint_step(df) if block else df,
            list(_partition_by_size(block_items, config)),
        )
    return df


class _BenchmarkPartition:
    """An index of items with the same shingle width and with set sizes within a factor of two."""

    def __init__(
        self,
        width: int,
        item_ids: list[int | None],
        shingle_sets: Ragged,
        threshold: Fraction,
    ):
        self.width = width
        self._item_ids = item_ids
        self._sets = shingle_sets
        self._least_shared = min_overlap(shingle_sets.sizes, threshold)
        max_missing = shingle_sets.sizes - self._least_shared
        sketches = shingle_sets.heads(
            np.minimum(shingle_sets.sizes, max_missing.max() + _EXTRA_HASHES)
        )
        self._least_hits = sketches.sizes - max_missing
        order = np.argsort(sketches.values)
        self._minima = sketches.values[order]
        self._owners = sketches.owners()[order]
        self._filter = HashFilter(self._minima)

    def search(self, doc_shingles: Ragged) -> Iterator[tuple[int, int | None, float]]:
        """Yield (document row, item id, containment) for every match in a batch of document shingles."""
        in_range = doc_shingles.where(doc_shingles.values <= self._minima[-1])
        probes = in_range.where(self._filter.may_hold(in_range.values))
        for row in np.flatnonzero(probes.sizes >= self._least_hits.min()).tolist():
            if len(candidates := self._candidates(np.unique(probes.row(row)))):
                candidate_sets = self._sets.take(candidates)
                overlaps = candidate_sets.count(
                    np.isin(candidate_sets.values, doc_shingles.row(row))
                )
                for index in np.flatnonzero(overlaps >= self._least_shared[candidates]):
                    yield row, self._item_ids[candidates[index]], overlaps[index] / len(
                        candidate_sets.row(index)
                    )

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._minima, hashes, side) for side in ("left", "right")
        )
        items, hits = np.unique(
            self._owners[concat_ranges(starts, ends - starts)], return_counts=True
        )
        return items[hits >= self._least_hits[items]]


def _hash_items_and_passages(
    texts: pa.Array, passage_words: int
) -> tuple[Ragged, np.ndarray]:
    """Return the word hashes of all items and their passages, with the source row in `texts` for each."""
    lines = pc.split_pattern(texts, "\n")
    words = WordSpans.bare(lines.values).hashes()
    items = Ragged(words.values, words.bounds[lines.offsets.to_numpy()])
    breaks = words.bounds
    # From each line start, find the first line break at least `passage_words` ahead, then the latest valid start.
    ends = np.unique(
        breaks[
            np.searchsorted(
                breaks, breaks[breaks + passage_words <= breaks[-1]] + passage_words
            )
        ]
    )
    starts = breaks[np.searchsorted(breaks, ends - passage_words, "right") - 1]
    rows = np.searchsorted(items.bounds, starts, "right") - 1
    is_passage = (ends <= items.bounds[rows + 1]) & (ends - starts < items.sizes[rows])
    sizes = np.concatenate([items.sizes, (ends - starts)[is_passage]])
    hashes = words.values[
        concat_ranges(np.concatenate([items.bounds[:-1], starts[is_passage]]), sizes)
    ]
    return Ragged.of_sizes(hashes, sizes), np.concatenate(
        [np.arange(items.n_rows), rows[is_passage]]
    )


def _partition_by_size(
    items: pa.Table, config: ContaminationConfig
) -> Iterator[_BenchmarkPartition]:
    threshold = threshold_to_fraction(config.threshold)
    words, source_rows = _hash_items_and_passages(
        items["text"].combine_chunks().cast(pa.string()), config.passage_words
    )
    item_ids = items["item_id"].take(source_rows)
    widths = np.where(
        words.sizes >= config.min_words,
        np.minimum(words.sizes, config.shingle_words),
        0,
    )
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        shingle_sets = shingles(words.take(rows), width).as_sets()
        size_buckets = np.ceil(np.log2(shingle_sets.sizes))
        for bucket in np.unique(size_buckets):
            members = np.flatnonzero(size_buckets == bucket)
            yield _BenchmarkPartition(
                width,
                item_ids.take(rows[members]).to_pylist(),
                shingle_sets.take(members),
                threshold,
            )


def _search_benchmark_block(
    df: DataFrame, partitions: list[_BenchmarkPartition]
) -> DataFrame:
    """Match documents against one benchmark block and merge the matches into the accumulated results."""
    get_index = cache_per_worker(df.sparkSession, lambda: partitions)

    def find_matches(texts: pa.Array) -> Columns:
        words = WordSpans.bare(texts).hashes()
        shingles_by_width = {
            width: shingles(words, width)
            for width in {partition.width for partition in get_index()}
        }
        item_ids = defaultdict(list)
        max_containment = np.zeros(len(texts))
        for partition in get_index():
            for row, item_id, containment in partition.search(
                shingles_by_width[partition.width]
            ):
                item_ids[row].append(item_id)
                max_containment[row] = max(max_containment[row], containment)
        return {
            "found": [item_ids[row] for row in range(len(texts))],
            "greatest": max_containment,
        }

    with_matches = add_text_features(
        df, find_matches, "found array<long>, greatest double", keep_text=True
    )
    item_ids = F.sort_array(F.array_union("item_ids", "found"))
    containment = F.greatest("containment", "greatest")
    return with_matches.withColumns(
        {"item_ids": item_ids, "containment": containment}
    ).drop("found", "greatest")
