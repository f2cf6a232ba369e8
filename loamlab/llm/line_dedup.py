"""Corpus-wide removal of lines that are similar to an earlier line, using an exact set-similarity join.

1. Count tokens across the corpus and convert each line to a token set, ordered by ascending frequency.
2. Deduplicate identical sets, so that a line with a million copies enters the join once.
3. Find earlier candidates for each set with prefix, positional and length filters (`prefix_filter`, `prefix_join`).
4. Verify candidate pairs by the Jaccard similarity of their actual tokens.

One match is enough to remove a line, so each set is first compared against a shortlist. Only sets whose shortlist was
incomplete and contained no match are then compared against all their candidates.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlab.llm.arrays import is_jaccard_similar, let
from loamlab.llm.prefix_filter import compute_bitmaps, extract_prefixes
from loamlab.llm.prefix_join import SHARD_ENTRIES, PrefixJoin
from loamlab.llm.ragged import Ragged
from loamlab.llm.sieve import BloomFilter, bloom_filter_join
from loamlab.llm.steps import threshold_to_fraction, checkpoint_result, checkpoint_step
from loamlab.llm.tasks import (
    PACKED_RECORDS_SCHEMA,
    Batches,
    Columns,
    repartition_by_bucket,
    select_id_and_text,
    group_batches_by_key,
    map_partitions,
    pack_records,
    iter_text_slices,
    unpack_records,
)
from loamlab.llm.words import WordSpans, set_digests
from loamlab.operators.joins import join_skewed_left

COUNTER_BITS = 22
_STRIPE_BITS = 13
_RARITY_BITS = 6
_COUNT_DTYPE = np.dtype([("counter", "<u2"), ("count", "<u4")])
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_LINES_SCHEMA = """
    doc_id long, text_hash long, line int, digest_high long, digest_low long,
    size int, bits_low long, bits_high long, prefix binary
"""


def dedup_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    counter_bits: int = COUNTER_BITS,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Remove lines from `text` whose token set has a Jaccard similarity of at least `threshold` to an earlier line's.

    Lines are split on line feeds and ordered by `doc_id`, then by position; the earlier line may itself be removed.
    Tokens are split on ASCII whitespace, with A to Z lower-cased. Lines without tokens are always kept.

    Every row is returned, with `n_lines` (the original count) and `n_removed` added or replaced. A null text stays
    null and has no lines. Null ids sort first, and rows with the same id are ordered by text hash. Rows with the same
    id and text hash are treated as one document and get the same result.

    `counter_bits` sizes the broadcast table of token counts, and `shard_entries` limits the work per token in a task.
    Neither affects the result.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    min_jaccard = threshold_to_fraction(threshold)
    removals = checkpoint_result(
        docs.sparkSession,
        lambda: _find_duplicate_lines(texts, min_jaccard, counter_bits, shard_entries),
    )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    keyed_docs = docs.drop("n_lines", "n_removed").select(
        "doc_id",
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    text = F.col("row.text")
    lines = F.split("row.text", "\n")
    deduped_text = F.when(F.col("removed").isNull(), text).otherwise(
        let(lines, rebuild_text)
    )
    return (
        _join_by_document(keyed_docs, removals, "left")
        .select(
            F.col("row").withField("text", deduped_text).alias("row"),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("removed"), F.lit(0))
            .cast("long")
            .alias("n_removed"),
        )
        .select("row.*", "n_lines", "n_removed")
    )


def _find_duplicate_lines(
    texts: DataFrame, threshold: Fraction, counter_bits: int, shard_entries: int
) -> DataFrame:
    lines = checkpoint_step(
        _extract_line_features(
            texts, _estimate_log_counts(texts, counter_bits), threshold
        )
    )
    token_sets = checkpoint_step(_deduplicate_token_sets(lines))
    matched = bloom_filter_join(
        token_sets,
        _find_similar_sets(texts, token_sets, threshold, shard_entries),
        "set_id",
    )
    exact_dups = token_sets.where("copies > 1").select(
        *_DIGEST_COLUMNS, F.col("first").alias("spared")
    )
    dup_sets = checkpoint_step(
        exact_dups.unionByName(
            matched.select(_DIGEST_COLUMNS), allowMissingColumns=True
        )
    )
    locations = lines.select(*_DIGEST_COLUMNS, "doc_id", "text_hash", "line")
    digest = F.col(_DIGEST_COLUMNS[0])
    occurrences = join_skewed_left(
        BloomFilter(dup_sets, digest).sift(locations, digest), dup_sets, _DIGEST_COLUMNS
    )
    dup_lines = occurrences.where(
        "spared IS NULL OR struct(doc_id, text_hash, line) > spared"
    )
    return dup_lines.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line").alias("removed")
    )


def _estimate_log_counts(texts: DataFrame, counter_bits: int) -> np.ndarray:
    """Estimate log-scaled token counts in a fixed-size hash table, where colliding tokens share a counter."""
    n_counters = 1 << max(counter_bits, _STRIPE_BITS)

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_counters, np.uint32)
        for _, text_batch in iter_text_slices(batches):
            np.add.at(
                counts,
                _counter_index(
                    WordSpans.spaced(text_batch).hashes().values, n_counters
                ),
                np.uint32(1),
            )
        used = np.flatnonzero(counts)
        yield pack_records(
            np.rec.fromarrays([used % (1 << _STRIPE_BITS), counts[used]], _COUNT_DTYPE),
            used >> _STRIPE_BITS,
        )

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        for stripe in group_batches_by_key(batches, "bucket"):
            totals = np.zeros(1 << _STRIPE_BITS)
            for batch in stripe:
                counts = unpack_records([batch], _COUNT_DTYPE)
                totals += np.bincount(counts["counter"], counts["count"], len(totals))
            log_counts = np.minimum(
                2 * np.log1p(totals), (1 << _RARITY_BITS) - 1
            ).astype(np.uint8)
            yield {"bucket": batch["bucket"][:1], "records": [log_counts.tobytes()]}

    table = np.zeros((n_counters >> _STRIPE_BITS, 1 << _STRIPE_BITS), np.uint8)
    partials = map_partitions(texts.select("text"), count_tokens, PACKED_RECORDS_SCHEMA)
    for stripe, log_counts in map_partitions(
        repartition_by_bucket(partials), merge_counts, PACKED_RECORDS_SCHEMA
    ).collect():
        table[stripe] = np.frombuffer(log_counts, np.uint8)
    return table.ravel()


def _counter_index(token_hashes: np.ndarray, n_counters: int) -> np.ndarray:
    return (token_hashes & n_counters - 1).view(np.int64)


def _extract_line_features(
    texts: DataFrame, log_counts: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Return the location, digest, set size, bitmap and prefix of every line that has tokens."""
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(log_counts)

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch, text_batch in iter_text_slices(batches):
            lines = pc.split_pattern(text_batch, "\n")
            hashes = WordSpans.spaced(lines.values).hashes()
            non_empty = np.flatnonzero(hashes.sizes)
            log_count = broadcast_counts.value[
                _counter_index(hashes.values, len(broadcast_counts.value))
            ].astype(np.uint64)
            sort_keys = log_count << 64 - _RARITY_BITS | hashes.values >> _RARITY_BITS
            token_sets = Ragged.of_sizes(sort_keys, hashes.sizes[non_empty]).as_sets()
            doc_indices = lines.value_parent_indices().to_numpy()[non_empty]
            yield set_digests(token_sets) | compute_bitmaps(token_sets) | {
                "doc_id": batch["doc_id"].take(doc_indices),
                "text_hash": batch["text_hash"].take(doc_indices),
                "line": non_empty - lines.offsets.to_numpy()[doc_indices],
                "size": token_sets.sizes,
                "prefix": extract_prefixes(token_sets, threshold).to_binary(),
            }

    return map_partitions(texts, extract_features, _LINES_SCHEMA)


def _deduplicate_token_sets(lines: DataFrame) -> DataFrame:
    """Return one row per distinct token set, with `set_id` increasing in order of `first` occurrence."""
    token_sets = lines.groupBy(_DIGEST_COLUMNS).agg(
        F.min(F.struct("doc_id", "text_hash", "line")).alias("first"),
        F.count("*").alias("copies"),
        *[
            F.first(name).alias(name)
            for name in ("size", "bits_low", "bits_high", "prefix")
        ],
    )
    return token_sets.orderBy("first.doc_id", "first").withColumn(
        "set_id", F.monotonically_increasing_id()
    )


def _find_similar_sets(
    texts: DataFrame, token_sets: DataFrame, threshold: Fraction, shard_entries: int
) -> DataFrame:
    """Return the `set_id` of every token set that is similar to an earlier one."""
    prefix_join = PrefixJoin(token_sets, threshold, shard_entries)
    pairs = checkpoint_step(prefix_join.shortlists())
    nearest = F.min_by(
        "earlier", F.when(F.col("earlier").isNotNull(), F.struct("distance", "earlier"))
    )
    nearest_pairs = (
        pairs.where("is_partial").groupBy("later").agg(nearest.alias("earlier"))
    )
    candidates = (
        pairs.where("is_candidate")
        .select("later", "earlier")
        .union(nearest_pairs.dropna())
    )
    matched = _verify_candidates(candidates, texts, token_sets, threshold)
    unresolved = checkpoint_step(
        nearest_pairs.select(F.col("later").alias("set_id")).join(
            matched, "set_id", "anti"
        )
    )
    if unresolved.isEmpty():
        return matched
    return matched.union(
        _verify_candidates(
            prefix_join.all_pairs_of(unresolved).where("is_candidate"),
            texts,
            token_sets,
            threshold,
        )
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, token_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later `set_id` of each pair that meets the threshold. Tokens are fetched for candidates only."""
    pairs = checkpoint_step(pairs.select("later", "earlier").distinct())
    locations = bloom_filter_join(
        token_sets,
        pairs.selectExpr("explode(array(later, earlier)) AS set_id").distinct(),
        "set_id",
    )
    by_document = locations.groupBy("first.doc_id", "first.text_hash")
    lines_to_fetch = checkpoint_step(
        by_document.agg(
            F.collect_list(F.struct("set_id", "first.line")).alias("wanted")
        )
    )

    def tokenize_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: F.struct(
                entry["set_id"], _distinct_tokens(lines[entry["line"]])
            ),
        )

    prefiltered = BloomFilter(lines_to_fetch, F.col("text_hash")).sift(
        texts, F.col("text_hash")
    )
    tokenized = _join_by_document(prefiltered, lines_to_fetch, "inner").select(
        F.inline(let(F.split("text", "\n"), tokenize_lines))
    )
    tokens = checkpoint_step(
        tokenized.toDF("set_id", "tokens").dropDuplicates(["set_id"])
    )
    with_earlier_tokens = join_skewed_left(
        pairs, tokens.toDF("earlier", "one"), ["earlier"]
    )
    pair_tokens = join_skewed_left(
        with_earlier_tokens, tokens.toDF("later", "other"), ["later"]
    )
    matched = pair_tokens.where(
        is_jaccard_similar(F.col("one"), F.col("other"), threshold)
    ).select(F.col("later").alias("set_id"))
    # Checkpoint before distinct(): Spark does not split a skewed join key if an aggregate on that key follows directly.
    return checkpoint_step(checkpoint_step(matched).distinct())


def _distinct_tokens(line: Column) -> Column:
    lowered = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(
        F.regexp_extract_all(lowered, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )


def _join_by_document(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    right = right.withColumnsRenamed({"doc_id": "their_id", "text_hash": "their_hash"})
    return left.join(
        right, F.expr("text_hash = their_hash AND doc_id <=> their_id"), how
    )
