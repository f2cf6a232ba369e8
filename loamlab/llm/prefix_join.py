"""Distributed candidate generation for an exact Jaccard similarity join: pair sets that share a prefix token.

Prefix entries are shuffled into buckets by token. Skewed tokens are salted across several shards, each treated as a
separate token. This keeps buckets small and makes the cost of a near-duplicate cluster linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.llm.prefix_filter import ENTRY_DTYPE, Candidates, PrefixIndex
from loamlab.llm.ragged import Ragged, batch_slices
from loamlab.llm.sieve import BloomFilter, bloom_filter_join
from loamlab.llm.steps import checkpoint_step
from loamlab.llm.tasks import (
    PACKED_RECORDS_SCHEMA,
    Batches,
    Columns,
    repartition_by_bucket,
    group_batches_by_key,
    map_partitions,
    pack_records,
    unpack_records,
)
from loamlab.llm.words import mix64
from loamlab.session import get_shuffle_partitions

SHARD_ENTRIES = 1024
_BUCKET_ENTRIES = 200_000
_MAX_SHARDED_TOKENS = 200_000
_SAMPLES_PER_SHARD = 16
_SHORTLIST_SIZE = 4
_VOTES_SCHEMA = (
    "later long, earlier long, votes_needed long, distance int, is_partial boolean"
)


class _SkewedTokens(NamedTuple):
    """Tokens that need salting, in ascending order, with the shard count for each."""

    tokens: np.ndarray
    counts: np.ndarray

    def of(self, tokens: np.ndarray) -> np.ndarray:
        counts = np.ones(len(tokens), np.int64)
        is_skewed = np.isin(tokens, self.tokens)
        counts[is_skewed] = self.counts[np.searchsorted(self.tokens, tokens[is_skewed])]
        return counts


class PrefixJoin:
    """Generate candidate pairs from checkpointed `sets`.

    The input must have `set_id`, `size`, `bits_low`, `bits_high` and a binary `prefix`. Each pair has a `later` and an
    `earlier` set id, and `is_candidate` is true if it passes every filter.
    """

    def __init__(
        self, sets: DataFrame, threshold: Fraction, shard_entries: int = SHARD_ENTRIES
    ):
        self._sets = sets.select("set_id", "size", "bits_low", "bits_high", "prefix")
        self._share = threshold
        estimated_entries = (
            sets.agg(F.sum(F.col("size") * float(1 - threshold) + 1)).first()[0] or 1
        )
        num_partitions = get_shuffle_partitions(sets.sparkSession)
        self._buckets = num_partitions * math.ceil(
            estimated_entries / num_partitions / _BUCKET_ENTRIES
        )
        self._shards = _estimate_skewed_tokens(sets, shard_entries)

    def shortlists(self) -> DataFrame:
        """Return a few pairs per set, avoiding a quadratic number of pairs for near-duplicate clusters.

        A set whose shortlist is incomplete has at least one `is_partial` row. That row holds either its nearest set
        by bitmap `distance` for some token, or a null `earlier` if the token is salted.
        """
        threshold = self._share
        skewed_tokens = self._shards

        def self_join_buckets(batches: Batches) -> Iterator[Columns]:
            for bucket in group_batches_by_key(batches, "bucket"):
                index = PrefixIndex(unpack_records(bucket, ENTRY_DTYPE), threshold)
                for candidates in index.candidates(index.entries):
                    yield _build_votes(
                        index.entries, *candidates.shortlist(_SHORTLIST_SIZE)
                    )

        def find_salted_sets(batches: Batches) -> Iterator[Columns]:
            for entries in map(_build_prefix_entries, batches):
                yield {
                    "later": np.unique(
                        entries["set_id"][skewed_tokens.of(entries["token"]) > 1]
                    )
                }

        votes = map_partitions(
            repartition_by_bucket(self._to_own_shard()),
            self_join_buckets,
            _VOTES_SCHEMA,
        )
        if len(skewed_tokens.tokens):
            salted_sets = map_partitions(
                self._sets, find_salted_sets, "later long"
            ).withColumn("is_partial", F.lit(True))
            votes = votes.unionByName(salted_sets, allowMissingColumns=True)
        return _count_votes(votes)

    def all_pairs_of(self, set_ids: DataFrame) -> DataFrame:
        """Return all candidate pairs for the given sets.

        Their prefix entries are replicated to every shard and streamed against an index of the matching tokens.
        """
        threshold = self._share

        def join_buckets(batches: Batches) -> Iterator[Columns]:
            for bucket in group_batches_by_key(batches, "bucket"):
                index = PrefixIndex(np.empty(0, ENTRY_DTYPE), threshold)
                for side in group_batches_by_key(bucket, "is_probe"):
                    first_batch = next(side)
                    if not first_batch["is_probe"][0].as_py():
                        index = PrefixIndex(
                            unpack_records(chain([first_batch], side), ENTRY_DTYPE),
                            threshold,
                        )
                        continue
                    for probes in (
                        unpack_records([batch], ENTRY_DTYPE)
                        for batch in chain([first_batch], side)
                    ):
                        for candidates in index.candidates(probes):
                            yield _build_votes(
                                probes,
                                candidates,
                                np.zeros(len(candidates.probe), bool),
                            )

        def extract_tokens(batches: Batches) -> Iterator[Columns]:
            for entries in map(_build_prefix_entries, batches):
                yield {"token": np.unique(entries["token"])}

        probe_sets = checkpoint_step(bloom_filter_join(self._sets, set_ids, "set_id"))
        token_filter = BloomFilter(
            map_partitions(probe_sets, extract_tokens, "token long"), F.col("token")
        ).for_tasks()
        build_side = self._to_own_shard(token_filter).withColumn("is_probe", F.lit(0))
        join_input = build_side.union(
            self._to_every_shard(probe_sets).withColumn("is_probe", F.lit(1))
        )
        return _count_votes(
            map_partitions(
                repartition_by_bucket(join_input, "is_probe"),
                join_buckets,
                _VOTES_SCHEMA,
            )
        )

    def _to_own_shard(
        self, token_filter: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> DataFrame:
        skewed_tokens = self._shards
        num_buckets = self._buckets

        def salt_entries(batches: Batches) -> Iterator[Columns]:
            for entries in map(_build_prefix_entries, batches):
                entries = (
                    entries[token_filter(entries["token"])] if token_filter else entries
                )
                salts = mix64(entries["set_id"].astype(np.uint64)) % skewed_tokens.of(
                    entries["token"]
                ).view(np.uint64)
                yield _salt_and_pack_entries(entries, salts, num_buckets)

        return map_partitions(self._sets, salt_entries, PACKED_RECORDS_SCHEMA)

    def _to_every_shard(self, sets: DataFrame) -> DataFrame:
        skewed_tokens = self._shards
        num_buckets = self._buckets

        def replicate_entries(batches: Batches) -> Iterator[Columns]:
            for entries in map(_build_prefix_entries, batches):
                shard_counts = skewed_tokens.of(entries["token"])
                for batch in batch_slices(shard_counts, _BUCKET_ENTRIES):
                    replicas = Ragged.of_sizes(
                        np.repeat(entries[batch], shard_counts[batch]),
                        shard_counts[batch],
                    )
                    yield _salt_and_pack_entries(
                        replicas.values, replicas.places().view(np.uint64), num_buckets
                    )

        return map_partitions(sets, replicate_entries, PACKED_RECORDS_SCHEMA)


def _build_prefix_entries(sets: pa.RecordBatch) -> np.ndarray:
    prefixes = Ragged.from_binary(sets["prefix"], ENTRY_DTYPE["token"])
    entries = np.empty(len(prefixes.values), ENTRY_DTYPE)
    entries["token"], entries["place"] = prefixes.values, prefixes.places()
    for name in ("set_id", "size", "bits_low", "bits_high"):
        entries[name] = np.repeat(sets[name].to_numpy(), prefixes.sizes)
    return entries


def _salt_and_pack_entries(
    entries: np.ndarray, salts: np.ndarray, num_buckets: int
) -> Columns:
    """Salt each token in place and pack the entries into buckets by salted token. Salt 0 leaves a token unchanged."""
    entries["token"] ^= mix64(salts).astype(np.uint32)
    return pack_records(
        entries, mix64(entries["token"].astype(np.uint64)) % num_buckets
    )


def _estimate_skewed_tokens(sets: DataFrame, shard_entries: int) -> _SkewedTokens:
    """Estimate from a sample which tokens need salting. Estimation errors affect load balance, not the result."""
    fraction = min(1.0, _SAMPLES_PER_SHARD / shard_entries)
    token_expr = "explode(transform(sequence(1, length(prefix), 4), byte -> substring(prefix, byte, 4))) AS token"
    token_counts = (
        sets.sample(fraction, seed=0).selectExpr(token_expr).groupBy("token").count()
    )
    shard_counts = token_counts.select(
        "token", F.ceil(F.col("count") / fraction / shard_entries).alias("shards")
    )
    skewed_rows = (
        shard_counts.where("shards > 1")
        .orderBy(F.desc("shards"))
        .limit(_MAX_SHARDED_TOKENS)
        .collect()
    )
    tokens = np.frombuffer(
        b"".join(row.token for row in skewed_rows), ENTRY_DTYPE["token"]
    )
    order = np.argsort(tokens)
    return _SkewedTokens(
        tokens[order], np.array([row.shards for row in skewed_rows], np.int64)[order]
    )


def _build_votes(
    probes: np.ndarray, candidates: Candidates, is_partial: np.ndarray
) -> Columns:
    return candidates._asdict() | {
        "later": probes["set_id"][candidates.probe],
        "is_partial": is_partial,
    }


def _count_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy("later", "earlier").agg(
        (F.count("*") >= F.max("votes_needed")).alias("is_candidate"),
        F.min("distance").alias("distance"),
        F.max("is_partial").alias("is_partial"),
    )
