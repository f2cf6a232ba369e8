"""Percentile bootstrap confidence intervals for group means.

Each group's values are hash-partitioned into strata of several thousand rows, which cover consecutive
index ranges. A resample is n draws from all n indices. The draw count per stratum is derived from a
seed shared by the whole group, so every task computes its part of the same multinomial, samples that
many of its values, and shuffles only their sum. This is the standard bootstrap for any group size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlab.functions.cleaning import quoted
from loamlab.operators.aggregates import summarise
from loamlab.operators.blocks import BlockPartitioner
from loamlab.operators.joins import inner_join, left_join
from loamlab.session import materialize, pickle_by_value, get_shuffle_partitions

_DRAW_BATCH_SIZE = 1 << 16


def bootstrap_mean_intervals(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    row_id: str,
    *,
    resamples: int = 5_000,
    confidence: float = 0.95,
    min_values: int = 10,
    stratum_rows: int = 16_384,
) -> DataFrame:
    """Return `n`, `mean`, `ci_low` and `ci_high` per group. The interval is null if `n` < `min_values`.

    `row_id` must be unique within a group. Sampling depends only on the data, not on its partitioning,
    so the intervals are deterministic across reruns and task retries.
    """

    def resample_strata(metadata: pa.Array, values: pa.Array) -> pa.Array:
        strata = zip(metadata.to_pylist(), values, strict=True)
        sums = [
            _resampled_sums(stratum.values.to_numpy(), resamples, **params)
            for params, stratum in strata
        ]
        return pa.array(sums, pa.list_(pa.float64()))

    keys = [quoted(name) for name in by]
    stratum_keys = [*by, "n", "_stratum"]
    values_df = df.selectExpr(
        *keys,
        f"xxhash64({quoted(row_id)}) AS _hash",
        f"double({quoted(value)}) AS _value",
    )
    values_df = materialize(values_df.where("_value IS NOT NULL"))
    group_stats_df = materialize(
        summarise(values_df, by, n="count(*)", mean="avg(_value)")
    )

    partitioner = BlockPartitioner.of(values_df, by, "_hash")
    stratified_df = inner_join(
        partitioner.assign(values_df),
        partitioner.replicate(group_stats_df.where(f"n >= {min_values}")),
        partitioner.keys,
    )
    stratified_df = stratified_df.withColumn(
        "_stratum", F.expr(f"pmod(_hash, ceil(n / {stratum_rows}))")
    )
    end_offset = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_stratum"))
    offsets_df = summarise(stratified_df, stratum_keys, _rows="count(*)").withColumn(
        "start", end_offset - F.col("_rows")
    )
    strata_df = inner_join(
        summarise(
            stratified_df, stratum_keys, _values="sort_array(collect_list(_value))"
        ),
        offsets_df,
        stratum_keys,
    )
    # Repartition explicitly: the strata are small in bytes, so Spark would otherwise coalesce them into one task.
    strata_df = strata_df.repartition(get_shuffle_partitions(df.sparkSession))
    stratum_metadata = F.struct(F.xxhash64(*keys).alias("seed"), "n", "start")
    sums = F.arrow_udf(pickle_by_value(resample_strata), "array<double>")(
        stratum_metadata, "_values"
    )
    partial_sums_df = strata_df.select(
        *keys, "n", F.posexplode_outer(sums).alias("_resample", "_sum")
    )
    means_df = summarise(partial_sums_df, [*by, "_resample"], _mean="sum(_sum / n)")
    intervals_df = summarise(
        means_df,
        by,
        _ends=f"percentile(_mean, array({(1 - confidence) / 2}D, {(1 + confidence) / 2}D))",
    )
    return left_join(group_stats_df, intervals_df, by).selectExpr(
        *keys, "n", "mean", "_ends[0] AS ci_low", "_ends[1] AS ci_high"
    )


def _resampled_sums(
    values: np.ndarray, resamples: int, seed: int, n: int, start: int
) -> np.ndarray:
    """Return each resample's sum of draws from `values`, the stratum at offset `start` in its group."""
    seed %= 2**64
    counts = _draws_before(start + len(values), n, resamples, seed) - _draws_before(
        start, n, resamples, seed
    )
    rng = np.random.default_rng([seed, start])
    batch_size = max(_DRAW_BATCH_SIZE // len(values), 1)
    sums = []
    for batch_counts in np.split(counts, range(batch_size, resamples, batch_size)):
        draws = np.append(
            values.take(rng.integers(len(values), size=batch_counts.sum())), 0
        )
        sums.append(
            np.add.reduceat(draws, np.cumsum(batch_counts) - batch_counts)
            * (batch_counts > 0)
        )
    return np.concatenate(sums)


def _draws_before(offset: int, n: int, resamples: int, seed: int) -> np.ndarray:
    """Count how many of each resample's n draws have an index below `offset`.

    The index range is bisected repeatedly. Each subrange splits its draws using its own deterministic
    seed, so counts are consistent across tasks.
    """
    count_before = np.zeros(resamples, np.int64)
    count_in_range = np.full(resamples, n)
    low = 0
    high = n
    while low < offset < high:
        middle = (low + high) // 2
        left_count = np.random.default_rng([seed, low, high]).binomial(
            count_in_range, (middle - low) / (high - low)
        )
        if offset < middle:
            count_in_range, high = left_count, middle
        else:
            count_before = count_before + left_count
            count_in_range = count_in_range - left_count
            low = middle
    return count_before + count_in_range * (offset == high)
