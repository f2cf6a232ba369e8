"""Exact and approximate quantiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlab.functions.cleaning import quoted
from loamlab.operators.aggregates import summarise
from loamlab.operators.blocks import BLOCK_COLUMN, WHOLE_GROUP, BlockPartitioner


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    partitioner: BlockPartitioner | None = None,
) -> DataFrame:
    """Return the non-null count `n` and one column per named quantile for each group. All-null groups are omitted.

    Quantile p lies at position (n - 1) * p among the sorted values, interpolated linearly (type 7
    of Hyndman and Fan, 1996). Spark's `percentile` holds a whole group in memory, so it is only used for
    small groups. `df` is scanned several times; pass a `partitioner` ordered by `value` to reduce the scans.
    """
    values = _values(df, by, value)
    partitioner = (
        replace(partitioner, order_by="_value")
        if partitioner
        else BlockPartitioner.of(values, by, "_value")
    )
    if not partitioner.any_cut:
        return _aggregate_quantiles(values, by, quantiles, "percentile(_value, {})")
    values = partitioner.assign(values)
    is_small = F.col(BLOCK_COLUMN) == WHOLE_GROUP
    small_group_quantiles = _aggregate_quantiles(
        values.where(is_small), by, quantiles, "percentile(_value, {})"
    )
    return small_group_quantiles.unionByName(
        _blockwise_quantiles(values.where(~is_small), by, quantiles)
    )


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass with a mergeable sketch, to within `rank_error * n` ranks."""
    agg_template = f"percentile_approx(_value, {{}}, {round(1 / rank_error)})"
    return _aggregate_quantiles(_values(df, by, value), by, quantiles, agg_template)


def _values(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return df.selectExpr(*map(quoted, by), f"double({quoted(value)}) AS _value").where(
        "_value IS NOT NULL"
    )


def _aggregate_quantiles(
    values: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    agg_template: str,
) -> DataFrame:
    probabilities = f"array({', '.join(f'{p}D' for p in quantiles.values())})"
    aggregated = summarise(
        values, by, n="count(*)", _found=agg_template.format(probabilities)
    )
    quantile_exprs = [
        f"_found[{index}] AS {quoted(name)}" for index, name in enumerate(quantiles)
    ]
    return aggregated.selectExpr(*map(quoted, by), "n", *quantile_exprs)


def _blockwise_quantiles(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles by counting rows per block and sorting only the blocks that contain a target rank."""
    positions = {name: f"((n - 1) * {p}D)" for name, p in quantiles.items()}
    ranks = [
        f"{round_fn}{position}"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]

    def contains_rank(rank: str) -> str:
        return f"(_upto - _rows <= {rank} AND {rank} < _upto)"

    def interpolate(position: str) -> str:
        low, high = (
            f"max(IF({contains_rank(round_fn + position)}, _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({position} - floor{position}) * ({high} - {low})"

    group_window = Window.partitionBy(*map(quoted, by))
    target_blocks = (
        summarise(values, [*by, BLOCK_COLUMN], _rows="count(*)")
        .withColumns(
            {
                "n": F.sum("_rows").over(group_window),
                "_upto": F.sum("_rows").over(group_window.orderBy(BLOCK_COLUMN)),
            }
        )
        .where(" OR ".join(map(contains_rank, ranks)))
        .selectExpr(BLOCK_COLUMN, "n", "_upto - _rows AS _before")
    )
    # Pre-aggregate duplicate values, since they cannot be split across blocks.
    value_counts = summarise(
        values.join(F.broadcast(target_blocks), BLOCK_COLUMN),
        [*by, BLOCK_COLUMN, "n", "_before", "_value"],
        _rows="count(*)",
    )
    block_window = Window.partitionBy(BLOCK_COLUMN).orderBy("_value")
    ranked = value_counts.withColumn(
        "_upto", F.col("_before") + F.sum("_rows").over(block_window)
    )
    return summarise(
        ranked,
        [*by, "n"],
        **{name: interpolate(position) for name, position in positions.items()},
    )
