"""Partition rows into shards of similar byte size, using the leaves of a k-d tree over their metadata (Bentley, 1975).

The tree is built level by level. The exact weighted medians for a level are found together by iteratively refining
histograms, so building the tree only scans and aggregates a narrow table, without sorting or shuffling its rows. Only
the histograms are collected to the driver, and their size depends only on the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loamlab.functions.cleaning import finite
from loamlab.functions.constants import constant
from loamlab.llm.steps import number_rows, checkpoint_step

MAX_SHARDS = 1 << 17
GROUP_SHARE = 0.02
_HISTOGRAM_BINS = 1 << 14
_VALUE_STEPS = (1 << 30) - 1
_TIE_BITS = 32


class _Search(NamedTuple):
    """Search state for a node's median, which lies in [`low`, `high`] on `axis`, at weight `wanted` from `low`."""

    axis: int
    low: int
    high: int
    wanted: float


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    size: str = "size",
    id_col: str = "doc_id",
    group: str | None = None,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position within the shard) columns, replacing any with those names.

    Specify either the number of `shards` or the `target_bytes` per shard. Each node is split on the numeric dimension
    with the widest range relative to the whole table (the first on ties), until its total `size` is that of one shard.
    Slots are contiguous and ordered by a hash of `id_col`. All columns are carried through, so pass metadata, not text.

    Rows with the same dimensions and `group` stay in one shard, unless their total size exceeds both the largest row
    and 2% of a shard, in which case they are split to keep shards balanced. A null or non-finite dimension is treated
    as that dimension's minimum, and a null or negative size as 0. Duplicate rows each get a slot, null ids are treated
    like any other id, and some shards are empty if there are fewer rows than shards.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("Give either shards or target_bytes.")
    rows = checkpoint_step(
        df.drop("shard", "slot").select(
            F.struct("*").alias("row"),
            F.col(id_col).alias("identity"),
            F.xxhash64(group or id_col).alias("group"),
            F.greatest(F.col(size).cast("long"), F.lit(0)).alias("weight"),
            F.array(*[finite(F.col(name).cast("double")) for name in dimensions]).alias(
                "point"
            ),
        )
    )
    stats = rows.agg(
        *_bounds_aggregates(len(dimensions)), F.max("weight").alias("heaviest")
    ).first()
    total_bytes = stats.weight or 0
    shards = max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_SHARDS}, not {shards}."
        )

    points = checkpoint_step(
        _quantize_coordinates(
            rows, stats, max(stats.heaviest or 0, GROUP_SHARE * total_bytes / shards)
        )
    )
    # A node's id is the first shard in its subtree. `nodes` maps each id to the subtree's shard count.
    points, nodes = points.withColumn("shard", F.lit(0)), {0: shards}
    while nodes := {node: count for node, count in nodes.items() if count > 1}:
        splits = _weighted_medians(points, _widest_axes(points, nodes, len(dimensions)))
        points = _assign_child_nodes(points, splits, nodes)
        nodes = {
            child: child_shards
            for node, count in nodes.items()
            for child, child_shards in (
                (node, count // 2),
                (node + count // 2, count - count // 2),
            )
        }
    leaves = checkpoint_step(points.select("row", "identity", "shard"))
    return number_rows(leaves, "shard", ["identity"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, id_col: str = "doc_id"
) -> None:
    """Write `docs` as Parquet to a new `path`, partitioned by shard and sorted by slot.

    `assignments` is the output of `assign_shards`. Large shards are written by multiple tasks. Each row is written
    once: rows with the same id all use its lowest (shard, slot), and unassigned rows go to the null partition.
    """
    first_slots = assignments.groupBy(F.col(id_col).alias("placed")).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    rows = docs.drop("shard", "slot").select(
        F.col(id_col).alias("identity"), F.struct("*").alias("row")
    )
    sharded = rows.join(first_slots, F.expr("identity <=> placed"), "left").select(
        "row.*", "place.*"
    )
    sharded.sort("shard", "slot").write.partitionBy("shard").parquet(path)


def compute_shard_stats(
    sharded: DataFrame, dimensions: Sequence[str], size: str = "size"
) -> DataFrame:
    """Compute each shard's `n_rows`, `n_bytes` and per-dimension min/max statistics for data skipping."""
    min_max_aggs = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in dimensions
        for agg in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum(size).alias("n_bytes"), *min_max_aggs
    )


def _bounds_aggregates(num_axes: int) -> list[Column]:
    return [
        F.array(*[F.min(F.col("point")[axis]) for axis in range(num_axes)]).alias(
            "lows"
        ),
        F.array(*[F.max(F.col("point")[axis]) for axis in range(num_axes)]).alias(
            "highs"
        ),
        F.sum("weight").alias("weight"),
    ]


def _quantize_coordinates(
    df: DataFrame, stats: Row, max_group_weight: float
) -> DataFrame:
    """Encode each coordinate as an integer: its min-max scaled value in the high bits, then a tie-breaking hash."""
    # Each oversized group exceeds 2% of a shard, so there are at most 50 per shard to broadcast.
    oversized = (
        df.groupBy("group")
        .agg((F.sum("weight") > max_group_weight).alias("is_heavy"))
        .where("is_heavy")
    )
    flagged = df.join(F.broadcast(oversized), "group", "left")
    tiebreaker = F.shiftrightunsigned(
        F.xxhash64("group", F.when(F.col("is_heavy"), F.col("identity"))),
        64 - _TIE_BITS,
    )

    def quantize(axis: int, low: float | None, high: float | None) -> Column:
        # Halve the values before subtracting, since the difference of two doubles can overflow.
        scaled = F.try_divide(
            F.col("point")[axis] / 2 - (low or 0) / 2,
            F.lit((high or 0) / 2 - (low or 0) / 2),
        )
        return (
            F.shiftleft(
                F.floor(F.coalesce(scaled, F.lit(0.0)) * _VALUE_STEPS), _TIE_BITS
            )
            + tiebreaker
        )

    axis_bounds = enumerate(zip(stats.lows, stats.highs, strict=True))
    return flagged.withColumn(
        "point",
        F.array(*[quantize(axis, low, high) for axis, (low, high) in axis_bounds]),
    )


def _lookup_by_node(entries: Mapping[int, dict], fields: str) -> Column:
    """Look up the entry for each row's node, returning null if there is none."""
    lookup = [entries.get(node) for node in range(max(entries, default=0) + 1)]
    return F.get(constant(lookup, f"array<struct<{fields}>>"), F.col("shard"))


def _widest_axes(
    points: DataFrame, nodes: Mapping[int, int], num_axes: int
) -> dict[int, _Search]:
    searches = {}
    for bbox in points.groupBy("shard").agg(*_bounds_aggregates(num_axes)).collect():
        if count := nodes.get(bbox.shard):
            widths = [
                (high >> _TIE_BITS) - (low >> _TIE_BITS)
                for low, high in zip(bbox.lows, bbox.highs, strict=True)
            ]
            axis = widths.index(max(widths))
            searches[bbox.shard] = _Search(
                axis,
                bbox.lows[axis],
                bbox.highs[axis],
                bbox.weight * (count // 2) / count,
            )
    return searches


def _weighted_medians(
    points: DataFrame, searches: Mapping[int, _Search]
) -> dict[int, tuple[int, int]]:
    """Return each node's split axis and the inclusive upper bound of its left child."""
    splits = {}
    while searches:
        next_searches = {}
        for node, bins in groupby(
            sorted(_histograms(points, searches).collect()), lambda row: row.shard
        ):
            axis = searches[node].axis
            remaining_weight = searches[node].wanted
            for _, low, high, weight in bins:
                if remaining_weight <= weight:
                    break
                remaining_weight -= weight
            if low < high:
                next_searches[node] = _Search(axis, low, high, remaining_weight)
            else:
                splits[node] = axis, low if 2 * remaining_weight >= weight else low - 1
        searches = next_searches
    return splits


def _histograms(points: DataFrame, searches: Mapping[int, _Search]) -> DataFrame:
    """Split each search range into bins and return each bin's total weight and min/max coordinates."""
    entries = {node: search._asdict() for node, search in searches.items()}
    num_bins = max(_HISTOGRAM_BINS // len(searches), 8)
    return (
        points.withColumn(
            "search", _lookup_by_node(entries, "axis: int, low: long, high: long")
        )
        .withColumn("value", F.expr("point[search.axis]"))
        .where("value BETWEEN search.low AND search.high")
        .groupBy(
            "shard",
            F.expr(
                f"(value - search.low) DIV ((search.high - search.low) DIV {num_bins} + 1)"
            ),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("weight"),
        )
        .select("shard", "low", "high", "weight")
    )


def _assign_child_nodes(
    points: DataFrame, splits: Mapping[int, tuple[int, int]], nodes: Mapping[int, int]
) -> DataFrame:
    entries = {
        node: {"axis": axis, "last": bound, "step": nodes[node] // 2}
        for node, (axis, bound) in splits.items()
    }
    split = _lookup_by_node(entries, "axis: int, last: long, step: int")
    # The explode blocks predicate pushdown, which would inline every ancestor level's expression into later filters.
    child = F.explode(
        F.array(F.expr("shard + IF(point[cut.axis] > cut.last, cut.step, 0)"))
    )
    return points.withColumn("cut", split).select(
        "row", "identity", "weight", "point", child.alias("shard")
    )
