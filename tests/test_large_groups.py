"""Running sums and quantiles must not depend on whether, or where, a group is split into blocks."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loamlab.operators.blocks import BLOCK_COLUMN, BlockPartitioner, running_sum
from loamlab.operators.plot_data import (
    flag_box_outliers,
    box_stats,
    error_bar_series,
    facet_points,
)
from loamlab.operators.quantiles import exact_quantiles
from tests.helpers import assert_same_rows, collect_rows, table


@pytest.fixture
def skewed(spark):
    """Skewed data: many small groups and two large ones (one with a null key, one with 300 tied values)."""
    rng = np.random.default_rng(1)
    rows = [
        ("big", float(t), float(rng.integers(9)))
        for t in [*rng.normal(size=700), *[0.25] * 300]
    ]
    rows += [
        (None, float(t), None if t % 7 == 0 else 0.1) for t in rng.permutation(400)
    ]
    rows += [(f"small {i % 50}", float(i), 1.0) for i in range(120)] + [
        ("big", None, 2.0),
        ("void", None, None),
    ]
    return table(spark, "g string, t double, v double", *rows)


def test_only_large_groups_are_split(skewed, tiny_blocks):
    partitioner = BlockPartitioner.of(skewed, ["g"], "t")
    block_sizes = (
        partitioner.assign(skewed)
        .groupBy(partitioner.keys)
        .agg(F.count_distinct("t").alias("n"))
        .collect()
    )
    assert max(row.n for row in block_sizes) <= 32
    assert {row.g for row in block_sizes if row[BLOCK_COLUMN] >= 0} == {"big", None}


def test_join_to_replicated_lookup_preserves_row_count(skewed, tiny_blocks):
    partitioner = BlockPartitioner.of(skewed, ["g"], "t")
    non_null_df = skewed.where("g IS NOT NULL")
    lookup_df = partitioner.replicate(non_null_df.select("g").distinct())
    assert (
        partitioner.assign(non_null_df).join(lookup_df, partitioner.keys).count()
        == non_null_df.count()
    )


def test_running_sum_matches_window_sum(skewed, tiny_blocks):
    window_sum = F.sum(F.coalesce("v", F.lit(0))).over(
        Window.partitionBy("g").orderBy("t")
    )
    assert_same_rows(
        running_sum(skewed, ["g"], "t", total="v"),
        skewed.withColumn("total", window_sum),
    )


def test_totals_and_lag_values_carry_across_block_boundaries(skewed, tiny_blocks):
    df = skewed.where("g IS NULL")
    partitioner = BlockPartitioner.of(df, ["g"], "t")
    rows = (
        partitioner.accumulate(
            partitioner.assign(df), {"sum": "v"}, {"all": "sum"}, "before"
        )
        .orderBy("t")
        .collect()
    )
    sums = [row.sum for row in rows]
    assert [row.before for row in rows] == [None, *range(399)]
    assert sums == sorted(sums)
    assert {row.all for row in rows} == {sums[-1]}


def test_exact_quantiles_match_numpy(skewed, tiny_blocks):
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    groups = {}
    for group, value, _ in collect_rows(skewed.where("t IS NOT NULL")):
        groups.setdefault(group, []).append(value)
    expected = [
        (group, len(values), *np.quantile(values, list(probs.values())))
        for group, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(skewed, ["g"], "t", probs), expected)


def test_box_stats_match_hand_computed_values(spark):
    df = table(
        spark,
        "g int, y double",
        *[(1, y) for y in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None)],
    )
    assert_same_rows(box_stats(df, ["g"], "y"), [(1, 6, 1.0, 2.25, 3.5, 4.75, 5.0, 1)])
    assert_same_rows(
        flag_box_outliers(df, ["g"], "y").where("is_outlier").select("y"), [(100.0,)]
    )


def test_whiskers_stay_outside_the_box_and_fences_are_inclusive(spark):
    rows = [(1, y) for y in (0.0, 0.0, 0.0, 100.0)] + [
        (2, y) for y in (0.1, 0.1, 0.2, 0.3, 0.6)
    ]
    stats_df = box_stats(table(spark, "g int, y double", *rows), ["g"], "y")
    assert_same_rows(
        stats_df.select("g", "whisker_high", "n_outliers"), [(1, 25.0, 1), (2, 0.6, 0)]
    )


def test_axis_ranges_ignore_incomplete_points(spark):
    df = table(
        spark,
        "h string, x double, y double",
        ("a", 1.0, 5.0),
        ("a", 2.0, 3.0),
        ("a", 9.0, None),
    )
    ranges_df = facet_points(df, "x", "y", "h", {"a": "Top"}).drop("x", "y")
    assert_same_rows(ranges_df, [("a", 1.0, 2.0, 3.0, 5.0, "Top")] * 2)


def test_error_bars(spark):
    df = table(
        spark,
        "s int, day double, m double, se double",
        (1, 10.0, 0.1 + 0.2, 0.3),
        (1, 2.0, 1.0, None),
    )
    bars = collect_rows(
        error_bar_series(df, ["s"], "day", {"m": "se"})
        .orderBy("day")
        .select("point_no", "ymin")
    )
    assert bars == [(1, None), (2, 0.0)]
