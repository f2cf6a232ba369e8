"""Ordered window operations over skewed groups that may be too large for a single task.

A window processes each group in one task, so a hot key, such as the standing control jar or the most
common soil order, could run for days. Instead, large groups are range-partitioned into blocks, each
with its own window, and a table with one row per block carries totals across block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamlab.functions.cleaning import as_column, quoted
from loamlab.functions.constants import constant
from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import select_columns
from loamlab.operators.joins import left_join
from loamlab.session import create_local_df

BLOCK_COLUMN = "_block"
WHOLE_GROUP = -1
"""The block id of rows whose group is not split. All other block ids are unique across groups."""

BLOCK_ROWS_SETTING = "spark.loamlab.blockRows"
_DEFAULT_BLOCK_ROWS = 100_000
# Block size grows to keep the block count within this limit, which bounds the sample and broadcast sizes.
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class BlockPartitioner:
    """Range-partitions large groups into blocks. Block boundaries affect only parallelism, not results."""

    by: Sequence[str]
    order_by: str
    starts: Sequence = ()
    """The lower bound of each block, concatenated across groups and indexed by block id."""
    large_groups: DataFrame | None = None
    """The `by` columns of each split group, with its `_first_block` and `_last_block`."""

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], order_by: str) -> BlockPartitioner:
        """Compute block boundaries from a row count and a small sample. `df` should be cheap to scan."""
        n_rows = df.count()
        target_rows = int(
            df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS))
        )
        block_rows = max(target_rows, math.ceil(n_rows / _MAX_BLOCKS))
        if n_rows < 2 * block_rows:
            return cls(by, order_by)

        step = min(_SAMPLES_PER_BLOCK, block_rows)
        sample_df = select_columns(df, *by, order_by).sample(step / block_rows, seed=0)
        boundaries_df = (
            summarise(
                sample_df, by, _seen=f"sort_array(collect_list({quoted(order_by)}))"
            )
            .where(f"size(_seen) >= {2 * step}")
            .withColumn(
                "_seen",
                F.expr(f"array_distinct(filter(_seen, (value, i) -> i % {step} = 0))"),
            )
        )
        starts, groups = [], []
        for *key, group_starts in boundaries_df.collect():
            groups.append((*key, len(starts), len(starts) + len(group_starts) - 1))
            starts += group_starts
        if not groups:
            return cls(by, order_by)
        schema = (
            StructType(boundaries_df.schema.fields[:-1])
            .add("_first_block", "integer")
            .add("_last_block", "integer")
        )
        return cls(
            by, order_by, starts, create_local_df(df.sparkSession, groups, schema)
        )

    @property
    def any_cut(self) -> bool:
        """Whether any group is split. If not, no block column is added and ordinary windows are used."""
        return self.large_groups is not None

    @property
    def keys(self) -> list[str]:
        """The columns to join, group or partition by in place of `by`."""
        return [*self.by, BLOCK_COLUMN] if self.any_cut else list(self.by)

    @property
    def window(self) -> WindowSpec:
        """A window over one block."""
        return Window.partitionBy(*map(quoted, self.keys))

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a block id by binary search over the lower bounds of its group's blocks."""
        if not self.any_cut:
            return df
        starts = constant(self.starts, f"array<{dict(df.dtypes)[self.order_by]}>")
        value = as_column(self.order_by)
        steps = F.lit(
            [2**power for power in reversed(range(len(self.starts).bit_length()))]
        )

        def advance_search(block: Column, step: Column) -> Column:
            candidate = block + step
            return F.when(
                (candidate <= F.col("_last_block"))
                & (F.get(starts, candidate) <= value),
                candidate,
            ).otherwise(block)

        block_id = F.aggregate(steps, F.col("_first_block"), advance_search)
        return self._with_block(
            df,
            F.coalesce(
                F.when(F.isnotnull("_first_block"), block_id), F.lit(WHOLE_GROUP)
            ),
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate group-level rows once per block to avoid skew when joining on `keys`."""
        if not self.any_cut:
            return df
        block_ids = F.coalesce(
            F.sequence("_first_block", "_last_block"), F.lit([WHOLE_GROUP])
        )
        return self._with_block(df, F.explode(block_ids))

    def accumulate(
        self,
        df: DataFrame,
        running: Mapping[str, str],
        totals: Mapping[str, str] | None = None,
        previous: str | None = None,
    ) -> DataFrame:
        """Add running sums over entire groups. Rows must already be assigned to blocks.

        `running` maps each output column to the column it sums; nulls count as 0, and rows that tie on
        `order_by` get the same sum. `totals` maps additional output columns to the running sum whose
        final value they hold. `previous` names an output column for the lagged `order_by` value.
        """
        totals = totals or {}
        order_col = quoted(self.order_by)
        running_window = self.window.orderBy(order_col)
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            name: F.expr(f"sum(coalesce({quoted(source_col)}, 0))")
            for name, source_col in running.items()
        }
        block_exprs = {
            name: sum_expr.over(running_window) for name, sum_expr in sums.items()
        }
        block_exprs |= {
            name: sums[running_col].over(full_window)
            for name, running_col in totals.items()
        }
        if previous:
            block_exprs[previous] = F.lag(order_col).over(running_window)
        df = df.withColumns(block_exprs)
        return (
            self._carry_over(df, list(running), totals, previous)
            if self.any_cut
            else df
        )

    def _carry_over(
        self,
        df: DataFrame,
        running: Sequence[str],
        totals: Mapping[str, str],
        previous: str | None,
    ) -> DataFrame:
        # Use each block's last running value instead of recomputing its sum, so sums stay exactly monotonic.
        order_col = quoted(self.order_by)
        last_sums = {
            name: f"coalesce(max_by({quoted(name)}, {order_col}), max({quoted(name)}))"
            for name in running
        }
        block_totals = summarise(
            df.where(f"{BLOCK_COLUMN} != {WHOLE_GROUP}"),
            self.keys,
            _end=f"max({order_col})",
            **last_sums,
        )
        group_window = Window.partitionBy(*map(quoted, self.by)).orderBy(BLOCK_COLUMN)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        # Per column: the carry-over from other blocks, and the SQL template that merges it with the block-local value.
        merge_rules = {
            name: (
                F.sum(quoted(name)).over(preceding_window),
                "coalesce({carried}, 0) + {own}",
            )
            for name in running
        }
        merge_rules |= {
            name: (
                F.sum(quoted(running_col)).over(full_window),
                "coalesce({carried}, {own})",
            )
            for name, running_col in totals.items()
        }
        if previous:
            merge_rules[previous] = (
                F.lag("_end").over(group_window),
                "coalesce({own}, {carried})",
            )

        carry_df = block_totals.select(
            BLOCK_COLUMN,
            *[
                value.alias(f"_carried_{name}")
                for name, (value, _) in merge_rules.items()
            ],
        )
        merged_exprs = {
            name: F.expr(
                template.format(own=quoted(name), carried=quoted(f"_carried_{name}"))
            )
            for name, (_, template) in merge_rules.items()
        }
        joined_df = left_join(
            df, F.broadcast(carry_df), [BLOCK_COLUMN], match_nulls=False
        )
        return joined_df.withColumns(merged_exprs).drop(*carry_df.columns[1:])

    def _with_block(self, df: DataFrame, block_id: Column) -> DataFrame:
        joined_df = left_join(df, F.broadcast(self.large_groups), self.by)
        return joined_df.withColumn(BLOCK_COLUMN, block_id).drop(
            "_first_block", "_last_block"
        )


def running_sum(
    df: DataFrame, by: Sequence[str], order_by: str, **running: str
) -> DataFrame:
    """Add named running sums within each group, splitting large groups to handle skew. Nulls count as 0."""
    partitioner = BlockPartitioner.of(df, by, order_by)
    return partitioner.accumulate(partitioner.assign(df), running).drop(BLOCK_COLUMN)
