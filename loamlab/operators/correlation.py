"""Pearson and Spearman correlations between columns, with pairwise deletion of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import quoted
from loamlab.operators.aggregates import summarise
from loamlab.operators.blocks import BlockPartitioner
from loamlab.operators.joins import join_skewed_left
from loamlab.session import materialize

# Values are rounded to nine decimals for ranking, so that floating-point noise does not break ties.
_RANK_PRECISION = 1e9


def column_correlations(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], min_rows: int = 3
) -> DataFrame:
    """Return `n`, `pearson` and `spearman` per group and column pair, using rows where both are non-null.

    Ranks differ between pairs because each pair uses a different subset of rows. Each column is still
    sorted only once: a running count per paired column over its sorted values gives all its ranks.
    """
    keys = [quoted(name) for name in by]
    values_expr = f"array({', '.join(map(quoted, columns))}) AS _values"
    non_null_mask = " + ".join(
        f"IF({quoted(name)} IS NULL, 0, {1 << bit}L)"
        for bit, name in enumerate(columns)
    )
    indexed_df = materialize(
        df.selectExpr(
            *keys,
            "monotonically_increasing_id() AS _row",
            values_expr,
            f"{non_null_mask} AS _present",
        )
    )
    unpivoted_df = (
        indexed_df.selectExpr(
            *keys, "_row", "_present", "posexplode(_values) AS (_column, _value)"
        )
        .where("_value IS NOT NULL")
        .withColumn("_level", F.rint(F.col("_value") * _RANK_PRECISION))
    )
    ranks_df = _pairwise_ranks(unpivoted_df, by, len(columns))
    ranked_df = join_skewed_left(
        unpivoted_df, ranks_df.hint("merge"), [*by, "_column", "_level"], match_nulls=by
    )
    # A row has at most one cell per column, so the number of pairs per row is bounded.
    row_cells_df = summarise(
        ranked_df, [*by, "_row"], _cells="collect_list(struct(_column, _value, _ranks))"
    )
    exploded_df = row_cells_df.selectExpr("*", "explode(_cells) AS _x").selectExpr(
        "*", "explode(_cells) AS _y"
    )
    pairs_df = exploded_df.where("_x._column < _y._column").selectExpr(
        *keys,
        "_x._column AS _first",
        "_y._column AS _second",
        "_x._value AS x",
        "_y._value AS y",
        "_x._ranks[_y._column] AS x_rank",
        "_y._ranks[_x._column] AS y_rank",
    )
    correlations_df = summarise(
        pairs_df,
        [*by, "_first", "_second"],
        n="count(*)",
        pearson=_correlation_expr("x", "y", min_rows),
        spearman=_correlation_expr("x_rank", "y_rank", min_rows),
    )
    column_names = F.lit(list(columns))
    property_x = F.get(column_names, "_first").alias("property_x")
    property_y = F.get(column_names, "_second").alias("property_y")
    return correlations_df.select(
        *keys, property_x, property_y, "n", "pearson", "spearman"
    )


def _pairwise_ranks(
    unpivoted_df: DataFrame, by: Sequence[str], num_columns: int
) -> DataFrame:
    """Return the average rank of each distinct column value among the rows where each other column is non-null."""
    partition_keys = [*by, "_column"]
    tie_count_exprs = {
        f"_tied_{bit}": f"sum(bit_get(_present, {bit}))" for bit in range(num_columns)
    }
    partitioner = BlockPartitioner.of(unpivoted_df, partition_keys, "_level")
    tie_counts_df = partitioner.assign(
        summarise(unpivoted_df, [*partition_keys, "_level"], **tie_count_exprs)
    )
    running_counts_df = partitioner.accumulate(
        tie_counts_df, {f"_upto_{bit}": f"_tied_{bit}" for bit in range(num_columns)}
    )
    ranks_sql = ", ".join(
        f"_upto_{bit} - (_tied_{bit} - 1) / 2" for bit in range(num_columns)
    )
    return running_counts_df.selectExpr(
        *map(quoted, partition_keys), "_level", f"array({ranks_sql}) AS _ranks"
    )


def _correlation_expr(x: str, y: str, min_rows: int) -> str:
    # Spark's built-in corr() raises an error on a constant column.
    is_defined = (
        f"count(*) >= {min_rows} AND min({x}) < max({x}) AND min({y}) < max({y})"
    )
    return f"IF({is_defined}, try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y}))), NULL)"
