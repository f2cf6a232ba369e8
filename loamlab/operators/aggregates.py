"""Grouped aggregations over replicates. All use partial aggregation before the shuffle, so skew adds no cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import quoted
from loamlab.operators.columns import select_columns


def summarise(df: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Return one row per group, with a column for each named SQL aggregate. Null keys form their own group."""
    agg_exprs = [F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items()]
    return df.groupBy(*map(quoted, by)).agg(*agg_exprs)


def group_mean(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], prefix: str = "mean_"
) -> DataFrame:
    """Compute group means, ignoring nulls independently in each column."""
    return summarise(
        df, by, **{prefix + name: f"avg({quoted(name)})" for name in columns}
    )


def group_mean_strict(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], prefix: str = "mean_"
) -> DataFrame:
    """Compute group means, returning null for a column if any of its values in the group is null."""
    return summarise(
        df,
        by,
        **{
            prefix + name: _strict_aggregate_sql("avg", quoted(name))
            for name in columns
        },
    )


def group_sd_se(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    replicates: int | None = None,
    skip_missing: bool = True,
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation and standard error per group.

    Returns `n_rows` and columns prefixed `n_`, `mean_`, `sd_` and `se_`. The standard error divides by
    the square root of the planned number of `replicates` if given, otherwise of the non-null count.
    With `skip_missing=False`, any null makes the group's standard deviation and standard error null.
    """
    aggregates = {"n_rows": "count(*)"}
    for name in columns:
        col_sql = quoted(name)
        stddev_sql = (
            f"stddev_samp({col_sql})"
            if skip_missing
            else _strict_aggregate_sql("stddev_samp", col_sql)
        )
        aggregates |= {
            f"n_{name}": f"count({col_sql})",
            f"mean_{name}": f"avg({col_sql})",
            f"sd_{name}": stddev_sql,
            f"se_{name}": f"try_divide({stddev_sql}, sqrt({replicates or f'count({col_sql})'}))",
        }
    return summarise(df, by, **aggregates)


def first_per_key(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, preserving nulls. Rows that tie on `order_by` must be exact duplicates."""
    return _pick_per_key(df, by, order_by, "min_by")


def last_per_key(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, preserving nulls. Rows that tie on `order_by` must be exact duplicates."""
    return _pick_per_key(df, by, order_by, "max_by")


def _pick_per_key(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregating each column separately lets Spark use a hash aggregate for numeric rows, avoiding a sort.
    sort_key = f"({', '.join(map(quoted, order_by))})"
    aggregates = {
        name: f"{agg_func}({quoted(name)}, {sort_key})"
        for name in df.columns
        if name not in by
    }
    return select_columns(summarise(df, by, **aggregates), *df.columns)


def _strict_aggregate_sql(agg_func: str, col_sql: str) -> str:
    return f"IF(count({col_sql}) = count(*), {agg_func}({col_sql}), NULL)"
