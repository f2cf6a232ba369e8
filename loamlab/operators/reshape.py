"""Pivot and unpivot DataFrames between long and wide formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import as_column, quoted


def pivot_longer(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    names_to: str,
    values_to: str,
) -> DataFrame:
    """Unpivot `columns` into one row per input row and column. Preserves nulls and requires no shuffle."""
    # `DataFrame.unpivot` would repeat codegen for downstream operators once per column, which is far slower.
    id_columns = [quoted(name) for name in ids]
    values = ", ".join(map(quoted, columns))
    exploded = df.selectExpr(
        *id_columns, f"posexplode(array({values})) AS (_place, {quoted(values_to)})"
    )
    return exploded.select(
        *id_columns,
        F.get(F.lit(list(columns)), "_place").alias(names_to),
        quoted(values_to),
    )


def pivot_wider(
    df: DataFrame,
    ids: Sequence[str],
    names_from: str,
    levels: Sequence[str],
    values_from: Sequence[str],
    latest_by: str | None = None,
) -> DataFrame:
    """Pivot to one row per `ids`, with a `{value}_{level}` column for every value column and level.

    Rows with other levels are ignored and missing combinations are null. For duplicate `ids` and level,
    the row with the highest `latest_by` supplies all values; without `latest_by`, duplicates raise an error.
    """
    pivot_column = as_column(names_from)

    def build_pivot_expr(value: str, level: str) -> Column:
        is_level = pivot_column == level
        if latest_by:
            return F.max_by(quoted(value), F.when(is_level, as_column(latest_by)))
        duplicate_error = F.raise_error(
            f"Several rows have {names_from} = {level} for the same {', '.join(ids)}."
        )
        return F.when(F.count_if(is_level) > 1, duplicate_error).otherwise(
            F.max(F.when(is_level, as_column(value)))
        )

    agg_exprs = [
        build_pivot_expr(value, level).alias(f"{value}_{level}")
        for value in values_from
        for level in levels
    ]
    return (
        df.where(pivot_column.isin(*levels)).groupBy(*map(quoted, ids)).agg(*agg_exprs)
    )
