"""Column selection, derivation and cleaning, with validation for manually maintained spreadsheets.

Column names are treated literally, including dots. Referencing a missing column raises an error.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import as_column, not_negative, quoted
from loamlab.functions.parsing import decimal_number, whole_number

ColumnSpec = str | int | tuple[str | int, str | int]
"""A column name, a 1-based position, or a pair of either that defines an inclusive range."""


def select_columns(df: DataFrame, *specs: ColumnSpec) -> DataFrame:
    """Select the given columns, in the order given."""
    return df.selectExpr(*map(quoted, _resolve_columns(df, specs)))


def drop_columns(df: DataFrame, *specs: ColumnSpec) -> DataFrame:
    """Drop the given columns."""
    return df.drop(*_resolve_columns(df, specs))


def move_to_front(df: DataFrame, *specs: ColumnSpec) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    return select_columns(df, *specs, *df.columns)


def rename_columns(
    df: DataFrame, new_names: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Rename columns using an old-to-new mapping. With `strict=False`, missing columns are ignored."""
    if strict:
        _resolve_columns(df, new_names)
    return df.withColumnsRenamed(dict(new_names))


def derive_columns(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Add or replace columns from Column expressions or SQL strings. Each can reference earlier ones."""
    for name, expr in exprs.items():
        df = df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)
    return df


def get_double_columns(df: DataFrame) -> list[str]:
    """Return the names of the double-typed (measurement) columns."""
    return [name for name, data_type in df.dtypes if data_type == "double"]


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity in double columns with null, so that null is the only missing value."""

    def build_clean_expr(name: str, data_type: str) -> str:
        return (
            f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if data_type == "double"
            else name
        )

    return df.selectExpr(
        *[build_clean_expr(quoted(name), data_type) for name, data_type in df.dtypes]
    )


def clamp_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clamp negative readings, which are instrument noise, to 0. Nulls are preserved."""
    return df.withColumns({name: not_negative(name) for name in columns})


def cast_to_numeric(
    df: DataFrame, columns: Sequence[str], whole: bool = False
) -> DataFrame:
    """Parse string columns as doubles, or as exact integer ids with `whole`. Unparseable values become null."""
    parse = whole_number if whole else decimal_number
    return df.withColumns({name: parse(name) for name in columns})


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `columns` (default: all). Unlike `dropna`, this allows predicate pushdown."""
    names = df.columns if columns is None else columns
    return df.where(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column."""
    return df.withColumns(
        {name: F.coalesce(quoted(name), F.lit(value)) for name, value in values.items()}
    )


def filter_values(
    df: DataFrame, column: str, keep: Collection | None = None, exclude: Collection = ()
) -> DataFrame:
    """Keep rows whose value is in `keep`, if given, and not in `exclude`. Nulls are always filtered out."""
    value = as_column(column)
    filtered_df = df.where(value.isNotNull() if keep is None else value.isin(*keep))
    return filtered_df.where(~value.isin(*exclude)) if exclude else filtered_df


def union_with_label(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union tables with the same columns, prepending a `label` column that holds the source table name."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def _resolve_columns(df: DataFrame, specs: Iterable[ColumnSpec]) -> list[str]:
    names = df.columns
    index_lookup = {name.lower(): index for index, name in enumerate(names)}
    index_lookup |= {index + 1: index for index in range(len(names))}

    def resolve_index(spec: str | int) -> int:
        key = spec.lower() if isinstance(spec, str) else spec
        if key not in index_lookup:
            raise ValueError(f"There is no column {spec!r} among {names}.")
        return index_lookup[key]

    resolved_names = []
    for spec in specs:
        first, last = map(
            resolve_index, spec if isinstance(spec, tuple) else (spec, spec)
        )
        resolved_names += (
            names[first : last + 1]
            if first <= last
            else reversed(names[last : first + 1])
        )
    return list(dict.fromkeys(resolved_names))
