"""Scalar cleaning rules. Each takes a Column or a column name."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that headers such as `1.5` or `order` are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null. In Spark, a single NaN makes the whole mean NaN."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def not_negative(value: Column | str) -> Column:
    """Clamp negative values to 0, preserving nulls, which `greatest` would turn into 0."""
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def zero_if_negligible(value: Column | str, tolerance: float = 1e-12) -> Column:
    """Replace values within `tolerance` of zero with 0 to remove floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def null_if_not_in(label: Column | str, allowed_values: Sequence[str]) -> Column:
    """Return the label if it exactly matches one of `allowed_values`, otherwise null."""
    label = as_column(label)
    return F.when(label.isin(*allowed_values), label)


def null_if_missing(text: Column | str, null_values: Sequence[str]) -> Column:
    """Trim spaces and return null if the result is empty or in `null_values`."""
    text = F.trim(as_column(text))
    return F.when(~text.isin("", *null_values), text)


def header_key(header: Column | str) -> Column:
    """Trim and lowercase an ASCII header. Avoids `lower`, which would load Unicode tables unnecessarily."""
    return F.translate(
        F.trim(as_column(header)), string.ascii_uppercase, string.ascii_lowercase
    )


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map, returning null for missing keys."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])
    return F.try_element_at(map_col, as_column(key))
