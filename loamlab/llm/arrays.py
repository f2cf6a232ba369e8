"""Array expressions that have no Spark built-in."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside lambdas, Spark would re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(items: Column, func: Callable[[Column], Column]) -> Column:
    """Sum the integer results of applying `func` to each array element."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, item: acc + func(item))


def is_jaccard_similar(left: Column, right: Column, threshold: Fraction) -> Column:
    """Check whether two duplicate-free arrays have Jaccard similarity at least `threshold`, using exact arithmetic."""
    overlap = F.size(F.array_intersect(left, right)).cast("long")
    size_sum = F.size(left).cast("long") + F.size(right)
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def split_after(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs, ending a run wherever `is_boundary(item, next_item)` is true."""

    def split_runs(array: Column) -> Column:
        def get_run_end(item: Column, index: Column) -> Column:
            return F.when(
                (index == F.size(array) - 1)
                | is_boundary(item, F.get(array, index + 1)),
                index + 1,
            )

        def slice_runs(ends: Column) -> Column:
            def slice_run(end: Column, index: Column) -> Column:
                start = F.coalesce(F.get(ends, index - 1), F.lit(0))
                return F.slice(array, start + 1, end - start)

            return F.transform(ends, slice_run)

        return let(F.array_compact(F.transform(array, get_run_end)), slice_runs)

    return let(items, split_runs)
