"""Helpers for building and searching large array literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(values: Sequence, data_type: str) -> Column:
    """Encode a list as a single literal. `lit` creates one expression per element, which is much slower to plan."""
    return F.from_json(F.lit(json.dumps(list(values), default=str)), data_type)


def count_below(value: str, bounds: Sequence[int]) -> str:
    """Build SQL that counts the ascending `bounds` less than `value` by binary search. A null value yields 0."""
    steps_sql = ", ".join(
        str(1 << power) for power in reversed(range(max(len(bounds), 1).bit_length()))
    )
    bound_sql = f"get(from_json('{json.dumps(list(bounds))}', 'array<bigint>'), _count + _step - 1)"
    return f"aggregate(array({steps_sql}), 0, (_count, _step) -> IF({bound_sql} < {value}, _count + _step, _count))"
