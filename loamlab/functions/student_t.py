"""Critical values of Student's t-distribution, which Spark SQL does not provide."""

from __future__ import annotations

from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this many degrees of freedom the Cornish-Fisher series is accurate to about 1e-10.
_MAX_TABULATED_DOF = 120


def t_critical(dof: Column, confidence: float = 0.95) -> Column:
    """Return the critical value t where P(|T| <= t) equals `confidence`, or null below one degree of freedom."""
    lookup_table = F.expr(
        f"array({', '.join(f'{value!r}D' for value in _table(confidence))})"
    )
    series = F.lit(0.0)
    for coefficient in reversed(_cornish_fisher_coefficients(confidence)):
        series = F.try_divide(series, dof) + coefficient
    return F.when(dof > _MAX_TABULATED_DOF, series).otherwise(
        F.get(lookup_table, (dof - 1).try_cast("int"))
    )


@cache
def _table(confidence: float) -> list[float]:
    """Tabulate critical values by bisection. With t = sqrt(v) tan(a), the density is proportional to cos(a)^(v-1)."""
    dof = np.arange(1, _MAX_TABULATED_DOF + 1)
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_density(angle: np.ndarray) -> np.ndarray:
        return angle * (
            np.cos(np.outer(angle, (nodes + 1) / 2)) ** (dof[:, None] - 1) @ weights
        )

    low = np.zeros(len(dof))
    high = np.full(len(dof), np.pi / 2)
    target_mass = confidence * integrate_density(high)
    for _ in range(55):
        mid = (low + high) / 2
        is_below_target = integrate_density(mid) < target_mass
        low = np.where(is_below_target, mid, low)
        high = np.where(is_below_target, high, mid)
    return (np.sqrt(dof) * np.tan(high)).tolist()


def _cornish_fisher_coefficients(confidence: float) -> list[float]:
    """Return the coefficients of the expansion in powers of 1/v from Fisher and Cornish (1960)."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
