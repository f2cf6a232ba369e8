"""Least squares fits of carbon pools to many curves. A pool releases size * (1 - exp(-rate * time)).

The error can have several local minima, so a fit needs good initial estimates. Spark aggregates each
curve into a bounded list of weighted times, and each task searches rates for thousands of curves at once;
for given rates the optimal sizes have a closed form. `gauss_newton` then refines every fit on all its points.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import quoted
from loamlab.operators.aggregates import summarise
from loamlab.operators.blocks import BlockPartitioner
from loamlab.operators.columns import derive_columns
from loamlab.operators.gauss_newton import TOLERANCE, Parameter, refine_fits
from loamlab.operators.joins import inner_join
from loamlab.session import materialize, run_concurrently, pickle_by_value

# Bin width in log time. Within a bin the model is linear to one part in ten million.
_LOG_TIME_STEP = 5e-4
_NODES_PER_BATCH = 16_384
_SEARCH_STEPS = 60
_TWO_POOL_COLUMNS = ("fast_size", "fast_rate", "slow_size", "slow_rate", "two_pool_sse")


def fit_pools(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    value: str,
    *,
    pools: int,
    rate_range: tuple[float, float],
    min_points: int,
    max_steps: int = 10,
) -> DataFrame:
    """Fit a one-pool model, and with `pools=2` also a two-pool model, to each curve whose last value is positive.

    Returns `n_points`, the one-pool `size`, `rate` and squared error `sse`, and whether all fits
    `converged` within `max_steps` passes. The two-pool fit adds `fast_size`, `fast_rate`, `slow_size`,
    `slow_rate` and `two_pool_sse`. If a second pool does not improve the fit, the single pool is reported
    as the slow pool, and the fast pool has size 0 and a null rate. Only positive times are used. `df` is
    scanned several times.
    """

    def estimate_initial_params(nodes: pa.Array) -> pa.Array:
        return _fit_curves(nodes, pools, np.log(rate_range))

    def refine_model(prefixes: Sequence[str], offset: int) -> DataFrame:
        parameters = {}
        for prefix in prefixes:
            parameters[f"{prefix}size"] = Parameter(
                f"-expm1(-{prefix}rate * t)", 0, np.inf
            )
            parameters[f"{prefix}rate"] = Parameter(
                f"{prefix}size * t * exp(-{prefix}rate * t)", *rate_range
            )
        initial_df = estimates_df.withColumns(
            {
                name: F.col("found")[index]
                for index, name in enumerate(parameters, offset)
            }
        )
        # The search runs in log space, so round off the floating-point error that shifts a rate off its bound.
        initial_df = initial_df.withColumns(
            {f"{prefix}rate": F.round(f"{prefix}rate", 14) for prefix in prefixes}
        )
        model_expr = " + ".join(
            f"{prefix}size * -expm1(-{prefix}rate * t)" for prefix in prefixes
        )
        return refine_fits(
            points_df, partitioner, initial_df, model_expr, parameters, max_steps
        )

    keys = [quoted(name) for name in by]
    points_df = df.selectExpr(
        *keys, f"{quoted(time)} AS t", f"{quoted(value)} AS y"
    ).where("t > 0 AND y IS NOT NULL")
    curves_df = _build_weighted_nodes(points_df, by).where(
        f"n_points >= {min_points} AND last_y > 0"
    )
    estimates_df = materialize(
        curves_df.select(
            *keys,
            F.arrow_udf(pickle_by_value(estimate_initial_params), "array<double>")(
                "nodes"
            ).alias("found"),
        )
    )
    partitioner = BlockPartitioner.of(points_df, by, "t")
    if pools == 1:
        return refine_model([""], 0).drop("sum_of_squares")
    fits = run_concurrently(
        df.sparkSession,
        {
            "one": lambda: refine_model([""], 0),
            "two": lambda: refine_model(["a_", "b_"], 2),
        },
    )
    return _select_pool_columns(
        inner_join(fits["one"], fits["two"].drop("n_points", "sum_of_squares"), by),
        keys,
    )


def _select_pool_columns(fits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ordered_pools_expr = f"""CASE
        WHEN least(a_size, b_size) = 0 OR sse_x - sse_y <= {TOLERANCE} * sum_of_squares
            THEN array(0, NULL, size, rate, sse_x)
        WHEN a_rate > b_rate THEN array(a_size, a_rate, b_size, b_rate, sse_y)
        ELSE array(b_size, b_rate, a_size, a_rate, sse_y)
    END"""
    two_pool_exprs = [
        f"pools[{index}] AS {name}" for index, name in enumerate(_TWO_POOL_COLUMNS)
    ]
    return derive_columns(fits_df, pools=ordered_pools_expr).selectExpr(
        *keys,
        "n_points",
        "size",
        "rate",
        "sse_x AS sse",
        *two_pool_exprs,
        "converged_x AND converged_y AS converged",
    )


def _build_weighted_nodes(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each curve into `nodes`, a flat array of (time, weight, weighted sum of values) triples.

    Points in the same log-time bin are split between the bin's first and last time using linear
    interpolation weights. This bounds the array size for a curve that is logged continuously.
    """
    bins_df = summarise(
        derive_columns(points_df, _stretch=f"floor(ln(t) / {_LOG_TIME_STEP})"),
        [*by, "_stretch"],
        n="count(*)",
        early="min(t)",
        late="max(t)",
        mass="sum(y)",
        last_y="max_by(y, t)",
        late_weight="try_divide(sum(t) - count(*) * min(t), max(t) - min(t))",
        late_mass="try_divide(sum(t * y) - sum(y) * min(t), max(t) - min(t))",
    )
    endpoints_expr = (
        "array(early, n - late_weight, mass - late_mass, late, late_weight, late_mass)"
    )
    nodes_expr = f"flatten(sort_array(collect_list(IF(late - early < early * 1e-9, array(early, n, mass), {endpoints_expr}))))"
    return summarise(
        bins_df, by, n_points="sum(n)", last_y="max_by(last_y, late)", nodes=nodes_expr
    )


class _CurveBatch(NamedTuple):
    """A batch of equal-length curves, stored as arrays of shape (curve, 1, node)."""

    time: np.ndarray
    weight: np.ndarray
    mass: np.ndarray

    def shapes(self, log_rates: np.ndarray) -> np.ndarray:
        """Evaluate the basis functions: the fraction released at each node by a pool of each rate."""
        return -np.expm1(-np.exp(log_rates)[:, :, None] * self.time)

    def products(self, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gram matrix and right-hand side of the normal equations."""
        return (basis * self.weight) @ basis.swapaxes(1, 2), (basis * self.mass).sum(
            axis=2
        )


def _fit_curves(nodes: pa.Array, pools: int, bounds: np.ndarray) -> pa.Array:
    flat_nodes = nodes.flatten().to_numpy().reshape(-1, 3)
    lengths = nodes.value_lengths().to_numpy() // 3
    offsets = np.cumsum(lengths) - lengths
    estimates = np.empty((len(lengths), pools * (pools + 1)))
    for length in np.unique(lengths):
        curve_indices = np.flatnonzero(lengths == length)
        batch_size = max(_NODES_PER_BATCH // length, 1)
        for rows in np.split(
            curve_indices, range(batch_size, len(curve_indices), batch_size)
        ):
            curves = _CurveBatch(
                *flat_nodes[offsets[rows, None] + np.arange(length)]
                .transpose(2, 0, 1)[:, :, None]
                .copy()
            )
            estimates[rows, :2] = _fit_one_pool(curves, bounds)
            if pools == 2:
                estimates[rows, 2:] = _fit_two_pools(
                    curves, bounds, np.log(estimates[rows, 1])
                )
    return pa.ListArray.from_arrays(
        np.arange(len(estimates) + 1) * estimates.shape[1], estimates.ravel()
    )


def _fit_one_pool(curves: _CurveBatch, bounds: np.ndarray) -> np.ndarray:
    """Fit one pool by refining the best rate in each third of a grid, since there can be several local minima."""

    def evaluate_rates(log_rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        basis = curves.shapes(log_rates)
        rhs = np.maximum(basis @ curves.mass.swapaxes(1, 2), 0)[:, :, 0]
        sizes = rhs / (basis**2 @ curves.weight.swapaxes(1, 2))[:, :, 0]
        return sizes, sizes * rhs

    grid, step = np.linspace(*bounds, 48, retstep=True)
    segment_gains = evaluate_rates(grid[None])[1].reshape(-1, 3, 16)
    segment_rates = grid[segment_gains.argmax(axis=2) + [0, 16, 32]]
    gain = segment_gains.max(axis=2)
    for _ in range(14):
        step /= 2
        for trial_rates in np.clip(
            [segment_rates - step, segment_rates + step], *bounds
        ):
            trial_gain = evaluate_rates(trial_rates)[1]
            segment_rates = np.where(trial_gain > gain, trial_rates, segment_rates)
            gain = np.maximum(trial_gain, gain)
    best_log_rate = np.take_along_axis(
        segment_rates, gain.argmax(axis=1)[:, None], axis=1
    )
    return np.hstack([evaluate_rates(best_log_rate)[0], np.exp(best_log_rate)])


def _fit_two_pools(
    curves: _CurveBatch, bounds: np.ndarray, one_pool_rate: np.ndarray
) -> np.ndarray:
    """Pair the one-pool rate with its best faster and slower candidates, optimise both pairs and keep the better."""
    grid = np.linspace(*bounds, 32)
    scores = _score_candidate_rates(curves, one_pool_rate, grid)
    is_faster = grid > one_pool_rate[:, None]
    candidates = [
        grid[np.where(mask, scores, -np.inf).argmax(axis=1)]
        for mask in (is_faster, ~is_faster)
    ]
    fits = [
        _optimise_rates(curves, np.column_stack([candidate, one_pool_rate]), bounds)
        for candidate in candidates
    ]
    log_rates, sizes, gains = map(np.array, zip(*fits, strict=True))
    best_index = gains.argmax(axis=0), np.arange(len(one_pool_rate))
    rate_order = np.argsort(-log_rates[best_index], axis=1)[:, :, None]
    return np.take_along_axis(
        np.dstack([sizes[best_index], np.exp(log_rates[best_index])]),
        rate_order,
        axis=1,
    ).reshape(-1, 4)


def _score_candidate_rates(
    curves: _CurveBatch, log_rate: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Score how well each grid rate explains the residual after projecting out small changes to the one-pool fit."""
    sqrt_weight = np.sqrt(curves.weight)
    one_pool_basis = np.linalg.qr(
        (curves.shapes(log_rate[:, None] + [0, 0.01]) * sqrt_weight).swapaxes(1, 2)
    )[0]
    candidate_basis = curves.shapes(grid[None]) * sqrt_weight
    candidate_basis -= candidate_basis @ one_pool_basis @ one_pool_basis.swapaxes(1, 2)
    return (candidate_basis * curves.mass / sqrt_weight).sum(axis=2) / (
        np.linalg.norm(candidate_basis, axis=2) + 1e-9
    )


def _optimise_rates(
    curves: _CurveBatch, log_rates: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Optimise a pair of log rates with Levenberg-Marquardt. Return the log rates, sizes and gain (SSE reduction)."""
    sizes, gain = _solve_pool_sizes(*curves.products(curves.shapes(log_rates)))
    damping, active = np.full(len(log_rates), 1e-6), np.arange(len(log_rates))
    for _ in range(_SEARCH_STEPS):
        active_curves = _CurveBatch(*(field[active] for field in curves))
        step = _compute_rate_step(
            active_curves, log_rates[active], sizes[active], bounds, damping[active]
        )
        trial_rates = np.clip(log_rates[active] + step, *bounds)
        trial_sizes, trial_gain = _solve_pool_sizes(
            *active_curves.products(active_curves.shapes(trial_rates))
        )
        is_better = trial_gain > gain[active]
        has_converged = np.abs(trial_gain - gain[active]) <= 1e-11 * trial_gain
        improved = active[is_better]
        log_rates[improved], sizes[improved], gain[improved] = (
            x[is_better] for x in (trial_rates, trial_sizes, trial_gain)
        )
        damping[active] = np.maximum(
            damping[active] * np.where(is_better, 0.2, 10), 1e-12
        )
        active = active[~has_converged]
        if not len(active):
            break
    return log_rates, sizes, gain


def _solve_pool_sizes(
    gram: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve non-negative least squares for two pool sizes. Return the sizes and the gain (SSE reduction)."""
    diag = np.diagonal(gram, axis1=-2, axis2=-1)
    off_diag = gram[..., 0, 1:]
    diag_product = diag.prod(axis=-1, keepdims=True)
    is_nonsingular = diag_product - off_diag**2 > 1e-9 * diag_product
    two_pool_sizes = (rhs * diag[..., ::-1] - rhs[..., ::-1] * off_diag) / np.where(
        is_nonsingular, diag_product - off_diag**2, 1
    )
    one_pool_sizes = np.maximum(rhs, 0) / diag
    one_pool_sizes *= np.arange(2) == (one_pool_sizes * rhs).argmax(axis=-1)[..., None]
    sizes = np.where(
        is_nonsingular & (two_pool_sizes > 0).all(axis=-1, keepdims=True),
        two_pool_sizes,
        one_pool_sizes,
    )
    return sizes, (sizes * rhs).sum(axis=-1)


def _compute_rate_step(
    curves: _CurveBatch,
    log_rates: np.ndarray,
    sizes: np.ndarray,
    bounds: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    basis = curves.shapes(log_rates)
    residual = curves.mass - curves.weight * (sizes[:, None] @ basis)
    rate_derivatives = (
        (sizes * np.exp(log_rates))[:, :, None] * curves.time * (1 - basis)
    )
    should_increase = (rate_derivatives * residual).sum(axis=2) > 0
    is_free = np.where(should_increase, log_rates < bounds[1], log_rates > bounds[0])
    jacobian = np.hstack([rate_derivatives * is_free[:, :, None], basis])
    hessian = (jacobian * curves.weight) @ jacobian.swapaxes(1, 2)
    # Damp both rates equally; scaling by each rate's own curvature would make steps unstable for a very small pool.
    damping_term = damping * hessian[:, :2, :2].trace(axis1=1, axis2=2)
    damped_hessian = hessian + damping_term[:, None, None] * np.diag([1, 1, 0, 0])
    damped_hessian += np.eye(4) * (1e-12 * damped_hessian + (damped_hessian == 0))
    return np.linalg.solve(damped_hessian, jacobian @ residual.swapaxes(1, 2))[:, :2, 0]
