"""Batched damped Gauss-Newton refinement of nonlinear least squares fits on the full dataset.

Spark aggregates each curve's squared error and normal equations, so no curve has to fit in one task.
Each iteration evaluates a step at several damping factors and keeps the best. Converged curves are
excluded from later iterations.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import quoted
from loamlab.operators.aggregates import summarise
from loamlab.operators.blocks import BlockPartitioner
from loamlab.operators.joins import inner_join
from loamlab.session import materialize, pickle_by_value

TOLERANCE = 1e-9
"""Convergence threshold for the reduction in squared error, relative to a curve's sum of squared values."""
_DAMPINGS = np.array([1e-9, 1e-6, 1e-4, 1e-2, 1.0])


class Parameter(NamedTuple):
    """A parameter's bounds and the model's partial derivative with respect to it, as a SQL expression."""

    derivative: str
    low: float
    high: float


def refine_fits(
    points: DataFrame,
    partitioner: BlockPartitioner,
    initial_params: DataFrame,
    model: str,
    parameters: Mapping[str, Parameter],
    max_steps: int,
) -> DataFrame:
    """Minimise the squared error of `model` against `y`, starting from each curve's `initial_params`.

    `partitioner` defines the curve keys and splits large curves into blocks. Returns one row per curve with
    `n_points`, the parameters, `sse`, the `sum_of_squares` of `y`, and whether it `converged` within `max_steps`.
    """

    def propose_trials(fits: pa.Array) -> pa.Array:
        return _compute_damped_steps(fits, *bounds)

    keys = [quoted(name) for name in partitioner.by]
    points = partitioner.assign(points)
    bounds = np.array(
        [(parameter.low, parameter.high) for parameter in parameters.values()]
    ).T
    trials = initial_params.selectExpr(
        *keys,
        f"array(array({', '.join(parameters)})) AS trials",
        "double('inf') AS earlier",
    )
    results = []
    for step in range(max_steps + 1):
        best_trials = _select_best_trials(
            points, partitioner, trials, model, parameters
        )
        proposal = F.arrow_udf(
            pickle_by_value(propose_trials),
            "struct<trials: array<array<double>>, promise: double>",
        )("fit")
        state = materialize(best_trials.withColumn("next", proposal)).withColumn(
            "converged",
            F.expr(
                f"least(next.promise, earlier - fit.sse) <= {TOLERANCE} * sum_of_squares"
            ),
        )
        results.append(state if step == max_steps else state.where("converged"))
        trials = state.where("NOT converged").selectExpr(
            *keys, "next.trials", "fit.sse AS earlier"
        )
        if trials.isEmpty():
            break
    param_exprs = [
        f"fit.at[{index}] AS {name}" for index, name in enumerate(parameters)
    ]
    return reduce(DataFrame.union, results).selectExpr(
        *keys, "n_points", *param_exprs, "fit.sse", "sum_of_squares", "converged"
    )


def _select_best_trials(
    points: DataFrame,
    partitioner: BlockPartitioner,
    trials: DataFrame,
    model: str,
    parameters: Mapping[str, Parameter],
) -> DataFrame:
    """Return each curve's lowest-error trial as `fit`, including its gradient and curvature."""
    derivatives = {
        f"_by_{name}": F.expr(parameter.derivative)
        for name, parameter in parameters.items()
    }
    terms = (
        inner_join(points, partitioner.replicate(trials), partitioner.keys)
        .selectExpr("*", "posexplode(trials) AS (trial, at)")
        .withColumns(
            {name: F.col("at")[index] for index, name in enumerate(parameters)}
        )
        .withColumns({"_residual": F.expr(f"y - ({model})"), **derivatives})
    )
    gradient = ", ".join(f"sum({derivative} * _residual)" for derivative in derivatives)
    curvature = ", ".join(
        f"sum({min(d_i, d_j)} * {max(d_i, d_j)})"
        for d_i in derivatives
        for d_j in derivatives
    )
    fit = f"""struct(
        sum(_residual * _residual) AS sse, array({", ".join(parameters)}) AS at,
        array({gradient}) AS gradient, array({curvature}) AS curvature
    )"""
    scored_trials = summarise(
        terms,
        [*partitioner.by, "earlier", "trial", *parameters],
        n_points="count(*)",
        sum_of_squares="sum(y * y)",
        fit=fit,
    )
    return summarise(
        scored_trials,
        [*partitioner.by, "earlier", "n_points"],
        sum_of_squares="max(sum_of_squares)",
        fit="min(fit)",
    )


def _compute_damped_steps(
    fits: pa.StructArray, low: np.ndarray, high: np.ndarray
) -> pa.StructArray:
    """Compute each fit's next `trials`, including its current parameters.

    The `promise` field is the predicted reduction in squared error for the least-damped step.
    """
    n_params = len(low)
    params, gradient = (
        fits.field(name).flatten().to_numpy().reshape(-1, n_params)
        for name in ("at", "gradient")
    )
    curvature = (
        fits.field("curvature").flatten().to_numpy().reshape(-1, n_params, n_params)
    )
    diagonal = np.diagonal(curvature, axis1=1, axis2=2)
    is_free = np.where(gradient > 0, params < high, params > low) & (diagonal > 0)
    scale = is_free / np.sqrt(np.where(is_free, diagonal, 1))
    damped = (curvature * scale[:, None] * scale[:, :, None])[:, None] + _DAMPINGS[
        :, None, None
    ] * np.eye(n_params)
    steps = (
        np.linalg.solve(damped, (gradient * scale)[:, None, :, None])[..., 0]
        * scale[:, None]
    )
    trials = np.hstack([params[:, None], np.clip(params[:, None] + steps, low, high)])
    trial_lists = pa.FixedSizeListArray.from_arrays(
        pa.FixedSizeListArray.from_arrays(trials.ravel(), n_params), trials.shape[1]
    )
    columns = trial_lists.cast(pa.list_(pa.list_(pa.float64()))), (
        steps[:, 0] * gradient
    ).sum(axis=1)
    return pa.StructArray.from_arrays(columns, ["trials", "promise"])
