"""Per-group linear regression: ordinary least squares (OLS), confidence bands and robust Huber fits."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamlab.functions.cleaning import quoted
from loamlab.functions.student_t import t_critical
from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import derive_columns, drop_missing, select_columns
from loamlab.operators.joins import inner_join
from loamlab.operators.quantiles import exact_quantiles
from loamlab.session import collect_summary, create_local_df

# Huber's threshold for 95% efficiency, times the factor from median absolute deviation to standard deviation.
HUBER_SCALE = 1.345 * 1.4826
_PERFECT_FIT = 1e-12
# Weight of the outliers in the curvature of a trial step: 0 is Newton's method, which converges
# exactly, and 1 is iteratively reweighted least squares, which guarantees descent.
_DAMPINGS = (0.0, 0.001, 0.1, 1.0)
_MAX_ITERATIONS = 200


def linear_fit(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Return `n`, `slope`, `intercept` and `r2` per group, with null where a constant x or y leaves them undefined."""
    r2 = "IF(x_min < x_max AND y_varies, try_divide(sxy * sxy, sxx * syy), NULL)"
    return select_columns(
        derive_columns(_least_squares(_select_points(df, by, x, y), by), r2=r2),
        *by,
        "n",
        ("slope", "r2"),
    )


def linear_fit_band(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    steps: int = 80,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate each group's OLS fit and the confidence band of its mean at evenly spaced points over its x range."""
    fits = _least_squares(_select_points(df, by, x, y), by).where("x_min < x_max")
    band = derive_columns(
        fits,
        _t=t_critical(F.col("n") - 2, confidence),
        _variance="try_divide(greatest(0, syy - slope * sxy), n - 2)",
        step=f"explode(sequence(0, {steps - 1}))",
        x=f"x_min + (x_max - x_min) * step / {steps - 1}",
        y_fit="y_mean + slope * (x - x_mean)",
        se="sqrt(_variance * (1 / n + try_divide(pow(x - x_mean, 2), sxx)))",
        ymin="y_fit - _t * se",
        ymax="y_fit + _t * se",
    )
    return select_columns(band, *by, ("step", "ymax"))


def huber_fit(
    df: DataFrame, by: Sequence[str], x: str, y: str, min_points: int = 10
) -> DataFrame:
    """Fit a Huber regression per group. Intended for a small number of large groups.

    Residuals above `huber_delta`, which is fixed from the median absolute OLS residual, are penalised linearly.
    All groups are fitted together in a few passes over `df`, which should be cheap to scan.
    """
    spark = df.sparkSession
    points = _select_points(df, by, x, y)
    ols_fits = _least_squares(points, by).where(
        f"n >= {min_points} AND slope IS NOT NULL"
    )
    ols_rows = collect_summary(ols_fits)
    indexed_fits = create_local_df(
        spark,
        [(*row, group) for group, row in enumerate(ols_rows)],
        ols_fits.withColumn("_group", F.lit(0)).schema,
    )
    # With x standardised as u, the model is level + tilt * u, and both coefficients are in the units of y.
    scaled = inner_join(points, F.broadcast(indexed_fits), by).selectExpr(
        "_group",
        "(_x - x_mean) / sqrt(sxx / n) AS u",
        "_y",
        "abs(_y - intercept - slope * _x) AS _miss",
    )
    medians = exact_quantiles(scaled, ["_group"], "_miss", {"median": 0.5}).collect()
    deltas = {row["_group"]: HUBER_SCALE * row.median for row in medians}
    x_stddevs = [np.sqrt(row.sxx / row.n) for row in ols_rows]
    coefs = {
        group: np.array([row.y_mean, row.slope * x_stddevs[group]])
        for group, row in enumerate(ols_rows)
    }
    coefs_to_refine = {
        group: coef for group, coef in coefs.items() if deltas[group] >= _PERFECT_FIT
    }
    coefs |= _minimise_huber(scaled, coefs_to_refine, deltas)

    results = []
    for group, row in enumerate(ols_rows):
        centred_intercept, slope = coefs[group] / [1, x_stddevs[group]]
        results.append(
            (
                *row[: len(by)],
                row.n,
                deltas[group],
                slope,
                centred_intercept - slope * row.x_mean,
            )
        )
    fit_schema = StructType.fromDDL(
        "n bigint, huber_delta double, slope double, intercept double"
    )
    return create_local_df(
        spark,
        results,
        StructType(ols_fits.schema.fields[: len(by)] + fit_schema.fields),
    )


def _select_points(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    return drop_missing(df, [x, y]).selectExpr(
        *map(quoted, by), f"{quoted(x)} AS _x", f"{quoted(y)} AS _y"
    )


def _least_squares(points: DataFrame, by: Sequence[str]) -> DataFrame:
    moments = summarise(
        points,
        by,
        n="count(*)",
        x_min="min(_x)",
        x_max="max(_x)",
        y_varies="min(_y) < max(_y)",
        x_mean="avg(_x)",
        y_mean="avg(_y)",
        sxx="regr_sxx(_y, _x)",
        sxy="regr_sxy(_y, _x)",
        syy="regr_syy(_y, _x)",
    )
    return derive_columns(
        moments,
        slope="IF(x_min < x_max, try_divide(sxy, sxx), NULL)",
        intercept="y_mean - slope * x_mean",
    )


def _minimise_huber(
    scaled: DataFrame, initial_coefs: dict[int, np.ndarray], deltas: dict[int, float]
) -> dict[int, np.ndarray]:
    trials = {group: [coef] for group, coef in initial_coefs.items()}
    converged = {}
    for _ in range(_MAX_ITERATIONS):
        if not trials:
            return converged
        scores = _score_trials(scaled, trials, deltas)
        trials = {}
        for group, rows in scores.items():
            # Near the minimum, loss differences are within floating-point error, so prefer the earlier trial.
            min_loss = min(row.loss for row in rows)
            best = next(row for row in rows if row.loss <= min_loss * (1 + 1e-12))
            coef, steps = np.array([best.level, best.tilt]), [
                _compute_damped_step(best, damping) for damping in _DAMPINGS
            ]
            if (
                np.abs(steps[-1]).max()
                <= 1e-10 * deltas[group] + 1e-14 * np.abs(coef).max()
            ):
                converged[group] = coef + steps[-1]
            else:
                trials[group] = [coef + step for step in steps]
    raise RuntimeError(f"The Huber fit did not settle in {_MAX_ITERATIONS} passes.")


def _score_trials(
    scaled: DataFrame, trials: dict[int, list[np.ndarray]], deltas: dict[int, float]
) -> dict[int, list[Row]]:
    """Compute the loss, gradient and curvature of every trial in a single pass."""
    trials_df = create_local_df(
        scaled.sparkSession,
        [
            (group, trial, *coef, deltas[group])
            for group in trials
            for trial, coef in enumerate(trials[group])
        ],
        "_group int, trial int, level double, tilt double, delta double",
    )
    residuals = derive_columns(
        scaled.join(F.broadcast(trials_df), "_group"),
        r="_y - level - tilt * u",
        inlier="IF(abs(r) <= delta, 1D, 0D)",
        outlier="IF(abs(r) <= delta, 0D, delta / abs(r))",
        pull="greatest(-delta, least(delta, r))",
    )
    sums = summarise(
        residuals,
        ["_group", "trial", "level", "tilt"],
        loss="sum(pull * (r - pull / 2))",
        gradient="array(sum(pull), sum(pull * u))",
        **{
            w: f"array(sum({w}), sum({w} * u), sum({w} * u), sum({w} * u * u))"
            for w in ("inlier", "outlier")
        },
    )
    scores: dict[int, list[Row]] = {}
    for row in sorted(sums.collect()):
        scores.setdefault(row["_group"], []).append(row)
    return scores


def _compute_damped_step(score: Row, damping: float) -> np.ndarray:
    curvature = (np.array(score.inlier) + damping * np.array(score.outlier)).reshape(
        2, 2
    )
    return np.linalg.lstsq(curvature, np.array(score.gradient), rcond=1e-12)[0]
