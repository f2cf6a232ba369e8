"""Respiration kinetics: peak rates, interpolation to common days, and carbon pool decay fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import derive_columns, drop_missing
from loamlab.operators.decay import fit_pools
from loamlab.operators.plot_data import error_bar_series
from loamlab.plans.incubation import CURVE_KEY, Incubation, build_jar_series
from loamlab.session import materialize

COMMON_DAYS = (3, 7, 14, 28)
# Range of decay rates (per day) identifiable from a multi-week incubation with roughly daily early readings.
RATE_RANGE = (0.001, 2.0)

_RATE_TOLERANCE = 1e-12
_EMISSION_TOLERANCE = 1e-9


def incubation_error_bars(curves: DataFrame) -> DataFrame:
    """Return the `min` and `min_c` series of each curve, with error bars of +/- one standard error."""
    error_columns = {"min": "se_min", "min_c": "se_min_c"}
    points = materialize(
        curves.select(*CURVE_KEY, "days", *error_columns, *error_columns.values())
    )
    return error_bar_series(points, CURVE_KEY, "days", error_columns)


def incubation_common_days(
    curves: DataFrame, common_days: Sequence[int] = COMMON_DAYS
) -> DataFrame:
    """Return one row per curve, linearly interpolated at `common_days`. Curves start from 0 on day 0."""

    def build_interpolation_expr(measure: str, day: int) -> str:
        before = f"IF(days < {day}, days, NULL)"
        after = f"IF(days >= {day}, days, NULL)"
        x0 = f"coalesce(max({before}), 0)"
        y0 = f"coalesce(max_by({measure}, {before}), 0)"
        x1 = f"min({after})"
        y1 = f"min_by({measure}, {after})"
        return f"{y1} - ({y1} - {y0}) * ({x1} - {day}) / ({x1} - {x0})"

    agg_exprs = {
        f"{measure}_day_{day}": build_interpolation_expr(measure, day)
        for measure in ("min", "min_c")
        for day in common_days
    }
    return summarise(
        drop_missing(curves, ["unique_id"]),
        CURVE_KEY,
        n_points="count(*)",
        last_days="max(days)",
        **agg_exprs,
    )


def respiration_peak_rates(incubation: Incubation) -> DataFrame:
    """Compute each jar's peak daily mineralization rate, its peak day, and the day it reached half its total emission."""
    partitioner = incubation.blocks
    jar_keys = list(incubation.blocks.by)
    rates = derive_columns(
        build_jar_series(replace(incubation, cells=incubation.cells.where("days > 0"))),
        rate="try_divide(mineralization, days - coalesce(previous_days, 0))",
        block_peak=F.max("rate").over(partitioner.window),
        contender=f"IF(rate >= block_peak - {_RATE_TOLERANCE}, rate, NULL)",
    )
    # Only a block's peak rates can be the jar's peak; all other rates are aggregated into one row per jar.
    peak_candidates = summarise(
        rates,
        [*jar_keys, "contender"],
        n_rates="count(rate)",
        days="min(days)",
        total_emission="max(total_emission)",
        half_days=f"min(days) FILTER (WHERE cumu_emission >= total_emission / 2 - {_EMISSION_TOLERANCE})",
    ).withColumn("peak_rate", F.max("contender").over(Window.partitionBy(*jar_keys)))
    return summarise(
        peak_candidates,
        jar_keys,
        n_rates="sum(n_rates)",
        peak_rate="max(peak_rate)",
        peak_days=f"min(days) FILTER (WHERE contender >= peak_rate - {_RATE_TOLERANCE})",
        total_emission="max(total_emission)",
        half_days="min(half_days) FILTER (WHERE total_emission != 0)",
    ).where("n_rates > 0")


def first_order_decay_fit(curves: DataFrame) -> DataFrame:
    """Fit the mineralizable pool `c0` (mg per gram of soil) and its rate constant `k` (per day).

    Raises ArithmeticError if any fit fails to converge.
    """
    fits = _fit_decay_curves(curves, pools=1, min_points=4)
    for fit in fits.where("NOT converged").take(1):
        raise ArithmeticError(
            f"The fit of sample {fit.unique_id} in batch {fit.batch_id} did not converge."
        )
    return fits.selectExpr(
        *CURVE_KEY,
        "n_points",
        "size AS c0",
        "rate AS k",
        "sse",
        "ln(2) / rate AS half_life_days",
    )


def two_pool_decay_fit(curves: DataFrame) -> DataFrame:
    """Fit a decay model with a fast and a slow pool to each curve with at least six points.

    Two pools never fit worse than one, so `prefers_two_pools` uses the corrected Akaike information
    criterion (AICc) to decide whether the improvement justifies the two extra parameters. If a second
    pool gives no improvement, the single pool is reported as the slow one, `c_fast` is 0, and the fast
    rate, half-life and share are null. A fit is unreliable if `converged` is false, and its pool sizes
    are unreliable if `at_bound` is true, meaning a rate is at the limit of the identifiable range.
    """

    def build_aicc_expr(sse_column: str, n_params: int) -> str:
        # Floor the MSE, since error below the measurement precision is not evidence for either model.
        fit_term = f"n_points * ln(greatest({sse_column} / n_points, 1e-12))"
        return f"{fit_term} + 2 * {n_params} * n_points / (n_points - {n_params} - 1)"

    fits = _fit_decay_curves(curves, pools=2, min_points=6).selectExpr(
        *CURVE_KEY,
        "n_points",
        "fast_size AS c_fast",
        "fast_rate AS k_fast",
        "slow_size AS c_slow",
        "slow_rate AS k_slow",
        "two_pool_sse AS sse",
        "sse AS sse_one_pool",
        "converged",
    )
    return derive_columns(
        fits,
        at_bound=f"k_slow <= {RATE_RANGE[0]}D OR coalesce(k_fast, k_slow) >= {RATE_RANGE[1]}D",
        fast_share="IF(c_fast > 0, c_fast / (c_fast + c_slow), NULL)",
        fast_half_life_days="ln(2) / k_fast",
        slow_half_life_days="ln(2) / k_slow",
        prefers_two_pools=f"c_fast > 0 AND {build_aicc_expr('sse', 4)} < {build_aicc_expr('sse_one_pool', 2)}",
    )


def _fit_decay_curves(curves: DataFrame, pools: int, min_points: int) -> DataFrame:
    points = materialize(
        drop_missing(curves, ["unique_id"]).select(*CURVE_KEY, "days", "min")
    )
    return fit_pools(
        points,
        CURVE_KEY,
        "days",
        "min",
        pools=pools,
        rate_range=RATE_RANGE,
        min_points=min_points,
    )
