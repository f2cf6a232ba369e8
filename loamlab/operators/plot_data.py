"""Data preparation for box plots, scatter plots and error bars. No plots are rendered.

These operators read their input more than once, so it should be cheap to scan.
Group summaries are materialized before they are joined back, which lets Spark check their size
before it broadcasts them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import as_column, map_lookup, quoted, zero_if_negligible
from loamlab.operators.aggregates import summarise
from loamlab.operators.blocks import running_sum
from loamlab.operators.columns import drop_missing, select_columns
from loamlab.operators.joins import inner_join
from loamlab.operators.quantiles import approximate_quantiles, exact_quantiles
from loamlab.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Prevents floating-point error from flagging a value exactly on a Tukey fence as an outlier.
_FENCE_TOLERANCE = 1e-9


def flag_box_outliers(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    iqr_factor: float = 1.5,
    rank_error: float | None = None,
) -> DataFrame:
    """Return the rows with a non-null `value`, adding their group's `n` and quartiles and an `is_outlier` flag.

    An outlier lies more than `iqr_factor` interquartile ranges below `q1` or above `q3`. Quartiles are
    exact unless `rank_error` is set.
    """
    if rank_error:
        quartiles = approximate_quantiles(df, by, value, QUARTILES, rank_error)
    else:
        quartiles = exact_quantiles(df, by, value, QUARTILES)
    y = quoted(value)
    margin = f"{iqr_factor} * (q3 - q1)"
    is_outlier = f"{y} < q1 - {margin} - {_FENCE_TOLERANCE} OR {y} > q3 + {margin} + {_FENCE_TOLERANCE}"
    return inner_join(drop_missing(df, [value]), materialize(quartiles), by).withColumn(
        "is_outlier", F.expr(is_outlier)
    )


def box_stats(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    iqr_factor: float = 1.5,
    rank_error: float | None = None,
) -> DataFrame:
    """Compute box plot statistics per group. Whiskers end at the most extreme non-outliers, never inside the box."""
    points = flag_box_outliers(
        df.selectExpr(*map(quoted, by), f"{quoted(value)} AS _y"),
        by,
        "_y",
        iqr_factor,
        rank_error,
    )
    stats = summarise(
        points,
        [*by, "n", *QUARTILES],
        whisker_low="least(q1, min(_y) FILTER (WHERE NOT is_outlier))",
        whisker_high="greatest(q3, max(_y) FILTER (WHERE NOT is_outlier))",
        n_outliers="count_if(is_outlier)",
    )
    return select_columns(
        stats, *by, "n", "whisker_low", *QUARTILES, "whisker_high", "n_outliers"
    )


def facet_points(
    df: DataFrame, x: str, y: str, facet: str, titles: Mapping[str, str] | None = None
) -> DataFrame:
    """Return rows with non-null `x` and `y`, adding per-facet axis ranges and, if `titles` is set, `facet_label`."""
    points = drop_missing(df, [x, y])
    range_exprs = {
        f"{axis}_{agg}": f"{agg}({quoted(name)})"
        for axis, name in (("x", x), ("y", y))
        for agg in ("min", "max")
    }
    points = inner_join(
        points, materialize(summarise(points, [facet], **range_exprs)), [facet]
    )
    return (
        points.withColumn("facet_label", map_lookup(facet, titles))
        if titles
        else points
    )


def error_bar_series(
    df: DataFrame, series: Sequence[str], x: str, errors: Mapping[str, str]
) -> DataFrame:
    """Return one row per point and `measure`, with the error bar bounds `ymin` and `ymax`.

    `errors` maps each measure column to its error column. `point_no` numbers the points of a series
    in order of `x`, which must be unique within the series.
    """
    numbered = running_sum(df.withColumn("_one", F.lit(1)), series, x, point_no="_one")
    error_bars = [
        F.struct(
            F.lit(measure).alias("measure"),
            as_column(measure).alias("y"),
            zero_if_negligible(as_column(measure) - as_column(error)).alias("ymin"),
            (as_column(measure) + as_column(error)).alias("ymax"),
        )
        for measure, error in errors.items()
    ]
    points = numbered.select(
        *map(quoted, [*series, x]), "point_no", F.inline(F.array(*error_bars))
    )
    return select_columns(
        points, *series, "measure", x, "point_no", "y", "ymin", "ymax"
    )
