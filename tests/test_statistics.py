import numpy as np
import pandas as pd
import pytest

from loamlab.operators.blocks import BlockPartitioner
from loamlab.operators.bootstrap import bootstrap_mean_intervals
from loamlab.operators.clustering import k_means
from loamlab.operators.correlation import column_correlations
from loamlab.operators.covariance import multiple_regression, principal_components
from loamlab.operators.decay import fit_pools
from loamlab.operators.gauss_newton import Parameter, refine_fits
from loamlab.operators.lines import huber_fit, linear_fit, linear_fit_band
from tests import brute_force
from tests.helpers import assert_same_rows, table

POINTS_SCHEMA = "g string, x double, y double"


def make_points_df(spark, **groups):
    rows = [
        (name, float(x), float(y))
        for name, (xs, ys) in groups.items()
        for x, y in zip(xs, ys, strict=True)
    ]
    return table(spark, POINTS_SCHEMA, *rows, ("gaps", None, 1.0), ("gaps", 1.0, None))


def test_linear_fit_matches_hand_computed_values(spark):
    df = make_points_df(
        spark,
        a=([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]),
        upright=([0.1] * 3, [1, 2, 3]),
        flat=([1, 2], [7, 7]),
    )
    expected = [
        ("a", 5, 0.6, 2.2, 0.6),
        ("upright", 3, None, None, None),
        ("flat", 2, 0.0, 7.0, None),
    ]
    assert_same_rows(linear_fit(df, ["g"], "x", "y"), expected)

    midpoint_df = linear_fit_band(df, ["g"], "x", "y", steps=3).where("step = 1")
    margin = 3.182446305284 * 0.4
    assert_same_rows(
        midpoint_df,
        [
            ("a", 1, 3.0, 4.0, 0.4, 4 - margin, 4 + margin),
            ("flat", 1, 1.5, 7.0, None, None, None),
        ],
    )


def test_huber_fit_minimizes_loss(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=200)
    groups = {
        "heavy tails": (x, 1 + 2 * x + rng.standard_cauchy(200)),
        "leverage": (
            np.r_[x, 1e4, 2e4],
            np.r_[x + rng.normal(size=200) / 50, -30, 900],
        ),
        "far from zero": (1e6 + x, 1e-3 * rng.standard_cauchy(200)),
        "two clumps": (
            [0] * 6 + [1] * 6,
            [0, 0, 0, 0, 0, 90, -50, -50, -50, 50, 50, 50],
        ),
    }
    df = make_points_df(
        spark, **groups, perfect=(range(12), range(0, 24, 2)), few=(range(9), range(9))
    )
    fits = {row.g: row for row in huber_fit(df, ["g"], "x", "y").collect()}
    assert set(fits) == {*groups, "perfect"}
    assert (fits["perfect"].slope, fits["perfect"].intercept) == pytest.approx((2, 0))
    for name, (xs, ys) in groups.items():
        brute_force.assert_least_huber_loss(np.array(xs), np.array(ys), fits[name])


def test_multiple_regression_skips_collinear_and_small_groups(spark):
    a, b, noise = np.random.default_rng(3).normal(size=(3, 30))
    y = 1 + 2 * a - b + noise
    groups = {
        "fine": (a, b, y),
        "dependent": (a, 3 * a + 1, y),
        "constant": (a, [0.1] * 30, y),
    }
    groups["small"] = (a[:9], b[:9], y[:9])
    rows = [
        (name, *values)
        for name, columns in groups.items()
        for values in zip(*columns, strict=True)
    ]
    fits_df = multiple_regression(
        table(spark, "g string, a double, b double, y double", *rows), ["g"], "ab", "y"
    )
    terms = zip(
        ["intercept", "a", "b"], brute_force.least_squares(np.c_[a, b], y), strict=True
    )
    assert_same_rows(fits_df, [("fine", term, 30, *values) for term, values in terms])


def test_pca_constant_column_has_zero_loading(spark):
    df = table(
        spark,
        "a double, b double, c double",
        *[(i * 1.0, i * 5.0, 0.1) for i in range(10)],
    )
    expected = [
        (1, name, loading, 2.0, 1.0)
        for name, loading in zip("abc", [0.5**0.5, 0.5**0.5, 0.0], strict=True)
    ]
    assert_same_rows(principal_components(df, "abc", 1), expected)
    assert principal_components(df.limit(3), "abc", 1).isEmpty()


def test_correlations_use_pairwise_complete_rows(spark, tiny_blocks):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.integers(12, size=(150, 3)).cumsum(axis=1) / 3, columns=list("abc")
    ).assign(d=0.1)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    rows = [
        (1, *[None if np.isnan(value) else value for value in row])
        for row in pdf.to_numpy()
    ]
    actual_df = column_correlations(
        table(spark, "g int, a double, b double, c double, d double", *rows),
        ["g"],
        "abcd",
    )

    def compute_expected_row(x, y):
        pair_pdf = pdf[[x, y]].dropna()
        correlations = (
            (None, None)
            if y == "d"
            else (pair_pdf.corr().iat[0, 1], pair_pdf.rank().corr().iat[0, 1])
        )
        return 1, x, y, len(pair_pdf), *correlations

    assert_same_rows(
        actual_df,
        [compute_expected_row(*pair) for pair in ("ab", "ac", "ad", "bc", "bd", "cd")],
    )


@pytest.mark.parametrize("stratum_rows", [16_384, 300])
def test_bootstrap_intervals_are_accurate_and_deterministic(spark, stratum_rows):
    rng = np.random.default_rng(5)
    groups = {
        "skewed": rng.lognormal(size=1500),
        None: np.r_[np.ones(59), 1000.0],
        "few": np.arange(9.0),
    }
    rows = [
        (name, i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    values_df = table(spark, "g string, id bigint, v double", *rows, ("few", 99, None))

    def collect_intervals(df):
        return bootstrap_mean_intervals(
            df, ["g"], "v", "id", stratum_rows=stratum_rows
        ).collect()

    intervals = collect_intervals(values_df)
    assert_same_rows(intervals, collect_intervals(values_df.repartition(5)))
    assert len(intervals) == 3
    for row in intervals:
        brute_force.assert_bootstrap_interval(groups[row.g], *row[1:])


def test_bootstrap_with_two_row_strata_matches_unstratified_bootstrap(spark):
    values = np.random.default_rng(8).lognormal(size=60)
    df = table(
        spark, "g int, id bigint, v double", *[(1, *row) for row in enumerate(values)]
    )
    (interval,) = bootstrap_mean_intervals(
        df, ["g"], "v", "id", stratum_rows=2
    ).collect()
    brute_force.assert_bootstrap_interval(values, *interval[1:])


def test_k_means_finds_well_separated_clusters(spark):
    rng = np.random.default_rng(6)
    rows = [
        (i, *(rng.normal(size=2) / 10 + [i % 3 * 5, i % 3 % 2 * 5]), 4.0)
        for i in range(6000)
    ]
    points_df = table(
        spark, "id bigint, a double, b double, c double", *rows, (-1, None, 0.0, 0.0)
    )
    clustered_df = k_means(points_df, "id", "abc", 3)
    assert_same_rows(
        clustered_df.select("id", "cluster_no"), [(i, i % 3 + 1) for i in range(6000)]
    )
    assert_same_rows(clustered_df, k_means(points_df.repartition(5), "id", "abc", 3))


def test_k_means_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    values = [-1.0, 1.0] * 20_000 + [0.0, 0.001]
    clustered_df = k_means(
        table(spark, "id bigint, a double", *enumerate(values)), "id", "a", 6
    )
    assert_same_rows(
        clustered_df.groupBy("cluster_no").count(),
        [(1, 20_000), (2, 20_000), (3, 1), (4, 1)],
    )


def test_k_means_minimizes_cost_over_all_rows_and_raises_on_non_convergence(spark):
    values = np.random.default_rng(9).standard_t(2, size=(8000, 2))
    df = table(
        spark,
        "id bigint, a double, b double",
        *[(i, *row) for i, row in enumerate(values)],
    )
    cost = k_means(df, "id", "ab", 5).selectExpr("sum(distance * distance)").first()[0]
    assert cost <= 1.01 * brute_force.best_k_means_cost(
        (values - values.mean(0)) / values.std(0, ddof=1), 5, starts=15
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        k_means(df, "id", "ab", 5, tolerance=0, max_iterations=1)


def first_order_pool_curve(size, rate, times):
    return size * -np.expm1(-rate * np.asarray(times))


def test_one_pool_fits_minimize_sse(spark):
    rng = np.random.default_rng(7)
    days = np.array([1, 3, 7, 14, 28, 60.0])
    dense_times = np.sort(rng.uniform(0.01, 900, 30_000))
    groups = {f"erratic {i}": (days, rng.random(6) ** 4 + 1e-3) for i in range(150)}
    groups |= {
        "exact": (days, first_order_pool_curve(3, 0.1, days)),
        "accelerating": (days, days**2),
        "crowded": (10 + np.arange(5) / 1000, [0, 0, 0, 1, 1]),
        "logged": (
            dense_times,
            first_order_pool_curve(9, 0.004, dense_times)
            + rng.normal(size=len(dense_times)) / 10,
        ),
    }
    df = make_points_df(
        spark, **groups, short=([0, 1, 2, 3], [1, 2, 3, 4]), inert=(days, days * 0)
    )
    fits_df = fit_pools(
        df, ["g"], "x", "y", pools=1, rate_range=(0.001, 2), min_points=4
    )
    fits = {row.g: row for row in fits_df.collect()}
    assert set(fits) == set(groups)
    assert [fits["exact"].size, fits["exact"].rate] == pytest.approx([3, 0.1], rel=1e-4)
    for name, (times, values) in groups.items():
        assert fits[name].n_points == len(times)
        brute_force.assert_best_single_pool(
            times, np.array(values), fits[name].size, fits[name].rate, fits[name].sse
        )


def test_two_pool_fit_recovers_parameters(spark):
    days = np.array([0.5, 1, 2, 4, 7, 10, 14, 21, 30, 45, 60])
    df = make_points_df(
        spark,
        two=(
            days,
            first_order_pool_curve(1, 0.7, days)
            + first_order_pool_curve(6, 0.02, days),
        ),
        one=(days, first_order_pool_curve(2, 0.1, days)),
    )
    fits_df = fit_pools(
        df, ["g"], "x", "y", pools=2, rate_range=(0.001, 2), min_points=6
    )
    one_pool, two_pool = sorted(fits_df.collect())
    assert [
        two_pool.fast_size,
        two_pool.fast_rate,
        two_pool.slow_size,
        two_pool.slow_rate,
    ] == pytest.approx([1, 0.7, 6, 0.02], rel=1e-3)
    assert two_pool.two_pool_sse < 1e-9 < two_pool.sse
    assert max(one_pool.sse, one_pool.two_pool_sse) < 1e-9
    assert (
        one_pool.fast_size,
        one_pool.fast_rate,
        one_pool.slow_size,
        one_pool.slow_rate,
    ) == (0, None, one_pool.size, one_pool.rate)


@pytest.mark.parametrize(("max_steps", "converged"), [(1, False), (15, True)])
def test_poor_initial_guess_converges_on_all_points_or_is_flagged(
    spark, tiny_blocks, max_steps, converged
):
    times = np.linspace(0.1, 60, 500)
    values = (
        first_order_pool_curve(3, 0.1, times)
        + np.random.default_rng(10).normal(size=500) / 10
    )
    curve_df = (
        make_points_df(spark, long=(times, values)).dropna().withColumnRenamed("x", "t")
    )
    parameters = {
        "size": Parameter("-expm1(-rate * t)", 0, 99),
        "rate": Parameter("size * t * exp(-rate * t)", 0, 2),
    }
    initial_df = table(spark, "g string, size double, rate double", ("long", 2.0, 0.2))
    partitioner = BlockPartitioner.of(curve_df, ["g"], "t")
    (fit,) = refine_fits(
        curve_df,
        partitioner,
        initial_df,
        "size * -expm1(-rate * t)",
        parameters,
        max_steps,
    ).collect()
    assert (fit.n_points, fit.converged) == (500, converged)
    if converged:
        brute_force.assert_best_single_pool(times, values, fit.size, fit.rate, fit.sse)
