"""Brute-force NumPy reference implementations used to verify the distributed fits."""

import numpy as np
import pytest


def least_squares(predictors, response):
    """Return (coefficient, standard error, r2) for the intercept, followed by each predictor."""
    design = np.c_[np.ones(len(response)), predictors]
    coefficients = np.linalg.lstsq(design, response)[0]
    sse = ((response - design @ coefficients) ** 2).sum()
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design))
        * sse
        / (len(design) - design.shape[1])
    )
    r2 = 1 - sse / ((response - response.mean()) ** 2).sum()
    return [
        (coefficient, std_error, r2)
        for coefficient, std_error in zip(coefficients, std_errors, strict=True)
    ]


def assert_least_huber_loss(x, y, fit):
    """Assert that the fit minimises Huber loss. The loss is convex, so checking for a zero gradient suffices."""
    x_scaled = (x - x.mean()) / x.std()
    delta = (
        1.345
        * 1.4826
        * np.median(np.abs(y - np.polyval(np.polyfit(x_scaled, y, 1), x_scaled)))
    )
    assert (fit.n, fit.huber_delta) == (len(x), pytest.approx(delta))
    clipped_residuals = np.clip(y - fit.intercept - fit.slope * x, -delta, delta)
    assert (
        max(abs(clipped_residuals.mean()), abs((clipped_residuals * x_scaled).mean()))
        < 1e-8 * delta
    )


def assert_bootstrap_interval(values, n, mean, low, high):
    assert (n, mean) == (len(values), pytest.approx(values.mean()))
    if n < 10:
        assert (low, high) == (None, None)
        return
    means = np.random.default_rng(0).choice(values, size=(20_000, n)).mean(axis=1)
    tolerance = 0.3 * values.std(ddof=1) / np.sqrt(n) + 1e-9
    assert [low, high] == pytest.approx(
        np.quantile(means, [0.025, 0.975]), abs=tolerance
    )


def assert_best_single_pool(times, values, size, rate, sse):
    assert size >= 0 and 0.001 <= rate <= 2
    assert sse == pytest.approx(
        ((values + size * np.expm1(-rate * times)) ** 2).sum(), abs=1e-12
    )
    basis = -np.expm1(-np.outer(np.geomspace(0.001, 2, 1500), times))
    min_sse = (
        values @ values
        - (np.maximum(basis @ values, 0) ** 2 / (basis**2).sum(axis=1)).max()
    )
    assert sse <= min_sse + 2e-7 * (values @ values)


def best_two_pool_error(times, values):
    """Return the minimum SSE of a two-pool model with non-negative pool sizes, by grid search over rates."""
    basis = -np.expm1(-np.outer(np.geomspace(0.001, 2, 60), times))
    designs = basis[np.column_stack(np.triu_indices(len(basis), 1))].swapaxes(1, 2)
    sizes = np.linalg.pinv(designs) @ values
    sse = ((values - (designs @ sizes[:, :, None])[:, :, 0]) ** 2).sum(axis=1)
    return sse[(sizes >= 0).all(axis=1)].min(initial=np.inf)


def best_k_means_cost(points, k, starts=60):
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        best_cost = min(
            best_cost,
            ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum(),
        )
    return best_cost
