"""Single-pass analyses based on a covariance matrix: linear regression, PCA and linear discriminant analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamlab.functions.cleaning import quoted
from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import derive_columns, drop_missing
from loamlab.session import collect_summary, create_local_df

# Predictors count as linearly dependent if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The count, means and sample covariances of one group's complete rows."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """The standardisation factor (1 / standard deviation) of each column; 0 for a constant column."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, computed as the covariance of the standardised columns."""
        return self.covariance * np.outer(self.scale, self.scale)


def compute_group_moments(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> dict[tuple, Moments]:
    """Collect moments by group key, for a small number of groups. If `by` is empty, the key is the empty tuple."""
    names = [quoted(name) for name in columns]
    rows, cols = np.triu_indices(len(names))
    summary_df = summarise(
        drop_missing(df, columns),
        by,
        n="count(*)",
        mean=f"array({', '.join(f'avg({name})' for name in names)})",
        varies=f"array({', '.join(f'min({name}) < max({name})' for name in names)})",
        upper=f"array({', '.join(f'covar_pop({names[i]}, {names[j]})' for i, j in zip(rows, cols, strict=True))})",
    )
    moments = {}
    for *key, n, mean, has_variance, upper_triangle in collect_summary(
        summary_df.where("n > 0")
    ):
        covariance = np.zeros((len(names), len(names)))
        covariance[rows, cols] = covariance[cols, rows] = (
            np.array(upper_triangle) * n / max(n - 1, 1)
        )
        # Zero out constant columns: merging partial aggregates can leave them with a tiny nonzero variance.
        moments[tuple(key)] = Moments(
            n, np.array(mean), covariance * np.outer(has_variance, has_variance)
        )
    return moments


def multiple_regression(
    df: DataFrame,
    by: Sequence[str],
    predictors: Sequence[str],
    response: str,
    min_rows: int = 10,
) -> DataFrame:
    """Fit ordinary least squares per group, returning one row per `term` with its classical standard error.

    Groups with too few complete rows or with linearly dependent predictors are omitted.
    """
    results = []
    for key, moments in compute_group_moments(df, by, [*predictors, response]).items():
        n, correlation, scale = (
            moments.n,
            moments.correlation[:-1, :-1],
            moments.scale[:-1],
        )
        if (
            n < max(min_rows, len(predictors) + 2)
            or np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE
        ):
            continue
        gram_inverse = np.linalg.inv(correlation) * np.outer(scale, scale) / (n - 1)
        cross_products = moments.covariance[:-1, -1] * (n - 1)
        total_ss = moments.covariance[-1, -1] * (n - 1)
        slopes = gram_inverse @ cross_products
        predictor_means = moments.mean[:-1]
        residual_ss = max(total_ss - slopes @ cross_products, 0.0)
        residual_variance = residual_ss / (n - len(predictors) - 1)

        coefficients = [moments.mean[-1] - slopes @ predictor_means, *slopes]
        std_errors = np.sqrt(
            residual_variance
            * np.array(
                [
                    1 / n + predictor_means @ gram_inverse @ predictor_means,
                    *np.diag(gram_inverse),
                ]
            )
        )
        r2 = 1 - residual_ss / total_ss if total_ss > 0 else None
        terms = zip(["intercept", *predictors], coefficients, std_errors, strict=True)
        results += [
            (*key, term, n, coefficient, std_error, r2)
            for term, coefficient, std_error in terms
        ]
    fit_schema = StructType.fromDDL(
        "term string, n bigint, coefficient double, std_error double, r2 double"
    )
    return create_local_df(
        df.sparkSession,
        results,
        StructType([df.schema[name] for name in by] + fit_schema.fields),
    )


def principal_components(
    df: DataFrame, columns: Sequence[str], num_components: int
) -> DataFrame:
    """Return the leading PCA loadings of the standardised columns, each with its largest-magnitude entry positive.

    There must be more complete rows than columns; otherwise the result is empty.
    """
    moments = compute_group_moments(df, [], columns).get(())
    results = []
    if moments and moments.n > len(columns):
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        total_variance = eigenvalues.sum()
        for component in range(1, num_components + 1):
            variance, eigenvector = (
                max(eigenvalues[-component], 0.0),
                eigenvectors[:, -component],
            )
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            variance_ratio = variance / total_variance if total_variance > 0 else None
            results += [
                (component, *entry, variance, variance_ratio)
                for entry in zip(columns, loadings, strict=True)
            ]
    schema = "component int, property string, loading double, eigenvalue double, explained_share double"
    return create_local_df(df.sparkSession, results, schema)


def linear_discriminant(
    train_df: DataFrame,
    df: DataFrame,
    label: str,
    features: Sequence[str],
    shrinkage: float = 0.01,
) -> DataFrame:
    """Fit LDA on `train_df` and add the most probable label to `df` as `predicted`, with its `probability`.

    Classes are modelled as normal distributions with a shared covariance. Unlike MLlib's
    iterative classifiers, this scans the training data once. Features must not contain nulls.
    """
    class_moments = dict(
        sorted(compute_group_moments(train_df, [label], features).items())
    )
    counts = np.array([m.n for m in class_moments.values()])
    means = np.array([m.mean for m in class_moments.values()])
    overall_mean = counts @ means / counts.sum()
    centred_means = means - overall_mean
    pooled_covariance = (
        sum(m.covariance * (m.n - 1) for m in class_moments.values()) / counts.sum()
    )
    total_variance = (
        np.diag(pooled_covariance) + counts @ centred_means**2 / counts.sum()
    )
    weights = np.linalg.solve(
        pooled_covariance
        + np.diag(np.where(total_variance > 1e-18, shrinkage * total_variance, 1)),
        centred_means.T,
    ).T
    biases = np.log(counts) - (weights * (overall_mean + centred_means / 2)).sum(axis=1)

    coefficients_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in row)})"
        for row in np.c_[biases, weights]
    )
    score_expr = " + ".join(
        [
            "w[0]",
            *[f"w[{index}] * {quoted(name)}" for index, name in enumerate(features, 1)],
        ]
    )
    return derive_columns(
        df,
        _scores=f"transform(array({coefficients_sql}), w -> {score_expr})",
        _best="array_max(_scores)",
        predicted=F.element_at(
            F.lit([name for (name,) in class_moments]),
            F.expr("int(array_position(_scores, _best))"),
        ),
        probability="1 / aggregate(_scores, 0D, (total, score) -> total + exp(score - _best))",
    ).drop("_scores", "_best")
