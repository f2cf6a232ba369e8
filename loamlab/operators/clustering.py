"""Deterministic k-means on standardised columns.

MLlib's k-means uses a single initialisation that depends on how rows are partitioned. Lab data contain
outliers that make a single initialisation unreliable, and soil types must not change between reruns.
This module uses k-means|| (Bahmani et al., 2012) to sample candidate centres from all rows by hashing
their ids, and initialises multiple runs from those candidates. Each Lloyd iteration updates all runs in
one pass over the full dataset, and the run with the lowest total cost is selected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loamlab.functions.cleaning import quoted
from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import drop_missing
from loamlab.operators.covariance import compute_group_moments
from loamlab.session import pickle_by_value

_NUM_STARTS = 24
_SEEDING_PASSES = 3
_CANDIDATES_PER_CLUSTER = 40
_REFINEMENT_STEPS = 20
_ROW_BATCH_SIZE = 4096
# Squared distance below which two points are treated as duplicates.
_DISTANCE_TOLERANCE = 1e-12


class _ClusterStats(NamedTuple):
    """Full-dataset statistics for one set of centres. `moved` counts rows reassigned since the previous centres."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    lowest_ids: np.ndarray
    cost: float
    moved: int


def k_means(
    df: DataFrame,
    row_id: str,
    columns: Sequence[str],
    k: int,
    tolerance: float = 0.005,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each complete row's `cluster_no` and its `distance` from the cluster mean.

    Clusters are numbered in order of their minimum `row_id`, which must be an integer. A run converges
    when the fraction of rows that would be reassigned is at most `tolerance`. Raises `ArithmeticError`
    if any run needs more than `max_iterations`. `df` is scanned once per iteration.
    """
    moments = compute_group_moments(df, [], columns).get(())
    if moments is None:
        return df.selectExpr(quoted(row_id), "0 AS cluster_no", "0D AS distance").limit(
            0
        )
    standardised_exprs = [
        f"({quoted(name)} - ({mean}D)) * {scale}D"
        for name, mean, scale in zip(columns, moments.mean, moments.scale, strict=True)
    ]
    points_df = drop_missing(df, columns).selectExpr(
        f"bigint({quoted(row_id)}) AS id",
        f"array({', '.join(standardised_exprs)}) AS point",
    )
    best_run = _run_multistart_kmeans(
        points_df, _candidates(points_df, k), k, tolerance * moments.n, max_iterations
    )
    centres = best_run.centres
    means = best_run.means
    cluster_numbers = np.argsort(np.argsort(best_run.lowest_ids)).astype(np.int32) + 1

    def assign_clusters(batch: pa.RecordBatch, points: np.ndarray) -> dict:
        labels = _nearest_centre(points, centres)
        distance = np.linalg.norm(points - means[labels], axis=1)
        return {
            "id": batch["id"],
            "cluster_no": cluster_numbers[labels],
            "distance": distance,
        }

    return _map_points(
        points_df, assign_clusters, "id bigint, cluster_no int, distance double"
    ).withColumnRenamed("id", row_id)


def _run_multistart_kmeans(
    points_df: DataFrame,
    candidates: np.ndarray,
    k: int,
    max_reassigned: float,
    max_iterations: int,
) -> _ClusterStats:
    rng, (candidate_stats,) = np.random.default_rng(0), _compute_cluster_stats(
        points_df, [(candidates, candidates)]
    )
    initial_centres = [
        _init_centres(candidate_stats.means, candidate_stats.sizes, k, rng)
        for _ in range(_NUM_STARTS)
    ]
    active_runs, converged_runs = (
        _compute_cluster_stats(
            points_df, list(zip(initial_centres, initial_centres, strict=True))
        ),
        [],
    )
    for _ in range(max_iterations):
        updated_runs = _compute_cluster_stats(
            points_df,
            [
                (_update_centres(stats, candidates), stats.centres)
                for stats in active_runs
            ],
        )
        steps = [
            (current, updated, current.sizes.all() and updated.moved <= max_reassigned)
            for current, updated in zip(active_runs, updated_runs)
        ]
        converged_runs += [
            current for current, _, has_converged in steps if has_converged
        ]
        if not (
            active_runs := [
                updated for _, updated, has_converged in steps if not has_converged
            ]
        ):
            # Compare as float32 so that nondeterministic summation error does not break ties between equal costs.
            return min(converged_runs, key=lambda stats: np.float32(1 + stats.cost))
    raise ArithmeticError(f"k-means did not settle in {max_iterations} iterations.")


def _map_points(
    points_df: DataFrame,
    transform: Callable[[pa.RecordBatch, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROW_BATCH_SIZE):
                yield pa.record_batch(
                    transform(
                        chunk,
                        chunk["point"].flatten().to_numpy().reshape(len(chunk), -1),
                    )
                )

    return points_df.mapInArrow(pickle_by_value(map_batches), schema)


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres[_nearest_centre(points, centres)]) ** 2).sum(axis=1)


def _candidates(points_df: DataFrame, k: int) -> np.ndarray:
    """Sample candidate centres in passes, weighting rows by squared distance to the nearest existing candidate."""

    def add_squared_distance(batch: pa.RecordBatch, points: np.ndarray) -> dict:
        squared_distances = (
            _min_squared_distances(points, np.array(candidates))
            if candidates
            else np.ones(len(points))
        )
        return {"id": batch["id"], "point": batch["point"], "gap": squared_distances}

    candidates: list[list[float]] = []
    for pass_number in count(1):
        # Weighted sampling: give each row an exponential sort key with its weight as the rate, then take the smallest.
        sort_key_expr = f"-ln((shiftrightunsigned(xxhash64(id, {pass_number}), 11) + 1) / pow(2, 53)) / gap AS clock"
        eligible_df = _map_points(
            points_df,
            add_squared_distance,
            "id bigint, point array<double>, gap double",
        ).where(f"gap > {_DISTANCE_TOLERANCE}")
        sampled_rows = (
            eligible_df.selectExpr("point", sort_key_expr)
            .orderBy("clock")
            .take(_CANDIDATES_PER_CLUSTER * k)
        )
        for row in sampled_rows:
            if (
                not candidates
                or _min_squared_distances(np.array([row.point]), np.array(candidates))
                > _DISTANCE_TOLERANCE
            ):
                candidates.append(row.point)
        if not sampled_rows or (
            pass_number >= _SEEDING_PASSES and len(candidates) >= k
        ):
            return np.array(candidates)


def _init_centres(
    candidate_means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centres with k-means++ on the means of the candidate clusters, weighted by row count."""
    centres = candidate_means[:0]
    sampling_weights = weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                candidate_means[
                    rng.choice(
                        len(candidate_means),
                        p=sampling_weights / sampling_weights.sum(),
                    )
                ],
            ]
        )
        squared_distances = _min_squared_distances(candidate_means, centres)
        sampling_weights = (
            weights * squared_distances * (squared_distances > _DISTANCE_TOLERANCE)
        )
    for _ in range(_REFINEMENT_STEPS):
        member_weights = (
            _nearest_centre(candidate_means, centres)
            == np.arange(len(centres))[:, None]
        ) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centres = np.divide(
            member_weights @ candidate_means,
            cluster_weights,
            out=centres,
            where=cluster_weights > 0,
        )
    return centres


def _update_centres(stats: _ClusterStats, candidates: np.ndarray) -> np.ndarray:
    """Return the cluster means, reinitialising each empty cluster at the candidate farthest from its nearest centre."""
    centres = stats.means.copy()
    for empty_cluster in np.flatnonzero(stats.sizes == 0):
        centres[empty_cluster] = candidates[
            _min_squared_distances(candidates, centres).argmax()
        ]
    return centres


def _compute_cluster_stats(
    points_df: DataFrame, runs: Sequence[tuple[np.ndarray, np.ndarray]]
) -> list[_ClusterStats]:
    """Compute statistics for each (centres, previous centres) pair in a single pass over all rows."""
    num_features = runs[0][0].shape[1]

    def aggregate_batch(batch: pa.RecordBatch, points: np.ndarray) -> dict:
        partials = []
        for run_index, (centres, previous_centres) in enumerate(runs):
            labels = _nearest_centre(points, centres)
            offsets = points - centres[labels]
            order = np.argsort(labels)
            terms = np.c_[
                np.ones(len(points)),
                labels != _nearest_centre(points, previous_centres),
                (offsets**2).sum(axis=1),
                offsets,
            ]
            unique_labels, start_indices = np.unique(labels[order], return_index=True)
            min_ids = np.minimum.reduceat(batch["id"].to_numpy()[order], start_indices)
            partials.append(
                [
                    np.full(len(unique_labels), run_index),
                    unique_labels,
                    min_ids,
                    *np.add.reduceat(terms[order], start_indices).T,
                ]
            )
        return dict(
            zip(
                ["start", "cluster", "lowest", *sum_columns],
                map(np.concatenate, zip(*partials)),
                strict=True,
            )
        )

    sum_columns = [
        "size",
        "moved",
        "spread",
        *[f"offset_{axis}" for axis in range(num_features)],
    ]
    schema = ", ".join(
        [
            "start bigint, cluster bigint, lowest bigint",
            *[f"{name} double" for name in sum_columns],
        ]
    )
    sum_exprs = {name: f"sum({name})" for name in sum_columns}
    totals_df = summarise(
        _map_points(points_df, aggregate_batch, schema),
        ["start", "cluster"],
        lowest="min(lowest)",
        **sum_exprs,
    )
    totals = np.zeros(
        (len(runs), max(len(centres) for centres, _ in runs), len(sum_columns))
    )
    lowest_ids = np.zeros(totals.shape[:2], np.int64)
    for run_index, cluster, min_id, *values in totals_df.collect():
        lowest_ids[run_index, cluster], totals[run_index, cluster] = min_id, values

    def build_stats(
        centres: np.ndarray, run_totals: np.ndarray, min_ids: np.ndarray
    ) -> _ClusterStats:
        sizes, reassigned_counts, sse = run_totals[:, :3].T
        shifts = run_totals[:, 3:] / np.maximum(sizes, 1)[:, None]
        cost = sse.sum() - sizes @ (shifts**2).sum(axis=1)
        return _ClusterStats(
            centres,
            sizes,
            centres + shifts,
            min_ids,
            cost,
            int(reassigned_counts.sum()),
        )

    return [
        build_stats(
            centres,
            totals[run_index, : len(centres)],
            lowest_ids[run_index, : len(centres)],
        )
        for run_index, (centres, _) in enumerate(runs)
    ]
