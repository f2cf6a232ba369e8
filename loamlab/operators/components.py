"""Connected components of a graph of 64-bit ids.

Each iteration applies the large-star and small-star steps of Kiveris et al. (2014). They converge on
any chain in a logarithmic number of iterations and use only aggregates and joins, so a high-degree
node's neighbours are never collected in one task. Between iterations, each batch of edges is contracted
locally. Since connected ids tend to be close together, this usually leaves few iterations to run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loamlab.operators.aggregates import summarise
from loamlab.operators.joins import join_skewed_left
from loamlab.session import materialize, pickle_by_value


def connected_components(
    edges_df: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each connected `node` with its component's `root` (minimum id). Roots have no row of their own."""
    endpoints_sql = f"bigint({src_column}), bigint({dst_column})"
    directed_edges_df = edges_df.selectExpr(
        f"greatest({endpoints_sql}) AS node", f"least({endpoints_sql}) AS root"
    ).where("node > root")
    forest_df = _contract_edges(directed_edges_df)
    while not _has_converged(forest_df):
        forest_df = _contract_edges(_small_star(_large_star(forest_df)))
    return forest_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return summarise(edges_df, ["node"], lowest="min(root)")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return join_skewed_left(edges_df, min_neighbours_df, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = join_skewed_left(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every `node` has exactly one outgoing edge, to a `root` that has none."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node AS id, 1 AS down), struct(root AS id, 0 AS down)))"
    )
    return (
        summarise(endpoints_df, ["id"], unsettled="max(down) = 1 AND count(*) > 1")
        .where("unsettled")
        .isEmpty()
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    sorted_edges_df = edges_df.distinct().orderBy("node", "root")
    return materialize(
        sorted_edges_df.mapInArrow(
            pickle_by_value(_contract_batches), "node bigint, root bigint"
        )
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(ids))
        while not np.array_equal(*(roots := parent[endpoints])):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        is_non_root = ids[parent] != ids
        yield pa.record_batch(
            {"node": ids[is_non_root], "root": ids[parent][is_non_root]}
        )
