"""Exact geospatial nearest-neighbour search that avoids joining all pairs of sites within range.

Sites are clustered, so the number within a fixed radius grows with the data. The search therefore
uses a hierarchical grid of progressively smaller cubes. A cube is pruned as soon as a known donor is
closer than any part of it, and is joined to its individual donors only once it contains few of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlab.functions.sphere import to_cartesian, great_circle_km
from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import derive_columns
from loamlab.session import materialize

_AXES = "xyz"
_QUERY_COLUMNS = ["kind", "site", "latitude", "longitude", *_AXES]
_SPLITS_PER_AXIS = 4
# Floating-point tolerance for pruning cubes, and the size below which they are no longer subdivided.
_RESOLUTION_KM = 1e-8


def find_nearest_other_site(
    queries: DataFrame, donors: DataFrame, max_km: float, donors_per_cube: int = 128
) -> DataFrame:
    """Return `donor_id` and `distance_km` of the nearest donor in range for each `kind` and `site` in `queries`.

    Both tables must have the columns `kind`, `site`, `latitude` and `longitude`, with one location
    per site. A donor must be of the same kind and from a different site; ties are broken by the lowest
    `donor_id`. Query sites with no matching donor are omitted.
    """
    cartesian_columns = to_cartesian(F.col("latitude"), F.col("longitude"))
    donors = _prune_colocated_donors(donors).withColumns(cartesian_columns)
    donors = materialize(
        donors.withColumnsRenamed(
            {name: f"donor_{name}" for name in _QUERY_COLUMNS[1:]}
        )
    )

    size = outer_size = 2.0 * max_km
    frontier = _find_cubes_in_range(
        queries.select(_QUERY_COLUMNS[:4]).distinct().withColumns(cartesian_columns),
        max_km,
        size,
    )
    candidates = []
    while True:
        cubes = _summarise_cubes(donors, frontier, outer_size, size)
        candidate_cubes = materialize(_filter_candidate_cubes(frontier, cubes))
        should_split = (F.col("donors") > donors_per_cube) & F.lit(
            size > _RESOLUTION_KM
        )
        indexed_donors = derive_columns(donors, cube=_donor_cube_expr(size))
        candidates.append(
            candidate_cubes.where(~should_split).join(indexed_donors, ["kind", "cube"])
        )
        frontier = candidate_cubes.where(should_split).selectExpr(
            *_QUERY_COLUMNS, "bound", "cube AS outer_cube"
        )
        if frontier.isEmpty():
            return _select_nearest(reduce(DataFrame.unionByName, candidates), max_km)
        outer_size, size = size, size / _SPLITS_PER_AXIS


def _prune_colocated_donors(donors: DataFrame) -> DataFrame:
    """Keep the only two possible matches per kind and location: the lowest id, and the lowest from another site."""
    per_site = summarise(donors, _QUERY_COLUMNS[:4], donor_id="min(donor_id)")
    location_window = Window.partitionBy("kind", "latitude", "longitude").orderBy(
        "donor_id"
    )
    return (
        per_site.withColumn("_place", F.row_number().over(location_window))
        .where("_place <= 2")
        .drop("_place")
    )


def _donor_cube_expr(size: float) -> str:
    return f"xxhash64({', '.join(f'floor(donor_{axis} / {size}D)' for axis in _AXES)})"


def _find_cubes_in_range(queries: DataFrame, max_km: float, size: float) -> DataFrame:
    index_exprs = {
        f"_{axis}": f"explode(sequence(floor(({axis} - {max_km}) / {size}), floor(({axis} + {max_km}) / {size})))"
        for axis in _AXES
    }
    outer_cube = f"xxhash64({', '.join(index_exprs)}) AS outer_cube"
    return derive_columns(queries, **index_exprs).selectExpr(
        *_QUERY_COLUMNS, f"double({max_km}) AS bound", outer_cube
    )


def _summarise_cubes(
    donors: DataFrame, frontier: DataFrame, outer_size: float, size: float
) -> DataFrame:
    """Compute each cube's donor count, bounding box and two representative donors, from distinct sites if possible."""
    indexed_donors = derive_columns(
        donors, outer_cube=_donor_cube_expr(outer_size), cube=_donor_cube_expr(size)
    )
    if size < outer_size:
        indexed_donors = indexed_donors.join(
            frontier.select("kind", "outer_cube").distinct(),
            ["kind", "outer_cube"],
            "left_semi",
        )
    agg_exprs = {"donors": "count(*)"}
    for agg in ("min", "max"):
        agg_exprs[f"{agg}_site"] = f"{agg}(donor_site)"
        agg_exprs |= {f"{agg}_{axis}": f"{agg}(donor_{axis})" for axis in _AXES}
        agg_exprs |= {
            f"{agg}_site_{axis}": f"{agg}_by(donor_{axis}, donor_site)"
            for axis in _AXES
        }
    return summarise(indexed_donors, ["kind", "outer_cube", "cube"], **agg_exprs)


def _filter_candidate_cubes(frontier: DataFrame, cubes: DataFrame) -> DataFrame:
    """Keep the cubes that may contain a query site's nearest donor.

    Uses Euclidean distance, which ranks donors in the same order as great-circle distance.
    """

    def build_norm_expr(template: str) -> str:
        return (
            f"sqrt({' + '.join(f'pow({template.format(axis)}, 2)' for axis in _AXES)})"
        )

    upper_bounds = [
        f"IF({agg}_site != site, {build_norm_expr('{0} - ' + agg + '_site_{0}')}, NULL)"
        for agg in ("min", "max")
    ]
    box_distance = build_norm_expr("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    is_within_bound = f"gap <= bound + {_RESOLUTION_KM}"
    return (
        derive_columns(frontier.join(cubes, ["kind", "outer_cube"]), gap=box_distance)
        .where(is_within_bound)
        .selectExpr(
            *_QUERY_COLUMNS,
            "cube",
            "donors",
            "gap",
            f"least(bound, {', '.join(upper_bounds)}) AS bound",
        )
        .withColumn("bound", F.min("bound").over(Window.partitionBy("kind", "site")))
        .where(is_within_bound)
    )


def _select_nearest(candidates: DataFrame, max_km: float) -> DataFrame:
    distance = great_circle_km(
        *map(F.col, ["latitude", "longitude", "donor_latitude", "donor_longitude"])
    )
    squared_chord = " + ".join(f"pow({axis} - donor_{axis}, 2)" for axis in _AXES)
    eligible = candidates.where(
        f"site != donor_site AND sqrt({squared_chord}) <= bound + {_RESOLUTION_KM}"
    )
    nearest = summarise(
        eligible.withColumn("distance_km", distance),
        ["kind", "site"],
        best="min(struct(distance_km, donor_id))",
    )
    return nearest.select("kind", "site", "best.donor_id", "best.distance_km").where(
        F.col("distance_km") <= max_km
    )
