"""Change detection: find the master table rows affected by inserted, updated or deleted source rows.

Each source row maps to the master table through one join key: a sample id, or a site and horizon.
A checksum of all rows per key records the inputs the master was built from. Comparing checksums
detects changes regardless of the rows' entry timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.operators.aggregates import summarise
from loamlab.operators.joins import semi_join
from loamlab.session import materialize, run_concurrently
from loamlab.sources.lab import ASSAY_TABLES, SAMPLE_ID, SAMPLE_LABEL, Lab
from loamlab.sources.schemas import HORIZON_LEVELS

END_OF_TIME = datetime.max
"""Sentinel cutoff for a load that includes all rows, even those without an entry timestamp."""
CHANGE_KEY = ["route", "number", "horizon"]

_RESULT_TABLES = (*ASSAY_TABLES, "side_sheets")

# A route identifies how a source row joins to a sample: by sample id, by the sample's label in
# the register, or by a label on its cores.
_BY_ID, _BY_REGISTERED_LABEL, _BY_CORE_LABEL = range(3)
_TABLE_ROUTES = dict.fromkeys(("samples", *ASSAY_TABLES), _BY_ID) | {
    "toc": _BY_REGISTERED_LABEL
}
_SHEET_ROUTES = {
    "beaker": _BY_ID,
    **dict.fromkeys(("elements", "saturation"), _BY_REGISTERED_LABEL),
    **dict.fromkeys(("supplementary", "cec", "particles"), _BY_CORE_LABEL),
}


def filter_entered_before(lab: Lab, cutoff: datetime) -> Lab:
    """Return a `Lab` with its result tables filtered to rows entered before `cutoff`."""
    return lab.with_tables(
        {
            name: lab.as_written(name).where(_is_before(cutoff))
            for name in _RESULT_TABLES
        }
    )


def find_changed_keys(
    lab: Lab, previous_checksums: DataFrame | None, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Return the changed keys for each successive load, with their new `checksum` (0 if no rows remain).

    `previous_checksums` holds the state before the first load. All loads are computed in a single pass.
    """
    rows = _hash_source_rows(lab).withColumn("checksum", F.lit(None).cast("bigint"))
    rows = (
        rows
        if previous_checksums is None
        else rows.unionByName(previous_checksums, allowMissingColumns=True)
    )
    hash_sums = [
        f"sum(row_hash) FILTER (WHERE is_register OR {_is_before(cutoff)})"
        for cutoff in cutoffs
    ]
    checksums = [
        "max(checksum)",
        *[f"bigint(pmod({hash_sum}, {2**63 - 1}))" for hash_sum in hash_sums],
    ]
    history = summarise(
        rows,
        CHANGE_KEY,
        steps=f"array({', '.join(f'coalesce({expr}, 0)' for expr in checksums)})",
    )
    changed = materialize(history.where("array_min(steps) < array_max(steps)"))
    return [
        changed.where(f"steps[{load}] != steps[{load + 1}]").selectExpr(
            *CHANGE_KEY, f"steps[{load + 1}] AS checksum"
        )
        for load in range(len(cutoffs))
    ]


def find_affected_samples(lab: Lab, keys: DataFrame) -> DataFrame:
    """Return the distinct ids of samples affected by the given change keys."""

    def lookup_ids_by_label(table: str, route: int) -> DataFrame:
        labels = keys.where(f"route = {route}").selectExpr(
            "number AS pedon_id", "horizon"
        )
        return semi_join(
            lab.checked(table).select(*SAMPLE_ID, *SAMPLE_LABEL), labels, SAMPLE_LABEL
        ).select(SAMPLE_ID)

    by_label = lookup_ids_by_label("samples", _BY_REGISTERED_LABEL).union(
        lookup_ids_by_label("cores", _BY_CORE_LABEL)
    )
    return (
        by_label.union(keys.where(f"route = {_BY_ID}").select("number"))
        .where("unique_id IS NOT NULL")
        .distinct()
    )


def filter_to_samples(lab: Lab, sample_ids: DataFrame) -> Lab:
    """Return a `Lab` filtered to the given samples and the results that can join to them. Each table is read once.

    `sample_ids` should be a materialized table, so that Spark can tell whether it is small enough to
    broadcast and avoid shuffling the large sheets.
    """

    def filter_table(name: str, keys: DataFrame) -> DataFrame:
        return materialize(
            semi_join(lab.as_written(name), keys, keys.columns, match_nulls=False)
        )

    def filter_all(names: Sequence[str], keys: DataFrame) -> dict[str, DataFrame]:
        return run_concurrently(
            lab.spark, {name: partial(filter_table, name, keys) for name in names}
        )

    by_id = filter_all(
        [
            name
            for name, route in (_TABLE_ROUTES | _SHEET_ROUTES).items()
            if route == _BY_ID
        ],
        sample_ids,
    )
    pedon_ids = (
        by_id["samples"]
        .select("pedon_id")
        .union(by_id["cores"].select("pedon_id"))
        .distinct()
    )
    return lab.with_tables(
        by_id | filter_all(["toc", "side_sheets"], materialize(pedon_ids))
    )


def _is_before(cutoff: datetime) -> str:
    return "true" if cutoff == END_OF_TIME else f"entered_at < TIMESTAMP_NTZ '{cutoff}'"


def _hash_source_rows(lab: Lab) -> DataFrame:
    """Return the change key and row hash for every source row of the master table."""

    def hash_table_rows(name: str, route_expr: str, horizon_expr: str) -> DataFrame:
        is_register = name == "samples"
        hashed = lab.as_written(name).selectExpr(
            "*", f"{route_expr} AS route", "xxhash64(*) AS row_hash"
        )
        return hashed.where("route IS NOT NULL").selectExpr(
            "route",
            f"IF(route = {_BY_ID}, unique_id, pedon_id) AS number",
            f"IF(route = {_BY_ID}, NULL, {horizon_expr}) AS horizon",
            f"cast(xxhash64(row_hash, {_null_flags_expr(lab.as_written(name))}) AS decimal(20)) AS row_hash",
            f"{is_register} AS is_register",
            (
                "cast(NULL AS timestamp_ntz) AS entered_at"
                if is_register
                else "entered_at"
            ),
        )

    def build_case_expr(values: dict[str, object]) -> str:
        return f"CASE sheet {' '.join(f'WHEN {sheet!r} THEN {value}' for sheet, value in values.items())} END"

    tables = [
        hash_table_rows(name, str(route), _checked_horizon(name))
        for name, route in _TABLE_ROUTES.items()
    ]
    horizon_case = build_case_expr(
        {sheet: _checked_horizon(sheet) for sheet in _SHEET_ROUTES}
    )
    return reduce(
        DataFrame.union,
        tables,
        hash_table_rows("side_sheets", build_case_expr(_SHEET_ROUTES), horizon_case),
    )


def _null_flags_expr(table: DataFrame) -> str:
    """Build a null bitmask expression. Spark's hashes skip nulls, so they can miss a value moving between columns."""
    return " + ".join(
        f"IF({name} IS NULL, {1 << index}L, 0L)"
        for index, name in enumerate(table.columns)
    )


def _checked_horizon(name: str) -> str:
    return (
        f"IF(horizon IN {HORIZON_LEVELS[name]}, horizon, NULL)"
        if name in HORIZON_LEVELS
        else "horizon"
    )
