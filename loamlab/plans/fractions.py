"""Transformations for the coarse (sand and particulate organic matter) and fine (silt and clay) size fractions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import null_if_not_in
from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import (
    clamp_negative,
    derive_columns,
    drop_columns,
    drop_missing,
)
from loamlab.operators.joins import left_join
from loamlab.operators.reshape import pivot_wider
from loamlab.plans.carbon import RUN_KEY
from loamlab.sources.lab import SAMPLE_LABEL
from loamlab.sources.schemas import FRACTION_LEVELS

_PAN_TOTALS = {
    "total_sc_pan_g": "pan_sc1_weight_g + coalesce(pan_sc2_weight_g, 0)",
    "total_sc_and_pan_g": "pan_and_sc1_weight_g + coalesce(pan_and_sc2_weight_g, 0)",
}


def add_pan_totals(weights: DataFrame) -> DataFrame:
    """Add the total tare and gross weights of the fine fraction's pans. Most samples need only one pan."""
    return derive_columns(weights, **_PAN_TOTALS)


def size_fractions(
    weights: DataFrame, keep_columns: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute each fraction's mass and share of the soil, and the overall recovery percentage."""
    formulas = {
        "coarse_fraction_g": "sand_and_pom_and_pan_weight_g - sand_pom_pan_weight_g",
        "fine_fraction_g": "total_sc_and_pan_g - total_sc_pan_g",
        "recovery_percent": "try_divide(coarse_fraction_g + fine_fraction_g, soil_weight_g) * 100",
        "relative_coarse_fraction": "try_divide(coarse_fraction_g, soil_weight_g)",
        "relative_fine_fraction": "try_divide(fine_fraction_g, soil_weight_g)",
        "fine_coarse_ratio": "try_divide(relative_fine_fraction, relative_coarse_fraction)",
    }
    fractions = derive_columns(add_pan_totals(weights), **formulas)
    return fractions.selectExpr(*keep_columns, "soil_weight_g", *_PAN_TOTALS, *formulas)


def fraction_elements(elements: DataFrame) -> DataFrame:
    """Pivot carbon, nitrogen and isotope values by fraction, using the latest entry per sample and fraction.

    Only carbon is clamped to zero, since negative isotope delta values are valid.
    """
    value_columns = ["c", "n", "delta15n", "delta13c"]
    clamped = clamp_negative(elements, ["c"])
    return pivot_wider(
        clamped,
        SAMPLE_LABEL,
        "fraction",
        FRACTION_LEVELS,
        value_columns,
        latest_by="entry_id",
    )


def unused_elements(elements: DataFrame) -> DataFrame:
    """Return the entries that `fraction_elements` discards, each with a `reason`."""
    key_columns = [*SAMPLE_LABEL, "fraction"]
    duplicate_keys = summarise(
        elements, key_columns, _first="min(entry_id)", _last="max(entry_id)"
    ).where("_first < _last")
    reason = F.when(
        null_if_not_in("fraction", FRACTION_LEVELS).isNull(), "unknown fraction"
    ).when(F.expr("entry_id < _last"), "replaced by a later entry")
    flagged = left_join(elements, duplicate_keys, key_columns).select(
        *elements.columns, reason.alias("reason")
    )
    return drop_missing(flagged, ["reason"])


def fraction_carbon_budget(assays: DataFrame) -> DataFrame:
    """Compute each fraction's carbon in mg per gram of soil, and the recovery relative to bulk organic carbon."""
    required_columns = [
        "c_sand_pom",
        "c_silt_clay",
        "relative_coarse_fraction",
        "relative_fine_fraction",
    ]
    formulas = {
        "coarse_c_mg_g": "c_sand_pom * relative_coarse_fraction * 10",
        "fine_c_mg_g": "c_silt_clay * relative_fine_fraction * 10",
        "fine_c_share": "try_divide(fine_c_mg_g, coarse_c_mg_g + fine_c_mg_g)",
        "c_recovery_percent": "try_divide(coarse_c_mg_g + fine_c_mg_g, soc * 10) * 100",
    }
    return derive_columns(drop_missing(assays, required_columns), **formulas).select(
        "unique_id", *SAMPLE_LABEL, *formulas
    )


def fraction_isotope_balance(assays: DataFrame) -> DataFrame:
    """Compute fine-fraction enrichment and the mass balance against the bulk value, per sample and isotope.

    Microbial decomposition concentrates heavy isotopes, so `fine_enrichment` shows how much more decomposed
    the mineral-bound matter is. A large `imbalance` suggests carbonates or material lost during sieving.
    `assays` must have one row per sample.
    """

    def build_stack_args(isotope: str, element: str) -> str:
        amounts = f"{element}_sand_pom * relative_coarse_fraction, {element}_silt_clay * relative_fine_fraction"
        return f"'{isotope}', {amounts}, {isotope}_sand_pom, {isotope}_silt_clay, {isotope}_bulk"

    stack_expr = f"stack(2, {build_stack_args('delta13c', 'c')}, {build_stack_args('delta15n', 'n')})"
    unpivoted = assays.selectExpr(
        "unique_id",
        *SAMPLE_LABEL,
        f"{stack_expr} AS (isotope, in_coarse, in_fine, coarse, fine, bulk)",
    )
    balance = derive_columns(
        drop_missing(unpivoted, ["coarse", "fine"]),
        fine_enrichment="fine - coarse",
        mixed="try_divide(in_coarse * coarse + in_fine * fine, in_coarse + in_fine)",
        imbalance="mixed - bulk",
    )
    return drop_columns(balance, ("in_coarse", "fine"))
