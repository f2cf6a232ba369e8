"""Inorganic carbon and soil organic carbon (`soc`), calculated as total minus inorganic carbon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loamlab.functions.cleaning import not_negative
from loamlab.operators.columns import fill_missing
from loamlab.operators.joins import join_skewed_right

# Molar masses in g/mol.
CALCIUM_CARBONATE_MASS = 100.0869
CARBON_MASS = 12.0107

RUN_KEY = ("unique_id", "pedon_id", "horizon", "rep")

# Maps each bulk isotope column to its source column in the analyzer's sheet.
ISOTOPE_SHEET_NAMES = {
    "delta13c_bulk": "delta13c_vs_vpdb",
    "delta15n_bulk": "delta15n_vs_at_air_air",
}


def carbonate_percent(
    ph_carbonate: DataFrame,
    carbonate_mass: float = CALCIUM_CARBONATE_MASS,
    carbon_mass: float = CARBON_MASS,
) -> DataFrame:
    """Convert inorganic carbon to grams of CaCO3 per 100 g of soil, clamping negative readings to zero."""
    return ph_carbonate.withColumn(
        "mg_ic_g_soil_zero", not_negative("mg_ic_g_soil")
    ).selectExpr(
        "unique_id",
        "pedon_id",
        "horizon",
        "mg_ic_g_soil",
        "mg_ic_g_soil_zero",
        "ph",
        "rep",
        f"mg_ic_g_soil_zero / 1000 * {carbonate_mass / carbon_mass}D * 100 AS percent_carbonate",
    )


def organic_carbon(
    bulk_cn: DataFrame, carbonate: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return percent organic carbon and total nitrogen per run, joined with the run's carbonate result.

    Runs without a carbonate result are assumed to contain no inorganic carbon.
    """
    carbonate_columns = [name for name in carbonate.columns if name not in RUN_KEY]
    joined = join_skewed_right(bulk_cn, carbonate, by, clash="left")
    return fill_missing(
        joined, {"mg_ic_g_soil": 0.0, "mg_ic_g_soil_zero": 0.0}
    ).selectExpr(
        *RUN_KEY,
        *[
            f"{source_name} AS {name}"
            for name, source_name in ISOTOPE_SHEET_NAMES.items()
        ],
        "percent_c",
        *carbonate_columns,
        "percent_c - mg_ic_g_soil_zero * 0.1 AS soc",
        "percent_n AS tn",
    )
