"""Normalise properties per gram of oven-dry soil and per gram of carbon or nitrogen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each dry-basis property to (measured column, water content at weighing). Soil is weighed
# field-moist for the salt extracts and air-dry for all other assays.
DRY_BASIS = {
    "doc": ("mean_doc_wet", "mean_gwc"),
    "dn": ("mean_dn_wet", "mean_gwc"),
    "mbc": ("mean_mbc_mg_g_wet", "mean_gwc"),
    "mbn": ("mean_mbn_mg_g_wet", "mean_gwc"),
    "soc": ("soc", "mean_hwc"),
    "tn": ("tn", "mean_hwc"),
    "ic": ("percent_carbonate", "mean_hwc"),
    "hh_doc": ("hh_doc_mg_g", "mean_hwc"),
    "fe": ("fe_mg_g", "mean_hwc"),
    "al": ("al_mg_g", "mean_hwc"),
    "fe_al": ("fe_plus_al", "mean_hwc"),
}
GROSS_DRY_BASIS = DRY_BASIS | {
    "mbc": ("mean_mbc_wet", "mean_gwc"),
    "mbn": ("mean_mbn_wet", "mean_gwc"),
}

# Maps each ratio to (pool in mg/g, soil content of the corresponding element in percent).
PER_ELEMENT = {
    "mbc_c": ("mbc", "soc"),
    "mbn_n": ("mbn", "tn"),
    "doc_c": ("doc", "soc"),
    "dn_n": ("dn", "tn"),
    "hh_doc_c": ("hh_doc", "soc"),
}


def convert_to_dry_basis(
    assays: DataFrame,
    basis: dict[str, tuple[str, str]] = DRY_BASIS,
    drop_inputs: bool = False,
) -> DataFrame:
    """Correct measurements for soil water content. Not idempotent: `soc` and `tn` are overwritten."""
    corrected = assays.withColumns(
        {
            name: F.expr(f"{source_col} * ({water_col} + 1)")
            for name, (source_col, water_col) in basis.items()
        }
    )
    if not drop_inputs:
        return corrected
    return corrected.drop(
        *[source_col for source_col, _ in basis.values() if source_col not in basis]
    )


def normalise_by_carbon_nitrogen(dry_assays: DataFrame) -> DataFrame:
    """Add columns expressing each pool in milligrams per gram of soil organic carbon or total nitrogen."""
    return dry_assays.withColumns(
        {
            name: F.expr(f"try_divide({pool}, {percent} / 100)")
            for name, (pool, percent) in PER_ELEMENT.items()
        }
    )
