"""Convert concentrations in liquid extracts to milligrams per gram of soil.

The hydroxylamine (`hh`) extraction releases mineral-bound carbon, iron and aluminium. The salt
extraction measures dissolved carbon and nitrogen (`doc`, `dn`). When repeated after fumigation
(`fumc`, `fumn`), it also includes microbial biomass carbon and nitrogen (`mbc`, `mbn`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loamlab.operators.aggregates import group_mean_strict, group_sd_se, summarise
from loamlab.operators.columns import derive_columns, rename_columns
from loamlab.operators.reshape import pivot_longer
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL
from loamlab.study import STANDARD_CONSTANTS

HH_VOLUME_L = STANDARD_CONSTANTS.hh_volume_l
METAL_DILUTION = STANDARD_CONSTANTS.metal_dilution
SALT_VOLUME_L = STANDARD_CONSTANTS.salt_volume_l

# Maps each salt extract measure to its (concentration, soil weight) source columns.
_SALT_EXTRACTS = {
    "doc": ("npoc", "unfum_weight"),
    "dn": ("tn", "unfum_weight"),
    "fumc": ("fum_npoc", "fum_weight"),
    "fumn": ("fum_tn", "fum_weight"),
}


def hh_extraction(
    hh_raw: DataFrame, volume_l: float = HH_VOLUME_L, dilution: float = METAL_DILUTION
) -> DataFrame:
    """Compute hydroxylamine-extractable carbon, iron and aluminium per gram of soil."""
    return derive_columns(
        hh_raw.drop("entered_at"),
        hh_doc_ppm="npoc_ppm * toc_dilution",
        hh_doc_mg_g=f"try_divide(hh_doc_ppm * {volume_l}, soil_weight_g)",
        fe_mg_g=f"try_divide(fe_ppm * {dilution} * {volume_l}, soil_weight_g)",
        al_mg_g=f"try_divide(al_ppm * {dilution} * {volume_l}, soil_weight_g)",
        fe_plus_al="fe_mg_g + al_mg_g",
    )


def add_extract_contents(toc: DataFrame, volume_l: float = SALT_VOLUME_L) -> DataFrame:
    """Add `doc`, `dn`, `fumc` and `fumn` to each replicate, per gram of wet soil."""
    content_exprs = [
        f"try_divide({concentration} * {volume_l}, {weight}) AS {name}"
        for name, (concentration, weight) in _SALT_EXTRACTS.items()
    ]
    return toc.selectExpr("*", *content_exprs)


def microbial_biomass(toc: DataFrame, volume_l: float = SALT_VOLUME_L) -> DataFrame:
    """Compute mean contents and biomass per site and horizon over `n_rows` replicates. Supports streaming input.

    Biomass is a difference of means, so replicates with pending fumigation results are still included.
    """
    mean_exprs = {f"mean_{name}_wet": f"avg({name})" for name in _SALT_EXTRACTS}
    return derive_columns(
        summarise(
            add_extract_contents(toc, volume_l),
            SAMPLE_LABEL,
            n_rows="count(*)",
            **mean_exprs,
        ),
        mean_mbc_mg_g_wet="mean_fumc_wet - mean_doc_wet",
        mean_mbn_mg_g_wet="mean_fumn_wet - mean_dn_wet",
    )


def microbial_biomass_gross(
    toc: DataFrame, volume_l: float = SALT_VOLUME_L
) -> DataFrame:
    """Compute exploratory means, using fumigated contents as a proxy for biomass.

    A mean is null if any replicate's value is null.
    """
    renames = {"doc": "doc_wet", "dn": "dn_wet", "fumc": "mbc_wet", "fumn": "mbn_wet"}
    contents = rename_columns(add_extract_contents(toc, volume_l), renames)
    return group_mean_strict(
        contents, [*SAMPLE_ID, *SAMPLE_LABEL], list(renames.values())
    )


def extract_replicate_errors(toc: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and standard error of the replicates per sample and measure.

    `sd_strict` is null if any replicate's value is null.
    """
    long_df = pivot_longer(
        add_extract_contents(toc), SAMPLE_ID, list(_SALT_EXTRACTS), "measure", "value"
    )
    return group_sd_se(long_df, [*SAMPLE_ID, "measure"], ["value"]).selectExpr(
        "unique_id",
        "measure",
        "n_rows",
        "n_value AS n_values",
        "mean_value",
        "sd_value AS sd",
        "se_value AS se",
        "IF(n_value = n_rows, sd_value, NULL) AS sd_strict",
    )
