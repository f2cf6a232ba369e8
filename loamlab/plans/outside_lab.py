"""Results from the external laboratory, which identifies samples only by site and horizon.

Its own sample numbers restart with every submission, so ids are looked up in the cores table instead.
Reported sums are kept even when inconsistent with their components; `quality.lab_balance_checks` lists those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loamlab.operators.columns import derive_columns, drop_missing
from loamlab.operators.joins import lookup_key
from loamlab.sources.lab import SAMPLE_LABEL

# USDA texture triangle rules, in percent. Order matters: the first matching condition determines the class.
_TEXTURE_CLASSES = {
    "Sand": "silt + 1.5 * clay < 15",
    "Loamy Sand": "silt + 2 * clay < 30",
    "Sandy Clay": "clay >= 35 AND sand > 45",
    "Silty Clay": "clay >= 40 AND silt >= 40",
    "Clay": "clay >= 40",
    "Silty Clay Loam": "clay >= 27 AND sand <= 20",
    "Clay Loam": "clay >= 27 AND sand <= 45",
    "Sandy Clay Loam": "clay >= 20 AND silt < 28",
    "Silt": "silt >= 80 AND clay < 12",
    "Silt Loam": "silt >= 50",
    "Loam": "clay >= 7 AND sand <= 52",
    "Sandy Loam": "true",
}


def cation_results(cec_sheet: DataFrame) -> DataFrame:
    """Select exchangeable cations and their reported sum, the cation exchange capacity, in meq/100 g."""
    return cec_sheet.selectExpr(
        *SAMPLE_LABEL, "extractant", "ca", "mg", "na", "k", "cation_sum AS cec"
    )


def texture_results(particles: DataFrame) -> DataFrame:
    """Select the texture class and the percentages of sand, silt and clay."""
    return particles.selectExpr(
        *SAMPLE_LABEL, "texture_class", "sand", "silt", "clay", "silt_clay"
    )


def cec_table(cec_sheet: DataFrame, cores: DataFrame) -> DataFrame:
    """Return cation results with sample ids looked up from `cores`."""
    return lookup_key(cation_results(cec_sheet), cores, SAMPLE_LABEL, "unique_id")


def texture_table(particles: DataFrame, cores: DataFrame) -> DataFrame:
    """Return particle size results with sample ids looked up from `cores`."""
    return lookup_key(texture_results(particles), cores, SAMPLE_LABEL, "unique_id")


def validate_texture_classes(particles: DataFrame) -> DataFrame:
    """Return results whose reported class cannot be confirmed from their percentages, each with a `reason`.

    `derived_class` is null if any percentage is missing or negative, or their sum is not within 0.5 of 100.
    """
    is_valid_composition = (
        "least(sand, silt, clay) >= 0 AND abs(sand + silt + clay - 100) <= 0.5 + 1e-9"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _TEXTURE_CLASSES.items()
    )
    checked = derive_columns(
        particles.selectExpr(
            "entry_id",
            *SAMPLE_LABEL,
            "sand",
            "silt",
            "clay",
            "texture_class AS reported_class",
        ),
        derived_class=f"IF({is_valid_composition}, CASE {when_clauses} END, NULL)",
        reason="""CASE WHEN isnull(sand + silt + clay) THEN 'percentage missing'
                       WHEN derived_class IS NULL THEN 'percentages make no whole soil'
                       WHEN coalesce(trim(reported_class), '') = '' THEN 'class missing'
                       WHEN lower(trim(reported_class)) != lower(derived_class) THEN 'other class' END""",
    )
    return drop_missing(checked, ["reason"])
