"""Water content and bulk density calculations.

`gwc`, `vwc` and `hwc` are gravimetric, volumetric and hygroscopic water content; the last is the
water retained by air-dry soil. `db` is bulk density in g/cm3.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loamlab.operators.aggregates import group_mean, summarise
from loamlab.operators.columns import derive_columns
from loamlab.operators.joins import coalesce_join
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL
from loamlab.study import STANDARD_CONSTANTS

CORE_VOLUME_CM3 = STANDARD_CONSTANTS.core_volume_cm3

CORE_GROUP = ("unique_id", "pedon_id", "horizon", "location_name")


def core_moisture(cores: DataFrame, core_volume: float = CORE_VOLUME_CM3) -> DataFrame:
    """Compute each core's water contents and bulk density from its bag and tin weights."""
    formulas = {
        "wet_weight": "bag_wet_soil - bag_weight",
        "ovendry_weight": "tin_ovendry_weight - tin_weight",
        "gwc": "try_divide(wet_weight - ovendry_weight, ovendry_weight)",
        "db": f"ovendry_weight / {core_volume}",
        "vwc": "gwc * db",
        "hwc": "try_divide(tin_airdry_weight - tin_ovendry_weight, ovendry_weight)",
    }
    return derive_columns(cores, **formulas).selectExpr(*CORE_GROUP, "rep", *formulas)


def moisture_summary(
    cores: DataFrame,
    by: Sequence[str] = CORE_GROUP,
    core_volume: float = CORE_VOLUME_CM3,
) -> DataFrame:
    """Average water contents and bulk density over each sample's replicate cores."""
    return group_mean(
        core_moisture(cores, core_volume), by, ["gwc", "hwc", "vwc", "db"]
    )


def supplementary_moisture(weights: DataFrame) -> DataFrame:
    """Compute mean water contents from net weights of loose soil, collected where coring was not possible."""
    water_contents = derive_columns(
        weights,
        gwc="try_divide(soil_weight_wet - soil_ovendry_weight, soil_ovendry_weight)",
        hwc="try_divide(soil_airdry_weight - soil_ovendry_weight, soil_ovendry_weight)",
    )
    return group_mean(water_contents, [*SAMPLE_LABEL, "location_name"], ["gwc", "hwc"])


def beaker_moisture(weights: DataFrame) -> DataFrame:
    """Compute hygroscopic water content for each repeat beaker weighing, at the lab's four-decimal precision."""
    formulas = {
        "hygroscopic_moisture_g": "beaker_airdry_g - beaker_oven_dry_g",
        "mean_hwc": "round(try_divide(hygroscopic_moisture_g, beaker_oven_dry_g - beaker_weight_g), 4)",
    }
    return derive_columns(weights, **formulas).selectExpr(
        "entry_id", "unique_id", *formulas
    )


def moisture_backfill(
    summary: DataFrame, supplementary: DataFrame, beakers: DataFrame | None = None
) -> DataFrame:
    """Backfill missing core water contents from beakers, then from loose soil. Neither provides bulk density."""
    if beakers is not None:
        summary = coalesce_join(summary, beakers, SAMPLE_ID, ["mean_hwc"])
    return coalesce_join(summary, supplementary, SAMPLE_LABEL, ["mean_gwc", "mean_hwc"])


def missing_moisture_worklist(cores: DataFrame) -> DataFrame:
    """Return samples where `gwc` is null for every core or `hwc` is null for every core."""
    return summarise(
        core_moisture(cores),
        CORE_GROUP,
        n_cores="count(*)",
        n_without_gwc="count(*) - count(gwc)",
        n_without_hwc="count(*) - count(hwc)",
        needs_gwc="count(gwc) = 0",
        needs_hwc="count(hwc) = 0",
    ).where("needs_gwc OR needs_hwc")


def cores_without_gwc(cores: DataFrame) -> DataFrame:
    """Return individual cores with a null `gwc`, along with any available weights."""
    return (
        core_moisture(cores)
        .where("gwc IS NULL")
        .select(*CORE_GROUP, "rep", "wet_weight", "ovendry_weight")
    )


def measured_density(cores: DataFrame) -> DataFrame:
    """Compute each sample's `measured_db` as the mean of its positive core densities."""
    return summarise(
        core_moisture(cores).where("db > 0"), SAMPLE_ID, measured_db="avg(db)"
    )
