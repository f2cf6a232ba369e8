"""Convert the sample register into the metadata sheet published with the study's results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import derive_columns
from loamlab.operators.joins import join_skewed_left, left_join
from loamlab.sources.lab import SAMPLE_LABEL
from loamlab.study import FIELD_HORIZONS

_SITE_DESCRIPTORS = (
    "state_name",
    "latitude",
    "longitude",
    "region_name",
    "soil_order",
    "biome",
    "elevation_m",
    "mat_c",
    "map_mm",
    "aridity_index",
)


def sample_metadata(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Standardise each sample's horizon label and add layer depths, profile depth and site attributes.

    `label_clash` flags samples that share a site and horizon after relabelling. Depths are used only if
    the top is at or below the surface and above the bottom.
    """
    flagged = samples.withColumn(
        "relabelled", F.col("horizon").isin(*FIELD_HORIZONS).eqNullSafe(True)
    )
    layers = derive_columns(
        flagged.replace(FIELD_HORIZONS, subset=["horizon"]),
        is_valid="0 <= horizon_top_inches AND horizon_top_inches < horizon_bottom_inches",
        bottom="IF(is_valid, horizon_bottom_inches, NULL)",
        depth_inches="bottom - horizon_top_inches",
        horizon_middle_inches="(horizon_top_inches + bottom) / 2",
    )
    duplicate_labels = summarise(
        layers, SAMPLE_LABEL, label_clash="count(*) > 1"
    ).where("label_clash")
    depths = summarise(layers, ["pedon_id"], total_depth_sampled_inches="max(bottom)")
    profiles = left_join(
        depths,
        sites.select("pedon_id", *_SITE_DESCRIPTORS),
        ["pedon_id"],
        match_nulls=False,
    )
    with_duplicate_flag = join_skewed_left(
        layers, duplicate_labels, SAMPLE_LABEL, "left"
    )
    return join_skewed_left(
        with_duplicate_flag, profiles, ["pedon_id"], "left"
    ).selectExpr(
        *samples.columns,
        "relabelled",
        "label_clash IS TRUE AS label_clash",
        "depth_inches",
        "horizon_middle_inches",
        "total_depth_sampled_inches",
        *_SITE_DESCRIPTORS,
    )
