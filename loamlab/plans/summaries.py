"""Summaries of the master table across horizons, sites and regions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab import study
from loamlab.operators.aggregates import group_mean, group_sd_se, summarise
from loamlab.operators.bootstrap import bootstrap_mean_intervals
from loamlab.operators.columns import (
    derive_columns,
    get_double_columns,
    drop_missing,
    fill_missing,
    filter_values,
)
from loamlab.operators.correlation import column_correlations
from loamlab.operators.joins import inner_join, left_join
from loamlab.operators.quantiles import exact_quantiles
from loamlab.operators.reshape import pivot_longer
from loamlab.session import materialize, create_local_df
from loamlab.sources.lab import SAMPLE_LABEL

CORRELATED_PROPERTIES = (
    "cec",
    "clay",
    "doc",
    "fe_al",
    "hh_doc",
    "mbc",
    "mean_db",
    "ph",
    "soc",
    "tn",
)
CONTRASTED_PROPERTIES = ("ph", "soc", "tn", "fe_al", "mbc_c", "hh_doc_c")
CM_PER_INCH = 2.54
# The depth to which carbon inventories are conventionally reported.
INVENTORY_DEPTH_CM = 30

_REGION_LEVELS = ["region_name", "biome", "soil_order"]


def profile_columns(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute completeness, range, mean and standard deviation for every measurement column, per group."""
    return summarise(
        pivot_longer(table, by, get_double_columns(table), "property", "value"),
        [*by, "property"],
        n_rows="count(*)",
        n_missing="count(*) - count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        sd="stddev_samp(value)",
    )


def property_correlations(
    master: DataFrame, properties: Sequence[str] = CORRELATED_PROPERTIES
) -> DataFrame:
    """Compute pairwise property correlations separately for topsoil and subsoil, including pairs with no data."""
    analysed = filter_values(master, "horizon", keep=study.ANALYSED_HORIZONS)
    all_pairs = create_local_df(
        master.sparkSession,
        [
            (horizon, *pair)
            for horizon in study.ANALYSED_HORIZONS
            for pair in combinations(properties, 2)
        ],
        "horizon string, property_x string, property_y string",
    )
    correlations = column_correlations(analysed, ["horizon"], properties)
    return fill_missing(left_join(all_pairs, correlations, all_pairs.columns), {"n": 0})


def regional_carbon_summary(sample_carbon: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up organic carbon statistics per horizon, from region, biome and soil order (`detail` 3) to overall (0)."""
    with_sites = inner_join(
        drop_missing(sample_carbon, ["soc"]), sites, ["pedon_id"], match_nulls=False
    )
    rollup_rows = derive_columns(
        materialize(with_sites.select(*SAMPLE_LABEL, "soc", *_REGION_LEVELS)),
        detail=f"explode(sequence(0, {len(_REGION_LEVELS)}))",
        **{
            name: f"IF(detail > {level}, {name}, NULL)"
            for level, name in enumerate(_REGION_LEVELS)
        },
    )
    group_cols = ["horizon", "detail", *_REGION_LEVELS]
    stats = summarise(
        rollup_rows,
        group_cols,
        n_samples="count(*)",
        n_sites="count(DISTINCT pedon_id)",
        mean_soc="avg(soc)",
        sd_soc="stddev_samp(soc)",
    )
    return inner_join(
        stats,
        exact_quantiles(rollup_rows, group_cols, "soc", {"median_soc": 0.5}).drop("n"),
        group_cols,
    )


def profile_carbon_stocks(layers: DataFrame) -> DataFrame:
    """Compute each site's organic carbon stock in t/ha from layers with valid carbon, density and depths.

    Percent carbon times g/cm3 times centimetres gives tonnes per hectare, so no conversion factor is needed.
    """
    layer_carbon = derive_columns(
        layers,
        top=f"horizon_top_inches * {CM_PER_INCH}",
        bottom=f"horizon_bottom_inches * {CM_PER_INCH}",
        per_cm="IF(soc >= 0 AND mean_db > 0 AND 0 <= top AND top < bottom, soc * mean_db, NULL)",
    )
    return summarise(
        layer_carbon,
        ["pedon_id"],
        n_samples="count(*)",
        n_usable="count(per_cm)",
        covered_cm="sum(bottom - top) FILTER (WHERE per_cm IS NOT NULL)",
        stock_total="sum(per_cm * (bottom - top))",
        stock_30cm=f"sum(per_cm * greatest(least(bottom, {INVENTORY_DEPTH_CM}) - top, 0))",
    )


def topsoil_subsoil_contrast(
    master: DataFrame,
    sites: DataFrame,
    properties: Sequence[str] = CONTRASTED_PROPERTIES,
) -> DataFrame:
    """Average the within-site differences (horizon a minus horizon c) per soil order, weighting sites equally."""
    pair_exprs = {
        name: f"struct(avg(IF(horizon = 'a', {name}, NULL)) AS a, avg(IF(horizon = 'c', {name}, NULL)) AS c)"
        for name in properties
    }
    per_site = summarise(
        filter_values(master, "horizon", keep=["a", "c"]), ["pedon_id"], **pair_exprs
    )
    with_sites = inner_join(
        per_site,
        sites.select("pedon_id", "soil_order"),
        ["pedon_id"],
        match_nulls=False,
    )
    pairs = pivot_longer(
        with_sites, ["soil_order"], properties, "property", "pair"
    ).select(
        "soil_order",
        "property",
        "pair.a",
        "pair.c",
        F.expr("pair.a - pair.c AS difference"),
    )
    contrast = group_sd_se(
        drop_missing(pairs, ["difference"]),
        ["soil_order", "property"],
        ["a", "c", "difference"],
    )
    return contrast.selectExpr(
        "soil_order",
        "property",
        "n_rows AS n_pairs",
        "mean_a",
        "mean_c",
        "mean_difference",
        "se_difference",
    )


def bootstrap_carbon_intervals(
    organic_carbon: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute mean organic carbon per soil order and horizon, with confidence intervals bootstrapped over sites."""
    analysed = filter_values(organic_carbon, "horizon", keep=study.ANALYSED_HORIZONS)
    with_sites = inner_join(
        group_mean(analysed, SAMPLE_LABEL, ["soc"]),
        sites,
        ["pedon_id"],
        match_nulls=False,
    )
    intervals = bootstrap_mean_intervals(
        with_sites, ["soil_order", "horizon"], "mean_soc", "pedon_id"
    )
    return intervals.withColumnRenamed("mean", "mean_soc")
