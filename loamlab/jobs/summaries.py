"""Jobs that summarise soil property correlations and variation by depth and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamlab.plans import summaries
from loamlab.plans.master import build_master, sample_means
from loamlab.plans.tidy import tidy_table
from loamlab.sources.lab import SAMPLE_LABEL, Lab


def property_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations for ten properties, in topsoil and in subsoil."""
    return summaries.property_correlations(build_master(Lab(spark, input_dir)))


def regional_carbon_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise organic carbon per horizon by region, biome and soil order, with subtotals."""
    lab = Lab(spark, input_dir)
    return summaries.regional_carbon_summary(
        sample_means(lab, ["soc"], SAMPLE_LABEL), lab.checked("sites")
    )


def profile_carbon_stocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each site's organic carbon stock, in total and down to 30 cm."""
    depth_cols = ["pedon_id", "horizon_top_inches", "horizon_bottom_inches"]
    return summaries.profile_carbon_stocks(
        sample_means(Lab(spark, input_dir), ["soc", "mean_db"], depth_cols)
    )


def topsoil_subsoil_contrast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare topsoil with the subsoil of the same site, per soil order."""
    lab = Lab(spark, input_dir)
    return summaries.topsoil_subsoil_contrast(build_master(lab), lab.checked("sites"))


def bootstrap_carbon_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for mean organic carbon, as the data is too skewed for a standard error."""
    lab = Lab(spark, input_dir)
    return summaries.bootstrap_carbon_intervals(
        tidy_table(lab, "organic_carbon"), lab.checked("sites")
    )
