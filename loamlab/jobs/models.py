"""Soil property models: regression, PCA, clustering, imputation and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlab.operators.clustering import k_means
from loamlab.operators.columns import drop_missing
from loamlab.operators.covariance import multiple_regression, principal_components
from loamlab.plans import predictions
from loamlab.plans.master import sample_means, build_site_analysis
from loamlab.session import materialize
from loamlab.sources.lab import Lab
from loamlab.sources.tables import OutputFolder

CARBON_PREDICTORS = ("mat_c", "aridity_index", "clay", "ph", "fe_al")
KEY_PROPERTIES = ("cec", "clay", "fe_al", "mbc", "mean_db", "ph", "soc")


def carbon_climate_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a multiple regression of log organic carbon on climate, clay, pH and extractable metals per horizon."""
    analysis = (
        build_site_analysis(Lab(spark, input_dir))
        .where("soc > 0")
        .withColumn("log_soc", F.ln("soc"))
    )
    return multiple_regression(analysis, ["horizon"], CARBON_PREDICTORS, "log_soc")


def soil_property_components(
    spark: SparkSession, input_dir: str, *, components: int = 3
) -> DataFrame:
    """Compute the principal components of the samples' key properties."""
    return principal_components(
        sample_means(Lab(spark, input_dir), KEY_PROPERTIES), KEY_PROPERTIES, components
    )


def soil_property_clusters(
    spark: SparkSession, input_dir: str, *, clusters: int = 6
) -> DataFrame:
    """Cluster samples with k-means. Those nearest a centroid can represent their soil type in costly assays."""
    samples = materialize(
        drop_missing(sample_means(Lab(spark, input_dir), KEY_PROPERTIES))
    )
    return k_means(samples, "unique_id", KEY_PROPERTIES, clusters)


def nearest_site_density(
    spark: SparkSession, input_dir: str, *, max_km: float = predictions.DONOR_RANGE_KM
) -> DataFrame:
    """Suggest an imputed value for each missing bulk density from the same horizon at the nearest other site."""
    return predictions.nearest_site_density(Lab(spark, input_dir), max_km)


def bulk_density_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict bulk density from carbon, pH and texture. Save held-out site metrics to `bulk_density_errors`."""
    output = OutputFolder(spark, output_dir)
    predicted = output.save(
        "bulk_density_model", predictions.bulk_density_model(Lab(spark, input_dir))
    )
    output.save("bulk_density_errors", predictions.density_errors(predicted))
    return predicted


def soil_order_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict soil order from climate and lab results. Save held-out site metrics to `soil_order_accuracy`."""
    output = OutputFolder(spark, output_dir)
    predicted = output.save(
        "soil_order_classifier",
        predictions.soil_order_classifier(Lab(spark, input_dir)),
    )
    output.save("soil_order_accuracy", predictions.order_accuracy(predicted))
    return predicted
