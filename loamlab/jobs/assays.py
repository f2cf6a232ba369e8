"""Per-assay jobs that transform raw sheets into tidy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamlab.plans import extracts, fractions, moisture
from loamlab.plans.tidy import tidy_table
from loamlab.session import run_concurrently
from loamlab.sources.csv_tables import write_csv
from loamlab.sources.lab import Lab
from loamlab.sources.tables import OutputFolder


def core_moisture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute water contents and bulk density for each soil core."""
    return moisture.core_moisture(Lab(spark, input_dir).checked("cores"))


def moisture_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average water contents and bulk density over each sample's cores."""
    return tidy_table(Lab(spark, input_dir), "moisture_summary")


def supplementary_moisture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average the water contents of loose soil, weighed where coring failed."""
    return tidy_table(Lab(spark, input_dir), "supplementary_moisture")


def beaker_moisture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hygroscopic water content from the repeat weighings in beakers."""
    return tidy_table(Lab(spark, input_dir), "beaker_moisture")


def moisture_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write moisture and density per sample, backfilling missing core values from repeat weighings."""
    return _save_tidy(spark, input_dir, output_dir, "moisture_backfill")


def missing_moisture_worklist(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List samples with a missing moisture value and individual failed cores for the lab to reweigh.

    Both lists are exported as CSV, to `samples_to_weigh_csv` and `cores_without_gwc_csv`.
    """
    cores_df = Lab(spark, input_dir).checked("cores")
    output = OutputFolder(spark, output_dir)

    def export_samples() -> DataFrame:
        worklist_df = output.save(
            "missing_moisture_worklist", moisture.missing_moisture_worklist(cores_df)
        )
        write_csv(worklist_df, f"{output.path}/samples_to_weigh_csv")
        return worklist_df

    def export_cores() -> str:
        return write_csv(
            moisture.cores_without_gwc(cores_df), f"{output.path}/cores_without_gwc_csv"
        )

    return run_concurrently(spark, {"samples": export_samples, "cores": export_cores})[
        "samples"
    ]


def carbonate_percent(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pH, inorganic carbon and the equivalent percent calcium carbonate."""
    return _save_tidy(spark, input_dir, output_dir, "carbonate_percent")


def organic_carbon(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write organic carbon (total minus inorganic carbon), nitrogen and isotope values."""
    return _save_tidy(spark, input_dir, output_dir, "organic_carbon")


def size_fractions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the coarse and fine masses, their proportions and the mass recovery for each sieved sample."""
    return _save_tidy(spark, input_dir, output_dir, "size_fractions")


def fraction_elements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the chemistry of both size fractions, pivoted to one row per site and horizon.

    Superseded records and records with an unknown fraction are written to `unused_elements`.
    """
    elements_df = Lab(spark, input_dir).checked("elements")
    tables = {
        "fraction_elements": fractions.fraction_elements(elements_df),
        "unused_elements": fractions.unused_elements(elements_df),
    }
    return OutputFolder(spark, output_dir).save_all(tables)["fraction_elements"]


def hh_extraction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mineral-bound carbon, iron and aluminium extracted per gram of soil."""
    return _save_tidy(spark, input_dir, output_dir, "hh_extraction")


def microbial_biomass(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write dissolved and microbial carbon and nitrogen per gram of wet soil."""
    return _save_tidy(spark, input_dir, output_dir, "microbial_biomass")


def microbial_biomass_gross(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average each sample's extracts as a preliminary estimate, without subtracting the dissolved baseline."""
    return tidy_table(Lab(spark, input_dir), "microbial_biomass_gross")


def extract_replicate_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the standard deviation and standard error of each sample's replicate extracts."""
    return extracts.extract_replicate_errors(Lab(spark, input_dir).checked("toc"))


def cec_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the external laboratory's cation results, mapped to the study's sample ids."""
    return _save_tidy(spark, input_dir, output_dir, "cec_table")


def texture_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the external laboratory's particle sizes, mapped to the study's sample ids."""
    return _save_tidy(spark, input_dir, output_dir, "texture_table")


def _save_tidy(
    spark: SparkSession, input_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    return OutputFolder(spark, output_dir).save(
        name, tidy_table(Lab(spark, input_dir), name)
    )
