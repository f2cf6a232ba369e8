"""Data quality reports on the raw tables. Run these before relying on downstream results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamlab.plans import key_audits, master, omics, outside_lab, quality
from loamlab.plans.tidy import build_tidy_tables
from loamlab.sources.lab import Lab


def horizon_level_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which horizon labels are valid, missing or outside each sheet's allowed values."""
    return key_audits.horizon_level_audit(Lab(spark, input_dir))


def sample_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find results whose sample id, site or horizon does not match the sample register."""
    return key_audits.sample_key_conflicts(Lab(spark, input_dir))


def sample_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group sample ids into connected components by shared labels, so related conflicts can be resolved together."""
    return key_audits.sample_identity_groups(Lab(spark, input_dir))


def join_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate, orphan and missing join keys for each source of the master table."""
    lab = Lab(spark, input_dir)
    return key_audits.join_key_audit(
        lab.checked("samples"), build_tidy_tables(lab, master.MASTER_SOURCES)
    )


def assay_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each sample's missing assays, for planning submissions."""
    return key_audits.assay_coverage(Lab(spark, input_dir))


def location_spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the misspellings of each site name."""
    return key_audits.location_spelling_variants(Lab(spark, input_dir))


def master_variant_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report values that differ between joining on sample id and joining on site and horizon."""
    lab = Lab(spark, input_dir)
    id_keyed_df = master.sample_means(lab, key_audits.RECONCILED_PROPERTIES)
    return key_audits.master_variant_diff(id_keyed_df, master.horizon_master(lab))


def unlinked_sequencing_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the sequencing runs excluded from the collaborators' table, with the reason for each."""
    lab = Lab(spark, input_dir)
    return omics.unlinked_sequencing_runs(
        master.filter_included_samples(lab.checked("samples")), lab.checked("dna")
    )


def texture_class_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """List particle size results whose class is missing, contradicts the texture triangle or cannot be validated."""
    return outside_lab.validate_texture_classes(
        Lab(spark, input_dir).as_written("particles")
    )


def lab_balance_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """List results that fail consistency checks on mass recovery, cation sums or texture sums."""
    return quality.lab_balance_checks(Lab(spark, input_dir))


def core_replicate_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag cores whose water content is an outlier among replicates, e.g. due to a misplaced decimal point."""
    return quality.core_replicate_outliers(Lab(spark, input_dir).checked("cores"))


def control_soil_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect carbon analyzer drift from repeated measurements of control soils."""
    return quality.control_soil_drift(Lab(spark, input_dir).checked("toc"))


def incubation_batch_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count non-triplicate samples, jars without readings, and missing, negative and corrected readings per batch."""
    lab = Lab(spark, input_dir)
    return quality.incubation_batch_audit(
        lab.checked("jars"), lab.checked("co2_readings")
    )


def approx_reading_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate box plot statistics of the raw CO2 readings per protocol and horizon."""
    lab = Lab(spark, input_dir)
    return quality.approx_reading_box_stats(
        lab.checked("jars"), lab.checked("co2_readings")
    )


def approx_active_jars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of incubated jars, samples and sites per month, per year and overall."""
    lab = Lab(spark, input_dir)
    return quality.approx_active_jars(lab.checked("jars"), lab.checked("co2_readings"))
