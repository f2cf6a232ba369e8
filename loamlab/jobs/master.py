"""Jobs that build and incrementally refresh the master table, and build its variants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loamlab.jobs.saved_master import SavedMaster
from loamlab.operators.columns import get_double_columns
from loamlab.operators.reshape import pivot_longer
from loamlab.plans import fractions, key_audits, master, register, summaries
from loamlab.plans.tidy import build_tidy_tables
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL, Lab
from loamlab.sources.tables import OutputFolder
from loamlab.study import REVISED_CONSTANTS, STANDARD_CONSTANTS, LabConstants


def sample_metadata_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the sample register with resolved field labels, layer and profile depths, and site descriptions."""
    lab = Lab(spark, input_dir)
    metadata = register.sample_metadata(
        lab.as_written("samples"), lab.as_written("sites")
    )
    return OutputFolder(spark, output_dir).save("sample_metadata", metadata)


def joined_assays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join all assays to the sample register without normalizing values or excluding samples."""
    lab = Lab(spark, input_dir)
    return master.joined_assays(
        lab.checked("samples"), build_tidy_tables(lab, master.MASTER_SOURCES)
    )


def sample_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    excluded_place: str | None = None,
    excluded_horizon: str | None = None,
) -> DataFrame:
    """Save the nine tidy assay tables and the derived master table of oven-dry properties per sample.

    The excluded sample defaults to the saved master's setting, falling back to the study default.
    """
    saved_master = SavedMaster(
        OutputFolder(spark, output_dir), input_dir, excluded_place, excluded_horizon
    )
    return saved_master.rebuild_with_tidy_tables()


def sample_master_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    load_ends: Sequence[str] = ("2023-01-01", "2023-07-01"),
    excluded_place: str | None = None,
    excluded_horizon: str | None = None,
) -> DataFrame:
    """Incrementally refresh the saved master table, recomputing only samples whose raw rows have changed.

    A new table is backfilled by entry time: up to each cutoff in `load_ends`, then the remaining rows. Later runs
    compare checksums, so they also detect late-arriving, updated and deleted rows, and never replay an earlier load.
    If another job has overwritten the table, the next refresh does a one-time full rebuild.
    """
    saved_master = SavedMaster(
        OutputFolder(spark, output_dir), input_dir, excluded_place, excluded_horizon
    )
    return saved_master.refresh(
        [datetime.fromisoformat(cutoff) for cutoff in load_ends]
    )


def set_lab_constants(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    core_volume_cm3: float = STANDARD_CONSTANTS.core_volume_cm3,
    hh_volume_l: float = STANDARD_CONSTANTS.hh_volume_l,
    metal_dilution: float = STANDARD_CONSTANTS.metal_dilution,
    salt_volume_l: float = STANDARD_CONSTANTS.salt_volume_l,
) -> DataFrame:
    """Rebuild the tidy and master tables with custom volumes and dilution, which persist for later rebuilds.

    `changed_master_values` lists every value that differs from the result with the standard constants.
    Both versions are computed from the raw sheets, so the job is idempotent and never rescales a value twice.
    """
    output = OutputFolder(spark, output_dir)
    constants = LabConstants(
        core_volume_cm3, hh_volume_l, metal_dilution, salt_volume_l
    )
    rebuilt = SavedMaster(
        output, input_dir, constants=constants
    ).rebuild_with_tidy_tables()
    baseline = SavedMaster(output, input_dir, constants=STANDARD_CONSTANTS).fresh_rows()
    return output.save(
        "changed_master_values", key_audits.changed_values(baseline, rebuilt)
    )


def lab_constant_revision(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the saved tables with the revised protocol's constants and return the changed values."""
    return set_lab_constants(spark, input_dir, output_dir, **asdict(REVISED_CONSTANTS))


def horizon_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the master table keyed by site and horizon instead of sample id, with each site's plant cover."""
    return master.horizon_master(Lab(spark, input_dir))


def site_analysis_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join climate and soil order to the oven-dry properties of topsoils and subsoils."""
    return master.build_site_analysis(Lab(spark, input_dir))


def master_long_form(
    spark: SparkSession, input_dir: str, *, master_dir: str | None = None
) -> DataFrame:
    """Unpivot the master table saved in `master_dir` to one row per sample and property, including nulls."""
    master_df = _read_or_build_master(spark, input_dir, master_dir)
    return pivot_longer(
        master_df,
        [*SAMPLE_ID, *SAMPLE_LABEL],
        get_double_columns(master_df),
        "property",
        "property_value",
    )


def master_column_profile(
    spark: SparkSession, input_dir: str, *, master_dir: str | None = None
) -> DataFrame:
    """Profile each measurement's completeness and range per horizon for the master table in `master_dir`."""
    return summaries.profile_columns(
        _read_or_build_master(spark, input_dir, master_dir), ["horizon"]
    )


def fraction_carbon_budget(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each sample's carbon per size fraction and reconcile the total with the bulk soil."""
    # Biomass has one row per join key, so skipping this large sheet does not affect the result.
    lab = Lab(spark, input_dir)
    sources = [name for name in master.MASTER_SOURCES if name != "microbial_biomass"]
    return fractions.fraction_carbon_budget(
        master.joined_assays(lab.checked("samples"), build_tidy_tables(lab, sources))
    )


def fraction_isotope_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the isotope ratios of each sample's two size fractions with each other and with the bulk soil."""
    lab = Lab(spark, input_dir)
    tidy_tables = build_tidy_tables(
        lab, ["organic_carbon", "size_fractions", "fraction_elements"]
    )
    return fractions.fraction_isotope_balance(
        master.join_averaged_assays(lab.checked("samples"), tidy_tables)
    )


def _read_or_build_master(
    spark: SparkSession, input_dir: str, master_dir: str | None
) -> DataFrame:
    return SavedMaster(OutputFolder(spark, master_dir), input_dir).read_or_build()
