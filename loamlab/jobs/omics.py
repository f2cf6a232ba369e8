"""Tables and exports for the sequencing collaborators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamlab.jobs.saved_master import SavedMaster
from loamlab.plans import incubation, master, omics
from loamlab.session import run_concurrently
from loamlab.sources.csv_tables import (
    find_latest_export,
    find_invalid_fields,
    scan_csv,
    cast_field,
    write_csv,
)
from loamlab.sources.lab import Lab
from loamlab.sources.schemas import TABLES
from loamlab.sources.tables import OutputFolder


def omics_link(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the study's final table: the master table with the sequencing id as its first column."""
    output = OutputFolder(spark, output_dir)
    return output.save("omics_link", _build_omics_link(SavedMaster(output, input_dir)))


def omics_subset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    excluded_place: str | None = None,
    excluded_horizon: str | None = None,
) -> DataFrame:
    """Save the master table, the linked table and its sequenced subset, each derived from the previous table."""
    output = OutputFolder(spark, output_dir)
    saved_master = SavedMaster(output, input_dir, excluded_place, excluded_horizon)
    linked = output.save(
        "omics_link",
        omics.omics_link(saved_master.rebuild(), saved_master.lab.checked("dna")),
    )
    return output.save("omics_subset", omics.omics_subset(linked))


def omics_masked_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Null out the values that a collaborator marked as missing in the saved subset, and save the result.

    The subset is exported as CSV before and after masking, to `omics_subset_csv` and `omics_masked_csv`.
    It is built first if it does not exist in `output_dir`.
    """
    lab = Lab(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    subset = _load_saved_subset(output, input_dir)

    def save_masked() -> DataFrame:
        masked = output.save(
            "omics_masked", omics.apply_missing_mask(subset, lab.checked("mask"))
        )
        write_csv(masked, f"{output.path}/omics_masked_csv")
        return masked

    steps = {
        "masked": save_masked,
        "unmasked": lambda: write_csv(subset, f"{output.path}/omics_subset_csv"),
    }
    return run_concurrently(spark, steps)["masked"]


def omics_export_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    edited: str | None = None,
) -> DataFrame:
    """Import a manually edited CSV export of the subset, casting it to the saved subset's schema.

    `edited` is a file or directory; it defaults to the latest export, which is created if none exists.
    Reordered and extra columns are allowed. Values that cannot be cast become null and are recorded in
    `omics_edited_problems`.
    """
    output = OutputFolder(spark, output_dir)
    subset = _load_saved_subset(output, input_dir)
    export_dir = f"{output.path}/omics_subset_csv"
    path = (
        edited or find_latest_export(spark, export_dir) or write_csv(subset, export_dir)
    )
    raw_df = scan_csv(spark, path, dict.fromkeys(subset.columns, "string"))
    schema = dict(subset.dtypes)
    tables = {
        "omics_edited": raw_df.select(
            [cast_field(raw_df[name], schema[name]).alias(name) for name in schema]
        ),
        "omics_edited_problems": find_invalid_fields(
            raw_df, schema, ["seq_id", "unique_id"]
        ),
    }
    return output.save_all(tables)["omics_edited"]


def horizon_omics_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the horizon master table with sequencing ids, and export it as CSV with nulls as empty fields."""
    lab = Lab(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    linked = output.save(
        "horizon_omics",
        omics.omics_link(master.horizon_master(lab), lab.checked("dna")),
    )
    write_csv(linked, f"{output.path}/horizon_omics_csv", missing="")
    return linked


def incubation_omics_link(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each sequenced sample to its cumulative respired carbon at the end of its latest incubation."""
    lab = Lab(spark, input_dir)
    subset = omics.omics_subset(
        omics.omics_link(master.build_master(lab), lab.checked("dna"))
    )
    return omics.incubation_omics_link(subset, incubation.build_curves(lab))


def sample_csv_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    missing: str = "NA",
) -> DataFrame:
    """Export the sample register to `samples_csv` and read it back as a collaborator would."""
    samples = Lab(spark, input_dir).as_written("samples")
    export_path = write_csv(
        samples, f"{OutputFolder(spark, output_dir).path}/samples_csv", missing
    )
    return scan_csv(spark, export_path, TABLES["samples"], missing=missing)


def _build_omics_link(saved_master: SavedMaster) -> DataFrame:
    return omics.omics_link(saved_master.fresh_rows(), saved_master.lab.checked("dna"))


def _load_saved_subset(output: OutputFolder, input_dir: str) -> DataFrame:
    table = output.table("omics_subset")
    if not table.exists():
        table.overwrite(
            omics.omics_subset(_build_omics_link(SavedMaster(output, input_dir)))
        )
    return table.read()
