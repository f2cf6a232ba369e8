"""Build wide tables that combine all of a sample's assays into one row.

Assays are left joined, so an assay that was run twice produces two rows for its sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab import study
from loamlab.functions.cleaning import null_if_not_in
from loamlab.operators.aggregates import group_mean
from loamlab.operators.columns import filter_values, move_to_front, rename_columns
from loamlab.operators.joins import JoinSource, inner_join, join_all
from loamlab.plans import carbon, moisture, outside_lab
from loamlab.plans.normalise import (
    DRY_BASIS,
    GROSS_DRY_BASIS,
    convert_to_dry_basis,
    normalise_by_carbon_nitrogen,
)
from loamlab.plans.tidy import tidy_table, build_tidy_tables
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL, Lab
from loamlab.sources.schemas import FRACTION_LEVELS


class Source(NamedTuple):
    """Join specification for a tidy table: its join keys, the columns to select, and whether the keys are unique."""

    by: list[str]
    columns: list[str]
    is_unique: bool = False


class Exclusion(NamedTuple):
    """Location and horizon of the sample to exclude from the master table."""

    place: str = study.EXCLUDED_PLACE
    horizon: str = study.EXCLUDED_HORIZON


STUDY_EXCLUSION = Exclusion()

MASTER_SOURCES = {
    "moisture_backfill": Source(
        SAMPLE_ID, ["mean_gwc", "mean_hwc", "mean_vwc", "mean_db"]
    ),
    "carbonate_percent": Source(SAMPLE_ID, ["ph", "percent_carbonate"]),
    "organic_carbon": Source(
        SAMPLE_ID, ["delta13c_bulk", "delta15n_bulk", "soc", "tn"]
    ),
    "hh_extraction": Source(
        SAMPLE_ID, ["hh_doc_mg_g", "fe_mg_g", "al_mg_g", "fe_plus_al"]
    ),
    "size_fractions": Source(
        SAMPLE_ID,
        ["relative_coarse_fraction", "relative_fine_fraction", "fine_coarse_ratio"],
    ),
    "fraction_elements": Source(
        SAMPLE_LABEL,
        [
            f"{value}_{fraction}"
            for value in ("c", "n", "delta15n", "delta13c")
            for fraction in FRACTION_LEVELS
        ],
        is_unique=True,
    ),
    "cec_table": Source(SAMPLE_ID, ["extractant", "ca", "mg", "na", "k", "cec"]),
    "microbial_biomass": Source(
        SAMPLE_LABEL,
        [
            f"mean_{pool}_wet"
            for pool in ("doc", "dn", "fumc", "fumn", "mbc_mg_g", "mbn_mg_g")
        ],
        is_unique=True,
    ),
    "saturation": Source(SAMPLE_LABEL, ["whc"]),
    "texture_table": Source(
        SAMPLE_ID, ["texture_class", "sand", "silt", "clay", "silt_clay"]
    ),
}

_SITE_SOURCES = {
    "carbonate_percent": MASTER_SOURCES["carbonate_percent"],
    "organic_carbon": MASTER_SOURCES["organic_carbon"],
    "hh_extraction": MASTER_SOURCES["hh_extraction"],
    "size_fractions": MASTER_SOURCES["size_fractions"],
    "cec_table": Source(SAMPLE_ID, ["ca", "mg", "na", "k", "cec"]),
    "microbial_biomass_gross": Source(
        [*SAMPLE_ID, *SAMPLE_LABEL],
        [f"mean_{pool}_wet" for pool in ("doc", "dn", "mbc", "mbn")],
        is_unique=True,
    ),
    "texture_table": MASTER_SOURCES["texture_table"],
}
SITE_TABLES = ("moisture_summary", *_SITE_SOURCES)

# The extraction sheet's horizon is only validated when it is used as a join key.
_HH_HORIZON_LEVELS = ("a", "c", "e")


def filter_included_samples(
    samples: DataFrame, exclusion: Exclusion = STUDY_EXCLUSION
) -> DataFrame:
    """Drop the excluded sample and any rows that a null location or horizon makes indistinguishable from it."""
    return samples.where(
        (F.col("location_name") != exclusion.place)
        | (F.col("horizon") != exclusion.horizon)
    )


def joined_assays(
    samples: DataFrame, tidy_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join the uncorrected measurements from the given tidy tables to the sample register."""
    return _join_sources(
        samples,
        tidy_tables,
        {name: MASTER_SOURCES[name] for name in MASTER_SOURCES if name in tidy_tables},
    )


def join_averaged_assays(
    samples: DataFrame, tidy_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join numeric tables as `joined_assays` does, but average reruns first so that each sample has one row."""
    sources = {
        name: MASTER_SOURCES[name]._replace(is_unique=True) for name in tidy_tables
    }
    means = {
        name: group_mean(tidy_tables[name], source.by, source.columns, prefix="")
        for name, source in sources.items()
    }
    return _join_sources(samples, means, sources)


def sample_master(
    samples: DataFrame,
    tidy_tables: Mapping[str, DataFrame],
    exclusion: Exclusion = STUDY_EXCLUSION,
) -> DataFrame:
    """Build the master table of all non-excluded samples, with properties on an oven-dry basis."""
    joined = joined_assays(filter_included_samples(samples, exclusion), tidy_tables)
    return normalise_by_carbon_nitrogen(convert_to_dry_basis(joined, drop_inputs=True))


def build_master(lab: Lab, exclusion: Exclusion = STUDY_EXCLUSION) -> DataFrame:
    """Build the master table from the raw sheets in a single query plan."""
    return sample_master(
        lab.checked("samples"), build_tidy_tables(lab, MASTER_SOURCES), exclusion
    )


def sample_means(
    lab: Lab, properties: Sequence[str], metadata_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the means of `properties` for each sample in the master table.

    Only the assays needed for those properties are read. Joining the others could only duplicate a sample's
    rows uniformly, which leaves the means unchanged. `metadata_columns` adds columns from the sample register.
    """
    conversions = {name: DRY_BASIS[name] for name in properties if name in DRY_BASIS}
    required_columns = {
        column for name in properties for column in conversions.get(name, [name])
    }
    source_names = [
        name
        for name, source in MASTER_SOURCES.items()
        if required_columns.intersection(source.columns)
    ]
    samples = filter_included_samples(lab.checked("samples"))
    dry_basis_assays = convert_to_dry_basis(
        joined_assays(samples, build_tidy_tables(lab, source_names)), conversions
    )
    return group_mean(
        dry_basis_assays, [*SAMPLE_ID, *metadata_columns], properties, prefix=""
    )


def horizon_master(lab: Lab) -> DataFrame:
    """Build a master table joined on the site and horizon label instead of the sample id.

    It adds each site's plant cover, keeps the uncorrected measurements and includes all samples.
    Beaker weighings are not used because they are keyed by sample id.
    """
    tidy_tables = build_tidy_tables(
        lab,
        [
            "carbonate_percent",
            "hh_extraction",
            "size_fractions",
            "microbial_biomass",
            "saturation",
        ],
    )
    core_volume = lab.constants.core_volume_cm3
    cores = moisture.moisture_summary(
        lab.checked("cores"), [*SAMPLE_LABEL, "location_name"], core_volume
    )
    tidy_tables |= {
        "moisture_backfill": moisture.moisture_backfill(
            cores, tidy_table(lab, "supplementary_moisture")
        ),
        "organic_carbon": carbon.organic_carbon(
            lab.checked("bulk_cn"),
            tidy_tables["carbonate_percent"],
            [*SAMPLE_LABEL, "rep"],
        ),
        "hh_extraction": tidy_tables["hh_extraction"].withColumn(
            "horizon", null_if_not_in("horizon", _HH_HORIZON_LEVELS)
        ),
        "cec_table": outside_lab.cation_results(lab.checked("cec")),
        "texture_table": outside_lab.texture_results(lab.checked("particles")),
        "cover": lab.checked("sites"),
    }
    sources = {
        name: source._replace(by=SAMPLE_LABEL)
        for name, source in MASTER_SOURCES.items()
        if name in tidy_tables
    }
    sources["hh_extraction"] = Source(
        SAMPLE_LABEL, ["hh_doc_ppm", *sources["hh_extraction"].columns]
    )
    sources["cover"] = Source(["pedon_id"], ["cover_percent"])
    joined = rename_columns(
        _join_sources(lab.as_written("samples"), tidy_tables, sources),
        carbon.ISOTOPE_SHEET_NAMES,
    )
    return normalise_by_carbon_nitrogen(
        convert_to_dry_basis(move_to_front(joined, *SAMPLE_LABEL))
    )


def site_assays(sites: DataFrame, tidy_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join cored topsoil and subsoil samples to their site metadata and uncorrected assay results."""
    cored_samples = filter_values(
        tidy_tables["moisture_summary"], "horizon", keep=study.ANALYSED_HORIZONS
    )
    base_df = inner_join(
        sites.drop("cover_percent"),
        cored_samples,
        ["pedon_id"],
        clash="left",
        match_nulls=False,
    )
    joined = _join_sources(
        move_to_front(base_df, *SAMPLE_ID, *SAMPLE_LABEL),
        tidy_tables,
        _SITE_SOURCES,
        nullable=(),
    )
    return rename_columns(joined, carbon.ISOTOPE_SHEET_NAMES)


def site_analysis_table(assays: DataFrame) -> DataFrame:
    """Add dry-basis properties to the output of `site_assays`, producing the analysis table used by the figures."""
    return normalise_by_carbon_nitrogen(convert_to_dry_basis(assays, GROSS_DRY_BASIS))


def build_site_analysis(lab: Lab) -> DataFrame:
    """Build the site analysis table from the raw sheets in a single query plan."""
    return site_analysis_table(
        site_assays(lab.checked("sites"), build_tidy_tables(lab, SITE_TABLES))
    )


def _join_sources(
    base_df: DataFrame,
    tidy_tables: Mapping[str, DataFrame],
    sources: Mapping[str, Source],
    nullable: Sequence[str] = ("horizon",),
) -> DataFrame:
    projected_sources = [
        JoinSource(
            tidy_tables[name].selectExpr(*join_keys, *columns), join_keys, is_unique
        )
        for name, (join_keys, columns, is_unique) in sources.items()
    ]
    return join_all(base_df, projected_sources, match_nulls=nullable)
