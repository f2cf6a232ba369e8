"""Registry of builders that derive each tidy assay table from its raw sheets."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from loamlab.plans import carbon, extracts, fractions, moisture, outside_lab
from loamlab.session import run_concurrently
from loamlab.sources.lab import Lab

_TABLE_BUILDERS: dict[str, Callable[[Lab], DataFrame]] = {
    "moisture_summary": lambda lab: moisture.moisture_summary(
        lab.checked("cores"), core_volume=lab.constants.core_volume_cm3
    ),
    "supplementary_moisture": lambda lab: moisture.supplementary_moisture(
        lab.checked("supplementary")
    ),
    "beaker_moisture": lambda lab: moisture.beaker_moisture(lab.checked("beaker")),
    "moisture_backfill": lambda lab: moisture.moisture_backfill(
        tidy_table(lab, "moisture_summary"),
        tidy_table(lab, "supplementary_moisture"),
        tidy_table(lab, "beaker_moisture"),
    ),
    "carbonate_percent": lambda lab: carbon.carbonate_percent(
        lab.checked("ph_carbonate")
    ),
    "organic_carbon": lambda lab: carbon.organic_carbon(
        lab.checked("bulk_cn"), tidy_table(lab, "carbonate_percent")
    ),
    "hh_extraction": lambda lab: extracts.hh_extraction(
        lab.checked("hh_raw"), lab.constants.hh_volume_l, lab.constants.metal_dilution
    ),
    "size_fractions": lambda lab: fractions.size_fractions(
        lab.checked("fraction_weights")
    ),
    "fraction_elements": lambda lab: fractions.fraction_elements(
        lab.checked("elements")
    ),
    "microbial_biomass": lambda lab: extracts.microbial_biomass(
        lab.checked("toc"), lab.constants.salt_volume_l
    ).drop("n_rows"),
    "microbial_biomass_gross": lambda lab: extracts.microbial_biomass_gross(
        lab.checked("toc"), lab.constants.salt_volume_l
    ),
    "cec_table": lambda lab: outside_lab.cec_table(
        lab.checked("cec"), lab.checked("cores")
    ),
    "texture_table": lambda lab: outside_lab.texture_table(
        lab.checked("particles"), lab.checked("cores")
    ),
    "saturation": lambda lab: lab.checked("saturation").withColumnRenamed(
        "saturated_water", "whc"
    ),
}


def tidy_table(lab: Lab, name: str) -> DataFrame:
    """Build the named tidy table from the raw sheets."""
    return _TABLE_BUILDERS[name](lab)


def build_tidy_tables(lab: Lab, names: Iterable[str]) -> dict[str, DataFrame]:
    """Build the named tidy tables. Query plans are built concurrently because listing each sheet's files is slow."""
    return run_concurrently(
        lab.spark, {name: partial(tidy_table, lab, name) for name in names}
    )
