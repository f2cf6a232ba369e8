"""Compute the carbon respired by incubated soil.

`emission` is milligrams of carbon per jar, `mineralization` is emission per gram of soil, and
`mineralizability` is emission per gram of soil carbon. In curve tables, their replicate means are named
`emission`, `min` and `min_c`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab import study
from loamlab.functions.cleaning import zero_if_negligible
from loamlab.operators.aggregates import first_per_key, group_sd_se, summarise
from loamlab.operators.blocks import BlockPartitioner
from loamlab.operators.columns import (
    clamp_negative,
    derive_columns,
    drop_missing,
    fill_missing,
    cast_to_numeric,
)
from loamlab.operators.joins import inner_join, left_join
from loamlab.operators.reshape import pivot_longer
from loamlab.plans.readings import (
    CELL_KEY,
    get_latest_cells,
    repair_days,
    filter_valid_readings,
)
from loamlab.sources.lab import Lab

# Constants for the ideal gas law at one atmosphere: room temperature in kelvin, the gas constant in
# L atm / (mol K), and the molar mass of carbon to the precision that this assay uses.
TEMPERATURE_K = 295.15
GAS_CONSTANT = 0.08205
CARBON_MASS = 12.01

CURVE_KEY = ["batch_id", "unique_id"]
DESCRIPTORS = ["pedon_id", "horizon", "soil_c"]
CUMULATIVE = {
    f"cumu_{measure}": measure
    for measure in ("emission", "mineralization", "mineralizability")
}
_CURVE_NAMES = dict(zip(CUMULATIVE, ("emission", "min", "min_c"), strict=True))


@dataclass(frozen=True)
class Incubation:
    """Jars and their CO2 readings in a source-independent format."""

    jars: DataFrame
    cells: DataFrame
    """The `co2_ml` readings, one row per jar and `days` value."""
    blocks: BlockPartitioner
    """Partitions series that are too long for a single task. Its `by` columns identify a jar."""

    @classmethod
    def from_readings(cls, jars: DataFrame, readings: DataFrame) -> Incubation:
        """Create an incubation from the readings table, keeping the latest entry per jar and day."""
        cells = get_latest_cells(filter_valid_readings(readings)).select(
            *CELL_KEY, "co2_ml"
        )
        raw_keys = readings.selectExpr(
            "jar_id", "try_cast(day_header AS double) AS days"
        )
        return cls(jars, cells, BlockPartitioner.of(raw_keys, ["jar_id"], "days"))

    @classmethod
    def from_wide_sheet(cls, jars: DataFrame, sheet: DataFrame) -> Incubation:
        """Create an incubation from a wide table with one row per `jar_id` and one CO2 column (mL) per elapsed day."""
        day_columns = [name for name in sheet.columns if name != "jar_id"]
        cells = cast_to_numeric(
            pivot_longer(sheet, ["jar_id"], day_columns, "days", "co2_ml"), ["days"]
        )
        return cls(
            jars,
            repair_days(drop_missing(cells, CELL_KEY)),
            BlockPartitioner(["jar_id"], "days"),
        )


def add_carbon_emission(
    cells: DataFrame,
    temperature_k: float = TEMPERATURE_K,
    gas_constant: float = GAS_CONSTANT,
    carbon_mass: float = CARBON_MASS,
) -> DataFrame:
    """Add `emission`, the mass of carbon in each CO2 reading. Negative readings are clamped to zero."""
    molar_volume = temperature_k * gas_constant
    return derive_columns(
        clamp_negative(cells, ["co2_ml"]),
        emission=f"co2_ml / {molar_volume}D * {carbon_mass}",
    )


def mineralization(emissions: DataFrame, prefix: str = "") -> DataFrame:
    """Normalise `emission` by the jar's `soil_g` and `soil_c`. Both results are null without a soil weight."""
    formulas = {
        f"{prefix}mineralization": f"try_divide({prefix}emission, soil_g)",
        f"{prefix}mineralizability": f"try_divide({prefix}mineralization, try_divide(soil_c, soil_g))",
    }
    return derive_columns(emissions, **formulas)


def build_jar_series(incubation: Incubation) -> DataFrame:
    """Return one row per jar and day, including the jar's columns and the block keys. Blank jars are dropped.

    Each row has the three measures, their running totals, the jar's `total_emission` and
    `previous_days`. In the totals, a missing reading or weight counts as zero respiration.
    """
    partitioner = incubation.blocks
    required_days = {
        protocol: rules.required_day
        for protocol, rules in study.PROTOCOLS.items()
        if rules.required_day
    }
    reading_flags = {
        f"_read_{protocol}": f"int(days = {day} AND co2_ml IS NOT NULL)"
        for protocol, day in required_days.items()
    }
    # Accumulate emission before the join, while rows are narrow; the other measures' totals are multiples of it.
    series = partitioner.accumulate(
        partitioner.assign(
            derive_columns(add_carbon_emission(incubation.cells), **reading_flags)
        ),
        running={
            "cumu_emission": "emission",
            **{f"{flag}_so_far": flag for flag in reading_flags},
        },
        totals={
            "total_emission": "cumu_emission",
            **{f"{flag}_ever": f"{flag}_so_far" for flag in reading_flags},
        },
        previous="previous_days",
    )
    # The window leaves the series sorted by jar, so a sort-merge join does not need to sort it again.
    joined = inner_join(
        series,
        partitioner.replicate(incubation.jars).hint("merge"),
        partitioner.keys,
        match_nulls=False,
    )
    for protocol in required_days:
        joined = joined.where(f"protocol != '{protocol}' OR _read_{protocol}_ever > 0")
    return _with_totals(mineralization(joined))


def emission_subtotals(cells: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate the day count, last day and total carbon emission for each group of readings."""
    return summarise(
        add_carbon_emission(cells),
        group_keys,
        n_days="count(*)",
        last_days="max(days)",
        emission="sum(emission)",
    )


def jar_totals(jars: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Roll up `subtotals` into the final cumulative totals for each registered jar."""
    totals = summarise(
        subtotals,
        ["jar_id"],
        n_days="sum(n_days)",
        last_days="max(last_days)",
        cumu_emission="sum(emission)",
    )
    joined = inner_join(totals, jars, ["jar_id"], match_nulls=False)
    return _with_totals(joined).select("jar_id", "n_days", "last_days", *CUMULATIVE)


def replicate_curves(
    jar_series: DataFrame,
    group_keys: Sequence[str] = tuple(CURVE_KEY),
    replicates: int | None = study.JARS_PER_SAMPLE,
) -> DataFrame:
    """Compute the daily mean, standard deviation and standard error of the running totals across a sample's jars.

    The standard error uses the planned number of `replicates`; pass None to use the observed count.
    """
    columns = [
        F.col(f"mean_{total}").alias(name) for total, name in _CURVE_NAMES.items()
    ]
    for total, name in _CURVE_NAMES.items():
        std_dev = zero_if_negligible(f"sd_{total}")
        std_error = F.when(std_dev == 0, 0.0).otherwise(F.col(f"se_{total}"))
        columns += [std_dev.alias(f"sd_{total}"), std_error.alias(f"se_{name}")]
    return group_sd_se(
        jar_series, [*group_keys, "days"], list(CUMULATIVE), replicates
    ).select(*group_keys, "days", *columns)


def incubation_summary(incubation: Incubation) -> DataFrame:
    """Build the cumulative mineralization curve for each batch and sample, with its replicate error."""
    # Add descriptors to the jars before joining the readings, while there are far fewer rows to join.
    enriched = replace(incubation, jars=_with_descriptors(incubation.jars))
    descriptor_renames = {f"_sample_{name}": name for name in DESCRIPTORS}
    return replicate_curves(
        build_jar_series(enriched), [*CURVE_KEY, *descriptor_renames]
    ).withColumnsRenamed(descriptor_renames)


def load_incubation(lab: Lab) -> Incubation:
    """Load all of the laboratory's jars and CO2 readings."""
    return Incubation.from_readings(lab.checked("jars"), lab.checked("co2_readings"))


def build_curves(lab: Lab) -> DataFrame:
    """Build the curves for all batches directly from the raw tables."""
    return incubation_summary(load_incubation(lab))


def _with_totals(series: DataFrame) -> DataFrame:
    return fill_missing(
        mineralization(series, prefix="cumu_"), dict.fromkeys(CUMULATIVE, 0.0)
    )


def _with_descriptors(jars: DataFrame) -> DataFrame:
    """Propagate the first jar's site, horizon and soil carbon to all jars of the same batch and sample."""
    protocols_requiring_horizon = [
        protocol
        for protocol, rules in study.PROTOCOLS.items()
        if rules.requires_horizon
    ]
    has_valid_descriptors = F.isnotnull("horizon") | ~F.col("protocol").isin(
        protocols_requiring_horizon
    )
    descriptor_columns = [
        F.when(has_valid_descriptors, F.col(name)).alias(f"_sample_{name}")
        for name in DESCRIPTORS
    ]
    first_jars = first_per_key(
        jars.select(*CURVE_KEY, "jar_id", *descriptor_columns), CURVE_KEY, ["jar_id"]
    )
    return left_join(jars, first_jars.drop("jar_id"), CURVE_KEY)
