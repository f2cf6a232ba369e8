"""Study-specific configuration, such as exclusions and incubation protocols, as opposed to chemical constants."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

# The sample excluded from the master table.
EXCLUDED_PLACE = "Quillmere Gap"
EXCLUDED_HORIZON = "c"

# Topsoil and subsoil, the horizons that the figures compare, with their panel titles.
HORIZON_TITLES = {"a": "A horizon", "c": "C horizon"}
ANALYSED_HORIZONS = tuple(HORIZON_TITLES)

# Maps field labels that remain in the register to their canonical horizons.
FIELD_HORIZONS = {"b1": "b", "b/c": "b", "c1": "b", "b2": "c", "c2": "c"}

# Samples excluded from the extractable carbon figure.
EXCLUDED_FROM_CARBON_SHARE = (127, 98)

# Maps known typos in the respiration sheets' day headers to the correct day.
DAY_REPAIRS = {16.9: 16.89}

JARS_PER_SAMPLE = 3


@dataclass(frozen=True)
class Protocol:
    """Workbook layout and cleaning rules for one type of incubation batch."""

    jar_range: str
    """Cell range of the workbook's jar sheet that holds the header and jar rows."""
    day_columns: int
    """Number of reading days, and so of day columns on the workbook's CO2 sheet."""
    required_day: float | None = None
    """Jars without a value on this day are blanks and are dropped."""
    requires_horizon: bool = False
    """Whether a sample's other descriptors are set to null when its horizon is missing."""


PROTOCOLS = {
    "g1": Protocol("A1:K67", 4),
    "g4a": Protocol("A1:K55", 9, requires_horizon=True),
    "g4b": Protocol("A1:K19", 11, required_day=1.5, requires_horizon=True),
}


@dataclass(frozen=True)
class LabConstants:
    """Equipment volumes, solution volumes and dilution factors used to calculate lab results."""

    core_volume_cm3: float = 79.52156404
    hh_volume_l: float = 0.01
    """Litres of solution in the hydroxylamine extraction."""
    metal_dilution: float = 10.0
    """Dilution factor applied to the hydroxylamine extract before its metals are measured."""
    salt_volume_l: float = 0.05
    """Litres of solution in the unfumigated and fumigated salt extractions."""

    def __post_init__(self) -> None:
        if not all(0 < value < math.inf for value in astuple(self)):
            raise ValueError(f"Volumes and dilutions must be positive numbers: {self}")


STANDARD_CONSTANTS = LabConstants()
# The constants of the revised laboratory protocol, with its larger corer.
REVISED_CONSTANTS = LabConstants(
    core_volume_cm3=100.0, hh_volume_l=0.025, metal_dilution=20.0, salt_volume_l=0.04
)
