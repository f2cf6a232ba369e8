"""Schemas and allowed labels for the laboratory's raw tables. Weights are in grams."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""


def _doubles(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "double")


_LABEL = {"pedon_id": "bigint", "horizon": "string"}
_SAMPLE = {"unique_id": "bigint", **_LABEL}
_ENTERED = {"entered_at": "timestamp_ntz"}

# Schemas of the smaller sheets that are unioned into the `side_sheets` table.
SIDE_SHEETS: dict[str, Schema] = {
    "cec": {
        **_LABEL,
        "sample_num": "int",
        "extractant": "string",
        **_doubles("ca mg na k cation_sum"),
    },
    "particles": {
        **_LABEL,
        "sample_num": "int",
        "texture_class": "string",
        **_doubles("sand silt clay silt_clay"),
    },
    "elements": {
        **_LABEL,
        "sample_code": "string",
        "fraction": "string",
        **_doubles("c n delta15n delta13c"),
    },
    "saturation": {**_LABEL, "saturated_water": "double"},
    "supplementary": {
        **_LABEL,
        "location_name": "string",
        **_doubles("soil_weight_wet soil_airdry_weight soil_ovendry_weight"),
    },
    "beaker": {
        **_SAMPLE,
        "location_name": "string",
        **_doubles("beaker_weight_g beaker_airdry_g beaker_oven_dry_g"),
    },
    "dna": {
        "seq_id": "string",
        "pedon_text": "string",
        "horizon": "string",
        "location_name": "string",
    },
    "mask": {"seq_id": "string", "missing_columns": "array<string>"},
}

TABLES: dict[str, Schema] = {
    "sites": {
        "pedon_id": "bigint",
        "location_name": "string",
        "state_name": "string",
        **_doubles("latitude longitude sampled_depth"),
        "soil_order": "string",
        "elevation_m": "double",
        "region_name": "string",
        "biome": "string",
        **_doubles("mat_c map_mm aridity_index cover_percent"),
    },
    "samples": {
        **_SAMPLE,
        "location_name": "string",
        "horizon_old": "string",
        **_doubles("horizon_top_inches horizon_bottom_inches"),
        "date_sampled": "date",
        "soil_family": "string",
        "common_vegetation": "string",
    },
    "cores": {
        **_SAMPLE,
        "location_name": "string",
        "rep": "int",
        **_doubles(
            "bag_weight bag_wet_soil tin_weight tin_airdry_weight tin_ovendry_weight"
        ),
        **_ENTERED,
    },
    "toc": {
        **_SAMPLE,
        "rep": "int",
        **_doubles("npoc tn unfum_weight fum_npoc fum_tn fum_weight"),
        "measured_at": "timestamp_ntz",
        **_ENTERED,
    },
    "ph_carbonate": {
        **_SAMPLE,
        **_doubles("mg_ic_g_soil ph"),
        "rep": "int",
        **_ENTERED,
    },
    "bulk_cn": {
        **_SAMPLE,
        **_doubles(
            "soil_weight_mg delta13c_vs_vpdb delta15n_vs_at_air_air percent_c percent_n"
        ),
        "rep": "int",
        **_ENTERED,
    },
    "fraction_weights": {
        **_SAMPLE,
        "rep": "int",
        **_doubles("soil_weight_g sand_pom_pan_weight_g sand_and_pom_and_pan_weight_g"),
        **_doubles(
            "pan_sc1_weight_g pan_sc2_weight_g pan_and_sc1_weight_g pan_and_sc2_weight_g"
        ),
        **_ENTERED,
    },
    "hh_raw": {
        **_SAMPLE,
        **_doubles(
            "ca_ppm mg_ppm k_ppm na_ppm fe_ppm mn_ppm al_ppm soil_weight_g toc_dilution npoc_ppm"
        ),
        "rep": "int",
        **_ENTERED,
    },
    "side_sheets": {
        "entry_id": "bigint",
        "sheet": "string",
        **{
            name: data_type
            for sheet in SIDE_SHEETS.values()
            for name, data_type in sheet.items()
        },
        **_ENTERED,
    },
    "jars": {
        "jar_id": "bigint",
        "batch_id": "bigint",
        "protocol": "string",
        **_SAMPLE,
        "rep": "int",
        **_doubles("soil_g soil_c qorpak_g qorpak_soil_g whc water_g"),
        "started_at": "timestamp_ntz",
    },
    "co2_readings": {
        "reading_id": "bigint",
        "jar_id": "bigint",
        "batch_id": "bigint",
        "day_header": "string",
        "co2_ml": "double",
        "measured_at": "timestamp_ntz",
        **_ENTERED,
    },
    "lab_files": {
        "file_id": "bigint",
        "file_path": "string",
        "file_kind": "string",
        "protocol": "string",
        "file_bytes": "binary",
        **_ENTERED,
    },
}

_SOIL_HORIZONS = ("a", "b", "c", "e", "o")

# Allowed horizon labels per table or side sheet. Horizons in unlisted tables are not validated.
HORIZON_LEVELS = {
    "samples": (*_SOIL_HORIZONS, "litter"),
    "cores": _SOIL_HORIZONS,
    "toc": _SOIL_HORIZONS,
    "ph_carbonate": ("a", "c", "o"),
    "bulk_cn": ("a", "c", "e"),
    "fraction_weights": ("a", "c", "e"),
    "cec": _SOIL_HORIZONS,
    "beaker": _SOIL_HORIZONS,
    "supplementary": _SOIL_HORIZONS,
    "dna": ("a", "c"),
    "elements": ("a", "c"),
    "particles": ("a", "c"),
}

# The coarse fraction (sand and particulate organic matter) and the fine fraction (silt and clay).
FRACTION_LEVELS = ("sand_pom", "silt_clay")

# Name of the results sheet in a saturation workbook.
SATURATION_SHEET = "mean_values"

# Maps schema columns to the header aliases used in manually maintained sheets.
SHEET_HEADERS = {
    "location_name": "location",
    "state_name": "state",
    "region_name": "region",
    "soil_order": "order",
    "extractant": "extract",
    "cation_sum": "sum",
    "seq_id": "seqid",
    "pedon_text": "pedon_id",
    "pedon_id": "soil",
    "sample_code": "sample_id",
    "saturated_water": "average_saturated_water_g_per_g_soil",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
