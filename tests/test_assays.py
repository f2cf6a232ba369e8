"""Test assay formulas against hand-calculated values."""

import pytest

from loamlab.jobs import assays, audits
from loamlab.sources.csv_tables import scan_csv
from loamlab.sources.tables import scan_table
from tests.helpers import CORE, SAMPLE, assert_same_rows, write_lab


def test_core_moisture(spark, tmp_path):
    lab_dir = write_lab(tmp_path, cores=[CORE, CORE | {"tin_ovendry_weight": 5}])
    density = 100 / 79.52156404
    expected = [(0.2, density, 0.2 * density, 0.02), (None, 0.0, None, None)]
    assert_same_rows(
        assays.core_moisture(spark, lab_dir).select("gwc", "db", "vwc", "hwc"), expected
    )


def test_moisture_backfill_prefers_beakers_over_loose_soil(spark, tmp_path):
    beaker = {
        "sheet": "beaker",
        "beaker_weight_g": 30,
        "beaker_airdry_g": 37,
        "beaker_oven_dry_g": 36,
    }
    loose_soil = {
        "sheet": "supplementary",
        "soil_weight_wet": 15,
        "soil_airdry_weight": 11,
        "soil_ovendry_weight": 10,
    }
    samples = [
        {"unique_id": sample_id, "pedon_id": sample_id, "horizon": "a"}
        for sample_id in (1, 2, 3)
    ]
    lab_dir = write_lab(
        tmp_path,
        cores=[CORE, *samples[1:]],
        side_sheets=[
            *[beaker | sample for sample in samples[:2]],
            *[loose_soil | sample for sample in samples],
        ],
    )
    result_df = assays.moisture_backfill(spark, lab_dir).selectExpr(
        "unique_id", "mean_gwc", "mean_hwc", "isnull(mean_db)"
    )
    assert_same_rows(
        result_df, [(1, 0.2, 0.02, False), (2, 0.5, 0.1667, True), (3, 0.5, 0.1, True)]
    )


def test_worklists_are_exported(spark, tmp_path):
    cores = [
        CORE,
        CORE | {"bag_wet_soil": None, "rep": 2},
        CORE | {"unique_id": 2, "tin_airdry_weight": None},
    ]
    assays.missing_moisture_worklist(
        spark, write_lab(tmp_path / "lab", cores=cores), tmp_path
    )

    def read_export(name):
        return scan_csv(spark, str(next((tmp_path / name).glob("export-*"))))

    assert_same_rows(
        read_export("samples_to_weigh_csv").select("unique_id", "needs_hwc"),
        [(2.0, "true")],
    )
    assert_same_rows(
        read_export("cores_without_gwc_csv").select("unique_id", "rep"), [(1.0, 2.0)]
    )


def test_organic_carbon(spark, tmp_path):
    lab_dir = write_lab(
        tmp_path,
        bulk_cn=[SAMPLE | {"rep": rep, "percent_c": 5} for rep in (None, 2, 3)],
        ph_carbonate=[
            SAMPLE | {"mg_ic_g_soil": 12.0107},
            SAMPLE | {"rep": 2, "mg_ic_g_soil": -0.3},
        ],
    )
    result_df = assays.organic_carbon(spark, lab_dir).select(
        "rep", "mg_ic_g_soil", "percent_carbonate", "soc"
    )
    assert_same_rows(
        result_df,
        [(None, 12.0107, 10.00869, 3.79893), (2, -0.3, 0.0, 5.0), (3, 0.0, None, 5.0)],
    )


def test_size_fractions_with_one_and_two_pans(spark, tmp_path):
    one_pan = SAMPLE | {
        "soil_weight_g": 10,
        "sand_pom_pan_weight_g": 7,
        "sand_and_pom_and_pan_weight_g": 11,
    }
    one_pan |= {"pan_sc1_weight_g": 7, "pan_and_sc1_weight_g": 12}
    lab_dir = write_lab(
        tmp_path,
        fraction_weights=[
            one_pan,
            one_pan | {"pan_sc2_weight_g": 6, "pan_and_sc2_weight_g": 8},
        ],
    )
    result_df = assays.size_fractions(spark, lab_dir).select(
        "total_sc_pan_g", "recovery_percent", "fine_coarse_ratio"
    )
    assert_same_rows(result_df, [(7.0, 90.0, 1.25), (13.0, 110.0, 1.75)])


def test_superseded_and_unknown_fraction_entries_are_quarantined(spark, tmp_path):
    entries = [
        (1, "sand_pom", 3),
        (2, "sand_pom", -1),
        (2, "sand_pom", -1),
        (3, "sand", 4),
        (4, None, 5),
    ]
    rows = [
        SAMPLE
        | {
            "sheet": "elements",
            "entry_id": entry_id,
            "fraction": fraction,
            "c": c,
            "delta13c": -25,
        }
        for entry_id, fraction, c in entries
    ]
    result_df = assays.fraction_elements(
        spark, write_lab(tmp_path / "lab", side_sheets=rows), tmp_path
    )
    assert_same_rows(
        result_df.select("c_sand_pom", "delta13c_sand_pom", "c_silt_clay"),
        [(0.0, -25.0, None)],
    )
    quarantined_df = scan_table(spark, tmp_path / "unused_elements").select(
        "entry_id", "reason"
    )
    assert_same_rows(
        quarantined_df,
        [
            (1, "replaced by a later entry"),
            (3, "unknown fraction"),
            (4, "unknown fraction"),
        ],
    )


def test_fe_plus_al_requires_both_metals(spark, tmp_path):
    extraction = SAMPLE | {
        "npoc_ppm": 40,
        "toc_dilution": 4,
        "fe_ppm": 20,
        "soil_weight_g": 0.5,
    }
    result_df = assays.hh_extraction(
        spark, write_lab(tmp_path, hh_raw=[extraction, extraction | {"al_ppm": 15}])
    )
    assert_same_rows(
        result_df.select("hh_doc_mg_g", "fe_mg_g", "fe_plus_al"),
        [(3.2, 4.0, None), (3.2, 4.0, 7.0)],
    )


def test_biomass_is_a_difference_of_means(spark, tmp_path):
    sample = SAMPLE | {"unfum_weight": 10, "fum_weight": 10}
    lab_dir = write_lab(
        tmp_path, toc=[sample | {"npoc": 10, "fum_npoc": 50}, sample | {"npoc": 20}]
    )
    assert assays.microbial_biomass(
        spark, lab_dir
    ).first().mean_mbc_mg_g_wet == pytest.approx(0.175)
    assert_same_rows(
        assays.microbial_biomass_gross(spark, lab_dir).select(
            "mean_doc_wet", "mean_mbc_wet"
        ),
        [(0.075, None)],
    )


def test_texture_classes_cover_full_usda_triangle(spark, tmp_path):
    def get_usda_class(sand, silt, clay):
        definitions = {
            "Sand": silt + 1.5 * clay < 15,
            "Loamy Sand": silt + 1.5 * clay >= 15 and silt + 2 * clay < 30,
            "Sandy Loam": silt + 2 * clay >= 30
            and ((7 <= clay < 20 and sand > 52) or (clay < 7 and silt < 50)),
            "Loam": 7 <= clay < 27 and 28 <= silt < 50 and sand <= 52,
            "Silt Loam": (silt >= 50 and 12 <= clay < 27)
            or (50 <= silt < 80 and clay < 12),
            "Silt": silt >= 80 and clay < 12,
            "Sandy Clay Loam": 20 <= clay < 35 and silt < 28 and sand > 45,
            "Clay Loam": 27 <= clay < 40 and 20 < sand <= 45,
            "Silty Clay Loam": 27 <= clay < 40 and sand <= 20,
            "Sandy Clay": clay >= 35 and sand > 45,
            "Silty Clay": clay >= 40 and silt >= 40,
            "Clay": clay >= 40 and sand <= 45 and silt < 40,
        }
        (name,) = [name for name, matches in definitions.items() if matches]
        return name

    soils = [
        (sand, 100 - sand - clay, clay)
        for sand in range(101)
        for clay in range(101 - sand)
    ]
    base_row = {"sheet": "particles", "texture_class": " loam"}
    rows = [
        dict(zip(("sand", "silt", "clay"), soil, strict=True))
        for soil in [*soils, (90, 30, 5), (None, 50, 50)]
    ]
    result_df = audits.texture_class_check(
        spark, write_lab(tmp_path, side_sheets=[base_row | row for row in rows])
    )
    expected = [
        (*soil, get_usda_class(*soil))
        for soil in soils
        if get_usda_class(*soil) != "Loam"
    ]
    expected += [(90, 30, 5, None), (None, 50, 50, None)]
    assert_same_rows(
        result_df.select("sand", "silt", "clay", "derived_class"), expected
    )
