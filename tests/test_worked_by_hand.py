"""Check each job against hand-calculated results for a small synthetic lab dataset.

Sample 1 has every assay except saturation. Its pH row is duplicated, which also duplicates its organic
carbon row, so it fans out to four master rows. Every core has gwc 0.2 and hwc 0.02.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from loamlab.cli import all_jobs
from loamlab.jobs import audits, master
from tests.helpers import CORE, MG_PER_ML, assert_same_rows, write_lab

MG, DENSITY = MG_PER_ML, 100 / 79.52156404
SAMPLE_LABELS = {
    1: (1, "a"),
    2: (1, "c"),
    3: (2, "a"),
    4: (2, "c"),
    5: (3, "b1"),
    9: (9, "a"),
}


def sample(number, **columns):
    return {
        "unique_id": number,
        "pedon_id": SAMPLE_LABELS[number][0],
        "horizon": SAMPLE_LABELS[number][1],
        **columns,
    }


def make_numbered_entries(*entries):
    return [
        {"entry_id": number, "pedon_id": 1, "horizon": "a", **entry}
        for number, entry in enumerate(entries, 1)
    ]


def particles(texture_class, sand, silt, clay, **columns):
    return {
        "sheet": "particles",
        "texture_class": texture_class,
        "sand": sand,
        "silt": silt,
        "clay": clay,
        **columns,
    }


FOREST = {"region_name": "west", "biome": "forest", "soil_order": "alfisol"}
COARSE_PAN = {"sand_pom_pan_weight_g": 1, "sand_and_pom_and_pan_weight_g": 7}
FINE_PAN = {"pan_sc1_weight_g": 1, "pan_and_sc1_weight_g": 4}
RUNS = [
    ("S1", "1", "a"),
    ("S2", "x", "a"),
    ("S3", "2", "b"),
    ("S4", "8", "a"),
    ("NA", "x", None),
]
READINGS = [
    (1, 1, "2", 9),
    (2, 1, "2.0", 4),
    (3, 1, "4", 2),
    (3, 1, "4", 2),
    (4, 2, "2", -1),
    (5, 2, "4", None),
]
TABLES = {
    "sites": [
        {"pedon_id": 1, "location_name": "Oak Hill", "cover_percent": 40, **FOREST},
        {"pedon_id": 2, "location_name": "Fen", **FOREST},
    ],
    "samples": [
        sample(
            1, location_name="Oak Hill", horizon_top_inches=0, horizon_bottom_inches=10
        ),
        sample(
            2,
            location_name="oak hill",
            horizon_top_inches=10,
            horizon_bottom_inches=20,
            horizon_old="b2",
        ),
        sample(3, location_name="Fen", horizon_top_inches=0, horizon_bottom_inches=5),
        sample(4, location_name="Fan", horizon_bottom_inches=9),
        sample(5, location_name="Tor"),
    ],
    "cores": [CORE | sample(number) for number in (1, 1, 2, 3, 4)],
    "ph_carbonate": [
        *[sample(1, ph=6)] * 2,
        sample(2, ph=7, mg_ic_g_soil=10),
        sample(3, ph=5),
        sample(4, ph=8),
    ],
    "bulk_cn": [
        sample(number, percent_c=c, delta13c_vs_vpdb=-26)
        for number, c in enumerate([5, 2, 3, None], 1)
    ],
    "hh_raw": [
        sample(1, npoc_ppm=100, toc_dilution=1, soil_weight_g=0.5),
        sample(2, npoc_ppm=50, toc_dilution=1, soil_weight_g=0.5, horizon="b2"),
        sample(9),
    ],
    "fraction_weights": [sample(1, soil_weight_g=10, **COARSE_PAN, **FINE_PAN)],
    "toc": [sample(1, npoc=10, unfum_weight=10, fum_npoc=30, fum_weight=10)],
    "side_sheets": make_numbered_entries(
        {"sheet": "elements", "fraction": "sand_pom", "c": 1, "delta13c": -28},
        {"sheet": "elements", "fraction": "silt_clay", "c": 8, "delta13c": -24},
        {"sheet": "cec", "ca": 1, "mg": 1, "na": 1, "k": 1, "cation_sum": 5},
        particles("Loam", 40, 40, 20, silt_clay=60),
        particles("Sand", 10, 10, None, pedon_id=7),
        *[
            {"sheet": "dna", "seq_id": seq, "pedon_text": site, "horizon": horizon}
            for seq, site, horizon in RUNS
        ],
    ),
    "jars": [
        {
            "jar_id": jar,
            "batch_id": 1,
            "protocol": "g1",
            **(sample(1, soil_g=10, soil_c=0.5) if jar < 3 else {}),
        }
        for jar in (1, 2, 3)
    ],
    "co2_readings": [
        {
            "reading_id": reading_id,
            "jar_id": jar,
            "batch_id": 1,
            "day_header": day,
            "co2_ml": ml,
        }
        for reading_id, jar, day, ml in READINGS
    ],
}

DRY_CARBON = [*[(1, 5.1)] * 4, (2, 1.02), (3, 3.06), (4, None), (5, None)]
EXPECTED_CURVE_END = (1, 4, 0.3 * MG, 0.6 * MG / 6**0.5, 6 * MG, 12 * MG / 6**0.5)

# Job name -> (row filter, selected columns, expected rows).
EXPECTED = {
    "texture_table": (
        "true",
        "*",
        [
            (1, 1, "a", "Loam", 40, 40, 20, 60),
            (None, 7, "a", "Sand", 10, 10, None, None),
        ],
    ),
    "horizon_master": (
        "unique_id IN (1, 2, 5)",
        "unique_id horizon soc hh_doc_ppm hh_doc cover_percent",
        [
            *[(1, "a", 5.1, 100, 2.04, 40)] * 4,
            (2, "c", 1.02, None, None, 40),
            (5, "b1", None, None, None, None),
        ],
    ),
    "horizon_omics_export": (
        "true",
        "seq_id unique_id soc",
        [("S1" if n == 1 else None, n, c) for n, c in DRY_CARBON],
    ),
    "master_variant_diff": ("true", "*", [(2, "hh_doc", 1.02, None)]),
    "master_long_form": ("property = 'soc'", "unique_id property_value", DRY_CARBON),
    "master_column_profile": (
        "property = 'ph'",
        "horizon n_rows n_missing min_value max_value mean_value sd",
        [
            ("a", 5, 0, 5, 6, 5.8, 0.2**0.5),
            ("c", 2, 0, 7, 8, 7.5, 0.5**0.5),
            (None, 1, 1, None, None, None, None),
        ],
    ),
    "fraction_carbon_budget": ("true", "*", [(1, 1, "a", 6.0, 24.0, 0.8, 60.0)] * 4),
    "fraction_isotope_balance": (
        "true",
        "*",
        [(1, 1, "a", "delta13c", -26, 4, -24.8, 1.2)],
    ),
    "incubation_common_days": (
        "true",
        "*",
        [(1, 1, 2, 4, 0.25 * MG, None, None, None, 5 * MG, None, None, None)],
    ),
    "respiration_peak_rates": (
        "true",
        "*",
        [(1, 2, 0.2 * MG, 2, 6 * MG, 2), (2, 1, 0, 2, 0, None)],
    ),
    "incubation_omics_link": (
        "true",
        "*",
        [("S1", 1, 1, "a", 6, 5.1, 0.12, *EXPECTED_CURVE_END, 0.625 * MG)] * 4,
    ),
    "incubation_batch_audit": ("true", "*", [(1, 3, 1, 1, 1, 4, 1, 1, 1, 1)]),
    "extractable_carbon_share": (
        "true",
        "*",
        [
            *[(1, "a", "A horizon", 6, 4.0, 6, 6, 4.0, 4.0)] * 4,
            (2, "c", "C horizon", 7, 10.0, 7, 7, 10.0, 10.0),
        ],
    ),
    "regional_carbon_summary": (
        "detail = 1",
        "*",
        [
            ("a", 1, "west", None, None, 2, 2, 4.08, 2.04 / 2**0.5, 4.08),
            ("c", 1, "west", None, None, 1, 1, 1.02, None, 1.02),
        ],
    ),
    "profile_carbon_stocks": (
        "true",
        "*",
        [
            (1, 2, 2, 50.8, DENSITY * 6.12 * 25.4, DENSITY * (5.1 * 25.4 + 1.02 * 4.6)),
            (2, 2, 1, 12.7, DENSITY * 3.06 * 12.7, DENSITY * 3.06 * 12.7),
            (3, 1, 0, None, None, None),
        ],
    ),
    "topsoil_subsoil_contrast": (
        "soil_order = 'alfisol'",
        "property n_pairs mean_a mean_c mean_difference se_difference",
        [
            ("ph", 2, 5.5, 7.5, -2, 1.0),
            ("soc", 1, 5.1, 1.02, 4.08, None),
            ("hh_doc_c", 1, 40.0, 100.0, -60.0, None),
        ],
    ),
    "horizon_level_audit": (
        "source_name = 'dna'",
        "horizon status n_rows row_share",
        [("a", "valid", 3, 0.6), ("b", "rejected", 1, 0.2), (None, "missing", 1, 0.2)],
    ),
    "sample_key_conflicts": (
        "true",
        "*",
        [
            ("hh_raw", 2, 1, "b2", "horizon", 1, "c", True, 1),
            ("hh_raw", 9, 9, "a", "unregistered", None, None, False, 1),
        ],
    ),
    "join_key_audit": (
        "source_name IN ('carbonate_percent', 'texture_table', 'saturation')",
        "*",
        [
            ("carbonate_percent", 5, 4, 1, 0, 2, 1, 1),
            ("texture_table", 2, 2, 0, 1, 1, 4, 0),
            ("saturation", 0, 0, 0, 0, 0, 5, 0),
        ],
    ),
    "assay_coverage": (
        "unique_id < 3",
        "unique_id n_assays missing_assays",
        [
            (1, 10, "saturation"),
            (2, 4, "cec,elements,fraction_weights,jars,particles,saturation,toc"),
        ],
    ),
    "location_spelling_variants": (
        "true",
        "*",
        [(1, "oak hill", "Oak Hill", 1, 2, True), (2, "Fan", "Fen", 1, 1, False)],
    ),
    "unlinked_sequencing_runs": (
        "true",
        "entry_id seq_id reason",
        [
            (7, "S2", "unreadable site"),
            (8, "S3", "unknown horizon"),
            (9, "S4", "no such sample"),
        ],
    ),
    "lab_balance_checks": (
        "true",
        "*",
        [
            ("recovery", 1, None, 1, "a", 90.0, 100),
            ("cation_sum", None, 3, 1, "a", 5, 4),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_job(name):
        row_filter, columns, _ = EXPECTED[name]
        return (
            all_jobs()[name](spark, data_dir)
            .where(row_filter)
            .select(columns.split())
            .toArrow()
        )

    data_dir = write_lab(tmp_path_factory.mktemp("by_hand"), **TABLES)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][2])


def test_core_replicate_outliers(spark, tmp_path):
    wet_weights = {
        1: [130, 130, 132, 134, 330, 330, None],
        2: [130, 330],
        3: [111, 112, 116],
    }
    cores = [
        CORE | sample(number, bag_wet_soil=weight)
        for number, weights in wet_weights.items()
        for weight in weights
    ]
    outliers_df = audits.core_replicate_outliers(
        spark, write_lab(tmp_path, cores=cores)
    )
    assert_same_rows(outliers_df, [(1, None, 2.2, 0.23, 6)] * 2)


def test_control_soil_drift(spark, tmp_path):
    def make_toc_row(day, npoc):
        return sample(
            1,
            npoc=npoc,
            unfum_weight=0.05,
            measured_at=day and datetime(2022, 1, day, 9),
        )

    baseline = [make_toc_row(day, 9 + day % 2 * 2) for day in range(1, 21)]
    toc = [
        *baseline,
        make_toc_row(28, 13),
        make_toc_row(28, 13),
        make_toc_row(28, 16),
        make_toc_row(28, None),
        make_toc_row(None, 99),
    ]
    baseline_stddev = (20 / 19) ** 0.5
    expected = [
        (
            1,
            date(2022, 1, 28),
            3,
            14.0,
            10.0,
            baseline_stddev,
            4 / baseline_stddev,
            True,
        )
    ]
    assert_same_rows(
        audits.control_soil_drift(spark, write_lab(tmp_path, toc=toc)), expected
    )


def test_texture_class_check_reports_only_invalid_rows(spark, tmp_path):
    entries = make_numbered_entries(
        particles(" loam", 40, 40, 20),
        particles("Loam", 10, 30, 60),
        particles(None, 95, 3, 2),
        particles(None, 50, 50, 50),
        particles("Sand", 101, 0, -1),
        particles("Sand", 100, 0, None),
    )
    invalid_df = audits.texture_class_check(
        spark, write_lab(tmp_path, side_sheets=entries)
    )
    assert_same_rows(
        invalid_df.select("entry_id", "derived_class", "reason"),
        [
            (2, "Clay", "other class"),
            (3, "Sand", "class missing"),
            (4, None, "percentages make no whole soil"),
            (5, None, "percentages make no whole soil"),
            (6, None, "percentage missing"),
        ],
    )


def test_sample_metadata(spark, tmp_path):
    layers = [(1, "b1", 0, 4), (1, "b/c", 4, 10), (1, "b2", 30, 20), (1, "B1", -1, 40)]
    layers += [(2, None, 0, None), (2, None, 2, 2)]
    columns = "pedon_id", "horizon", "horizon_top_inches", "horizon_bottom_inches"
    samples = [
        {"unique_id": number, **dict(zip(columns, layer, strict=True))}
        for number, layer in enumerate(layers)
    ]
    metadata_df = master.sample_metadata_table(
        spark, write_lab(tmp_path, samples=samples, sites=TABLES["sites"][:1])
    )
    selected_columns = "horizon relabelled label_clash depth_inches horizon_middle_inches total_depth_sampled_inches biome"
    assert_same_rows(
        metadata_df.select(selected_columns.split()),
        [
            ("b", True, True, 4, 2, 10, "forest"),
            ("b", True, True, 6, 7, 10, "forest"),
            ("c", True, False, None, None, 10, "forest"),
            ("B1", False, False, None, None, 10, "forest"),
            *[(None, False, False, None, None, None, None)] * 2,
        ],
    )
