"""Tests for the persisted master table across multiple runs of the jobs that write it."""

from datetime import datetime

import pytest

from loamlab.cli import main
from loamlab.jobs import master, master_sql, omics
from loamlab.plans import refresh
from loamlab.sources.lab import Lab
from loamlab.sources.tables import SavedTable, scan_table
from tests.helpers import (
    CORE,
    assert_matches_sql,
    assert_same_rows,
    stop_at_commit,
    write_lab,
)

SPRING = {"entered_at": datetime(2023, 3, 1)}
AUTUMN = {"entered_at": datetime(2023, 9, 1)}


def sample(number, **columns):
    return {"unique_id": number, "pedon_id": number, "horizon": "a", **columns}


def test_incremental_refresh_propagates_changes_via_all_join_keys_and_resumes(
    spark, tmp_path
):
    tables = {
        "samples": [sample(number) for number in range(1, 7)],
        "cores": [
            CORE | sample(3, pedon_id=33, horizon="ap"),
            sample(4),
            CORE | sample(5),
            sample(6),
        ],
        "ph_carbonate": [sample(5, ph=5), sample(1, ph=6) | SPRING],
        "toc": [sample(99, pedon_id=2, fum_npoc=8, fum_weight=1) | SPRING],
        "side_sheets": [
            {"entry_id": 1, "sheet": "cec", "pedon_id": 33, "cation_sum": 9} | SPRING,
            {
                "entry_id": 2,
                "sheet": "beaker",
                "unique_id": 4,
                "beaker_airdry_g": 3,
                "beaker_oven_dry_g": 2,
            }
            | SPRING,
        ],
    }
    lab_dir = write_lab(tmp_path / "lab", **tables)
    lab = Lab(spark, lab_dir)
    _, changed_keys = refresh.find_changed_keys(
        lab, None, [datetime(2023, 1, 1), refresh.END_OF_TIME]
    )
    assert_same_rows(
        refresh.find_affected_samples(lab, changed_keys), [(1,), (2,), (3,), (4,)]
    )

    master_table = SavedTable(spark, tmp_path / "sample_master")
    for _ in range(2):
        assert_matches_sql(
            master.sample_master_refresh(spark, lab_dir, tmp_path),
            master_sql.SAMPLE_MASTER,
            lab_dir,
        )
        assert len(master_table.applied_loads()) == 2

    # Simulate a late-arriving row, a value moved to the next column, a deleted row and an edit to the samples table.
    tables["cores"].append(
        CORE | sample(6, pedon_id=33, horizon=None, entered_at=datetime(2021, 4, 1))
    )
    tables["ph_carbonate"][0] = sample(5, mg_ic_g_soil=5)
    tables["toc"].clear()
    tables["samples"][0] = sample(7)
    lab_dir = write_lab(tmp_path / "later", **tables)
    assert_matches_sql(
        master.sample_master_refresh(spark, lab_dir, tmp_path),
        master_sql.SAMPLE_MASTER,
        lab_dir,
    )
    assert len(master_table.applied_loads()) == 3


def test_refresh_preserves_state_and_settings_from_full_rebuild(spark, tmp_path):
    samples = [sample(1, location_name="Tor"), sample(2, location_name="Fen")]
    lab_dir = write_lab(
        tmp_path / "lab", samples=samples, ph_carbonate=[sample(1, ph=5) | AUTUMN]
    )
    omics.omics_subset(
        spark, lab_dir, tmp_path, excluded_place="Fen", excluded_horizon="a"
    )
    master.sample_master_refresh(spark, lab_dir, tmp_path)
    omics.omics_subset(spark, lab_dir, tmp_path)

    version_dirs = sorted((tmp_path / "sample_master").glob("v*"))
    assert len(version_dirs) == 3
    for version_dir in version_dirs:
        assert_same_rows(
            spark.read.parquet(str(version_dir)).select("unique_id", "ph"), [(1, 5.0)]
        )


def test_refresh_resumes_without_data_loss_after_failure_between_commits(
    spark, tmp_path
):
    results = [sample(1, ph=5), sample(1, ph=6) | SPRING, sample(2, ph=7) | AUTUMN]
    lab_dir = write_lab(
        tmp_path / "lab", samples=[sample(1), sample(2)], ph_carbonate=results
    )
    with stop_at_commit("sample_master_checksums", 2):
        master.sample_master_refresh(spark, lab_dir, tmp_path)
    master_table = SavedTable(spark, tmp_path / "sample_master")
    assert_same_rows(
        master_table.read().select("unique_id", "ph"), [(1, 5.0), (1, 6.0), (2, None)]
    )

    resumed_df = master.sample_master_refresh(spark, lab_dir, tmp_path)
    assert_same_rows(
        resumed_df.select("unique_id", "ph"), [(1, 5.0), (1, 6.0), (2, 7.0)]
    )
    assert [load_id[-19:-9] for load_id in master_table.applied_loads()[:2]] == [
        "2023-01-01",
        "2023-07-01",
    ]
    assert master_table.applied_loads()[2:] == ["everything"]


def test_lab_constants(spark, tmp_path):
    lab_dir = write_lab(
        tmp_path / "lab",
        samples=[sample(1)],
        cores=[CORE],
        hh_raw=[
            sample(1, fe_ppm=2, soil_weight_g=1),
            sample(1, fe_ppm=4, soil_weight_g=1),
        ],
        toc=[sample(1, npoc=20, unfum_weight=1, tn=0)],
    )
    density = 100 / 79.52156404
    volume_changes = [(1, "mean_db", density, 1.0), (1, "mean_vwc", 0.2 * density, 0.2)]
    extract_changes = [(1, "fe", 0.306, 1.53), (1, "doc", 1.2, 0.96)]
    assert_same_rows(
        master.lab_constant_revision(spark, lab_dir, tmp_path),
        volume_changes + extract_changes,
    )
    assert_same_rows(
        scan_table(spark, tmp_path / "hh_extraction").select("fe_mg_g"),
        [(1.0,), (2.0,)],
    )

    main(
        [
            "set_lab_constants",
            "--input",
            lab_dir,
            "--output",
            str(tmp_path),
            "--core-volume-cm3",
            "100",
        ]
    )
    assert_same_rows(
        scan_table(spark, tmp_path / "changed_master_values"), volume_changes
    )
    assert_same_rows(
        master.sample_master_refresh(spark, lab_dir, tmp_path).select("mean_db", "doc"),
        [(1.0, 1.2)] * 2,
    )
    with pytest.raises(ValueError, match="positive"):
        master.set_lab_constants(spark, lab_dir, tmp_path, core_volume_cm3=0)


def test_reimporting_edited_export_preserves_schema(spark, small_data_dir, tmp_path):
    unedited_df = omics.omics_export_import(spark, small_data_dir, tmp_path)
    subset_df = scan_table(spark, tmp_path / "omics_subset")
    non_string_cols = [
        name for name, data_type in subset_df.dtypes if data_type != "string"
    ]
    assert unedited_df.dtypes == subset_df.dtypes
    assert_same_rows(
        unedited_df.select("seq_id", *non_string_cols),
        subset_df.select("seq_id", *non_string_cols),
        tolerance=0,
    )

    (tmp_path / "edited.csv").write_text(
        'note,pH,unique_ID,seq_id,soc\nok,6.5,1,S1,NA\n,"6,5",2.0,S2,1.5\n'
    )
    edited_df = omics.omics_export_import(
        spark, small_data_dir, tmp_path, edited=str(tmp_path / "edited.csv")
    )
    assert edited_df.dtypes == subset_df.dtypes
    assert_same_rows(
        edited_df.select("seq_id", "unique_id", "ph", "soc"),
        [("S1", 1, 6.5, None), ("S2", 2, None, 1.5)],
    )
    assert_same_rows(
        scan_table(spark, tmp_path / "omics_edited_problems"),
        [("S2", "2.0", "ph", "6,5")],
    )
