import pytest

from loamlab.cli import all_jobs, main
from loamlab.sources.tables import scan_table


def test_result_is_saved_under_job_name(spark, small_data_dir, tmp_path, capsys):
    main(["core_moisture", "--input", small_data_dir, "--output", str(tmp_path)])
    assert (
        capsys.readouterr().out
        == f"core_moisture: {scan_table(spark, tmp_path / 'core_moisture').count()} rows\n"
    )


def test_options_are_passed_to_job(spark, small_data_dir, tmp_path):
    main(
        [
            "incubation_summary",
            "--input",
            small_data_dir,
            "--output",
            str(tmp_path),
            "--batch-id",
            "2",
        ]
    )
    assert scan_table(spark, tmp_path / "incubation_summary").select(
        "batch_id"
    ).distinct().collect() == [(2,)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())
