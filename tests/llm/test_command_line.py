import pytest

from loamlab.llm.__main__ import main
from loamlab.llm.queries import JOBS
from loamlab.sources.tables import scan_table


@pytest.mark.parametrize(
    "name", ["document_fingerprints", "formatted_conversations", "stored_token_ids"]
)
def test_writes_output_under_job_name(spark, small_data_dir, tmp_path, capsys, name):
    main([name, "--input", small_data_dir, "--output", str(tmp_path)])
    assert (
        capsys.readouterr().out
        == f"{name}: {scan_table(spark, tmp_path / name).count()} rows\n"
    )
    assert any(tmp_path.glob("token_store/*.dac")) == (name == "stored_token_ids")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
