"""Check that every job with a reference SQL query matches it on both corrupted and empty test tables."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from loamlab.cli import all_jobs
from loamlab.sources.schemas import TABLES
from tests.helpers import assert_matches_sql, write_lab

JOBS = all_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if importlib.util.find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
BLOCK_PARTITIONED_JOBS = [
    "assay_box_outliers",
    "assay_box_stats",
    "core_replicate_outliers",
    "cumulative_mineralization",
    "incubation_error_bars",
    "incubation_summary",
    "mineralization_rates",
    "property_correlations",
    "regional_carbon_summary",
    "respiration_peak_rates",
]

_ID_COLUMNS = {
    "unique_id",
    "pedon_id",
    "jar_id",
    "batch_id",
    "reading_id",
    "entry_id",
    "file_id",
}
_NON_NULL_COLUMNS = {
    "entered_at",
    "sheet",
    "protocol",
    "file_kind",
    "file_path",
    *_ID_COLUMNS,
}
_TABLES_WITHOUT_DUPLICATES = {"sites", "samples", "jars", "lab_files"}
_ID_OFFSET = 2**60 + 1


@pytest.fixture(scope="module")
def spoilt_dir(data_dir, tmp_path_factory):
    """Copy the test tables, injecting nulls, zeros, NaNs, infinities, duplicate rows and IDs above 2^53."""
    output_dir = tmp_path_factory.mktemp("spoilt")
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        # Rows that share an entry ID are exact duplicates and must remain identical after corruption.
        entry_ids = (
            table[0].to_numpy()
            if name in ("side_sheets", "co2_readings")
            else np.arange(len(table))
        )
        entry_indices = np.unique(entry_ids, return_inverse=True)[1]
        columns = {}
        for field, column in zip(table.schema, table.columns, strict=True):
            bad_values = [] if field.name in _NON_NULL_COLUMNS else [None, None]
            bad_values += (
                [0.0, float("nan"), float("-inf")] if field.type == pa.float64() else []
            )
            for bad_value in bad_values:
                mask = rng.random(len(table))[entry_indices] < 0.01
                column = pc.if_else(mask, pa.scalar(bad_value, field.type), column)
            columns[field.name] = (
                pc.add(column, _ID_OFFSET) if field.name in _ID_COLUMNS else column
            )
        if name == "side_sheets":
            texts = columns["pedon_text"].to_pylist()
            columns["pedon_text"] = [
                f"{int(t) + _ID_OFFSET}.0" if t and t.isdigit() else t for t in texts
            ]
        num_duplicates = 0 if name in _TABLES_WITHOUT_DUPLICATES else len(table) // 20
        row_indices = rng.permutation(
            np.r_[np.arange(len(table)), rng.integers(len(table), size=num_duplicates)]
        )
        pq.write_table(
            pa.table(columns).take(row_indices), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_lab(tmp_path_factory.mktemp("empty"))


def run_selected_jobs(request, spark, input_dir):
    """Run the jobs for all tests that use the requesting fixture, concurrently because each job is mostly idle."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def spoilt_runs(request, spark, spoilt_dir):
    return run_selected_jobs(request, spark, spoilt_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_corrupted_tables(spoilt_runs, spoilt_dir, name):
    assert_matches_sql(spoilt_runs[name].result(), SQL_STATEMENTS[name], spoilt_dir)


@pytest.mark.parametrize("name", BLOCK_PARTITIONED_JOBS)
def test_splitting_large_groups_into_blocks_preserves_results(
    spark, data_dir, tiny_blocks, name
):
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(empty_runs, empty_dir, name):
    result = empty_runs[name].result()
    if name in SQL_STATEMENTS:
        assert_matches_sql(result, SQL_STATEMENTS[name], empty_dir)
    else:
        assert result.num_rows == 0
