"""Streams must produce the same final table regardless of input order, batching and interruptions."""

import os
import shutil
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loamlab.jobs.incubation import incubation_workbook_summary
from loamlab.sources.folders import Folder
from loamlab.sources.tables import SavedTable, scan_table
from loamlab.streaming import jobs, jobs_sql
from tests.helpers import (
    MG_PER_ML,
    assert_matches_sql,
    assert_same_rows,
    make_raw_table,
    run_sql,
    write_lab,
)
from tests.workbook_builder import build_single_jar_workbook

# Each stream's input tables and its result table.
STREAMS = {
    "stream_cumulative_emission": (["co2_readings"], "jar_totals"),
    "stream_daily_readings": (["co2_readings"], "daily_readings"),
    "stream_microbial_biomass": (["toc"], "current_biomass"),
    "stream_organic_carbon": (["bulk_cn", "ph_carbonate"], "current_organic_carbon"),
}
EXCLUDED_ROW_FILTERS = {
    "daily_readings": "measured_at IS NULL",
    "jar_totals": "(jar_id IN (SELECT jar_id FROM jars) AND day_header ~ ' *[0-9]+([.][0-9]+)? *') IS NOT TRUE",
}


def write_input_batch(input_dir, table_name, rows):
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("stop_after_commit", [False, True])
@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_recovers_from_failure(
    spark, small_data_dir, tmp_path, monkeypatch, name, stop_after_commit
):
    (sources, result_table), input_dir, job = (
        STREAMS[name],
        tmp_path / "inbox",
        getattr(jobs, name),
    )

    def write_shuffled_batch(batch_index):
        for source in sources:
            rows = pq.read_table(f"{small_data_dir}/{source}.parquet")
            write_input_batch(
                input_dir,
                source,
                rows.take(
                    np.random.default_rng(len(rows)).permutation(len(rows))[
                        batch_index::3
                    ]
                ),
            )

    def fail_on_result_commit(folder, *args, original_publish=Folder.publish_text):
        if stop_after_commit or not folder.path.endswith(result_table):
            original_publish(folder, *args)
        if folder.path.endswith(result_table):
            raise OSError("stopped for the test")

    write_shuffled_batch(0)
    shutil.copyfile(f"{small_data_dir}/jars.parquet", input_dir / "jars.parquet")
    job(spark, str(input_dir), tmp_path)
    write_shuffled_batch(1)
    write_shuffled_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Folder, "publish_text", fail_on_result_commit)
        job(spark, str(input_dir), tmp_path, files_per_batch=1)

    resumed_df = job(spark, str(input_dir), tmp_path, files_per_batch=1)
    assert_matches_sql(resumed_df, getattr(jobs_sql, name.upper()), small_data_dir)
    if result_table in EXCLUDED_ROW_FILTERS:
        expected = run_sql(
            f"SELECT reading_id FROM co2_readings WHERE {EXCLUDED_ROW_FILTERS[result_table]}",
            small_data_dir,
        )
        assert_same_rows(
            scan_table(spark, tmp_path / f"{result_table}_set_aside").select(
                "reading_id"
            ),
            expected,
        )


@pytest.mark.parametrize(
    "name", ["stream_cumulative_emission", "stream_daily_readings"]
)
def test_new_reading_for_long_running_jar_scans_one_day_of_history(
    spark, tmp_path, monkeypatch, name
):
    def ingest_readings(*hours):
        times = [
            (hour, datetime(2021, 1, 1) + timedelta(hours=hour), f"{hour / 24:.5f}")
            for hour in hours
        ]
        rows = [
            {"reading_id": int(hour * 10), "measured_at": ts, "day_header": day}
            for hour, ts, day in times
        ]
        write_input_batch(
            input_dir,
            "co2_readings",
            make_raw_table("co2_readings", [jar | {"co2_ml": 1} | row for row in rows]),
        )
        return getattr(jobs, name)(spark, str(input_dir), tmp_path, keep_versions=1)

    def spy_on_read(table, near=None, original_read=SavedTable.read):
        df = original_read(table, near)
        history_row_counts.extend([df.count()] if "reading_id" in df.columns else [])
        return df

    input_dir = tmp_path / "inbox"
    jar = {"jar_id": 1, "batch_id": 1}
    history_row_counts = []
    write_lab(input_dir, jars=[jar], co2_readings=None)
    ingest_readings(*np.arange(0.5, 24 * 200))
    monkeypatch.setattr(SavedTable, "read", spy_on_read)
    result_df = ingest_readings(24 * 30 + 0.7)
    assert history_row_counts == [25]
    assert (
        sum(
            row["n_days" if "n_days" in row else "n_readings"]
            for row in result_df.collect()
        )
        == 24 * 200 + 1
    )


def test_provisional_carbon_is_replaced_when_carbonate_arrives(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    sample_keys = {"unique_id": 1, "pedon_id": 1, "horizon": "a"}
    for table_name in ("bulk_cn", "ph_carbonate"):
        (input_dir / f"{table_name}.parquet").mkdir(parents=True)

    def run_stream():
        return jobs.stream_organic_carbon(spark, str(input_dir), tmp_path).select(
            "has_carbonate", "soc"
        )

    assert run_stream().isEmpty()
    write_input_batch(
        input_dir,
        "bulk_cn",
        make_raw_table("bulk_cn", [sample_keys | {"percent_c": 5}]),
    )
    assert_same_rows(run_stream(), [(False, 5.0)])
    write_input_batch(
        input_dir,
        "ph_carbonate",
        make_raw_table(
            "ph_carbonate", [sample_keys | {"mg_ic_g_soil": 10}, sample_keys]
        ),
    )
    assert_same_rows(run_stream(), [(True, 4.0), (True, 5.0)])

    write_input_batch(
        input_dir,
        "bulk_cn",
        make_raw_table("bulk_cn", [sample_keys | {"unique_id": 2, "percent_c": 3}]),
    )
    os.utime(input_dir / "bulk_cn.parquet" / "1.parquet", (1e9, 1e9))
    assert run_stream().count() == 3


def test_only_newer_readable_workbook_overwrites_rows_for_its_path(spark, tmp_path):
    def ingest_workbooks(*files):
        metadata = {"file_kind": "respiration", "protocol": "g1"}
        rows = [
            metadata | {"file_id": file_id, "file_path": path, "file_bytes": content}
            for file_id, path, content in files
        ]
        write_input_batch(
            tmp_path / "inbox", "lab_files", make_raw_table("lab_files", rows)
        )
        curves_df = jobs.stream_workbook_curves(
            spark, str(tmp_path / "inbox"), tmp_path
        )
        return curves_df.selectExpr("file_path", "file_id", f"emission / {MG_PER_ML}")

    initial_rows = [("x/a", 5, 1.0), ("x/a", 5, 2.0), ("x/b", 2, 9.0)]
    assert_same_rows(
        ingest_workbooks(
            (5, "x/a", build_single_jar_workbook(1, 1)),
            (2, "x/b", build_single_jar_workbook(9)),
        ),
        initial_rows,
    )
    assert_same_rows(
        ingest_workbooks((4, "x/a", build_single_jar_workbook(3)), (9, "x/a", b"")),
        initial_rows,
    )
    updated_df = ingest_workbooks(
        (6, "x/a", build_single_jar_workbook(4)),
        (7, "x/a", build_single_jar_workbook(5)),
    )
    assert_same_rows(updated_df, [("x/a", 7, 5.0), ("x/b", 2, 9.0)])
    assert_same_rows(
        scan_table(spark, tmp_path / "inbox_curves_set_aside").select("file_id"), [(9,)]
    )


def test_streaming_workbook_curves_match_batch_job(spark, data_dir):
    batch_rows = incubation_workbook_summary(spark, data_dir).collect()
    path_by_id = {
        row["file_id"]: row["file_path"]
        for row in run_sql("FROM lab_files", data_dir).to_pylist()
    }
    latest_id_by_path = {
        path_by_id[file_id]: file_id
        for file_id in sorted({row.file_id for row in batch_rows})
    }
    expected = [
        (path_by_id[row.file_id], *row)
        for row in batch_rows
        if row.file_id in latest_id_by_path.values()
    ]
    assert_same_rows(jobs.stream_workbook_curves(spark, data_dir), expected)
