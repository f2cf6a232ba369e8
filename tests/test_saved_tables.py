import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loamlab.session import (
    collect_summary,
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
)
from loamlab.sources.folders import Folder
from loamlab.sources.tables import (
    SavedTable,
    partition_by_id_range,
    scan_table,
    write_table,
)
from tests.helpers import assert_same_rows, table


def numbers(spark, *ids, version=0):
    return table(
        spark, "id bigint, version int", *[(row_id, version) for row_id in ids]
    )


def by_tens():
    return "id div 10"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    write_table(numbers(spark, 1, 2), tmp_path)
    failing_df = spark.range(100).withColumn(
        "version", F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(1)
    )
    with pytest.raises(Exception, match="stopped"):
        write_table(failing_df, tmp_path)
    assert_same_rows(scan_table(spark, tmp_path), [(1, 0), (2, 0)])
    write_table(numbers(spark, 3), tmp_path)
    assert_same_rows(scan_table(spark, tmp_path), [(3, 0)])


def test_write_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_table(numbers(spark, 1), tmp_path)
    paths_before = set(tmp_path.rglob("*"))
    write_table(numbers(spark, 2), tmp_path)
    assert paths_before < set(tmp_path.rglob("*"))
    assert SavedTable(spark, tmp_path).unused_folders() == [
        str(min(tmp_path.glob("v*")))
    ]


@pytest.mark.parametrize("layout", [None, by_tens])
def test_empty_table_preserves_schema(spark, tmp_path, layout):
    SavedTable(spark, tmp_path, layout).overwrite(numbers(spark))
    assert scan_table(spark, tmp_path).dtypes == [("id", "bigint"), ("version", "int")]
    assert scan_table(spark, tmp_path).isEmpty()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_table(spark, tmp_path / "absent")


def test_replace_keys_rewrites_only_affected_partitions(spark, tmp_path):
    saved_table = SavedTable(
        spark, tmp_path, partition_by_id_range(numbers(spark, *range(200)), "id")
    )
    original_files = set(
        saved_table.overwrite(numbers(spark, *range(200), None), "first").inputFiles()
    )
    saved_table.replace_keys(
        numbers(spark, 11, 12).select("id"), numbers(spark, 11, 11, version=1), "second"
    )

    assert (
        len(original_files - set(saved_table.read().inputFiles()))
        == 1
        < len(original_files)
    )
    assert len(saved_table.read(near=numbers(spark, 11)).inputFiles()) == 1
    unchanged_rows = [
        (row_id, 0) for row_id in [*range(200), None] if row_id not in (11, 12)
    ]
    assert_same_rows(saved_table.read(), [*unchanged_rows, (11, 1), (11, 1)])
    assert saved_table.applied_loads() == ["first", "second"]


def test_append_compacts_only_small_folders(spark, tmp_path):
    saved_table = SavedTable(spark, tmp_path, by_tens)
    large_files = set(
        saved_table.overwrite(
            spark.range(20, 50_000).selectExpr("1L AS id", "int(id) AS version")
        ).inputFiles()
    )
    for version in range(20):
        saved_table.append(numbers(spark, 1, version=version))
    assert_same_rows(saved_table.read(), [(1, version) for version in range(50_000)])
    assert len(json.loads(max(tmp_path.glob("_commit-*")).read_text())["folders"]) < 16
    assert large_files < set(saved_table.read().inputFiles())


def test_outlier_ids_do_not_skew_range_partitions(spark, tmp_path):
    df = numbers(spark, *range(8000), 2**40, 2**63 - 1, -(2**63), None)
    saved_table = SavedTable(spark, tmp_path, partition_by_id_range(df, "id"))
    saved_table.overwrite(df)
    saved_table.append(numbers(spark, *range(8000, 16_000)))
    assert all(
        saved_table.read(near=numbers(spark, row_id)).count() < 1500
        for row_id in (5, 4000, 7999, 15_000)
    )


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    SavedTable(spark, tmp_path, by_tens).overwrite(numbers(spark, 1, 11, 21))
    paths_before = set(tmp_path.rglob("*"))
    saved_table = SavedTable(spark, tmp_path, by_tens, keep_versions=2)
    for version, ids in enumerate([(1, 11), (1,), (1,), (1,)], 1):
        saved_table.replace_keys(
            numbers(spark, *ids).select("id"), numbers(spark, *ids, version=version)
        )

    assert_same_rows(saved_table.read(), [(1, 4), (11, 1), (21, 0)])
    assert paths_before < set(tmp_path.rglob("*"))
    assert sorted(int(path.stem[-8:]) for path in tmp_path.glob("_commit-*")) == [
        1,
        4,
        5,
    ]
    new_partitions = [
        (int(path.parent.name[1:9]), path.name)
        for path in {*tmp_path.glob("v*/part=*")} - paths_before
    ]
    assert sorted(new_partitions) == [(2, "part=1"), (4, "part=0"), (5, "part=0")]


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("marker", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("marker", "second")
    assert folder.read_text("marker") == "first"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(numbers(spark, 1)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(numbers(spark, 1))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_concurrently(
            spark, {"in a helper thread": lambda: materialize(existing_df)}
        )
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == 1


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_summary_rejects_oversized_results(spark):
    with pytest.raises(ValueError, match="fewer groups"):
        collect_summary(spark.range(1_000_000))
