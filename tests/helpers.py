"""Helpers for building small lab datasets and comparing tables."""

import contextlib
import io
import math
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from loamlab.session import create_local_df
from loamlab.sources.folders import Folder
from loamlab.sources.schemas import TABLES

MG_PER_ML = 0.4959314318017373
SAMPLE = {"unique_id": 1, "pedon_id": 1, "horizon": "a"}
CORE = SAMPLE | {
    "bag_weight": 10,
    "bag_wet_soil": 130,
    "tin_weight": 5,
    "tin_airdry_weight": 107,
    "tin_ovendry_weight": 105,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def table(spark, schema, *rows):
    return create_local_df(spark, rows, schema)


def make_raw_table(name, rows):
    """Build a raw Arrow table from dicts that specify only the relevant columns."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in TABLES[name].items()}
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(
        [{"entered_at": datetime(2022, 1, 1), **row} for row in rows], schema
    )


def write_lab(folder, **tables):
    """Write raw tables as Parquet and return the directory. Tables default to empty; pass None to omit one."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(make_raw_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


@contextlib.contextmanager
def stop_at_commit(table_name, number):
    """Inject a failure just before the given table version is committed, and assert that the block raises it."""

    def failing_publish(folder, name, text, original_publish=Folder.publish_text):
        if (
            folder.path.endswith(f"/{table_name}")
            and name == f"_commit-{number:08d}.json"
        ):
            raise OSError("stopped for the test")
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", failing_publish), pytest.raises(
        OSError, match="stopped for the test"
    ):
        yield


def read_files_by_kind(input_dir, *kinds):
    rows = pq.read_table(f"{input_dir}/lab_files.parquet").to_pylist()
    return [row for row in rows if row["file_kind"] in kinds]


def make_file_rows(kind, *contents, **columns):
    return [
        {
            "file_id": file_id,
            "file_path": f"inbox/{file_id}",
            "file_kind": kind,
            "file_bytes": content,
            **columns,
        }
        for file_id, content in enumerate(contents, 1)
    ]


def run_sql(sql, input_dir):
    """Run DuckDB SQL against a directory of raw tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*[column.to_pylist() for column in result.columns], strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates, within a floating-point tolerance."""
    actual, expected = sorted(collect_rows(actual), key=_sort_key), sorted(
        collect_rows(expected), key=_sort_key
    )
    assert len(actual) == len(expected)
    # Floating-point error can swap adjacent rows in the sort, so compare mismatches again regardless of position.
    mismatches = [
        pair
        for pair in zip(actual, expected, strict=True)
        if not _rows_match(*pair, tolerance)
    ]
    unmatched = [expected_row for _, expected_row in mismatches]
    for row, expected_row in mismatches:
        match = next(
            (
                candidate
                for candidate in unmatched
                if _rows_match(row, candidate, tolerance)
            ),
            None,
        )
        assert (
            match is not None
        ), f"{len(mismatches)} rows differ; got {row}, expected {expected_row}"
        unmatched.remove(match)


def assert_matches_sql(result, sql, input_dir):
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, input_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def _sort_key(row):
    non_numeric = [
        str(value) for value in row if not isinstance(value, float | int | None)
    ]
    return non_numeric, [
        (value is None, round(value or 0, 6))
        for value in row
        if isinstance(value, float | int | None)
    ]


def _rows_match(left, right, tolerance):
    def values_match(a, b):
        if (isinstance(a, float) or isinstance(b, float)) and None not in (a, b):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
        return a == b

    return left == right or all(
        values_match(a, b) for a, b in zip(left, right, strict=True)
    )
