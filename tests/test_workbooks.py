"""Tests for workbook loading. All workbooks are synthetic, including the corrupt ones."""

import pytest

from loamlab.jobs import incubation
from loamlab.jobs.incubation_sql import INCUBATION_SUMMARY
from tests.helpers import (
    MG_PER_ML,
    assert_same_rows,
    read_files_by_kind,
    run_sql,
    write_lab,
)
from tests.workbook_builder import build_single_jar_workbook, reference_read_workbook

LAST_JAR_ROW_AND_DAYS = {"g1": (67, 4), "g4a": (55, 9), "g4b": (19, 11)}


@pytest.fixture(scope="module")
def plain_respiration(data_dir):
    """Return jars and readings from the test dataset's workbooks, parsed with the reference reader."""
    jars, readings = {}, []
    for file in read_files_by_kind(data_dir, "respiration"):
        sheets = list(reference_read_workbook(file["file_bytes"]).values())
        if len(sheets) < 4 or file["protocol"] not in LAST_JAR_ROW_AND_DAYS:
            continue
        last_row, num_days = LAST_JAR_ROW_AND_DAYS[file["protocol"]]
        headers = {
            column: name.lower()
            for (row, column), (_, name) in sheets[1].items()
            if row == 1 and column <= 11
        }
        for row in range(2, last_row + 1):
            cells = {
                name: sheets[1].get((row, column), (None, None))
                for column, name in headers.items()
            }
            jar = {
                name: v
                for name, (cell_type, v) in cells.items()
                if cell_type == ("text" if name == "horizon" else "number")
            }
            if "jar_id" in jar:
                jars.setdefault(
                    (file["file_id"], jar["jar_id"]),
                    jar | {"protocol": file["protocol"]},
                )
        numeric_cells = {
            position: value
            for position, (cell_type, value) in sheets[3].items()
            if cell_type == "number"
        }
        for row in sorted(
            row for row, column in numeric_cells if row > 1 and column == 1
        ):
            for column in (
                column
                for column in range(2, num_days + 2)
                if (1, column) in numeric_cells
            ):
                day = numeric_cells[1, column]
                ml = numeric_cells.get((row, column))
                day = 16.89 if day == 16.9 else day
                ml = ml and max(ml, 0)
                readings.append(
                    (file["file_id"], row, column, int(numeric_cells[row, 1]), day, ml)
                )
    return jars, readings


def test_workbook_curves_match_sql_on_equivalent_tables(
    spark, data_dir, plain_respiration, tmp_path
):
    jars, readings = plain_respiration
    tables_dir = write_lab(
        tmp_path,
        jars=[
            jar | {"jar_id": file_id * 1000 + jar_id, "batch_id": file_id}
            for (file_id, jar_id), jar in jars.items()
        ],
        co2_readings=[
            {
                "reading_id": reading_id,
                "jar_id": file_id * 1000 + jar_id,
                "day_header": str(day),
                "co2_ml": ml,
            }
            for reading_id, (file_id, _, _, jar_id, day, ml) in enumerate(readings)
        ],
    )
    assert_same_rows(
        incubation.incubation_workbook_summary(spark, data_dir),
        run_sql(INCUBATION_SUMMARY, tables_dir),
    )


def test_rerunning_one_workbook_replaces_only_its_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1_g1.xlsx").write_bytes(build_single_jar_workbook(1))
    (input_dir / "2_g1.xlsx").write_bytes(build_single_jar_workbook(2, 2))
    assert (
        incubation.incubation_workbook_summary(
            spark, str(input_dir), tmp_path, loose_files=True
        ).count()
        == 3
    )

    (input_dir / "2_g1.xlsx").write_bytes(build_single_jar_workbook(5))
    curves_df = incubation.incubation_workbook_summary(
        spark, str(input_dir / "2_g1.xlsx"), tmp_path, loose_files=True
    )
    assert_same_rows(curves_df.select("emission"), [(MG_PER_ML,), (5 * MG_PER_ML,)])
