"""Tests for workbook ingestion with layout detection. Workbooks built here, even malformed ones, are synthetic."""

from itertools import count, takewhile

import pytest

from loamlab.cli import main
from loamlab.jobs.incubation import incubation_layout_intake
from loamlab.sources.tables import scan_table
from tests.helpers import (
    MG_PER_ML,
    assert_same_rows,
    make_file_rows,
    read_files_by_kind,
    write_lab,
)
from tests.workbook_builder import (
    reference_read_workbook,
    build_respiration_workbook,
    build_workbook,
)

JARS = [
    [1, 7, 3, "a", 10, 0.2],
    [2, 7, 3, "a", 10, 0.2],
    [3],
    ["note"],
    [4, 8, 3, "c", 10, 0.2],
]
READINGS = [
    ["jar_ID", 16.9, 20, "sum", 30],
    [1, 1, 2, 3, 50],
    [2, None, 8, 8],
    [3, "blank", None, 0],
    [4, 5, 5],
]


def reference_report(file_id, sheets):
    jars, cells = (
        {pos: value for pos, (kind, value) in sheets[i].items() if kind == "number"}
        for i in (1, 3)
    )
    jar_rows = list(takewhile(lambda row: (row, 1) in jars, count(2)))
    day_columns = takewhile(lambda column: (1, column) in cells, count(2))
    days = {
        column: 16.89 if cells[1, column] == 16.9 else cells[1, column]
        for column in day_columns
    }
    reading_rows = sorted(row for row, column in cells if row > 1 and column == 1)
    has_blanks = days and any(
        all((row, column) not in cells for column in days) for row in reading_rows
    )
    blank_day = days[2] if has_blanks else None

    sample_column = next(
        column
        for (row, column), (_, name) in sheets[1].items()
        if row == 1 and name == "unique_ID"
    )
    sample_by_jar = {
        jars[row, 1]: jars.get((row, sample_column)) for row in reversed(jar_rows)
    }
    readings = {
        cells[row, 1]: {day: cells.get((row, column)) for column, day in days.items()}
        for row in reading_rows
    }
    totals = {}
    for jar, ml_by_day in readings.items():
        if days and jar in sample_by_jar and ml_by_day.get(blank_day, 0) is not None:
            totals.setdefault(sample_by_jar[jar], []).append(
                sum(max(ml or 0, 0) for ml in ml_by_day.values())
            )
    emission = (
        MG_PER_ML
        * sum(sum(jar_totals) / len(jar_totals) for jar_totals in totals.values())
        if totals
        else None
    )
    return (
        file_id,
        1 + len(jar_rows),
        1 + len(days),
        blank_day,
        len(totals) * len({*days.values()}),
        emission,
    )


def test_report_matches_reference_implementation(spark, data_dir):
    files = read_files_by_kind(data_dir, "respiration")
    workbooks = {
        file["file_id"]: [*reference_read_workbook(file["file_bytes"]).values()]
        for file in files
    }
    expected = [
        reference_report(file_id, sheets)
        for file_id, sheets in workbooks.items()
        if len(sheets) >= 4
    ]
    assert_same_rows(incubation_layout_intake(spark, data_dir), expected)


def test_detected_layouts_match_hand_computed_values(spark, tmp_path):
    workbooks = [
        build_respiration_workbook(JARS, READINGS),
        build_respiration_workbook([[True]], [["jar_ID", None, 2], [1, 1, 1]]),
        build_workbook(dict.fromkeys("abcd", ())),
        build_workbook({"only": [[1]]}),
        b"",
    ]
    lab_dir = write_lab(
        tmp_path / "lab", lab_files=make_file_rows("respiration", *workbooks)
    )
    expected = [
        (1, 4, 3, 16.89, 2, 3 * MG_PER_ML),
        (2, 1, 1, None, 0, None),
        (3, 1, 1, None, 0, None),
    ]
    assert_same_rows(incubation_layout_intake(spark, lab_dir, tmp_path), expected)
    assert_same_rows(
        scan_table(spark, tmp_path / "intake_problems").select("file_id"), [(4,), (5,)]
    )

    fixed_dir = write_lab(
        tmp_path / "mended",
        lab_files=make_file_rows("respiration", b"", b"", b"", workbooks[0]),
    )
    assert_same_rows(
        incubation_layout_intake(spark, fixed_dir, tmp_path, file_id=4),
        [*expected, (4, *expected[0][1:])],
    )
    assert_same_rows(
        scan_table(spark, tmp_path / "intake_problems").select("file_id"), [(5,)]
    )


def test_cli_applies_and_validates_layout_overrides(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "new.xlsx").write_bytes(build_respiration_workbook(JARS, READINGS))
    command = [
        "incubation_layout_intake",
        "--input",
        str(input_dir),
        "--output",
        str(tmp_path),
        "--loose-files",
    ]
    main(command)
    layouts_csv = "".join(
        path.read_text()
        for path in (tmp_path / "intake_layouts_csv").glob("export-*/*.csv")
    )
    assert layouts_csv.endswith("new.xlsx,4,3,16.89,16.9=16.89\n")

    (tmp_path / "edited.csv").write_text(
        layouts_csv.replace("4,3,16.89,16.9=16.89", "6,5,NA,16.9=17; 30 = 25")
    )
    main([*command, "--layouts", str(tmp_path / "edited.csv")])
    curves_df = scan_table(spark, tmp_path / "intake_curves").where(
        "unique_id IS NOT NULL"
    )
    expected = [
        (7, 17, 0.5),
        (7, 20, 5.5),
        (7, 25, 30.5),
        (8, 17, 5.0),
        (8, 20, 10.0),
        (8, 25, 10.0),
    ]
    assert_same_rows(
        curves_df.selectExpr("unique_id", "days", f"emission / {MG_PER_ML}"), expected
    )

    (tmp_path / "wrong.csv").write_text(layouts_csv.replace("16.9=16.89", "16.9 is 17"))
    with pytest.raises(ValueError, match="new.xlsx"):
        main([*command, "--layouts", str(tmp_path / "wrong.csv")])
