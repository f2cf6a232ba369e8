"""Parse respiration workbooks of any protocol using layouts that are inferred per file and can be overridden."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import derive_columns
from loamlab.operators.joins import anti_join, inner_join, left_join
from loamlab.plans import workbook_layouts
from loamlab.plans.workbook_layouts import CO2_SHEET, JAR_SHEET
from loamlab.sources.workbooks import WHOLE_SHEET, CellRange
from loamlab.study import DAY_REPAIRS

LAYOUT = {
    "last_jar_row": "int",
    "last_day_column": "int",
    "blank_day": "double",
    "header_repairs": "string",
}
"""Layout schema. Indices are 1-based. Header repairs are `entered=corrected` day pairs, e.g. `16.9=16.89; 3.1=3`."""

_LAST_JAR_COLUMN = 11
_REPAIR_PATTERN = r"\d+(\.\d+)? *= *\d+(\.\d+)?"


def find_layouts(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Infer the layout of each readable file from its parsed jar and CO2 sheets.

    Jar rows are the contiguous numeric cells from A2 down, and day columns are those from B1 rightwards.
    A jar with no readings means the batch has blanks, in which case the first day is used to identify them.
    """
    annotated_rows = derive_columns(
        sheet_rows,
        jar_id=workbook_layouts.jar_number(),
        filled="array_sort(array_remove(map_keys(numbers), 1))",
        first_filled=f"coalesce(get(filled, 0), {WHOLE_SHEET.right + 1})",
    )
    file_stats = summarise(
        annotated_rows,
        ["file_id"],
        jar_rows=f"collect_set(row_no) FILTER (WHERE sheet_no = {JAR_SHEET} AND row_no > 1 AND isnotnull(numbers[1]))",
        day_columns=f"max(filled) FILTER (WHERE sheet_no = {CO2_SHEET} AND row_no = 1)",
        latest_start=f"max(first_filled) FILTER (WHERE sheet_no = {CO2_SHEET} AND row_no > 1 AND isnotnull(jar_id))",
        first_day=f"max(numbers[2]) FILTER (WHERE sheet_no = {CO2_SHEET} AND row_no = 1)",
    )
    layouts = derive_columns(
        left_join(
            files.select("file_id", "file_path"),
            file_stats,
            ["file_id"],
            match_nulls=False,
        ),
        last_jar_row=_last_consecutive_expr("array_sort(jar_rows)"),
        last_day_column=_last_consecutive_expr("day_columns"),
        header_repairs=F.lit(
            "; ".join(
                f"{entered}={corrected}" for entered, corrected in DAY_REPAIRS.items()
            )
        ),
        blank_day=f"IF(last_day_column > 1 AND latest_start > last_day_column, {_repaired_day_expr('first_day')}, NULL)",
    )
    return layouts.select("file_id", "file_path", *LAYOUT)


def override_layouts(inferred: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the entire inferred layout of each file whose `file_path` appears in `overrides`.

    Raises ValueError if overrides conflict, lack a valid last row or column, or contain malformed repairs.
    """
    distinct_overrides = overrides.select("file_path", *LAYOUT).distinct()
    is_valid = f"""least(coalesce(last_jar_row, 0), coalesce(last_day_column, 0)) >= 1
                   AND coalesce(header_repairs, '') RLIKE r'^( *{_REPAIR_PATTERN} *(;|$))*$'"""
    validation = summarise(
        distinct_overrides,
        ["file_path"],
        is_usable=f"count(*) = 1 AND bool_and({is_valid})",
    )
    for row in validation.where("NOT is_usable").take(1):
        raise ValueError(
            f"The layout of {row.file_path} is incomplete, unreadable or given in several ways."
        )
    overridden = inner_join(
        inferred.select("file_id", "file_path"), distinct_overrides, ["file_path"]
    )
    return anti_join(inferred, distinct_overrides, ["file_path"]).unionByName(
        overridden
    )


def build_curves_from_layouts(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build each workbook's curves, dropping jars with no `blank_day` reading instead of applying protocol rules."""
    rows_with_layout = inner_join(
        sheet_rows.withColumn("protocol", F.lit("")),
        layouts,
        ["file_id"],
        clash="left",
        match_nulls=False,
    )
    cells = workbook_layouts.day_cells(
        rows_with_layout, F.col("last_day_column"), "blank_day", "header_repairs"
    )
    latest_cells = workbook_layouts.latest_cells(
        derive_columns(cells, days=_repaired_day_expr("days")).drop("header_repairs")
    )
    has_required_reading = F.expr(
        "bool_or(blank_day IS NULL OR days = blank_day AND co2_ml IS NOT NULL)"
    )
    valid_cells = latest_cells.withColumn(
        "is_read", has_required_reading.over(Window.partitionBy("file_id", "jar_id"))
    ).where("is_read")
    jars = workbook_layouts.sheet_jars(
        rows_with_layout,
        CellRange(right=_LAST_JAR_COLUMN, bottom=F.col("last_jar_row")),
    )
    return workbook_layouts.curves_per_file(jars, valid_cells)


def build_intake_report(layouts: DataFrame, curves: DataFrame) -> DataFrame:
    """Report each file's layout, curve row count and total emission across samples on its last day."""
    daily_totals = summarise(
        curves, ["file_id", "days"], n_rows="count(*)", emission="sum(emission)"
    )
    file_totals = summarise(
        daily_totals,
        ["file_id"],
        n_rows="sum(n_rows)",
        final_emission="max_by(emission, days)",
    )
    return left_join(layouts, file_totals, ["file_id"], match_nulls=False).selectExpr(
        "file_id",
        *list(LAYOUT)[:3],
        "coalesce(n_rows, 0) AS n_curve_rows",
        "final_emission",
    )


def _last_consecutive_expr(sorted_array: str) -> str:
    """Return SQL for the last value of the consecutive run 2, 3, 4, ... in a sorted array, or 1 if there is none."""
    return f"1 + coalesce(array_size(filter({sorted_array}, (place, index) -> place = index + 2)), 0)"


def _repaired_day_expr(day_column: str) -> str:
    repairs_expr = "transform(split(header_repairs, ';'), repair -> try_cast(split(repair, '=') AS array<double>))"
    return f"coalesce(get(filter({repairs_expr}, repair -> repair[0] = {day_column}), 0)[1], {day_column})"
