"""Read XLSX workbooks into one DataFrame of sheet rows, and extract cells, ranges and tables from it."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loamlab.functions.cleaning import header_key, null_if_missing
from loamlab.functions.parsing import whole_value
from loamlab.operators.columns import union_with_label
from loamlab.session import materialize, pickle_by_value
from loamlab.sources.csv_tables import cast_field
from loamlab.sources.folders import scan_files
from loamlab.sources.schemas import Schema
from loamlab.sources.xlsx import ROW_SCHEMA, ReadOptions, column_number, unpack_batches


class ParsedWorkbooks(NamedTuple):
    """The result of parsing workbook files. Both DataFrames keep `file_id`, `file_path` and any `protocol`."""

    rows: DataFrame
    """One row per non-empty sheet row, with `numbers`, `texts` and `errors` keyed by column position."""
    unreadable: DataFrame
    """One row per file that is corrupt or lacks a requested sheet, with the `reason`."""


class CellRange(NamedTuple):
    """Inclusive column and row bounds of a range, as integers or per-file Column expressions."""

    left: int | Column = 1
    top: int | Column = 1
    right: int | Column = 16_384
    bottom: int | Column = 1_048_576

    @classmethod
    def parse(cls, text: str) -> CellRange:
        """Parse a range in A1 notation, such as `A1:K67`."""
        match = re.fullmatch(r"([A-Za-z]+)(\d+):([A-Za-z]+)(\d+)", text)
        if not match:
            raise ValueError(f"{text!r} is not a cell range like A1:K67.")
        return cls(
            column_number(match[1]),
            int(match[2]),
            column_number(match[3]),
            int(match[4]),
        )


WHOLE_SHEET = CellRange()
# Excel stores dates as the number of days since this epoch.
_EXCEL_EPOCH = date(1899, 12, 30)


def scan_workbooks(
    files_df: DataFrame, sheets: Sequence[int | str] = (), *, booleans: bool = True
) -> ParsedWorkbooks:
    """Parse the sheets selected by name or 1-based position, or all sheets by default.

    Each file is opened once, on an executor. Formulas return their cached results. With `booleans`,
    TRUE and FALSE are read as the numbers 1 and 0; otherwise they are read as text.
    """
    metadata_df = files_df.select(files_df.colRegex("`file_id|file_path|protocol`"))
    schema = StructType(
        metadata_df.schema.fields + from_arrow_schema(ROW_SCHEMA).fields
    )
    parse_batches = partial(
        pickle_by_value(unpack_batches), wanted=ReadOptions(tuple(sheets), booleans)
    )
    parsed_df = materialize(
        files_df.select(*metadata_df.columns, "file_bytes").mapInArrow(
            parse_batches, schema
        )
    )
    return ParsedWorkbooks(
        rows=parsed_df.where("reason IS NULL").drop("reason"),
        unreadable=parsed_df.where("reason IS NOT NULL").select(
            *metadata_df.columns, "reason"
        ),
    )


def sheet_cells(df: DataFrame, bounds: CellRange = WHOLE_SHEET) -> DataFrame:
    """Explode sheet rows into one row per cell, with its `cell_kind` and a `number_value` or `text_value`."""
    row_key = ["file_id", "sheet_no", "sheet_name", "row_no"]

    def explode_cells(kind: str, value_col: str, null_col: str) -> DataFrame:
        return df.selectExpr(
            *row_key,
            f"explode({kind}s) AS (column_no, {value_col})",
            f"NULL AS {null_col}",
        )

    dfs = {"number": explode_cells("number", "number_value", "text_value")}
    dfs |= {
        kind: explode_cells(kind, "text_value", "number_value")
        for kind in ("text", "error")
    }
    cells = union_with_label(dfs, "cell_kind").select(
        *row_key, "column_no", "cell_kind", "number_value", "text_value"
    )
    filtered_df = cells.where(F.col("row_no").between(bounds.top, bounds.bottom))
    return filtered_df.where(F.col("column_no").between(bounds.left, bounds.right))


def from_header_row(value: Column, row_no: int | Column = 1) -> Column:
    """Propagate `value` from the header row to every row of the file's sheet.

    The window shuffles by file, so later operations whose keys include `file_id` need no further shuffle.
    """
    return F.first(F.when(F.col("row_no") == row_no, value), ignorenulls=True).over(
        Window.partitionBy("file_id")
    )


def sheet_table(
    df: DataFrame,
    headers: Mapping[str, Collection[str]],
    bounds: CellRange = WHOLE_SHEET,
) -> DataFrame:
    """Read one sheet per file as a table, with a `sheet_row` number for each row below the range's header row.

    `headers` maps each output column to its accepted headers, matched case-insensitively in any position.
    Each column is a struct of the cell's `number` and `text`; both are null for missing and error cells.
    """
    in_range = F.map_filter(
        "texts", lambda position, _: position.between(bounds.left, bounds.right)
    )
    names = F.when(
        F.col("row_no") == bounds.top,
        F.transform_values(in_range, lambda _, text: header_key(text)),
    )
    position_exprs = []
    for name, aliases in headers.items():
        in_list = ", ".join(repr(header.lower()) for header in aliases)
        position_exprs.append(
            f"array_min(map_keys(map_filter(names, (_, name) -> name IN ({in_list})))) AS {name}"
        )
    data_df = (
        df.where(F.col("row_no").between(bounds.top, bounds.bottom))
        .withColumn("names", names)
        .withColumn(
            "places",
            from_header_row(F.expr(f"struct({', '.join(position_exprs)})"), bounds.top),
        )
        .where(F.col("row_no") > bounds.top)
    )
    cells = [
        f"struct(numbers[places.{name}] AS number, texts[places.{name}] AS text) AS {name}"
        for name in headers
    ]
    return data_df.select(
        data_df.colRegex("`file_id|protocol`"),
        *map(F.expr, ["row_no AS sheet_row", *cells]),
    )


def cast_cell(column: str, data_type: str) -> Column:
    """Cast a `sheet_table` column to `data_type`, whether its cells were stored as numbers or as text."""
    number = F.col(column)["number"]
    text = F.col(column)["text"]
    numeric_casts = {
        "double": number,
        "bigint": whole_value(number),
        "int": whole_value(number).try_cast("int"),
        "string": F.coalesce(whole_value(number).cast("string"), number.cast("string")),
        "date": F.date_add(F.lit(_EXCEL_EPOCH), number.try_cast("int")),
    }
    return F.coalesce(
        numeric_casts.get(data_type, F.lit(None)),
        cast_field(null_if_missing(text, ["NA"]), data_type),
    )


def scan_sheet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    sheet: int | str = 1,
    bounds: CellRange = WHOLE_SHEET,
    other_headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a sheet from a workbook or folder of workbooks using `schema`. Raise if any file is unreadable."""
    rows_df, unreadable_df = scan_workbooks(scan_files(spark, path, ["xlsx"]), [sheet])
    for file in unreadable_df.take(1):
        raise ValueError(f"{file.file_path}: {file.reason}")
    headers = {name: [name, (other_headers or {}).get(name, name)] for name in schema}
    columns = [
        cast_cell(name, data_type).alias(name) for name, data_type in schema.items()
    ]
    return sheet_table(rows_df, headers, bounds).select(columns)
