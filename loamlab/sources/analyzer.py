"""Parse carbon analyzer exports: sectioned text files with tab-delimited `="value"` cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlab.functions.parsing import decimal_number, utf8_text
from loamlab.operators.columns import derive_columns

# Maps each output column to its header in the data section.
_HEADERS = {
    "run_type": "Type",
    "analysis": "Anal.",
    "sample_label": "Sample ID",
    "vial": "Vial",
    "npoc": "NPOC",
    "tn": "TN",
    "measured_at": "Date / Time",
}

_CELL_PATTERN = r'(?s)="(.*?)"(?:\t|\z)'
_DATA_MARKER_PATTERN = r'(?:\A|\n)="\[Data\]"(?:\t[^\n]*+|\r)?\n'
_TIMESTAMP_PATTERN = (
    r"\A\d{1,2}/\d{1,2}/\d{4} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def parse_analyzer_results(files: DataFrame) -> DataFrame:
    """Return one typed row per complete record, including standards and rinses."""
    complete_records = _explode_records(files).where(
        "array_size(cells) = array_size(header)"
    )
    column_exprs = [
        f"nullif(get(cells, int(array_position(header, '{header}')) - 1), '') AS {name}"
        for name, header in _HEADERS.items()
    ]
    return complete_records.selectExpr(
        "file_id", "record_no", *column_exprs
    ).withColumns(
        {
            "npoc": decimal_number("npoc"),
            "tn": decimal_number("tn"),
            "measured_at": _parse_timestamp(F.col("measured_at")),
        }
    )


def find_analyzer_errors(files: DataFrame) -> DataFrame:
    """Return records with the wrong cell count and files without a data section, each with a `reason`."""
    reason = "IF(header IS NULL, 'no data section', concat(size(cells), ' cells for ', size(header), ' names'))"
    malformed = _explode_records(files).where(
        "header IS NULL OR array_size(cells) != array_size(header)"
    )
    return malformed.selectExpr(
        "file_id", "file_path", "record_no", f"{reason} AS reason", "record AS raw_text"
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record. A file without records yields one row with a null record."""
    data_section = F.get(F.split(utf8_text("file_bytes"), _DATA_MARKER_PATTERN, 2), 1)
    sections = derive_columns(
        files, lines=F.split(data_section, r"\r?\n"), header=_cells(F.get("lines", 0))
    )
    records = sections.selectExpr(
        "file_id",
        "file_path",
        "header",
        "posexplode_outer(array_remove(slice(lines, 2, array_size(lines)), '')) AS (record_no, record)",
    )
    return derive_columns(
        records, record_no="record_no + 1", cells=_cells(F.col("record"))
    )


def _cells(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(_CELL_PATTERN), 1)


def _parse_timestamp(text: Column) -> Column:
    """Parse timestamps like `2/15/2021 3:18:07 PM`. Spark's lenient parser would apply the session time zone."""
    text = F.trim(text)
    month, day, year, hour, minute, second = (
        F.get(F.split(text, "[/: ]"), i).try_cast("int") for i in range(6)
    )
    hour = hour % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )
