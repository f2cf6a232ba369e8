"""Parse individual XLSX files into rows. This runs on executors; `workbooks` does the rest with DataFrames."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

# A row's cells are stored in one map per cell type, keyed by column position.
ROW_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "numbers": pa.map_(pa.int32(), pa.float64()),
        "texts": pa.map_(pa.int32(), pa.string()),
        "errors": pa.map_(pa.int32(), pa.string()),
        "reason": pa.string(),
    }
)

_ROWS_PER_BATCH = 10_000
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class ReadOptions(NamedTuple):
    """The sheets to parse, by name or position (all if empty), and whether to read booleans as numbers."""

    sheets: tuple[int | str, ...]
    booleans: bool


def unpack_batches(
    batches: Iterator[pa.RecordBatch], wanted: ReadOptions
) -> Iterator[pa.RecordBatch]:
    """Parse each file's `file_bytes` into sheet rows. An unreadable file yields one row with a `reason`."""
    for batch in batches:
        metadata = batch.drop_columns("file_bytes")
        file_indices = []
        rows = []
        for index, content in enumerate(batch["file_bytes"]):
            rows.append(_try_parse_workbook(content.as_py(), wanted))
            file_indices += [index] * len(rows[-1])
            if file_indices and (
                len(file_indices) >= _ROWS_PER_BATCH or index == len(batch) - 1
            ):
                columns = [
                    *metadata.take(file_indices).columns,
                    *pa.concat_arrays(rows).flatten(),
                ]
                yield pa.record_batch(
                    columns, names=[*metadata.column_names, *ROW_SCHEMA.names]
                )
                file_indices, rows = [], []


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based position: A is 1 and AA is 27."""
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _try_parse_workbook(content: bytes | None, wanted: ReadOptions) -> pa.StructArray:
    try:
        return pa.array(_parse_workbook(content, wanted), pa.struct(ROW_SCHEMA))
    except _CORRUPT_FILE_ERRORS as error:
        return pa.array(
            [{"reason": str(error) or type(error).__name__}], pa.struct(ROW_SCHEMA)
        )


def _parse_workbook(content: bytes | None, wanted: ReadOptions) -> list[tuple]:
    if not content:
        raise ValueError("File is empty")
    archive = zipfile.ZipFile(io.BytesIO(content))
    paths_by_id, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = paths_by_id[rel.attrib["Id"]] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(element)
                for element in ElementTree.fromstring(archive.read(path))
            ]

    rows, found_sheets = [], set()
    sheet_elements = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    for sheet_no, sheet_element in enumerate(sheet_elements, 1):
        attributes = {
            name.rpartition("}")[2]: value
            for name, value in sheet_element.attrib.items()
        }
        found_sheets |= {sheet_no, attributes["name"]}
        if (
            not wanted.sheets
            or sheet_no in wanted.sheets
            or attributes["name"] in wanted.sheets
        ):
            with archive.open(paths_by_id[attributes["id"]]) as sheet:
                sheet_rows = _parse_sheet(sheet, shared_strings, wanted.booleans)
                rows += [
                    (sheet_no, attributes["name"], *row, None) for row in sheet_rows
                ]
    for name in wanted.sheets:
        if name not in found_sheets:
            raise ValueError(f"Workbook has no sheet {name!r}")
    return rows


def _parse_sheet(
    sheet: io.IOBase, shared_strings: list[str], booleans: bool
) -> Iterator[tuple]:
    row_no = 0
    for _, row in ElementTree.iterparse(sheet):
        if not row.tag.endswith("}row"):
            continue
        # A row or cell without an explicit address defaults to the previous position plus one.
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        value_tag = row.tag[:-3] + "v"
        numbers, texts, errors = {}, {}, {}
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            column_no = (
                column_number(address.rstrip("0123456789"))
                if address
                else column_no + 1
            )
            if cell_type == "n" or (cell_type == "b" and booleans):
                if value and math.isfinite(number := float(value)):
                    numbers[column_no] = number
            elif cell_type == "s":
                if value:
                    texts[column_no] = shared_strings[int(value)]
            elif (
                cell_type == "inlineStr" and (inline := cell.find("{*}is")) is not None
            ):
                texts[column_no] = _extract_text(inline)
            elif value is not None:
                (errors if cell_type == "e" else texts)[column_no] = value
        if numbers or texts or errors:
            yield row_no, numbers, texts, errors
        row.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Extract and unescape a string stored as plain text or as rich text runs."""
    text = "".join(
        part.text or ""
        for part in element.findall("{*}t") or element.findall("{*}r/{*}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
