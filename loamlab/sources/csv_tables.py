"""Read and write CSV tables with Spark's CSV source. A table is one file or a folder of files with a few layouts.

To parse thousands of small, manually maintained files with error reporting, see `delivered_csv`.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlab.functions.cleaning import as_column, null_if_missing, null_if_not_in
from loamlab.functions.parsing import decimal_number, whole_number
from loamlab.session import create_local_df
from loamlab.sources.folders import Folder, read_first_record
from loamlab.sources.schemas import Schema, to_ddl

LINE_BREAKS_SETTING = "spark.loamlab.csvLineBreaks"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Multiline CSV files are not splittable, so cap their size to keep downstream reads parallel.
_MAX_RECORDS_PER_FILE = 500_000


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a CSV field to `data_type`, returning null if it is invalid. Arrays are parsed from JSON."""
    if data_type == "double":
        return decimal_number(text)
    if data_type in ("int", "bigint"):
        return whole_number(text, data_type)
    if data_type.startswith("array"):
        return F.from_json(text, data_type)
    return text.try_cast(data_type)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    levels: Mapping[str, Sequence[str]] | None = None,
    other_headers: Mapping[str, str] | None = None,
    missing: str = "NA",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read CSV with a header. Column names and values are trimmed; empty values and `missing` become null.

    Schema columns are matched case-insensitively by name in each file, falling back to their alias in
    `other_headers`; missing columns are null. Without a schema, numeric columns are inferred in one
    pass over the data. Values outside a column's `levels` are set to null without dropping the row.

    With `line_breaks` enabled, each file must be read by a single task. If no field spans multiple lines, pass
    False or set `spark.loamlab.csvLineBreaks` to false so that large files can be split across tasks.
    """
    if line_breaks is None:
        line_breaks = spark.conf.get(LINE_BREAKS_SETTING, "true").lower() != "false"
    reader = spark.read.options(**_DIALECT, multiLine=line_breaks)
    raw_dfs = []
    for header, files in _group_files_by_header(spark, path).items():
        positional_schema = ", ".join(f"_c{i} string" for i in range(len(header)))
        raw_dfs.append(
            _apply_header(reader.csv(files, schema=positional_schema), header, missing)
        )
    if not raw_dfs and not schema:
        raise FileNotFoundError(f"{path} holds no CSV header.")
    schema = schema or _infer_schema(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), raw_dfs)
    )

    def apply_schema(df: DataFrame) -> DataFrame:
        headers = {name.lower(): name for name in df.columns}
        columns = []
        for name, data_type in schema.items():
            header = headers.get(name.lower()) or headers.get(
                (other_headers or {}).get(name)
            )
            value = (
                cast_field(as_column(header), data_type)
                if header
                else F.lit(None).cast(data_type)
            )
            columns.append(
                (
                    null_if_not_in(value, levels[name])
                    if levels and name in levels
                    else value
                ).alias(name)
            )
        return df.select(columns)

    return (
        reduce(DataFrame.union, map(apply_schema, raw_dfs))
        if raw_dfs
        else create_local_df(spark, [], to_ddl(schema))
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header. Spark maps CSV columns by position, so files read together must share a header."""
    files_by_header = defaultdict(list)
    for uri in sorted(spark.read.text(path).inputFiles()):
        if record := read_first_record(spark, uri).removeprefix("\ufeff").strip():
            header = tuple(name.strip() for name in next(csv.reader([record])))
            files_by_header[header].append(
                _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))
            )
    return files_by_header


def _apply_header(df: DataFrame, header: Sequence[str], missing: str) -> DataFrame:
    """Name columns from `header` and set missing values to null. Blank or repeated names fall back to `_c<index>`."""
    lowercase_names = [name.lower() for name in header]
    names = [
        name if name and lowercase_names.index(lowercase_names[i]) == i else f"_c{i}"
        for i, name in enumerate(header)
    ]
    return df.select(
        [null_if_missing(column, [missing]) for column in df.columns]
    ).toDF(*names)


def _infer_schema(df: DataFrame) -> Schema:
    def has_non_numeric(field: Column) -> Column:
        return F.bool_or((field != "NaN") & decimal_number(field).isNull())

    flags = df.select([has_non_numeric(as_column(name)) for name in df.columns]).first()
    return {
        name: "string" if is_string else "double"
        for name, is_string in zip(df.columns, flags, strict=True)
    }


def find_invalid_fields(
    df: DataFrame, schema: Schema, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null field that cannot be cast to its declared type, with its `id_columns`."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(cast_field(text, data_type).isNull(), text).alias("raw_text"),
        )
        for name, data_type in schema.items()
        for text in [as_column(name)]
    ]
    return df.select(*map(as_column, id_columns), F.inline(F.array(*checks))).where(
        "raw_text IS NOT NULL"
    )


def find_latest_export(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest completed `write_csv` export under `path`, or None."""
    exports = Folder(spark, path)
    completed = (
        name
        for name in reversed(exports.names("export-*"))
        if exports.has(f"{name}/_SUCCESS")
    )
    return next((f"{path}/{name}" for name in completed), None)


def write_csv(df: DataFrame, path: str, missing: str = "NA") -> str:
    """Write `df` as UTF-8 CSV with a header and return the output folder.

    Each export goes to a new numbered folder under `path`, so it does not affect collaborators
    still copying the previous one. A `_SUCCESS` marker indicates that the export is complete.
    """
    latest_export = Folder(df.sparkSession, path).last_name("export-*")
    version = int(latest_export.split("-")[1]) + 1 if latest_export else 1
    folder = f"{path}/export-{version:06d}-{uuid.uuid4().hex[:8]}"
    json_columns = {
        name: F.to_json(as_column(name))
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    }
    df.withColumns(json_columns).write.options(
        **_DIALECT,
        nullValue=missing,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
    ).csv(folder)
    return folder
