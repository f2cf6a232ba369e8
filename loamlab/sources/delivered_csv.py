"""Parse manually maintained CSV files from their binary content. Column order may vary per file.

Spark's CSV reader assumes one layout for all files and does not number records, so these files are
parsed with column expressions instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import header_key, null_if_missing, null_if_not_in
from loamlab.functions.parsing import decimal_number, utf8_text
from loamlab.operators.aggregates import summarise
from loamlab.sources.csv_tables import cast_field
from loamlab.sources.schemas import Schema

MISSING_TOKENS = ("NA", "NaN")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?: *+"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def parse_records(
    files: DataFrame, schema: Schema, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one typed row per record, matching schema columns to headers case-insensitively.

    Values that fail to cast or fall outside `levels` become null and are reported in the record's
    `problems`, along with any field count mismatch. `is_clean` is true if there are no errors.
    """
    with_headers = _split_files(files).withColumn(
        "names", F.transform("header", header_key)
    )
    positions = {
        f"_place_{name}": F.expr(f"int(array_position(names, '{name}')) - 1")
        for name in schema
    }
    records = _explode_records(with_headers.withColumns(positions))
    raw_exprs = {name: f"get(fields, _place_{name})" for name in schema}
    text_columns = {
        f"_text_{name}": null_if_missing(F.expr(expr), MISSING_TOKENS)
        for name, expr in raw_exprs.items()
    }

    typed_columns = {
        name: cast_field(F.col(f"_text_{name}"), data_type)
        for name, data_type in schema.items()
    }
    typed_columns |= {
        name: null_if_not_in(typed_columns[name], allowed)
        for name, allowed in levels.items()
    }
    expectations = {
        **schema,
        **{name: f"one of {', '.join(allowed)}" for name, allowed in levels.items()},
    }
    value_errors = [
        _parse_error_expr(
            f"_text_{name} IS NOT NULL AND {name} IS NULL",
            f"'{name}'",
            f"'{expected}'",
            raw_exprs[name],
        )
        for name, expected in expectations.items()
    ]
    field_count_error = _parse_error_expr(
        "size(fields) != size(header)",
        "string(NULL)",
        "concat(size(header), ' fields')",
        "record",
    )
    return (
        records.withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn(
            "problems",
            F.expr(
                f"array_compact(array({', '.join([*value_errors, field_count_error])}))"
            ),
        )
        .selectExpr(
            "file_id",
            "record_no",
            *schema,
            "size(problems) = 0 AS is_clean",
            "problems",
        )
    )


def list_parse_errors(records: DataFrame) -> DataFrame:
    """Return one row per error from `parse_records`, with its location, expected format and raw text."""
    return records.where("NOT is_clean").select(
        "file_id", "record_no", F.inline("problems")
    )


def infer_columns(files: DataFrame) -> DataFrame:
    """Count missing and numeric values per file and column, and infer each column's type."""
    # Exploding a bare column would make Spark infer a filter that splits every file a second time.
    header_fields = F.posexplode(F.expr("slice(header, 1, array_size(header))")).alias(
        "_place", "column_name"
    )
    fields = _explode_records(_split_files(files), keep_empty=True).select(
        "file_id", "record", "fields", header_fields
    )
    text = null_if_missing(F.get("fields", "_place"), MISSING_TOKENS)
    values = fields.withColumns({"column_no": F.col("_place") + 1, "text": text})
    return summarise(
        values.withColumn("number", decimal_number("text")),
        ["file_id", "column_no", "column_name"],
        n_records="count(record)",
        n_missing="count(record) - count(text)",
        n_numbers="count(number)",
        inferred_type="CASE count(text) WHEN 0 THEN 'empty' WHEN count(number) THEN 'double' ELSE 'string' END",
    )


def _split_files(files: DataFrame) -> DataFrame:
    """Split each file into `lines`, preserving quoted line breaks, and parse the first as `header`."""
    lines = F.array_remove(
        F.regexp_extract_all(utf8_text("file_bytes"), F.lit(_RECORD_PATTERN), 1), ""
    )
    file_lines = files.select("file_id", "file_path", lines.alias("lines"))
    return file_lines.withColumn(
        "header",
        F.transform(_split_fields(F.get("lines", 0)), lambda name: F.trim(name)),
    )


def _explode_records(file_lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per `record` with its `fields`. With `keep_empty`, files without records yield a null record."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    body = explode(F.expr("slice(lines, 2, array_size(lines))")).alias(
        "record_no", "record"
    )
    records = file_lines.select("*", body).drop("lines")
    return records.withColumns(
        {"record_no": F.col("record_no") + 1, "fields": _split_fields(F.col("record"))}
    )


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = F.regexp_replace(field, rf'\A *+"({_QUOTED_CONTENT_PATTERN})"', "$1")
        return F.when(
            F.ltrim(field).startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _parse_error_expr(condition: str, column: str, expected: str, raw_text: str) -> str:
    error_struct = f"struct(file_path, {column} AS column_name, {expected} AS expected, {raw_text} AS raw_text)"
    return f"IF({condition}, {error_struct}, NULL)"
