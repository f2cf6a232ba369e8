"""Parse numbers from manually entered text, which may be padded with spaces. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamlab.functions.cleaning import as_column, finite

_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_UNSIGNED_DECIMAL = r"\A *+\d++(?:\.\d++)? *+\z"


def utf8_text(content: Column | str) -> Column:
    """Decode bytes as UTF-8 and strip any byte order mark. Return null for invalid UTF-8."""
    return F.regexp_replace(
        F.try_validate_utf8(as_column(content).cast("string")), r"\A\x{FEFF}", ""
    )


def decimal_number(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign and exponent. A plain cast would also accept `1d` or `inf`."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def is_unsigned_decimal(text: Column | str) -> Column:
    """Check whether text is only digits with an optional fractional part. Rejects `.5`, `3.` and `-1`."""
    return as_column(text).rlike(_UNSIGNED_DECIMAL)


def whole_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer-valued decimal, such as `007`, `7.0` or `0.7e1`, with full 64-bit precision."""
    text = as_column(text)
    rounded = F.when(F.abs(text.try_cast("double")) < 1, 0).otherwise(
        text.try_cast("decimal(38, 0)")
    )
    # Rounding changes the significant digits of every non-integer.
    is_integer = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    return F.when(
        text.rlike(_DECIMAL),
        F.coalesce(
            text.try_cast(data_type), F.when(is_integer, rounded.try_cast(data_type))
        ),
    )


def whole_value(number: Column | str) -> Column:
    """Cast an integer-valued double to bigint, otherwise return null. Spreadsheets store ids as doubles."""
    number = as_column(number)
    return F.when(number == F.rint(number), number.try_cast("bigint"))


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
