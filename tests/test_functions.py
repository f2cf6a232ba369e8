import math

import pytest
from pyspark.sql import functions as F

from loamlab.functions.cleaning import (
    finite,
    map_lookup,
    not_negative,
    null_if_missing,
    null_if_not_in,
)
from loamlab.functions.parsing import (
    decimal_number,
    is_unsigned_decimal,
    utf8_text,
    whole_number,
    whole_value,
)
from loamlab.functions.sphere import great_circle_km
from loamlab.functions.student_t import t_critical
from tests.helpers import table


def assert_function_outputs(spark, column_fn, data_type, cases):
    df = table(spark, f"value {data_type}", *[(value,) for value in cases])
    assert (
        dict(
            zip(
                cases,
                (row[0] for row in df.select(column_fn("value")).collect()),
                strict=True,
            )
        )
        == cases
    )


def test_non_finite_numbers_become_null(spark):
    assert_function_outputs(
        spark,
        finite,
        "double",
        {1e308: 1e308, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


def test_clamping_preserves_null(spark):
    assert_function_outputs(
        spark, not_negative, "double", {-0.2: 0.0, 0.3: 0.3, None: None}
    )


def test_null_if_not_in_requires_exact_match(spark):
    cases = {"a": "a", "A": None, " a": None, "c2": None, None: None}
    assert_function_outputs(
        spark, lambda label: null_if_not_in(label, ["a", "c"]), "string", cases
    )


def test_missing_value_markers_become_null(spark):
    cases = {" NA ": None, "": None, "  ": None, "na": "na", " x\t": "x\t"}
    assert_function_outputs(
        spark, lambda text: null_if_missing(text, ["NA"]), "string", cases
    )


def test_map_lookup(spark):
    assert_function_outputs(
        spark,
        lambda key: map_lookup(key, {"a": "top"}),
        "string",
        {"a": "top", "b": None, None: None},
    )


def test_parses_decimal_numbers(spark):
    valid_cases = {"1.2E+00": 1.2, " -3 ": -3.0, "+.5": 0.5, "3.": 3.0}
    invalid_inputs = [
        "6,5",
        "n.d.",
        "12?",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "",
        "1\n",
        "\t1",
        "١",
        None,
    ]
    assert_function_outputs(
        spark, decimal_number, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_integers_without_precision_loss(spark):
    equivalent_cases = dict.fromkeys(
        ["7", " 7 ", "007", "7.0", "+7", "7.", "0.7e1", "700e-2", "7." + "0" * 60], 7
    )
    edge_cases = {
        "9007199254740993.0": 2**53 + 1,
        "-1.2E+01": -12,
        "0.0": 0,
        "0e999": 0,
        "1e2": 100,
    }
    invalid_inputs = [
        "7.5",
        "0.5",
        "7." + "0" * 60 + "1",
        "1e-999999999",
        "1e999999999",
        "9" * 19,
        "12b",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        whole_number,
        "string",
        equivalent_cases | edge_cases | dict.fromkeys(invalid_inputs),
    )
    assert_function_outputs(
        spark,
        lambda text: whole_number(text, "int"),
        "string",
        {"2.0": 2, "3000000000": None},
    )


def test_casts_doubles_to_integers_only_when_lossless(spark):
    assert_function_outputs(
        spark, whole_value, "double", {12.0: 12, 12.5: None, 1e300: None, None: None}
    )


def test_is_unsigned_decimal_on_day_headers(spark):
    valid_cases = dict.fromkeys(["3", " 3.0 ", "16.899999999999999"], True)
    assert_function_outputs(
        spark,
        is_unsigned_decimal,
        "string",
        valid_cases | dict.fromkeys([".5", "3.", "-1", "1e2", "3\n", ""], False),
    )


def test_utf8_text(spark):
    assert_function_outputs(
        spark,
        utf8_text,
        "binary",
        {b"\xef\xbb\xbfa\xc2\xb5": "aµ", b"\xff": None, b"": "", None: None},
    )


def test_t_critical_values_match_published_tables(spark):
    published = {
        1: 12.706204736175,
        2: 4.302652729749,
        3: 3.182446305284,
        30: 2.042272456301,
    }
    published |= {120: 1.979930405082, 1000: 1.962339080826, 10**12: 1.959963984542}
    cases = {dof: pytest.approx(t, abs=1e-9) for dof, t in published.items()}
    assert_function_outputs(
        spark,
        lambda name: t_critical(F.col(name)),
        "bigint",
        cases | {0: None, -1: None},
    )
    assert_function_outputs(
        spark,
        lambda name: t_critical(F.col(name), 0.99),
        "bigint",
        {10: pytest.approx(3.169272672617)},
    )


def test_great_circle_distance_across_antimeridian(spark):
    distance = great_circle_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), F.lit(-179.5))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        6371 * math.pi / 180
    )
