import math

import pytest
from pyspark.errors import SparkRuntimeException

from loamlab.operators import aggregates, columns, joins, reshape
from tests.helpers import assert_same_rows, get_query_plan, table


@pytest.fixture
def sheet(spark):
    schema = "jar bigint, `1.5` double, `16.9` double, `order` string"
    return table(
        spark,
        schema,
        (1, -1.0, 2.0, "7.0"),
        (2, None, math.nan, "x"),
        (3, 4.0, 5.0, None),
    )


@pytest.fixture
def left(spark):
    return table(
        spark,
        "id bigint, place string, v double",
        (1, "Ash", 1.0),
        (2, "Elm", None),
        (None, "Oak", None),
    )


@pytest.fixture
def right(spark):
    rows = [
        (1, "ash", 9.0),
        (2, "elm", 2.0),
        (2, "ELM", 3.0),
        (None, "oak", 4.0),
        (5, "yew", 5.0),
    ]
    return table(spark, "id bigint, place string, v double", *rows)


def test_resolves_columns_by_name_position_and_range(sheet):
    assert columns.select_columns(sheet, "ORDER", (1, "1.5")).columns == [
        "order",
        "jar",
        "1.5",
    ]
    assert columns.select_columns(sheet, (3, 1)).columns == ["16.9", "1.5", "jar"]
    assert columns.drop_columns(sheet, (2, 3)).columns == ["jar", "order"]
    assert columns.move_to_front(sheet, "16.9").columns == [
        "16.9",
        "jar",
        "1.5",
        "order",
    ]


@pytest.mark.parametrize("spec", ["typo", 0, 5])
def test_unknown_column_raises(sheet, spec):
    with pytest.raises(ValueError, match="no column"):
        columns.drop_columns(sheet, spec)


def test_rename_columns_is_strict_by_default(sheet):
    assert (
        columns.rename_columns(
            sheet, {"16.9": "16.89", "x": "y"}, strict=False
        ).columns[2]
        == "16.89"
    )
    with pytest.raises(ValueError, match="no column"):
        columns.rename_columns(sheet, {"x": "y"})


def test_derive_columns_applies_expressions_in_order(sheet):
    derived_df = columns.derive_columns(sheet, jar="jar * 10", next="jar + 1")
    assert_same_rows(derived_df.select("next"), [(11,), (21,), (31,)])


def test_cleans_invalid_and_missing_values(sheet):
    cleaned_df = columns.cast_to_numeric(
        columns.clamp_negative(columns.null_non_finite(sheet), ["1.5"]), ["order"]
    )
    assert_same_rows(
        cleaned_df, [(1, 0.0, 2.0, 7.0), (2, None, None, None), (3, 4.0, 5.0, None)]
    )
    assert_same_rows(columns.drop_missing(cleaned_df).select("jar"), [(1,)])
    assert_same_rows(
        columns.drop_missing(cleaned_df, ["1.5"]).select("jar"), [(1,), (3,)]
    )
    assert_same_rows(
        columns.fill_missing(cleaned_df, {"16.9": 0.5}).where("jar = 2"),
        [(2, None, 0.5, None)],
    )


def test_value_filters_drop_nulls(left):
    assert_same_rows(
        columns.filter_values(left, "id", exclude=[1]).select("id"), [(2,)]
    )
    assert_same_rows(
        columns.filter_values(left, "id", keep=[1, 7]).select("id"), [(1,)]
    )


def test_joins_are_null_safe_and_fan_out_on_duplicate_keys(left, right):
    joined_df = joins.left_join(left, right, ["id"])
    assert joined_df.columns == ["id", "place_x", "v_x", "place_y", "v_y"]
    assert_same_rows(
        joined_df.select("id", "v_y"), [(1, 9.0), (2, 2.0), (2, 3.0), (None, 4.0)]
    )
    assert joins.inner_join(left, right, ["id"], match_nulls=False).count() == 3
    assert joins.inner_join(left, right, ["id"], clash="left").columns == left.columns
    assert_same_rows(joins.anti_join(right, left, ["id"]), [(5, "yew", 5.0)])
    assert_same_rows(joins.semi_join(left, right, ["id"]), left)


def test_salting_skewed_right_keys_preserves_join_result(left, right, tiny_crowds):
    skewed_df = (
        right.union(right)
        .union(right.where("id IS NULL OR id = 5"))
        .where("id IS DISTINCT FROM 1")
    )
    joined_df = joins.join_skewed_right(left, skewed_df, ["id"])
    assert "_salt" in get_query_plan(joined_df)
    assert joined_df.columns == joins.left_join(left, skewed_df, ["id"]).columns
    for match_nulls in (True, False):
        expected_df = joins.left_join(left, skewed_df, ["id"], match_nulls=match_nulls)
        assert_same_rows(
            joins.join_skewed_right(left, skewed_df, ["id"], match_nulls=match_nulls),
            expected_df,
        )


def test_salting_skewed_left_keys_preserves_join_result(spark, tiny_crowds):
    skewed_df = spark.range(300).selectExpr(
        "nullif(greatest(id, 295), 299) AS key", "id"
    )
    lookup_df = table(
        spark,
        "key bigint, name string",
        (295, "crowd"),
        (295, "again"),
        (296, "one"),
        (None, "none"),
    )
    for how in ("inner", "left"):
        joined_df = joins.join_skewed_left(skewed_df, lookup_df, ["key"], how)
        assert "_salt" in get_query_plan(joined_df)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_natural_join_requires_shared_column(left, right):
    joined_df = joins.natural_left_join(
        left.select("id", "place"), right.selectExpr("id AS ID", "v")
    )
    assert joined_df.columns == ["id", "place", "v"] and joined_df.count() == 4
    with pytest.raises(ValueError, match="share no column"):
        joins.natural_left_join(left.select("id"), right.select("v"))


def test_coalesce_join_fills_only_nulls(left, right):
    expected = [(1, "Ash", 1.0), (2, "Elm", 2.0), (2, "Elm", 3.0), (None, "Oak", 4.0)]
    assert_same_rows(joins.coalesce_join(left, right, ["id"], ["v"]), expected)


def test_lookup_key_deduplicates_matches(spark, left):
    lookup_df = table(
        spark,
        "code bigint, place string, noise int",
        (7, "Ash", 1),
        (7, "Ash", 2),
        (8, "Ash", 3),
    )
    joined_df = joins.lookup_key(left.select("place"), lookup_df, ["place"], "code")
    assert_same_rows(joined_df, [(7, "Ash"), (8, "Ash"), (None, "Elm"), (None, "Oak")])


def test_join_all_orders_columns_by_source(spark, left):
    sources = [
        (table(spark, "id bigint, a int", (1, 1), (1, 2)), ["id"]),
        (table(spark, "place string, b int", ("Elm", 3)), ["place"]),
        (table(spark, "id bigint, c int", (None, 4)), ["id"]),
    ]
    joined_df = joins.join_all(left.drop("v"), sources)
    assert joined_df.columns == ["id", "place", "a", "b", "c"]
    assert_same_rows(
        joined_df.drop("id", "place"),
        [(1, None, None), (2, None, None), (None, 3, None), (None, None, 4)],
    )


def test_replicate_summaries(spark):
    df = table(
        spark,
        "g string, v double",
        ("a", 1.0),
        ("a", 3.0),
        ("a", None),
        (None, 5.0),
        ("b", None),
    )
    assert_same_rows(
        aggregates.group_mean(df, ["g"], ["v"]), [("a", 2.0), (None, 5.0), ("b", None)]
    )
    assert_same_rows(
        aggregates.group_mean_strict(df, ["g"], ["v"]),
        [("a", None), (None, 5.0), ("b", None)],
    )

    def compute_sd_se(**options):
        return (
            aggregates.group_sd_se(df, ["g"], ["v"], **options)
            .where("g = 'a'")
            .drop("g")
        )

    assert_same_rows(compute_sd_se(), [(3, 2, 2.0, 2**0.5, 1.0)])
    assert_same_rows(compute_sd_se(replicates=3), [(3, 2, 2.0, 2**0.5, (2 / 3) ** 0.5)])
    assert_same_rows(compute_sd_se(skip_missing=False), [(3, 2, 2.0, None, None)])


def test_first_and_last_per_key_preserve_nulls(spark):
    df = table(
        spark,
        "a int, g int, b int, v string",
        (1, 1, 2, None),
        (1, 1, 1, "x"),
        (0, 1, 9, None),
    )
    assert_same_rows(aggregates.last_per_key(df, ["g"], ["a", "b"]), [(1, 1, 2, None)])
    assert_same_rows(aggregates.first_per_key(df, ["g"], ["a"]), [(0, 1, 9, None)])


def test_pivot_round_trip(spark):
    wide_df = table(
        spark,
        "jar bigint, `1.5` double, `3` double",
        (1, 0.5, None),
        (2, None, None),
        (None, 1.0, 2.0),
    )
    long_df = reshape.pivot_longer(wide_df, ["jar"], ["1.5", "3"], "day", "ml")
    assert long_df.count() == 6
    restored_df = reshape.pivot_wider(long_df, ["jar"], "day", ["1.5", "3"], ["ml"])
    assert restored_df.columns == ["jar", "ml_1.5", "ml_3"]
    assert_same_rows(restored_df, wide_df)


def test_pivot_wider_requires_tiebreaker_for_duplicates(spark):
    long_df = table(
        spark,
        "id int, part string, v double, entry int",
        (1, "x", 1.0, 1),
        (1, "x", None, 2),
    )
    assert_same_rows(
        reshape.pivot_wider(long_df, ["id"], "part", ["x"], ["v"], latest_by="entry"),
        [(1, None)],
    )
    with pytest.raises(SparkRuntimeException, match="Several rows"):
        reshape.pivot_wider(long_df, ["id"], "part", ["x"], ["v"]).collect()
