"""Null-safe equi-joins for lab sheets, with a single copy of each join key column in the output.

Duplicate keys multiply rows. Sheets never get a broadcast hint, since they all grow with the study;
Spark chooses broadcasts from measured sizes and splits skewed partitions at run time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import quoted
from loamlab.operators.columns import drop_missing, move_to_front, select_columns
from loamlab.session import (
    estimate_input_bytes,
    materialize_unless_scan,
    run_concurrently,
    get_shuffle_partitions,
    create_local_df,
)

ConflictStrategy = Literal["suffix", "left"]
MatchNulls = bool | Collection[str]
"""Whether join keys use null-safe equality, or the names of the keys that do."""

SKEW_THRESHOLD_SETTING = "spark.loamlab.crowdedKeyRows"
_DEFAULT_SKEW_THRESHOLD = 5_000_000
# A stored row takes about 16 bytes, so below this size even a key with a third of all rows is not skewed.
_BYTES_PER_SKEWED_ROW = 48
_SAMPLES_PER_SKEWED_KEY = 32
# Any key beyond this limit holds under 0.1% of the rows and is joined without salting.
_MAX_SKEWED_KEYS = 1_000
_UNSALTED = -1


class JoinSource(NamedTuple):
    """A table and its join `keys`. Set `is_unique` when the keys are unique to skip skew detection."""

    table: DataFrame
    keys: Sequence[str]
    is_unique: bool = False


class _JoinSide(NamedTuple):
    table: DataFrame
    crowded: DataFrame | None = None


def left_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    *,
    clash: ConflictStrategy = "suffix",
    match_nulls: MatchNulls = True,
) -> DataFrame:
    """Left-join on `by`, keeping every left row and repeating it for each match.

    Non-key columns present on both sides get the suffixes `_x` and `_y`; `clash="left"` keeps only the
    left column. Pass `match_nulls=False` when one side has no null keys: the result is the same,
    and Spark can reuse an earlier shuffle on those keys or eliminate a redundant join.
    """
    return _join(
        *_resolve_column_conflicts(left, right, by, clash), by, "left", match_nulls
    )


def inner_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    *,
    clash: ConflictStrategy = "suffix",
    match_nulls: MatchNulls = True,
) -> DataFrame:
    """Inner-join on `by`, handling column conflicts and null keys as in `left_join`."""
    return _join(
        *_resolve_column_conflicts(left, right, by, clash), by, "inner", match_nulls
    )


def join_skewed_right(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    *,
    clash: ConflictStrategy = "suffix",
    match_nulls: MatchNulls = True,
) -> DataFrame:
    """Perform a left join where the right side may have skewed keys.

    Spark only handles skew on the left side of a left join, so right rows with a skewed key
    are salted, and only the left rows with that key are replicated for each salt.
    """
    left, right = _resolve_column_conflicts(left, right, by, clash)
    return _salted_join(
        left, *_detect_skewed_keys(JoinSource(right, by), match_nulls), by, match_nulls
    )


def join_skewed_left(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: MatchNulls = False,
) -> DataFrame:
    """Perform an inner or left join where the left side may have skewed keys.

    Left rows with a skewed key are salted, and the matching right rows are replicated for each salt.
    Spark's own skew handling only applies if both sides are shuffled specifically for this join.
    """
    left, skewed_keys = _detect_skewed_keys(JoinSource(left, by), match_nulls)
    if skewed_keys is None:
        return _join(left, right, by, how, match_nulls)
    salted_sides = _add_hash_salt(left, skewed_keys), _explode_salts(right, skewed_keys)
    return _join(*salted_sides, [*by, "_salt"], how, match_nulls).drop("_salt")


def semi_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    *,
    match_nulls: MatchNulls = True,
) -> DataFrame:
    """Return the left rows that have a match in `right`."""
    return _join(left, select_columns(right, *by), by, "left_semi", match_nulls)


def anti_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    *,
    match_nulls: MatchNulls = True,
) -> DataFrame:
    """Return the left rows that have no match in `right`."""
    return _join(left, select_columns(right, *by), by, "left_anti", match_nulls)


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join on every column name that the two tables share."""
    common_columns = _get_common_columns(left, right)
    if not common_columns:
        raise ValueError("The tables share no column to join on.")
    return left_join(left, right, common_columns)


def coalesce_join(
    base: DataFrame, fallback: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in `columns` from `fallback`, preserving non-null values and adding no new keys."""
    aliases = {name: f"_offered_{name}" for name in columns}
    joined = join_skewed_right(
        base, select_columns(fallback, *by, *columns).withColumnsRenamed(aliases), by
    )
    coalesced = {
        name: F.coalesce(quoted(name), quoted(alias)) for name, alias in aliases.items()
    }
    return joined.withColumns(coalesced).drop(*aliases.values())


def lookup_key(
    df: DataFrame, lookup: DataFrame, by: Sequence[str], key: str
) -> DataFrame:
    """Prepend `key` from `lookup`, joined on `by`: one row per distinct match, or null if unmatched."""
    return move_to_front(
        join_skewed_right(df, select_columns(lookup, key, *by).distinct(), by), key
    )


def join_all(
    spine: DataFrame,
    sources: Sequence[JoinSource | tuple],
    *,
    match_nulls: MatchNulls = True,
) -> DataFrame:
    """Left-join each source to `spine`, which must contain all join keys. Each source takes one join.

    Sources are expected to be about as large as the spine, so all use sort-merge joins. Joins on the same
    keys run consecutively, starting with the key set that adds the fewest columns, so the growing spine is
    shuffled and sorted once per key set. Skewed sources are joined last to keep their rows out of the
    other joins. Output columns follow the order of `sources`.
    """
    sources = [JoinSource(*source) for source in sources]
    added_columns = [
        [name for name in source.table.columns if name not in source.keys]
        for source in sources
    ]
    skew_checks = {
        str(index): partial(_detect_skewed_keys, source, match_nulls)
        for index, source in enumerate(sources)
    }
    sides = list(run_concurrently(spine.sparkSession, skew_checks).values())
    column_counts: Counter[tuple[str, ...]] = Counter()
    for source, names in zip(sources, added_columns, strict=True):
        column_counts[tuple(source.keys)] += len(names)

    def join_order_key(index: int) -> tuple:
        keys = tuple(sources[index].keys)
        return sides[index].crowded is not None, column_counts[keys], keys

    joined = spine
    for index in sorted(range(len(sources)), key=join_order_key):
        joined = _salted_join(
            joined, *sides[index], sources[index].keys, match_nulls, strategy="merge"
        )
    return joined.selectExpr(
        *[quoted(name) for names in (spine.columns, *added_columns) for name in names]
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    how: str,
    match_nulls: MatchNulls,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in by}
    null_safe_keys = _get_null_safe_keys(by, match_nulls)
    condition = " AND ".join(
        f"{quoted(key)} {'<=>' if key in null_safe_keys else '='} {quoted(alias)}"
        for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    skewed_keys: DataFrame | None,
    by: Sequence[str],
    match_nulls: MatchNulls,
    strategy: str | None = None,
) -> DataFrame:
    if skewed_keys is None:
        return _join(
            left, right.hint(strategy) if strategy else right, by, "left", match_nulls
        )
    salted_right = (
        _add_hash_salt(right, skewed_keys)
        .withColumn("_is_match", F.lit(True))
        .hint("merge")
    )
    joined = _join(
        _explode_salts(left, skewed_keys),
        salted_right,
        [*by, "_salt"],
        "left",
        match_nulls,
    )
    # A skewed key matches on at least one salt, so its unmatched replicas can safely be dropped.
    return joined.where(f"_is_match OR _salt = {_UNSALTED}").drop("_salt", "_is_match")


def _add_hash_salt(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    row_hash = f"hash({', '.join(map(quoted, df.columns))})"
    return _add_salt(
        df, skewed_keys, f"coalesce(pmod({row_hash}, _salts), {_UNSALTED})"
    )


def _explode_salts(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    return _add_salt(
        df,
        skewed_keys,
        f"explode(coalesce(sequence(0, _salts - 1), array({_UNSALTED})))",
    )


def _add_salt(df: DataFrame, skewed_keys: DataFrame, salt_expr: str) -> DataFrame:
    joined = _join(df, skewed_keys, skewed_keys.columns[:-1], "left", match_nulls=True)
    return joined.withColumn("_salt", F.expr(salt_expr)).drop("_salts")


def _get_null_safe_keys(by: Sequence[str], match_nulls: MatchNulls) -> Collection[str]:
    return by if match_nulls is True else match_nulls or ()


def _detect_skewed_keys(source: JoinSource, match_nulls: MatchNulls) -> _JoinSide:
    """Sample the table to find keys whose row count exceeds the skew threshold. Small tables are skipped.

    A table that requires a shuffle is materialized first, so that sampling does not compute it twice.
    """
    table = source.table
    by = source.keys
    spark = source.table.sparkSession
    skew_threshold = int(
        spark.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD))
    )
    if (
        source.is_unique
        or estimate_input_bytes(table) < skew_threshold * _BYTES_PER_SKEWED_ROW
    ):
        return _JoinSide(table)
    table = materialize_unless_scan(table)
    fraction = min(_SAMPLES_PER_SKEWED_KEY / skew_threshold, 1.0)
    non_null_keys = [
        key for key in by if key not in _get_null_safe_keys(by, match_nulls)
    ]
    sample = drop_missing(select_columns(table, *by), non_null_keys).sample(
        fraction, seed=0
    )
    key_counts = sample.groupBy(*map(quoted, by)).agg(F.count("*").alias("_seen"))
    skewed_keys = (
        key_counts.where(f"_seen > {fraction * skew_threshold}")
        .orderBy(F.desc("_seen"))
        .drop("_seen")
    )
    skewed_keys = skewed_keys.withColumn("_salts", F.lit(get_shuffle_partitions(spark)))
    key_rows = skewed_keys.take(_MAX_SKEWED_KEYS)
    return _JoinSide(
        table,
        (
            F.broadcast(create_local_df(spark, key_rows, skewed_keys.schema))
            if key_rows
            else None
        ),
    )


def _get_common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    right_columns = {name.lower() for name in right.columns}
    return [name for name in left.columns if name.lower() in right_columns]


def _resolve_column_conflicts(
    left: DataFrame, right: DataFrame, by: Sequence[str], clash: ConflictStrategy
) -> tuple[DataFrame, DataFrame]:
    keys = {key.lower() for key in by}
    conflicts = [
        name for name in _get_common_columns(left, right) if name.lower() not in keys
    ]
    if not conflicts:
        return left, right
    if clash == "left":
        return left, right.drop(*conflicts)
    return (
        left.withColumnsRenamed({name: f"{name}_x" for name in conflicts}),
        right.withColumnsRenamed({name: f"{name}_y" for name in conflicts}),
    )
