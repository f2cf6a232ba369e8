"""Audit sample ids and labels for rows that joins would silently drop, duplicate or mismatch."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.operators.aggregates import group_mean, summarise
from loamlab.operators.columns import (
    derive_columns,
    get_double_columns,
    drop_missing,
    union_with_label,
)
from loamlab.operators.components import connected_components
from loamlab.operators.joins import inner_join, left_join
from loamlab.plans.master import MASTER_SOURCES
from loamlab.session import materialize, create_local_df
from loamlab.sources.lab import ASSAY_TABLES, SAMPLE_ID, SAMPLE_LABEL, Lab
from loamlab.sources.schemas import HORIZON_LEVELS

RECONCILED_PROPERTIES = (
    "mean_gwc",
    "mean_hwc",
    "ph",
    "soc",
    "hh_doc",
    "relative_fine_fraction",
    "cec",
    "clay",
)

_ASSAYS_BY_ID = (*ASSAY_TABLES, "jars")
_ASSAYS_BY_LABEL = ("cec", "elements", "particles", "saturation")
_BOTH_KEYS = [*SAMPLE_ID, *SAMPLE_LABEL]


def horizon_level_audit(lab: Lab) -> DataFrame:
    """Count rows per sheet and horizon label, and validate each label against the sheet's allowed levels."""

    def classify_labels(name: str) -> DataFrame:
        is_valid = F.col("horizon").isin(*HORIZON_LEVELS[name])
        status = (
            F.when(is_valid, "valid").when(~is_valid, "rejected").otherwise("missing")
        )
        return lab.as_written(name).select("horizon", status.alias("status"))

    all_labels = union_with_label(
        {name: classify_labels(name) for name in HORIZON_LEVELS}, "source_name"
    )
    counts = materialize(summarise(all_labels, all_labels.columns, n_rows="count(*)"))
    source_totals = F.broadcast(
        summarise(counts, ["source_name"], _total="sum(n_rows)")
    )
    return derive_columns(
        counts.join(source_totals, "source_name"), row_share="n_rows / _total"
    ).drop("_total")


def sample_key_conflicts(lab: Lab) -> DataFrame:
    """Find id and label combinations in the assay tables that conflict with or are missing from the sample register."""
    assay_keys = summarise(
        _union_tables(lab, ASSAY_TABLES, _BOTH_KEYS),
        ["source_name", *_BOTH_KEYS],
        n_rows="count(*)",
    )
    register = lab.as_written("samples").selectExpr(
        "unique_id",
        "pedon_id AS registered_pedon_id",
        "horizon AS registered_horizon",
        "horizon_old",
        "true AS known",
    )
    comparison = derive_columns(
        left_join(assay_keys, register, SAMPLE_ID, match_nulls=False),
        problem="""CASE WHEN known IS NULL THEN 'unregistered'
                        WHEN pedon_id IS DISTINCT FROM registered_pedon_id THEN 'pedon'
                        WHEN horizon IS DISTINCT FROM registered_horizon THEN 'horizon' END""",
        uses_old_label="(problem = 'horizon' AND horizon = horizon_old) IS TRUE",
    )
    return drop_missing(comparison, ["problem"]).select(
        "source_name",
        *_BOTH_KEYS,
        "problem",
        "registered_pedon_id",
        "registered_horizon",
        "uses_old_label",
        "n_rows",
    )


def join_key_audit(
    samples: DataFrame, tidy_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report duplicate, orphan and unmatched keys per master table join. Keys are pre-aggregated to avoid fan-out."""
    key_columns = ["is_label", "number", "horizon"]

    def select_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
        key_exprs = (
            ["true", *join_keys]
            if join_keys == SAMPLE_LABEL
            else ["false", *join_keys, "string(NULL)"]
        )
        return df.selectExpr(*key_exprs).toDF(*key_columns)

    source_keys = union_with_label(
        {
            name: select_keys(tidy_tables[name], source.by)
            for name, source in MASTER_SOURCES.items()
        },
        "source_name",
    )
    registered_keys = select_keys(samples, SAMPLE_ID).union(
        select_keys(samples, SAMPLE_LABEL)
    )
    results_per_key = summarise(
        source_keys, ["source_name", *key_columns], results="count(*)"
    )
    key_counts = left_join(
        results_per_key,
        summarise(registered_keys, key_columns, samples="count(*)"),
        key_columns,
    )
    all_sources = create_local_df(
        samples.sparkSession, [(name,) for name in MASTER_SOURCES], "source_name string"
    )
    return summarise(
        key_counts.unionByName(all_sources, allowMissingColumns=True),
        ["source_name"],
        n_rows="coalesce(sum(results), 0)",
        n_keys="count(results)",
        n_repeated_keys="count_if(results > 1)",
        n_orphan_keys="count(results) - count(samples)",
        max_rows_per_key="max(IF(samples > 0, results, 0))",
        n_unmatched_samples=f"{samples.count()} - coalesce(sum(samples), 0)",
        n_multiplied_samples="coalesce(sum(samples) FILTER (WHERE results > 1), 0)",
    )


def assay_coverage(lab: Lab) -> DataFrame:
    """Report how many of the eleven assays each registered sample has, and which are missing."""
    assay_bits = {
        name: 1 << index
        for index, name in enumerate(sorted([*_ASSAYS_BY_ID, *_ASSAYS_BY_LABEL]))
    }

    def build_assay_bitmask(
        assays: Sequence[str], group_keys: list[str], output_column: str
    ) -> DataFrame:
        flags = union_with_label(
            {
                name: lab.as_written(name).selectExpr(
                    *group_keys, f"{assay_bits[name]} AS bit"
                )
                for name in assays
            },
            "assay",
        )
        return summarise(flags, group_keys, **{output_column: "bit_or(bit)"})

    coverage = lab.as_written("samples").select(_BOTH_KEYS)
    coverage = left_join(
        coverage,
        build_assay_bitmask(_ASSAYS_BY_LABEL, SAMPLE_LABEL, "by_label"),
        SAMPLE_LABEL,
        match_nulls=False,
    )
    coverage = left_join(
        coverage,
        build_assay_bitmask(_ASSAYS_BY_ID, SAMPLE_ID, "by_id"),
        SAMPLE_ID,
        match_nulls=False,
    )
    missing_exprs = ", ".join(
        f"IF(done & {bit} = 0, '{name}', NULL)" for name, bit in assay_bits.items()
    )
    return derive_columns(
        coverage, done="coalesce(by_id, 0) | coalesce(by_label, 0)"
    ).selectExpr(
        *_BOTH_KEYS,
        "bit_count(done) AS n_assays",
        f"concat_ws(',', {missing_exprs}) AS missing_assays",
    )


def location_spelling_variants(lab: Lab) -> DataFrame:
    """Find site name spellings that differ from the site table, with their Levenshtein distance."""
    location_columns = ["pedon_id", "location_name"]
    counts = summarise(
        _union_tables(lab, ["samples", "cores", "side_sheets"], location_columns),
        location_columns,
        n_rows="count(*)",
    )
    comparison = inner_join(
        counts,
        lab.as_written("sites").select(location_columns),
        ["pedon_id"],
        match_nulls=False,
    )
    variants = comparison.where("location_name_x != location_name_y").selectExpr(
        "pedon_id",
        "location_name_x AS spelling",
        "location_name_y AS site_name",
        "n_rows",
    )
    return derive_columns(
        variants,
        edit_distance="levenshtein(spelling, site_name)",
        only_case_or_spaces="replace(lower(spelling), ' ') = replace(lower(site_name), ' ')",
    )


def master_variant_diff(
    id_keyed_means: DataFrame,
    horizon_master: DataFrame,
    properties: Sequence[str] = RECONCILED_PROPERTIES,
) -> DataFrame:
    """Return the sample properties that differ between the id-keyed and horizon-keyed master tables."""
    horizon_keyed_means = group_mean(horizon_master, SAMPLE_ID, properties, prefix="")
    return _align_properties(
        properties,
        id_keyed_value=id_keyed_means,
        horizon_keyed_value=horizon_keyed_means,
    ).where(
        "isnull(id_keyed_value) != isnull(horizon_keyed_value) OR abs(id_keyed_value - horizon_keyed_value) > 1e-9"
    )


def changed_values(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Return per-sample measurement means that exist in both master tables and differ beyond rounding error."""
    properties = get_double_columns(new_master)
    old_means, new_means = (
        group_mean(df, SAMPLE_ID, properties, prefix="")
        for df in (old_master, new_master)
    )
    comparison = _align_properties(properties, old_value=old_means, new_value=new_means)
    return comparison.where("abs(new_value - old_value) > 1e-9 * (1 + abs(old_value))")


def _align_properties(properties: Sequence[str], **table_pair: DataFrame) -> DataFrame:
    """Inner join two tables and unpivot to one row per sample and property, with a value column for each table."""
    joined = inner_join(*table_pair.values(), SAMPLE_ID, match_nulls=False)
    stack_args = ", ".join(f"'{name}', {name}_x, {name}_y" for name in properties)
    return joined.selectExpr(
        "unique_id",
        f"stack({len(properties)}, {stack_args}) AS (property, {', '.join(table_pair)})",
    )


def sample_identity_groups(lab: Lab) -> DataFrame:
    """Group sample ids into connected components, linking ids that share a label."""
    sample_keys = materialize(
        _union_tables(lab, ["samples", *ASSAY_TABLES], _BOTH_KEYS)
        .drop("source_name")
        .distinct()
    )
    # Linking each id to its label's minimum id gives the same components as linking every pair.
    shared_labels = summarise(
        drop_missing(sample_keys), SAMPLE_LABEL, lowest="min(unique_id)", ids="count(*)"
    ).where("ids > 1")
    components = connected_components(
        inner_join(sample_keys, shared_labels, SAMPLE_LABEL), "unique_id", "lowest"
    )
    components = components.toDF("unique_id", "group_id")

    group_sizes = summarise(components, ["group_id"], group_size="count(*) + 1")
    members = inner_join(components, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("unique_id", F.col("group_id"))
    )
    return left_join(
        sample_keys.select(SAMPLE_ID).distinct(), members, SAMPLE_ID, match_nulls=False
    ).selectExpr(
        "unique_id",
        "coalesce(group_id, unique_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _union_tables(
    lab: Lab, table_names: Iterable[str], columns: Sequence[str]
) -> DataFrame:
    return union_with_label(
        {name: lab.as_written(name).selectExpr(*columns) for name in table_names},
        "source_name",
    )
