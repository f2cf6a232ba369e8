"""Query plan tests: the optimizations that matter at scale are visible in the plan even for small inputs."""

import re

import pytest

from loamlab.cli import all_jobs
from loamlab.operators.joins import join_all
from loamlab.session import materialize
from tests.helpers import get_query_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plan(spark, data_dir):
    """Yield a function that returns a job's query plan with automatic broadcast joins disabled."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    yield lambda job_name: get_query_plan(all_jobs()[job_name](spark, data_dir))
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


def count_plan_operators(query_plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", query_plan, re.M))


@pytest.mark.parametrize(
    "name",
    [
        "assay_box_stats",
        "assay_coverage",
        "horizon_fit_bands",
        "incubation_omics_link",
        "master_variant_diff",
        "property_correlations",
        "respiration_peak_rates",
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(plan, name):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|InArrow", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["core_replicate_outliers", "cumulative_mineralization", "assay_box_stats"]
)
def test_large_input_plans_broadcast_only_bounded_tables(
    plan, tiny_blocks, tiny_crowds, monkeypatch, name
):
    # Materializing the quartiles truncates their lineage, hiding their computation from the job's plan.
    monkeypatch.setattr("loamlab.operators.plot_data.materialize", lambda df: df)
    query_plan = plan(name)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*", query_plan)
    assert broadcasts and all(
        re.search("_block#|_salts#", columns) for columns in broadcasts
    )
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow", query_plan
    )


def test_core_median_join_key_includes_block_for_large_samples(plan, tiny_blocks):
    assert re.search(
        r"SortMergeJoin.*\nLeft keys .*_block#", plan("core_replicate_outliers")
    )


def test_each_skewed_source_is_joined_and_computed_once(spark, tiny_crowds):
    base_df = materialize(spark.range(6).selectExpr("id", "id AS of_spine"))
    sources = [
        (spark.range(13).selectExpr("id DIV 8 AS id", f"id AS v{n}").distinct(), ["id"])
        for n in range(4)
    ]
    joined_df = join_all(base_df, sources)
    query_plan = get_query_plan(joined_df)
    assert len(re.findall("ReadSchema: .*of_spine", query_plan)) == 1
    assert [
        count_plan_operators(query_plan, name)
        for name in ("SortMergeJoin", "HashAggregate")
    ] == [4, 0]
    assert joined_df.count() == 8**4 + 5**4 + 4


def test_samples_table_is_shuffled_once_per_join_key(plan):
    query_plan = plan("joined_assays")
    assert len(re.findall(r"\) Exchange\nInput .*common_vegetation", query_plan)) == 2


def test_side_sheet_scan_uses_predicate_pushdown_and_column_pruning(plan):
    query_plan = plan("beaker_moisture")
    assert "EqualTo(sheet,beaker)" in query_plan
    assert "cation_sum" not in query_plan


def test_sample_means_scan_only_required_assays(plan):
    assert not re.search(
        "toc.parquet|hh_raw|fraction_weights", plan("profile_carbon_stocks")
    )


def test_unused_join_is_eliminated(spark, small_data_dir):
    analysis_df = all_jobs()["site_analysis_table"](spark, small_data_dir)
    assert "toc.parquet" not in get_query_plan(analysis_df.select("soc", "clay"))


def test_readings_are_scanned_and_sorted_once(plan):
    query_plan = plan("cumulative_mineralization")
    assert [
        count_plan_operators(query_plan, name)
        for name in ("Scan", "Exchange", "Sort", "Window")
    ] == [2, 3, 2, 1]
