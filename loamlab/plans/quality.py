"""Data quality checks for measurements: balances, replicate outliers, drift and incubation audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlab.functions.cleaning import not_negative
from loamlab.operators.aggregates import summarise
from loamlab.operators.blocks import BlockPartitioner
from loamlab.operators.columns import derive_columns, drop_missing, union_with_label
from loamlab.operators.joins import inner_join, left_join
from loamlab.operators.plot_data import box_stats
from loamlab.operators.quantiles import exact_quantiles
from loamlab.plans.extracts import add_extract_contents
from loamlab.plans.fractions import size_fractions
from loamlab.plans.moisture import core_moisture
from loamlab.plans.readings import CELL_KEY, filter_valid_readings
from loamlab.session import materialize
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL, Lab
from loamlab.study import JARS_PER_SAMPLE

# Maps each check name to (source table, observed expression, expected expression, tolerance).
_BALANCE_CHECKS = {
    "recovery": ("fractions", "recovery_percent", "100D", 5),
    "cation_sum": ("cec", "cation_sum", "ca + mg + na + k", 0.2),
    "texture_sum": ("particles", "sand + silt + clay", "100D", 0.5),
    "silt_clay": ("particles", "silt_clay", "silt + clay", 0.1),
}

MEASUREMENT_DAY_KEY = ["batch_id", "measured_on"]
LATE_AFTER_HOURS = 48
# A HyperLogLog sketch with 2^14 buckets estimates distinct counts to within about 1%.
_SKETCH_BITS = 14


def lab_balance_checks(lab: Lab) -> DataFrame:
    """Return one row per result and failed balance check. Checks with a null operand are skipped."""
    null_id = F.lit(None).cast("bigint")
    sources = {
        sheet: lab.as_written(sheet).withColumn("unique_id", null_id)
        for sheet in ("cec", "particles")
    }
    sources["fractions"] = size_fractions(
        lab.as_written("fraction_weights")
    ).withColumn("entry_id", null_id)
    failures = {
        name: sources[source]
        .selectExpr(
            "unique_id",
            "entry_id",
            *SAMPLE_LABEL,
            f"{observed} AS observed",
            f"{expected} AS expected",
        )
        .where(f"abs(observed - expected) > {tolerance} + 1e-9")
        for name, (source, observed, expected, tolerance) in _BALANCE_CHECKS.items()
    }
    return union_with_label(failures, "check_name")


def core_replicate_outliers(
    cores: DataFrame, abs_tolerance: float = 0.05, rel_tolerance: float = 0.5
) -> DataFrame:
    """Return cores whose `gwc` is outside tolerance of the sample median, for samples with at least three values."""
    values = drop_missing(
        core_moisture(cores).select("unique_id", "rep", "gwc"), ["gwc"]
    )
    partitioner = BlockPartitioner.of(values, SAMPLE_ID, "gwc")
    medians = exact_quantiles(
        values, SAMPLE_ID, "gwc", {"median_gwc": 0.5}, partitioner
    ).where("n >= 3")
    return (
        inner_join(
            partitioner.assign(values), partitioner.replicate(medians), partitioner.keys
        )
        .where(
            f"abs(gwc - median_gwc) > greatest({abs_tolerance}, {rel_tolerance} * abs(median_gwc))"
        )
        .selectExpr("unique_id", "rep", "gwc", "median_gwc", "n AS n_values")
    )


def control_soil_drift(
    toc: DataFrame, baseline_days: int = 20, z_threshold: float = 3
) -> DataFrame:
    """Build a dissolved carbon control chart comparing each daily mean with the sample's preceding measured days.

    Results are averaged per day first, which bounds each window partition to one row per calendar day.
    """
    values = add_extract_contents(toc).selectExpr(
        "unique_id", "date(measured_at) AS measured_on", "doc"
    )
    dated = drop_missing(values, ["measured_on", "doc"])
    daily_means = summarise(
        dated, ["unique_id", "measured_on"], n_values="count(*)", day_mean="avg(doc)"
    )
    sample_window = Window.partitionBy("unique_id").orderBy("measured_on")
    baseline_window = sample_window.rowsBetween(-baseline_days, -1)
    with_baseline = daily_means.withColumns(
        {
            "_day_no": F.row_number().over(sample_window),
            "baseline_mean": F.avg("day_mean").over(baseline_window),
            "baseline_sd": F.stddev_samp("day_mean").over(baseline_window),
        }
    )
    return derive_columns(
        with_baseline.where(f"_day_no > {baseline_days}").drop("_day_no"),
        z="IF(baseline_sd < 1e-12, NULL, (day_mean - baseline_mean) / baseline_sd)",
        out_of_control=f"(abs(z) > {z_threshold}) IS TRUE",
    )


def incubation_batch_audit(jars: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute per-batch counts for auditing the incubation job's implicit assumptions and silent corrections."""
    cells = summarise(
        filter_valid_readings(readings),
        CELL_KEY,
        value="max_by(co2_ml, reading_id)",
        corrected="min(reading_id) < max(reading_id)",
    )
    count_exprs = {
        "n_cells": "count(*)",
        "n_missing_cells": "count(*) - count(value)",
        "n_negative_cells": "count_if(value < 0)",
        "n_corrected_cells": "count_if(corrected)",
    }
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    per_jar = left_join(
        jars, summarise(cells, ["jar_id"], **count_exprs), ["jar_id"], match_nulls=False
    )
    per_sample = summarise(
        per_jar,
        ["batch_id", "unique_id"],
        jars="count(*)",
        unread="count(*) - count(n_cells)",
        **sum_exprs,
    )
    return summarise(
        per_sample,
        ["batch_id"],
        n_jars="sum(jars)",
        n_blank_jars="sum(IF(unique_id IS NULL, jars, 0))",
        n_samples="count(unique_id)",
        n_not_triplicate=f"count(unique_id) FILTER (WHERE jars != {JARS_PER_SAMPLE})",
        **sum_exprs,
        n_unread_jars="sum(unread)",
    )


def dated_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have a measurement timestamp, with the measurement date and a late-entry flag."""
    return drop_missing(readings, ["measured_at"]).selectExpr(
        "reading_id",
        "batch_id",
        "date(measured_at) AS measured_on",
        "co2_ml",
        f"entered_at > measured_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
    )


def daily_readings(dated: DataFrame) -> DataFrame:
    """Deduplicate readings, then compute data quality counts and mean CO2 per batch and measurement date."""
    return summarise(
        dated.distinct().withColumn("_released", not_negative("co2_ml")),
        MEASUREMENT_DAY_KEY,
        n_readings="count(*)",
        n_missing="count(*) - count(co2_ml)",
        n_negative="count_if(co2_ml < 0)",
        n_late="count_if(is_late)",
        mean_co2_ml="avg(_released)",
    )


def approx_reading_box_stats(
    jars: DataFrame, readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute box plot statistics of raw readings per protocol and horizon, using approximate quartiles."""
    by = ["protocol", "horizon"]
    partitioner = BlockPartitioner.of(readings, ["jar_id"], "reading_id")
    values = partitioner.assign(drop_missing(readings, ["co2_ml"]))
    joined = inner_join(
        values,
        partitioner.replicate(jars.select("jar_id", *by)),
        partitioner.keys,
        match_nulls=False,
    )
    return box_stats(
        materialize(joined.select(*by, "co2_ml")), by, "co2_ml", rank_error=rank_error
    )


def approx_active_jars(jars: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate distinct jars, samples and sites per month, merging monthly HLL sketches for each year and `all`."""
    id_cols = {"n_jars": "jar_id", "n_samples": "unique_id", "n_sites": "pedon_id"}
    dated = drop_missing(readings, ["measured_at"]).selectExpr(
        "jar_id", "trunc(date(measured_at), 'month') AS month"
    )
    jar_months = summarise(dated, ["jar_id", "month"], n_rows="count(*)")
    sketches = summarise(
        inner_join(jar_months, jars, ["jar_id"], match_nulls=False),
        ["month"],
        n_rows="sum(n_rows)",
        **{
            name: f"hll_sketch_agg({column}, {_SKETCH_BITS})"
            for name, column in id_cols.items()
        },
    )
    periods = derive_columns(
        sketches,
        period="explode(array(left(string(month), 7), left(string(month), 4), 'all'))",
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_cols
    }
    return summarise(periods, ["period"], n_rows="sum(n_rows)", **estimates)
