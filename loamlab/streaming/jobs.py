"""Streaming entry points.

Each job streams raw Parquet tables in micro-batches of at most `files_per_batch` files, and returns its
output table once all available input is processed. A rerun with the same `output_dir` reads only new
files. Late data is never dropped. With `follow`, the stream runs indefinitely; also set
`keep_versions` to clean up the older table versions that it has written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlab.operators.aggregates import summarise
from loamlab.operators.joins import left_join, semi_join
from loamlab.plans import carbon, extracts, incubation, quality, workbook_layouts
from loamlab.plans.readings import (
    get_latest_cells,
    unusable_readings,
    filter_valid_readings,
)
from loamlab.session import materialize, run_concurrently, get_shuffle_partitions
from loamlab.sources.deliveries import spread_out
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL, Lab, stream_table
from loamlab.sources.tables import OutputFolder, partition_by_id_range
from loamlab.streaming.sinks import append_idempotent, recompute_groups, run_stream

# Protocols are shorter than this and specify days to two decimals, which bounds the scheduled cells per jar.
_PROTOCOL_DAYS = 128
_SCHEDULED = -1
_JAR_STRETCH = ["jar_id", "stretch"]
# History partitions span this many days and are sorted by day. Partition ids wrap around at _PARTS_BY_DAY.
_DAYS_PER_PART = 64
_PARTS_BY_DAY = 512


def stream_cumulative_emission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Incrementally update each jar's total respiration as readings and corrections arrive.

    Totals are rolled up from buckets (the `stretch` column). A jar's scheduled days share one bucket, and
    unscheduled readings are bucketed by day, so a new reading of the standing jar needs only one day of history.
    """
    output = OutputFolder(spark, output_dir, keep_versions)
    jars_df = Lab(spark, input_dir).checked("jars")
    by_jar = partition_by_id_range(jars_df, "jar_id")
    totals = output.table("jar_totals", by_jar)
    subtotals = output.table("jar_totals_by_stretch", by_jar)
    history = output.table(
        "jar_totals_history",
        lambda: f"IF(stretch = {_SCHEDULED}, {by_jar()}, -1 - {_day_partition_expr('stretch')})",
        "stretch",
    )
    quarantine = output.table(
        "jar_totals_set_aside", partition_by_id_range(jars_df, "batch_id")
    )

    def compute_subtotals(readings_df: DataFrame) -> DataFrame:
        return incubation.emission_subtotals(
            _with_day_bucket(get_latest_cells(readings_df)), _JAR_STRETCH
        )

    def update_totals(valid_df: DataFrame, batch_jars: DataFrame, load_id: str) -> None:
        append_idempotent(history, valid_df, load_id)
        recompute_groups(
            subtotals, history, valid_df, _JAR_STRETCH, compute_subtotals, load_id
        )
        recompute_groups(
            totals,
            subtotals,
            valid_df,
            ["jar_id"],
            partial(incubation.jar_totals, batch_jars),
            load_id,
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_jars = jars_df
        # Incremental updates reuse the readings and their jars; the initial load is too large to materialize.
        if totals.exists():
            batch_df = materialize(batch_df, spark)
            batch_jars = materialize(
                semi_join(jars_df, batch_df, ["jar_id"], match_nulls=False)
            )
        steps = {
            "totals": lambda: update_totals(
                _with_day_bucket(filter_valid_readings(batch_df)), batch_jars, load_id
            ),
            "set aside": lambda: append_idempotent(
                quarantine, unusable_readings(batch_df, batch_jars), load_id
            ),
        }
        run_concurrently(spark, steps)

    stream_df = stream_table(spark, input_dir, "co2_readings", files_per_batch)
    return run_stream(stream_df, output, "jar_totals", process_batch, follow)


def stream_daily_readings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain counts of total, missing, negative and late-entered readings per incubation batch and day."""
    output = OutputFolder(spark, output_dir, keep_versions)
    by_batch = partition_by_id_range(
        Lab(spark, input_dir).as_written("co2_readings"), "batch_id"
    )
    daily_counts = output.table("daily_readings", by_batch)
    history = output.table(
        "daily_readings_history",
        lambda: _day_partition_expr("unix_date(measured_on)"),
        "measured_on",
    )
    quarantine = output.table("daily_readings_set_aside", by_batch)

    def update_counts(dated_df: DataFrame, load_id: str) -> None:
        append_idempotent(history, dated_df, load_id)
        recompute_groups(
            daily_counts,
            history,
            dated_df,
            quality.MEASUREMENT_DAY_KEY,
            quality.daily_readings,
            load_id,
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        undated_df = batch_df.where("measured_at IS NULL").withColumn(
            "reason", F.lit("no measurement time")
        )
        steps = {
            "days": lambda: update_counts(quality.dated_readings(batch_df), load_id),
            "set aside": lambda: append_idempotent(quarantine, undated_df, load_id),
        }
        run_concurrently(spark, steps)

    stream_df = stream_table(spark, input_dir, "co2_readings", files_per_batch)
    return run_stream(stream_df, output, "daily_readings", process_batch, follow)


def stream_microbial_biomass(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Upsert biomass results as extract measurements arrive, using running sums in Spark's state store."""
    output = OutputFolder(spark, output_dir, keep_versions)
    biomass = output.table(
        "current_biomass",
        partition_by_id_range(Lab(spark, input_dir).as_written("toc"), "pedon_id"),
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        # Spark only commits state when the rows are consumed, so materialize replayed micro-batches too.
        updates_df = materialize(batch_df, spark)
        if biomass.last_load() != load_id:
            biomass.replace_keys(updates_df.select(SAMPLE_LABEL), updates_df, load_id)

    stream_df = extracts.microbial_biomass(
        stream_table(spark, input_dir, "toc", files_per_batch)
    )
    return run_stream(stream_df, output, "current_biomass", process_batch, follow)


def stream_organic_carbon(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Write organic carbon as soon as total carbon arrives, and update it when the carbonate result follows."""
    output = OutputFolder(spark, output_dir, keep_versions)
    by_sample = partition_by_id_range(
        Lab(spark, input_dir).as_written("bulk_cn"), "unique_id"
    )
    results = output.table("current_organic_carbon", by_sample)
    history = output.table("current_organic_carbon_history", by_sample)
    total, inorganic = (
        stream_table(spark, input_dir, name, files_per_batch)
        for name in ("bulk_cn", "ph_carbonate")
    )

    def compute_organic_carbon(df: DataFrame) -> DataFrame:
        carbonate_df = carbon.carbonate_percent(df.where("is_carbonate")).withColumn(
            "paired", F.lit(True)
        )
        joined_df = carbon.organic_carbon(
            df.where("NOT is_carbonate").select(total.columns), carbonate_df
        )
        return joined_df.selectExpr(
            *carbon.RUN_KEY, "paired IS TRUE AS has_carbonate", "ph", "soc", "tn"
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        append_idempotent(history, batch_df, load_id)
        recompute_groups(
            results, history, batch_df, SAMPLE_ID, compute_organic_carbon, load_id
        )

    stream_df = total.withColumn("is_carbonate", F.lit(False)).unionByName(
        inorganic.withColumn("is_carbonate", F.lit(True)), allowMissingColumns=True
    )
    return run_stream(
        stream_df, output, "current_organic_carbon", process_batch, follow
    )


def stream_workbook_curves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain the curves for each inbox path, taken from the latest respiration workbook that has any."""

    def by_folder() -> str:
        return f"pmod(xxhash64(regexp_replace(file_path, '[^/]*$', '')), {get_shuffle_partitions(spark)})"

    output = OutputFolder(spark, output_dir, keep_versions)
    target = output.table("inbox_curves", by_folder)
    quarantine = output.table("inbox_curves_set_aside", by_folder)

    def upsert_curves(curves_df: DataFrame, load_id: str) -> None:
        latest = summarise(curves_df, ["file_path"], file_id="max(file_id)")
        if target.exists():
            stored = summarise(
                target.read(near=curves_df), ["file_path"], held_id="max(file_id)"
            )
            latest = materialize(
                left_join(latest, stored, ["file_path"]).where(
                    "held_id IS NULL OR held_id < file_id"
                )
            )
        updates_df = latest.select("file_path", "file_id").join(
            curves_df, ["file_path", "file_id"]
        )
        target.replace_keys(latest.select("file_path"), updates_df, load_id)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        files_df = materialize(batch_df.where("file_kind = 'respiration'"), spark)
        rows_df, unreadable_df = workbook_layouts.scan_respiration(spread_out(files_df))
        paths_df = files_df.select("file_id", "file_path")
        steps = {
            "set aside": lambda: append_idempotent(quarantine, unreadable_df, load_id)
        }
        if target.last_load() != load_id:
            curves_df = workbook_layouts.workbook_curves(rows_df).join(
                paths_df, "file_id"
            )
            steps["curves"] = lambda: upsert_curves(materialize(curves_df), load_id)
        run_concurrently(spark, steps)

    stream_df = stream_table(spark, input_dir, "lab_files", files_per_batch)
    return run_stream(stream_df, output, "inbox_curves", process_batch, follow)


def _with_day_bucket(readings_df: DataFrame) -> DataFrame:
    is_scheduled = f"days < {_PROTOCOL_DAYS} AND days = rint(days * 100) / 100"
    return readings_df.withColumn(
        "stretch", F.expr(f"IF({is_scheduled}, {_SCHEDULED}, floor(days))")
    )


def _day_partition_expr(day_expr: str) -> str:
    return f"pmod({day_expr} div {_DAYS_PER_PART}, {_PARTS_BY_DAY})"
