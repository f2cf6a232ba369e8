"""Jobs that build mineralization curves from CO2 readings and derive kinetics from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loamlab.operators.joins import anti_join, semi_join
from loamlab.plans import found_layouts, incubation, kinetics, workbook_layouts
from loamlab.plans.incubation import Incubation, build_curves, load_incubation
from loamlab.plans.readings import (
    CELL_KEY,
    get_latest_cells,
    invalid_readings,
    unusable_readings,
    filter_valid_readings,
)
from loamlab.session import materialize, run_concurrently, create_local_df
from loamlab.sources.csv_tables import scan_csv, write_csv
from loamlab.sources.deliveries import delivered_files
from loamlab.sources.lab import Lab
from loamlab.sources.tables import OutputFolder, SavedTable, partition_by_id_range
from loamlab.sources.workbooks import scan_workbooks

_JAR_DAY = [*CELL_KEY, "batch_id", "unique_id"]


def incubation_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Save cumulative mineralization per sample and day, with the standard error across replicate jars.

    If `batch_id` is set, only that batch is computed and overwritten. Readings without a numeric
    day or a registered jar are quarantined in `unusable_readings`.
    """
    lab = Lab(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    jars = lab.checked("jars")
    readings = lab.checked("co2_readings")
    batch_filter = "true" if batch_id is None else f"batch_id = {batch_id:d}"
    partitioning = partition_by_id_range(jars, "batch_id")

    def save(name: str, df: DataFrame) -> DataFrame:
        table = output.table(name, partitioning)
        if batch_id is None:
            return table.overwrite(df)
        table.replace_keys(create_local_df(spark, [(batch_id,)], "batch_id bigint"), df)
        return table.read()

    def save_curves() -> DataFrame:
        # A reading belongs to its jar's batch, regardless of the batch_id it was entered with.
        batch_jars = jars.where(batch_filter)
        batch_readings = (
            readings
            if batch_id is None
            else semi_join(readings, batch_jars, ["jar_id"], match_nulls=False)
        )
        return save(
            "incubation_summary",
            incubation.incubation_summary(
                Incubation.from_readings(batch_jars, batch_readings)
            ),
        )

    def quarantine_readings() -> DataFrame:
        return save(
            "unusable_readings", unusable_readings(readings.where(batch_filter), jars)
        )

    return run_concurrently(
        spark, {"curves": save_curves, "set aside": quarantine_readings}
    )["curves"]


def incubation_workbook_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
    protocol: str | None = None,
    file_id: int | None = None,
) -> DataFrame:
    """Save mineralization curves for each respiration workbook, or only for `file_id` if set.

    Only rows for the processed files are replaced. `incubation_workbooks` lists every file
    with its path and, if it could not be read, the reason.
    """
    files = delivered_files(spark, input_dir, ["respiration"], loose_files, protocol)
    files = files if file_id is None else files.where(f"file_id = {file_id:d}")
    rows, unreadable = workbook_layouts.scan_respiration(files)
    manifest = files.select("file_id", "file_path").join(
        unreadable.select("file_id", "reason"), "file_id", "left"
    )

    output = OutputFolder(spark, output_dir)
    keys = files.select("file_id")
    partitioning = partition_by_id_range(keys, "file_id")
    curves = output.table("incubation_workbook_summary", partitioning)
    run_concurrently(
        spark,
        {
            "curves": lambda: curves.replace_keys(
                keys, workbook_layouts.workbook_curves(rows)
            ),
            "files": lambda: output.table(
                "incubation_workbooks", partitioning
            ).replace_keys(keys, manifest),
        },
    )
    return curves.read()


def incubation_layout_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
    layouts: str | None = None,
    file_id: int | None = None,
) -> DataFrame:
    """Save curves from respiration workbooks of any protocol, inferring each file's layout from its contents.

    The layouts are also saved and exported to `intake_layouts_csv`. To override them, edit that CSV file and pass
    it as `layouts`. Only rows for the processed files (limited to `file_id` if set) are replaced. Unreadable
    files are recorded in `intake_problems`. Returns a report with one row per saved file.
    """
    files = delivered_files(spark, input_dir, ["respiration"], loose_files)
    files = files if file_id is None else files.where(f"file_id = {file_id:d}")
    sheets = workbook_layouts.JAR_SHEET, workbook_layouts.CO2_SHEET
    rows, unreadable = scan_workbooks(files, sheets, booleans=False)
    file_layouts = found_layouts.find_layouts(
        anti_join(files, unreadable, ["file_id"], match_nulls=False), rows
    )
    if layouts:
        overrides = scan_csv(
            spark, layouts, {"file_path": "string", **found_layouts.LAYOUT}
        )
        file_layouts = found_layouts.override_layouts(file_layouts, overrides)
    file_layouts, output, keys = (
        materialize(file_layouts),
        OutputFolder(spark, output_dir),
        files.select("file_id"),
    )
    partitioning = partition_by_id_range(keys, "file_id")

    def save(name: str, df: DataFrame) -> DataFrame:
        table = output.table(name, partitioning)
        table.replace_keys(keys, df)
        return table.read()

    def save_layouts() -> DataFrame:
        write_csv(
            all_layouts := save("intake_layouts", file_layouts),
            f"{output.path}/intake_layouts_csv",
        )
        return all_layouts

    steps = {
        "curves": lambda: save(
            "intake_curves", found_layouts.build_curves_from_layouts(rows, file_layouts)
        ),
        "layouts": save_layouts,
        "problems": lambda: save("intake_problems", unreadable),
    }
    results = run_concurrently(spark, steps)
    return found_layouts.build_intake_report(results["layouts"], results["curves"])


def mineralization_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the carbon respired between readings: per jar, per gram of soil and per gram of soil carbon.

    Readings without a numeric day or a registered jar are quarantined in `unusable_readings`.
    """
    lab = Lab(spark, input_dir)
    output = OutputFolder(spark, output_dir)

    def save_rates() -> DataFrame:
        rates = incubation.build_jar_series(load_incubation(lab))
        return output.save(
            "mineralization_rates",
            rates.select(*_JAR_DAY, "co2_ml", *incubation.CUMULATIVE.values()),
        )

    def quarantine_readings() -> DataFrame:
        jars = lab.checked("jars")
        table = output.table(
            "unusable_readings", partition_by_id_range(jars, "batch_id")
        )
        return table.overwrite(unusable_readings(lab.checked("co2_readings"), jars))

    return run_concurrently(
        spark, {"rates": save_rates, "set aside": quarantine_readings}
    )["rates"]


def cumulative_mineralization(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the running total of respired carbon per jar, for time series of any length."""
    totals = incubation.build_jar_series(load_incubation(Lab(spark, input_dir)))
    return totals.select(*_JAR_DAY, *incubation.CUMULATIVE)


def reading_store_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: str = "2023-01-01",
) -> DataFrame:
    """Upsert readings entered on or after `since` into a table of the latest reading per jar and day.

    The first run initializes the table from earlier entries. It is partitioned by batch id range, so
    `SavedTable.read(near=batches)` scans only those batches' files. Readings without a jar or a
    numeric day are quarantined in `invalid_readings`.
    """
    readings = Lab(spark, input_dir).checked("co2_readings")
    output = OutputFolder(spark, output_dir)
    store = output.table("reading_store", partition_by_id_range(readings, "batch_id"))
    before_cutoff = f"entered_at < TIMESTAMP_NTZ '{datetime.fromisoformat(since)}'"

    def merge_loads() -> None:
        if not store.exists():
            merge_readings(
                store, readings.where(before_cutoff), f"entered before {since}"
            )
        merge_readings(
            store, readings.where(f"NOT {before_cutoff}"), f"entered since {since}"
        )

    def quarantine_readings() -> None:
        output.save("invalid_readings", invalid_readings(readings))

    run_concurrently(spark, {"merge": merge_loads, "set aside": quarantine_readings})
    return store.read()


def merge_readings(
    store: SavedTable, readings: DataFrame, load: str | None = None
) -> None:
    """Upsert one load, keeping the highest reading id per jar and day. Idempotent and order-independent."""
    valid_readings = filter_valid_readings(readings)
    if not store.exists():
        store.overwrite(get_latest_cells(valid_readings), load)
        return
    # A correction may have a different batch_id from the row it replaces, so rewrite both batches.
    source_keys = valid_readings.select("jar_id", "batch_id").distinct()
    target_keys = semi_join(
        store.read().select("jar_id", "batch_id").distinct(),
        source_keys,
        ["jar_id"],
        match_nulls=False,
    )
    store.update(
        source_keys.union(target_keys),
        lambda df: get_latest_cells(df.unionByName(valid_readings)),
        load,
    )


def incubation_error_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the time series and error bars for the incubation plots."""
    return kinetics.incubation_error_bars(build_curves(Lab(spark, input_dir)))


def incubation_common_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interpolate every curve to days 3, 7, 14 and 28, so batches measured on different days are comparable."""
    return kinetics.incubation_common_days(build_curves(Lab(spark, input_dir)))


def respiration_peak_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each jar's peak daily rate, the day of the peak, and the day it reached half its total emission."""
    return kinetics.respiration_peak_rates(load_incubation(Lab(spark, input_dir)))


def first_order_decay_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each sample's mineralizable carbon and first-order decay rate."""
    return kinetics.first_order_decay_fit(build_curves(Lab(spark, input_dir)))


def two_pool_decay_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit fast and slow carbon pools to each sufficiently long curve, and flag whether two pools are justified."""
    return kinetics.two_pool_decay_fit(build_curves(Lab(spark, input_dir)))
