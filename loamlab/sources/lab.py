"""Read the laboratory's raw tables from an input folder using their declared schemas."""

from __future__ import annotations

import copy
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlab.operators.columns import derive_columns, null_non_finite, union_with_label
from loamlab.sources.csv_tables import scan_csv
from loamlab.sources.folders import Folder
from loamlab.sources.schemas import (
    HORIZON_LEVELS,
    SATURATION_SHEET,
    SHEET_HEADERS,
    SIDE_SHEETS,
    TABLES,
    Schema,
    to_ddl,
)
from loamlab.sources.workbooks import scan_sheet
from loamlab.study import STANDARD_CONSTANTS, LabConstants

SAMPLE_ID = ["unique_id"]
SAMPLE_LABEL = ["pedon_id", "horizon"]
ASSAY_TABLES = ("cores", "toc", "ph_carbonate", "bulk_cn", "fraction_weights", "hh_raw")


class Lab:
    """A catalog of raw tables and side sheets. NaN and infinite values are read as null.

    Each table is read from `<name>.parquet`, `<name>.csv` or `<name>.xlsx`, which may be a file or
    a folder. Side sheets may be supplied as separate files instead of a combined `side_sheets` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        constants: LabConstants = STANDARD_CONSTANTS,
    ):
        self.spark, self.constants = spark, constants
        self._folder = Folder(spark, input_dir)
        self._tables: dict[str, DataFrame] = {}
        self._opening = {name: threading.Lock() for name in (*TABLES, *SIDE_SHEETS)}

    def as_written(self, name: str) -> DataFrame:
        """Return a table, or a side sheet with its own columns, without validating labels."""
        # List each table's files only once, so that all parts of a job see the same rows.
        with self._opening[name]:
            if name not in self._tables:
                self._tables[name] = (
                    self._open_sheet(name)
                    if name in SIDE_SHEETS
                    else self._open_table(name)
                )
        return self._tables[name]

    def checked(self, name: str) -> DataFrame:
        """Return a table or side sheet with horizons outside its declared levels set to null."""
        return null_invalid_horizons(self.as_written(name), name)

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> Lab:
        """Return a shallow copy with the given tables or side sheets overridden."""
        stale = SIDE_SHEETS if "side_sheets" in overrides else ()
        lab_copy = copy.copy(self)
        lab_copy._tables = {
            name: df for name, df in self._tables.items() if name not in stale
        } | dict(overrides)
        return lab_copy

    def _open_sheet(self, name: str) -> DataFrame:
        return (
            self.as_written("side_sheets")
            .where(f"sheet = '{name}'")
            .selectExpr("entry_id", *SIDE_SHEETS[name])
        )

    def _open_table(self, name: str) -> DataFrame:
        if (table := self._read(name, TABLES[name])) is not None:
            return table
        sheets = {
            sheet: sheet_df
            for sheet in (SIDE_SHEETS if name == "side_sheets" else ())
            if (sheet_df := self._read(sheet, TABLES[name])) is not None
        }
        if not sheets:
            raise FileNotFoundError(
                f"{self._folder.path} holds no {name}.parquet, {name}.csv or {name}.xlsx."
            )
        combined = union_with_label(
            {sheet: df.drop("sheet") for sheet, df in sheets.items()}, "sheet"
        )
        # Generate missing entry IDs in row order.
        return combined.withColumn(
            "entry_id", F.coalesce("entry_id", F.monotonically_increasing_id())
        )

    def _read(self, stem: str, schema: Schema) -> DataFrame | None:
        path = f"{self._folder.path}/{stem}"
        if self._folder.has(f"{stem}.parquet"):
            return null_non_finite(
                self.spark.read.schema(to_ddl(schema)).parquet(f"{path}.parquet")
            )
        if self._folder.has(f"{stem}.csv"):
            return scan_csv(
                self.spark, f"{path}.csv", schema, other_headers=SHEET_HEADERS
            )
        if self._folder.has(f"{stem}.xlsx"):
            sheet = SATURATION_SHEET if stem == "saturation" else 1
            return scan_sheet(
                self.spark, f"{path}.xlsx", schema, sheet, other_headers=SHEET_HEADERS
            )
        return None


def null_invalid_horizons(df: DataFrame, name: str) -> DataFrame:
    """Set invalid horizons to null if the table or sheet `name` declares allowed levels."""
    if name not in HORIZON_LEVELS:
        return df
    return derive_columns(
        df, horizon=f"IF(horizon IN {HORIZON_LEVELS[name]}, horizon, NULL)"
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<name>.parquet` as a stream with validated horizons, ingesting new Parquet files as they arrive."""
    # By default, Spark ignores a new file whose modification time is over a week older than the latest file's.
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path would have to be a folder; a glob pattern matches a single file as well.
    return null_invalid_horizons(
        null_non_finite(reader.parquet(f"{input_dir}/{{{name}.parquet}}")), name
    )
