"""Validate raw CO2 readings and deduplicate them to the latest value per cell (a jar and day pair)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlab import study
from loamlab.functions.parsing import is_unsigned_decimal
from loamlab.operators.aggregates import last_per_key
from loamlab.operators.joins import anti_join, left_join
from loamlab.session import materialize

CELL_KEY = ["jar_id", "days"]


def repair_days(df: DataFrame) -> DataFrame:
    """Correct known data entry errors in `days`."""
    return df.replace(study.DAY_REPAIRS, subset=["days"])


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a jar id and a numeric day header, parsing the header into `days`."""
    valid_readings = readings.where(
        F.isnotnull("jar_id") & is_unsigned_decimal("day_header")
    )
    days_expr = "try_cast(day_header AS double) AS days"
    return repair_days(
        valid_readings.selectExpr(
            "jar_id", days_expr, "reading_id", "batch_id", "co2_ml"
        )
    )


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Return readings that lack a jar id or a numeric day header, each with a `reason`."""
    return readings.withColumn("reason", _invalid_reason()).where("reason IS NOT NULL")


def unusable_readings(readings: DataFrame, jars: DataFrame) -> DataFrame:
    """Return readings that are invalid or reference an unregistered jar, each with a `reason`.

    Orphan jar ids are materialized first. There are usually few enough to broadcast, which avoids
    shuffling the readings.
    """
    jar_ids = readings.select("jar_id").where("jar_id IS NOT NULL").distinct()
    orphans = materialize(anti_join(jar_ids, jars, ["jar_id"], match_nulls=False))
    joined = left_join(
        readings,
        orphans.withColumn("reason", F.lit("unregistered jar")),
        ["jar_id"],
        match_nulls=False,
    )
    return joined.withColumn("reason", F.coalesce(_invalid_reason(), "reason")).where(
        "reason IS NOT NULL"
    )


def get_latest_cells(valid_readings: DataFrame) -> DataFrame:
    """Return the latest reading for each cell. Nulls are kept, since entering a null is how a value is cleared."""
    return last_per_key(valid_readings, CELL_KEY, ["reading_id"])


def _invalid_reason() -> Column:
    return F.when(
        is_unsigned_decimal("day_header"), F.when(F.isnull("jar_id"), "no jar")
    ).otherwise("no numeric day")
