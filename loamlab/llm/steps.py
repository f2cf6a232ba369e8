"""Helpers shared by the corpus operators. All are plain DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamlab.session import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `compute` to shared scratch storage, where it survives executor loss, and read it back.

    Intermediate scratch tables and shuffle files are no longer needed after the write and are cleaned up immediately.
    """
    path = f"{create_scratch_folder(spark)}/rows"
    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            result = compute()
            result.write.parquet(path)
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
    return spark.read.schema(result.schema).parquet(path)


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint an existing DataFrame using `checkpoint_result`."""
    return checkpoint_result(df.sparkSession, lambda: df)


def nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in a struct to avoid collisions with columns an operator adds."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("stowed")
    )


def restore_extra_columns(docs: DataFrame, *added_cols: str | Column) -> DataFrame:
    """Restore the columns nested by `nest_extra_columns`, keeping the current `text` and appending `added_cols`."""
    return docs.withColumn(
        "stowed", F.col("stowed").withField("text", F.col("text"))
    ).select("stowed.*", *added_cols)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so floating-point rounding cannot affect which pairs match."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}.")
    return Fraction(threshold).limit_denominator(10_000)


def number_rows(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each `key`, in a pseudorandom order determined by `id_cols`.

    `key` must be non-null and have bounded cardinality, because its counts are broadcast. The n rows for each key are
    hashed into sqrt(n) buckets, which keeps both the bucket size and the number of buckets small.
    """
    bucket_counts = df.groupBy(key).agg(F.ceil(F.sqrt(F.count("*"))).alias("stripes"))
    rows = df.select(
        key, F.struct(*id_cols).alias("identity"), F.struct("*").alias("row")
    )
    bucketed = rows.join(F.broadcast(bucket_counts), key).withColumn(
        "stripe", F.pmod(F.xxhash64("identity"), "stripes")
    )
    bucket_sizes = bucketed.groupBy(key, "stripe").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy(key).orderBy("stripe")
    ) - F.col("count")
    with_offsets = bucketed.join(
        bucket_sizes.select(key, "stripe", bucket_offset.alias("before")),
        [key, "stripe"],
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "stripe").orderBy("identity")) - 1
    )
    return with_offsets.select(
        "row.*", (F.col("before") + index_in_bucket).alias(output_col)
    )
