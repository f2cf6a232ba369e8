"""Utilities for running NumPy code over DataFrame partitions with bounded memory usage."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamlab.llm.ragged import Ragged, batch_slices, run_starts
from loamlab.session import get_shuffle_partitions

SLICE_BYTES = 1 << 20
PACKED_RECORDS_SCHEMA = "bucket long, records binary"
_ROW_OVERHEAD_BYTES = 256
# Arrow buffers grow by doubling, so this leaves room for a batch's last row within a 4 MB buffer.
_BATCH_BYTES = 3 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]
Made = TypeVar("Made")

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Broadcast `factory` and its closure, and return a getter that tasks call for the cached result.

    Python workers retain broadcast values between tasks, so each worker creates the object once and reuses it.
    """
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> Made:
        if "made" not in broadcast.value:
            broadcast.value["made"] = cloudpickle.loads(broadcast.value["make"])()
        return broadcast.value["made"]

    return get_or_create


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid conflicts with other columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def iter_text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield `(rows, texts)` with about `slice_bytes` of text each. Null texts become empty, and no text is split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in batch_slices(sizes + _ROW_OVERHEAD_BYTES, slice_bytes):
            yield batch[row_slice], _replace_invalid_utf8(
                batch["text"][row_slice].fill_null("").cast(pa.binary())
            )


def _replace_invalid_utf8(texts: pa.BinaryArray) -> pa.StringArray:
    """Decode as UTF-8, using the replacement character for invalid bytes, which Spark allows in strings."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`. It receives a few megabytes of whole rows at a time and yields column dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        # Workers are reused, so release Arrow's unused memory to make it available to NumPy in later tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit. It is not restored, as Spark only reads it at execution time.

    By default a batch holds up to 64 MB, and each running task keeps several copies of it outside the JVM heap.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > _BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def add_text_features(
    df: DataFrame,
    featurize: Callable[[pa.Array], Columns],
    feature_ddl: str,
    *,
    keep_text: bool,
) -> DataFrame:
    """Add the columns in `feature_ddl`, computed from `text` by `featurize`, replacing any with the same names."""
    feature_schema = StructType.fromDDL(feature_ddl)
    df = df.drop(*feature_schema.names).withColumn("text", F.col("text").cast("string"))
    passthrough_cols = [name for name in df.columns if keep_text or name != "text"]
    # Column names with dots or backticks break when passed to Python, so use positional names for all but `text`.
    renamed_df = df.toDF(
        *[name if name == "text" else f"_{i}" for i, name in enumerate(df.columns)]
    )
    passthrough_schema = StructType(
        [field for field in renamed_df.schema if keep_text or field.name != "text"]
    )

    def add_features(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches):
            yield {name: batch[name] for name in passthrough_schema.names} | featurize(
                texts
            )

    return map_partitions(
        renamed_df, add_features, StructType([*passthrough_schema, *feature_schema])
    ).toDF(*passthrough_cols, *feature_schema.names)


def group_batches_by_key(batches: Batches, key: str) -> Iterator[Batches]:
    """Group a partition's batches by the integer column `key`. The partition must be sorted by that column."""

    def split_by_key() -> Batches:
        for batch in batches:
            starts = np.flatnonzero(run_starts(batch[key].to_numpy())).tolist()
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    return (
        group
        for _, group in groupby(split_by_key(), lambda chunk: chunk[key][0].as_py())
    )


def pack_records(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Pack small fixed-width records into one row per bucket, which shuffles much faster than one row per record."""
    order = np.argsort(buckets)
    starts = np.flatnonzero(run_starts(buckets[order]))
    packed = Ragged(records.take(order), np.append(starts, len(order)))
    return {
        "bucket": buckets[order[starts]].astype(np.int64),
        "records": packed.to_binary(),
    }


def repartition_by_bucket(packed_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Assign buckets to partitions round-robin, and sort each partition by bucket, then by `sort_cols`."""
    n_partitions = get_shuffle_partitions(packed_df.sparkSession)
    partitioned_df = packed_df.repartitionById(
        n_partitions, (F.col("bucket") % n_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("bucket", *sort_cols)


def unpack_records(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """Unpack the binary `records` column of all batches into a single array of `dtype`."""
    return np.concatenate(
        [Ragged.from_binary(batch["records"], "u1").values for batch in batches]
    ).view(dtype)
