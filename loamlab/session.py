"""Spark session setup, shared scratch storage and execution helpers."""

from __future__ import annotations

import re
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamlab.sources.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 10
MAX_SUMMARY_ROWS = 10_000
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Result = TypeVar("Result")

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for loamlab jobs. Leave `master` unset under spark-submit."""
    builder = (
        SparkSession.builder.appName("loamlab")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Control soils skew some join keys; splitting the skewed partitions is worth an extra shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Streaming state grows with the number of samples, so store it off-heap.
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE_STORE)
        # Recording a Python call site per expression makes wide tables slow to plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Loads and micro-batches repeat the same large plans, so cache more of their generated classes.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # No job adds classes to its session, so per-session class loaders are unnecessary.
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Adaptive execution regenerates the full plan description after every stage.
        .config("spark.sql.ui.explainMode", "simple")
    )
    if master and master.startswith("local"):
        # Every sort and aggregate allocates and zeroes at least one memory page. Small pages limit a task to 32 GB,
        # so clusters use Spark's default page size.
        builder = builder.config("spark.buffer.pageSize", "4m")
    return (
        (builder.master(master) if master else builder)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder shared by all executors, deleted when the application or enclosing `scratch_scope` exits."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        root = f"file://{tempfile.gettempdir()}"
    folder = TemporaryFolder(spark, root)
    _scoped_temp_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Intended for long-running applications."""
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared scratch storage and read it back using `spark`, or its own session by default.

    The copy survives executor loss and has accurate size statistics, so joins broadcast it only
    if it is actually small.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_unless_scan(df: DataFrame) -> DataFrame:
    """Materialize `df` if its plan has an aggregate, deduplication, join or window. Plain scans are cheap to rerun."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return (
        materialize(df)
        if re.search(r"^[ :+-]*(Aggregate|Deduplicate|Join|Window) ", plan, re.M)
        else df
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of `df` in bytes from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, without triggering a job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_summary(df: DataFrame) -> list[Row]:
    """Collect a small summary to the driver, raising ValueError if it exceeds `MAX_SUMMARY_ROWS`."""
    rows = df.limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ValueError(
            f"Expected a summary of at most {MAX_SUMMARY_ROWS} rows; use fewer groups."
        )
    return rows


def pickle_by_value(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors do not need this package installed.

    The function may use helpers from its own module, but nothing else from the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
