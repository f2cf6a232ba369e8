"""Store a corpus as binary files of token ids, with random access to any token without decoding its neighbours.

Tasks write the files (see `addressable_codes`) directly to shared storage, using unique names for each attempt. Spark
then commits a manifest of the successful attempts. Readers rely on the manifest, so a lost executor can leave an
orphaned file but never causes missing or duplicate data.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamlab.llm.addressable_codes import TokenFile, encode_file
from loamlab.llm.ragged import Ragged, batch_slices
from loamlab.llm.steps import checkpoint_step
from loamlab.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    group_batches_by_key,
    map_partitions,
)
from loamlab.llm.tokens import BroadcastTokenizer
from loamlab.session import get_shuffle_partitions
from loamlab.sources.folders import Folder

FILE_TOKENS = 1 << 22
_TOKENS_PER_BATCH = 1 << 20
_POSITIONS_PER_CELL = 1 << 20
_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write each document's token ids and `end_id` to a new store in ascending `doc_id` order; return the manifest.

    `folder` is a path or URI shared by all executors. A file is closed once it reaches `file_tokens` tokens, and
    documents never span files. The manifest lists each `file` with `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens`
    and `start`, the corpus offset of its first token. An existing store is never overwritten.

    A null or empty text is encoded as `end_id` alone. Every row is written: null ids sort first, and duplicate ids are
    ordered by text hash. Empty input produces a store with no token files.
    """
    spark = docs.sparkSession
    tokenizer, folder = BroadcastTokenizer(
        spark, tokenizer_path, end_id
    ), _to_absolute_uri(folder)
    if Folder(spark, folder).has("manifest"):
        raise FileExistsError(f"{folder} already holds a token store.")

    def write_partition(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for doc_ids, tokens in _split_into_files(
            tokenizer.encode(batches), file_tokens
        ):
            yield {
                "file": [_write_file(folder, doc_ids, tokens)],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_docs": [len(doc_ids)],
                "n_tokens": [len(tokens.values)],
                "start": [offset],
            }
            offset += len(tokens.values)

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = checkpoint_step(
        map_partitions(sorted_docs, write_partition, _MANIFEST_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )
    # One row per task, regardless of the number of documents.
    task_totals = files.groupBy("task").agg(F.sum("n_tokens").alias("own"))
    task_offsets = task_totals.select(
        "task",
        (F.sum("own").over(Window.orderBy("task")) - F.col("own")).alias("before"),
    )
    manifest = files.join(F.broadcast(task_offsets), "task").withColumn(
        "start", F.expr("before + start")
    )
    manifest.drop("task", "before").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's file manifest. See `write_token_store` for the columns."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{_to_absolute_uri(folder)}/manifest"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and `ids` (little-endian uint32)."""
    folder = _to_absolute_uri(folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = open_token_file(f"{folder}/{entry['file']}")
            tokens = file.documents()
            starts = entry["start"] + tokens.bounds
            sizes = tokens.sizes
            ids = tokens.to_binary()
            for rows in batch_slices(sizes, _TOKENS_PER_BATCH):
                yield {
                    "doc_id": file.doc_ids[rows],
                    "start": starts[rows],
                    "n_tokens": sizes[rows],
                    "ids": ids[rows],
                }

    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return map_partitions(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the `token_id` at each distinct corpus `position`. Null and out-of-range positions are dropped."""
    folder = _to_absolute_uri(folder)

    def read_token_ids(batches: Batches) -> Iterator[Columns]:
        for group in group_batches_by_key(batches, "start"):
            file = None
            for batch in group:
                file = file or open_token_file(f"{folder}/{batch['file'][0]}")
                offsets = batch["position"].to_numpy() - batch["start"].to_numpy()
                yield {"position": batch["position"], "token_id": file.ids_at(offsets)}

    bins_sql = f"explode(sequence(start DIV {_POSITIONS_PER_CELL}, (start + n_tokens - 1) DIV {_POSITIONS_PER_CELL}))"
    files = read_manifest(positions.sparkSession, folder).withColumn(
        "cell", F.expr(bins_sql)
    )
    distinct_positions = positions.selectExpr("bigint(position) AS position").distinct()
    matched_df = distinct_positions.withColumn(
        "cell", F.expr(f"position DIV {_POSITIONS_PER_CELL}")
    ).join(files, "cell")
    matched_df = matched_df.where(
        "position >= start AND position < start + n_tokens"
    ).select("file", "start", "position")
    positions_by_file = matched_df.repartition("start").sortWithinPartitions("start")
    return map_partitions(
        positions_by_file, read_token_ids, "position long, token_id long"
    )


def open_token_file(uri: str) -> TokenFile:
    """Open a token file for a data loader. Locally mounted files are memory-mapped; others are read into memory."""
    filesystem, path = _resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return TokenFile(source.read_buffer())


def _to_absolute_uri(path: str) -> str:
    return path.rstrip("/") if ":/" in path else f"file://{os.path.abspath(path)}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path. As in Spark, spaces and percent signs in `file:` URIs are taken literally."""
    uri = _to_absolute_uri(uri)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _split_into_files(
    encoded: Iterable[tuple[pa.RecordBatch, Ragged]], file_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    buffer: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def flush() -> tuple[pa.Array, Ragged]:
        doc_ids, ids, sizes = zip(*buffer, strict=True)
        buffer.clear()
        return pa.concat_arrays(doc_ids), Ragged.of_sizes(
            np.concatenate(ids), np.concatenate(sizes)
        )

    for batch, tokens in encoded:
        for rows in batch_slices(tokens.sizes, file_tokens):
            ids = tokens.values[tokens.bounds[rows.start] : tokens.bounds[rows.stop]]
            buffer.append((batch["doc_id"][rows], ids, tokens.sizes[rows]))
            if sum(len(chunk) for _, chunk, _ in buffer) >= file_tokens:
                yield flush()
    if buffer:
        yield flush()


def _write_file(folder: str, doc_ids: pa.Array, tokens: Ragged) -> str:
    filename = f"tokens-{doc_ids[0].as_py() or 0:020d}-{uuid.uuid4().hex}.dac"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{filename}") as stream:
        for chunk in encode_file(doc_ids, tokens):
            stream.write(chunk)
    return filename
