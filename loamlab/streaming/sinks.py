"""Exactly-once streaming writes to saved tables.

After a restart, Spark may replay its last micro-batch. Every write therefore uses the
micro-batch's name as its load id, and is skipped if the table has already committed that id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loamlab.operators.joins import semi_join
from loamlab.session import materialize, scratch_scope, create_local_df
from loamlab.sources.tables import OutputFolder, SavedTable


def run_stream(
    stream_df: DataFrame,
    output: OutputFolder,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    follow: bool,
) -> DataFrame:
    """Call `process_batch(batch_df, load_id)` for each micro-batch, and return the table `name` that it maintains.

    The query stops once all available input is processed; with `follow` it runs indefinitely. Either
    way it resumes from the checkpoint stored next to the table.
    """

    def run_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, f"micro-batch {batch_id}")

    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_micro_batch)
        .option("checkpointLocation", f"{output.path}/{name}_checkpoint")
        .trigger(
            **({"processingTime": "1 minute"} if follow else {"availableNow": True})
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output.table(name).exists():
        process_batch(
            create_local_df(output.spark, [], stream_df.schema), "no input yet"
        )
    return output.table(name).read()


def append_idempotent(table: SavedTable, df: DataFrame, load_id: str) -> None:
    """Append a micro-batch to a table, unless an earlier attempt already committed it."""
    if table.last_load() != load_id:
        table.append(df, load_id)


def recompute_groups(
    target: SavedTable,
    source: SavedTable,
    batch_df: DataFrame,
    group_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    load_id: str,
) -> None:
    """Recompute the groups affected by `batch_df` from `source`, which must already reflect that batch.

    Lab results may be corrected or completed years later, so no watermark could safely evict them
    from a state store. They are kept in a table instead, and only the affected partitions are
    read. `transform` is the batch job's calculation, so arrival order cannot affect the result.
    """
    if not target.exists():
        target.overwrite(transform(source.read()), load_id)
    elif target.last_load() != load_id:
        keys_df = materialize(batch_df.select(*group_cols).distinct())
        target.replace_keys(
            keys_df,
            transform(semi_join(source.read(near=keys_df), keys_df, group_cols)),
            load_id,
        )
