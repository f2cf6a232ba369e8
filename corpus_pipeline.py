"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory, which contains the `labels`
and `benchmark` tables. All stages except the last preserve their input columns. See the underlying operators for how
null, empty and duplicate rows are handled; none of these fails a stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlab.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from loamlab.llm.queries import PACKED_COLUMNS, document_pieces, read_table
from loamlab.llm.steps import (
    restore_extra_columns,
    checkpoint_result,
    nest_extra_columns,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents predicted to be toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return restore_extra_columns(
        toxicity.score_toxicity(nest_extra_columns(docs), model).where("predicted = 0")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and update `n_chars`. Drop documents that become blank as a result."""
    deduped_df = line_dedup.dedup_lines(nest_extra_columns(docs))
    filtered_df = restore_extra_columns(
        deduped_df.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    )
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity threshold 0.8, five-word shingles)."""
    return near_dedup.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including partial matches left by earlier stages."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token `ids` and sequence position; `packing.assemble_sequences` concatenates them."""
    return packing.pack_pieces(document_pieces(docs)).select(*PACKED_COLUMNS, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first `num_stages` stages. Intermediate tables are deleted once the result is checkpointed."""
    if not num_stages:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    return checkpoint_result(
        spark, lambda: stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir)
    )
