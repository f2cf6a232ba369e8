"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlab.llm import (
    chat,
    decontamination,
    language,
    line_dedup,
    merkle,
    near_dedup,
    packing,
    sharding,
    token_store,
    toxicity,
)
from loamlab.session import create_scratch_folder

PACKED_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table: `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into checksummed pieces of at most 2048 byte-level BPE ids. Each document ends with id 0."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences of at most 2048 tokens and return each piece's position."""
    pieces = document_pieces(read_table(spark, input_dir, "documents"), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids")).select(*PACKED_COLUMNS)


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, clustered by length, line length and non-ASCII ratio."""
    docs = read_table(spark, input_dir, "documents").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    doc_stats = docs.selectExpr(
        "doc_id",
        "bigint(octet_length(text)) + 1 AS size",
        "crc32(text) AS text_crc32",
        "xxhash64(text) AS text_hash",
        "ln(size) AS log_size",
        r"ln(size / (regexp_count(text, '\n') + 1)) AS log_line_size",
        "size / (length(text) + 1) AS bytes_per_char",
    )
    dimensions = ["log_size", "log_line_size", "bytes_per_char"]
    return sharding.assign_shards(
        doc_stats, dimensions, shards=16, group="text_hash"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def stored_token_ids(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to a new token store, then read back each document's offset, token count and checksum."""
    store_path = store_dir or create_scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    token_store.write_token_store(
        read_table(spark, input_dir, "documents"), store_path, tokenizer_path, end_id=1
    )
    stored_tokens = token_store.read_token_store(spark, store_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents with at least 80% of the five-word shingles of a benchmark item or passage, and report the match."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_table(spark, input_dir, "benchmark")
    ).drop("text")


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove document lines that have a Jaccard similarity of at least 0.8 with an earlier line."""
    return line_dedup.dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, input_dir, "documents")
    return near_dedup.near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to `fold`, based on a checksum of `doc_id`. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are `held_out` from training to measure accuracy."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", in_fold(0, 5).alias("held_out"), "text", "lang"
    )
    profiles = language.train_language_profiles(docs.where("NOT held_out"))
    return language.identify_languages(docs.drop("lang"), profiles, keep_text=False)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the documents are `held_out` from training to measure accuracy."""
    held_out = in_fold(2, 4)
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    model = toxicity.train_toxicity(
        docs, read_table(spark, input_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model, keep_text=False)


def formatted_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans on which the loss is computed."""
    return chat.format_conversations(read_table(spark, input_dir, "conversations"))


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash."""
    docs = read_table(spark, input_dir, "documents")
    return merkle.fingerprint_documents(docs).select("doc_id", "fingerprint", "tree")


JOBS = (
    benchmark_leaks,
    deduplicated_lines,
    near_duplicates,
    toxicity_scores,
    document_languages,
    document_fingerprints,
    formatted_conversations,
    document_shards,
    packed_sequences,
    stored_token_ids,
)
