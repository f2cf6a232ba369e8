"""Near-duplicate document clustering with SuperMinHash signatures, LSH banding, exact verification and union-find.

The result is the same as verifying every pair in every bucket, without materialising all pairs:

1. Group documents with identical shingle sets, and assign only the first of each group to buckets.
2. Verify each bucket member against the most central one (the hub), which links most near duplicates in linear time.
3. If a bucket still spans several components, verify the members outside its largest component against all the
   others. This runs in tiles of bounded size, which emit only edges that connect two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlab.llm.arrays import is_jaccard_similar
from loamlab.llm.ragged import Ragged
from loamlab.llm.sieve import bloom_filter_join
from loamlab.llm.steps import threshold_to_fraction, checkpoint_result, checkpoint_step
from loamlab.llm.superminhash import (
    band_hashes,
    choose_rows_per_band,
    compute_signatures,
)
from loamlab.llm.tasks import (
    Batches,
    Columns,
    add_text_features,
    select_id_and_text,
    group_batches_by_key,
    map_partitions,
)
from loamlab.llm.words import WordSpans, min_overlap, set_digests, shingles
from loamlab.operators.aggregates import summarise
from loamlab.operators.components import connected_components
from loamlab.operators.joins import join_skewed_left

TILE_DOCUMENTS = 128
_SHINGLES_PER_DOCUMENT = 2048
_DIGEST = ["digest_high", "digest_low"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in its connected component) and `kept` for each row.

    Documents are linked when the Jaccard similarity of their shingle sets is at least `threshold`. Words are split on
    ASCII whitespace, with A to Z lower-cased, and a text with fewer than `shingle_words` words is a single shingle.
    Every edge is verified on the full sets of 64-bit shingle hashes. Bands are sized so that the false negative rate
    is below `miss_rate` for pairs exactly at the threshold, and far lower for more similar pairs.

    Rows with a null text, no words or a null id are never linked and always kept; a null id gets a null component.
    Rows that share an id are treated as one document, linked through any of their texts. Other columns are ignored,
    and empty input returns no rows. `tile_documents` bounds the work per tile and does not affect the result.
    """
    settings = (
        shingle_words,
        threshold_to_fraction(threshold),
        choose_rows_per_band(threshold, miss_rate),
        tile_documents,
    )
    return checkpoint_result(
        docs.sparkSession, lambda: _group(select_id_and_text(docs), *settings)
    )


def remove_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the row with the lowest id from each `near_duplicate_groups` component, unchanged.

    Ties on id are broken by the lowest text hash. All rows with a null id are kept.
    """
    duplicate_ids = checkpoint_step(
        near_duplicate_groups(docs, **settings)
        .where("NOT kept")
        .select("doc_id")
        .distinct()
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    retained = keyed_docs.where("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "anti"
    )
    ranked = retained.withColumn(
        "place", F.row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
    )
    return ranked.where("place = 1").select("row.*").union(docs.where("doc_id IS NULL"))


def _group(
    texts: DataFrame,
    shingle_words: int,
    share: Fraction,
    rows: int,
    tile_documents: int,
) -> DataFrame:
    signatures = checkpoint_step(_compute_signatures(texts, shingle_words, rows))
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_groups = checkpoint_step(_group_exact_duplicates(eligible))
    members = _find_shared_buckets(exact_groups)
    shingle_sets = checkpoint_step(
        _shingle_sets(texts, members.select("doc_id").distinct(), shingle_words)
    )

    representatives = exact_groups.where("copies > 1").select(
        *_DIGEST, F.col("doc_id").alias("hub")
    )
    exact_dups = join_skewed_left(
        eligible.select(*_DIGEST, "doc_id"), representatives, _DIGEST
    )
    edges = exact_dups.select("doc_id", "hub").union(
        _find_hub_edges(members, shingle_sets, share)
    )
    components = connected_components(edges, "doc_id", "hub")
    tiles = _tile_buckets(
        _prune_large_buckets(
            members.where("n_members > 2"), shingle_sets, share, tile_documents
        ),
        components,
        tile_documents,
    )
    tile_edges = checkpoint_step(
        _links_in_tiles(tiles.join(shingle_sets, "doc_id"), share)
    )
    if not tile_edges.isEmpty():
        components = _merge_components(
            components, connected_components(tile_edges, "one", "other")
        )
    labelled = _assign_component_ids(
        signatures.select("doc_id", "n_shingles"), components
    )
    return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    return shingles(WordSpans.spaced(texts).hashes(), shingle_words).as_sets()


def _compute_signatures(texts: DataFrame, shingle_words: int, rows: int) -> DataFrame:
    def extract_features(text_batch: pa.Array) -> Columns:
        sets = _hash_shingles(text_batch, shingle_words)
        return set_digests(sets) | {
            "n_shingles": sets.sizes,
            "buckets": band_hashes(compute_signatures(sets), rows).to_lists(),
        }

    feature_schema = (
        "n_shingles long, digest_high long, digest_low long, buckets array<long>"
    )
    return add_text_features(texts, extract_features, feature_schema, keep_text=False)


def _shingle_sets(texts: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """Recompute the full shingle sets for `ids`. They are larger than the texts, so storing them all is too costly."""

    def hash_batch(text_batch: pa.Array) -> Columns:
        sets = _hash_shingles(text_batch, shingle_words)
        return {"shingles": Ragged(sets.values.view(np.int64), sets.bounds).to_lists()}

    return add_text_features(
        bloom_filter_join(texts, ids, "doc_id").distinct(),
        hash_batch,
        "shingles array<long>",
        keep_text=False,
    )


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    return signatures.groupBy(*_DIGEST, "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )


def _find_shared_buckets(pools: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents. `company` is the total size of a document's buckets."""
    members = pools.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    bucket_sizes = checkpoint_step(
        summarise(members, ["bucket"], n_members="count(*)").where("n_members > 1")
    )
    centrality = F.sum("n_members").over(Window.partitionBy("doc_id"))
    return checkpoint_step(
        join_skewed_left(members, bucket_sizes, ["bucket"]).withColumn(
            "company", centrality
        )
    )


def _find_hub_edges(
    members: DataFrame, shingle_sets: DataFrame, share: Fraction
) -> DataFrame:
    """Return verified edges between each bucket's members and its hub.

    The hub is the member with the highest `company`, usually the original that the others were derived from.
    """
    hubs = checkpoint_step(
        summarise(members, ["bucket"], hub="max_by(doc_id, (company, doc_id))")
    )
    pairs = (
        join_skewed_left(members, hubs, ["bucket"])
        .where("doc_id != hub")
        .select("doc_id", "hub")
        .distinct()
    )
    pair_shingles = join_skewed_left(
        pairs, shingle_sets.toDF("hub", "one"), ["hub"]
    ).join(shingle_sets.toDF("doc_id", "other"), "doc_id")
    return pair_shingles.where(
        is_jaccard_similar(F.col("one"), F.col("other"), share)
    ).select("doc_id", "hub")


def _prune_large_buckets(
    members: DataFrame, shingle_sets: DataFrame, share: Fraction, tile_documents: int
) -> DataFrame:
    """Prune large buckets caused by shared boilerplate, without losing any edges.

    A document cannot match another member of a large bucket if too many of its shingles occur in no other such member.
    """
    in_large_bucket = F.col("n_members") > tile_documents
    if members.where(in_large_bucket).isEmpty():
        return members
    member_sets = shingle_sets.join(
        members.where(in_large_bucket).select("doc_id").distinct(), "doc_id"
    )
    exploded = member_sets.select(
        "doc_id",
        F.size("shingles").alias("n_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_counts = summarise(
        exploded,
        ["shingle"],
        n="count(*)",
        doc_id="min(doc_id)",
        n_shingles="min(n_shingles)",
    )
    unique_counts = (
        shingle_counts.where("n = 1").groupBy("doc_id", "n_shingles").count()
    )
    prunable = unique_counts.where(
        f"(n_shingles - count) * {share.denominator} < n_shingles * {share.numerator}L"
    )
    # Unique shingles are counted per id, so ids with multiple texts cannot be pruned safely.
    single_text_ids = (
        member_sets.groupBy("doc_id").count().where("count = 1").select("doc_id")
    )
    prunable = checkpoint_step(
        prunable.join(single_text_ids, "doc_id").select(
            "doc_id", F.lit(True).alias("is_loner")
        )
    )
    return (
        members.join(prunable, "doc_id", "left")
        .where(~in_large_bucket | F.col("is_loner").isNull())
        .drop("is_loner")
    )


def _assign_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _tile_buckets(
    members: DataFrame, components: DataFrame, tile_documents: int
) -> DataFrame:
    """Partition each bucket that spans multiple components into a grid of tiles.

    Members outside the largest component are hashed to rows as probes, and all members to columns as targets.
    """
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    labelled = checkpoint_step(
        _assign_component_ids(members, components).select(
            "bucket", "doc_id", "component_id", weight.alias("weight")
        )
    )
    component_weights = labelled.groupBy("bucket", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("bucket").agg(
        F.max_by("component_id", "weight").alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_documents).alias("n_rows"),
        F.ceil(F.sum("weight") / tile_documents).alias("n_columns"),
    )
    assigned = join_skewed_left(
        labelled, checkpoint_step(grids.where("n_rows > 0")), ["bucket"]
    ).selectExpr(
        "*",
        "IF(component_id = largest, NULL, pmod(xxhash64(doc_id), n_rows)) AS own_row",
        "pmod(xxhash64(doc_id), n_columns) AS own_column",
    )
    column_cells = "sequence(own_column, n_rows * n_columns - 1, n_columns)"
    row_cells = "coalesce(sequence(own_row * n_columns, (own_row + 1) * n_columns - 1), array())"
    return assigned.withColumn(
        "cell", F.expr(f"explode(array_union({column_cells}, {row_cells}))")
    ).selectExpr(
        "xxhash64(bucket, cell) AS tile",
        "doc_id",
        "component_id",
        "cell DIV n_columns <=> own_row AS is_probe",
        "cell % n_columns = own_column AS is_target",
    )


def _links_in_tiles(tiles: DataFrame, share: Fraction) -> DataFrame:
    def verify_tiles(batches: Batches) -> Iterator[Columns]:
        for tile in group_batches_by_key(batches, "tile"):
            if edges := list(
                _find_spanning_edges(pa.concat_batches(list(tile)), share)
            ):
                yield dict(zip(("one", "other"), zip(*edges, strict=True), strict=True))

    return map_partitions(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        verify_tiles,
        "one long, other long",
    )


def _find_spanning_edges(
    tile: pa.RecordBatch, share: Fraction
) -> Iterator[tuple[int, int]]:
    """Verify a tile's probes against its targets and yield edges that merge components, skipping connected pairs."""
    vocabulary, shingle_ids = np.unique(
        tile["shingles"].flatten().to_numpy(), return_inverse=True
    )
    sets = Ragged.of_sizes(shingle_ids, tile["shingles"].value_lengths().to_numpy())
    component_ids, is_probe, is_target = (
        np.array(tile[name]) for name in ("component_id", "is_probe", "is_target")
    )
    sizes = sets.sizes
    in_probe = np.zeros(len(vocabulary), bool)
    min_shared = min_overlap(sizes, share)
    max_shared = sets.count(np.bincount(shingle_ids)[shingle_ids] > 1)
    for probe in np.flatnonzero(is_probe & (max_shared >= min_shared)):
        targets = np.flatnonzero(
            is_target
            & (component_ids != component_ids[probe])
            & (max_shared >= min_shared[probe])
            & (min_shared <= max_shared[probe])
        )
        target_sets = sets.take(targets)
        in_probe[sets.row(probe)] = True
        n_shared = target_sets.count(in_probe[target_sets.values])
        in_probe[sets.row(probe)] = False
        matches = targets[
            n_shared >= min_overlap(sizes[probe] + sizes[targets] - n_shared, share)
        ]
        for matched_component in np.unique(component_ids[matches]).tolist():
            yield int(component_ids[probe]), matched_component
            component_ids[component_ids == matched_component] = component_ids[probe]


def _merge_components(components: DataFrame, merged_roots: DataFrame) -> DataFrame:
    """Reassign each node to the root of its merged component."""
    joined = join_skewed_left(
        components, merged_roots.toDF("root", "new_root"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )
