from itertools import combinations

import numpy as np
import pytest

from loamlab.llm import near_dedup, queries, superminhash
from loamlab.llm.near_dedup import near_duplicate_groups, remove_near_duplicates
from loamlab.llm.ragged import Ragged
from loamlab.llm.words import GOLDEN_GAMMA, mix64
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    RandomWordGenerator,
    documents,
    make_shingles,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)

NUM_SLOTS = superminhash.SIGNATURE_SIZE


def brute_force_near_dedup(docs, width, threshold_pct):
    shingle_sets = {
        doc_id: set(map(hash, make_shingles(split_words(text), width)))
        for doc_id, text in docs
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


def signature_without_early_stop(elements):
    signature = [NUM_SLOTS << 40] * NUM_SLOTS
    for element in elements:
        slots = list(range(NUM_SLOTS))
        for rank, random_bits in enumerate(
            mix64(
                element + np.arange(1, NUM_SLOTS + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + (random_bits % 2**24 * (NUM_SLOTS - rank) >> 24)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 40 | random_bits >> 24
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([300, 1, 0, 2, 40, 1500])
    sets = Ragged.of_sizes(
        np.random.default_rng(0).integers(2**64, size=sizes.sum(), dtype=np.uint64),
        sizes,
    )
    expected = [
        signature_without_early_stop(sets.row(row)) for row in range(sets.n_rows)
    ]
    assert superminhash.compute_signatures(sets).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(2**64, size=(600, 90), dtype=np.uint64)
    left, right = (
        Ragged.of_sizes(side.ravel(), np.full(600, 60))
        for side in (elements[:, :60], elements[:, 30:])
    )
    estimates = (
        superminhash.compute_signatures(left) == superminhash.compute_signatures(right)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.004)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / NUM_SLOTS


@pytest.mark.parametrize(
    ("width", "percent", "tile_documents"), [(3, 85, 4), (5, 80, 128)]
)
def test_matches_brute_force(spark, width, percent, tile_documents):
    rng = RandomWordGenerator(3)
    passage = rng.words(120)
    texts = [rng.words(size) for size in (1, 2, 4, 60, 100, 150, 300)]
    for _ in range(300):
        texts.append(rng.edited(rng.choice(texts), rng.randrange(6)))
    texts += [passage + rng.words(rng.randrange(5, 40)) for _ in range(80)]
    docs = list(
        zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts), strict=True)
    )
    settings = {
        "shingle_words": width,
        "threshold": percent / 100,
        "tile_documents": tile_documents,
    }
    assert_same_rows(
        near_duplicate_groups(documents(spark, docs), **settings),
        brute_force_near_dedup(docs, width, percent),
    )


def test_finds_duplicates_in_hot_bucket_caused_by_shared_passage(spark):
    rng = RandomWordGenerator(4)
    passage = rng.words(200, 10**6)
    docs = [
        (doc_id, " ".join(passage + rng.words(22 if doc_id < 300 else 16, 10**9)))
        for doc_id in range(304)
    ]
    expected = brute_force_near_dedup(docs, 3, 85)
    assert [row[2] for row in expected[298:]] == [298, 299, 300, 300, 300, 300]
    groups_df = near_duplicate_groups(
        documents(spark, docs), shingle_words=3, threshold=0.85, tile_documents=64
    )
    assert_same_rows(groups_df, expected)


def test_variants_similar_only_to_original_skip_tiled_comparison(spark, monkeypatch):
    def record_tile_rows(tiles_df, threshold, original_fn=near_dedup._links_in_tiles):
        tile_row_counts.append(tiles_df.count())
        return original_fn(tiles_df, threshold)

    rng, tile_row_counts = RandomWordGenerator(5), []
    original = rng.words(200, 10**6)
    docs = [
        (doc_id, " ".join(original + rng.words(40 * (doc_id != 777), 10**9)))
        for doc_id in range(1500)
    ]
    monkeypatch.setattr(near_dedup, "_links_in_tiles", record_tile_rows)
    assert {
        row.component_id
        for row in near_duplicate_groups(documents(spark, docs)).collect()
    } == {0}
    assert tile_row_counts == [0]


def test_job_matches_brute_force_with_hot_keys(spark, small_data_dir, tiny_crowds):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicates(spark, small_data_dir),
        brute_force_near_dedup(docs, 3, 85),
    )


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "Has no id at all"),
        (9, "shares its id with another text"),
        (10, LONG_TEXT + " and more"),
    ]
    roots = {5: 4, 9: 6, 2**62: 10}
    expected = [
        (
            doc_id,
            len(make_shingles(split_words(text), 5)),
            roots.get(doc_id, doc_id),
            doc_id not in roots,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, rows), "kept", "hub")
        ),
        expected,
    )


def test_keeps_one_row_per_group(odd_docs):
    docs_df = with_conflicting_columns(odd_docs, "kept", "place", "text_hash")
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 6, None, None, -(2**62), 2**62)],
    )


def test_empty_table(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
