import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest

from loamlab.llm import queries
from loamlab.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    load_reference_tokenizer,
    read_stored_rows,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_pack_bins(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            for length in pair:
                current_bin.append(length)
                unpacked.remove(length)
        yield sorted(current_bin)


def pack_and_expand_bins(lengths, capacity):
    runs = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, repeats in runs for _ in range(repeats)
    ]


def reference_pieces(docs, tokenizer_path, capacity):
    encode = load_reference_tokenizer(tokenizer_path)
    for doc_id, text in docs:
        token_ids = np.array([*encode(text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, token_ids[start:end].tobytes()


def get_sequence_piece_lengths(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return [
        sorted(length for _, length in sequences[sequence_id])
        for sequence_id in sorted(sequences)
    ]


def test_replaces_smallest_piece_with_better_fitting_pair():
    assert pack_and_expand_bins([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@pytest.mark.parametrize("capacity", [1, 7, 20, 100])
def test_histogram_packing_matches_reference(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        length_pool = rng.choices(range(1, capacity + 1), k=rng.randrange(1, 30))
        lengths = rng.choices(length_pool, k=rng.randrange(1, 70))
        assert pack_and_expand_bins(lengths, capacity) == list(
            reference_pack_bins(lengths, capacity)
        )


def test_run_count_is_bounded_for_large_histogram():
    histogram = np.random.default_rng(0).integers(10**9, size=2049) * (
        np.arange(2049) > 0
    )
    runs = list(best_two_fit(histogram))
    assert (
        len(runs) < 3 * 2048
        and sum(pattern.total() * repeats for pattern, repeats in runs)
        == histogram.sum()
    )


def test_spark_packing_matches_plan_regardless_of_partitioning(spark):
    lengths = [*random.Random(1).choices(range(1, 51), k=100), *[17] * 200]
    pieces_df = table(
        spark,
        PIECES_SCHEMA,
        *[(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    )
    packed_rows = pack_pieces(pieces_df, capacity=50).collect()
    assert get_sequence_piece_lengths(packed_rows, 50) == pack_and_expand_bins(
        lengths, 50
    )
    assert_same_rows(pack_pieces(pieces_df.repartition(5), capacity=50), packed_rows)


def test_splits_packs_and_assembles_edge_case_rows(odd_docs, byte_tokenizer):
    pieces_df = tokenize_and_split(
        with_conflicting_columns(odd_docs, "ids", "length"),
        byte_tokenizer,
        capacity=512,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "rank", "stripe", "first_rank"),
        capacity=512,
    )
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], reference_pieces(EDGE_CASE_ROWS, byte_tokenizer, 512)
    )
    get_sequence_piece_lengths(rows, 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in rows)


def test_job_packs_with_minimal_padding(spark, data_dir, byte_tokenizer):
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    rows = queries.packed_sequences(spark, data_dir).collect()
    expected = [
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in reference_pieces(docs, byte_tokenizer, 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        len(get_sequence_piece_lengths(rows, 2048))
        < 1.003 * sum(row.length for row in rows) / 2048 + 1
    )


def test_empty_table(no_docs, byte_tokenizer):
    assert pack_pieces(tokenize_and_split(no_docs, byte_tokenizer)).collect() == []


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    packed_df = pack_pieces(
        table(spark, PIECES_SCHEMA, (1, 0, 11), (2, 0, 0), (3, 0, None), (4, None, 10)),
        capacity=10,
    )
    expected = [(1, None, None), (2, None, None), (3, None, None), (4, 0, 0)]
    assert_same_rows(packed_df.select("doc_id", "sequence_id", "offset"), expected)
