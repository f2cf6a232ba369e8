import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from loamlab.llm import queries
from loamlab.llm.addressable_codes import TokenFile, encode_file
from loamlab.llm.ragged import Ragged
from loamlab.llm.token_store import (
    open_token_file,
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    load_reference_tokenizer,
    read_stored_rows,
    with_conflicting_columns,
)


def encode_token_file(ids):
    return b"".join(
        encode_file(
            pa.array([7]), Ragged.of_sizes(ids.astype(np.uint32), np.array([len(ids)]))
        )
    )


@pytest.mark.parametrize("count", [1, 2, 63, 64, 511, 512, 513, 5001])
@pytest.mark.parametrize("most_bits", [0, 8, 9, 12, 16, 17, 32])
def test_token_file_supports_full_decode_and_random_access(count, most_bits):
    rng = np.random.default_rng(count)
    ids = rng.integers(2 ** rng.integers(most_bits + 1, size=count))
    ids[-1] = 2**most_bits - 1
    token_file = TokenFile(encode_token_file(ids))
    positions = rng.permutation(count)
    assert token_file.documents().values.tolist() == ids.tolist()
    assert token_file.ids_at(positions).tolist() == ids[positions].tolist()


def test_small_ids_use_fewer_bytes():
    ids = np.where(np.arange(100_000) % 10, 200, 60_000)
    assert len(encode_token_file(ids)) < 1.3 * len(ids)


def test_rejects_invalid_files_and_out_of_range_positions():
    with pytest.raises(ValueError, match="not a file of token ids"):
        TokenFile(b"made up, and no token file")
    with pytest.raises(IndexError):
        TokenFile(encode_token_file(np.arange(5))).ids_at(np.array([5]))


def test_store_round_trips_edge_case_rows_and_supports_random_access(
    spark, odd_docs, word_tokenizer, tmp_path
):
    store_dir = str(tmp_path / "a store")
    encode = load_reference_tokenizer(word_tokenizer)
    manifest = write_token_store(
        with_conflicting_columns(odd_docs, "start"),
        store_dir,
        word_tokenizer,
        end_id=1,
        file_tokens=8,
    )
    # Simulate a partial file left by a task whose executor was lost.
    (tmp_path / "a store" / "tokens-0-abandoned.dac").write_bytes(b"half")

    rows = read_token_store(spark, store_dir).sort("start").collect()
    stored_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    expected = [(doc_id, [*encode(text), 1]) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        zip([row.doc_id for row in rows], stored_ids, strict=True), expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**62),
        1,
        2,
        3,
        4,
        4,
        5,
        6,
        6,
        2**62,
    ]
    assert [row.start for row in rows] == list(
        accumulate(map(len, stored_ids[:-1]), initial=0)
    )

    corpus = [token for ids in stored_ids for token in ids]
    valid_positions = [*range(200), *range(200, len(corpus), 997), len(corpus) - 1]
    positions_df = table(
        spark,
        "position long",
        *[(position,) for position in (*valid_positions, 5, -1, len(corpus), None)],
    )
    assert_same_rows(
        lookup_tokens(positions_df, store_dir),
        [(position, corpus[position]) for position in valid_positions],
    )
    last_entry = manifest.sort("start").tail(1)[0]
    assert open_token_file(f"{store_dir}/{last_entry.file}").ids_at(
        np.array([last_entry.n_tokens - 1])
    ).tolist() == [1]
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, store_dir, word_tokenizer, end_id=1)


def test_job_matches_reference_tokenizer(spark, data_dir, word_tokenizer):
    encode = load_reference_tokenizer(word_tokenizer)
    expected = []
    start = 0
    for row in sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, data_dir), expected)


def test_empty_table(spark, no_docs, word_tokenizer, tmp_path):
    assert (
        write_token_store(no_docs, str(tmp_path), word_tokenizer, end_id=1).collect()
        == []
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
