import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loamlab.llm.ragged import Ragged, batch_slices
from loamlab.llm.tasks import iter_text_slices
from loamlab.llm.words import WordSpans, shingles
from tests.llm.corpora import make_shingles, split_words

TEXTS = st.lists(st.text("abAB éÉ\n\t\x00\xa0", max_size=60), min_size=1, max_size=6)


def assert_one_to_one(hashes, items):
    pairs = set(
        zip(
            hashes.values.tolist(), [item for row in items for item in row], strict=True
        )
    )
    assert hashes.sizes.tolist() == [len(row) for row in items]
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({item for _, item in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    assert_one_to_one(
        WordSpans.spaced(pa.array(texts)).hashes(),
        [split_words(text) for text in texts],
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    shingle_sets = shingles(
        WordSpans.spaced(pa.array(["skipped", *texts])[1:]).hashes(), width
    ).as_sets()
    expected = [make_shingles(split_words(text), width) for text in texts]
    assert shingle_sets.sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert len(
        np.intersect1d(shingle_sets.row(0), shingle_sets.row(len(texts) - 1))
    ) == len(expected[0] & expected[-1])


def test_long_word_hashes_depend_on_chunk_order_and_length():
    words = [
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
        "x" * 100_000,
        "x" * 100_001,
    ]
    assert_one_to_one(WordSpans.spaced(pa.array([" ".join(words)])).hashes(), [words])


def test_normalized_words_ignore_unicode_case_and_punctuation():
    hashes = WordSpans.bare(
        pa.array(["«Ärger», sagt’s—ПРИВЕТ!", "ärger sagt s привет"])
    ).hashes()
    assert hashes.row(0).tolist() == hashes.row(1).tolist()


def test_as_sets_distinguishes_hashes_differing_only_in_lowest_bit():
    sets = Ragged.of_sizes(
        np.array([9, 8, 9, 8, 8], np.uint64), np.array([4, 0, 1])
    ).as_sets()
    assert sets.to_lists().to_pylist() == [[8, 9], [], [8]]


def test_replaces_invalid_utf8_bytes():
    # Synthetic text that is deliberately invalid UTF-8.
    batch = pa.record_batch(
        {"text": pa.array([b"caf\xe9 au lait", None, b"fine"]).view(pa.string())}
    )
    assert [texts.to_pylist() for _, texts in iter_text_slices(iter([batch]))] == [
        ["caf\ufffd au lait", "", "fine"]
    ]


def test_batch_slices_cover_all_items_and_isolate_oversized_ones():
    assert list(batch_slices(np.array([2, 2, 9, 0, 3, 3]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
