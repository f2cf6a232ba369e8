from fractions import Fraction

import pytest

from loamlab.llm import queries
from loamlab.llm.line_dedup import dedup_lines
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    RandomWordGenerator,
    documents,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_line_dedup(docs, threshold):
    """Deduplicate lines by Jaccard similarity. Requires threshold >= 0.5, as it skips sets over 2x apart in size."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen = set()
    for doc_id, text in sorted(docs):
        lines, unique_lines = text.split("\n"), []
        for line in lines:
            words = frozenset(split_words(line))
            candidates = (
                other
                for other in seen
                if len(other) <= 2 * len(words) <= 4 * len(other)
            )
            if not words or not any(
                denominator * len(words & other) >= numerator * len(words | other)
                for other in candidates
            ):
                unique_lines.append(line)
            seen.add(words)
        yield doc_id, "\n".join(unique_lines), len(lines), len(lines) - len(
            unique_lines
        )


@pytest.mark.parametrize(
    ("threshold", "shard_entries"), [(0.8, 1024), (0.8, 8), (0.5, 1024)]
)
def test_matches_brute_force(spark, threshold, shard_entries):
    rng = RandomWordGenerator(2)
    base_lines = [
        rng.words(size, vocab_size)
        for size in (1, 3, 5, 10, 30, 90, 400)
        for vocab_size in (12, 10**4, 10**4)
    ]

    def make_line():
        base_line = rng.choice(base_lines)
        near_duplicate = rng.edited(base_line, rng.randrange(2 + len(base_line) // 3))
        return " ".join(rng.choice([near_duplicate, rng.words(7, 12), []]))

    docs = [
        (doc_id, "\n".join(make_line() for _ in range(8)))
        for doc_id in rng.sample(range(-500, 500), 250)
    ]
    deduped_df = dedup_lines(
        documents(spark, docs),
        threshold=threshold,
        counter_bits=14,
        shard_entries=shard_entries,
    )
    assert_same_rows(deduped_df, brute_force_line_dedup(docs, threshold))


def test_job_matches_brute_force_with_hot_keys(spark, small_data_dir, tiny_crowds):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data_dir, "documents")
    ]
    assert_same_rows(
        queries.deduplicated_lines(spark, small_data_dir),
        brute_force_line_dedup(docs, 0.8),
    )


def test_edge_case_rows_and_chained_near_duplicates(spark):
    chained_doc = (7, "a b c d\n\na b c d e\n\nA b c d e f\nb c d x")
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, chained_doc]),
        "removed",
        "text_hash",
        "their_id",
        "n_removed",
    )
    expected_changes = {5: ("", 1), 7: ("a b c d\n\n\nb c d x", 2)}
    expected = [
        (
            doc_id,
            *expected_changes.get(doc_id, (text, 0)),
            0 if text is None else text.count("\n") + 1,
            "removed",
        )
        for doc_id, text in [*EDGE_CASE_ROWS, chained_doc]
    ]
    assert_same_rows(
        dedup_lines(docs_df).select(
            "doc_id", "text", "n_removed", "n_lines", "removed"
        ),
        expected,
    )


def test_empty_table(no_docs):
    assert dedup_lines(no_docs).collect() == []
