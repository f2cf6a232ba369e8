import re
from fractions import Fraction

import pytest

from loamlab.llm import queries
from loamlab.llm.decontamination import (
    ContaminationConfig,
    flag_contaminated,
    remove_contaminated,
)
from tests.helpers import assert_same_rows, get_query_plan, table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    RandomWordGenerator,
    documents,
    make_shingles,
    read_stored_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items):
    def extract_shingles(text):
        return make_shingles(re.findall(r"[^\W_]+", (text or "").lower()), 5)

    item_shingles = [(item_id, extract_shingles(text)) for item_id, text in items]
    for doc_id, text in docs:
        doc_shingles = extract_shingles(text)
        containment = {
            item_id: Fraction(len(shingles & doc_shingles), len(shingles))
            for item_id, shingles in item_shingles
        }
        matches = {
            item_id: float(score)
            for item_id, score in containment.items()
            if score >= Fraction(4, 5)
        }
        yield doc_id, bool(matches), max(matches.values(), default=0.0), sorted(matches)


@pytest.mark.parametrize("block_bytes", [10**6, 4000])
def test_containment_threshold_is_exact_for_all_item_sizes(spark, block_bytes):
    rng = RandomWordGenerator(1)
    items = [rng.words(rng.choice([5, 9, 14, 30, 70, 200])) for _ in range(40)]
    docs = []
    for doc_id in range(300):
        item = rng.choice(items)
        leaked_words = rng.edited(item, rng.randrange(2 + len(item) // 15))
        docs.append(
            (
                doc_id,
                " ".join(
                    rng.words(rng.choice([0, 20, 3000])) + leaked_words + rng.words(9)
                ),
            )
        )
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    expected = list(brute_force_contamination(docs, items))
    assert (
        30
        < sum(0.8 <= containment < 1 for _, _, containment, _ in expected)
        < sum(row[1] for row in expected)
        < 270
    )

    flagged_df = flag_contaminated(
        documents(spark, docs),
        table(spark, ITEMS_SCHEMA, *items),
        ContaminationConfig(block_bytes=block_bytes),
    )
    assert_same_rows(flagged_df.drop("text"), expected)
    assert "Exchange" not in get_query_plan(flagged_df)


def test_job_matches_brute_force(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_stored_rows(data_dir, "benchmark")
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir), brute_force_contamination(docs, items)
    )


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_detects_partial_leaks_of_multiline_items(spark, block_bytes):
    # Synthetic items in which each word encodes its line and position.
    def make_line(prefix, num_words):
        return " ".join(f"{prefix}{position}" for position in range(num_words))

    short_lines = [make_line(prefix, 4) for prefix in "pqrstu"]
    items = [
        (
            1,
            "\n".join(
                [
                    make_line("a", 14),
                    make_line("b", 8),
                    make_line("c", 40),
                    make_line("d", 7),
                ]
            ),
        ),
        (2, "\r\n\n".join(short_lines)),
    ]
    items += [(3, "\n"), (None, f"\n{make_line('e', 8)}\n{make_line('f', 30)}\n")]
    cases = [
        (items[0][1], 1.0, [1]),
        (make_line("a", 12), 0.8, [1]),
        (make_line("a", 11), 0.0, []),
        (make_line("b", 8), 1.0, [1]),
        (make_line("d", 7), 0.0, []),
        (make_line("e", 8), 1.0, [None]),
        (" ".join(short_lines[1:3]), 1.0, [2]),
        (" ".join(short_lines[4:]), 1.0, [2]),
        (f"{make_line('d', 7)} {short_lines[0]}", 0.0, []),
    ]
    docs_df = documents(
        spark,
        [(doc_id, f"before {text} after") for doc_id, (text, _, _) in enumerate(cases)],
    )
    flagged_df = flag_contaminated(
        docs_df,
        table(spark, ITEMS_SCHEMA, *items),
        ContaminationConfig(block_bytes=block_bytes),
    )
    expected = [
        (doc_id, bool(ids), containment, ids)
        for doc_id, (_, containment, ids) in enumerate(cases)
    ]
    assert_same_rows(flagged_df.drop("text"), expected)


def test_edge_case_documents_and_items(spark, odd_docs):
    tail = LONG_TEXT[-300:].partition(" ")[2]
    items = [
        (1, None),
        (2, ""),
        (3, "only"),
        (4, "“ONE line, only!”"),
        (4, "one line only"),
    ]
    items += [(None, "has no id"), (7, tail)]
    docs_df = with_conflicting_columns(odd_docs, "found", "greatest", "containment")
    flagged_df = flag_contaminated(docs_df, table(spark, ITEMS_SCHEMA, *items))
    assert_same_rows(
        flagged_df.select("doc_id", "text", "found"),
        [(*row, "found") for row in EDGE_CASE_ROWS],
    )
    expected_leaks = [
        (4, [4], 1.0),
        (4, [4], 1.0),
        (5, [4], 1.0),
        (None, [None], 1.0),
        (2**62, [7], 1.0),
    ]
    assert_same_rows(
        flagged_df.where("contaminated").select("doc_id", "item_ids", "containment"),
        expected_leaks,
    )

    clean_df = remove_contaminated(docs_df, table(spark, ITEMS_SCHEMA, *items))
    assert clean_df.dtypes == docs_df.dtypes
    assert [row.containment for row in clean_df.collect()] == ["containment"] * (
        len(EDGE_CASE_ROWS) - len(expected_leaks)
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        flag_contaminated(
            no_docs, table(spark, ITEMS_SCHEMA, (1, "a b c d e"))
        ).collect()
        == []
    )
    assert_same_rows(
        remove_contaminated(odd_docs, table(spark, ITEMS_SCHEMA)), EDGE_CASE_ROWS
    )
