import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from loamlab.llm.merkle import (
    changed_lines,
    changed_sections,
    fingerprint_documents,
    likeness,
    build_merkle_tree,
)
from tests.helpers import assert_same_rows, get_query_plan, table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


def reference_merkle_root(text):
    def hash_node(level, children):
        return sha256(":".join([level, *children]).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sentences = re.findall("[^.!?。]+[.!?。]* *|[.!?。]+ *", line)
        assert "".join(sentences) == line
        sections[-1].append(
            hash_node(
                "paragraph",
                [hash_node("sentence", [sentence]) for sentence in sentences],
            )
        )
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "root",
        [hash_node("section", paragraphs) for paragraphs in sections if paragraphs],
    )


def compare_merkle_trees(spark, *pairs):
    pairs_df = table(
        spark,
        "case int, old string, new string",
        *[(case, *pair) for case, pair in enumerate(pairs)],
    )
    trees_df = pairs_df.withColumns(
        {name: build_merkle_tree(F.col(name)) for name in ("old", "new")}
    ).sort("case")
    old, new = F.col("old"), F.col("new")
    return trees_df.select(
        likeness(old, new).alias("likeness"),
        changed_lines(new, old).alias("gained"),
        changed_lines(old, new).alias("lost"),
        F.size(changed_sections(new, old)).alias("sections_opened"),
    ).collect()


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (doc_id, "".join(rng.choices("a. \n\r!。", k=rng.randrange(9))))
            for doc_id in range(2000)
        ],
    ]
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows), "tree", "fingerprint")
    )
    actual = fingerprinted_df.select("doc_id", "text", "fingerprint").collect()
    assert_same_rows(actual, [(*row, reference_merkle_root(row[1])) for row in rows])
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(fingerprinted_df))


def test_tree_diff_locates_changed_lines(spark):
    lines = [f"Line {number}. It goes on." for number in range(400)]
    edited_lines = [
        *lines[:50],
        "A new line.",
        *lines[50:200],
        "Line 200. It stops.",
        *lines[201:300],
        *lines[301:],
    ]
    (row,) = compare_merkle_trees(spark, ("\n".join(lines), "\n".join(edited_lines)))
    assert (row.gained, row.lost) == ([50, 201], [200, 300])
    assert 3 <= row.sections_opened <= 5 and 0.99 < row.likeness < 1


def test_similarity_matches_hand_computed_values(spark):
    cases = {
        ("One. Two. Three.", "One. Two. Four"): (10 / 20, [0], [0]),
        (None, ""): (1.0, [], []),
        ("", "\n"): (0.0, [], []),
        ("a\nb", "b\na"): (1.0, [], []),
        ("a", "b"): (0.0, [0], [0]),
    }
    assert [row[:3] for row in compare_merkle_trees(spark, *cases)] == list(
        cases.values()
    )


def test_empty_table(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
