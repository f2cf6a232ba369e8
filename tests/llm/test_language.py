import re
from collections import Counter

import numpy as np
import pytest

from loamlab.llm import language, queries
from loamlab.llm.language import identify_languages, train_language_profiles
from loamlab.llm.words import GOLDEN_GAMMA, mix64
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)

EXAMPLES = [
    ("the weather is fine and the children are playing in the garden", "en"),
    ("one line only, with other words than these", "en"),
    ("das Wetter ist schön und die Kinder spielen im Garten", "de"),
    ("погода хорошая, и дети играют в саду", "ru"),
    ("天气很好，孩子们在花园里玩", "zh"),
    ("12345 !!!", "digits"),
    (None, "none"),
    ("no label", None),
]


def reference_trigram_profile(text, dimensions=language.DIMENSIONS):
    """Compute a text's profile vector one trigram at a time."""

    def encode_char(char):
        num_words = dimensions // 64
        bits = mix64(
            (ord(char) * num_words + np.arange(1, num_words + 1, dtype=np.uint64))
            * GOLDEN_GAMMA
        )
        return 1.0 - 2 * np.unpackbits(bits.view(np.uint8))

    letters = re.sub(
        "\0+",
        "\0",
        "".join(c if c.isalpha() else "\0" for c in f" {(text or '').lower()} "),
    )
    profile = np.zeros(dimensions)
    for (a, b, c), count in Counter(
        letters[start : start + 3] for start in range(len(letters) - 2)
    ).items():
        profile += (
            round(count**0.5)
            * np.roll(encode_char(a), 128)
            * np.roll(encode_char(b), 64)
            * encode_char(c)
        )
    return profile


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        table(spark, "text string, lang string", *EXAMPLES).coalesce(2)
    )


def test_prototypes_are_normalized_trigram_profiles(profiles):
    assert profiles.languages == ("de", "en", "ru", "zh")
    german_profile = reference_trigram_profile(EXAMPLES[2][0])
    assert profiles.prototypes[0] == pytest.approx(
        german_profile / np.linalg.norm(german_profile), abs=1e-5
    )


def test_edge_case_rows_match_reference(spark, profiles):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "ДЕТИ в саду"),
        (8, "花园里"),
        (9, "die Kinder"),
        (10, "x"),
        (11, "42 + 1"),
    ]
    expected = []
    for doc_id, text in rows:
        cosines = (
            profiles.prototypes
            @ (profile := reference_trigram_profile(text))
            / (np.linalg.norm(profile) or 1)
        )
        lang = profiles.languages[cosines.argmax()] if profile.any() else "und"
        expected.append((doc_id, lang, max(cosines.max(), 0.0), "row"))
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), profiles
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "score", "row"),
        expected,
        tolerance=1e-4,
    )
    assert [row[1] for row in expected if row[0] in (1, 2, 3, 7, 8, 9, 11)] == [
        *["und"] * 3,
        "ru",
        "zh",
        "de",
        "und",
    ]


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and len(held_out_correct) > 150
    assert np.mean(held_out_correct) > 0.95


def test_empty_tables(spark, profiles, odd_docs, no_docs):
    assert identify_languages(no_docs, profiles).collect() == []
    empty_profiles = train_language_profiles(table(spark, "text string, lang string"))
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(odd_docs, empty_profiles).collect()
    } == {("und", 0)}


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="different languages"):
        train_language_profiles(
            spark.range(language.MAX_LANGUAGES + 1).selectExpr(
                "'a' AS text", "id AS lang"
            )
        )
