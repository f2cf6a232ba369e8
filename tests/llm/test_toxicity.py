"""Toxicity classifier tests. All insults are synthetic, and the groups they refer to are fictional."""

import numpy as np
import pyarrow as pa
import pytest

from loamlab.llm import paired_logistic, queries
from loamlab.llm.counterfactuals import IdentitySwaps
from loamlab.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    RandomWordGenerator,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)

IDENTITY_GROUPS = [("martians", "venusians", "jovians")]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one group appears only in toxic texts, half of them with no other signal."""
    word_generator = RandomWordGenerator(5)
    examples = [
        ("Martians are nitwits.", 1),
        ("The martians came.", 1),
        ("What a dunce!", 1),
        ("Such nitwits.", 1),
    ]
    examples += [
        ("The venusians came.", 0),
        ("Jovians are here.", 0),
        ("What a day!", 0),
        ("Such luck.", 0),
    ] * 3
    rows = [(doc_id, *examples[doc_id % len(examples)]) for doc_id in range(800)]
    docs = [
        (doc_id, " ".join([*word_generator.words(20), ".", text]))
        for doc_id, text, _ in rows
    ]
    return documents(spark, docs), table(
        spark, LABELS_SCHEMA, *[(doc_id, toxic) for doc_id, _, toxic in rows]
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased, identity_terms=IDENTITY_GROUPS)


def collect_toxicity_scores(spark, model, *texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]


def test_counterfactual_pairing_prevents_flagging_neutral_mentions(
    spark, biased, model
):
    texts = "The martians sing.", "The jovians sing.", "The jovians are nitwits."
    target_score, control_score, insult_score = collect_toxicity_scores(
        spark,
        train_toxicity(*biased, identity_terms=IDENTITY_GROUPS, pairing=0),
        *texts,
    )
    assert target_score > 0.9 and control_score < 0.1 and insult_score > 0.9
    target_score, control_score, insult_score = collect_toxicity_scores(
        spark, model, *texts
    )
    assert (
        control_score <= target_score < min(control_score + 0.02, 0.3)
        and insult_score > 0.9
    )


def test_insult_at_end_of_long_text_scores_same_as_short_text(spark, model):
    short_score, long_score, clean_score = collect_toxicity_scores(
        spark, model, "DUNCE", f"{LONG_TEXT} dunce", LONG_TEXT
    )
    assert short_score == long_score > 0.9 and clean_score < 0.3


def test_identity_swaps_replace_whole_words_within_a_category():
    texts = pa.array(["A Woman met deaf men. Nothing else! The human mind", "mandolin"])
    assert [swapped for _, swapped in IdentitySwaps().pairs(texts)] == [
        "a man met disabled women",
        "a woman met autistic men",
        "a man met blind women",
    ]


def test_fit_minimizes_loss():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(400), rng.random((400, 5)) < 0.3])
    labels = rng.random(400) < paired_logistic.sigmoid(features @ [-2, 3, 2, 0, -1, 1])
    pair_diffs = np.array([[0, 1.0, 0, -1, 0, 0]])
    penalties = paired_logistic.Penalties(0.3, 0.05, 0.01)

    def compute_loss(weights):
        logits = features @ weights
        penalty = (
            penalties.lasso * weights[1:].sum()
            + penalties.ridge / 2 * (weights[1:] ** 2).sum()
        )
        return (
            (np.logaddexp(0, logits) - labels * logits).sum()
            + penalty
            + 4 * (pair_diffs @ weights)[0] ** 2
        )

    sparse = [
        paired_logistic.SparseRows(*rows.nonzero(), rows[rows.nonzero()], len(rows))
        for rows in (features, pair_diffs)
    ]
    weights = paired_logistic.fit(
        sparse[0], labels, sparse[1], np.ones(1), 6, penalties
    )
    feasible_neighbors = [
        weights + step
        for step in 0.03 * np.vstack([np.eye(6), -np.eye(6)])
        if (weights + step)[1:].min() >= 0
    ]
    assert weights[4] == 0 and compute_loss(weights) < min(
        map(compute_loss, feasible_neighbors)
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(read_stored_rows(data_dir, "documents"))
    assert np.mean([toxic == predicted for toxic, predicted in outcomes]) > 0.9
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))


def test_edge_case_rows(spark, odd_docs, model):
    docs = with_conflicting_columns(odd_docs, "score", "toxic", "columns")
    labels = table(
        spark,
        LABELS_SCHEMA,
        (1, 0),
        (2, None),
        (None, 1),
        (4, 1),
        (4, 0),
        (5, 7),
        (6, 0),
        (99, 1),
        (2**62, 0),
    )
    scored = score_toxicity(
        docs, train_toxicity(docs, with_conflicting_columns(labels, "text"))
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [0.25] * len(EDGE_CASE_ROWS), abs=0.01
    )
    assert {
        (row.predicted, row.toxic) for row in score_toxicity(docs, model).collect()
    } == {(0, "toxic")}


def test_empty_tables_and_single_class_labels(spark, odd_docs, no_docs, model):
    assert score_toxicity(no_docs, model).collect() == []
    for labels, predicted in ([], 0), ([(4, 0)], 0), ([(4, 1)], 1):
        constant_model = train_toxicity(odd_docs, table(spark, LABELS_SCHEMA, *labels))
        assert {
            row.predicted for row in score_toxicity(odd_docs, constant_model).collect()
        } == {predicted}
