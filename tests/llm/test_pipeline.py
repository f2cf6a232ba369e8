"""End-to-end pipeline tests on synthetic documents with injected toxicity, duplicates and benchmark leaks."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    RandomWordGenerator,
    documents,
    with_conflicting_columns,
)

WORD_GENERATOR = RandomWordGenerator(6)
LINES = [" ".join(WORD_GENERATOR.words(30, 10**9)) for _ in range(250)]
CLEAN_DOCS = {
    doc_id: "\n".join(LINES[3 * doc_id : 3 * doc_id + 3]) for doc_id in range(60)
}
TOXIC_DOCS = {doc_id: f"{LINES[doc_id + 100]} you nitwit" for doc_id in range(100, 112)}
BENCHMARK_ITEM = (
    "which horizon lies between the topsoil and the parent material of a soil"
)
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[2].replace("\n", " "),
    202: f"{LINES[0]} again\n{LINES[240]}",
    203: f"{LINES[241]} {BENCHMARK_ITEM.title()}? {LINES[242]}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        *[(doc_id, 0) for doc_id in CLEAN_DOCS],
        *[(doc_id, 1) for doc_id in list(TOXIC_DOCS)[:8]],
    ]
    tables = {
        "documents": documents(
            spark, (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
        ),
        "labels": table(spark, "doc_id long, toxic int", *labels),
        "benchmark": table(spark, "item_id long, text string", (1, BENCHMARK_ITEM)),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_applies_all_stages_and_packs_clean_documents_intact(
    spark, folder, byte_tokenizer
):
    decode = Tokenizer.from_file(byte_tokenizer).decode
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    texts = [
        (row.doc_id, decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()))
        for row in packed_rows
    ]
    assert_same_rows(texts, (CLEAN_DOCS | {202: LINES[240]}).items())


def test_drops_contaminated_document_after_line_dedup(spark, tmp_path):
    item = "\n".join(LINES[:3])
    table(spark, "item_id long, text string", (1, item)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = [
        (1, f"{LINES[3]} {item} {LINES[4]}"),
        (2, f"{LINES[5]} {item} {LINES[6]}"),
        (3, LINES[7]),
    ]
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert (
        deduped_df.where("doc_id = 2").first().text
        == f"{LINES[5]} {LINES[0]}\n{LINES[2]} {LINES[6]}"
    )
    assert_same_rows(
        corpus_pipeline.drop_contaminated(spark, deduped_df, str(tmp_path)), rows[2:]
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (7, "one line only\nand a new one")], []],
    ids=["odd", "empty"],
)
def test_stages_preserve_columns_on_edge_case_and_empty_input(spark, folder, rows):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df = with_conflicting_columns(
        docs_df, "score", "predicted", "n_removed", "kept", "contaminated", "offset"
    )
    with ThreadPoolExecutor(4) as pool:
        *filtered_tables, packed_table = pool.map(
            lambda stage: stage[1](spark, docs_df, folder).toArrow(),
            corpus_pipeline.STAGES,
        )

    for filtered_table, num_dropped in zip(filtered_tables, [0, 1, 3, 0], strict=True):
        assert filtered_table.column_names == docs_df.columns and len(
            filtered_table
        ) == max(len(rows) - num_dropped, 0)
        for row in filtered_table.to_pylist():
            assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
            assert all(row[name] == name for name in docs_df.columns[3:])
    assert set(packed_table["doc_id"].to_pylist()) == {doc_id for doc_id, _ in rows}
