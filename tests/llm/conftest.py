import pytest

from loamlab.llm.queries import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
