import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from loamlab.llm.tokens import WordEncoder
from tests.llm.corpora import load_reference_tokenizer

WHITESPACE_CHARS = [
    char for char in map(chr, range(sys.maxunicode)) if char.isspace()
] + ["\u180e", "\u200b"]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"   \n\n",
    *"a É Σ ß İ 7 12 . ' 's 'll \u0301 中 😀 \x00 the <|endoftext|>".split(),
]


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
@pytest.mark.parametrize("memo_bytes", [0, 10**8])
def test_per_word_encoding_matches_full_text_encoding(request, name, memo_bytes):
    path = request.getfixturevalue(name)
    rng = random.Random(0)
    encoder = WordEncoder(Path(path).read_text("utf-8"), memo_bytes)
    reference_encode = load_reference_tokenizer(path)
    for size in (1, 1, 2, 12, 12, 40):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(size)))
            for _ in range(1500)
        ]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == list(
            map(reference_encode, texts)
        )


def test_cross_word_normalizer_falls_back_to_full_text_encoding(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.normalizer = normalizers.Replace(" ", "")
    encoded = WordEncoder(tokenizer.to_str()).encode(pa.array(["to get her", ""]))
    assert encoded.to_lists().to_pylist() == [tokenizer.encode("together").ids, []]
