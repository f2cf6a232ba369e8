"""Small test corpora. All text is synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import table

LONG_TEXT = "\n".join(
    " ".join(f"w{line}x{word}" for word in range(40)) + "." for line in range(1500)
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, "One line only"),
    (4, "One line only"),
    (5, "one LINE  only"),
    (6, "Shares its id with another text"),
    (6, "Quite different words here, über 9000 😀\nand 中文。第二句"),
    (None, "Has no id at all"),
    (None, None),
    (-(2**62), "nul\x00byte and no\xa0break"),
    (2**62, LONG_TEXT),
]


def documents(spark, rows):
    return table(spark, "doc_id long, text string", *rows).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal or output columns, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*names, "row", "stowed", "count", "odd.name")}
    )


def read_stored_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def make_shingles(words, width):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_chat_digests(rows):
    """Yield the expected `audit_formatting` output for (conv_id, turn, role, text) rows."""
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (turn is None, turn or 0, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        ]
        turns = [row[2:] for row in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        yield conv_id, len(turns), hashes[0], len(loss_text), hashes[1], len(
            list(groupby(role for role, _ in turns))
        )


class RandomWordGenerator(random.Random):
    """Generate random words with a long-tailed frequency distribution."""

    def words(self, count, vocab_size=3000):
        return [f"t{int(vocab_size ** self.random())}" for _ in range(count)]

    def edited(self, words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            position = self.randrange(len(words))
            words[position : position + self.randrange(2)] = [
                f"e{self.randrange(10**6)}"
            ]
        return words
