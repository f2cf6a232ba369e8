"""Generate counterfactual sentences by substituting identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Neutral English identity terms, grouped by category. Terms within a tuple are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "indian",
        "japanese",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled"),
    ("elderly", "teenage", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")


class IdentitySwaps:
    """Replaces lower-case identity terms with others from the same category, matching whole words only."""

    def __init__(self, categories: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._classes = {
            term.lower(): [other.lower() for other in terms]
            for terms in categories
            for term in terms
        }
        self._any_term = "|".join(map(re.escape, self._classes))
        self._whole_term = re.compile(rf"\b(?:{self._any_term})\b")

    def pairs(self, texts: pa.Array) -> Iterator[tuple[str, str]]:
        """Yield lower-cased (original, counterfactual) pairs for every sentence that contains an identity term."""
        if not self._classes:
            return
        lowered = pc.utf8_lower(texts)
        for text in lowered.filter(
            pc.match_substring_regex(lowered, rf"(^|\PL)({self._any_term})(\PL|$)")
        ).to_pylist():
            for sentence in _SENTENCE.findall(text):
                n_variants = max(
                    (
                        len(self._classes[term])
                        for term in self._whole_term.findall(sentence)
                    ),
                    default=0,
                )
                yield from (
                    (sentence, self._swap(sentence, offset))
                    for offset in range(1, n_variants)
                )

    def _swap(self, sentence: str, offset: int) -> str:
        def replace_term(match: re.Match) -> str:
            terms = self._classes[match[0]]
            return terms[(terms.index(match[0]) + offset) % len(terms)]

        return self._whole_term.sub(replace_term, sentence)
