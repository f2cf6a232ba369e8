"""Document fingerprints as Merkle trees (Merkle, 1987), built and compared using only native Spark expressions.

The tree has four levels: root, sections, paragraphs (lines) and sentences. Sections use content-defined chunking: one
ends at a blank line or after a paragraph whose hash is below a threshold (one in eight), so an insertion leaves other
sections unchanged. Every character belongs to one sentence, so roots are equal if and only if the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlab.llm.arrays import let, split_after, total

# A sentence includes its terminal punctuation and trailing spaces.
_SENTENCE_PATTERN = "[^.!?。]++[.!?。]*+ *+|[.!?。]++ *+"
_SECTION_HASH_THRESHOLD = "2"


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text: a `root` hash and nested `sections`, `paragraphs` and `sentences`.

    Every node has a hex SHA-256 `hash`. Paragraphs also have a zero-based `line` number, and paragraphs and sentences
    have a length in `chars`. A null text is treated as empty, which gives one section with one empty paragraph.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _paragraph_node
    )
    sections = F.transform(split_after(paragraphs, _ends_section), _section_node)
    return let(
        sections,
        lambda nodes: F.struct(
            _parent_hash("root", nodes).alias("root"), nodes.alias("sections")
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace `tree` (the Merkle tree of `text`) and `fingerprint` (its root hash).

    Rows are processed independently, without a shuffle, so null ids, duplicate rows and empty inputs need no special
    handling.
    """
    return docs.withColumn("tree", build_merkle_tree(F.col("text"))).withColumn(
        "fingerprint", F.col("tree.root")
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' distinct sentences, or 1 if their roots match."""

    def weighted_jaccard(leaves: Column) -> Column:
        shared_chars = total(
            F.array_intersect(leaves["one"], leaves["other"]), _leaf_length
        )
        return F.try_divide(
            shared_chars,
            total(F.array_union(leaves["one"], leaves["other"]), _leaf_length),
        )

    similarity = let(
        F.struct(_leaves(left).alias("one"), _leaves(right).alias("other")),
        weighted_jaccard,
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(
        F.coalesce(similarity, F.lit(0.0))
    )


def changed_sections(tree: Column, other: Column) -> Column:
    """Return the sections of `tree` that are not in `other`."""
    return _unmatched_nodes(tree["sections"], other["sections"])


def changed_lines(tree: Column, other: Column) -> Column:
    """Return the numbers of the lines added or modified in `tree`. Swap the arguments to get deleted lines.

    Only subtrees whose hashes differ are traversed. Moved text changes the root but is not reported as a changed line.
    """
    left, right = (
        F.flatten(changed_sections(*pair)["paragraphs"])
        for pair in ((tree, other), (other, tree))
    )
    return F.when(
        tree["root"] == other["root"], F.array().cast("array<int>")
    ).otherwise(_unmatched_nodes(left, right)["line"])


def _parent_hash(level: str, children: Column) -> Column:
    """Hash the child hashes, prefixed with the level name so that no text can collide with an internal node."""
    return F.sha2(F.concat_ws(":", F.lit(level), children["hash"]), 256)


def _sentence_node(text: Column) -> Column:
    return F.struct(
        F.sha2(F.concat(F.lit("sentence:"), text), 256).alias("hash"),
        F.length(text).alias("chars"),
    )


def _paragraph_node(text: Column, line: Column) -> Column:
    def build_node(sentences: Column) -> Column:
        metadata = line.alias("line"), F.length(text).alias("chars")
        return F.struct(
            _parent_hash("paragraph", sentences).alias("hash"),
            *metadata,
            sentences.alias("sentences"),
        )

    return let(
        F.transform(
            F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0), _sentence_node
        ),
        build_node,
    )


def _ends_section(paragraph: Column, _following: Column) -> Column:
    return (paragraph["chars"] == 0) | (paragraph["hash"] < _SECTION_HASH_THRESHOLD)


def _section_node(paragraphs: Column) -> Column:
    return F.struct(
        _parent_hash("section", paragraphs).alias("hash"),
        paragraphs.alias("paragraphs"),
    )


def _leaves(tree: Column) -> Column:
    """Encode each sentence as a string of its hash followed by its length.

    Spark's array set operations run in linear time on strings, but not on structs.
    """
    sentences = F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    return F.transform(
        sentences,
        lambda sentence: F.concat(sentence["hash"], sentence["chars"].cast("string")),
    )


def _leaf_length(leaf: Column) -> Column:
    return F.substr(leaf, F.lit(65)).cast("long")


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    def filter_by_hash(hashes: Column) -> Column:
        return F.filter(nodes, lambda node: F.array_contains(hashes, node["hash"]))

    return let(F.array_except(nodes["hash"], other_nodes["hash"]), filter_by_hash)
