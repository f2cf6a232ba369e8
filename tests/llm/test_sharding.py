import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from loamlab.llm import queries
from loamlab.llm.sharding import assign_shards, compute_shard_stats, write_shards
from tests.helpers import assert_same_rows, get_query_plan, table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns

POINTS_SCHEMA = "doc_id long, size long, x double, y double"


def reference_shard_assignments(rows, first_shard, num_shards, spans):
    """Return (doc_id, shard) pairs from a k-d tree built by sorting the rows at every node."""
    if num_shards == 1:
        return [(row[0], first_shard) for row in rows]
    axis = max(
        spans,
        key=lambda axis: (
            max(row[axis] for row in rows) - min(row[axis] for row in rows)
        )
        / spans[axis],
    )
    rows, target_size = (
        sorted(rows, key=lambda row: row[axis]),
        sum(row[1] for row in rows) * (num_shards // 2) / num_shards,
    )
    split = min(
        range(len(rows)),
        key=lambda split: (
            abs(sum(row[1] for row in rows[:split]) - target_size),
            -split,
        ),
    )
    left = reference_shard_assignments(
        rows[:split], first_shard, num_shards // 2, spans
    )
    return left + reference_shard_assignments(
        rows[split:], first_shard + num_shards // 2, num_shards - num_shards // 2, spans
    )


def shard_sizes(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: sum(row.size or 0 for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def test_shards_match_reference_and_have_disjoint_bounding_boxes(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.randrange(1, 999), rng.lognormvariate(0, 1), rng.random() * 1e9)
        for doc_id in range(1200)
    ]
    spans = {
        axis: max(row[axis] for row in rows) - min(row[axis] for row in rows)
        for axis in (2, 3)
    }
    sharded_df = assign_shards(
        table(spark, POINTS_SCHEMA, *rows),
        ["x", "y"],
        target_bytes=sum(row[1] for row in rows) // 6.5,
    )
    assert_same_rows(
        sharded_df.select("doc_id", "shard"),
        reference_shard_assignments(rows, 0, 7, spans),
    )
    assert not re.search(
        "Python|Arrow|ExistingRDD|SinglePartition", get_query_plan(sharded_df)
    )

    sizes = shard_sizes(sharded_df.collect()).values()
    assert max(sizes) - min(sizes) < 2 * 999
    for left, right in combinations(
        sorted(compute_shard_stats(sharded_df, ["x", "y"]).collect()), 2
    ):
        assert left.max_x < right.min_x or left.max_y < right.min_y


def test_job_colocates_small_duplicate_groups_and_splits_skewed_group(spark, tmp_path):
    texts = ["the same text"] * 6000 + [
        f"{number}é\n" * (1 + number % 7) for number in range(4000)
    ] * 3
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS[:-1]]
    with_conflicting_columns(documents(spark, rows), "size", "shard").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sharded_rows = queries.document_shards(spark, str(tmp_path)).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)
    sizes = shard_sizes(sharded_rows)
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )
    shards_by_checksum = defaultdict(set)
    for row in sharded_rows:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert [
        checksum for checksum, shards in shards_by_checksum.items() if len(shards) > 1
    ] == [zlib.crc32(b"the same text")]


def test_edge_case_rows(spark):
    rows = [
        (1, 5, None, None),
        (1, 5, None, None),
        (None, None, float("nan"), None),
        (3, -4, float("inf"), None),
    ]
    rows += [(4, 10**12, -1e308, None), (5, 1, 1e308, None)]
    points_df = with_conflicting_columns(
        table(spark, POINTS_SCHEMA, *rows),
        "slot",
        "point",
        "weight",
        "identity",
        "stripe",
    )
    sharded_rows = assign_shards(points_df, ["x", "y"], shards=4).collect()
    assert set(shard_sizes(sharded_rows)) <= set(range(4))
    assert_same_rows(
        [(row.doc_id, row.size, row.weight) for row in sharded_rows],
        [(*row[:2], "weight") for row in rows],
    )


def test_shards_are_written_in_slot_order(spark, odd_docs, tmp_path):
    assignments = [(None, 0, 0), (6, 0, 1), (4, 0, 2), (4, 1, 2), (3, 1, 0), (1, 1, 1)]
    write_shards(
        odd_docs,
        table(spark, "doc_id long, shard int, slot long", *assignments),
        str(tmp_path / "out"),
    )
    written_ids = [
        pq.read_table(tmp_path / "out" / f"shard={shard}")["doc_id"].to_pylist()
        for shard in (0, 1)
    ]
    assert written_ids == [[None, None, 6, 6, 4, 4], [3, 1]]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )


@pytest.mark.parametrize("goal", [{"shards": 4}, {"target_bytes": 100}])
def test_empty_table(spark, goal):
    assert assign_shards(table(spark, POINTS_SCHEMA), ["x"], **goal).collect() == []
