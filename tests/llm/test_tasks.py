import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from loamlab.llm.tasks import map_partitions

MAX_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1 << 20


@pytest.fixture(autouse=True)
def default_batch_limit(spark):
    spark.conf.unset(MAX_BYTES_PER_BATCH_KEY)
    yield
    spark.conf.unset(MAX_BYTES_PER_BATCH_KEY)


def text_bytes_by_batch(spark, num_rows, text_length):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}

    texts_df = spark.range(num_rows, numPartitions=1).selectExpr(
        f"rpad(string(id), {text_length}, 'x') AS text"
    )
    return [
        row.size
        for row in map_partitions(texts_df, measure_batch_sizes, "size long").collect()
    ]


def test_task_receives_all_text_in_size_limited_batches(spark):
    sizes = text_bytes_by_batch(spark, 3000, 10_000)
    assert sum(sizes) == 3000 * 10_000
    assert max(sizes) <= 4 * MEGABYTE


def test_oversized_text_gets_its_own_batch(spark):
    assert text_bytes_by_batch(spark, 3, 5 * MEGABYTE) == [5 * MEGABYTE] * 3


def test_respects_smaller_session_batch_limit(spark):
    spark.conf.set(MAX_BYTES_PER_BATCH_KEY, "64k")
    assert text_bytes_by_batch(spark, 3, 100_000) == [100_000] * 3


def test_worker_releases_memory_after_task(spark):
    def get_rss_bytes(pid):
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
        )

    def allocate_memory(batches):
        for _ in batches:
            arrays = [pa.repeat(i, MEGABYTE // 8) for i in range(200)]
            yield {
                "pid": [os.getpid()],
                "peak": [get_rss_bytes("self")],
                "held": [sum(array.nbytes for array in arrays)],
            }

    (task,) = map_partitions(
        spark.range(1, numPartitions=1),
        allocate_memory,
        "pid long, peak long, held long",
    ).collect()
    assert task.peak - get_rss_bytes(task.pid) > 0.75 * task.held
