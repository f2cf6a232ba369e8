import os
from pathlib import Path

import pytest

from loamlab.operators.blocks import BLOCK_ROWS_SETTING
from loamlab.operators.joins import SKEW_THRESHOLD_SETTING
from loamlab.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size so that groups of a few dozen rows are treated as too large for one task."""
    spark.conf.set(BLOCK_ROWS_SETTING, "16")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def tiny_crowds(spark):
    """Lower the skew threshold so that any join key with more than two rows is treated as skewed."""
    spark.conf.set(SKEW_THRESHOLD_SETTING, "2")
    yield
    spark.conf.unset(SKEW_THRESHOLD_SETTING)
