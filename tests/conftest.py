"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderlens.session import build_session
from tests.shop import ShopBuilder, make_dirty_shop

# The tests run thousands of tiny jobs, so these settings reduce per-job overhead.
FAST_TEST_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session in a time zone with DST transitions at midnight, to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **FAST_TEST_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The directory containing the generated tables at each scale."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A directory of source tables covering every kind of edge-case row."""
    return make_dirty_shop().write_parquet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def shop() -> ShopBuilder:
    """A source table builder seeded with only seller ``s1`` and product ``p1``."""
    return ShopBuilder().seller("s1").product("p1")
