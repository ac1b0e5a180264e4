"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tallyline import build_session
from tallyline.models import recommendations
from tallyline.operators import baskets, pairs
from tallyline.sources import csv_exports
from tallyline.stats import joins
from tallyline.storage import lookup, store
from tests import shop

pytest.register_assert_rewrite("tests.comparing")

# These low thresholds let a few hundred rows exercise the code paths for large or skewed data.
TINY_LIMITS = (
    (joins, "ROWS_PER_PART", 20),
    (joins, "MAX_BROADCAST_ROWS", 0),
    (baskets, "MAX_UNVERIFIED_SKUS", 5),
    (pairs, "SKUS_PER_PART", 3),
    (pairs, "TRIAL_SKUS", 5),
    (csv_exports, "LARGE_FILE_BYTES", 600),
    (recommendations, "PLACES_PER_RUN", 4),
    (recommendations, "HEAD_PLACES", 6),
    (lookup, "MAX_LISTED_KEYS", 15),
    (store, "FOLD_WIDTH", 2),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="class")
def splitting_spark(spark):
    """Yield a session that simulates large data: no partition coalescing or auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    with pytest.MonkeyPatch.context() as patch:
        for module, name, value in TINY_LIMITS:
            patch.setattr(module, name, value)
        yield session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return shop.write_tables(
        tmp_path_factory.mktemp("messy"), **shop.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shop.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(shop.SCHEMAS, ())
    )


@pytest.fixture
def shop_with(tmp_path_factory):
    """Return a factory that writes order lines and other named tables to a new data directory."""

    def write(order_lines=(), **tables):
        return shop.write_tables(
            tmp_path_factory.mktemp("shop"), order_lines=order_lines, **tables
        )

    return write


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "published")


class SimulatedNodeFailure(Exception):
    """Raised to simulate a node failure."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that fails the n-th upcoming commit, before or after its manifest write."""
    create_text = store.files.create_text

    def inject_failure(n, after=False):
        commit_counter = iter(range(1, 1000))

        def failing_create_text(*args):
            should_fail = next(commit_counter) == n
            if after or not should_fail:
                create_text(*args)
            if should_fail:
                raise SimulatedNodeFailure("stopped by the test")

        monkeypatch.setattr(store.files, "create_text", failing_create_text)
        return pytest.raises(Exception, match="stopped by the test")

    return inject_failure
