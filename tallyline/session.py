"""SparkSession creation and configuration tuned for the jobs."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full study generates far more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}
LINES_PER_TASK = 1_000_000
# Approximate shuffle size of LINES_PER_TASK narrow rows.
SHUFFLE_BYTES_PER_TASK = "16m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def sized_tasks(lines: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with the row count of ``lines``.

    Spark sizes partitions by compressed bytes, and order lines are very small. A task can receive
    over ten million rows, causing hash tables and sorts to spill. Explicit session settings take
    precedence.
    """
    spark = lines.sparkSession
    n_tasks = math.ceil(lines.count() / LINES_PER_TASK)
    settings = {}
    if n_tasks > spark.sparkContext.defaultParallelism:
        settings["spark.sql.files.minPartitionNum"] = str(n_tasks)
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = (
            SHUFFLE_BYTES_PER_TASK
        )
    if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            n_tasks
        )
    with default_settings(spark, settings):
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
