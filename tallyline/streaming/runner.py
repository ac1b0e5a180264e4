"""Helpers for writing a stream to a table store with exactly-once semantics.

Records may arrive arbitrarily late, so the streams set no watermark and their state is unbounded.
State is kept in RocksDB, on disk and off-heap, unless the session configures another state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyline.session import default_settings, is_local
from tallyline.storage.store import Commit, TableStore

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by message ID, within a batch and across batches and restarts."""
    return feed.dropDuplicates(["message_id"])


def run_stream(
    name: str,
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[DataFrame, Commit], object],
    trigger_interval: str | None = None,
) -> None:
    """Apply each micro-batch in its own commit, resuming from the stream's checkpoint.

    The commit records the batch ID, so a committed batch that Spark replays after a restart is
    skipped. Returns once all available input is processed, or keeps running if given an interval
    such as ``trigger_interval="1 minute"``.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress.get(name, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"The checkpoint of {name!r} is older than its table.")
        if batch_id == last_committed_id:
            # Spark only saves streaming state when the batch is consumed, so it must still run.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit(**{name: batch_id}) as commit:
            apply_batch(batch, commit)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.folder}/_streams/{name}")
    )
    # A query copies the session config at startup, so the config can be restored afterwards.
    with default_settings(store.spark, _get_state_store_config(store.spark)):
        query = _with_trigger(writer, trigger_interval).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    name: str, stream: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> DataFrame:
    """Append a stream's rows to a table using :func:`run_stream` and return the table."""
    run_stream(
        name,
        stream,
        store,
        lambda batch, commit: commit.append(name, batch),
        trigger_interval,
    )
    return store.read_or_empty(name, stream.schema)


def _with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    config = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # Stateful partitions are never coalesced, and the default 200 is too many for one machine.
        config["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return config
