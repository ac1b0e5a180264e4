"""The order-line feed: new lines delivered at least once, in any order."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.order_lines import RAW_LINE_SCHEMA, table_path, typed_lines
from tallyline.storage.files import is_file

FEED_TABLE = "order_line_feed"
FEED_SCHEMA = f"message_id bigint, sent_at timestamp_ntz, {RAW_LINE_SCHEMA}"
# A backlog is processed in micro-batches of this size, which bounds the input to any one task.
BYTES_PER_BATCH = 8 * 1024**3


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed messages as a typed batch DataFrame, including redeliveries."""
    return typed_lines(
        spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, FEED_TABLE))
    )


def stream_feed(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the feed as a typed stream. Each micro-batch includes at least one file."""
    path = table_path(data_dir, FEED_TABLE)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{FEED_TABLE}}}")
    reader = (
        spark.readStream.schema(FEED_SCHEMA).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # By default Spark ignores a file that is a week older than the newest one.
        .option("maxFileAge", "36500d")
    )
    return typed_lines(reader.parquet(path))
