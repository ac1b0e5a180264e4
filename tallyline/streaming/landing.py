"""Ingestion of the order-line feed into a typed table."""

from pyspark.sql import DataFrame

from tallyline.sources.order_lines import LINE_COLUMNS, ORDER_LINES
from tallyline.storage.store import TableStore
from tallyline.streaming.runner import append_stream, deduplicate_messages


def ingest_order_lines(
    feed: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> DataFrame:
    """Append deduplicated messages, adding the delay in days from order date to send date."""
    lines = deduplicate_messages(feed).selectExpr(
        "message_id", *LINE_COLUMNS, "datediff(date(sent_at), order_date) AS days_late"
    )
    return append_stream(ORDER_LINES, lines, store, trigger_interval)
