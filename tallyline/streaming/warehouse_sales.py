"""Daily sales per warehouse, updated incrementally from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import double, money_mean, money_sum
from tallyline.storage.store import TableStore
from tallyline.streaming.runner import deduplicate_messages, run_stream

DAILY_SALES_TABLE = "daily_warehouse_sales"
DAILY_SALES_KEY = ["order_date", "warehouse_name"]


def upsert_daily_sales(
    feed: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert line count, order count, GMV and average order value per updated day and warehouse.

    Streams do not support exact distinct counts, and a set of orders per day would be one huge
    state row. Instead, orders are deduplicated per day and warehouse, then counted.
    """
    valid_lines = feed.dropna(subset=DAILY_SALES_KEY)
    lines = deduplicate_messages(
        valid_lines.select(*DAILY_SALES_KEY, "message_id", "placed_gmv")
    )
    orders = (
        valid_lines.filter("order_id IS NOT NULL")
        .select(*DAILY_SALES_KEY, "order_id")
        .dropDuplicates()
    )
    daily_sales = (
        lines.unionByName(orders, allowMissingColumns=True)
        .groupBy(*DAILY_SALES_KEY)
        .agg(
            F.count("message_id").alias("n_lines"),
            F.count("order_id").alias("n_orders"),
            double(money_sum()).alias("gmv"),
            money_mean(money_sum(), F.count("order_id")).alias("aov"),
        )
    )
    run_stream(
        DAILY_SALES_TABLE,
        daily_sales,
        store,
        lambda batch, commit: commit.upsert(DAILY_SALES_TABLE, batch, DAILY_SALES_KEY),
        trigger_interval,
    )
    return store.read_or_empty(DAILY_SALES_TABLE, daily_sales.schema)
