"""Streaming jobs over the order-line feed.

Each job processes all available data and returns its output table. Rerunning with the same
``output_dir`` resumes from the checkpoint. With a trigger interval such as ``every="1 minute"``,
the job keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.feed import stream_feed
from tallyline.sources.order_lines import read_order_lines
from tallyline.storage.store import TableStore
from tallyline.streaming.customer_metrics import upsert_customer_totals
from tallyline.streaming.landing import ingest_order_lines
from tallyline.streaming.pair_counts import upsert_pair_counts
from tallyline.streaming.price_alerts import flag_price_outliers
from tallyline.streaming.warehouse_sales import upsert_daily_sales


def stream_land_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate feed messages and store them as typed order lines.

    The feed redelivers messages, and some arrive weeks late. Late messages are never dropped, and
    ``days_late`` records the delay.
    """
    return ingest_order_lines(
        stream_feed(spark, data_dir), TableStore(spark, output_dir), every
    )


def stream_daily_warehouse_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each warehouse's daily line count, order count, GMV and AOV.

    Lines are aggregated by order date, so late-arriving data updates past days.
    """
    return upsert_daily_sales(
        stream_feed(spark, data_dir), TableStore(spark, output_dir), every
    )


def stream_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's activity, spend, lifetime value and churn flag.

    State is initialized from the stored order lines, so metrics cover both history and the feed.
    """
    feed = stream_feed(spark, data_dir)
    history = read_order_lines(spark, data_dir)
    return upsert_customer_totals(feed, history, TableStore(spark, output_dir), every)


def stream_sku_pair_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the number of orders containing each SKU pair.

    An order's lines may arrive days apart; a pair is counted when its second SKU arrives.
    """
    return upsert_pair_counts(
        stream_feed(spark, data_dir), TableStore(spark, output_dir), every
    )


def stream_price_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each incoming line with an outlier price, to catch errors early.

    An outlier is more than 1.5 IQR outside the quartiles of the SKU's historical prices.
    """
    feed = stream_feed(spark, data_dir)
    history = read_order_lines(spark, data_dir)
    return flag_price_outliers(feed, history, TableStore(spark, output_dir), every)
