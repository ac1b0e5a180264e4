"""Customer metrics, bootstrapped from historical data and updated incrementally from the feed.

Recency and churn change for every customer whenever the latest order date advances. Only
per-customer aggregates are stored and the rest is derived at read time, so a batch writes only the
customers it contains. Each customer has one row per source (history and feed). The feed totals are
held in streaming state, so a batch does not need to read the stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import double, money_sum
from tallyline.operators.customers import CHURN_DAYS, is_churned, with_recency
from tallyline.operators.lifetime_value import clv
from tallyline.storage.scratch import materialize
from tallyline.storage.store import TableStore
from tallyline.streaming.runner import deduplicate_messages, run_stream

CUSTOMER_TOTALS_TABLE = "customer_totals"
# Guest orders also advance the latest date. Keys cannot be null, so user_id is wrapped in a struct.
CUSTOMER_KEY = ["buyer", "source"]


def _aggregate_customer_totals(lines: DataFrame, source: str) -> DataFrame:
    return lines.groupBy(F.struct("user_id").alias("buyer")).agg(
        F.lit(source).alias("source"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count("order_id").alias("frequency"),
        money_sum().cast("decimal(38,2)").alias("monetary"),
    )


def upsert_customer_totals(
    feed: DataFrame,
    history: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Backfill historical totals on the first run, then upsert the customers in each batch."""
    if CUSTOMER_TOTALS_TABLE not in store:
        with store.commit() as commit:
            commit.replace(
                CUSTOMER_TOTALS_TABLE, _aggregate_customer_totals(history, "history")
            )

    lines = feed.select("message_id", "order_id", "user_id", "order_date", "placed_gmv")
    run_stream(
        CUSTOMER_TOTALS_TABLE,
        _aggregate_customer_totals(deduplicate_messages(lines), "feed"),
        store,
        lambda batch, commit: commit.upsert(CUSTOMER_TOTALS_TABLE, batch, CUSTOMER_KEY),
        trigger_interval,
    )
    return read_customer_metrics(store)


def read_customer_metrics(store: TableStore, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Compute each customer's current metrics from the stored totals."""
    by_customer = store.read(CUSTOMER_TOTALS_TABLE).groupBy("buyer.user_id")
    totals = by_customer.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )
    return with_recency(materialize(totals)).select(
        "user_id",
        "first_date",
        "last_date",
        "frequency",
        double("monetary").alias("monetary"),
        "recency",
        clv().alias("clv"),
        is_churned(churn_days).alias("is_churned"),
    )
