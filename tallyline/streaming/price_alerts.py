"""Alerts for incoming order lines whose unit price is an outlier against the SKU's history."""

from pyspark.sql import DataFrame

from tallyline.functions.numeric import unit_price
from tallyline.operators.pricing import outlier_side, price_quartiles
from tallyline.stats.joins import lookup_join
from tallyline.storage.store import TableStore
from tallyline.streaming.runner import append_stream, deduplicate_messages

QUARTILES_TABLE = "sku_price_quartiles"
ALERTS_TABLE = "price_alerts"


def flag_price_outliers(
    feed: DataFrame,
    history: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append one alert per message whose unit price is outside its SKU's IQR bounds.

    Quartiles are persisted on the first run, so restarts use the same thresholds. Deduplication
    runs after the outlier filter, so only flagged messages are held in streaming state.
    """
    if QUARTILES_TABLE not in store:
        with store.commit() as commit:
            commit.replace(QUARTILES_TABLE, price_quartiles(history))
    outliers = (
        lookup_join(feed, store.read(QUARTILES_TABLE), "sku_id", "inner")
        .withColumn("unit_price", unit_price())
        .select("message_id", "order_id", "sku_id", "unit_price", "p25", "p75")
        .withColumn("side", outlier_side("unit_price"))
        .filter("side IS NOT NULL")
    )
    return append_stream(
        ALERTS_TABLE, deduplicate_messages(outliers), store, trigger_interval
    )
