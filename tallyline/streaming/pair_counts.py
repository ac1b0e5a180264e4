"""Incremental SKU co-purchase counts for orders whose lines may arrive in different batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators import pairs
from tallyline.operators.pairs import PAIR
from tallyline.stats.joins import SALT, hot_keys, replicate_across_salts, salt_rows
from tallyline.storage.lookup import build_key_filter
from tallyline.storage.scratch import materialize
from tallyline.storage.store import Commit, TableStore
from tallyline.streaming.runner import run_stream

SEEN_ITEMS_TABLE = "paired_order_items"
PAIR_COUNTS_TABLE = "sku_pair_counts"


def count_new_pairs(new_items: DataFrame, seen_items: DataFrame | None) -> DataFrame:
    """Count orders per SKU pair formed among ``new_items`` or between them and ``seen_items``."""
    order_items = new_items.withColumn("is_new", F.lit(True))
    if seen_items is not None:
        prior_items = materialize(
            seen_items.transform(build_key_filter(new_items, ["order_id"]))
        )
        order_items = order_items.unionByName(
            prior_items.withColumn("is_new", F.lit(False))
        )
    order_sizes = order_items.groupBy("order_id").agg(F.count("*").alias("n_skus"))
    hot_orders = hot_keys(order_sizes, "order_id", "n_skus", pairs.SKUS_PER_PART)
    # Salt large orders by SKU hash to limit skew, and replicate each new item across all salts.
    replicated = replicate_across_salts(
        new_items.withColumnRenamed("sku_id", "sku_a"), hot_orders, "order_id"
    )
    order_items = order_items.withColumnRenamed("sku_id", "sku_b")
    salted = salt_rows(order_items, hot_orders, "order_id", F.hash("sku_b"))
    # The join fans out, so fix the partition count to stop AQE from coalescing its small inputs.
    n_partitions = int(new_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["order_id", SALT]
    return (
        replicated.repartition(n_partitions, *join_keys)
        .join(salted.repartition(n_partitions, *join_keys).hint("merge"), join_keys)
        .filter("sku_a < sku_b OR NOT is_new")
        .groupBy(F.least(*PAIR).alias("sku_a"), F.greatest(*PAIR).alias("sku_b"))
        .agg(F.count("*").alias("n_orders"))
    )


def upsert_pair_counts(
    feed: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> DataFrame:
    """Increment the stored order counts for the SKU pairs that each batch forms.

    Items are deduplicated by order and SKU, which also drops redelivered messages.
    """
    items = feed.select("order_id", "sku_id").dropna().dropDuplicates()

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        new_items = commit.append(SEEN_ITEMS_TABLE, batch, ["order_id"])
        commit.upsert_sums(
            PAIR_COUNTS_TABLE,
            count_new_pairs(new_items, store.get(SEEN_ITEMS_TABLE)),
            PAIR,
        )

    run_stream(PAIR_COUNTS_TABLE, items, store, apply_batch, trigger_interval)
    schema_template = items.selectExpr(
        "sku_id AS sku_a", "sku_id AS sku_b", "0L AS n_orders"
    )
    return store.read_or_empty(PAIR_COUNTS_TABLE, schema_template.schema)
