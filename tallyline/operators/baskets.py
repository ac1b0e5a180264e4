"""Basket analysis: order contents and the most common SKU combinations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import (
    ColumnOrName,
    to_column,
    double,
    money_sum,
    unit_sum,
)
from tallyline.stats.joins import broadcast_if_small
from tallyline.stats.ranking import top_n
from tallyline.storage.scratch import materialize

SEPARATOR = ","
# Above this many candidate SKUs (selected by line count), filter by exact order count.
MAX_UNVERIFIED_SKUS = 1024


def format_sku_list(skus: ColumnOrName) -> Column:
    """Format an array of SKU ids as a comma-separated string."""
    return F.array_join(to_column(skus).cast("array<string>"), SEPARATOR)


def filter_item_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null order id and SKU id. Basket analyses ignore the others."""
    return lines.filter("order_id IS NOT NULL AND sku_id IS NOT NULL")


def aggregate_order_items(lines: DataFrame) -> DataFrame:
    """Sum net units per order and SKU."""
    return (
        filter_item_lines(lines)
        .groupBy("order_id", "sku_id")
        .agg(unit_sum().alias("quantity"))
    )


def count_orders(lines: DataFrame) -> int:
    """Count distinct orders with at least one SKU."""
    return filter_item_lines(lines).select("order_id").distinct().count()


def count_lines_per_sku(lines: DataFrame) -> DataFrame:
    """Materialize ``n_lines`` per SKU, a cheap upper bound on its order count."""
    return materialize(
        filter_item_lines(lines).groupBy("sku_id").agg(F.count("*").alias("n_lines"))
    )


def find_frequent_skus(
    lines: DataFrame, line_counts: DataFrame, min_orders: int
) -> tuple[DataFrame, int]:
    """Return the SKUs that appear in at least ``min_orders`` orders, and the number of such SKUs.

    A small result may include false positives that meet the threshold only by line count, because
    keeping them is cheaper than counting distinct orders.
    """
    skus = line_counts.filter(F.col("n_lines") >= min_orders)
    n_skus = skus.count()
    if n_skus <= MAX_UNVERIFIED_SKUS:
        return skus, n_skus
    skus = materialize(
        filter_lines_by_skus(lines, skus, n_skus)
        .groupBy("sku_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
        .filter(F.col("n_orders") >= min_orders)
    )
    return skus, skus.count()


def filter_lines_by_skus(lines: DataFrame, skus: DataFrame, n_skus: int) -> DataFrame:
    """Semi-join :func:`filter_item_lines` with ``skus``, which has at most ``n_skus`` rows."""
    return filter_item_lines(lines).join(
        broadcast_if_small(skus, n_skus), "sku_id", "left_semi"
    )


def build_totals_and_baskets(lines: DataFrame) -> DataFrame:
    """Compute each order's totals and basket (the SKUs with positive units after returns).

    Lines are pre-aggregated per SKU, so task memory per order is bounded by the basket size.
    """
    items = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id", "sku_id")
        .agg(
            F.count("*").alias("n_lines"),
            unit_sum().alias("quantity"),
            money_sum().alias("gmv"),
        )
    )
    basket_skus = F.expr("sort_array(collect_list(if(quantity > 0, sku_id, NULL)))")
    # An order's items span partitions, so map-side aggregation would only add a sort.
    orders = items.repartition("order_id").groupBy("order_id")
    return orders.agg(
        F.sum("n_lines").alias("n_lines"),
        unit_sum().alias("items_per_order"),
        double(F.sum("gmv")).alias("total_gmv"),
        F.count("sku_id").alias("unique_skus"),
        format_sku_list(basket_skus).alias("basket"),
    )


def find_top_combinations(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most common full SKU lists of multi-item orders, with one entry per line.

    Orders are fingerprinted by two sums of 64-bit SKU hashes, which are commutative and aggregate
    map-side. Combinations are pruned by count and first SKU, then each candidate's SKU list is
    built from one representative order. A very large order is collected only if it is a candidate.
    """
    item_lines = filter_item_lines(lines).select("order_id", "sku_id")
    fingerprint = [
        F.expr(f"sum(cast(xxhash64({seed}, sku_id) AS decimal(28))) AS hash_{seed}")
        for seed in (1, 2)
    ]
    combination_counts = materialize(
        item_lines.groupBy("order_id")
        .agg(
            *fingerprint,
            F.min("sku_id").alias("first_sku"),
            F.max("sku_id").alias("last_sku"),
        )
        .filter("first_sku < last_sku")
        .groupBy("hash_1", "hash_2", "first_sku")
        .agg(F.count("*").alias("n_orders"), F.min("order_id").alias("order_id"))
        .selectExpr(
            "order_id",
            "n_orders",
            f"substring_index(first_sku, '{SEPARATOR}', 1) || '{SEPARATOR}' AS opening",
        )
    )
    sort_key = F.expr("struct(-n_orders AS rarity, opening)")
    cutoff_key = (
        combination_counts.orderBy(F.desc("n_orders"), "opening")
        .limit(n)
        .agg(F.max(sort_key))
        .scalar()
    )
    candidates = materialize(combination_counts.filter(sort_key <= cutoff_key))
    combinations = (
        item_lines.join(broadcast_if_small(candidates, candidates.count()), "order_id")
        .groupBy("order_id", "n_orders")
        .agg(
            format_sku_list(F.sort_array(F.collect_list("sku_id"))).alias("combination")
        )
        .select("combination", "n_orders")
    )
    return top_n(combinations, [F.desc("n_orders"), "combination"], n)
