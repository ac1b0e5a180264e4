"""Co-occurrence counts for pairs of SKUs bought in the same order.

The number of pairs is quadratic in order size. When only frequent pairs are needed, infrequent
SKUs are pruned before pair generation. An order that is still large is salted by SKU hash into
parts, and each pair of parts forms a *tile* that is processed independently. This bounds the items
a task collects at once to a single tile, without truncating or dropping any order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.numeric import as_written, unit_sum
from tallyline.operators.baskets import (
    find_frequent_skus,
    count_orders,
    filter_item_lines,
    filter_lines_by_skus,
    aggregate_order_items,
    count_lines_per_sku,
)
from tallyline.stats import joins
from tallyline.stats.joins import SALT, hot_keys, replicate_across_salts, salt_rows
from tallyline.stats.ranking import top_n
from tallyline.storage.scratch import materialize

SKUS_PER_PART = 256
# Number of best-selling SKUs used in the first pass of the top-pairs search.
TRIAL_SKUS = 64
PAIR = ("sku_a", "sku_b")
TILE = ("order_id", "low_part", "high_part")


@dataclass(frozen=True)
class OrderSizes:
    """Order size statistics used to handle skew.

    ``n_orders`` counts orders with at least one SKU. ``large`` holds the orders to split, and
    ``large_dominate`` is true if they account for most pairs. ``crowded`` holds the orders with
    too many lines for one task, regardless of their SKU count.
    """

    n_orders: int
    large: DataFrame
    large_dominate: bool
    crowded: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "OrderSizes":
        """Compute order size statistics from order lines.

        SKU counts only guide splitting, so an approximate count with map-side aggregation suffices.
        """
        sizes = filter_item_lines(lines).groupBy("order_id")
        n_skus = F.approx_count_distinct("sku_id", rsd=0.2).alias("n_skus")
        sizes = sizes.agg(n_skus, F.count("*").alias("n_lines"))
        is_large = f"n_skus > {SKUS_PER_PART}"
        has_many_lines = f"n_lines > {joins.ROWS_PER_PART}"
        skewed_order_id = F.expr(
            f"if({is_large} OR {has_many_lines}, order_id, NULL) AS order_id"
        )
        agg_exprs = "count(*) n", "max(n_skus) n_skus", "max(n_lines) n_lines"
        agg_exprs += ("sum(pow(n_skus, 2)) n_pairs",)
        summary = materialize(
            sizes.groupBy(skewed_order_id).agg(*map(F.expr, agg_exprs))
        )
        n_orders, excess_pairs = summary.selectExpr(
            "coalesce(sum(n), 0)",
            f"coalesce(sum(if({is_large}, n_pairs, -n_pairs)), 0)",
        ).first()
        large_orders = hot_keys(summary, "order_id", "n_skus", SKUS_PER_PART)
        hot_orders = hot_keys(summary, "order_id", "n_lines", joins.ROWS_PER_PART)
        return cls(n_orders, large_orders, excess_pairs > 0, hot_orders)


def order_contents(lines: DataFrame, sizes: OrderSizes) -> DataFrame:
    """Collect each order's SKUs and net units into an ``items`` array.

    Returns one row per order, or one per part for large orders, which are flagged ``in_large``.
    This takes one shuffle; only ``sizes.crowded`` orders need another to pre-aggregate their lines.
    """
    item_lines = filter_item_lines(lines).select("order_id", "sku_id", "quantity")
    hot_orders = F.broadcast(sizes.crowded)
    pre_aggregated = aggregate_order_items(
        item_lines.join(hot_orders, "order_id", "semi")
    )
    item_lines = item_lines.join(hot_orders, "order_id", "anti").union(pre_aggregated)
    return (
        salt_rows(item_lines, sizes.large, "order_id", F.hash("sku_id"))
        .repartition("order_id", SALT)
        .groupBy("order_id", SALT, "sku_id")
        .agg(unit_sum().alias("quantity"))
        .groupBy("order_id", SALT)
        .agg(F.collect_list(F.struct("sku_id", "quantity")).alias("items"))
        .join(F.broadcast(sizes.large), "order_id", "left")
        .selectExpr("order_id", "items", "_parts IS NOT NULL AS in_large")
    )


def explode_order_items(contents: DataFrame) -> DataFrame:
    """Explode :func:`order_contents` into one row per order and SKU."""
    return contents.selectExpr("order_id", "inline(items)", "in_large")


def _replicate_to_tiles(items: DataFrame, large_orders: DataFrame | None) -> DataFrame:
    """Replicate each item to every tile that includes its part.

    An order that is not in ``large_orders`` forms a single tile.
    """
    if large_orders is None:
        return items.selectExpr("*", "0 AS part", "0 AS low_part", "0 AS high_part")
    salted = salt_rows(
        items, large_orders, "order_id", F.hash("sku_id")
    ).withColumnRenamed(SALT, "part")
    return replicate_across_salts(salted, large_orders, "order_id").selectExpr(
        "*", f"least(part, {SALT}) AS low_part", f"greatest(part, {SALT}) AS high_part"
    )


def _pairs_of_tiles(tiled: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Generate each order's SKU pairs, with ``sku_a < sku_b``.

    To avoid duplicates, a pair is emitted only by the tile that matches the parts of its two SKUs.
    """
    fields = ("sku", "part", *measures)
    inline_exprs = [
        f"inline(items) AS ({', '.join(f'{name}_{side}' for name in fields)})"
        for side in "ab"
    ]
    return (
        tiled.groupBy(*TILE)
        .agg(F.collect_set(F.struct("sku_id", "part", *measures)).alias("items"))
        .selectExpr("*", inline_exprs[0])
        .selectExpr("*", inline_exprs[1])
        .filter("part_a + part_b = low_part + high_part AND sku_a < sku_b")
    )


def _item_pairs(items: DataFrame, large_orders: DataFrame | None) -> DataFrame:
    """Generate each order's SKU pairs with their quantities.

    ``items`` has one row per order and SKU, so map-side aggregation would not reduce the shuffle.
    """
    return _pairs_of_tiles(
        _replicate_to_tiles(items, large_orders).repartition(*TILE), ["quantity"]
    )


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    product_sum = F.expr("sum(quantity_a * quantity_b) AS products")
    return pairs.groupBy(*PAIR).agg(F.count("*").alias("n_orders"), product_sum)


def pair_totals(items: DataFrame, large_orders: DataFrame | None = None) -> DataFrame:
    """Compute ``n_orders`` and the dot product of quantities for each co-occurring SKU pair."""
    return _aggregate_pairs(_item_pairs(items, large_orders))


def pair_totals_from_contents(
    contents: DataFrame, large_orders: DataFrame
) -> DataFrame:
    """Compute :func:`pair_totals` from :func:`order_contents`, regrouping only large orders."""
    small_order_pairs = (
        contents.filter("NOT in_large")
        .selectExpr("items", "inline(items) AS (sku_a, quantity_a)")
        .selectExpr("sku_a", "quantity_a", "inline(items) AS (sku_b, quantity_b)")
        .filter("sku_a < sku_b")
    )
    large_order_pairs = _item_pairs(
        explode_order_items(contents.filter("in_large")), large_orders
    )
    return _aggregate_pairs(
        small_order_pairs.union(large_order_pairs.select(*small_order_pairs.columns))
    )


def _count_pairs_for_skus(lines: DataFrame, skus: DataFrame, n_skus: int) -> DataFrame:
    """Count orders per pair of the given SKUs. ``n_skus`` is an upper bound on the SKU count."""
    filtered_lines = filter_lines_by_skus(lines, skus, n_skus)
    large_orders = (
        OrderSizes.of(filtered_lines).large if n_skus > 2 * SKUS_PER_PART else None
    )
    tiled = _replicate_to_tiles(
        filtered_lines.select("order_id", "sku_id"), large_orders
    )
    return _pairs_of_tiles(tiled).groupBy(*PAIR).agg(F.count("*").alias("n_orders"))


def top_pairs(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the exact top ``n`` SKU pairs by order count.

    A first pass over the best sellers gives a lower bound on the count at rank ``n``. A pair's
    order count cannot exceed either SKU's line count, so a second pass is needed only if other
    SKUs also reach that bound.
    """
    sku_counts = count_lines_per_sku(lines)
    sort_order = [F.desc("n_orders"), *PAIR]
    top_skus = sku_counts.orderBy(F.desc("n_lines"), "sku_id").limit(TRIAL_SKUS)
    candidates = materialize(
        top_n(_count_pairs_for_skus(lines, top_skus, TRIAL_SKUS), sort_order, n)
    )
    nth_pair = candidates.filter(F.col("rank") == n).first()
    min_orders = nth_pair.n_orders if nth_pair else 1
    if sku_counts.filter(F.col("n_lines") >= min_orders).count() <= TRIAL_SKUS:
        return candidates
    return top_n(
        _count_pairs_for_skus(
            lines, *find_frequent_skus(lines, sku_counts, min_orders)
        ),
        sort_order,
        n,
    )


def frequent_pairs(lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the pairs whose support (``n_orders / total_orders``) is at least ``min_support``."""
    total_orders, sku_counts = run_concurrently(
        lines.sparkSession,
        lambda: count_orders(lines),
        lambda: count_lines_per_sku(lines),
    )
    min_orders = math.ceil(as_written(min_support) * total_orders)
    return (
        _count_pairs_for_skus(lines, *find_frequent_skus(lines, sku_counts, min_orders))
        .filter(F.col("n_orders") >= min_orders)
        .withColumn("total_orders", F.lit(total_orders).cast("long"))
    )
