"""Market basket and SKU correlation queries and jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import baskets, itemsets, pairs, sku_correlation
from tallyline.operators.itemsets import MIN_SUPPORT
from tallyline.operators.sku_series import SkuSeries
from tallyline.operators.skus import top_sku_ids, sku_totals
from tallyline.plans.catalog import Settings, publish_tables
from tallyline.sources.order_lines import read_order_lines


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_orders: int = 1,
) -> DataFrame:
    """Mine frequent SKU itemsets of any size.

    An itemset must meet ``min_support`` and appear in at least ``min_orders`` orders.
    """
    lines = read_order_lines(spark, data_dir)
    return itemsets.format_itemsets(
        itemsets.mine_frequent_itemsets(lines, min_support, min_orders)
    )


def market_basket_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Publish association rules and their frequent itemsets, and return the rules.

    Every antecedent/consequent split of a frequent itemset with lift >= 1 is a rule. The top ten by
    lift are ranked as candidates for bundling and product placement.
    """
    tables = ("market_basket_analysis", "frequent_itemsets")
    return publish_tables(
        spark, data_dir, output_dir, tables, Settings(min_support=min_support)
    )


def filtered_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.02,
    min_confidence: float = 0.5,
    min_lift: float = 1.0,
) -> DataFrame:
    """Filter association rules by minimum support, confidence and lift.

    All three thresholds are inclusive, and the result may be empty.
    """
    frequent = itemsets.mine_frequent_itemsets(
        read_order_lines(spark, data_dir), min_support
    )
    return itemsets.filtered_rules(frequent, min_confidence, min_lift)


def cross_sell_suggestions(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, n: int = 3
) -> DataFrame:
    """Recommend up to ``n`` additional SKUs per order, ranked by lift.

    A SKU qualifies if it is the consequent of an association rule whose antecedent is contained in
    the order.
    """
    return itemsets.recommend_cross_sell(
        itemsets.mine_frequent_itemsets(read_order_lines(spark, data_dir), min_support),
        n,
    )


def common_sku_combinations(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` most common SKU combinations among multi-item orders.

    Orders must match line for line. These are combinations that customers already buy as bundles.
    """
    return baskets.find_top_combinations(read_order_lines(spark, data_dir), n)


def top_sku_pairs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` SKU pairs that co-occur in the most orders.

    Each order counts once per pair, regardless of its quantities or other SKUs.
    """
    return pairs.top_pairs(read_order_lines(spark, data_dir), n)


def approx_frequent_sku_pairs(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Find all SKU pairs that meet ``min_support`` without counting every pair.

    Pruning infrequent SKUs makes counting cheap enough that ``approx_orders`` is in fact exact.
    """
    frequent = pairs.frequent_pairs(read_order_lines(spark, data_dir), min_support)
    return frequent.withColumnRenamed("n_orders", "approx_orders")


def sku_order_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sparse correlation matrix of per-order quantities for all SKUs.

    Only pairs that share an order are stored. The remaining entries can be derived from the means
    and standard deviations published in ``sku_order_moments``.
    """
    tables = ("sku_order_correlation", "sku_order_moments")
    return publish_tables(spark, data_dir, output_dir, tables)


def top_correlated_sku_pairs(
    spark: SparkSession, data_dir: str, n: int = 30
) -> DataFrame:
    """Return the top ``n`` SKU pairs by correlation of per-order quantities.

    Unlike co-occurrence counts, correlation does not favour best sellers. Perfect correlations are
    excluded, and each pair is listed in both directions.
    """
    series = SkuSeries.of(read_order_lines(spark, data_dir))
    return sku_correlation.top_correlated_pairs(series, n)


def top_sku_order_correlation(
    spark: SparkSession, data_dir: str, n: int = 50
) -> DataFrame:
    """Return the dense per-order correlation matrix of the top SKUs by GMV, for a heat map."""
    lines = read_order_lines(spark, data_dir)
    return sku_correlation.correlation_block(
        lines, top_sku_ids(sku_totals(lines), "gmv", n)
    )


def top_sku_daily_correlation(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Correlate the daily quantities of the top ``n`` SKUs by GMV.

    Correlated SKUs need not share any order, but tend to run low on stock at the same time.
    """
    lines = read_order_lines(spark, data_dir)
    return sku_correlation.daily_correlations(lines, sku_totals(lines), n)


def sku_affinity_groups(
    spark: SparkSession, data_dir: str, min_r: float = 0.2, min_shared: int = 2
) -> DataFrame:
    """Group SKUs that sell together, as candidates for bundles.

    Groups are the connected components of a graph in which an edge joins two SKUs with at least
    ``min_shared`` common orders and a correlation of at least ``min_r``.
    """
    series = SkuSeries.of(read_order_lines(spark, data_dir))
    return sku_correlation.affinity_groups(series, min_r, min_shared)
