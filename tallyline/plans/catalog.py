"""Registry of the tables published by pages and reports, and their shared intermediate results.

A table named after a query holds that query's result. A job is a list of table names: its tables
are built concurrently, shared dependencies are computed once, and a derived table reads the
written output of its upstream table.
"""

import threading
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyline.concurrency import run_concurrently
from tallyline.functions.numeric import unit_price
from tallyline.operators import (
    baskets,
    cohorts,
    customers,
    itemsets,
    lifetime_value,
    orders,
    pairs,
    pricing,
    profiling,
    rfm,
    seasonality,
    sku_correlation,
    skus,
    tiers,
    trends,
    warehouses,
)
from tallyline.operators.sku_series import SkuSeries
from tallyline.session import sized_tasks
from tallyline.sources.order_lines import read_order_lines
from tallyline.stats.quantiles import summarize
from tallyline.storage.scratch import materialize
from tallyline.storage.store import Commit, TableStore

# Counting distinct orders per customer costs an extra shuffle, and only these tables need it.
TABLES_WITH_ORDER_COUNTS = {
    "customer_behavior_page",
    "customer_metric_summary",
    "retention_churn_rates",
}


@dataclass(frozen=True)
class Settings:
    """User-configurable parameters for the published tables."""

    top_n: int = 10
    top_metric: str = "quantity"
    correlation_skus: int = 10
    min_support: float = itemsets.MIN_SUPPORT
    min_confidence: float = 0.5
    min_lift: float = 1.0
    churn_days: int = customers.CHURN_DAYS

    def __post_init__(self):
        if self.top_metric not in skus.RANKING_METRICS:
            raise ValueError(
                f"top_metric must be one of {', '.join(skus.RANKING_METRICS)}."
            )
        if min(self.top_n, self.correlation_skus) < 1:
            raise ValueError("top_n and correlation_skus must be at least 1.")
        if not (0 <= self.min_support <= 1 and 0 <= self.min_confidence <= 1):
            raise ValueError("min_support and min_confidence must lie between 0 and 1.")


def _locked_cached_property(compute: Callable) -> property:
    """Create a thread-safe cached property of :class:`Analysis`, computed on first access."""
    return property(lambda self: self._once(compute, lambda: compute(self)))


class Analysis:
    """Per-job context holding the order lines, shared aggregates and tables written so far.

    A DataFrame resolves its input files when it is created, so files that arrive while the job runs
    are not visible to any of its tables.
    """

    def __init__(
        self,
        write_table: Callable,
        lines: DataFrame,
        settings: Settings,
        count_orders: bool,
    ):
        self.lines = lines
        self.settings = settings
        self._write = write_table
        self._count_orders = count_orders
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, object] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the written table, building it and adding it to the commit on first access."""
        return self._once(name, lambda: self._write(name, TABLES[name](self)))

    def _once(self, key: Hashable, compute: Callable):
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    @_locked_cached_property
    def customers(self) -> DataFrame:
        return customers.customer_metrics(self.lines, self._count_orders)

    @_locked_cached_property
    def days(self) -> DataFrame:
        return materialize(trends.daily_totals(self.lines))

    @_locked_cached_property
    def order_days(self) -> DataFrame:
        return materialize(trends.order_days(self.lines))

    @_locked_cached_property
    def orders(self) -> DataFrame:
        return materialize(orders.order_totals(self.lines))

    @_locked_cached_property
    def order_types(self) -> DataFrame:
        return materialize(orders.order_types(self.lines))

    @_locked_cached_property
    def skus(self) -> DataFrame:
        return materialize(skus.sku_totals(self.lines))

    @_locked_cached_property
    def sku_months(self) -> DataFrame:
        return materialize(skus.sku_months(self.lines))

    @_locked_cached_property
    def frequent_sets(self) -> itemsets.FrequentItemsets:
        return itemsets.mine_frequent_itemsets(self.lines, self.settings.min_support)

    @_locked_cached_property
    def series(self) -> SkuSeries:
        return SkuSeries.of(self.lines)


TABLES: dict[str, Callable[[Analysis], DataFrame]] = {
    # Order line profiling
    "data_overview_page": lambda a: profiling.column_profile(a.lines),
    "preview_lines": lambda a: profiling.preview(a.lines),
    "numeric_summary": lambda a: summarize(a.lines, ["quantity", "placed_gmv"]),
    "order_date_summary": lambda a: profiling.date_summary(a.lines),
    "line_value_summary": lambda a: profiling.line_value_summary(a.lines, a.orders),
    "gmv_histogram": lambda a: profiling.gmv_histogram(a.lines),
    # Customers
    "customer_behavior_page": lambda a: customers.customer_behavior(
        a.customers, a.settings.churn_days
    ),
    "customer_metric_summary": lambda a: customers.metric_summary(a.customers),
    "purchase_frequency_histogram": lambda a: customers.frequency_histogram(
        a.customers
    ),
    "top_customers": lambda a: customers.top_customers(a.customers),
    "retention_churn_rates": lambda a: customers.retention_churn_rates(
        a.customers, a.settings.churn_days
    ),
    "rfm_segmentation": lambda a: rfm.segments(a.customers),
    "rfm_segment_counts": lambda a: rfm.segment_counts(a["rfm_segmentation"]),
    "sample_segmented_customers": lambda a: rfm.sample_customers(a["rfm_segmentation"]),
    "rfm_standardized": lambda a: rfm.standardized(a.customers),
    "rfm_correlation": lambda a: rfm.correlation(a.customers),
    "customer_tiers": lambda a: tiers.customer_tiers(a.customers),
    "customer_segment_page": lambda a: tiers.tier_sku_shares(
        a.lines, a["customer_tiers"]
    ),
    "tier_top_skus": lambda a: tiers.tier_top_skus(a["customer_segment_page"]),
    "cohort_analysis": lambda a: cohorts.build_cohort_table(
        cohorts.aggregate_customer_months(a.lines)
    ),
    "cohort_period_summary": lambda a: cohorts.summarize_periods(a["cohort_analysis"]),
    # Lifetime value
    "lifetime_value_analysis": lambda a: lifetime_value.customer_values(a.customers),
    "clv_correlation": lambda a: lifetime_value.correlation(a.customers),
    "clv_factor_fit": lambda a: lifetime_value.factor_fit(a.customers),
    "clv_segment_summary": lambda a: lifetime_value.segment_summary(
        a["lifetime_value_analysis"]
    ),
    "customer_value_distributions": lambda a: lifetime_value.distributions(a.customers),
    # Sales trends and warehouses
    "sales_trends_page": lambda a: trends.sales_series(a.days),
    "sales_period_summary": lambda a: trends.period_summary(a.days),
    "peak_sales_periods": lambda a: trends.peak_periods(a.days),
    "sales_seasonality_grid": lambda a: trends.seasonality_grid(a.days),
    "promotion_opportunities": lambda a: trends.promotion_opportunities(a.days),
    "daily_aov": lambda a: trends.daily_aov(a.order_days),
    "calendar_aov": lambda a: trends.calendar_aov(a.order_days),
    "aov_sales_correlation": lambda a: trends.aov_sales_correlation(a.order_days),
    "warehouse_performance": lambda a: warehouses.performance(a.lines),
    # SKUs
    "sku_performance_page": lambda a: skus.abc_classes(a.skus),
    "abc_summary": lambda a: skus.abc_summary(a["sku_performance_page"]),
    "top_skus": lambda a: skus.top_skus(a.skus),
    "selected_top_skus": lambda a: skus.top_skus(
        a.skus, [a.settings.top_metric], a.settings.top_n
    ),
    "time_based_page": lambda a: skus.best_sellers_by_month(a.sku_months),
    "sku_yearly_growth": lambda a: skus.yearly_growth(a.sku_months),
    "sku_seasonality_scores": lambda a: seasonality.scores(a.sku_months),
    "sku_analysis_page": lambda a: skus.leaderboards(
        a["top_correlated_sku_pairs"],
        a["sku_yearly_growth"],
        a["sku_seasonality_scores"],
        a["sku_price_variability"],
    ),
    # Market basket analysis and SKU correlation
    "frequent_itemsets": lambda a: itemsets.format_itemsets(a.frequent_sets),
    "market_basket_analysis": lambda a: itemsets.ranked_rules(a.frequent_sets),
    "filtered_association_rules": lambda a: itemsets.filtered_rules(
        a.frequent_sets, a.settings.min_confidence, a.settings.min_lift
    ),
    "top_association_rules": lambda a: itemsets.top_rules(a.frequent_sets, 5),
    "common_sku_combinations": lambda a: baskets.find_top_combinations(a.lines),
    "top_sku_pairs": lambda a: pairs.top_pairs(a.lines),
    "sku_order_correlation": lambda a: sku_correlation.order_correlations(a.series),
    "sku_order_moments": lambda a: sku_correlation.order_moments(a.series),
    "sku_correlation_heatmap": lambda a: sku_correlation.matrix_row_stats(
        a["sku_order_correlation"], a["sku_order_moments"]
    ),
    "top_correlated_sku_pairs": lambda a: sku_correlation.top_correlated_pairs(
        a.series, listed=a["sku_order_correlation"]
    ),
    "top_sku_daily_correlation": lambda a: sku_correlation.daily_correlations(
        a.lines, a.skus, a.settings.correlation_skus
    ),
    # Orders
    "order_size_analysis": lambda a: orders.size_distribution(a.orders),
    "order_size_summary": lambda a: orders.size_summary(a.orders),
    "order_size_density": lambda a: orders.size_density(a.orders),
    "sku_diversity_distribution": lambda a: orders.sku_diversity(a.orders),
    "sku_diversity_summary": lambda a: summarize(a.orders, ["unique_skus"], "n_lines"),
    "single_vs_multi_unit_orders": lambda a: orders.single_vs_multi_unit(a.orders),
    "multi_item_orders_page": lambda a: orders.single_vs_multi_item(a.order_types),
    "order_seasonal_patterns": lambda a: orders.seasonal_patterns(a.lines),
    # Prices
    "sku_price_variability": lambda a: pricing.price_variability(a.skus),
    "unit_price_summary": lambda a: summarize(a.lines, {"unit_price": unit_price()}),
    "top_skus_by_unit_price": lambda a: skus.top_skus(a.skus, ["unit_price"]),
    "unit_price_distribution": lambda a: pricing.price_distribution(a.lines),
    "unit_price_box_stats": lambda a: pricing.price_box_stats(a.lines, a.order_types),
    "price_sensitivity_analysis": lambda a: pricing.price_sensitivity(a.lines, a.skus),
    "top_sku_price_points": lambda a: pricing.price_points(a.lines, a.skus),
    "elasticity_distribution": lambda a: pricing.elasticity_distribution(
        a["price_sensitivity_analysis"]
    ),
}


def write_tables(
    commit: Commit,
    lines: DataFrame,
    names: Sequence[str],
    settings: Settings,
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Build the named tables from ``lines``, write them to ``commit`` and return them by name.

    ``prefix`` is prepended to the stored names so tables built with different settings can coexist.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return commit.replace(prefix + name, df)

    count_orders = not TABLES_WITH_ORDER_COUNTS.isdisjoint(names)
    analysis = Analysis(write_table, lines, settings, count_orders)
    tasks = [lambda name=name: analysis[name] for name in names]
    return dict(zip(names, run_concurrently(lines.sparkSession, *tasks)))


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    names: Sequence[str],
    settings: Settings = Settings(),
) -> DataFrame:
    """Read the order lines, publish the named tables in a single commit and return the first."""
    lines = read_order_lines(spark, data_dir)
    with sized_tasks(lines), TableStore(spark, output_dir).commit() as commit:
        return write_tables(commit, lines, names, settings)[names[0]]
