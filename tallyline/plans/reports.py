"""The two end-to-end reports. Each publishes its tables in one commit and returns a summary row.

Summary metrics are computed from the written tables, so the two are always consistent.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.reshape import create_single_row_df
from tallyline.operators.pricing import HIGHLY_ELASTIC
from tallyline.plans.catalog import Settings, write_tables
from tallyline.plans.lifetime_value import LIFETIME_VALUE_TABLES
from tallyline.plans.loading import load_exports_into
from tallyline.plans.pricing import PRICING_TABLES
from tallyline.session import sized_tasks
from tallyline.sources.order_lines import LINE_COLUMNS, read_order_lines
from tallyline.storage.store import TableStore

# List the slowest dependency chains first so that faster tables run concurrently with them.
BATCH_TABLES = (
    "market_basket_analysis",
    "top_correlated_sku_pairs",
    "customer_segment_page",
    "unit_price_box_stats",
    "line_value_summary",
    "data_overview_page",
    "sku_seasonality_scores",
    "daily_aov",
    "preview_lines",
    "sales_trends_page",
    "sales_period_summary",
    "peak_sales_periods",
    "sales_seasonality_grid",
    "calendar_aov",
    "aov_sales_correlation",
    "top_sku_pairs",
    "common_sku_combinations",
    "rfm_segmentation",
    "customer_behavior_page",
    "customer_metric_summary",
    "top_customers",
    "retention_churn_rates",
    "top_skus",
    "sku_performance_page",
    "abc_summary",
    "time_based_page",
    "sku_yearly_growth",
    "sku_price_variability",
    "order_size_analysis",
    "order_size_summary",
    "order_size_density",
    "sku_diversity_distribution",
    "single_vs_multi_unit_orders",
    "multi_item_orders_page",
    "order_seasonal_patterns",
    "unit_price_distribution",
    "customer_tiers",
    "tier_top_skus",
    "sku_order_correlation",
    "sku_order_moments",
    "frequent_itemsets",
)
STUDY_TABLES = (
    *BATCH_TABLES,
    *PRICING_TABLES,
    *LIFETIME_VALUE_TABLES,
    "cohort_analysis",
    "cohort_period_summary",
    "rfm_segment_counts",
    "sample_segmented_customers",
    "rfm_standardized",
    "rfm_correlation",
    "warehouse_performance",
    "promotion_opportunities",
)

# Metric name -> (source table, aggregate expression).
HEADLINES = {
    "n_lines": ("data_overview_page", "max(n_rows)"),
    "duplicate_rows": ("data_overview_page", "max(duplicate_rows)"),
    "n_customers": ("retention_churn_rates", "max(n_customers)"),
    "n_orders": ("multi_item_orders_page", "sum(n_orders)"),
    "n_skus": ("sku_performance_page", "count(*)"),
    "total_gmv": ("lines", "double(coalesce(sum(placed_gmv), 0))"),
    "retention_pct": ("retention_churn_rates", "max(retention_pct)"),
    "churn_pct": ("retention_churn_rates", "max(churn_pct)"),
    "peak_month": (
        "peak_sales_periods",
        "max(period) FILTER (WHERE grain = 'month' AND rank = 1)",
    ),
    "top_sku": ("sku_performance_page", "min_by(sku_id, gmv_rank)"),
    "multi_item_pct": (
        "multi_item_orders_page",
        "max(order_pct) FILTER (WHERE is_multi_item)",
    ),
}
FINDINGS = {
    "n_customers": ("rfm_segmentation", "count(*)"),
    "n_champions": ("rfm_segmentation", "count_if(segment = 'Champion')"),
    "n_class_a_skus": ("sku_performance_page", "count_if(abc_class = 'A')"),
    "n_rules": ("market_basket_analysis", "count(*)"),
    "n_cohorts": ("cohort_analysis", "count_if(period = 0)"),
    "month1_retention": ("cohort_analysis", "avg(retention) FILTER (WHERE period = 1)"),
    "n_high_warehouses": ("warehouse_performance", "count_if(performance = 'high')"),
    "n_promotion_slots": ("promotion_opportunities", "count_if(is_opportunity)"),
    "mean_clv": ("lifetime_value_analysis", "avg(clv)"),
    "top_clv_factor": ("clv_factor_fit", "max(factor) FILTER (WHERE is_top)"),
    "n_elastic_skus": (
        "price_sensitivity_analysis",
        f"count_if(label = '{HIGHLY_ELASTIC}')",
    ),
}


def _build_summary_row(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    figures: Mapping[str, tuple[str, str]],
) -> DataFrame:
    columns = [
        tables[table].selectExpr(agg_expr).scalar().alias(name)
        for name, (table, agg_expr) in figures.items()
    ]
    return create_single_row_df(spark, *columns)


def sales_report_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: bool = False,
    min_support: float = Settings.min_support,
    churn_days: int = Settings.churn_days,
) -> DataFrame:
    """Build the profile, customer, trend, SKU, basket and order tables from CSV exports.

    This is the standard batch report: it ingests raw files and returns one row of headline metrics.
    Exports are discovered and loaded the same way as in ``load_order_exports``.
    """
    settings = Settings(min_support=min_support, churn_days=churn_days)
    store = TableStore(spark, output_dir)
    lines = load_exports_into(store, data_dir, csv_files).select(*LINE_COLUMNS)
    with sized_tasks(lines), store.commit() as commit:
        tables = {"lines": lines, **write_tables(commit, lines, BATCH_TABLES, settings)}
        return commit.replace(
            "sales_report_batch", _build_summary_row(spark, tables, HEADLINES)
        )


def sales_study_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = Settings.min_support,
    churn_days: int = Settings.churn_days,
) -> DataFrame:
    """Publish the full analysis of the stored order lines and return a summary row.

    Extends the batch report with tables for retention, promotion and pricing decisions: segments,
    cohorts, regions, off-peak periods, lifetime values and price elasticities.
    """
    settings = Settings(min_support=min_support, churn_days=churn_days)
    lines = read_order_lines(spark, data_dir)
    with sized_tasks(lines), TableStore(spark, output_dir).commit() as commit:
        tables = write_tables(commit, lines, STUDY_TABLES, settings)
        return commit.replace(
            "sales_study_full", _build_summary_row(spark, tables, FINDINGS)
        )
