"""Jobs that build the tables for the eight dashboard pages. Page jobs return their main table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyline.concurrency import run_concurrently
from tallyline.operators.sku_correlation import matrix_block
from tallyline.plans.catalog import Settings, publish_tables, write_tables
from tallyline.session import sized_tasks
from tallyline.sources.order_lines import read_order_lines
from tallyline.storage.store import TableStore

DASHBOARD = Settings(min_support=0.02)
# Maps each page's main table (named after the page) to its supporting tables.
PAGES = {
    "data_overview_page": (
        "preview_lines",
        "numeric_summary",
        "order_date_summary",
        "gmv_histogram",
    ),
    "customer_behavior_page": (
        "customer_metric_summary",
        "purchase_frequency_histogram",
        "top_customers",
        "rfm_segmentation",
        "retention_churn_rates",
    ),
    "sales_trends_page": ("daily_aov",),
    "sku_performance_page": (
        "market_basket_analysis",
        "filtered_association_rules",
        "top_association_rules",
        "abc_summary",
        "selected_top_skus",
        "sku_diversity_distribution",
        "sku_diversity_summary",
        "top_sku_daily_correlation",
    ),
    "time_based_page": (),
    "sku_analysis_page": (
        "sku_order_correlation",
        "sku_order_moments",
        "sku_correlation_heatmap",
        "top_correlated_sku_pairs",
        "sku_yearly_growth",
        "sku_seasonality_scores",
        "sku_price_variability",
    ),
    "customer_segment_page": ("customer_tiers", "tier_top_skus"),
    "multi_item_orders_page": (
        "top_sku_pairs",
        "unit_price_summary",
        "top_skus_by_unit_price",
        "unit_price_distribution",
        "unit_price_box_stats",
    ),
}
# Configurable panels on the SKU performance page. Each maps to its source table, followed by the
# expressions that populate PANEL_COLUMNS.
PANEL_COLUMNS = ("item_a", "item_b", "score", "support", "confidence", "rank")
_RULE = ("antecedent", "consequent", "lift", "support", "confidence")
PANELS = {
    "top_skus": (
        "selected_top_skus",
        "sku_id",
        "metric",
        "metric_value",
        "NULL",
        "NULL",
        "rank",
    ),
    "daily_correlation": (
        "top_sku_daily_correlation",
        "sku_a",
        "sku_b",
        "r",
        *["NULL"] * 3,
    ),
    "all_rules": ("market_basket_analysis", *_RULE, "NULL"),
    "filtered_rules": ("filtered_association_rules", *_RULE, "NULL"),
    "top_rules": ("top_association_rules", *_RULE, "rank"),
}


def page_table_names(*pages: str) -> list[str]:
    """Return the table names for the given pages, each main table before its supporting tables."""
    if not pages or not set(pages) <= set(PAGES):
        raise ValueError(f"Choose pages from {', '.join(PAGES)}.")
    return [table for page in pages for table in (page, *PAGES[page])]


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages: Sequence[str] = tuple(PAGES),
    top_n: int = DASHBOARD.top_n,
    top_metric: str = DASHBOARD.top_metric,
    correlation_skus: int = DASHBOARD.correlation_skus,
    min_support: float = DASHBOARD.min_support,
    min_confidence: float = DASHBOARD.min_confidence,
    min_lift: float = DASHBOARD.min_lift,
    churn_days: int = DASHBOARD.churn_days,
) -> DataFrame:
    """Rebuild the selected dashboard pages and publish them atomically.

    All pages are built from the same order lines, so metrics are consistent across pages. Readers
    see the previous refresh until this one commits. Unselected pages are unpublished in the same
    commit, since they would show stale data. Returns each page's row count.
    """
    settings = Settings(
        top_n,
        top_metric,
        correlation_skus,
        min_support,
        min_confidence,
        min_lift,
        churn_days,
    )
    lines = read_order_lines(spark, data_dir)
    with sized_tasks(lines), TableStore(spark, output_dir).commit() as commit:
        commit.withdraw(*page_table_names(*PAGES))
        written = write_tables(commit, lines, page_table_names(*pages), settings)
        counts = [
            written[page].selectExpr(f"'{page}' page", "count(*) n_rows")
            for page in pages
        ]
        source_line_count = lines.selectExpr("count(*)").scalar()
        refresh_log = reduce(DataFrame.union, counts).withColumn(
            "source_lines", source_line_count
        )
        return commit.replace("dashboard_refresh", refresh_log.coalesce(1))


def data_overview_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish null and distinct counts per order line column, and the duplicate row count.

    Use this page to check data quality before relying on the others. Invalid dates and non-finite
    quantities count as nulls.
    """
    return publish_tables(
        spark, data_dir, output_dir, page_table_names("data_overview_page")
    )


def customer_behavior_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    churn_days: int = DASHBOARD.churn_days,
) -> DataFrame:
    """Publish each customer's RFM metrics with repeat and churn flags.

    A repeat customer has multiple orders, and a churned customer has been inactive for more than
    ``churn_days``. A customer can be both.
    """
    tables = page_table_names("customer_behavior_page")
    return publish_tables(
        spark, data_dir, output_dir, tables, Settings(churn_days=churn_days)
    )


def sales_trends_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish GMV time series at four grains, from daily to yearly.

    Daily rows include a seven-row moving average to smooth weekly seasonality. Yearly rows include
    year-over-year and cumulative growth.
    """
    return publish_tables(
        spark, data_dir, output_dir, page_table_names("sales_trends_page")
    )


def sku_performance_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DASHBOARD.top_n,
    top_metric: str = DASHBOARD.top_metric,
    correlation_skus: int = DASHBOARD.correlation_skus,
    min_support: float = DASHBOARD.min_support,
    min_confidence: float = DASHBOARD.min_confidence,
    min_lift: float = DASHBOARD.min_lift,
) -> DataFrame:
    """Publish the ABC classification of SKUs by GMV.

    Class A covers the first 80% of GMV and needs the tightest inventory control, B the next 15% and
    C the rest. Supporting tables cover the top SKUs, their correlations and association rules,
    using the ranking options and thresholds passed in.
    """
    settings = Settings(
        top_n, top_metric, correlation_skus, min_support, min_confidence, min_lift
    )
    tables = page_table_names("sku_performance_page")
    return publish_tables(spark, data_dir, output_dir, tables, settings)


def _panel_entries(setting: str, tables: dict[str, DataFrame]) -> DataFrame:
    entries = [
        tables[table]
        .selectExpr(
            f"'{setting}'",
            f"'{panel}'",
            f"string({col_a})",
            f"string({col_b})",
            *metrics,
        )
        .toDF("setting", "panel", *PANEL_COLUMNS)
        for panel, (table, col_a, col_b, *metrics) in PANELS.items()
    ]
    return reduce(DataFrame.union, entries)


def sku_performance_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = 20,
    top_metric: str = "placed_gmv",
    correlation_skus: int = 15,
    min_support: float = 0.01,
    min_confidence: float = 0.3,
    min_lift: float = 2.5,
) -> DataFrame:
    """Compare the SKU performance panels under default and custom settings.

    Both use the same order lines, so any difference is due to the settings. The page is published
    with a ``custom_`` version of each affected table. Returns all rows of the top SKU, daily
    correlation and association rule (all, filtered and top) panels for both configurations.
    """
    settings = Settings(
        top_n, top_metric, correlation_skus, min_support, min_confidence, min_lift
    )
    lines = read_order_lines(spark, data_dir)
    panel_tables = [table for table, *_ in PANELS.values()]
    with sized_tasks(lines), TableStore(spark, output_dir).commit() as commit:
        default_dfs, custom_dfs = run_concurrently(
            spark,
            lambda: write_tables(
                commit, lines, page_table_names("sku_performance_page"), DASHBOARD
            ),
            lambda: write_tables(
                commit, lines, panel_tables, settings, prefix="custom_"
            ),
        )
        entries = _panel_entries("default", default_dfs).union(
            _panel_entries("custom", custom_dfs)
        )
        return commit.replace("sku_performance_panels", entries)


def time_based_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly units for the five best-selling SKUs alongside total monthly GMV.

    This shows whether a strong month was driven by the best sellers or by other SKUs.
    """
    return publish_tables(
        spark, data_dir, output_dir, page_table_names("time_based_page")
    )


def sku_analysis_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish four top-ten SKU leaderboards for category managers to review.

    The leaderboards rank by ``correlation`` with another SKU, yearly ``growth``, ``seasonality``
    and ``price_variability``.
    """
    return publish_tables(
        spark, data_dir, output_dir, page_table_names("sku_analysis_page")
    )


def sku_correlation_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full SKU correlation matrix and each SKU's most and least correlated SKU.

    The matrix is stored with the SKU analysis page as two tables: co-occurring SKU pairs and
    per-SKU moments. The ``heatmap_cells`` command reconstructs the cells for any SKUs from them.
    """
    tables = ["sku_correlation_heatmap", *page_table_names("sku_analysis_page")]
    return publish_tables(spark, data_dir, output_dir, tables)


def heatmap_cells(
    store: TableStore, sku_ids: Sequence, against_all: bool = False
) -> DataFrame:
    """Return correlations among the given SKUs, or with all SKUs, using only published tables."""
    correlations = store.read("sku_order_correlation")
    moments = store.read("sku_order_moments")
    return matrix_block(correlations, moments, sku_ids, against_all)


def customer_segment_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish GMV by SKU for the low, medium and high value customer tiers.

    Customers are split into tertiles by GMV. Each SKU gets its share of each tier's GMV, and the
    top five per tier are ranked so that offers can be targeted by tier.
    """
    return publish_tables(
        spark, data_dir, output_dir, page_table_names("customer_segment_page")
    )


def multi_item_orders_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a comparison of multi-SKU and single-SKU orders.

    Each group's order share, GMV share and mean unit price show how much the shop depends on
    larger baskets.
    """
    return publish_tables(
        spark, data_dir, output_dir, page_table_names("multi_item_orders_page")
    )
