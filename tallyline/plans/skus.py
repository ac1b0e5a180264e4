"""SKU sales performance queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import seasonality, skus, warehouses
from tallyline.sources.order_lines import read_order_lines
from tallyline.storage.scratch import materialize


def _load_sku_months(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    monthly_sales = skus.sku_months(read_order_lines(spark, data_dir))
    return materialize(monthly_sales.select("sku_id", "month_no", measure))


def top_skus(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` SKUs by each of units, GMV and mean unit price.

    Sales are net of returns.
    """
    return skus.top_skus(skus.sku_totals(read_order_lines(spark, data_dir)), n=n)


def abc_summary(spark: SparkSession, data_dir: str, value: str = "gmv") -> DataFrame:
    """Count the SKUs in each ABC class to show sales concentration.

    ``value`` is ``gmv`` or ``quantity``. Class A covers the first 80% of it and B the next 15%.
    """
    totals = skus.sku_totals(read_order_lines(spark, data_dir))
    return skus.abc_summary(skus.with_abc_class(totals.select("sku_id", value), value))


def warehouse_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's ABC class per warehouse alongside its overall class.

    A mismatch indicates that the warehouse should stock the SKU differently from the others.
    """
    return warehouses.abc_classes(read_order_lines(spark, data_dir))


def sku_yearly_growth(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rank SKUs by mean year-over-year GMV growth.

    A year in which a SKU had no sales counts as zero growth.
    """
    return skus.yearly_growth(_load_sku_months(spark, data_dir, "gmv"), n)


def sku_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each SKU's monthly units into trend, seasonal and residual components.

    A large residual indicates an anomalous month. Requires at least 24 months of data.
    """
    return seasonality.decomposition(_load_sku_months(spark, data_dir, "quantity"))


def sku_seasonality_scores(
    spark: SparkSession, data_dir: str, n: int = 10, best_sellers: int = 0
) -> DataFrame:
    """Rank SKUs by demand seasonality to identify those that need stocking in advance.

    The score is the mean absolute seasonal component, in units per month. If ``best_sellers`` is
    nonzero, only that many top SKUs by units sold are scored.
    """
    monthly_sales = _load_sku_months(spark, data_dir, "quantity")
    sku_ids = (
        skus.top_sku_ids_by_quantity(monthly_sales, best_sellers)
        if best_sellers
        else None
    )
    return seasonality.scores(monthly_sales, n, sku_ids=sku_ids)
