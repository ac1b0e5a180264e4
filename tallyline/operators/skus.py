"""SKU performance: best sellers, ABC classes, monthly sales and yearly growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.calendar import month_number, format_month_number
from tallyline.functions.numeric import (
    as_written,
    snap_to_zero,
    double,
    growth,
    money_mean,
    money_sum,
    percent,
    ratio,
    unit_price,
    unit_sum,
)
from tallyline.functions.reshape import stack_columns
from tallyline.stats.ordering import running_totals
from tallyline.stats.ranking import add_top_rank, top_n_per_group
from tallyline.storage.scratch import materialize

# Maps each ranking metric to its sort column in sku_totals.
RANKING_METRICS = {
    "quantity": "quantity",
    "placed_gmv": "gmv",
    "unit_price": "mean_price",
}
RANKING_DECIMALS = 6
ABC_CLASSES = ("A", "B", "C")
# Upper bounds on cumulative share for classes A and B.
ABC_CUTS = (0.8, 0.95)


def sku_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sales and unit price statistics per SKU. Spark prunes unused columns."""
    return (
        lines.filter("sku_id IS NOT NULL")
        .withColumn("price", unit_price())
        .groupBy("sku_id")
        .agg(
            unit_sum().alias("quantity"),
            money_sum().alias("gmv"),
            F.count("price").alias("n_priced"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.stddev_samp("price").alias("std_price"),
        )
    )


def sku_months(lines: DataFrame) -> DataFrame:
    """Aggregate sales by SKU and month number, keeping groups with null keys."""
    return lines.groupBy("sku_id", month_number("order_date").alias("month_no")).agg(
        unit_sum().alias("quantity"),
        money_sum().alias("gmv"),
        F.count("placed_gmv").alias("n_amounts"),
    )


def dated_sku_months(monthly_sales: DataFrame) -> DataFrame:
    """Filter :func:`sku_months` to rows with a non-null SKU and month."""
    return monthly_sales.filter("sku_id IS NOT NULL AND month_no IS NOT NULL")


def top_sku_ids(skus: DataFrame, by: str, n: int) -> list:
    """Collect the ids of the top ``n`` SKUs by a column, for use in pushdown filters."""
    return [
        row.sku_id
        for row in skus.select("sku_id", by).orderBy(F.desc(by), "sku_id").take(n)
    ]


def top_sku_ids_by_quantity(monthly_sales: DataFrame, n: int) -> list:
    """Return the :func:`top_sku_ids` by total quantity, from :func:`sku_months`."""
    totals = (
        monthly_sales.filter("sku_id IS NOT NULL")
        .groupBy("sku_id")
        .agg(unit_sum().alias("quantity"))
    )
    return top_sku_ids(totals, "quantity", n)


def top_skus(
    skus: DataFrame, metrics: Sequence[str] = tuple(RANKING_METRICS), n: int = 10
) -> DataFrame:
    """Return the top ``n`` SKUs per metric: quantity, GMV and unweighted mean unit price."""
    metric_cols = {metric: double(RANKING_METRICS[metric]) for metric in metrics}
    unpivoted = (
        skus.select("sku_id", stack_columns(metric_cols, "metric", "metric_value"))
        .filter("metric_value IS NOT NULL")
        .withColumn("rounded", F.round("metric_value", RANKING_DECIMALS))
    )
    ranked = top_n_per_group(unpivoted, ["metric"], [F.desc("rounded"), "sku_id"], n)
    return ranked.select("metric", "rank", "sku_id", "metric_value")


def with_abc_class(
    skus: DataFrame,
    value_col: str = "gmv",
    thresholds: Sequence[float] = ABC_CUTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank``, ``cumulative_share`` and ``abc_class``, ranking by ``value_col`` descending.

    A SKU that crosses a threshold falls in the next class. Thresholds are compared by
    cross-multiplying, so a share of exactly 0.8 is still A. Share and class are null unless the
    total is positive.
    """
    ranked = running_totals(
        skus.withColumn("sku", F.lit(1)),
        [F.desc(value_col), "sku_id"],
        [value_col, "sku"],
        by,
    )
    cumulative = F.col(f"{value_col}_so_far")
    total = F.col(f"{value_col}_total")
    abc_class = F.when(total <= 0, None)
    for name, threshold in zip(ABC_CLASSES, map(as_written, thresholds)):
        abc_class = abc_class.when(
            cumulative * threshold.denominator <= total * threshold.numerator, name
        )
    return ranked.select(
        *skus.columns,
        F.col("sku_so_far").alias("rank"),
        F.when(total > 0, ratio(cumulative, total)).alias("cumulative_share"),
        abc_class.otherwise(ABC_CLASSES[-1]).alias("abc_class"),
    )


def abc_classes(skus: DataFrame, thresholds: Sequence[float] = ABC_CUTS) -> DataFrame:
    """Return each SKU's sales, GMV rank and ABC class."""
    return with_abc_class(
        skus.select("sku_id", "quantity", "gmv"), "gmv", thresholds
    ).selectExpr(
        "sku_id",
        "quantity",
        "double(gmv) AS gmv",
        "rank AS gmv_rank",
        "cumulative_share",
        "abc_class",
    )


def abc_summary(classified_skus: DataFrame) -> DataFrame:
    """Return the count and percentage of SKUs in each ABC class, including empty classes."""
    counts = classified_skus.agg(
        F.count("*").alias("total"),
        *[F.count_if(F.col("abc_class") == name).alias(name) for name in ABC_CLASSES],
    )
    unpivoted = counts.select(
        "total", stack_columns(ABC_CLASSES, "abc_class", "n_skus")
    )
    return unpivoted.select(
        "abc_class", "n_skus", percent("n_skus", "total").alias("sku_pct")
    )


def best_sellers_by_month(monthly_sales: DataFrame, n: int = 5) -> DataFrame:
    """Return monthly quantities of the top ``n`` SKUs by quantity, with overall monthly sales.

    ``monthly_sales`` is the materialized output of :func:`sku_months`. Quantity is null for months
    in which the SKU has no sales.
    """
    top_ids = top_sku_ids_by_quantity(monthly_sales, n)
    id_type = monthly_sales.schema["sku_id"].dataType.simpleString()
    top_sku_sales = F.when(
        F.col("sku_id").isin(top_ids), F.struct("sku_id", "quantity")
    )
    return (
        monthly_sales.filter("month_no IS NOT NULL")
        .groupBy("month_no")
        .agg(
            F.map_from_entries(F.collect_list(top_sku_sales)).alias("sold"),
            double(F.sum("gmv")).alias("month_gmv"),
            money_mean(F.sum("gmv"), F.sum("n_amounts")).alias("month_mean_line_gmv"),
        )
        .withColumn("sku_id", F.explode(F.lit(top_ids).cast(f"array<{id_type}>")))
        .select(
            format_month_number("month_no").alias("month"),
            "sku_id",
            F.try_element_at("sold", "sku_id").alias("sku_quantity"),
            "month_gmv",
            "month_mean_line_gmv",
        )
    )


def yearly_growth(monthly_sales: DataFrame, n: int = 10) -> DataFrame:
    """Return each SKU's mean year-on-year GMV growth, setting ``top_rank`` for the top ``n``.

    ``monthly_sales`` is the materialized output of :func:`sku_months`. Only years with sales of any
    SKU are used. A SKU's missing years are treated as forward-filled and contribute a change of 0,
    so they are counted without generating rows. Changes from a value of 0 are skipped.
    """
    sales = dated_sku_months(monthly_sales).withColumn(
        "year", F.expr("month_no div 12")
    )
    years = sales.agg(F.sort_array(F.collect_set("year"))).scalar()
    yearly_sales = (
        sales.groupBy("sku_id", "year")
        .agg(F.sum("gmv").alias("gmv"))
        .withColumn(
            "years_left", F.size(years) - F.array_position(years, F.col("year"))
        )
    )
    sku_window = Window.partitionBy("sku_id").orderBy("year")
    years_covered = F.col("years_left") - F.lead("years_left", 1, 0).over(sku_window)
    changes = yearly_sales.select(
        "sku_id",
        F.when(F.col("gmv") != 0, years_covered).otherwise(0).alias("n_changes"),
        F.coalesce(growth(F.lead("gmv").over(sku_window), "gmv"), F.lit(0.0)).alias(
            "change"
        ),
    )
    mean_growth = changes.groupBy("sku_id").agg(
        F.sum("n_changes").cast("int").alias("n_changes"),
        snap_to_zero(ratio(F.sum("change"), F.sum("n_changes"))).alias("mean_growth"),
    )
    return add_top_rank(materialize(mean_growth), "mean_growth", ["sku_id"], n)


def leaderboards(
    correlations: DataFrame,
    growth_rates: DataFrame,
    seasonality: DataFrame,
    price_variability: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Union the top ``n`` rows of each of four SKU rankings into a common schema."""
    combined = correlations.selectExpr(
        "'correlation' AS board",
        "rank",
        "sku_a AS sku_id",
        "sku_b AS other_sku_id",
        "r AS score",
    )
    for name, ranking, score_col in [
        ("growth", growth_rates, "mean_growth"),
        ("seasonality", seasonality, "score"),
        ("price_variability", price_variability, "cv"),
    ]:
        rows = ranking.selectExpr(
            f"'{name}' board", "top_rank rank", "sku_id", f"{score_col} score"
        )
        combined = combined.unionByName(rows, allowMissingColumns=True)
    return combined.filter(F.col("rank") <= n)
