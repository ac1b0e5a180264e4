"""Customer lifetime value (CLV): spend times the years between the first and the last purchase.

The input is the materialized output of :func:`tallyline.operators.customers.customer_metrics`.
Comparisons use spend times *days* instead of CLV, because that product is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numeric import comparable, double, money_mean, money_sum
from tallyline.functions.reshape import padded
from tallyline.operators.customers import CHURN_DAYS, is_churned
from tallyline.stats.correlation import correlation_matrix
from tallyline.stats.histogram import BINS, histogram_with_density
from tallyline.stats.joins import lookup_join
from tallyline.stats.quantiles import (
    unpivot_metrics,
    summarize_cumulative_counts,
    higher_quantile,
    lower_quantile,
    compute_cumulative_counts,
)
from tallyline.stats.ranking import top_n_per_group

DAYS_PER_YEAR = 365
FACTORS = ("total_revenue", "aov", "purchase_frequency", "customer_lifespan")
# Customers strictly outside these CLV quantiles form the low-value and high-value segments.
SEGMENT_QUANTILES = (0.25, 0.75)


def _spend_times_lifespan() -> Column:
    return F.expr("monetary * datediff(last_date, first_date)")


def clv() -> Column:
    """Compute CLV from ``monetary``, ``first_date`` and ``last_date``.

    The result is 0 for a single purchase date and null if no purchase has a date.
    """
    return double(_spend_times_lifespan()) / DAYS_PER_YEAR


def value_metrics() -> dict[str, Column]:
    """Return expressions for CLV and its four factors.

    Here ``aov`` is the mean amount per line, and purchase frequency counts all lines.
    """
    return {
        "total_revenue": double("monetary"),
        "aov": money_mean("monetary", "n_amounts"),
        "purchase_frequency": F.col("n_lines"),
        "customer_lifespan": F.datediff("last_date", "first_date"),
        "clv": clv(),
    }


def _value_segment(customers: DataFrame, quantiles: tuple[float, float]) -> Column:
    cum_counts = compute_cumulative_counts(
        customers.select(_spend_times_lifespan().alias("value"))
    )
    low, high = cum_counts.agg(
        higher_quantile(quantiles[0]), lower_quantile(quantiles[1])
    ).first()
    return F.when(_spend_times_lifespan() > high, "high").when(
        _spend_times_lifespan() < low, "low"
    )


def customer_values(
    customers: DataFrame, quantiles: tuple[float, float] = SEGMENT_QUANTILES
) -> DataFrame:
    """Return each customer's CLV, its factors and ``value_segment`` (high, low or null)."""
    return customers.select(
        "user_id",
        *[expr.alias(name) for name, expr in value_metrics().items()],
        _value_segment(customers, quantiles).alias("value_segment"),
    )


def correlation(customers: DataFrame) -> DataFrame:
    """Compute the correlation matrix of CLV and its factors across customers."""
    return correlation_matrix(customers, value_metrics())


def factor_fit(customers: DataFrame) -> DataFrame:
    """Fit a simple linear regression of CLV on each factor; ``is_top`` flags the best fit.

    A constant factor gets an ``r2`` of 0. If CLV is constant, any non-constant factor gets 1.
    """
    metrics = value_metrics()
    points = unpivot_metrics(
        customers, {name: metrics[name] for name in FACTORS}, clv().alias("clv")
    )
    fits = (
        padded(
            points.filter("value IS NOT NULL AND clv IS NOT NULL"), "metric", FACTORS
        )
        .groupBy(F.col("metric").alias("factor"))
        .agg(
            F.count("value").alias("n_customers"),
            F.avg("value").alias("mean_factor"),
            F.avg("clv").alias("mean_clv"),
            F.expr(
                """CASE WHEN min(value) = max(value) THEN struct(0D AS slope, 0D AS r2)
                        WHEN min(clv) = max(clv) THEN struct(0D AS slope, 1D AS r2)
                        ELSE struct(regr_slope(clv, value) AS slope, regr_r2(clv, value) AS r2)
                   END AS fit"""
            ),
        )
    )
    factor_position = F.array_position(F.lit(list(FACTORS)), F.col("factor"))
    # An unpartitioned window is safe here: there are only four rows, one per factor.
    rank_window = Window.orderBy(comparable("fit.r2").desc(), factor_position)
    rank = F.row_number().over(rank_window)
    return fits.select(
        "factor",
        "n_customers",
        "fit.slope",
        F.expr("mean_clv - fit.slope * mean_factor AS intercept"),
        "fit.r2",
        ((rank == 1) & F.isnotnull("fit.r2")).alias("is_top"),
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Summarize all five metrics for each non-empty segment of :func:`customer_values`."""
    group_cols = ["value_segment", "metric"]
    metrics = [*FACTORS, "clv"]
    unpivoted = unpivot_metrics(
        segmented.filter("value_segment IS NOT NULL"), metrics, "value_segment"
    )
    null_rows = unpivoted.filter("value IS NULL").distinct()
    cum_counts = compute_cumulative_counts(unpivoted, group_cols).unionByName(
        null_rows, allowMissingColumns=True
    )
    return summarize_cumulative_counts(cum_counts, group_cols)


def distributions(customers: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute histograms and densities of spend (``monetary``) and CLV."""
    spend_hist = histogram_with_density(customers, "monetary", "n_customers", bins)
    clv_hist = histogram_with_density(
        customers, _spend_times_lifespan(), "n_customers", bins, DAYS_PER_YEAR
    )
    return spend_hist.selectExpr("'monetary' AS metric", "*").union(
        clv_hist.selectExpr("'clv'", "*")
    )


def win_back_candidates(
    lines: DataFrame, customers: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return churned high-value customers, each with the SKU they spent the most on."""
    is_high_value = _value_segment(customers, SEGMENT_QUANTILES) == "high"
    candidates = customers.filter(is_high_value & is_churned(churn_days)).select(
        "user_id", "n_lines", "recency", clv().alias("clv")
    )
    sku_spend = (
        lookup_join(
            lines.select("user_id", "sku_id", "placed_gmv"),
            candidates,
            "user_id",
            "inner",
        )
        .groupBy("user_id", "recency", "clv", "sku_id")
        .agg(F.when(F.isnotnull("sku_id"), money_sum()).alias("gmv"))
    )
    return top_n_per_group(
        sku_spend, ["user_id"], [F.desc("gmv"), "sku_id"], 1
    ).selectExpr(
        "user_id", "recency", "clv", "sku_id AS top_sku", "double(gmv) AS top_sku_gmv"
    )
