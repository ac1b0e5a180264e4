"""Monthly acquisition cohorts.

A customer's *cohort* is the month of their first dated line, and a line's *period* is the calendar
months since then. Cells without activity have no row, and means across cohorts skip them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.calendar import month_number, format_month_number
from tallyline.functions.numeric import cents, double, money_mean, money_sum, ratio
from tallyline.stats.quantiles import small_group_summary

QUANTITY_DIGITS = 15


def aggregate_customer_months(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per customer and active month. Spark prunes unused columns.

    Amounts are weighted by integer quantities using exact decimal arithmetic. Products with
    fractional or out-of-range quantities are summed as doubles into ``weighted_rest``, in cents.
    """
    is_safe_integer = F.expr(
        f"quantity = rint(quantity) AND abs(quantity) < 1e{QUANTITY_DIGITS}"
    )
    integer_quantity = F.when(
        is_safe_integer,
        F.col("quantity").cast("long").cast(f"decimal({QUANTITY_DIGITS})"),
    )
    fallback_cents = F.when(~is_safe_integer, F.col("quantity") * cents("placed_gmv"))
    return (
        lines.filter("user_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("user_id", month_number("order_date").alias("month_no"))
        .agg(
            money_sum().alias("gmv"),
            money_sum(integer_quantity * F.col("placed_gmv")).alias("weighted_gmv"),
            F.coalesce(F.sum(fallback_cents), F.lit(0.0)).alias("weighted_rest"),
            F.max("order_date").alias("last_date"),
        )
    )


def with_cohort(customer_months: DataFrame) -> DataFrame:
    """Add ``cohort`` and ``period``. Each window partition has at most one row per month."""
    first_month = F.min("month_no").over(Window.partitionBy("user_id"))
    return customer_months.withColumns(
        {
            "cohort": format_month_number(first_month),
            "period": F.col("month_no") - first_month,
        }
    )


def retention() -> Column:
    """Return active customers as a fraction of the cohort's size in period 0."""
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("period")
    )
    return ratio("active_customers", cohort_size)


def build_cohort_table(customer_months: DataFrame) -> DataFrame:
    """Compute active customers, retention and GMV per cohort and period.

    ``weighted_gmv`` multiplies each line's total by its quantity again to emphasize bulk
    purchases; ``gmv`` is the unweighted sum.
    """
    cohort_totals = (
        with_cohort(customer_months)
        .groupBy("cohort", "period")
        .agg(
            F.count("*").alias("active_customers"),
            (double(F.sum("weighted_gmv")) + F.sum("weighted_rest") / 100).alias(
                "weighted_gmv"
            ),
            F.sum("gmv").alias("gmv"),
        )
    )
    return cohort_totals.select(
        "cohort",
        "period",
        "active_customers",
        retention().alias("retention"),
        "weighted_gmv",
        ratio("weighted_gmv", "active_customers").alias("weighted_gmv_per_customer"),
        double("gmv").alias("gmv"),
        money_mean("gmv", "active_customers").alias("gmv_per_customer"),
    )


def cohort_matrix(cohorts: DataFrame, measure: str = "retention") -> DataFrame:
    """Pivot one measure of the cohort table into a column per period."""
    return cohorts.groupBy("cohort").pivot("period").max(measure)


def summarize_periods(cohorts: DataFrame) -> DataFrame:
    """Compute active-customer statistics and unweighted means across cohorts for each period."""
    return cohorts.groupBy("period").agg(
        *small_group_summary("active_customers"),
        F.avg("retention").alias("mean_retention"),
        F.avg("weighted_gmv_per_customer").alias("mean_weighted_gmv_per_customer"),
    )
