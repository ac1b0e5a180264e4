"""Customer behaviour: purchase frequency, spend, retention and churn.

A customer's *frequency* counts their lines that have an order id, not their orders; ``n_orders``
counts the orders.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.calendar import (
    GRAINS,
    month_number,
    format_month_number,
    periods,
)
from tallyline.functions.numeric import double, money_sum, percent, unit_price
from tallyline.functions.reshape import stack_columns
from tallyline.stats.histogram import BINS, histogram
from tallyline.stats.joins import lookup_join
from tallyline.stats.quantiles import summarize
from tallyline.stats.ranking import top_n_per_group
from tallyline.stats.sketches import distinct_estimate, distinct_sketch
from tallyline.storage.scratch import materialize

CHURN_DAYS = 90
HEAVY_BUYER_LINES = 100
RANKING_SIZES = {"frequency": 10, "gmv": 20}


def customer_totals_with_guests(lines: DataFrame) -> DataFrame:
    """Aggregate lines per customer, grouping all guest lines into one row with a null id.

    Spark prunes unused columns, so select the ones you need before materializing.
    """
    return lines.groupBy("user_id").agg(
        F.count("*").alias("n_lines"),
        F.count("order_id").alias("frequency"),
        F.count_distinct("order_id").alias("n_orders"),
        money_sum().alias("monetary"),
        F.count("placed_gmv").alias("n_amounts"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Return :func:`customer_totals_with_guests` without the guest row."""
    return customer_totals_with_guests(lines).filter("user_id IS NOT NULL")


def customer_metrics(lines: DataFrame, count_orders: bool = False) -> DataFrame:
    """Return materialized :func:`customer_totals` with a ``recency`` column.

    Recency is the number of days from a customer's last date to the latest date across all lines,
    including guest lines. ``n_orders`` requires a second shuffle, so it is opt-in.
    """
    totals = customer_totals_with_guests(lines)
    return with_recency(
        materialize(totals if count_orders else totals.drop("n_orders"))
    )


def with_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency`` to stored :func:`customer_totals_with_guests` and drop the guest row."""
    latest_day = totals.agg(F.unix_date(F.max("last_date"))).first()[0]
    recency = F.lit(latest_day).cast("int") - F.unix_date("last_date")
    return totals.filter("user_id IS NOT NULL").withColumn("recency", recency)


def is_churned(churn_days: int = CHURN_DAYS) -> Column:
    """Flag customers inactive for more than ``churn_days``. Null recency counts as not churned."""
    return F.coalesce(F.col("recency") > churn_days, F.lit(False))


def customer_behavior(customers: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return recency, frequency and spend with repeat and churn flags, which can both be true."""
    return customers.select(
        "user_id",
        "recency",
        "frequency",
        double("monetary").alias("monetary"),
        "n_orders",
        (F.col("n_orders") > 1).alias("is_repeat"),
        is_churned(churn_days).alias("is_churned"),
    )


def churned(customers: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return churned customers with their last purchase date and RFM metrics."""
    return customers.filter(is_churned(churn_days)).select(
        "user_id",
        "last_date",
        "recency",
        "frequency",
        double("monetary").alias("monetary"),
    )


def retention_churn_rates(
    customers: DataFrame,
    churn_days: int = CHURN_DAYS,
    heavy_buyer_lines: int = HEAVY_BUYER_LINES,
) -> DataFrame:
    """Return a single-row summary of retention, churn and heavy buyers.

    Retention is the share of customers with multiple orders, so it is not the complement of churn.
    Two breakdowns sum to 100%: churned versus not churned, and normalized retention versus churn.
    """
    counts = customers.agg(
        F.count("*").alias("n_customers"),
        F.count_if(F.col("n_orders") > 1).alias("n_repeat"),
        F.count_if(is_churned(churn_days)).alias("n_churned"),
        F.count_if(F.col("frequency") >= heavy_buyer_lines).alias("n_heavy"),
    )
    repeat_plus_churned = F.expr("n_repeat + n_churned")
    return counts.withColumns(
        {
            "retention_pct": percent("n_repeat", "n_customers"),
            "churn_pct": percent("n_churned", "n_customers"),
            "not_churned_pct": percent(
                F.expr("n_customers - n_churned"), "n_customers"
            ),
            "retention_split_pct": percent("n_repeat", repeat_plus_churned),
            "churn_split_pct": percent("n_churned", repeat_plus_churned),
        }
    )


def metric_summary(customers: DataFrame) -> DataFrame:
    """Compute summary statistics for lines, orders and spend per customer."""
    return summarize(
        customers, {"frequency": "frequency", "orders": "n_orders", "gmv": "monetary"}
    )


def frequency_histogram(customers: DataFrame, bins: int = BINS) -> DataFrame:
    """Count customers per purchase frequency bin."""
    return histogram(customers, "frequency", "n_customers", bins)


def top_customers(
    customers: DataFrame, sizes: Mapping[str, int] = RANKING_SIZES
) -> DataFrame:
    """Return the top customers by ``frequency`` and by ``gmv``; ``sizes`` limits each ranking."""
    unpivoted = customers.selectExpr("user_id", "frequency", "monetary AS gmv").select(
        "*", stack_columns(list(sizes), "ranking", "value")
    )
    ranked = top_n_per_group(
        unpivoted, ["ranking"], [F.desc("value"), "user_id"], max(sizes.values())
    )
    max_rank = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))[
        F.col("ranking")
    ]
    return ranked.filter(F.col("rank") <= max_rank).select(
        "ranking", "rank", "user_id", "frequency", double("gmv").alias("gmv")
    )


def enriched_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each customer's lines with unit price, RFM metrics, cohort and period."""
    customer_attributes = customers.select(
        "user_id",
        "n_lines",
        "recency",
        "frequency",
        double("monetary").alias("monetary"),
        format_month_number(month_number("first_date")).alias("cohort"),
        month_number("first_date").alias("cohort_month"),
    )
    return lookup_join(lines, customer_attributes, "user_id", "inner").select(
        *lines.columns,
        unit_price().alias("unit_price"),
        "recency",
        "frequency",
        "monetary",
        "cohort",
        (month_number("order_date") - F.col("cohort_month")).alias("period"),
    )


def churn_history(
    customer_months: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Count total, new, churned and reactivated customers as of each month end.

    Avoids a customer-by-calendar cross join: each active month emits at most two events (the
    purchase and the subsequent lapse), and the monthly figures are running sums of those events.
    """
    # A customer has at most one row per calendar month, so window partitions stay small.
    customer_window = Window.partitionBy("user_id").orderBy("month_no")
    lapse_day = F.date_add("last_date", churn_days + 1)
    activity_intervals = customer_months.select(
        "month_no",
        "last_date",
        lapse_day.alias("lapse_day"),
        month_number(lapse_day).alias("lapse_month"),
        F.lag(month_number(lapse_day))
        .over(customer_window)
        .alias("previous_lapse_month"),
        F.lead("month_no").over(customer_window).alias("next_month"),
    )
    events = activity_intervals.selectExpr("""stack(2,
            last_date, CASE WHEN previous_lapse_month IS NULL THEN 'new'
                            WHEN previous_lapse_month < month_no THEN 'reactivated'
                            ELSE 'active' END,
            lapse_day, if(next_month <= lapse_month, NULL, 'lapsed')
        ) AS (day, event)""")
    # The daily aggregation leaves at most four rows per day for the unpartitioned windows.
    monthly_counts = (
        events.filter("event IS NOT NULL")
        .groupBy("day", "event")
        .agg(F.count("*").alias("n"))
        .withColumn("today", F.expr("max(if(event = 'lapsed', NULL, day)) OVER ()"))
        .filter("day <= today")
        .groupBy(month_number("day").alias("event_month"))
        .agg(
            *[
                F.expr(f"sum(if(event = '{event}', n, 0)) AS n_{event}")
                for event in ("new", "reactivated", "lapsed")
            ]
        )
    )
    running_totals = monthly_counts.selectExpr(
        "*",
        "sum(n_new) OVER (ORDER BY event_month) AS n_customers",
        "sum(n_lapsed - n_reactivated) OVER (ORDER BY event_month) AS n_churned",
        "coalesce(lead(event_month) OVER (ORDER BY event_month) - 1, event_month) AS holds_until",
    )
    return running_totals.selectExpr(
        "*", "explode(sequence(event_month, holds_until)) month_no"
    ).select(
        format_month_number("month_no").alias("month"),
        "n_customers",
        F.expr("if(month_no = event_month, n_new, 0) AS n_new"),
        "n_churned",
        percent("n_churned", "n_customers").alias("churn_pct"),
        F.expr("if(month_no = event_month, n_reactivated, 0) AS n_reactivated"),
    )


def daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """Compute daily non-guest line counts and mergeable HyperLogLog sketches of customer ids."""
    return (
        lines.filter("user_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("n_lines"),
            distinct_sketch("user_id").alias("customer_sketch"),
        )
    )


def _merged_sketch_aggregates() -> list[Column]:
    return [
        F.expr("coalesce(sum(n_lines), 0) AS n_lines"),
        distinct_estimate("customer_sketch").alias("approx_customers"),
    ]


def active_customers_by_period(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Estimate distinct customers per calendar period from :func:`daily_customer_sketches`."""
    return (
        sketches.select(
            "*", stack_columns(periods("order_date", grains), "grain", "period")
        )
        .groupBy("grain", "period")
        .agg(*_merged_sketch_aggregates())
    )


def active_customers_between(sketches: DataFrame, start_date, end_date) -> DataFrame:
    """Estimate distinct customers over an inclusive date range, as a single row."""
    return sketches.filter(F.col("order_date").between(start_date, end_date)).agg(
        *_merged_sketch_aggregates()
    )
