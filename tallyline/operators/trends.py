"""Sales trends: time series, peaks, growth, low seasons and average order value (AOV).

Data is aggregated to daily grain before any window function runs, so window sizes in this module
are bounded by the number of calendar days rather than the number of order lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.functions.calendar import GRAINS, periods
from tallyline.functions.numeric import double, growth, money_mean, money_sum, ratio
from tallyline.functions.reshape import padded, stack_columns
from tallyline.stats.correlation import pearson
from tallyline.stats.quantiles import small_group_summary
from tallyline.stats.ranking import top_n_per_group

SHORT_GRAINS = ("day", "week", "month")
MOVING_WINDOW_ROWS = 7


def daily_totals(lines: DataFrame) -> DataFrame:
    """Return exact GMV for each day with order lines."""
    return (
        lines.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(money_sum().alias("gmv"))
    )


def period_totals(daily_sales: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return exact GMV per grain and period label, omitting periods without order lines."""
    return (
        daily_sales.select(
            stack_columns(periods("order_date", grains), "grain", "period"), "gmv"
        )
        .groupBy("grain", "period")
        .agg(F.sum("gmv").alias("gmv"))
    )


def _moving_mean(value_col: str, window: WindowSpec, n_rows: int) -> Column:
    """Return the trailing mean, ignoring date gaps; null unless ``n_rows`` values are non-null."""
    frame = window.rowsBetween(1 - n_rows, 0)
    return F.when(
        F.count(value_col).over(frame) == n_rows,
        ratio(F.sum(value_col).over(frame), F.lit(n_rows)),
    )


def sales_series(
    daily_sales: DataFrame, window_size: int = MOVING_WINDOW_ROWS
) -> DataFrame:
    """Return GMV by day, week, month and year, with a daily moving average and yearly growth."""
    window = Window.partitionBy("grain").orderBy("period")
    moving_avg = F.when(
        F.col("grain") == "day", _moving_mean("gmv", window, window_size)
    )
    previous_year = F.when(F.col("grain") == "year", F.lag("gmv").over(window))
    growth_factor = ratio("gmv", "previous_year")
    cumulative_growth = F.when(
        growth_factor.isNotNull(), F.product(growth_factor).over(window) - 1
    )
    return (
        period_totals(daily_sales)
        .withColumn("previous_year", previous_year)
        .select(
            "grain",
            "period",
            double("gmv").alias("gmv"),
            moving_avg.alias("moving_avg"),
            growth("gmv", "previous_year").alias("growth"),
            cumulative_growth.alias("cumulative_growth"),
        )
    )


def period_summary(daily_sales: DataFrame) -> DataFrame:
    """Return summary statistics for daily, weekly and monthly GMV."""
    totals = padded(period_totals(daily_sales, SHORT_GRAINS), "grain", SHORT_GRAINS)
    return totals.groupBy("grain").agg(*small_group_summary("gmv"))


def peak_periods(daily_sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` days, weeks and months by GMV, breaking ties by earliest period."""
    totals = period_totals(daily_sales, SHORT_GRAINS)
    peaks = top_n_per_group(totals, ["grain"], [F.desc("gmv"), "period"], n)
    return peaks.select("grain", "rank", "period", double("gmv").alias("gmv"))


def seasonality_grid(daily_sales: DataFrame) -> DataFrame:
    """Return GMV for every combination of observed year and month of year; null if no sales.

    ``mom_growth`` compares with the nearest earlier month of the same year that has order lines.
    """
    by_month = daily_sales.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("sold_in")
    )
    grid = (
        by_month.agg(F.sum("gmv").alias("gmv"))
        .selectExpr("*", "collect_set(sold_in) OVER () AS months")
        .selectExpr("*", "explode(months) AS month")
        .groupBy("year", "month")
        .agg(F.expr("max(if(sold_in = month, gmv, NULL)) AS gmv"))
    )
    prior_months = (
        Window.partitionBy("year")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_gmv = F.last("gmv", ignorenulls=True).over(prior_months)
    return grid.select(
        "year",
        "month",
        double("gmv").alias("gmv"),
        growth("gmv", previous_gmv).alias("mom_growth"),
    )


def seasonality_matrix(
    daily_sales: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Pivot GMV for display, with one row per month of year and one column per year."""
    sales = daily_sales.selectExpr(
        "month(order_date) AS month", "year(order_date) AS year", "gmv"
    )
    return (
        sales.groupBy("month")
        .pivot("year", years and list(years))
        .agg(double(F.sum("gmv")))
    )


def promotion_opportunities(daily_sales: DataFrame) -> DataFrame:
    """Return GMV by month of year and by weekday (Monday is 0), flagging those below average."""
    date_parts = {"month": F.month("order_date"), "weekday": F.weekday("order_date")}
    window = Window.partitionBy("dimension")
    below_mean = F.col("gmv") * F.count("*").over(window) < F.sum("gmv").over(window)
    return (
        daily_sales.select(stack_columns(date_parts, "dimension", "slot"), "gmv")
        .groupBy("dimension", "slot")
        .agg(F.sum("gmv").alias("gmv"))
        .select(
            "dimension",
            "slot",
            double("gmv").alias("gmv"),
            below_mean.alias("is_opportunity"),
        )
    )


def order_days(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order and date, adding ``order_gmv``, the order's total across all dates.

    Lines with a null order id are kept in separate rows, with a null ``order_gmv``.
    """
    daily_orders = lines.groupBy("order_id", "order_date").agg(
        F.count("*").alias("n_lines"), money_sum().alias("gmv")
    )
    order_total = F.sum("gmv").over(Window.partitionBy("order_id"))
    return daily_orders.withColumn(
        "order_gmv", F.when(F.isnotnull("order_id"), order_total)
    ).filter("order_date IS NOT NULL")


def _aov_aggregates(n_orders: Column) -> list[Column]:
    """Build aggregates over :func:`order_days` for line-weighted AOV and GMV per order."""
    n_lines = F.expr("sum(if(order_id IS NULL, NULL, n_lines))")
    gmv = F.expr("sum(if(order_id IS NULL, NULL, gmv))")
    return [
        money_mean(F.expr("sum(order_gmv * n_lines)"), n_lines).alias("aov_by_line"),
        money_mean(gmv, n_orders).alias("aov_by_order"),
    ]


def daily_aov(
    daily_orders: DataFrame, window_size: int = MOVING_WINDOW_ROWS
) -> DataFrame:
    """Compute both daily AOV metrics and their moving averages from :func:`order_days`.

    ``aov_by_line`` averages order totals over the day's lines, weighting orders by line count.
    ``aov_by_order`` divides the day's GMV by its order count.
    """
    aov = daily_orders.groupBy("order_date").agg(*_aov_aggregates(F.count("order_id")))
    date_window = Window.orderBy("order_date")
    return aov.withColumns(
        {
            "moving_by_line": _moving_mean("aov_by_line", date_window, window_size),
            "moving_by_order": _moving_mean("aov_by_order", date_window, window_size),
        }
    )


def calendar_aov(daily_orders: DataFrame) -> DataFrame:
    """Compute both AOV metrics from :func:`order_days` by month of year (across years) and year."""
    date_parts = {"month_of_year": F.month("order_date"), "year": F.year("order_date")}
    return (
        daily_orders.select("*", stack_columns(date_parts, "grain", "slot"))
        .groupBy("grain", "slot")
        .agg(*_aov_aggregates(F.count_distinct("order_id")))
    )


def aov_sales_correlation(daily_orders: DataFrame) -> DataFrame:
    """Return a single row with the correlation between line-weighted daily AOV and daily GMV."""
    return (
        daily_orders.groupBy("order_date")
        .agg(*_aov_aggregates(F.count("order_id")), double(F.sum("gmv")).alias("sales"))
        .filter("aov_by_line IS NOT NULL")
        .agg(F.count("*").alias("n_days"), pearson("aov_by_line", "sales").alias("r"))
    )
