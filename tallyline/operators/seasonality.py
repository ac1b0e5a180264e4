"""Classical additive decomposition of each SKU's monthly quantity.

Each SKU's series spans the first to the last month with sales of any SKU, with missing months
filled with 0. The *trend* is a centred moving average over one cycle; an even cycle uses one extra
month and gives both endpoints half weight. The *seasonal* component is the mean detrended quantity
at each cycle position, centred to sum to 0. Both require two full cycles and are null otherwise.

The input is the materialized output of :func:`tallyline.operators.skus.sku_months`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.calendar import format_month_number
from tallyline.functions.numeric import snap_to_zero
from tallyline.operators.skus import dated_sku_months
from tallyline.stats.ranking import add_top_rank
from tallyline.storage.scratch import materialize

CYCLE_MONTHS = 12


def _month_bounds(sales: DataFrame) -> tuple[int, int]:
    return sales.selectExpr("nvl(min(month_no), 0)", "nvl(max(month_no), 0)").first()


def _components(monthly_sales: DataFrame, cycle: int) -> DataFrame:
    """Compute ``quantity``, ``trend`` and ``seasonal`` per SKU and month with one shuffle by SKU.

    Each SKU has one row per calendar month regardless of sales volume, so groups stay small.
    """
    sales = dated_sku_months(monthly_sales)
    first, last = _month_bounds(sales)
    series = (
        sales.groupBy("sku_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month_no, quantity))) AS sold")
        )
        .selectExpr("*", f"explode(sequence({first}, {last})) AS month_no")
        .selectExpr("sku_id", "month_no", "coalesce(sold[month_no], 0D) AS quantity")
    )
    if last - first + 1 < 2 * cycle:
        return series.selectExpr(
            "*", "double(NULL) AS trend", "double(NULL) AS seasonal"
        )

    radius = cycle // 2
    window = Window.partitionBy("sku_id").orderBy("month_no")
    cycle_sum = F.sum("quantity").over(window.rowsBetween(-radius, radius))
    if cycle % 2 == 0:
        endpoints = F.lag("quantity", radius).over(window) + F.lead(
            "quantity", radius
        ).over(window)
        cycle_sum = cycle_sum - endpoints / 2
    has_trend = F.col("month_no").between(first + radius, last - radius)
    position_window = Window.partitionBy("sku_id", F.col("month_no") % cycle)
    first_cycle_effect = F.when(F.col("month_no") < first + cycle, F.col("swing"))
    return (
        series.withColumn("trend", F.when(has_trend, cycle_sum / cycle))
        .withColumn("swing", F.avg(F.expr("quantity - trend")).over(position_window))
        .withColumn(
            "mean_swing", F.avg(first_cycle_effect).over(Window.partitionBy("sku_id"))
        )
        .withColumn("seasonal", F.expr("swing - mean_swing"))
    )


def decomposition(monthly_sales: DataFrame, cycle: int = CYCLE_MONTHS) -> DataFrame:
    """Decompose each SKU's monthly quantity into trend, seasonal and residual components."""
    return _components(monthly_sales, cycle).select(
        "sku_id",
        format_month_number("month_no").alias("month"),
        "quantity",
        snap_to_zero("trend").alias("trend"),
        snap_to_zero("seasonal").alias("seasonal"),
        snap_to_zero(F.expr("quantity - trend - seasonal")).alias("residual"),
    )


def _detrended_mean_sql(position: int, cycle: int, trend_months: range) -> str:
    """Build a SQL aggregate for the mean detrended quantity at one position in ``trend_months``.

    The mean is linear in quantity. Each month with sales adds its quantity to its own cycle
    position and subtracts it, scaled by its moving-average weight, from every month in the
    window. Weights remain integers until the final division.
    """
    radius = cycle // 2
    offset = f"(pmod({position + radius} - month_no, {cycle}) - {radius})"

    def has_trend(shift: str | int) -> str:
        return (
            f"int(month_no + {shift} BETWEEN {trend_months[0]} AND {trend_months[-1]})"
        )

    weight = f"""CASE WHEN {offset} = 0 THEN {2 * cycle - 2} * {has_trend(0)}
                      WHEN {offset} * -2 = {cycle} THEN -{has_trend(-radius)} - {has_trend(radius)}
                      ELSE -2 * {has_trend(offset)} END"""
    return f"sum(quantity * {weight}) / {2 * cycle * _count_months_at_position(position, cycle, trend_months)}"


def _count_months_at_position(position: int, cycle: int, months: range) -> int:
    return len(months[(position - months[0]) % cycle :: cycle])


def scores(
    monthly_sales: DataFrame,
    n: int = 10,
    cycle: int = CYCLE_MONTHS,
    sku_ids: Sequence | None = None,
) -> DataFrame:
    """Score SKUs by mean absolute seasonal component, setting ``top_rank`` for the top ``n``.

    All SKUs are scored unless ``sku_ids`` is given. Only months with sales are read, so an outlier
    date adds no cost even if it extends the range by centuries.
    """
    sales = dated_sku_months(monthly_sales)
    first, last = _month_bounds(sales)
    if sku_ids is not None:
        sales = sales.filter(F.col("sku_id").isin(list(sku_ids)))
    months = range(first, last + 1)
    if len(months) < 2 * cycle:
        scored = sales.selectExpr("sku_id", "double(NULL) AS score").distinct()
    else:
        trend_months = range(first + cycle // 2, last - cycle // 2 + 1)
        detrended_means = [
            F.expr(f"{_detrended_mean_sql(p, cycle, trend_months)} AS swing_{p}")
            for p in range(cycle)
        ]
        total = " + ".join(f"swing_{p}" for p in range(cycle))
        terms = [
            f"{_count_months_at_position(p, cycle, months)} * abs(swing_{p} - mean)"
            for p in range(cycle)
        ]
        scored = (
            sales.groupBy("sku_id")
            .agg(*detrended_means)
            .selectExpr("*", f"({total}) / {cycle} AS mean")
            .select(
                "sku_id",
                snap_to_zero(F.expr(" + ".join(terms)) / len(months)).alias("score"),
            )
        )
    return add_top_rank(materialize(scored), "score", ["sku_id"], n)
