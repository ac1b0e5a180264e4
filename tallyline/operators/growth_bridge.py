"""Price-volume-mix decomposition of the year-on-year change in monthly GMV.

SKUs with positive net units in both months are *continuing*. Their change splits into *price*
(this year's units at new instead of old prices), *volume* (the change in units at last year's mean
price) and *mix* (the shift between higher- and lower-priced SKUs). The other SKUs were gained, were
lost, or had positive units in neither month. The six effects sum to the total change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import format_month_number
from tallyline.functions.numeric import snap_to_zero
from tallyline.operators.skus import dated_sku_months

EFFECT_TOLERANCE = 1e-6


def _sum_over_continuing_skus(expr: str) -> str:
    return f"sum(if(q0 > 0 AND q1 > 0, {expr}, NULL))"


_PRIOR_YEAR_MEAN_PRICE = (
    f"double({_sum_over_continuing_skus('g0')}) / {_sum_over_continuing_skus('q0')}"
)
# q0 and g0 are a SKU's units and GMV in the prior-year month; q1 and g1 in the current month.
EFFECTS = {
    "price_effect": _sum_over_continuing_skus("g1 - q1 / q0 * g0"),
    "mix_effect": f"{_sum_over_continuing_skus('q1 / q0 * g0')} - {_sum_over_continuing_skus('q1')} * {_PRIOR_YEAR_MEAN_PRICE}",
    "volume_effect": f"{_sum_over_continuing_skus('q1 - q0')} * {_PRIOR_YEAR_MEAN_PRICE}",
    "gained_effect": "sum(g1 - g0) FILTER (WHERE q0 <= 0 AND q1 > 0)",
    "lost_effect": "sum(g1 - g0) FILTER (WHERE q0 > 0 AND q1 <= 0)",
    "other_effect": "sum(g1 - g0) FILTER (WHERE q0 <= 0 AND q1 <= 0)",
}


def year_on_year_bridge(sku_months: DataFrame) -> DataFrame:
    """Build the GMV bridge from :func:`tallyline.operators.skus.sku_months`.

    The result has one row per month with sales in both years.
    """
    align_years_sql = (
        "stack(2, month_no, true, month_no + 12, false) AS (later_month, is_later)"
    )
    year_aggregates = [
        F.expr(f"sum(if({condition}, {measure}, 0)) AS {measure[0]}{year_index}")
        for year_index, condition in enumerate(("NOT is_later", "is_later"))
        for measure in ("quantity", "gmv")
    ]
    effects = [
        snap_to_zero(F.expr(f"coalesce(double({effect}), 0)"), EFFECT_TOLERANCE).alias(
            name
        )
        for name, effect in EFFECTS.items()
    ]
    return (
        dated_sku_months(sku_months)
        .selectExpr("sku_id", "quantity", "gmv", align_years_sql)
        .groupBy("sku_id", "later_month")
        .agg(
            *year_aggregates,
            F.expr("any(is_later) AS now"),
            F.expr("any(NOT is_later) AS before"),
        )
        .groupBy(format_month_number("later_month").alias("month"))
        .agg(
            F.expr("any(now) AND any(before) AS comparable"),
            F.expr("double(sum(g0)) AS previous_gmv"),
            F.expr("double(sum(g1)) AS gmv"),
            *effects,
        )
        .filter("comparable")
        .drop("comparable")
    )
