"""Kaplan-Meier survival curves for time to repurchase.

Each purchase day starts an interval that either ends on the customer's next purchase day or is
right-censored at the latest order date in the data. Counting censored intervals for their observed
duration prevents inactive and recent customers from biasing the curve.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Return one interval per customer and day with a positive-quantity line.

    Each window partition is bounded by the number of calendar days.
    """
    latest_date = lines.agg(F.max("order_date")).scalar()
    purchase_days = (
        lines.filter("quantity > 0").select("user_id", "order_date").dropna().distinct()
    )
    customer_window = Window.partitionBy("user_id").orderBy("order_date")
    next_date = F.lead("order_date").over(customer_window)
    is_first = F.row_number().over(customer_window) == 1
    return purchase_days.withColumns(
        {"next_date": next_date, "is_first": is_first}
    ).select(
        F.expr("if(is_first, 'first', 'repeat') AS wait_kind"),
        F.datediff(F.coalesce("next_date", latest_date), "order_date").alias(
            "wait_days"
        ),
        F.isnotnull("next_date").alias("repurchased"),
    )


def repurchase_curves(lines: DataFrame) -> DataFrame:
    """Return at-risk, repurchased and censored counts and survival by interval type and length."""
    survival_window = Window.partitionBy("wait_kind").orderBy("wait_days")
    at_risk_window = Window.partitionBy("wait_kind").orderBy(F.desc("wait_days"))
    return (
        repurchase_intervals(lines)
        .groupBy("wait_kind", "wait_days")
        .agg(
            F.expr("count_if(repurchased) AS n_repurchased"),
            F.expr("count_if(NOT repurchased) AS n_censored"),
        )
        .withColumn(
            "n_waiting",
            F.sum(F.expr("n_repurchased + n_censored")).over(at_risk_window),
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - n_repurchased / n_waiting")).over(survival_window),
        )
        .select(
            "wait_kind",
            "wait_days",
            "n_waiting",
            "n_repurchased",
            "n_censored",
            "survival",
        )
    )
