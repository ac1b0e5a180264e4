"""Point-in-time customer snapshots with features and subsequent outcomes.

Days are numbered from 1970-01-01. Features use only purchases up to the snapshot day, so a model is
trained on snapshots whose outcome was known by a cutoff and is then applied at the cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import money_sum
from tallyline.storage.scratch import materialize

LOOKBACK_DAYS = (91, 182, 365)


def aggregate_daily_spend(lines: DataFrame) -> DataFrame:
    """Materialize each customer's total spend for each ``day`` they have an order line."""
    return materialize(
        lines.filter("user_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("user_id", F.unix_date("order_date").alias("day"))
        .agg(money_sum().alias("gmv"))
    )


def get_latest_day(daily_spend: DataFrame) -> int:
    return daily_spend.agg(F.max("day")).first()[0] or 0


def build_snapshots(
    daily_spend: DataFrame, as_of: Sequence[int], horizon: int
) -> DataFrame:
    """Build one row per day in ``as_of`` and customer seen by that day.

    ``days_next`` and ``gmv_next`` are the outcome: the purchase days and spend within ``horizon``
    days after the snapshot. All other columns use only history up to and including that day.
    """
    agg_exprs = [
        "min(if(age >= 0, age, NULL)) AS recency",
        "max(age) AS tenure",
        "count_if(age >= 0) AS days_ever",
        "double(sum(if(age >= 0, gmv, 0))) AS gmv_ever",
        "count_if(age < 0) AS days_next",
        "double(sum(if(age < 0, gmv, 0))) AS gmv_next",
    ]
    for lookback in LOOKBACK_DAYS:
        agg_exprs += [
            f"count_if(age >= 0 AND age < {lookback}) AS days_{lookback}",
            f"double(sum(if(age >= 0 AND age < {lookback}, gmv, 0))) AS gmv_{lookback}",
        ]
    return (
        daily_spend.withColumn("as_of", F.explode(F.lit(list(as_of))))
        .withColumn("age", F.expr("as_of - day"))
        .filter(F.col("age") >= -horizon)
        .groupBy("user_id", "as_of")
        .agg(*map(F.expr, agg_exprs))
        .filter("days_ever > 0")
        # Days since the last purchase, as a multiple of the customer's typical purchase interval.
        .withColumn("overdue", F.expr("recency * days_ever / (tenure - recency + 90)"))
    )
