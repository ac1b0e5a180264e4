"""Forecast monthly units per SKU from its level, trend and seasonality.

Most SKUs have sales too sparse for a per-SKU model. Instead, each SKU's history is reduced to a few
baseline forecast features, and one regression over the whole catalogue learns their weights.
Months are month numbers; the *origin* is the last month a forecast may use.

``sku_months`` is the materialized output of :func:`tallyline.operators.skus.dated_sku_months`.
"""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.calendar import format_month_number
from tallyline.models.regression import (
    compute_mean_absolute_errors,
    fit_median_regression,
    predict_amount,
)
from tallyline.storage.scratch import materialize

HORIZON_MONTHS = 3
TRAINING_PERIODS = 4
# Residuals below this many units get equal weight in the regression.
RESOLUTION = 0.5
# A SKU's own seasonality outweighs the catalogue's once it is based on more units than this.
SEASON_PRIOR_UNITS = 30
FEATURES = {
    "year_level": "units_12 / least(months_known, 12) * season",
    "half_year_level": "units_6 / least(months_known, 6) * season",
    "quarter_level": "units_3 / least(months_known, 3) * season",
    "trend": "(units_12 / least(months_known, 12) - units_24 / least(months_known, 24)) * season",
    "own_season": "units_12 / least(months_known, 12) * own_index",
}


def get_latest_month(sku_months: DataFrame) -> int:
    return sku_months.agg(F.max("month_no")).first()[0] or 0


def compute_seasonal_indices(history: DataFrame) -> list[float]:
    """Return each month's median ratio of total units to their moving average, January first."""
    # The unpartitioned window sees only one row per month, and at most twelve rows are collected.
    centred_window = Window.orderBy("month_no").rangeBetween(-6, 6)
    ratios = (
        history.groupBy("month_no")
        .agg(F.sum("quantity").alias("units"))
        .filter("units > 0")
        .withColumn("ratio", F.col("units") / F.avg("units").over(centred_window))
        .groupBy(F.col("month_no") % 12)
        .agg(F.median("ratio"))
    )
    index_by_month = dict(ratios.collect())
    return [index_by_month.get(month, 1.0) for month in range(12)]


def _build_examples(
    sku_months: DataFrame,
    origins: Sequence[int],
    horizon: int,
    seasonal_indices: Sequence[float],
) -> DataFrame:
    """Build features and actual units (``label``) per origin, SKU seen by then and target month."""
    index_array = f"array({', '.join(f'{index!r}D' for index in seasonal_indices)})"
    level_exprs = [
        f"sum(if(age >= 0 AND age < {lookback}, quantity / {index_array}[month_no % 12], 0)) AS units_{lookback}"
        for lookback in (3, 6, 12, 24)
    ]
    target_exprs = [f"""struct(
            {step} AS ahead,
            sum(if(age = -{step}, quantity, 0)) AS label,
            sum(if(age = 12 - {step}, quantity, 0)) AS last_year_quantity,
            sum(if(age >= 0 AND (age + {step}) % 12 = 0, greatest(quantity, 0), 0)) AS in_season
        )""" for step in range(1, horizon + 1)]
    agg_exprs = [
        "max(age) + 1 AS months_known",
        "sum(if(age >= 0, greatest(quantity, 0), 0)) AS units_ever",
        *level_exprs,
        f"array({', '.join(target_exprs)}) AS targets",
    ]
    nonseasonal_units = (
        "units_ever / months_known * ((months_known - 1 + ahead) div 12)"
    )
    prior = SEASON_PRIOR_UNITS
    sku_seasonal_index = (
        f"(in_season + {prior} * season) / ({nonseasonal_units} + {prior})"
    )
    return (
        sku_months.withColumn("origin", F.explode(F.lit(list(origins))))
        .withColumn("age", F.expr("origin - month_no"))
        .groupBy("sku_id", "origin")
        .agg(*map(F.expr, agg_exprs))
        .filter("months_known > 0")
        .selectExpr("*", "inline(targets)")
        .selectExpr("*", f"{index_array}[pmod(origin + ahead, 12)] AS season")
        .selectExpr("*", f"{sku_seasonal_index} AS own_index")
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in FEATURES.items()])
    )


def forecast(
    sku_months: DataFrame,
    origin: int,
    horizon: int = HORIZON_MONTHS,
    periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Forecast the ``horizon`` months after ``origin`` for every SKU seen by then.

    Labels come from the last ``periods`` such windows, and features from all history before each.
    Months after ``origin`` affect only ``actual_quantity``, which is 0 for future months.
    """
    history = sku_months.filter(F.col("month_no") <= origin)
    seasonal_indices = compute_seasonal_indices(history)
    training_origins = [origin - horizon * period for period in range(1, periods + 1)]
    model = fit_median_regression(
        _build_examples(history, training_origins, horizon, seasonal_indices),
        list(FEATURES),
        RESOLUTION,
    )
    forecast_examples = _build_examples(sku_months, [origin], horizon, seasonal_indices)
    return predict_amount(model, forecast_examples, "forecast_quantity").select(
        "sku_id",
        format_month_number(F.expr("origin + ahead")).alias("month"),
        F.col("label").alias("actual_quantity"),
        "last_year_quantity",
        "forecast_quantity",
    )


def forecast_upcoming_months(
    sku_months: DataFrame, as_of: date | None, periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Forecast the months after that of ``as_of``, the latest date in ``sku_months``.

    A partial month would look like a drop in demand, so in that case the origin moves back a month
    and the horizon grows by one. For a SKU first seen in the partial month, its units to date are
    treated as a full month's.
    """
    latest_month = get_latest_month(sku_months)
    is_partial_month = (
        as_of is not None
        and as_of.day < calendar.monthrange(as_of.year, as_of.month)[1]
    )
    if is_partial_month:
        is_new = F.min("month_no").over(Window.partitionBy("sku_id")) == latest_month
        sku_months = materialize(
            sku_months.withColumn("month_no", F.col("month_no") - is_new.cast("int"))
        )
    forecasts = forecast(
        sku_months,
        latest_month - is_partial_month,
        HORIZON_MONTHS + is_partial_month,
        periods,
    )
    is_upcoming = F.col("month") != format_month_number(F.lit(latest_month))
    return forecasts.filter(is_upcoming).drop("actual_quantity")


def backtest(forecasts: DataFrame) -> DataFrame:
    """Compare the model's mean absolute error with a same-month-last-year baseline."""
    predictors = {"model": "forecast_quantity", "last_year": "last_year_quantity"}
    return compute_mean_absolute_errors(forecasts, "actual_quantity", predictors)
