"""Predict each customer's GMV over the next year (predictive customer lifetime value)."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.models.regression import (
    compute_mean_absolute_errors,
    fit_median_regression,
    predict_amount,
)
from tallyline.models.snapshots import build_snapshots

HORIZON_DAYS = 365
# The training periods overlap, and end a quarter apart.
TRAINING_PERIODS = 3
DAYS_APART = 91
# Errors below this monetary amount are treated as equal.
RESOLUTION = 10.0
STILL_ACTIVE = "exp(-overdue / 2)"
YEARLY_REPEAT_SPEND = "gmv_ever * (days_ever - 1) / days_ever * 365 / (tenure + 30)"
FEATURES = {
    "active_last_year": f"gmv_365 * {STILL_ACTIVE}",
    "active_repeat_spend": f"{YEARLY_REPEAT_SPEND} * {STILL_ACTIVE}",
    "repeat_spend": YEARLY_REPEAT_SPEND,
    "last_year": "gmv_365",
    "last_half_year": "gmv_182",
    "gmv_per_day": "gmv_ever / days_ever",
}


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *[f"{formula} AS {name}" for name, formula in FEATURES.items()]
    )


def train(
    days: DataFrame,
    cutoff: int,
    horizon: int = HORIZON_DAYS,
    periods: int = TRAINING_PERIODS,
) -> PipelineModel:
    """Fit a median regression of spend on ``periods`` training periods ending by day ``cutoff``.

    Labels come from each period and features from all prior history. Data after ``cutoff`` is
    excluded.
    """
    snapshot_days = [
        cutoff - horizon - period * DAYS_APART for period in range(periods)
    ]
    snapshots = build_snapshots(
        days.filter(F.col("day") <= cutoff), snapshot_days, horizon
    )
    training_data = _with_features(snapshots).withColumnRenamed("gmv_next", "label")
    return fit_median_regression(training_data, list(FEATURES), RESOLUTION)


def score(
    model: PipelineModel, days: DataFrame, cutoff: int, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return previous, actual and predicted GMV for each customer known as of day ``cutoff``."""
    features = _with_features(build_snapshots(days, [cutoff], horizon))
    return predict_amount(model, features, "predicted_gmv").selectExpr(
        "user_id", "gmv_365 AS previous_gmv", "gmv_next AS actual_gmv", "predicted_gmv"
    )


def backtest(predictions: DataFrame) -> DataFrame:
    """Compare the model's mean absolute error with the previous-year and zero baselines."""
    predictors = {
        "model": "predicted_gmv",
        "previous_year": "previous_gmv",
        "zero": F.lit(0),
    }
    return compute_mean_absolute_errors(predictions, "actual_gmv", predictors)
