"""Logistic regression for churn: the probability that a customer buys nothing next quarter."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import double
from tallyline.functions.reshape import padded, stack_columns
from tallyline.models.snapshots import build_snapshots
from tallyline.stats.ordering import running_totals
from tallyline.storage.scratch import materialize

HORIZON_DAYS = 91
# Four quarters of examples, so that no single season sets the base rate.
TRAINING_PERIODS = 4
FEATURES = {
    "log_recency": "log1p(recency)",
    "log_tenure": "log1p(tenure)",
    "log_overdue": "log1p(overdue)",
    "log_days_ever": "log1p(days_ever)",
    "log_days_91": "log1p(days_91)",
    "log_days_365": "log1p(days_365)",
    "log_gmv_per_day": "asinh(gmv_ever / days_ever)",
}


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in FEATURES.items()]
    )


def train(
    days: DataFrame,
    cutoff: int,
    horizon: int = HORIZON_DAYS,
    periods: int = TRAINING_PERIODS,
) -> PipelineModel:
    """Train on the last ``periods`` that ended by day ``cutoff``; later purchases are never read.

    Labels come from each period, and features from all history before it. One all-zero example
    per class keeps the fit well defined when the history is short or contains only one class.
    """
    snapshot_days = [cutoff - horizon * period for period in range(1, periods + 1)]
    snapshots = build_snapshots(
        days.filter(F.col("day") <= cutoff), snapshot_days, horizon
    )
    examples = _with_features(snapshots).selectExpr(
        *FEATURES, "double(days_next = 0) AS label"
    )
    examples = materialize(padded(examples, "label", [0.0, 1.0]).fillna(0.0))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4)
    return PipelineModel([assembler, classifier.fit(assembler.transform(examples))])


def score(
    model: PipelineModel, days: DataFrame, cutoff: int, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the churn probability and observed outcome of each customer seen by day ``cutoff``."""
    return model.transform(
        _with_features(build_snapshots(days, [cutoff], horizon))
    ).select(
        "user_id",
        F.col("recency").alias("recency_at_cutoff"),
        F.expr("days_next = 0 AS churned"),
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
    )


def backtest(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and two baselines.

    The baselines are recency (AUC only) and the best constant prediction.
    """
    predictors = {
        "model": F.col("churn_probability"),
        "recency": double("recency_at_cutoff"),
        "constant": scored.agg(F.avg(double("churned"))).scalar(),
    }
    counts_by_score = (
        scored.select("churned", stack_columns(predictors, "predictor", "score"))
        .groupBy("predictor", "score")
        .agg(
            F.count_if("churned").alias("leavers"),
            F.expr("count_if(NOT churned) AS stayers"),
        )
    )
    # Count the (churned, retained) pairs that the score ranks correctly; ties count as half.
    concordant_pairs = "sum(leavers * (stayers_so_far - stayers / 2))"
    sum_squared_error = "sum(leavers * pow(1 - score, 2) + stayers * pow(score, 2))"
    mean_squared_error = f"{sum_squared_error} / sum(leavers + stayers)"
    return (
        running_totals(counts_by_score, ["score"], ["stayers"], ["predictor"])
        .groupBy("predictor")
        .agg(
            F.expr("sum(leavers + stayers) AS n_customers"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(leavers)) * sum(stayers)) AS auc"
            ),
            F.expr(
                f"if(predictor = 'recency', NULL, {mean_squared_error}) AS mean_squared_error"
            ),
        )
    )
