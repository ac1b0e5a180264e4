"""Linear median regression for long-tailed targets evaluated by absolute error."""

import sys
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import ColumnOrName, double, finite_or_null
from tallyline.functions.reshape import padded, create_single_row_df, stack_columns
from tallyline.storage.scratch import materialize

IRLS_ITERATIONS = 3
# A minimal ridge penalty keeps the normal equations solvable when features are collinear.
RIDGE_PENALTY = 1e-6
# Sums of squares stay finite for values up to this magnitude.
MAX_SAFE_MAGNITUDE = 1e100


def _rescale_large_examples(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale down rows with extreme values uniformly, preserving the label-to-feature ratios."""
    max_float = F.lit(sys.float_info.max)
    clamped_cols = [
        F.greatest(F.least(F.nanvl(name, F.lit(0.0)), max_float), -max_float)
        for name in columns
    ]
    clamped = examples.select(*clamped_cols).toDF(*columns)
    scale_factor = (
        F.greatest(*map(F.abs, columns), F.lit(MAX_SAFE_MAGNITUDE)) / MAX_SAFE_MAGNITUDE
    )
    return clamped.select(
        *[(F.col(name) / scale_factor).alias(name) for name in columns]
    )


def fit_median_regression(
    examples: DataFrame, features: Sequence[str], min_residual: float
) -> PipelineModel:
    """Fit ``label`` by least absolute deviations, using iteratively reweighted least squares.

    Each fit is one distributed pass. Residuals below ``min_residual`` get equal weight. An all-zero
    example is added so that insufficient history yields a model that predicts 0.
    """
    columns = [*features, "label"]
    zero_row = create_single_row_df(
        examples.sparkSession, *[F.lit(0.0).alias(name) for name in columns]
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    training_df = assembler.transform(
        materialize(_rescale_large_examples(examples, columns).union(zero_row))
    )
    estimator = LinearRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, solver="normal"
    )

    def refit(predictions: DataFrame):
        weight = F.expr(
            f"1 / greatest(abs(label - prediction), {min_residual}D) AS weight"
        )
        return estimator.fit(predictions.select("features", "label", weight))

    model = refit(training_df.withColumn("prediction", F.col(features[0])))
    for _ in range(IRLS_ITERATIONS):
        model = refit(model.transform(training_df))
    return PipelineModel([assembler, model])


def predict_amount(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction as a finite, non-negative column."""
    amount = F.greatest(finite_or_null("prediction"), F.lit(0.0))
    return model.transform(df).select(*df.columns, amount.alias(output_col))


def compute_mean_absolute_errors(
    df: DataFrame, actual_col: str, predictors: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return one row per named predictor with its mean absolute error."""
    errors = {
        name: F.abs(double(prediction) - F.col(actual_col))
        for name, prediction in predictors.items()
    }
    return (
        padded(
            df.select(stack_columns(errors, "predictor", "error")),
            "predictor",
            predictors,
        )
        .groupBy("predictor")
        .agg(
            F.count("error").alias("n_rows"),
            F.avg("error").alias("mean_absolute_error"),
        )
    )
