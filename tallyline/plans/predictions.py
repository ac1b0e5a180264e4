"""Jobs that train a model, backtest it on held-out history and publish the model and results.

``training_periods`` is the number of past periods used as training labels. The features for each
period always cover the full history before it.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.concurrency import run_concurrently
from tallyline.models import churn, clusters, demand, recommendations, spend
from tallyline.models.snapshots import get_latest_day, aggregate_daily_spend
from tallyline.operators.customers import customer_metrics
from tallyline.operators.skus import dated_sku_months, sku_months
from tallyline.session import sized_tasks
from tallyline.sources.order_lines import read_order_lines
from tallyline.storage.scratch import materialize
from tallyline.storage.store import TableStore, publish


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = clusters.N_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers into ``k`` groups by recency, frequency and monetary value.

    Unlike the fixed RFM rules, k-means can isolate a small group of very high-value customers. The
    published scaling parameters and centroids can be used to assign new customers to clusters.
    """
    result = clusters.cluster_customers(
        customer_metrics(read_order_lines(spark, data_dir)), k, seed
    )
    with TableStore(spark, output_dir).commit() as commit:
        written = commit.replace_all(
            {
                "rfm_clusters": lambda: result.members,
                "rfm_cluster_centres": lambda: result.centres,
                "rfm_scaling": lambda: result.scaling,
            }
        )
    return written["rfm_clusters"]


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_periods: int = churn.TRAINING_PERIODS,
) -> DataFrame:
    """Backtest the churn model with a cutoff 91 days before the latest order date.

    The model is trained only on earlier lines. Each customer's churn probability is published with
    the actual outcome, and the model's metrics with those of a recency-only baseline.
    """
    daily_spend = aggregate_daily_spend(read_order_lines(spark, data_dir))
    cutoff = get_latest_day(daily_spend) - churn.HORIZON_DAYS
    model = churn.train(daily_spend, cutoff, periods=training_periods)
    with TableStore(spark, output_dir).commit() as commit:
        scored = commit.replace(
            "churn_prediction", churn.score(model, daily_spend, cutoff)
        )
        run_concurrently(
            spark,
            lambda: commit.save_model("churn_model", model),
            lambda: commit.replace("churn_backtest", churn.backtest(scored)),
        )
    return scored


def customer_spend_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_periods: int = spend.TRAINING_PERIODS,
) -> DataFrame:
    """Backtest the annual spend model on the last year of data.

    The model is trained only on earlier lines and predicts the median. Its error is published with
    that of a naive baseline that repeats the previous year's spend.
    """
    daily_spend = aggregate_daily_spend(read_order_lines(spark, data_dir))
    cutoff = get_latest_day(daily_spend) - spend.HORIZON_DAYS
    model = spend.train(daily_spend, cutoff, periods=training_periods)
    with TableStore(spark, output_dir).commit() as commit:
        scored = commit.replace(
            "customer_spend_prediction", spend.score(model, daily_spend, cutoff)
        )
        run_concurrently(
            spark,
            lambda: commit.save_model("spend_model", model),
            lambda: commit.replace("spend_backtest", spend.backtest(scored)),
        )
    return scored


def customer_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's churn probability and future GMV as of the latest order date.

    Uses the backtested churn and spend models, trained on the full history.
    """
    daily_spend = aggregate_daily_spend(read_order_lines(spark, data_dir))
    latest_day = get_latest_day(daily_spend)
    churn_predictions, spend_predictions = run_concurrently(
        spark,
        lambda: churn.score(
            churn.train(daily_spend, latest_day), daily_spend, latest_day
        ),
        lambda: spend.score(
            spend.train(daily_spend, latest_day), daily_spend, latest_day
        ),
    )
    outlook = churn_predictions.join(spend_predictions, "user_id").selectExpr(
        "user_id",
        "recency_at_cutoff AS recency",
        "churn_probability",
        "previous_gmv",
        "predicted_gmv",
    )
    return publish("customer_outlook", outlook, output_dir)


def _monthly_units(lines: DataFrame) -> DataFrame:
    return dated_sku_months(
        materialize(sku_months(lines).select("sku_id", "month_no", "quantity"))
    )


def sku_demand_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_periods: int = demand.TRAINING_PERIODS,
) -> DataFrame:
    """Forecast units per SKU for the three months after the latest month, for purchase planning.

    Uses the backtested model, trained on all complete months, so it can be run mid-month.
    """
    lines = read_order_lines(spark, data_dir)
    latest_date = (
        lines.filter("sku_id IS NOT NULL").selectExpr("max(order_date)").first()[0]
    )
    outlook = demand.forecast_upcoming_months(
        _monthly_units(lines), latest_date, training_periods
    )
    return publish("sku_demand_outlook", outlook, output_dir)


def sku_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_periods: int = demand.TRAINING_PERIODS,
) -> DataFrame:
    """Backtest the SKU demand model on the last three months of data.

    The model is trained only on earlier months. Its error is published with that of a seasonal
    naive baseline that repeats the same months of the previous year.
    """
    monthly_units = _monthly_units(read_order_lines(spark, data_dir))
    origin = demand.get_latest_month(monthly_units) - demand.HORIZON_MONTHS
    with TableStore(spark, output_dir).commit() as commit:
        forecasts = demand.forecast(monthly_units, origin, periods=training_periods)
        forecasts = commit.replace("sku_demand_forecast", forecasts)
        commit.replace("demand_backtest", demand.backtest(forecasts))
    return forecasts


def personal_sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = recommendations.N_RECOMMENDATIONS,
    holdout_days: int = recommendations.HOLDOUT_DAYS,
) -> DataFrame:
    """Recommend SKUs that a customer has not bought but similar customers have.

    The last ``holdout_days`` are held out to compare hit counts with a popularity baseline. Set it
    to 0 to recommend from the full history.
    """
    lines = read_order_lines(spark, data_dir)

    def write_recommendations() -> DataFrame:
        evaluated = recommendations.with_hits(
            recommendations.recommend(train, n), holdout
        )
        return commit.replace("personal_sku_recommendations", evaluated)

    def evaluate_baseline() -> DataFrame:
        evaluated = recommendations.with_hits(
            recommendations.recommend_popular(train, n), holdout
        )
        return materialize(recommendations.count_hits("most_buyers", evaluated))

    with sized_tasks(lines), TableStore(spark, output_dir).commit() as commit:
        train, holdout = recommendations.split_holdout(
            recommendations.summarize_purchases(lines), holdout_days
        )
        recommended, baseline = run_concurrently(
            spark, write_recommendations, evaluate_baseline
        )
        hits = recommendations.count_hits("model", recommended).union(baseline)
        commit.replace("recommendation_backtest", hits)
    return recommended
