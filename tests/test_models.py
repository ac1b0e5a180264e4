"""Models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from tallyline import TableStore, read_order_lines
from tallyline.models import churn, recommendations, spend
from tallyline.models.clusters import FEATURE_COLUMNS
from tallyline.models.snapshots import get_latest_day, aggregate_daily_spend
from tallyline.plans.registry import PLANS
from tallyline.plans.shared_sql import LINES
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.shop import line, generate_dirty_lines

LINE_AGE_CTES = f"""{LINES}, aged AS (
    SELECT *, max(order_date) OVER () - order_date AS age FROM lines
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL)"""
# Maps each job to its prediction column and the reference SQL for its other columns.
EXPECTED_COLUMNS_SQL = {
    "churn_prediction": (
        "churn_probability",
        f"""WITH {LINE_AGE_CTES}
            SELECT user_id, (min(age) FILTER (age >= 91) - 91)::INT AS recency_at_cutoff,
                   min(age) >= 91 AS churned
            FROM aged GROUP BY 1 HAVING max(age) >= 91""",
    ),
    "customer_spend_prediction": (
        "predicted_gmv",
        f"""WITH {LINE_AGE_CTES}
            SELECT user_id,
                coalesce(sum(placed_gmv) FILTER (age BETWEEN 365 AND 729), 0)::DOUBLE previous_gmv,
                coalesce(sum(placed_gmv) FILTER (age < 365), 0)::DOUBLE actual_gmv
            FROM aged GROUP BY 1 HAVING max(age) >= 365""",
    ),
    "sku_demand_forecast": (
        "forecast_quantity",
        f"""WITH {LINES}, aged AS (
                SELECT *, max(order_date) OVER () AS latest,
                       date_diff('month', order_date, latest) AS age
                FROM lines WHERE sku_id IS NOT NULL AND order_date IS NOT NULL)
            SELECT sku_id, strftime(latest - to_months(back::INT), '%Y-%m') AS month,
                   coalesce(sum(quantity) FILTER (age = back), 0) AS actual_quantity,
                   coalesce(sum(quantity) FILTER (age = back + 12), 0) AS last_year_quantity
            FROM aged, range(3) AS held_out(back) GROUP BY 1, 2 HAVING max(age) >= 3""",
    ),
}


def read_backtest_metric(spark, output, table, metric):
    return dict(
        TableStore(spark, output).read(table).select("predictor", metric).collect()
    )


def auc(scores, labels):
    n_positive = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / n_positive / (len(labels) - n_positive)


def assert_saved_model_scores_alike(
    spark, data_dir, output, module, model_name, scored_df
):
    daily_df = aggregate_daily_spend(read_order_lines(spark, data_dir))
    saved_model = PipelineModel.load(TableStore(spark, output).model_path(model_name))
    rescored_df = module.score(
        saved_model, daily_df, get_latest_day(daily_df) - module.HORIZON_DAYS
    )
    assert_same_rows(rescored_df.collect(), scored_df.collect())


def test_churn_model_beats_recency_and_constant_baselines(spark, sample_data, output):
    data_dir = str(sample_data / "sf0.01")
    scored_df = PLANS["churn_prediction"](spark, data_dir, output)
    pdf = scored_df.toPandas()
    model_auc = auc(pdf.churn_probability, pdf.churned)
    recency_auc = auc(pdf.recency_at_cutoff, pdf.churned)
    assert model_auc > recency_auc
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)
    stored_aucs = read_backtest_metric(spark, output, "churn_backtest", "auc")
    assert stored_aucs == approx(
        {"model": model_auc, "recency": recency_auc, "constant": 0.5}
    )
    assert_saved_model_scores_alike(
        spark, data_dir, output, churn, "churn_model", scored_df
    )


def test_spend_model_beats_last_year_and_zero_baselines(spark, sample_data, output):
    data_dir = str(sample_data / "sf0.1")
    scored_df = PLANS["customer_spend_prediction"](spark, data_dir, output)
    pdf = scored_df.toPandas()
    predictions = {
        "model": pdf.predicted_gmv,
        "previous_year": pdf.previous_gmv,
        "zero": 0,
    }
    errors = {
        name: (pdf.actual_gmv - pred).abs().mean() for name, pred in predictions.items()
    }
    assert errors["model"] < 0.9 * min(errors["previous_year"], errors["zero"])
    assert read_backtest_metric(
        spark, output, "spend_backtest", "mean_absolute_error"
    ) == approx(errors)
    assert_saved_model_scores_alike(
        spark, data_dir, output, spend, "spend_model", scored_df
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_model_beats_last_year_baseline(spark, sample_data, output, scale):
    pdf = PLANS["sku_demand_forecast"](
        spark, str(sample_data / scale), output
    ).toPandas()
    predictions = {"model": pdf.forecast_quantity, "last_year": pdf.last_year_quantity}
    errors = {
        name: (pdf.actual_quantity - pred).abs().mean()
        for name, pred in predictions.items()
    }
    assert errors["model"] < errors["last_year"]
    assert read_backtest_metric(
        spark, output, "demand_backtest", "mean_absolute_error"
    ) == approx(errors)


@pytest.mark.parametrize("name", EXPECTED_COLUMNS_SQL)
def test_holdout_data_does_not_leak_into_predictions(spark, shop_with, name):
    prediction_col, reference_sql = EXPECTED_COLUMNS_SQL[name]
    lines = [*generate_dirty_lines(random.Random(4), 400), line(day="2024-12-31")]
    holdout_spike = [
        line("big", f"u{n}", "2024-10-02", f"s{n}", 90, 900) for n in range(30)
    ]
    predictions = []
    for data_dir in (shop_with(lines), shop_with(lines + holdout_spike)):
        result_df = PLANS[name](spark, data_dir)
        assert_matches_sql(result_df.drop(prediction_col), reference_sql, data_dir)
        keys = [
            column
            for column in result_df.columns
            if column in ("user_id", "sku_id", "month")
        ]
        predictions.append(
            [row[prediction_col] for row in result_df.orderBy(*keys).collect()]
        )
    assert all(0 <= value < math.inf for value in predictions[0])
    assert predictions[1] == approx(predictions[0], abs=1e-4)


@pytest.mark.parametrize("name", EXPECTED_COLUMNS_SQL)
@pytest.mark.parametrize(
    "days", [[], ["2023-12-31", "2024-12-31"], ["2024-09-30", "2024-12-31"]]
)
def test_insufficient_history_gives_valid_predictions(spark, shop_with, name, days):
    prediction_col, reference_sql = EXPECTED_COLUMNS_SQL[name]
    data_dir = shop_with([line(day=day) for day in days])
    result_df = PLANS[name](spark, data_dir)
    assert_matches_sql(result_df.drop(prediction_col), reference_sql, data_dir)
    assert all(0 <= row[prediction_col] < math.inf for row in result_df.collect())


def test_forecast_handles_extreme_quantity(spark, shop_with):
    lines = [line(day=f"2024-{month:02d}-01") for month in range(1, 13)]
    data_dir = shop_with([*lines, line(day="2024-05-05", sku="typo", units=1e200)])
    forecasts = PLANS["sku_demand_forecast"](spark, data_dir).collect()
    assert len(forecasts) == 6 and all(
        0 <= row.forecast_quantity < math.inf for row in forecasts
    )


def test_outlooks_match_later_backtest_predictions(spark, shop_with):
    history = [*generate_dirty_lines(random.Random(4), 400), line(day="2024-12-31")]
    data_dir = shop_with(history)
    outlooks = {
        name: PLANS[name](spark, data_dir)
        for name in PLANS
        if name.endswith("_outlook")
    }
    for outlook_job, backtest_job, horizon_end, columns in [
        ("customer_outlook", "churn_prediction", "2025-04-01", ["user_id"]),
        ("customer_outlook", "customer_spend_prediction", "2025-12-31", ["user_id"]),
        (
            "sku_demand_outlook",
            "sku_demand_forecast",
            "2025-03-01",
            ["sku_id", "month"],
        ),
    ]:
        columns = [*columns, EXPECTED_COLUMNS_SQL[backtest_job][0]]
        backtest_df = PLANS[backtest_job](
            spark, shop_with([*history, line(day=horizon_end)])
        )
        expected = {row[:-1]: row[-1] for row in backtest_df.select(columns).collect()}
        actual = {
            row[:-1]: row[-1] for row in outlooks[outlook_job].select(columns).collect()
        }
        assert actual == approx(expected, abs=1e-4)


def test_partial_month_does_not_lower_outlook(spark, shop_with):
    days = [
        f"{y}-{m:02d}-{d:02d}"
        for y in (2022, 2023)
        for m in range(1, 13)
        for d in (3, 15, 28)
    ]
    lines = [
        line(day=day, sku=f"s{n}", units=10 * n) for day in days for n in range(1, 6)
    ]
    partial_month = [row for row in lines if row["order_date"] <= "2023-12-03"]
    partial_month, full_month = (
        PLANS["sku_demand_outlook"](
            spark, shop_with([*rows, line(day=as_of, sku="new")])
        ).collect()
        for rows, as_of in ((partial_month, "2023-12-03"), (lines, "2023-12-31"))
    )
    assert sorted(row[:2] for row in partial_month) == sorted(
        row[:2] for row in full_month
    )
    for row in (row for row in partial_month + full_month if row.sku_id != "new"):
        assert row.forecast_quantity == approx(30 * int(row.sku_id[1]), rel=0.02)


def check_recommendations(spark, data_dir, output):
    """Validate recommendations against purchases; return model and popularity baseline hits."""
    with connect_duckdb(data_dir) as connection:
        purchases = connection.sql(f"""WITH {LINES}
                SELECT DISTINCT user_id, sku_id, max(order_date) OVER () - order_date >= 91
                FROM lines WHERE COLUMNS(['user_id', 'sku_id', 'order_date']) IS NOT NULL
                             AND quantity > 0""").fetchall()
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, sku, is_train in purchases:
        (train_skus if is_train else holdout_skus)[user].add(sku)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    for row in sorted(
        PLANS["personal_sku_recommendations"](spark, data_dir, output).collect()
    ):
        recs_by_user[row.user_id].append(row)

    assert set(recs_by_user) <= set(train_skus)
    hits = Counter(model=0, most_buyers=0)
    for user, skus in train_skus.items():
        rows, baseline = (
            recs_by_user[user],
            [s for s in popular_skus[: len(skus) + 10] if s not in skus][:10],
        )
        assert [row.rank for row in rows] == list(range(1, len(baseline) + 1))
        assert len(
            {row.sku_id for row in rows if row.sku_id in buyer_counts} - skus
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(row.hit == (row.sku_id in holdout_skus[user]) for row in rows)
        hits.update(
            model=sum(row.hit for row in rows),
            most_buyers=len(holdout_skus[user] & {*baseline}),
        )
    assert read_backtest_metric(
        spark, output, "recommendation_backtest", "n_hits"
    ) == dict(hits)
    return hits


def test_recommendations_beat_popularity_baseline(spark, sample_data, output):
    hits = check_recommendations(spark, str(sample_data / "sf0.1"), output)
    assert hits["model"] > 1.15 * hits["most_buyers"]


def test_rare_skus_separate_taste_groups(spark):
    customers_df = spark.range(40).selectExpr("id AS user_id")
    purchases_df = customers_df.selectExpr(
        "*", "explode(sequence(1, 300)) AS sku_id"
    ).union(
        customers_df.selectExpr("*", "explode(sequence(1000 + user_id % 2, 1019, 2))")
    )
    groups_df = (
        recommendations.assign_taste_groups(purchases_df, k=2)
        .selectExpr("user_id % 2", "taste")
        .distinct()
    )
    assert sorted(group for _, group in groups_df.collect()) == [0, 1]


def test_recommendations_do_not_depend_on_partition_count(spark, sample_data):
    results = []
    for n_partitions in ("4", "7"):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        purchases_df = recommendations.summarize_purchases(
            read_order_lines(session, sample_data / "sf0.01")
        )
        results.append(
            recommendations.recommend(
                purchases_df.select("user_id", "sku_id")
            ).collect()
        )
    assert_same_rows(*results)


class TestRecommendationsOnOddInput:
    @pytest.mark.parametrize("n_orders", [0, 1, 300])
    def test_fills_top_n_with_available_skus(
        self, splitting_spark, shop_with, output, n_orders
    ):
        lines = generate_dirty_lines(random.Random(5), n_orders)
        lines += [line(day="2020-01-01"), line(day="2024-12-01")] if n_orders else []
        check_recommendations(splitting_spark, shop_with(lines), output)


def check_clusters(spark, data_dir):
    """Assert the clustering invariants and return the clustered rows."""
    clusters_df = PLANS["rfm_clusters"](spark, data_dir)
    standardized_df = PLANS["rfm_standardized"](spark, data_dir).dropna()
    assert_same_rows(
        clusters_df.select(standardized_df.columns).collect(), standardized_df.collect()
    )
    segments_df = PLANS["rfm_segmentation"](spark, data_dir).select(
        "user_id", "segment"
    )
    pdf = clusters_df.join(segments_df, "user_id").toPandas()
    points = pdf[list(FEATURE_COLUMNS)]
    assert set(pdf.cluster) == set(range(min(6, len(points.drop_duplicates()))))
    if len(pdf):
        centroids = points.groupby(pdf.cluster).mean().to_numpy()
        distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(pdf)), pdf.cluster]
        segment_residuals = points - points.groupby(pdf.segment).transform("mean")
        assert list(pdf.distance) == approx(list(assigned_distances), abs=1e-9)
        assert pdf.groupby(list(FEATURE_COLUMNS)).cluster.nunique().max() == 1
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
        assert (assigned_distances**2).sum() <= (
            segment_residuals**2
        ).sum().sum() + 1e-9
    return clusters_df.collect()


def test_clusters_do_not_depend_on_row_order(spark, shop_with):
    lines = generate_dirty_lines(random.Random(6), 400)
    reversed_run_df = PLANS["rfm_clusters"](spark, shop_with(lines[::-1]))
    assert_same_rows(reversed_run_df.collect(), check_clusters(spark, shop_with(lines)))


@pytest.mark.parametrize(
    "spends", [[], [5], [1, 2], [1, 1, 2, 3], [1] * 200 + [*range(2, 7), 900]]
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, shop_with, spends):
    check_clusters(
        spark, shop_with([line(user=f"u{n}", gmv=gmv) for n, gmv in enumerate(spends)])
    )


def test_clustering_recovers_from_poor_initial_centroids(spark, shop_with, monkeypatch):
    monkeypatch.setattr(
        "tallyline.models.clusters._proposed_centres", lambda *_: [[0.0] * 3]
    )
    check_clusters(spark, shop_with([line(user=f"u{n}", gmv=n * n) for n in range(12)]))
