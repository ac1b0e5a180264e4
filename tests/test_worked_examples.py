"""Tests against hand-computed results, to catch errors shared by the Spark and SQL versions."""

from datetime import date, timedelta

import pytest
from pytest import approx

from tallyline import TableStore, read_order_lines, typed_lines
from tallyline.operators import pricing, seasonality, skus
from tallyline.plans.registry import PLANS
from tallyline.sources.order_lines import read_raw_lines
from tests.shop import INVALID_DATES, line, write_tables

SAMPLE_ORDER_LINES = [
    line("o1", "u1", "2022-09-05", "a", 2, 200, "West"),
    line("o1", "u1", "2022-09-05", "b", 1, 50, "West"),
    line("o2", "u2", "2022-09-11", "a", 1, 110, "East"),
    line("o3", "u1", "2022-10-03", "a", 4, 320, "West"),
    line("o3", "u1", "2022-10-03", "b", 2, 100, "West"),
    line("o3", "u1", "2022-10-03", "c", 1, 20, "West"),
    line("o4", "u3", "2022-10-03", "c", 3, 45, "North"),
    line("o5", "u4", "2022-11-14", "b", 1, 60, "East"),
    line("o5", "u4", "2022-11-14", "b", 1, 60, "East"),
    line("o6", "u2", "2023-09-04", "a", 1, 120, "East"),
    line("o6", "u2", "2023-09-04", "b", 1, 55, "East"),
    line("o7", "u5", "2023-11-22", "d", 1, 10, "North"),
]


def collect_as_dict(df, *columns):
    """Collect the last column's values into a dict keyed by the preceding columns."""
    rows = df.select(*columns).collect()
    return {row[0] if len(row) == 2 else tuple(row[:-1]): row[-1] for row in rows}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"), order_lines=SAMPLE_ORDER_LINES
    )


@pytest.fixture(scope="module")
def study(spark, small_shop, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("study"))
    PLANS["sales_study_full"](spark, small_shop, output_dir)
    store = TableStore(spark, output_dir)
    return lambda table, *columns: collect_as_dict(store.read(table), *columns)


def test_rfm_scores_and_segments(study):
    scores = study("rfm_segmentation", "user_id", "rfm_score")
    assert scores == {"u1": "255", "u2": "444", "u3": "212", "u4": "333", "u5": "521"}
    segments = study("rfm_segmentation", "user_id", "segment")
    assert [segments[user] for user in sorted(segments)] == [
        "Champion",
        "Loyal Customer",
        "New Customer",
        "At Risk",
        "At Risk",
    ]
    assert (
        study("rfm_segmentation", "user_id", "segment_recent_best")["u2"] == "Champion"
    )


def test_retention_and_churn_overlap(study):
    assert study("retention_churn_rates", "retention_pct", "churn_pct") == {40: 60}


def test_week_ends_on_sunday(study):
    assert study("sales_trends_page", "period", "gmv")["2022-09-05/2022-09-11"] == 360


def test_order_value_by_line_and_by_order(study):
    assert study("daily_aov", "order_date", "aov_by_line")[date(2022, 10, 3)] == 341.25
    assert study("daily_aov", "order_date", "aov_by_order")[date(2022, 10, 3)] == 242.5


def test_multi_unit_and_multi_item_differ(study):
    assert study("single_vs_multi_unit_orders", "is_multi_unit", "n_orders") == {
        True: 5,
        False: 2,
    }
    assert study("multi_item_orders_page", "is_multi_item", "n_orders") == {
        True: 3,
        False: 4,
    }


def test_association_rules_include_multi_sku_consequents(study):
    lifts = study("market_basket_analysis", "antecedent", "consequent", "lift")
    assert (lifts["a", "b"], lifts["c", "a,b"]) == approx((1.3125, 7 / 6))


def test_pairs_combinations_and_correlation(study):
    pairs = study("top_sku_pairs", "sku_a", "sku_b", "n_orders")
    assert pairs == {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 1}
    assert study("common_sku_combinations", "combination", "n_orders") == {
        "a,b": 2,
        "a,b,c": 1,
    }
    correlations = study("sku_order_correlation", "sku_a", "sku_b", "r")
    assert correlations["a", "b"] == approx(0.524249, abs=1e-6)


def test_cohort_analysis_omits_inactive_periods(study):
    retention = study("cohort_analysis", "cohort", "period", "retention")
    actual = {
        period: rate
        for (cohort, period), rate in retention.items()
        if cohort == "2022-09"
    }
    assert actual == {0: 1, 1: 0.5, 12: 0.5}


def test_warehouses_and_abc_classes(study):
    performance = study("warehouse_performance", "warehouse_name", "performance")
    assert performance == {"West": "high", "East": "high", "North": "low"}
    assert study("sku_performance_page", "sku_id", "abc_class") == dict(
        zip("abcd", "ABCC")
    )


def test_equal_unit_prices_do_not_count_as_price_change(spark, shop_with):
    data_dir = shop_with(
        [line("o1", units=3, gmv="0.30"), line("o2", units=1, gmv="0.10")]
    )
    assert pricing.elasticities(read_order_lines(spark, data_dir)).collect() == [
        ("a", 0, None)
    ]


@pytest.mark.parametrize(
    ("totals", "classes"),
    [((80, 15, 5), "ABC"), ((90, 10), "BC"), ((5, -5), [None, None])],
)
def test_sku_crossing_abc_threshold_gets_lower_class(spark, totals, classes):
    totals_df = spark.createDataFrame(list(enumerate(totals)), "sku_id int, gmv int")
    classified = skus.with_abc_class(totals_df).orderBy("rank").collect()
    assert [row.abc_class for row in classified] == list(classes)


def test_churn_starts_after_ninety_days(spark, shop_with):
    lines = [
        line(user=f"u{n}", day=str(date(2024, 6, 1) - timedelta(n)))
        for n in (0, 90, 91)
    ]
    churned_df = PLANS["churned_customers"](spark, shop_with(lines))
    assert [row.user_id for row in churned_df.collect()] == ["u91"]


def test_moving_average_uses_row_based_window_across_date_gaps(spark, shop_with):
    data_dir = shop_with([line(day=f"2024-0{n}-01", gmv=n) for n in range(1, 9)])
    daily_df = (
        PLANS["sales_trends_page"](spark, data_dir)
        .where("grain = 'day'")
        .orderBy("period")
    )
    assert [row.moving_avg for row in daily_df.collect()] == [None] * 6 + [4, 5]


def test_years_without_sales_count_as_zero_growth(spark, shop_with):
    sparse_lines = [line(day="2020-05-01", gmv=100), line(day="2022-05-01", gmv=150)]
    steady_lines = [line(day=f"{year}-05-01", sku="b") for year in range(2020, 2024)]
    growth_df = PLANS["sku_yearly_growth"](
        spark, shop_with(sparse_lines + steady_lines)
    )
    mean_growth = collect_as_dict(growth_df, "sku_id", "n_changes", "mean_growth")
    assert mean_growth == approx({("a", 3): 1 / 6, ("b", 3): 0})


def make_monthly_lines(units):
    return [
        line(day=f"{2020 + t // 12}-{t % 12 + 1:02d}-15", units=q)
        for t, q in enumerate(units)
    ]


@pytest.mark.parametrize(("n_months", "score"), [(30, 2.0), (23, None)])
def test_seasonality_score_for_january_peak(spark, shop_with, n_months, score):
    data_dir = shop_with(
        make_monthly_lines(100 + 2 * t + 12 * (t % 12 == 0) for t in range(n_months))
    )
    assert PLANS["sku_seasonality_scores"](spark, data_dir).first().score == approx(
        score
    )


def test_top_skus_are_scored_over_full_dataset_date_range(spark, shop_with):
    data_dir = shop_with(
        [*make_monthly_lines([1] * 30), line(day="2021-03-01", sku="hit", units=99)]
    )
    (row,) = PLANS["sku_seasonality_scores"](spark, data_dir, best_sellers=1).collect()
    assert (
        row.sku_id == "hit"
        and row in PLANS["sku_seasonality_scores"](spark, data_dir).collect()
    )


def test_frequent_itemsets_respect_min_orders(spark, small_shop):
    itemsets_df = PLANS["frequent_itemsets"](spark, small_shop, min_orders=3)
    assert collect_as_dict(itemsets_df, "itemset", "n_orders") == {
        "a": 4,
        "b": 4,
        "a,b": 3,
    }


def test_decomposition_handles_odd_cycle_length(spark, shop_with):
    pattern = [4, -1, -3] * 3
    data_dir = shop_with(
        make_monthly_lines(50 + t + offset for t, offset in enumerate(pattern))
    )
    monthly_df = skus.sku_months(read_order_lines(spark, data_dir))
    components = (
        seasonality.decomposition(monthly_df, cycle=3).orderBy("month").collect()
    )
    assert [row.seasonal for row in components] == approx(pattern)
    assert [row.trend for row in components] == approx([None, *range(51, 58), None])


def test_seasonality_matrix_has_one_column_per_year(spark, shop_with):
    days = ["2023-01-05", "2023-01-06", "2024-02-01", None, "soon"]
    matrix_df = PLANS["sales_seasonality_matrix"](
        spark, shop_with([line(day=day) for day in days])
    )
    assert matrix_df.columns == ["month", "2023", "2024"]
    assert sorted(matrix_df.collect()) == [(1, 20.0, None), (2, None, 10.0)]


def test_cohort_matrix_has_one_column_per_period(spark, small_shop):
    matrix_df = PLANS["cohort_matrix"](spark, small_shop)
    assert matrix_df.columns == ["cohort", "0", "1", "12"]
    assert sorted(matrix_df.collect())[:2] == [
        ("2022-09", 1, 0.5, 0.5),
        ("2022-10", 1, None, None),
    ]


def test_abc_classes_by_quantity(spark, small_shop):
    counts_df = PLANS["abc_summary"](spark, small_shop, value="quantity")
    assert collect_as_dict(counts_df, "abc_class", "n_skus") == {"A": 2, "B": 1, "C": 1}


def test_parses_only_valid_dates_in_exact_format(spark, shop_with):
    data_dir = shop_with(
        [line(day=day) for day in ("2024-02-29", "", None, *INVALID_DATES)]
    )
    parsed = [row.order_date for row in read_order_lines(spark, data_dir).collect()]
    assert [day for day in parsed if day] == [date(2024, 2, 29)]
    with pytest.raises(Exception, match="Not a yyyy-MM-dd date"):
        typed_lines(read_raw_lines(spark, data_dir), strict_dates=True).collect()


@pytest.mark.parametrize("cycle", [2, 5, 12])
def test_sparse_seasonality_scores_match_full_decomposition(spark, messy_shop, cycle):
    monthly_df = skus.sku_months(read_order_lines(spark, messy_shop))
    components = seasonality.decomposition(monthly_df, cycle).toPandas()
    expected = components.seasonal.abs().groupby(components.sku_id).mean().to_dict()
    scores = seasonality.scores(monthly_df, cycle=cycle).collect()
    assert {row.sku_id: row.score for row in scores} == approx(expected, abs=1e-9)


def test_seasonality_handles_sentinel_date_without_densifying_months(spark, shop_with):
    lines = [line(sku=f"s{n}", units=24) for n in range(5000)] + [
        line(day="9999-12-31")
    ]
    scores_df = PLANS["sku_seasonality_scores"](spark, shop_with(lines)).where(
        "sku_id = 's0'"
    )
    # The first month has a weight of 1/24 in the trend for one of the series' 7,975 Julys.
    assert scores_df.first().score == approx(2 * 11 / 12 / 7975 / 12)
