"""Test ties, nulls and exact boundary values against hand-computed results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tallyline.plans.registry import PLANS
from tests.comparing import assert_same_rows
from tests.shop import INF, SCHEMAS, line, make_message


@pytest.fixture
def run(spark, shop_with):
    def run_plan(name, lines, options=None, **tables):
        return PLANS[name](spark, shop_with(lines, **tables), **options or {}).collect()

    return run_plan


def days_before(days):
    return str(date(2024, 12, 31) - timedelta(days))


def test_churn_starts_on_91st_inactive_day(run):
    order_dates = {
        "a": ["2023-01-30"],
        "b": ["2023-01-29"] * 2 + ["2023-05-02"],
        "c": ["2023-03-31"],
    }
    lines = [
        line(user=user, day=day) for user, days in order_dates.items() for day in days
    ]
    lines += [line(user=None, day="2023-09-01"), line(user="undated", day=None)]
    expected = [
        ("2023-01", 2, 2, 0, 0.0, 0),
        ("2023-02", 2, 0, 0, 0.0, 0),
        ("2023-03", 3, 1, 0, 0.0, 0),
        ("2023-04", 3, 0, 1, 100 / 3, 0),
        ("2023-05", 3, 0, 1, 100 / 3, 1),
    ]
    assert_same_rows(run("monthly_churn_history", lines), expected)


def test_migration_looks_back_exactly_365_days(run):
    lines = [
        line(user="a", day=days_before(400), gmv=50),
        line(user="b", day=days_before(365), gmv=50),
        line(user="c", day=days_before(364), gmv=90),
        line(user="d", day=None, gmv=1),
        line(user=None, day=days_before(0)),
    ]
    # Prior RFM scores: a 1/1/1 and b 5/5/1. Current: a 1/1/2, b 3/2/2, c 5/4/5 and d null/5/1.
    expected = [
        ("New Customer", "New Customer", 1, 1.0),
        ("At Risk", "At Risk", 1, 1.0),
        ("Not Yet Customer", "Loyal Customer", 1, 0.5),
        ("Not Yet Customer", "Lost", 1, 0.5),
    ]
    assert_same_rows(run("rfm_segment_migration", lines), expected)


def test_cross_sell_accepts_lift_of_exactly_one(run):
    baskets = {"o1": "abc", "o2": "a", "o3": "bc"}
    lines = [line(order, sku=sku) for order, skus in baskets.items() for sku in skus]
    lines += [line("o4", sku="b", units=units) for units in (1, -1)]
    lines += [line(None, sku="a"), line("o5", sku=None)]
    expected = [("o2", 1, "b", 1.0), ("o2", 2, "c", 1.0), ("o3", 1, "a", 1.0)]
    assert_same_rows(run("cross_sell_suggestions", lines), expected)


def test_pair_at_min_support_is_frequent(run):
    lines = [line(f"o{n}", sku="common") for n in range(1000)]
    lines += [line("o0", sku="twice", units=None), line("o1", sku="twice", units=-1)]
    lines += [line("o2", sku="once")] * 5 + [
        line(None, sku="once"),
        line("empty", sku=None),
    ]
    assert run("approx_frequent_sku_pairs", lines) == [("common", "twice", 2, 1000)]


def test_order_spanning_year_boundary_counts_in_both_periods(run):
    lines = [
        *[line("long", day="2023-12-31", gmv=10)] * 2,
        line("long", day="2024-01-01", gmv=30),
        line("long", day=None, gmv=50),
        line("short", day="2024-12-05", gmv=None),
        line(None, day="2024-06-01", gmv=99),
    ]
    expected = [
        ("month_of_year", 1, 100.0, 30.0),
        ("month_of_year", 6, None, None),
        ("month_of_year", 12, 200 / 3, 10.0),
        ("year", 2023, 100.0, 20.0),
        ("year", 2024, 50.0, 15.0),
    ]
    assert_same_rows(run("calendar_aov", lines), expected)


def test_monthly_growth_skips_gaps_and_restarts_each_year(run):
    sales = {
        "2023-01-31": 10,
        "2023-12-31": 25,
        "2024-01-01": None,
        "2024-03-01": 8,
        None: 5,
    }
    lines = [line(day=day, gmv=gmv) for day, gmv in sales.items()] + [
        line(day="2024-12-01", gmv=8)
    ]
    expected = [(2023, 1, 10.0, None), (2023, 3, None, None), (2023, 12, 25.0, 1.5)]
    expected += [(2024, 1, 0.0, None), (2024, 3, 8.0, None), (2024, 12, 8.0, 0.0)]
    assert_same_rows(run("sales_seasonality_grid", lines), expected)


def test_daily_correlation_uses_only_days_with_top_sku_sales(run):
    sales = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 6),
        ("b", 1, 4),
        ("b", 2, 1),
        ("b", 4, None),
    ]
    lines = [
        line(day=f"2024-01-0{day}", sku=sku, units=units) for sku, day, units in sales
    ]
    lines += [
        line(day=None, sku="c"),
        line(day="2024-01-09", sku="d"),
        line(sku=None, gmv=999),
    ]
    corr = pd.DataFrame(
        {"a": [1, 2, 6, 0], "b": [4, 1, 0, 0], "c": [0, 0, 0, 0]}
    ).corr()
    expected = [
        (a, b, None if "c" in (a, b) else corr[a][b]) for a in "abc" for b in "abc"
    ]
    assert_same_rows(run("top_sku_daily_correlation", lines, {"n": 3}), expected)


def test_abc_thresholds_of_80_and_95_percent_are_inclusive(run):
    sales = {"N": {"a": 80, "b": 15, "c": 5}, "n": {"b": 5, "c": 5}, "S": {"a": None}}
    sales[None] = {"c": 890}
    lines = [
        line(sku=sku, gmv=gmv, warehouse=name)
        for name, gmv_by_sku in sales.items()
        for sku, gmv in gmv_by_sku.items()
    ]
    expected = [
        ("N", "a", 80.0, 0.8, "A", "C"),
        ("N", "b", 15.0, 0.95, "B", "C"),
        ("N", "c", 5.0, 1.0, "C", "B"),
        ("n", "b", 5.0, 0.5, "A", "C"),
        ("n", "c", 5.0, 1.0, "C", "B"),
        ("S", "a", 0.0, None, None, "C"),
    ]
    assert_same_rows(run("warehouse_abc_classes", lines), expected)


def test_star_schema_lines_round_half_away_from_zero_and_keep_unmatched_suppliers(run):
    raw_tables = {
        "lineitem": [(1, 7, 1, 2.0, 1.005)] * 2
        + [(1, 8, 2, INF, -0.125), (2, None, None, None, 1e17), (9, 7, 1, 1.0, 1.0)],
        "orders": [(1, 5, datetime(2024, 3, 1, 23, 59)), (2, None, None), (3, 5, None)],
        "supplier": [(1, 0), (2, 4)],
        "nation": [(0, " Norland")],
    }
    tables = {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows]
        for name, rows in raw_tables.items()
    }
    expected = [(1, 5, date(2024, 3, 1), 7, " Norland", 2.0, Decimal("1.01"))] * 2
    expected += [
        (1, 5, date(2024, 3, 1), 8, None, None, Decimal("-0.13")),
        (2, *[None] * 6),
    ]
    assert_same_rows(run("order_lines_from_star_schema", [], **tables), expected)


def test_price_alerts_trigger_one_cent_outside_iqr_bounds(run):
    history = [line(gmv=price) for price in (10, 10, 11, 12, 12)] + [
        line(sku="b", gmv=None)
    ]
    feed = [
        make_message(n, gmv=price)
        for n, price in enumerate(("6.99", 7, 15, "15.01", None))
    ]
    feed += [
        feed[0],
        make_message(5, gmv="6.99"),
        make_message(6, sku="b"),
        make_message(7, units=0, gmv=99),
    ]
    alerts = [(0, 6.99, "low"), (3, 15.01, "high"), (5, 6.99, "low")]
    expected = [(n, "o1", "a", price, 10.0, 12.0, side) for n, price, side in alerts]
    assert_same_rows(
        run("stream_price_outliers", history, order_line_feed=feed), expected
    )


def test_guest_order_in_feed_updates_recency_for_all_customers(run):
    history = [line(user="quiet", day=days_before(91))] * 2 + [
        line(user="a", day=days_before(90))
    ]
    late_message = make_message(1, order=None, user="a", day=days_before(163), gmv=40)
    feed = [late_message, late_message, make_message(2, user=None, day=days_before(0))]
    feed += [make_message(n, user="new", day="soon", gmv=None) for n in (3, 4)]
    expected = [
        ("quiet", date(2024, 10, 1), date(2024, 10, 1), 2, 20.0, 91, 0.0, True),
        ("a", date(2024, 7, 21), date(2024, 10, 2), 1, 50.0, 90, 10.0, False),
        ("new", None, None, 2, 0.0, None, None, False),
    ]
    assert_same_rows(
        run("stream_customer_metrics", history, order_line_feed=feed), expected
    )


def test_weighted_cohort_gmv_is_exact_beyond_double_precision(run):
    lines = [
        line(units=1001, gmv=amount)
        for amount in ("900000000000.01", "-900000000000.00")
    ]
    assert [row.weighted_gmv for row in run("cohort_analysis", lines)] == [10.01]


def test_survival_counts_customers_at_risk_until_censored(run):
    days_ago = {"a": [30, 30, 20, 0], "b": [10], "c": [40, 10], "d": [5]}
    lines = [
        line(user=user, day=days_before(n))
        for user, days in days_ago.items()
        for n in days
    ]
    lines += [
        line(user="b", day=days_before(2), units=-1),
        line(user=None),
        line(day=None),
    ]
    first = [(5, 4, 0, 1, 1.0), (10, 3, 1, 1, 2 / 3), (30, 1, 1, 0, 0.0)]
    repeat = [(0, 3, 0, 1, 1.0), (10, 2, 0, 1, 1.0), (20, 1, 1, 0, 0.0)]
    expected = [("first", *row) for row in first] + [("repeat", *row) for row in repeat]
    assert_same_rows(run("repurchase_survival", lines), expected)


def test_growth_bridge_effects_sum_to_gmv_change(run):
    sales = {
        "2023-05-01": {"a": (10, 100), "b": (10, 300), "lost": (1, 7), "free": (0, 2)},
        "2024-05-31": {"a": (20, 220), "b": (10, 300), "lost": (-1, -7), "new": (2, 9)},
        "2024-06-01": {"a": (1, 1)},
        "2023-06-01": {None: (1, 1)},
    }
    lines = [
        line("o", "u", day, sku, *sale)
        for day in sales
        for sku, sale in sales[day].items()
    ]
    expected = [("2024-05", 409.0, 522.0, 20.0, -100.0, 200.0, 9.0, -14.0, -2.0)]
    assert_same_rows(run("gmv_growth_bridge", lines), expected)


def test_cube_subtotals_count_distinct_orders(run):
    lines = [
        line(),
        line(day="2024-02-01", warehouse="(all)"),
        line(None, None, None, None, 2, 5),
    ]
    cells = {row[:5]: row[5:] for row in run("sales_drilldown_cube", lines)}
    assert len({grouped_by for grouped_by, *_ in cells}) == 16
    assert cells["total", *["(all)"] * 4] == (3, 4.0, 25.0, 1, 1, 25.0)
    assert cells["warehouse_name", *["(all)"] * 4] == (1, 1.0, 10.0, 1, 1, 10.0)
    assert cells["month,segment", "(none)", "(all)", "(none)", "(all)"] == (
        1,
        2.0,
        5.0,
        0,
        0,
        None,
    )
