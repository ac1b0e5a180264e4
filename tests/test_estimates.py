"""Test that sketches and samples stay within their documented error bounds."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tallyline import TableStore, read_order_lines
from tallyline.operators import customers, rfm
from tallyline.plans.registry import PLANS
from tests.comparing import assert_same_rows
from tests.shop import line, generate_dirty_lines, write_tables


@pytest.fixture(scope="module", params=["wide", "two customers", "empty"])
def data(request, tmp_path_factory):
    rng = random.Random(3)
    lines = {
        "empty": [],
        "two customers": [line(), line(user="u2", day="2024-03-01", gmv=99)],
    }.get(request.param)
    if lines is None:
        lines = generate_dirty_lines(rng, 300) + [
            line(
                f"o{index}",
                f"u{rng.randrange(20_000)}",
                str(date(2023, 12, 1) + timedelta(rng.randrange(70))),
                gmv=round(rng.lognormvariate(3, 1), 2),
            )
            for index in range(40_000)
        ]
    return write_tables(tmp_path_factory.mktemp("estimates"), order_lines=lines)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def get_rank_range(sorted_values, value):
    """Return the minimum and maximum 1-based rank of a value in a sorted list."""
    return bisect.bisect_left(sorted_values, value) + 1, bisect.bisect_right(
        sorted_values, value
    )


def test_column_profile(spark, data):
    lines = read_order_lines(spark, data).collect()
    profile = PLANS["approx_column_profile"](spark, data).collect()
    assert len(profile) == 7
    for name, n_nulls, n_distinct, *quartiles in profile:
        values = [row[name] for row in lines if row[name] is not None]
        assert n_nulls == len(lines) - len(values) and is_within_tolerance(
            n_distinct, len(set(values))
        )
        if name not in ("quantity", "placed_gmv") or not values:
            assert quartiles == [None] * 3
            continue
        sorted_values = sorted(map(float, values))
        tolerance = 0.001 * len(values) + 1
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles):
            first, last = get_rank_range(sorted_values, quartile)
            assert (
                first <= last
                and first - tolerance <= fraction * len(values) <= last + tolerance
            )


def test_active_customers(spark, data, output):
    buyers = defaultdict(list)
    activity_df = read_order_lines(spark, data).select("user_id", "order_date").dropna()
    for user, day in activity_df.collect():
        week_start = day - timedelta(day.weekday())
        labels = (
            str(day),
            f"{week_start}/{week_start + timedelta(6)}",
            str(day)[:7],
            str(day)[:4],
        )
        for period in zip(("day", "week", "month", "year"), labels):
            buyers[period].append(user)

    estimates = PLANS["approx_active_customers"](spark, data, output).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in buyers.items()
    )
    assert all(
        is_within_tolerance(row[3], len(set(buyers[row[:2]]))) for row in estimates
    )

    sketches_df = TableStore(spark, output).read("daily_customer_sketches")
    estimate = customers.active_customers_between(
        sketches_df, "2023-12-01", "2024-01-31"
    ).first()
    expected_buyers = {*buyers["month", "2023-12"], *buyers["month", "2024-01"]}
    assert is_within_tolerance(estimate.approx_customers, len(expected_buyers))


def test_rfm_scores(spark, data):
    scored = PLANS["approx_rfm_scores"](spark, data).collect()
    exact = PLANS["rfm_segmentation"](spark, data).collect()
    assert_same_rows([row[:4] for row in scored], [row[:4] for row in exact])
    for metric in rfm.METRICS:
        assert all(
            (row[metric] is None) == (row[f"{metric}_score"] is None) for row in scored
        )
        non_null = [
            (row[metric], row[f"{metric}_score"])
            for row in scored
            if row[metric] is not None
        ]
        binned = sorted(
            {(v, 6 - score if metric == "recency" else score) for v, score in non_null}
        )
        assert len(dict(binned)) == len(binned)
        assert [bin_no for _, bin_no in binned] == sorted(
            bin_no for _, bin_no in binned
        )

        sorted_values, n = sorted(value for value, _ in non_null), len(non_null)
        bins = [max(1, math.ceil(5 * rank / max(n - 1, 1))) for rank in range(n)]
        tolerance = int(0.01 * n + 1)
        for value, bin_no in binned:
            first, last = get_rank_range(sorted_values, value)
            assert bin_no in bins[max(first - 1 - tolerance, 0) : last + tolerance]


def test_sample_is_deterministic_and_scored_against_all_customers(spark, messy_shop):
    sample_df = PLANS["sample_segmented_customers"](spark, messy_shop)
    segmented_df = PLANS["rfm_segmentation"](spark, messy_shop)
    sampled_rows = sorted(sample_df.collect())
    assert [row.draw for row in sampled_rows] == list(range(1, 11))
    population = set(segmented_df.select(sample_df.columns[1:]).collect())
    assert len({row[1:] for row in sampled_rows} & population) == 10
    assert (
        sorted(rfm.sample_customers(segmented_df.repartition(5)).collect())
        == sampled_rows
    )


def test_customer_sampling_is_approximately_uniform(spark, shop_with):
    data = shop_with(
        [line(user=f"u{n}") for n in range(10) for _ in range(1 + 20 * (n == 0))]
    )
    segmented_df = PLANS["rfm_segmentation"](spark, data)
    samples = [
        rfm.sample_customers(segmented_df, 5, seed).collect() for seed in range(40)
    ]
    sample_counts = Counter(row.user_id for sample in samples for row in sample)
    assert len(sample_counts) == 10 and all(
        10 <= count <= 30 for count in sample_counts.values()
    )
