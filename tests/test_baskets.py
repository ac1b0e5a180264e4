"""Test itemsets, pairs and SKU correlations against brute-force, dense-matrix references."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallyline import TableStore, read_order_lines
from tallyline.operators import baskets, pairs
from tallyline.operators.sku_correlation import top_correlated_pairs
from tallyline.operators.sku_series import SkuSeries
from tallyline.plans.catalog import Settings, write_tables
from tallyline.plans.dashboard import heatmap_cells
from tallyline.plans.registry import PLANS
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql
from tests.shop import line

RNG = random.Random(7)
# Datasets where the top correlations do not just come from pairs in regular-sized orders.
CORRELATION_CASES = {
    "no order has two SKUs": [
        line(f"o{n}", sku=f"s{n % 9}", units=1 + n % 2) for n in range(20)
    ],
    "returns make strangers correlate": [
        line(
            f"o{n // 2}", sku=f"s{RNG.randrange(14)}", units=RNG.choice([-3, -1, 1, 2])
        )
        for n in range(24)
    ],
    "one order holds nearly everything": [
        *[line("giant", sku=f"s{n}", units=1 + n % 4) for n in range(25)],
        *[line(f"o{n // 2}", sku=f"s{RNG.randrange(30)}") for n in range(30)],
    ],
    "most SKUs are only in one order": [
        *[line("giant", sku=f"s{n}", units=n % 5 - 1.5) for n in range(120)],
        *[line(f"o{n}", sku=f"s{n * 33}") for n in range(4)],
    ],
    "three giant orders": [
        *[
            line(order_id, sku=f"s{n}", units=RNG.choice([-1, 1, 2, 3]))
            for order_id in "xyz"
            for n in RNG.sample(range(70), 55)
        ],
        *[
            line(f"o{n // 2}", sku=f"s{RNG.randrange(40)}", units=1 + n % 5)
            for n in range(90)
        ],
    ],
    "a constant SKU and one that nets to zero": [
        *[line(f"o{n}", sku="everywhere", units=2) for n in range(6)],
        *[
            line(f"o{n}", sku=f"s{n % 3}", units=(-1) ** n * (1 + n % 3 * n))
            for n in range(6)
        ],
    ],
    "every correlation is perfect": [
        line("o1", sku="a"),
        line("o2", sku="b", units=-1),
    ],
}


def compute_dense_correlations(lines):
    matrix = pd.DataFrame(lines).pivot_table(
        "quantity", "order_id", "sku_id", "sum", fill_value=0
    )
    return matrix.corr().stack()


def get_top_correlations(lines, n):
    cells = [
        (a, b, r)
        for (a, b), r in compute_dense_correlations(lines).items()
        if round(r, 9) < 1
    ]
    top_cells = sorted(cells, key=lambda cell: (-round(cell[2], 9), cell[:2]))[:n]
    return [(rank, *cell) for rank, cell in enumerate(top_cells, start=1)]


class TestLargeInputPath:
    @pytest.mark.parametrize("case", CORRELATION_CASES)
    def test_top_correlations_include_non_cooccurring_pairs(
        self, splitting_spark, shop_with, case
    ):
        lines = CORRELATION_CASES[case]
        actual = PLANS["top_correlated_sku_pairs"](
            splitting_spark, shop_with(lines)
        ).collect()
        assert_same_rows(actual, get_top_correlations(lines, 30))

        series = SkuSeries.of(read_order_lines(splitting_spark, shop_with(lines)))
        alt_sizes = replace(
            series.sizes, large_dominate=not series.sizes.large_dominate
        )
        assert_same_rows(
            top_correlated_pairs(replace(series, sizes=alt_sizes)).collect(), actual
        )

    @pytest.mark.parametrize("case", CORRELATION_CASES)
    def test_heatmap_matches_dense_matrix(
        self, splitting_spark, shop_with, output, case
    ):
        lines = CORRELATION_CASES[case]
        dense = compute_dense_correlations(lines)
        store = TableStore(splitting_spark, output)
        with store.commit() as commit:
            lines_df = read_order_lines(splitting_spark, shop_with(lines))
            write_tables(commit, lines_df, ["sku_correlation_heatmap"], Settings())
        orders = pd.DataFrame(lines).groupby("sku_id").order_id.agg(set)
        rows = store.read("sku_correlation_heatmap").collect()
        assert sorted(row.sku_id for row in rows) == sorted(orders.index)
        for row in rows:
            cells = {b: r for (a, b), r in dense.items() if a == row.sku_id != b}
            unshared = [
                other for other in cells if not orders[other] & orders[row.sku_id]
            ]
            assert (row.n_cells, row.n_unshared) == (len(cells), len(unshared))
            expected = [
                f(cells.values()) if cells else None
                for f in (fmean, min, max, min, max)
            ]
            actual = [*row[5:8], cells.get(row.min_sku), cells.get(row.max_sku)]
            assert actual == approx(expected, abs=1e-9)

        sku_ids = list(orders.index[:6])
        submatrix = heatmap_cells(store, [*sku_ids, "unknown"]).collect()
        assert_same_rows(
            submatrix, [(a, b, dense.get((a, b))) for a in sku_ids for b in sku_ids]
        )
        all_cells = heatmap_cells(store, sku_ids, against_all=True).collect()
        assert_same_rows(
            all_cells,
            [(a, b, dense.get((a, b))) for a in orders.index for b in sku_ids],
        )

    @pytest.mark.parametrize(
        "case", ["one order holds nearly everything", "three giant orders"]
    )
    def test_affinity_groups_include_large_orders(
        self, splitting_spark, shop_with, case
    ):
        data = shop_with(CORRELATION_CASES[case])
        groups_df = PLANS["sku_affinity_groups"](splitting_spark, data)
        assert groups_df.count() > 5
        assert_matches_sql(groups_df, load_reference_sql("sku_affinity_groups"), data)

    def test_finds_top_pair_outside_best_sellers(self, splitting_spark, shop_with):
        single_sku_lines = [
            line(f"{sku}{n}", sku=sku) for sku in "abcdef" for n in range(9)
        ]
        pair_lines = [line(f"both{n}", sku=sku) for sku in "yz" for n in range(3)]
        data = shop_with([*single_sku_lines, *pair_lines, line("a0", sku="b")])
        assert PLANS["top_sku_pairs"](splitting_spark, data, n=1).collect() == [
            (1, "y", "z", 3)
        ]


def test_large_order_yields_all_pairs_with_bounded_tile_size(spark, shop_with):
    lines_df = read_order_lines(
        spark, shop_with([line(sku=f"s{n}") for n in range(1500)])
    )
    items_df = baskets.aggregate_order_items(lines_df)
    large_orders = pairs.OrderSizes.of(lines_df).large
    tile_sizes_df = (
        pairs._replicate_to_tiles(items_df, large_orders).groupBy(*pairs.TILE).count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 3 * pairs.SKUS_PER_PART
    totals = (
        pairs.pair_totals(items_df, large_orders)
        .agg(F.count("*"), F.max("n_orders"))
        .first()
    )
    assert totals == (1500 * 1499 // 2, 1)


def test_top_correlations_avoid_pair_explosion_for_large_orders(
    spark, shop_with, monkeypatch
):
    rng = random.Random(3)
    skus = [f"s{n}" for n in range(900)]
    lines = [
        line(order_id, sku=sku, units=rng.randint(1, 2))
        for order_id in "xyz"
        for sku in skus
    ]
    for n in range(2400):
        offset = 2 * (n % 300)
        lines += [
            line(f"o{n}", sku=sku, units=rng.randint(2, 4)) for sku in skus[offset:][:2]
        ]
    tile_sizes = []
    original_pairs_of_tiles = pairs._pairs_of_tiles

    def record_tile_sizes(tiled_df, *measures):
        tile_sizes.extend(
            row["count"] for row in tiled_df.groupBy(*pairs.TILE).count().collect()
        )
        return original_pairs_of_tiles(tiled_df, *measures)

    monkeypatch.setattr(pairs, "_pairs_of_tiles", record_tile_sizes)
    actual = PLANS["top_correlated_sku_pairs"](spark, shop_with(lines), n=10).collect()
    assert_same_rows(actual, get_top_correlations(lines, 10))
    assert (
        max(tile_sizes) < 100
        and sum(n * n for n in tile_sizes) < 3 * len(skus) ** 2 / 50
    )


def test_min_support_is_exact_for_all_itemset_sizes(spark, shop_with):
    rng = random.Random(8)
    orders = [set("uvwxyz")] * 7
    orders += [set(rng.sample("abcdefgu", rng.randrange(6))) for _ in range(93)]
    lines = [
        line(f"o{n}", sku=sku) for n, basket in enumerate(orders) for sku in basket
    ]
    lines += [
        line(f"o{n}", sku="returned", units=units)
        for n in range(100)
        for units in (2, -2)
    ]
    counts = Counter(
        itemset
        for basket in orders
        for size in range(1, 7)
        for itemset in combinations(sorted(basket), size)
    )
    # In double precision, 0.07 * 100 is slightly greater than 7.
    actual = PLANS["frequent_itemsets"](
        spark, shop_with(lines), min_support=0.07
    ).collect()
    expected = [
        (",".join(skus), len(skus), n, n / 100) for skus, n in counts.items() if n >= 7
    ]
    assert_same_rows(actual, expected)


def test_published_moments_reconstruct_omitted_correlations(spark, shop_with, output):
    lines = CORRELATION_CASES["no order has two SKUs"]
    assert PLANS["sku_order_correlation"](spark, shop_with(lines), output).isEmpty()
    a, b = TableStore(spark, output).read("sku_order_moments").take(2)
    r = -a.n_orders / (a.n_orders - 1) * a.mean * b.mean / (a.std * b.std)
    assert r == approx(compute_dense_correlations(lines)[a.sku_id, b.sku_id])


def test_tied_combinations_sort_lexicographically(spark, shop_with):
    orders = [
        ("a", "z"),
        ("a b", "c"),
        ("a,b", "c"),
        ("a", "a", "b"),
        ("b", "c"),
        ("a", "b"),
    ]
    data = shop_with(
        [line(f"o{n}", sku=sku) for n, skus in enumerate(orders) for sku in skus]
    )
    actual = (
        PLANS["common_sku_combinations"](spark, data, n=4).orderBy("rank").collect()
    )
    assert [row.combination for row in actual] == ["a b,c", "a,a,b", "a,b", "a,b,c"]
