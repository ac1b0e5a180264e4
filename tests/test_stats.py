"""Compare distributed statistics over multiple partitions with NumPy, pandas and brute force."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from tallyline.stats import joins
from tallyline.stats.components import connected_components
from tallyline.stats.correlation import correlation_matrix
from tallyline.stats.histogram import histogram, histogram_with_density
from tallyline.stats.ordering import (
    SLICE,
    with_range_slices,
    slice_large_groups,
    running_totals,
)
from tallyline.stats.quantiles import (
    bin_edges,
    bin_number,
    summarize,
    compute_cumulative_counts,
)
from tests.comparing import assert_same_rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


class TestOrderedStatistics:
    def test_running_totals_carry_across_slices_and_keep_null_groups(
        self, splitting_spark
    ):
        rng = random.Random(0)
        rows = [
            (rng.choice(["hot"] * 6 + ["a", None]), n, rng.randint(-5, 9))
            for n in range(300)
        ]
        df = splitting_spark.createDataFrame(rows, "key string, step int, value int")
        expected = []
        for key in ("hot", "a", None):
            group = [row for row in reversed(rows) if row[0] == key]
            sums = list(accumulate(row[2] for row in group))
            expected += [
                (*row, running_sum, sums[-1]) for row, running_sum in zip(group, sums)
            ]
        totals_df = running_totals(df, [F.desc("step")], ["value"], ["key"])
        actual_df = totals_df.select(*df.columns, "value_so_far", "value_total")
        assert_same_rows(actual_df.collect(), expected)

    def test_single_group_is_distributed_across_slices(self, splitting_spark):
        df = splitting_spark.range(4000).withColumn("key", F.lit("hot"))
        slice_sizes = (
            with_range_slices(df, ["key", "id"]).groupBy(SLICE).count().collect()
        )
        assert max(row["count"] for row in slice_sizes) < 1500

    def test_only_large_groups_are_sliced(self, splitting_spark):
        df = splitting_spark.range(4000).selectExpr(
            "id", "if(id < 10, 'small', 'hot') AS key"
        )
        sliced_df = slice_large_groups(df, "key", ["id"])
        slice_sizes = sliced_df.groupBy("key", SLICE).count().collect()
        assert Counter(row.key for row in slice_sizes) == {"hot": 4, "small": 1}
        assert sum(row["count"] for row in slice_sizes) == 4000

    @few_examples
    @given(
        st.lists(
            st.tuples(st.integers(-9, 9) | st.none(), st.integers(1, 4)), min_size=3
        )
    )
    def test_weighted_summary_matches_pandas(self, splitting_spark, rows):
        df = splitting_spark.createDataFrame(rows, "x int, weight int")
        values = pd.Series(
            [x for x, weight in rows for _ in range(weight)], dtype=float
        )
        expected = [None if math.isnan(stat) else stat for stat in values.describe()]
        assert list(summarize(df, {"x": "x"}, "weight").first())[1:] == approx(expected)

    @pytest.mark.parametrize(
        "values", [[*range(7)], [3], [2, 2, 2], [1, 9], [1] * 8 + [2, 3]]
    )
    def test_quantile_bins_match_rank_formula(self, splitting_spark, values):
        df = splitting_spark.createDataFrame(
            [(value,) for value in values], "value int"
        )
        edges = compute_cumulative_counts(df).agg(bin_edges(5)).first()[0]
        rank_range = max(len(values) - 1, 1)
        expected = [
            max(1, math.ceil(5 * values.index(value) / rank_range)) for value in values
        ]
        assert [
            row[0] for row in df.select(bin_number("value", edges)).collect()
        ] == expected

    @pytest.mark.parametrize("bins", [3, 5])
    def test_quantile_bins_match_pandas(self, splitting_spark, bins):
        values = np.random.default_rng(bins).integers(0, 40, size=503).tolist()
        df = splitting_spark.createDataFrame(
            [(value,) for value in values], "value int"
        )
        edges = compute_cumulative_counts(df).agg(bin_edges(bins)).first()[0]
        actual = [row[0] for row in df.select(bin_number("value", edges)).collect()]
        assert actual == list(pd.qcut(values, bins, labels=False) + 1)


class TestHotKeys:
    def test_lookup_join_matches_plain_join(self, splitting_spark):
        keys = ["hot"] * 200 + [None] * 50 + [f"k{n % 7}" for n in range(50)]
        lines_df = splitting_spark.createDataFrame(
            [(key, 1) for key in keys], "key string, x int"
        )
        lookup_df = lines_df.groupBy("key").agg(
            F.count("*").alias("n_lines"), F.sum("x")
        )
        lookup_df = lookup_df.where("key != 'k0'")
        for how in ("left", "inner"):
            expected = lines_df.join(lookup_df.drop("n_lines"), "key", how).collect()
            assert_same_rows(
                joins.lookup_join(lines_df, lookup_df, "key", how).collect(), expected
            )

    def test_duplicate_hot_key_rows_are_salted_evenly(self, splitting_spark):
        duplicates_df = splitting_spark.range(0, 800, 1, 8).select(
            F.lit("hot").alias("key")
        )
        hot_keys = joins.hot_keys(
            duplicates_df.groupBy("key").count(), "key", "count", 100
        )
        salted_df = joins.salt_rows(
            duplicates_df, hot_keys, "key", F.spark_partition_id()
        )
        assert Counter(row[joins.SALT] for row in salted_df.collect()) == dict.fromkeys(
            range(8), 100
        )

    def test_keys_beyond_broadcast_limit_are_still_joined(
        self, splitting_spark, monkeypatch
    ):
        monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
        lines_df = splitting_spark.range(300).selectExpr("id % 3 AS key")
        lookup_df = lines_df.groupBy("key").agg(F.count("*").alias("n_lines"))
        assert joins.lookup_join(lines_df, lookup_df, "key", "inner").count() == 300


def test_histogram_and_density_match_numpy(spark):
    values = np.random.default_rng(0).lognormal(size=400).round(3)
    df = spark.createDataFrame(
        [(v,) for v in [*values.tolist(), None, math.inf]], "x double"
    )
    rows = histogram_with_density(df, "x", "n").orderBy("bin").collect()
    counts, edges = np.histogram(values, 50)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    offsets = ((edges[:-1] + edges[1:])[:, None] / 2 - values) / bandwidth
    density = (
        np.exp(-(offsets**2) / 2).mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    )
    assert [row.n for row in rows] == list(counts)
    assert [row.density for row in rows] == approx(list(density))


@pytest.mark.parametrize(
    ("kind", "number"), [("decimal(9,2)", Decimal), ("double", float)]
)
def test_value_on_inner_edge_falls_in_upper_bin(spark, kind, number):
    values = [(number(f"0.{tenth}"),) for tenth in range(1, 9)]
    bins_df = histogram(
        spark.createDataFrame(values, f"x {kind}"), "x", "n", bins=7
    ).orderBy("bin")
    assert [row.n for row in bins_df.collect()] == [1, 1, 1, 1, 1, 1, 2]


@pytest.mark.parametrize("weight", [None, "weight"])
def test_correlation_matrix_matches_pandas(spark, weight):
    rng = random.Random(1)
    rows = [
        (rng.random(), rng.choice([None, rng.random()]), 0.1, rng.randint(1, 5))
        for _ in range(60)
    ]
    df = spark.createDataFrame(rows, "x double, y double, flat double, weight int")
    observations = [row[:3] for row in rows for _ in range(row[3] if weight else 1)]
    expected = pd.DataFrame(observations, columns=["x", "y", "flat"]).corr()
    cells = correlation_matrix(df, {name: name for name in expected}, weight).collect()
    assert len(cells) == 9
    for a, b, r in cells:
        assert r == (None if "flat" in (a, b) else approx(expected[a][b]))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100, 228), 128)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 30))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([50, *range(10, 30)], 10),
        **dict.fromkeys([1, 2, 3], 1),
    }
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    assert sorted(actual) == sorted(expected.items())


def test_long_strings_increase_broadcast_size_estimate(spark):
    text_df = spark.range(10).selectExpr(
        "id", "string(NULL) AS missing", "repeat('x', 1280) AS text"
    )
    assert [
        joins.size_weighted_count(df) for df in (text_df.drop("text"), text_df)
    ] == [10, 100]
