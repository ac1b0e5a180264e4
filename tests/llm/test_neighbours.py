"""Pruning with int8 quantisation bounds never drops a true nearest neighbour."""

import math

import numpy as np
import pytest

from tallyline.llm.neighbours import (
    find_nearest_neighbours,
    compute_inner_product_bounds,
    quantise,
)
from tests.llm import brute_force, corpus


def vectors(spark, rows):
    return corpus.table(spark, rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("length", [1, 2, 64, 2000])
def test_bounds_contain_exact_inner_products(length):
    rng = np.random.default_rng(length)
    points = rng.standard_cauchy((80, length)) * 10.0 ** rng.integers(-30, 30, (80, 1))
    block = quantise(np.arange(80), points)
    lower, upper = compute_inner_product_bounds(block, block)
    assert np.all(lower <= points @ points.T) and np.all(points @ points.T <= upper)


def test_bounds_are_tight_enough_to_prune():
    block = quantise(np.arange(2000), np.random.default_rng(0).normal(size=(2000, 64)))
    lower, upper = compute_inner_product_bounds(block, block)
    assert np.mean(upper >= np.sort(lower)[:, -20, None]) < 0.03


def test_neighbours_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(10)
    points = (rng.normal(size=(150, 8)) * rng.lognormal(size=(150, 1))).tolist()
    points += [[9.0] * 8] * 30 + [[9.0] * 7 + [9.0 + 1e-9 * i] for i in range(10)]
    points += [[1.0, 2.0], [-3.0, 1.5], [2.0, -1.0], [5.0], None, [], [0.0] * 8]
    points += [
        [1.0] * 7 + [invalid_value] for invalid_value in (None, math.nan, math.inf)
    ]
    rows = [*enumerate(points, -5), (3, points[8]), (4, points[0]), (None, points[1])]
    queries = rows[:150:4] + rows[150:]
    vectors_df = corpus.with_conflicting_columns(
        vectors(spark, rows), "score", "vector", "length"
    )
    actual = find_nearest_neighbours(
        vectors(spark, queries), vectors_df, k=12
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force.nearest(queries, rows, 12))


def test_empty_input_returns_no_rows(spark):
    vectors_df = vectors(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = vectors(spark, [])
    assert find_nearest_neighbours(empty_df, vectors_df).collect() == []
    assert find_nearest_neighbours(vectors_df, empty_df).collect() == []
