"""Parity sketches produce no false negatives, so components match an all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.arrays import sizes_to_offsets
from tallyline.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tallyline.llm.parity import (
    BAND_BITS,
    JaccardThreshold,
    build_folded_sketches,
    build_sketch_blocks,
)
from tests.llm import brute_force, corpus


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.integers(50, 100),
    st.sampled_from([20, 60, 64]),
    st.integers(0),
)
def test_pairs_at_threshold_share_required_number_of_blocks(
    n_shared, percent, bits, seed
):
    rng = np.random.default_rng(seed)
    threshold = JaccardThreshold(percent)
    # With few hash bits, all shingles map to the first blocks and leave the others empty.
    union = rng.permutation(
        np.unique(rng.integers(2**bits, size=1300, dtype=np.uint64))
    )
    union = union[: n_shared * 100 // percent]
    split = rng.integers(len(union) - n_shared + 1)
    sets = [np.sort(union[: split + n_shared]), np.sort(union[split:])]
    assert threshold.links(*sets)

    offsets = sizes_to_offsets([len(shingles) for shingles in sets])
    set_ids, keys, min_matches = build_sketch_blocks(
        np.concatenate(sets), offsets, threshold
    )
    bands = keys & BAND_BITS
    band = min(bands[set_ids == 0].max(), bands[set_ids == 1].max())
    left_keys, right_keys = (
        set(keys[(set_ids == side) & (bands == band)]) for side in (0, 1)
    )
    assert len(left_keys & right_keys) >= min_matches[bands == band].max()
    assert (
        np.bitwise_count(np.bitwise_xor(*build_folded_sketches(sets))).sum()
        <= len(union) - n_shared
    )


def test_components_match_brute_force(spark, any_limits):
    rng = random.Random(5)
    edit_chain = [corpus.generate_text(rng, 130)]
    for _ in range(25):
        edit_chain.append(corpus.apply_random_edits(rng, edit_chain[-1], 3))
    rows = corpus.generate_corpus_with_duplicates(seed=6) + list(
        enumerate(edit_chain, 1000)
    )
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "component_id", "id"
    )
    expected = corpus.sort_rows(brute_force.find_near_duplicate_components(rows))
    assert corpus.sort_rows(near_duplicate_groups(docs).collect()) == expected


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (55, 2)])
def test_join_returns_all_similar_pairs_of_distinct_texts(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr("tallyline.llm.jaccard_join.CELL_WEIGHT", 20_000)
    rows = corpus.generate_corpus_with_duplicates(seed=19)
    actual = find_similar_pairs(corpus.documents(spark, rows), percent, width).collect()
    expected = corpus.sort_rows(brute_force.similar_pairs(rows, percent, width))
    assert corpus.sort_rows(actual) == expected and len(expected) > 100


def test_threshold_is_inclusive_for_short_and_very_long_texts(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    sizes = {"a": (4, 5), "b": (3, 4), "c": (160_000, 200_000), "d": (79, 100)}
    rows = enumerate(
        make_text(prefix, n) for prefix, pair in sizes.items() for n in pair
    )
    groups = sorted(near_duplicate_groups(corpus.documents(spark, rows)).collect())
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(7)
    text = corpus.generate_text(rng, 100)
    other = corpus.generate_text(rng, 100)
    expected = [
        (1, text),
        (4, other),
        (4, "alone"),
        (6, None),
        (7, ""),
        (8, ""),
        (None, "nameless"),
    ]
    duplicates = [(2, text), (3, f"{text} more"), (4, other), (None, other)]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, duplicates + expected), "first", "count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert corpus.sort_rows(row[:2] for row in rows) == corpus.sort_rows(expected)
    assert (
        deduplicated_df.columns == docs.columns
        and corpus.conflicting_columns_preserved(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(corpus.documents(spark, [])).collect() == []


def test_rejects_threshold_below_minimum(spark):
    with pytest.raises(ValueError):
        near_duplicate_groups(corpus.documents(spark, []), min_percent=49)
