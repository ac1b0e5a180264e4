"""Merged BWTs sort suffixes correctly, and deduplication matches brute-force window counts."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import bwt, pieces
from tallyline.llm.arrays import raw_bytes
from tallyline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force, corpus

STRINGS = st.lists(st.sampled_from(b"\0a\xff"), min_size=1, max_size=30).map(bytes)
TEXTS = st.lists(STRINGS, min_size=1, max_size=4)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 35))
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shard_texts, depth):
    shards = [bwt.transform(*raw_bytes(pa.array(strings))) for strings in shard_texts]
    merged = bwt.merge(shards, depth)
    strings = [
        texts[i] for texts, shard in zip(shard_texts, shards) for i in shard.strings
    ]
    locations = zip(*bwt.locate(shards, merged))
    suffixes = [
        strings[i][len(strings[i]) - length :][:depth] for i, length in locations
    ]

    merged_suffixes = [suffixes[row] for row in merged.place.argsort()]
    assert merged_suffixes == sorted(
        s[i:][:depth] for s in strings for i in range(len(s) + 1)
    )
    assert merged.common_prefix[1:].tolist() == [
        depth if a == b else len(commonprefix([a, b]))
        for a, b in zip(merged_suffixes, merged_suffixes[1:])
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 12), st.integers(1, 12))
def test_identical_windows_map_to_same_duplicate_key(texts, window, gram_size):
    data, offsets = raw_bytes(pa.array(texts))
    keys, starts, ends = pieces.cut(data, offsets, window, min(gram_size, window))
    keys_by_window = {}
    for key, start, end in zip(keys, starts, ends):
        for pos in range(start, end - window + 1):
            keys_by_window.setdefault(data[pos : pos + window].tobytes(), []).append(
                key
            )

    windows = [
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    ]
    assert sorted(windows) == sorted(
        w for w, window_keys in keys_by_window.items() for _ in window_keys
    )
    for window_keys in keys_by_window.values():
        assert len(set(window_keys)) == 1 and (
            len(window_keys) == 1 or np.sum(keys == window_keys[0]) > 1
        )


def normalize_dedup_result(result):
    return corpus.sort_rows(
        (r.doc_id, r.n_bytes, r.n_removed, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    )


def test_deduplication_matches_brute_force(spark, any_limits):
    rows = corpus.generate_corpus_with_duplicates(seed=1)
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "kept", "n_bytes"
    )
    result = remove_repeated_bytes(docs).collect()
    assert normalize_dedup_result(result) == corpus.sort_rows(
        brute_force.repeated_bytes(rows, 200)
    )
    assert corpus.conflicting_columns_preserved(result)


def test_matches_stop_at_document_boundaries_and_may_split_characters(spark):
    rows = [(1, "xxab"), (2, "cdyy"), (3, "abcd"), (4, "mnoé"), (5, "mnoè")]
    result = remove_repeated_bytes(
        corpus.documents(spark, rows), min_length=4
    ).collect()
    assert [kept_bytes for *_, kept_bytes in normalize_dedup_result(result)] == [
        b"xxab",
        b"cdyy",
        b"abcd",
        b"\xa9",
        b"\xa8",
    ]


def test_detects_duplicate_at_end_of_very_long_text(spark):
    body = random.Random(2).randbytes(1_500_000).hex()
    rows = [(1, f"{body}|{body[:200]}|{body[500:699]}"), (2, "z" * 300_000)]
    result = remove_repeated_bytes(corpus.documents(spark, rows)).orderBy("doc_id")
    assert [
        list(map(tuple, row.removed)) for row in result.select("removed").collect()
    ] == [
        [(0, 200), (3_000_001, 3_000_201)],
        [(0, 300_000)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(corpus.documents(spark, [])).collect() == []


def test_min_length_must_be_positive(spark):
    with pytest.raises(ValueError):
        remove_repeated_bytes(corpus.documents(spark, []), min_length=0)
