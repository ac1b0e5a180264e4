"""Automaton-based deduplication removes the same words as a brute-force lookup of all windows."""

import random

from tallyline.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force, corpus


def normalize_dedup_result(result):
    return corpus.sort_rows(
        (r.doc_id, r.n_words, r.n_removed, list(map(tuple, r.removed)), r.kept)
        for r in result
    )


def test_deduplication_matches_brute_force(spark, any_limits):
    rows = corpus.generate_corpus_with_duplicates(seed=3)
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "kept", "removed"
    )
    result = remove_repeated_passages(docs).collect()
    assert normalize_dedup_result(result) == corpus.sort_rows(
        brute_force.repeated_passages(rows, 50)
    )
    assert corpus.conflicting_columns_preserved(result)


def test_windows_match_whole_words_in_original_input(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "a\tb  c d e"),
        (3, "c d e f"),
        (4, "xa b c"),
        (5, "A b c"),
    ]
    result = remove_repeated_passages(corpus.documents(spark, rows), window=3).collect()
    assert [kept_text for *_, kept_text in normalize_dedup_result(result)] == [
        "a b c a b c",
        "d e",
        "f",
        "xa b c",
        "A b c",
    ]


def test_detects_duplicate_at_end_of_very_long_text(spark):
    words = corpus.generate_words(random.Random(4), 300_000)
    rows = [
        (1, " ".join(words[-50:])),
        (2, " ".join(words)),
        (3, " ".join(words[1000:1049])),
    ]
    result = remove_repeated_passages(corpus.documents(spark, rows)).orderBy("doc_id")
    spans = [
        list(map(tuple, row.removed)) for row in result.select("removed").collect()
    ]
    assert spans == [[], [(299_950, 300_000)], []]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpus.documents(spark, [])).collect() == []
