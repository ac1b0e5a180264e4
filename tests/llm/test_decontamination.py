"""Test that the MinHash search matches a brute-force comparison of every item and document."""

import random

from tallyline.llm.decontamination import drop_contaminated, find_leaks
from tests.llm import brute_force, corpus


def benchmark(spark, items):
    return corpus.table(spark, items, "item_id long, text string")


def test_leaks_match_exact_containment(spark, any_limits):
    rng = random.Random(9)
    items = list(
        enumerate(
            corpus.generate_text(rng, n) for n in (2, 5, 6, 9, 14, 30, 31, 60, 140)
        )
    )
    texts = [
        None,
        "",
        items[0][1],
        corpus.generate_text(rng, 200_000) + " " + items[4][1],
    ]
    for _, item in items:
        words = item.split()
        fragments = [
            " ".join(words[start : start + 7]) for start in range(0, len(words), 3)
        ]
        variants = [
            item,
            f" {corpus.generate_text(rng, 90)} ".join(fragments),
            item.replace(" ", "”,\n"),
        ]
        variants += [
            item.replace("k", "K"),
            *(corpus.apply_random_edits(rng, item, n) for n in (1, 1, 2)),
        ]
        texts += [
            f"{corpus.generate_text(rng, 300)} {variant} {corpus.generate_text(rng, 40)}"
            for variant in variants
        ]
    texts += [texts[-4], f"{items[3][1]} {items[5][1]}"]
    items += [items[3], (20, items[3][1]), (21, None), (22, "?!")]

    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, enumerate(texts)), "leaks"
    )
    result = find_leaks(docs, benchmark(spark, items)).collect()
    for row in result:
        assert list(map(tuple, row.leaks)) == brute_force.leaks(row.text, items)
    assert 30 < sum(bool(row.leaks) for row in result) < len(result) == len(texts)
    assert corpus.conflicting_columns_preserved(result)


def test_drops_documents_with_at_least_80_percent_containment(spark):
    item = "a b c d e f g h i"
    rows = [
        (1, "x a b c d e f g h"),
        (2, "x a b c d e f g"),
        (None, None),
        (None, item),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows), "leaks")
    clean_docs = drop_contaminated(docs, benchmark(spark, [(None, item)]))
    assert corpus.sort_rows(
        row[:2] for row in clean_docs.collect()
    ) == corpus.sort_rows(rows[1:3])
    assert clean_docs.columns == docs.columns


def test_empty_tables(spark):
    rows, empty = [(1, "a b c d e")], []
    assert (
        find_leaks(corpus.documents(spark, empty), benchmark(spark, rows)).collect()
        == []
    )
    assert (
        find_leaks(corpus.documents(spark, rows), benchmark(spark, empty)).first().leaks
        == []
    )
