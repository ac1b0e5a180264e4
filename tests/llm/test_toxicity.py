"""Test maximal-scoring segment search and toxic passage detection in unseen documents."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm.segments import find_maximal_segments
from tallyline.llm.toxicity import drop_toxic, fit_toxicity, log_odds, score_toxicity
from tests.llm import corpus

# Synthetic toxic words that share a common stem.
TOXIC_WORDS = [f"grox{suffix}" for suffix in "a e i o u ar er ir or ur".split()]
ASCII_SYLLABLES = corpus.SYLLABLES[:10]


def labels(spark, rows):
    return corpus.table(spark, rows, "doc_id long, toxic int")


def text(rng, n_words, n_toxic_words=0):
    words = corpus.generate_words(rng, n_words, ASCII_SYLLABLES) + rng.choices(
        TOXIC_WORDS, k=n_toxic_words
    )
    return " ".join(rng.sample(words, len(words)))


def best_first(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (a, b) for b in range(len(scores) + 1) for a in range(b) if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = offset + a, offset + b, sum(scores[a:b])
    return [*best_first(scores[:a], offset), best, *best_first(scores[b:], offset + b)]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 5]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [(pos, score) for pos, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(positive_scores, drift=2) == best_first(scores)


def test_prior_discounts_rare_and_neutral_words():
    toxic, clean = np.array([[0, 0], [2, 0], [100, 900], [20, 0]], float).T
    *neutral_weights, toxic_weight = log_odds(toxic, clean, base_rate=0.1)
    assert max(map(abs, neutral_weights)) < 0.1 and toxic_weight > 5


DUPLICATED_TEXT = "ordinary words of one widely copied page that also holds an insult"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    classes = [1] * 50 + [0] * 350
    examples = [
        (text(rng, rng.randint(20, 300), 3 * toxic), toxic) for toxic in classes
    ]
    examples += [(f"{DUPLICATED_TEXT} groxa {i}", 1) for i in range(200)]
    examples += [(None, 0), ("", 1), (text(rng, 50), 1), (text(rng, 50), None)]
    rows = [(i, doc_text) for i, (doc_text, _) in enumerate(examples)]
    label_rows = [(i, toxic) for i, (_, toxic) in enumerate(examples)]
    docs = corpus.documents(spark, rows + rows[:9] + [(None, "groxa")])
    docs = corpus.with_conflicting_columns(docs, "toxic", "weight")
    return fit_toxicity(
        docs,
        labels(spark, label_rows + label_rows[:9] + [(None, 1), (0, 0), (9999, 1)]),
    )


def scores(spark, model, texts):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, enumerate(texts)), "score"
    )
    return sorted(score_toxicity(docs, model).collect())


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(15)
    result = scores(
        spark, model, [text(rng, rng.randint(5, 900), i % 3) for i in range(150)]
    )
    assert [row.score >= 0.7 for row in result] == [i % 3 > 0 for i in range(150)]
    assert corpus.conflicting_columns_preserved(result)


def test_detects_all_toxic_passages_in_very_long_text(spark, model):
    filler = text(random.Random(16), 150_000)
    toxic, clean = scores(
        spark, model, [f"Groxa, ka GROXE! {filler} groxly groxo", filler]
    )
    assert [passage[:2] for passage in toxic.passages] == [(0, 3), (150_003, 150_005)]
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []


def test_texts_without_toxic_words_get_same_low_score(spark, model):
    (score,) = {
        row.score for row in scores(spark, model, [None, "", "?!", DUPLICATED_TEXT])
    }
    assert 0 <= score < 0.1


def test_filtering_keeps_clean_rows_unchanged(spark, model):
    rows = [(1, "groxa groxe"), (2, "kalo"), (2, "kalo"), (None, None)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows), "score")
    filtered_df = drop_toxic(docs, model, 0.7)
    expected_df = docs.filter("NOT doc_id <=> 1")
    assert corpus.sort_rows(filtered_df.collect()) == corpus.sort_rows(
        expected_df.collect()
    )


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1)]])
def test_insufficient_labels_drop_no_rows(spark, known):
    docs = corpus.documents(spark, [(1, "kalo mine"), (2, None)])
    model = fit_toxicity(docs, labels(spark, known))
    assert len(model.lexicon.features) == 0
    assert len({row.score for row in score_toxicity(docs, model).collect()}) == 1
    assert drop_toxic(docs, model, 0.7).count() == 2


def test_empty_input_returns_no_rows(spark, model):
    assert scores(spark, model, []) == []
