"""Per-section token counts agree with the offsets from an independent tokenizer."""

import random

import pytest
from tokenizers import Tokenizer

from tallyline.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    join_fields,
    load_encoding,
)
from tallyline.llm.vocabularies import read_vocabulary
from tests.llm import corpus

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, parts array<struct<label: string, a: int, b: int>>"
)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


@pytest.fixture(scope="module")
def token_spans():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: [range(*span) for span in tokenizer.encode(text).offsets]


def share(rule, token, section):
    if rule == "proportional":
        return len({*token} & {*section}) / len(token)
    offset_by_rule = {
        "first": token[0],
        "middle": token[(len(token) - 1) // 2],
        "last": token[-1],
    }
    return offset_by_rule[rule] in section


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocates_tokens_to_overlapping_sections(spark, encoding, token_spans, rule):
    rng = random.Random(13)
    rows = []
    for doc_id in range(20):
        text = f"{corpus.generate_text(rng, 20)}  it's <|endoftext|>\n\n international 12345"
        spans = [sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(12)]
        rows.append(
            (doc_id, text, [("part", *span) for span in spans] + [("dot", 9, 10)])
        )
    result = count_tokens(
        corpus.table(spark, rows, SECTIONED_DOCUMENTS_SCHEMA), encoding, "parts", rule
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        tokens = token_spans(row.text)
        assert (
            row.n_tokens == len(tokens) and [s[:3] for s in row.sections] == row.parts
        )
        for actual in row.sections:
            section = range(actual.start, actual.end)
            assert actual.tokens == pytest.approx(
                sum(share(rule, t, section) for t in tokens)
            )
            overlaps = [share("proportional", token, section) for token in tokens]
            assert actual.n_crossing == sum(0 < fraction < 1 for fraction in overlaps)


def test_paragraph_token_counts_sum_to_document_total(spark, encoding):
    long_text = "Some words.\n" * 100_000 + " " * 1_100_000 + "end"
    rows = [
        (1, "One.\n\n Two\n"),
        (1, "One.\n\n Two\n"),
        (None, None),
        (2, ""),
        (3, long_text),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "sections", "n_tokens"
    )
    result = count_tokens(docs, encoding).collect()
    assert sorted(len(row.sections) for row in result) == [0, 0, 2, 2, 100_001]
    assert all(sum(s.tokens for s in row.sections) == row.n_tokens for row in result)
    assert corpus.conflicting_columns_preserved(result)


def test_token_spanning_two_fields_is_allocated_proportionally(spark, encoding):
    records_df = corpus.table(
        spark, [("hel", None, "lo world")], "a string, b string, text string"
    )
    joined_df = join_fields(records_df, ["a", "b", "text"], separator="")
    row = count_tokens(joined_df, encoding, "sections", "proportional").first()
    assert {s.name: s.tokens for s in row.sections} == {"a": 0.6, "b": 0, "text": 1.4}


def test_invalid_or_null_section_bounds_are_clipped(spark, encoding):
    parts = [("wide", -5, 99), ("open", None, None), ("backwards", 7, 2), None]
    docs = corpus.table(
        spark,
        [(1, "hello world", parts), (2, "hello", None)],
        SECTIONED_DOCUMENTS_SCHEMA,
    )
    clipped_row, null_parts_row = sorted(
        count_tokens(docs, encoding, "parts").collect()
    )
    assert [s[1:4] for s in clipped_row.sections] == [
        (0, 11, 2),
        (0, 11, 2),
        (7, 7, 0),
        (0, 11, 2),
    ]
    assert (null_parts_row.n_tokens, null_parts_row.sections) == (1, [])


def test_empty_input_returns_no_rows(spark, encoding):
    assert count_tokens(corpus.documents(spark, []), encoding).collect() == []
