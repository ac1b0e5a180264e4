"""Automaton matches agree with Python's regular expressions. All credentials here are fake."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.arrays import raw_bytes
from tallyline.llm.automata import compile_patterns, scan
from tallyline.llm.secret_scan import RULES, SecretRule, redact_secrets, scan_secrets
from tests.llm import brute_force, corpus

# Fragments of fake credentials, used only for testing.
FRAGMENTS = [
    *"token SeCrEt passwd api_key APIKEY = : ' \" AKIA EXAMPLE0".split(),
    *"é 🙂 . @ ghp_ eyJhbGciOi".split(),
    *[
        " ",
        "\n",
        "0123456789abcdef",
        "0123456789abcdef",
        "madeup",
        "://user:",
        "token=",
        " = ",
    ],
    *["-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----", "toKen"],
]
PATTERNS = [r"a(b|cd)*a", r"(?i:B){2,3}[^a]", r"\d?c+.", r"(ab?){2,}"]
COMPILED_PATTERNS = compile_patterns(PATTERNS, anywhere=True)


@settings(deadline=None)
@given(st.lists(st.text("abcdB1\n", max_size=200), min_size=1, max_size=8))
def test_single_scan_finds_match_ends_for_all_patterns(texts):
    expected = [
        sum(
            1 << i
            for i, pattern in enumerate(PATTERNS)
            if re.search(rf"{pattern}\Z", text[:end])
        )
        for text in texts
        for end in range(1, len(text) + 1)
    ]
    assert (
        COMPILED_PATTERNS.accepts[
            scan(COMPILED_PATTERNS, *raw_bytes(pa.array(texts)))
        ].tolist()
        == expected
    )


def test_automata_are_minimal():
    assert len(compile_patterns(["abb"], anywhere=True).accepts) == 4
    assert len(compile_patterns(["(a|aa|aaa)(a*)*"]).accepts) == 3


def test_detected_secrets_match_regular_expressions(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 300))) for _ in range(400)]
    texts += [
        None,
        "",
        texts[0],
        "token=secret: madeupvalue",
        "f" * 31,
        "f" * 32,
        "AKIA" * 4,
    ]
    texts += ["é " * 1_500_000 + "token=" + "Z" * 5000, "a" * 1_000_000]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, enumerate(texts)), "secrets"
    )
    result = scan_secrets(docs).collect()
    for row in result:
        actual = [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        assert actual == brute_force.secrets(row.text, RULES)
    assert {s.kind for row in result for s in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert len(result) == len(texts) and corpus.conflicting_columns_preserved(result)


def test_redaction_masks_only_secrets(spark):
    # These are fake credentials, used only for testing.
    expected = {
        f'é token = "{"ab" * 20}" end': 'é token = "[REDACTED]" end',
        "AKIAMADEUPMADEUP, password: madeup-value": "[REDACTED], password: [REDACTED]",
        "cut off: -----BEGIN PRIVATE KEY-----\nMADEUP\nMADEUP== end": "cut off: [REDACTED] end",
        "the password: short": "the password: short",
        "": "",
        None: None,
    }
    docs = corpus.with_conflicting_columns(corpus.documents(spark, enumerate(expected)))
    redacted_df = redact_secrets(docs)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )
    assert redacted_df.columns == docs.columns


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_input_or_null_text_returns_no_secrets(spark, rows):
    result = scan_secrets(corpus.documents(spark, rows)).collect()
    assert [row.secrets for row in result] == [[] for _ in rows]


@pytest.mark.parametrize("secret", [r"\bkey", r"(a)\1", r"a+?", r"a*"])
def test_rejects_unsupported_patterns(spark, secret):
    with pytest.raises(ValueError):
        scan_secrets(corpus.documents(spark, []), [SecretRule("odd", secret)])
