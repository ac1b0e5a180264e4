"""Detect and redact credentials with one combined deterministic finite automaton (DFA).

All rules are compiled into a single DFA that reads each byte once. It scans each text backwards,
so its accepting states show where matches start and for which rules. A small per-rule DFA then
runs only from the leftmost of those few offsets to find the end of each match.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import sizes_to_offsets, raw_bytes, is_utf8_char_start
from tallyline.llm.automata import START_STATE, Automaton, compile_patterns, scan
from tallyline.llm.documents import sanitize_text
from tallyline.llm.tasks import with_kernel_columns, get_unused_column_name


class SecretRule(NamedTuple):
    """A rule matching ``context`` followed by a ``secret`` of at least ``min_length`` characters."""

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""

    @property
    def pattern(self) -> str:
        return f"(?:{self.context})(?:{self.secret})"


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented formats of some common credentials.
SERVICE_RULES = (
    SecretRule(
        "service_token",
        r"(gh[pousr]_|xox[abprs]-|[rs]k_live_)[A-Za-z0-9-]+",
        min_length=24,
    ),
    SecretRule("web_token", r"eyJhbGciOi[\w.-]+", min_length=48),
    SecretRule(
        "url_password", r"[\w%.~!$&*+=-]+@", min_length=4, context=r"://[\w%.-]+:"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----|(\r?\n[A-Za-z0-9+/=]+)*)",
    ),
)
RULES = BASE_RULES + SERVICE_RULES
MATCH_TYPE = (
    "struct<start: long, rule: int, end: long, kind: string, secret_start: long>"
)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with all matches in ``text``, ordered by start and then by rule.

    Each match has its ``kind``, ``rule`` index, ``start`` and exclusive ``end`` in code points, and
    ``secret_start``, where its context ends. Each rule's matches are leftmost-longest and
    non-overlapping; a match whose secret is too short is dropped but still consumes its input.
    Matches of different rules may overlap.

    Null and empty texts have no secrets. Each row is scanned independently, regardless of length,
    and its other columns are preserved.
    """
    kernel = partial(_find_secrets, _compile_scanner(tuple(rules)))
    return with_kernel_columns(
        docs, [sanitize_text()], kernel, f"secrets array<{MATCH_TYPE}>"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging adjacent or overlapping secrets.

    Context such as ``password =`` is preserved. No rows are dropped, and a null text stays null.
    """
    temp_col = get_unused_column_name(docs)
    kernel = partial(_redact_texts, _compile_scanner(tuple(rules)), mask)
    redacted = with_kernel_columns(
        docs, [sanitize_text()], kernel, f"{temp_col} string"
    )
    return redacted.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)


class _AnchoredMatcher(NamedTuple):
    """An anchored DFA stored as Python lists for fast byte-by-byte matching."""

    transitions: list[list[int]]  # indexed by state and byte; -1 is the dead state
    accepts: list[int]
    backwards: bool

    def matches(self, data: bytes, start: int, limit: int) -> Iterator[int]:
        """Yield the end offset of each match anchored at ``start``, scanning towards ``limit``."""
        state, pos = START_STATE, start
        while state >= 0:
            if self.accepts[state]:
                yield pos
            if pos == limit:
                return
            state = self.transitions[state][data[pos - self.backwards]]
            pos += -1 if self.backwards else 1


class _RuleMatcher(NamedTuple):
    """Resolves one rule's candidate start offsets into matches."""

    rule: SecretRule
    whole: _AnchoredMatcher
    context: _AnchoredMatcher
    secret_backwards: _AnchoredMatcher

    def locate(self, data: bytes, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, secret_start, end)`` byte offsets for each match."""
        while len(starts):
            start = int(starts[0])
            end = max(self.whole.matches(data, start, len(data)))
            secret_starts = set(self.context.matches(data, start, end))
            secret_starts.intersection_update(
                self.secret_backwards.matches(data, end, start)
            )
            yield start, max(secret_starts), end
            starts = starts[starts.searchsorted(end) :]


class _Scanner(NamedTuple):
    combined: Automaton
    locators: list[_RuleMatcher]


def _build_anchored_matcher(pattern: str, backwards: bool = False) -> _AnchoredMatcher:
    byte_class, transitions, accepts = compile_patterns([pattern], backwards=backwards)
    is_dead_state = (transitions == np.arange(len(accepts))[:, None]).all(axis=1) & (
        accepts == 0
    )
    byte_transitions = np.where(is_dead_state[transitions], -1, transitions)[
        :, byte_class
    ]
    return _AnchoredMatcher(byte_transitions.tolist(), accepts.tolist(), backwards)


def _build_rule_matcher(rule: SecretRule) -> _RuleMatcher:
    secret_matcher = _build_anchored_matcher(rule.secret, backwards=True)
    if secret_matcher.accepts[START_STATE]:
        raise ValueError(f"The secret of rule {rule.kind} matches the empty text.")
    return _RuleMatcher(
        rule,
        _build_anchored_matcher(rule.pattern),
        _build_anchored_matcher(rule.context),
        secret_matcher,
    )


@lru_cache(maxsize=4)
def _compile_scanner(rules: tuple[SecretRule, ...]) -> _Scanner:
    combined = compile_patterns(
        [rule.pattern for rule in rules], anywhere=True, backwards=True
    )
    return _Scanner(combined, [_build_rule_matcher(rule) for rule in rules])


def _find_secrets(scanner: _Scanner, texts: pa.Array) -> list[list[list[tuple]]]:
    data, offsets = raw_bytes(texts)
    states = scan(scanner.combined, data[::-1], len(data) - offsets[::-1])[::-1]
    hits = np.flatnonzero((scanner.combined.accepts != 0)[states])
    bounds = hits.searchsorted(offsets)
    matches_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(bounds)):
        row_hits = hits[bounds[row] : bounds[row + 1]]
        text = data[offsets[row] : offsets[row + 1]]
        rule_bitmasks = scanner.combined.accepts[states[row_hits]]
        matches_by_row[row] = sorted(
            _iter_matches(
                scanner.locators, text, row_hits - offsets[row], rule_bitmasks
            )
        )
    return [matches_by_row]


def _iter_matches(
    matchers: Iterable[_RuleMatcher],
    text: np.ndarray,
    starts: np.ndarray,
    rule_bitmasks: np.ndarray,
) -> Iterator[tuple]:
    char_offsets = sizes_to_offsets(is_utf8_char_start(text))
    data = text.tobytes()
    for rule_index, matcher in enumerate(matchers):
        for match in matcher.locate(
            data, starts[(rule_bitmasks >> rule_index) & 1 == 1]
        ):
            start, secret_start, end = char_offsets[list(match)].tolist()
            if end - secret_start >= matcher.rule.min_length:
                yield start, rule_index, end, matcher.rule.kind, secret_start


def _redact_texts(
    scanner: _Scanner, mask: str, texts: pa.Array
) -> list[list[str | None]]:
    (matches_by_row,) = _find_secrets(scanner, texts)
    return [
        [
            _mask_matches(text.as_py(), matches, mask) if matches else None
            for text, matches in zip(texts, matches_by_row)
        ]
    ]


def _mask_matches(text: str, matches: list[tuple], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (secret_start, end) for _, _, end, _, secret_start in matches
    ):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])
