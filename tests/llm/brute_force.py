"""Brute-force reference implementations of the corpus operators, for small inputs."""

import math
import re
from collections import Counter
from itertools import combinations, groupby


def _find_runs(flags):
    runs, offset = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        if flag:
            runs.append((offset, offset + length))
        offset += length
    return runs


def _doc_id_sort_key(doc_id):
    return math.inf if doc_id is None else doc_id


def _remove_repeats(symbols, width, is_duplicate):
    mask = bytearray(len(symbols))
    for start in range(len(symbols) - width + 1):
        if is_duplicate(symbols[start : start + width]):
            mask[start : start + width] = b"\1" * width
    return (
        len(symbols),
        sum(mask),
        _find_runs(mask),
        [s for s, m in zip(symbols, mask) if not m],
    )


def _sliding_windows(symbols, width):
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def repeated_bytes(rows, width):
    """Remove every occurrence of each repeated ``width``-byte window.

    Yields ``(doc_id, n_bytes, n_removed, removed_spans, retained_bytes)``.
    """
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for text in texts for window in _sliding_windows(text, width)
    )
    for (doc_id, _), text in zip(rows, texts):
        *stats, retained = _remove_repeats(
            text, width, lambda window: counts[window] > 1
        )
        yield doc_id, *stats, bytes(retained)


def repeated_passages(rows, width):
    """Remove ``width``-word windows that also occur in a document with a lower ID.

    Yields ``(doc_id, n_words, n_removed, removed_spans, retained_text)``.
    """
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    min_ids = {}
    for (doc_id, _), text in zip(rows, texts):
        for window in _sliding_windows(text, width):
            min_ids[window] = min(
                min_ids.get(window, math.inf), _doc_id_sort_key(doc_id)
            )
    for (doc_id, _), text in zip(rows, texts):
        *stats, retained = _remove_repeats(
            text, width, lambda window: min_ids[window] < _doc_id_sort_key(doc_id)
        )
        yield doc_id, *stats, b" ".join(retained).decode()


def shingle_set(words, width=5):
    return set(_sliding_windows(tuple(words), width)) or (
        {tuple(words)} if words else set()
    )


def find_near_duplicate_components(rows, threshold_pct=80, width=5):
    """Group documents into connected components by Jaccard similarity.

    Yields ``(doc_id, n_shingles, component_id, component_size)``.
    """
    shingle_sets = [
        shingle_set((text or "").encode().lower().split(), width) for _, text in rows
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [row[0] for row, other_label in zip(rows, labels) if other_label == label]
        yield doc_id, len(shingles), min(ids, key=_doc_id_sort_key), len(ids)


def similar_pairs(rows, threshold_pct, width):
    """Yield ``(doc_id, other_id, jaccard)`` for pairs of distinct texts that meet the threshold."""
    by_text = {}
    for doc_id, text in sorted(rows, key=lambda row: _doc_id_sort_key(row[0])):
        by_text.setdefault(
            text, (doc_id, shingle_set((text or "").encode().lower().split(), width))
        )
    for (doc_id, left), (other_id, right) in combinations(by_text.values(), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            yield doc_id, other_id, len(left & right) / len(left | right)


def leaks(text, items, min_containment=0.8):
    """Return ``(item_id, containment)`` for benchmark items leaked into ``text``, sorted by ID."""

    def extract_shingles(text):
        return shingle_set(re.findall(r"[^\W_]+", (text or "").lower()))

    doc_set = extract_shingles(text)
    item_sets = [(item_id, extract_shingles(item)) for item_id, item in items]
    scores = {
        (item_id, len(item_set & doc_set) / len(item_set))
        for item_id, item_set in item_sets
        if item_set
    }
    return sorted(leak for leak in scores if leak[1] >= min_containment)


def secrets(text, rules):
    """Return ``(kind, start, end)`` for each secret, sorted by start offset and then rule order."""
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?:{rule.context})(?P<s>{rule.secret})", text or "", re.ASCII
        )
        if len(match["s"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def nearest(queries, corpus, k):
    """Yield ``(query_id, rank, vec_id, score)`` for each query's top-k vectors by dot product."""

    def filter_valid(rows):
        non_null = [(i, v) for i, v in rows if i is not None and v and None not in v]
        return [(i, v) for i, v in non_null if all(map(math.isfinite, v)) and any(v)]

    def dot_product(left, right):
        total = 0.0
        for x, y in zip(left, right):
            total += x * y
        return total

    for query_id, query in dict(sorted(filter_valid(queries), reverse=True)).items():
        candidates = [
            (i, v)
            for i, v in filter_valid(corpus)
            if i != query_id and len(v) == len(query)
        ]
        top_k = sorted((-dot_product(query, vector), i) for i, vector in candidates)[:k]
        yield from (
            (query_id, rank, i, 0 - neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        )
