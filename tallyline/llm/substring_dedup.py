"""Deduplicate passages across documents using sharded Aho-Corasick automata.

Candidate duplicates are first colocated in buckets and verified by exact word comparison (see
:mod:`tallyline.llm.pieces`). Their number grows with the corpus, so neither a global automaton nor
a full scan per automaton would scale. Instead, each shard of documents builds an automaton from
the passages that may occur in that shard, then scans each of its documents in full.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mark_run_starts,
)
from tallyline.llm.documents import (
    select_keyed_texts,
    owner,
    sanitize_text,
    with_findings,
)
from tallyline.llm.pieces import Alphabet, search_pieces
from tallyline.llm.spans import REMOVAL_SCHEMA, remove_spans
from tallyline.llm.tasks import with_kernel_columns, map_groups
from tallyline.llm.words import Words, split_words

WORD = r"[^\x20\x09-\x0D]+"
SHARD_BYTES = 1 << 18
LETTERS_PER_WORD = 3
MAX_LETTERS = 1 << 20


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes(), words.offsets


WORDS = Alphabet(
    _hash_words,
    bytes_per_symbol=6,
    sequence=lambda text: F.regexp_extract_all(text, F.lit(WORD), 0),
    part=lambda words, start, length: F.array_join(F.slice(words, start, length), " "),
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input. The first document containing a passage keeps all its occurrences.
    Adds ``n_words``, ``n_removed``, ``removed`` (merged word spans, end exclusive) and ``kept``
    (the remaining words joined by single spaces).

    Null text is treated as empty. Rows that share a ``doc_id`` are not deduplicated against each
    other, and null ids sort last. Texts are never truncated. Other columns are preserved, and
    empty input returns no rows.
    """
    if window < 1:
        raise ValueError("The window must be positive.")
    verify = partial(_verify_passages, window)
    passages = search_pieces(
        select_keyed_texts(docs), WORDS, window, verify, across_owners=True
    )
    joined_df, patterns_col = with_findings(
        docs, passages.filter("source < owner").drop("start")
    )
    inputs = [sanitize_text(), owner(), F.col(patterns_col)]
    schema = f"n_words long, {REMOVAL_SCHEMA}, kept string"
    return with_kernel_columns(
        joined_df, inputs, _deduplicate_shard, schema, SHARD_BYTES
    ).drop(patterns_col)


def _verify_passages(window: int, pieces: DataFrame) -> DataFrame:
    return map_groups(
        pieces.groupBy("bucket"),
        ["text", "key", "digest", "first_owner", "last_owner"],
        partial(_verify_bucket, window),
        "key long, digest long, start int, passage string, source long",
    )


def _join_words(words: Words, chosen: np.ndarray, offsets: np.ndarray) -> pa.Array:
    word_strings = words.vocabulary.cast(pa.string()).take(words.ids[chosen])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, word_strings), " ")


def _verify_bucket(
    window: int,
    texts: pa.Array,
    keys: pa.Array,
    digests: pa.Array,
    first_owners: pa.Array,
    last_owners: pa.Array,
) -> tuple:
    """Return the duplicate passages in each piece of a bucket.

    A passage is a run of windows that all first occur in the same earlier document, its ``source``.
    """
    words = split_words(texts)
    n_windows = np.diff(words.offsets) - window + 1
    piece_ids = offsets_to_row_indices(sizes_to_offsets(n_windows))
    starts = concat_ranges(words.offsets[:-1], n_windows)
    ngrams = sliding_window_view(words.ids, window)[starts]
    ngram_bytes = from_bytes(ngrams, np.arange(len(starts) + 1) * ngrams[0].nbytes)
    ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(ngram_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ngram_ids, first_owners.to_numpy()[piece_ids])
    source_ids = min_doc_ids[ngram_ids]

    run_starts = np.flatnonzero(mark_run_starts(piece_ids, source_ids))
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    is_duplicate = (
        source_ids[run_starts] < last_owners.to_numpy()[piece_ids[run_starts]]
    )
    run_starts = run_starts[is_duplicate]
    lengths = lengths[is_duplicate]
    passages = _join_words(
        words, concat_ranges(starts[run_starts], lengths), sizes_to_offsets(lengths)
    )
    rows = piece_ids[run_starts]
    relative_starts = starts[run_starts] - words.offsets[rows]
    return (
        keys.take(rows),
        digests.take(rows),
        relative_starts,
        passages,
        source_ids[run_starts],
    )


def _encode_words(words: Words) -> str:
    """Encode each word as three letters, using a small disjoint alphabet for each position.

    This aligns matches to word boundaries and keeps the automaton's node count and fan-out low.
    """
    base = math.floor(len(words.vocabulary) ** (1 / LETTERS_PER_WORD)) + 1
    positions = np.arange(LETTERS_PER_WORD)
    codes = (
        np.arange(len(words.vocabulary))[:, None] // base**positions % base
        + base * positions
        + 1
    )
    return codes.astype("<u4")[words.ids].tobytes().decode("utf-32-le")


def _build_automata(
    patterns: Iterable[tuple[str, int]],
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata for (pattern, source id) pairs, starting a new one at ``MAX_LETTERS``.

    A single automaton is enough unless a text is very long.
    """
    automaton, n_letters = ahocorasick.Automaton(), 0
    for pattern, source_id in patterns:
        automaton.add_word(pattern, (len(pattern), source_id))
        if (n_letters := n_letters + len(pattern)) >= MAX_LETTERS:
            yield automaton
            automaton, n_letters = ahocorasick.Automaton(), 0
    if n_letters:
        yield automaton


def _deduplicate_shard(texts: pa.Array, owners: pa.Array, patterns: pa.Array) -> tuple:
    passages, source_ids = patterns.flatten().flatten()
    words = split_words(pa.concat_arrays([texts, passages]))
    encoded = _encode_words(words)
    bounds = (LETTERS_PER_WORD * words.offsets).tolist()
    encoded_texts = [encoded[start:end] for start, end in pairwise(bounds)]
    matches = []
    for automaton in _build_automata(
        zip(encoded_texts[len(texts) :], source_ids.to_pylist())
    ):
        automaton.make_automaton()
        for doc_id, text, start in zip(owners.to_pylist(), encoded_texts, bounds):
            for last_idx, (length, source_id) in automaton.iter(text):
                if source_id < doc_id:
                    matches.append(
                        (start + last_idx + 1 - length, start + last_idx + 1)
                    )
    offsets = words.offsets[: len(texts) + 1]
    removal = remove_spans(
        offsets, *np.array(matches, np.int64).reshape(-1, 2).T // LETTERS_PER_WORD
    )
    deduped_texts = _join_words(
        words, np.flatnonzero(removal.keep), removal.kept_offsets
    )
    return np.diff(offsets), removal.n_removed, removal.runs, deduped_texts
