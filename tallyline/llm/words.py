"""Word tokenization and shingling for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyline.llm.arrays import (
    from_bytes,
    hash_ngrams,
    get_list_offsets,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    mark_run_starts,
)

SHINGLE_WORDS = 5

_ASCII_NON_ALNUM_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as indices into a vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.ids]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = get_list_offsets(tokens)
    empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. The vocabulary may contain duplicates."""
    data, offsets = raw_bytes(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    words = split_words(
        from_bytes(_ASCII_NON_ALNUM_TO_SPACE[data], offsets, pa.large_string())
    )
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles in order, and the per-text offsets.

    A text with fewer words yields one shingle of all its words. A text without words yields none.
    """
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(n_words + padding - width + 1, 0)
    starts = concat_ranges(sizes_to_offsets(n_words + padding)[:-1], counts)
    return hash_ngrams(padded, width)[starts], sizes_to_offsets(counts)


def build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`shingles`, but deduplicate each text's hashes and sort them ascending."""
    hashes, offsets = shingles(words, width)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = mark_run_starts(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    return hashes[is_first], offsets - np.flatnonzero(~is_first).searchsorted(offsets)


def count_overlap(hashes: np.ndarray, sorted_hashes: np.ndarray) -> int:
    """Count the ``hashes`` found in ``sorted_hashes``, which must be ascending and non-empty."""
    return int(
        (
            sorted_hashes.take(sorted_hashes.searchsorted(hashes), mode="clip")
            == hashes
        ).sum()
    )
