"""SentencePiece encoding by unigram Viterbi search over a double-array trie, and decoding.

The ``sentencepiece`` package only reads the model file. Inside the trie the whitespace marker is a
plain space, so a marker character in a text falls back to its bytes and survives the round trip.
"""

from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyline.llm.arrays import (
    from_bytes,
    get_list_offsets,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    is_utf8_char_start,
)
from tallyline.llm.documents import sanitize_text
from tallyline.llm.double_array import DoubleArray, build_double_array
from tallyline.llm.tasks import with_kernel_columns, iter_slices
from tallyline.llm.vocabularies import read_vocabulary

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece's whitespace marker, its text for an unknown piece, and that piece's score penalty
# relative to the lowest-scoring known piece.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
SPACE = ord(" ")
LATTICE_BYTES = 1 << 20


class UnigramModel(NamedTuple):
    trie: DoubleArray
    breaks: (
        np.ndarray
    )  # indexed by byte pair: True if no piece or character contains the pair
    scores: np.ndarray  # log probabilities, indexed by id
    surfaces: pa.Array  # decoded bytes, indexed by id
    fallback_ids: np.ndarray  # indexed by byte
    fallback_score: float  # per character, not per byte
    unknown_id: int


def load_model(path: str | None = None) -> UnigramModel:
    """Read a SentencePiece model file.

    A unigram model's scores are log probabilities and are used as is. A BPE model stores integer
    merge ranks instead, so log probabilities are derived from piece order using Zipf's law. The ids
    still match the model's, but the segmentation may differ from that of BPE merging.
    Without byte pieces, each byte of an unknown character maps to the unknown id.
    """
    return _parse_model(read_vocabulary(path, DEFAULT_MODEL_FILE))


def encode(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``token_ids``, the most probable segmentation of each ``text``, and ``round_trip``.

    Each text gets a leading whitespace marker and is otherwise not normalised. Out-of-vocabulary
    characters fall back to one id per byte. Ties go to the segmentation with the longer last piece.
    ``round_trip`` is true if decoding the ids reproduces the text.

    Null and empty texts have no ids. Each row is encoded independently, regardless of length.
    Other columns are preserved.
    """
    schema = "token_ids array<int>, round_trip boolean"
    return with_kernel_columns(
        docs, [sanitize_text()], partial(_encode_and_check, model), schema
    )


def decode(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, turning markers into spaces and dropping the leading one.

    Control ids are skipped. Unknown, null and out-of-range ids decode to " ⁇ ", and invalid
    UTF-8 to U+FFFD. A null or empty list decodes to an empty string. Other columns are preserved.
    """
    ids = F.col("token_ids").cast("array<long>")
    decoded = with_kernel_columns(
        encoded, [ids], lambda id_lists: [decode_ids(model, id_lists)], "text binary"
    )
    return decoded.withColumn("text", sanitize_text())


@lru_cache(maxsize=2)
def _parse_model(content: bytes) -> UnigramModel:
    processor = SentencePieceProcessor(model_proto=content)
    surfaces, pieces = [], {}
    fallback_ids = np.full(256, processor.unk_id(), np.int32)
    for i in range(len(processor)):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            surfaces.append(bytes([int(piece.strip("<>"), 16)]))
            fallback_ids[surfaces[i][0]] = i
        elif processor.is_unknown(i) or processor.is_control(i):
            surfaces.append(UNKNOWN_TEXT.encode() if processor.is_unknown(i) else b"")
        else:
            surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
            if not processor.is_unused(i):
                pieces[surfaces[i]] = i
    breaks = np.tile(is_utf8_char_start(np.arange(256)), 256)
    breaks[[a << 8 | b for piece in pieces for a, b in pairwise(piece)]] = False
    scores = np.array([processor.get_score(i) for i in range(len(processor))])
    ids = list(pieces.values())
    if np.all(scores == np.rint(scores)):
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores[ids] = np.log(frequencies / frequencies.sum())
    return UnigramModel(
        build_double_array(pieces),
        breaks,
        scores,
        pa.array(surfaces, pa.large_binary()),
        fallback_ids,
        scores[ids].min() - UNKNOWN_PENALTY,
        processor.unk_id(),
    )


def _encode_and_check(
    model: UnigramModel, texts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    ids = encode_texts(model, texts)
    return ids, pc.equal(decode_ids(model, ids), texts.cast(pa.large_binary()))


def encode_texts(model: UnigramModel, texts: pa.Array) -> pa.Array:
    """Return the token ids of each text.

    Texts are split into words at positions no piece can span. Each distinct word is segmented once.
    """
    data, offsets = raw_bytes(texts)
    non_empty = np.diff(offsets) > 0
    if not non_empty.any():
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    data = np.insert(data, offsets[:-1][non_empty], SPACE)
    offsets = offsets + sizes_to_offsets(non_empty)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = model.breaks.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)

    words = from_bytes(data, word_offsets).dictionary_encode()
    batches = iter_slices([words.dictionary], LATTICE_BYTES)
    segmented = pa.concat_arrays(
        [_viterbi_segment(model, *raw_bytes(batch)) for (batch,) in batches]
    )
    ids_by_word = segmented.take(words.indices)
    text_offsets = get_list_offsets(ids_by_word)[word_offsets.searchsorted(offsets)]
    return pa.ListArray.from_arrays(text_offsets, ids_by_word.flatten())


def _build_lattice(
    model: UnigramModel, data: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the starts, ends, ids and scores of all matching pieces and byte-fallback edges."""
    starts, ends, ids = model.trie.find_all(data, offsets)
    is_char_start = is_utf8_char_start(data)
    chars_before = sizes_to_offsets(is_char_start)
    char_offsets = np.append(np.flatnonzero(is_char_start), len(data))
    is_unknown = np.ones(len(char_offsets) - 1, bool)
    start_chars = chars_before[starts]
    is_unknown[start_chars[chars_before[ends] == start_chars + 1]] = False
    widths = np.diff(char_offsets)[is_unknown]
    positions = concat_ranges(char_offsets[:-1][is_unknown], widths)
    byte_scores = model.fallback_score / widths.repeat(widths)
    fallback = (
        positions,
        positions + 1,
        model.fallback_ids[data[positions]],
        byte_scores,
    )
    return [
        np.concatenate(pair)
        for pair in zip((starts, ends, ids, model.scores[ids]), fallback)
    ]


def _viterbi_segment(
    model: UnigramModel, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Segment a batch of words with a vectorized Viterbi search.

    The lattice splits into independent segments at positions no piece spans. Step d extends the
    best paths of all segments with the pieces that start d bytes into them.
    """
    starts, ends, ids, scores = _build_lattice(model, data, offsets)
    size = len(data) + 1
    span_deltas = np.bincount(starts + 1, minlength=size) - np.bincount(
        ends, minlength=size
    )
    is_boundary = np.cumsum(span_deltas) == 0
    positions = np.arange(size)
    depths = (positions - np.maximum.accumulate(positions * is_boundary))[starts]
    edges_by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )

    best_scores = np.full(size, -np.inf)
    backpointers = np.zeros(size, np.int64)
    depth_offsets = sizes_to_offsets(np.bincount(depths))
    for depth in range(len(depth_offsets) - 1):
        edges = edges_by_depth[depth_offsets[depth] : depth_offsets[depth + 1]]
        targets = ends[edges]
        path_scores = scores[edges] + (best_scores[starts[edges]] if depth else 0)
        improved = np.flatnonzero(path_scores > best_scores[targets])
        best_scores[targets[improved]], backpointers[targets[improved]] = (
            path_scores[improved],
            edges[improved],
        )

    on_path = np.zeros(size, bool)
    cursors = np.flatnonzero(is_boundary)[1:]
    while len(cursors):
        on_path[cursors] = True
        cursors = starts[backpointers[cursors]]
        cursors = cursors[~is_boundary[cursors]]
    piece_ends = np.flatnonzero(on_path)
    word_offsets = piece_ends.searchsorted(offsets, side="right")
    return pa.ListArray.from_arrays(word_offsets, ids[backpointers[piece_ends]])


def decode_ids(model: UnigramModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id
    )
    data, piece_offsets = raw_bytes(model.surfaces.take(valid_ids))
    offsets = piece_offsets[get_list_offsets(id_lists)]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    markers = text_starts[data[text_starts] == SPACE]
    return from_bytes(np.delete(data, markers), offsets - markers.searchsorted(offsets))
