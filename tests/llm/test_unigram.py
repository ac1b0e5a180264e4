"""Viterbi tokenization matches the SentencePiece library, and decoding restores the input."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyline.llm import unigram
from tallyline.llm.arrays import raw_bytes
from tallyline.llm.double_array import build_double_array
from tests.llm import corpus

NORMAL, UNKNOWN, BYTE = 1, 2, 6


def serialize_unigram_model(pieces):
    """Return a protobuf-encoded model with byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        fields = encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        return encode_field(1, fields + bytes([0x18, piece_type]))

    entries = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(f"<0x{i:02X}>", 0, BYTE) for i in range(256)),
    ]
    entries += [encode_piece(text, score, NORMAL) for text, score in pieces.items()]
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(entries)
        + encode_field(2, unigram_with_fallback)
        + encode_field(3, preserve_whitespace)
    )


@pytest.fixture(scope="module")
def model():
    return unigram.load_model()


@given(st.sets(st.binary(min_size=1, max_size=4)), st.lists(st.binary(), max_size=3))
def test_trie_finds_all_key_occurrences(keys, noise):
    values = {key: i for i, key in enumerate(keys)}
    texts = [b"".join(keys), *noise]
    data, offsets = raw_bytes(pa.array(texts))
    assert sorted(zip(*build_double_array(values).find_all(data, offsets))) == sorted(
        (offset + pos, offset + pos + len(key), value)
        for text, offset in zip(texts, offsets)
        for pos in range(len(text))
        for key, value in values.items()
        if text.startswith(key, pos)
    )


def test_token_ids_match_sentencepiece(tmp_path):
    rng = random.Random(11)
    pieces = ["".join(rng.choices("abcé語", k=rng.randint(2, 4))) for _ in range(150)]
    pieces += [*"▁abé", "▁▁", *(f"▁{piece}" for piece in pieces[:40])]
    # Multiples of 0.25 sum exactly in floating point, so both implementations see the same ties.
    path = tmp_path / "made_up.model"
    path.write_bytes(
        serialize_unigram_model({piece: -rng.randint(4, 40) / 4 for piece in pieces})
    )
    texts = [
        "".join(rng.choices("aabbcé語  \n🙂", k=rng.randint(0, 90))) for _ in range(500)
    ]
    ids = unigram.encode_texts(unigram.load_model(str(path)), pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(path)).encode(texts)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁a\n"), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(model, texts):
    decoded = unigram.decode_ids(model, unigram.encode_texts(model, pa.array(texts)))
    assert [text.decode() for text in decoded.to_pylist()] == texts


def test_documents_round_trip(spark, model):
    long_text = corpus.generate_text(random.Random(12), 250_000) + "a" * 20_000
    rows = [(1, "Hello world")] * 2 + [
        (None, "  ▁ 🙂\n"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows), "token_ids")
    result = unigram.decode(unigram.encode(docs, model), model).collect()
    expected = corpus.sort_rows((doc_id, text or "") for doc_id, text in rows)
    assert corpus.sort_rows((row.doc_id, row.text) for row in result) == expected
    assert {r.doc_id: len(r.token_ids) for r in result if r.doc_id in (1, 2)} == {
        1: 2,
        2: 0,
    }
    assert all(
        row.round_trip for row in result
    ) and corpus.conflicting_columns_preserved(result)


def test_special_and_invalid_ids_decode_to_empty_text_or_placeholders(spark, model):
    bos_id = 1
    eos_id = 2
    utf8_lead_byte_id = int(model.fallback_ids[0xC3])
    id_lists = [
        None,
        [],
        [bos_id, eos_id],
        [0],
        [-1],
        [10**6],
        [None],
        [utf8_lead_byte_id],
    ]
    encoded_df = corpus.table(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    texts = [row.text for row in sorted(unigram.decode(encoded_df, model).collect())]
    assert texts == ["", "", "", "⁇ ", "⁇ ", "⁇ ", "⁇ ", "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert unigram.encode(corpus.documents(spark, []), model).collect() == []
