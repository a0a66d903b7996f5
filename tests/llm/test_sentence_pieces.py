import hashlib
import random
import struct
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablelab.llm.prefix_table import PrefixTable
from tablelab.llm.queries import (
    PIECE_MODEL,
    sentence_piece_round_trip,
    resolve_tokenizer_path,
)
from tablelab.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    read_model,
)
from tests.llm.corpus import make_df_from_texts, with_conflicting_columns
from tests.support import assert_same_rows, read_rows

# Serialized protobuf fields that set the model type (unigram or BPE); the last occurrence in a file takes precedence.
UNIGRAM_TYPE = b"\x12\x02\x18\x01"
MERGE_TYPE = b"\x12\x02\x18\x02"


def serialize_model(pieces: list[str]) -> bytes:
    """Serialize the ``<unk>`` piece and ``pieces`` as protobuf fields, with descending scores."""

    def encode_field(payload: bytes) -> bytes:
        return bytes([0x0A, len(payload)]) + payload

    entries = enumerate([("<unk>", 2), *((piece, 1) for piece in pieces)])
    return b"".join(
        encode_field(
            encode_field(p.encode()) + struct.pack("<BfBB", 0x15, -n, 0x18, piece_type)
        )
        for n, (p, piece_type) in entries
    )


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@cache
def codec() -> PieceCodec:
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL).read_bytes())


def reference_bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while merges := [
        (-scores[a + b], n)
        for n, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        _, index = min(merges)
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    return symbols


def test_round_trip_query_matches_sentencepiece(spark, corpus):
    expected = []
    for row in read_rows(corpus, "documents"):
        ids = library().encode(row["text"] or "")
        parts = (",".join(map(str, ids)), library().decode(ids))
        digests = (hashlib.sha256(part.encode()).hexdigest() for part in parts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(sentence_piece_round_trip(spark, corpus), expected)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.text(max_size=4)
        | st.sampled_from(" =-.\n▁a").map(lambda c: c * 19)
    )
)
def test_encode_matches_sentencepiece_for_mixed_pieces_and_characters(parts):
    text = "".join(
        library().id_to_piece(part) if isinstance(part, int) else part for part in parts
    )
    assert codec().encode(text).tolist() == library().encode(text)


def test_prefix_table_matches_reference_bpe_for_tied_and_unordered_scores():
    rng = random.Random(1)
    for _ in range(300):
        scores = {
            "".join(rng.choices("ab", k=rng.randint(2, 5))): -rng.randint(0, 4)
            for _ in range(20)
        }
        table = PrefixTable(scores)
        for text in (
            "".join(rng.choices("aaabbbc", k=rng.randint(0, 30))) for _ in range(10)
        ):
            assert table.split(text) == reference_bpe_merge(text, scores)


def test_encodes_with_cross_word_piece_and_no_byte_fallback():
    rng = random.Random(1)
    small_codec = PieceCodec(
        serialize_model(["ab", "▁a", "b▁a", "bb", "a", "b", "▁"]) + MERGE_TYPE
    )
    for text in (
        "".join(rng.choices("aabb  é?", k=rng.randint(0, 30))) for _ in range(500)
    ):
        assert small_codec.encode(text).tolist() == small_codec.library.encode(text)


def test_rejects_unigram_model(tmp_path):
    (tmp_path / "model").write_bytes(
        resolve_tokenizer_path(PIECE_MODEL).read_bytes() + UNIGRAM_TYPE
    )
    with pytest.raises(ValueError, match="merge-type"):
        read_model(tmp_path / "model")


def test_encode_decode_round_trip(spark):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    texts = [None, "", "  Grüße,\n😀 𝄞 ", "twice", "twice"]
    encoded = encode_pieces(
        with_conflicting_columns(make_df_from_texts(spark, texts)), model_path
    )
    decoded = decode_pieces(encoded, model_path).select("doc_id", "decoded")
    assert_same_rows(
        decoded, [(doc_id, text or "") for doc_id, text in enumerate(texts)]
    )


def test_decode_handles_null_arrays_and_null_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([None, *library().encode("word")],)], "token_ids array<long>"
    )
    assert_same_rows(
        decode_pieces(ids_df, resolve_tokenizer_path(PIECE_MODEL)).select("decoded"),
        [("",), ("word",)],
    )
