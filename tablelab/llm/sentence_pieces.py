"""Encode and decode documents with a SentencePiece BPE model.

Token ids are computed with a prefix table and match those of the sentencepiece library, which provides
the vocabulary, normalization and decoding.
"""

import os
import re
from collections.abc import Collection
from struct import pack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablelab.functions.columns import ColumnOrName
from tablelab.llm.frames import unique_column_name, flatten_struct
from tablelab.llm.prefix_table import PrefixTable
from tablelab.llm.workers import (
    BoundedCache,
    apply_text_udf,
    per_value,
    broadcast_worker_singleton,
    read_tokenizer_file,
)

# The character that SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

_CHUNK_CACHE_SIZE = 700_000


class PieceCodec:
    """Encodes text to token ids and decodes it back, using a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in regular_ids
        }
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        self._packed = {piece: pack("i", piece_id) for piece, piece_id in vocab.items()}
        self._packed_bytes = [
            pack("i", processor.piece_to_id(f"<0x{byte:02X}>")) for byte in range(256)
        ]
        self._table = PrefixTable(self.scores)
        self._chunk = _chunk_pattern(vocab)
        self._chunk_ids = BoundedCache(self._encode_chunk, _CHUNK_CACHE_SIZE)

    def encode(self, text: str) -> np.ndarray:
        chunks = self._chunk.findall(
            self.library.normalize(text).replace(SPACE_MARKER, " ")
        )
        ids = np.frombuffer(
            b"".join(map(self._chunk_ids.__getitem__, chunks)), np.int32
        )
        # Only models without byte fallback emit the unknown id. Consecutive unknown ids collapse into one.
        is_unknown = ids == self.library.unk_id()
        return (
            np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))
            if is_unknown.any()
            else ids
        )

    def decode(self, ids: Collection[int]) -> str:
        return self.library.decode(np.asarray(ids, np.int32))

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(
            [
                self._packed.get(token) or self._as_bytes(token)
                for token in self._table.split(chunk)
            ]
        )

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._packed_bytes[byte] for byte in character.encode())


def _chunk_pattern(pieces: Collection[str]) -> re.Pattern:
    """Return the finest of three pre-tokenization patterns that never splits a piece, so chunks encode independently."""
    letters = "a" + "".join(
        piece
        for piece in pieces
        if len(piece) == 1 and piece.isalpha() and piece <= "\uffff"
    )
    patterns = map(
        re.compile, [f" *+[{letters}]+| *+[^{letters} ]+| +", " *+[^ ]+| +", "(?s).+"]
    )
    return next(pattern for pattern in patterns if all(map(pattern.fullmatch, pieces)))


def read_model(path: str | os.PathLike) -> bytes:
    """Read a model file and check on a sample text that BPE merges alone reproduce its token ids."""
    model_proto = read_tokenizer_file(path)
    codec = PieceCodec(model_proto)
    # User-defined symbols are never merged and have a score of 0.
    sample_pieces = [
        piece
        for i, (piece, score) in enumerate(codec.scores.items())
        if score == 0 or i % 16 == 0
    ]
    sample_text = "".join(sample_pieces)
    if codec.encode(sample_text).tolist() != codec.library.encode(sample_text):
        raise ValueError(
            f"{path} is not a merge-type model without user-defined symbols."
        )
    return model_proto


def encode_pieces(
    docs: DataFrame,
    model_path: str | os.PathLike,
    text: ColumnOrName = "text",
    *,
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids``, without BOS or EOS ids, and optionally ``decoded``, the round-tripped text.

    Null or empty text yields no ids, long text is not truncated, and duplicate rows get identical ids.
    Merges with tied scores are applied leftmost first. Existing columns with these names are overwritten,
    and empty input yields empty output.
    """
    get_codec = broadcast_worker_singleton(
        docs.sparkSession, read_model(model_path), PieceCodec
    )
    if not with_decoded:
        return docs.withColumn(
            "token_ids",
            apply_text_udf(lambda doc: get_codec().encode(doc), "array<int>", text),
        )

    def round_trip(doc: str) -> tuple[np.ndarray, str]:
        ids = get_codec().encode(doc)
        return ids, get_codec().decode(ids)

    struct_col = unique_column_name(docs, "encoded")
    return flatten_struct(
        docs.withColumn(
            struct_col,
            apply_text_udf(round_trip, "token_ids array<int>, decoded string", text),
        ),
        struct_col,
    )


def decode_pieces(
    docs: DataFrame, model_path: str | os.PathLike, ids: ColumnOrName = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from each array of token ids.

    A null array yields an empty string, and null elements are skipped. An out-of-vocabulary id raises an error.
    """
    get_codec = broadcast_worker_singleton(
        docs.sparkSession, read_tokenizer_file(model_path), PieceCodec
    )
    non_null_ids = F.coalesce(F.array_compact(ids), F.array())
    return docs.withColumn(
        "decoded",
        per_value(
            lambda token_ids: get_codec().decode(token_ids), "string", non_null_ids
        ),
    )
