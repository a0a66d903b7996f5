import io
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tablelab.llm import token_shards
from tablelab.llm.id_encoder import IdEncoder
from tablelab.llm.queries import (
    WORD_TOKENIZER,
    labelled_document_tokens,
    token_shard_round_trip,
    resolve_tokenizer_path,
)
from tablelab.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tablelab.llm.token_shards import (
    fetch_documents,
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpus import prose, make_df_from_texts
from tests.support import assert_same_rows, read_rows

TEXTS = [prose(i) for i in range(12)]


def encode_texts(texts: list[str], tokenizer_name: str, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def make_seekable_file(payloads: list[bytes]) -> bytes:
    sink = io.BytesIO()
    writer = SeekableWriter(sink, level=3)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"index")
    return sink.getvalue()


def test_shard_round_trip_matches_reference_tokenizer(spark, corpus):
    def sort_key(row: dict) -> tuple:
        signed_digest = xxh64_intdigest((row["text"] or "").encode(), 42) ^ 2**63
        return row["doc_id"] is None, row["doc_id"] or 0, signed_digest

    docs = sorted(read_rows(corpus, "documents"), key=sort_key)
    expected, offset = [], 0
    for row, ids in zip(
        docs, encode_texts([row["text"] or "" for row in docs], WORD_TOKENIZER, 1)
    ):
        expected.append(
            (
                row["doc_id"],
                offset,
                len(ids),
                zlib.crc32(np.array(ids, "<u4").tobytes()),
            )
        )
        offset += len(ids)
    assert_same_rows(token_shard_round_trip(spark, corpus), expected)


def test_per_word_encoding_matches_full_text_encoding():
    fragments = [*"aZİΣß.,;:!?~'1 \t\n\x1c\x85\u00a0\u0301\u0958😀"]
    fragments += ["'s", "'ll", "word", "#-/", "<|endoftext|>", "x" * 50]
    rng = random.Random(1)
    encoder = IdEncoder(resolve_tokenizer_path(WORD_TOKENIZER).read_bytes(), end_id=1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    packed = [
        ids
        for start in range(0, 3000, 10)
        for ids in encoder(pa.array(texts).slice(start, 10))
    ]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == encode_texts(
        texts, WORD_TOKENIZER, 1
    )


def test_round_trip_with_32_bit_ids_and_whitespace_preserving_tokenizer(
    spark, tmp_path
):
    tokenizer_name = "byte_bpe_50k.json"
    end_id = 100_000
    write_token_shards(
        make_df_from_texts(spark, TEXTS),
        str(tmp_path),
        resolve_tokenizer_path(tokenizer_name),
        end_id,
    )
    actual = read_token_shards(spark, str(tmp_path)).select("doc_id", "token_ids")
    assert_same_rows(
        actual, list(enumerate(encode_texts(TEXTS, tokenizer_name, end_id)))
    )
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_df_from_texts(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(tokenizer_name),
            end_id,
        )


def test_decompresses_only_requested_documents(spark, tmp_path):
    write_token_shards(
        make_df_from_texts(spark, TEXTS),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        shards=3,
    )
    first_file, _, last_file = sorted(tmp_path.glob("*.zst"))
    # Deliberately corrupt the first document's frame and truncate the last file to zero bytes.
    first_file.write_bytes(b"\0" * 40 + first_file.read_bytes()[40:])
    last_file.write_bytes(b"")
    actual = read_token_shards(spark, str(tmp_path), [1, 3, 5, 99]).select(
        "doc_id", "token_ids"
    )
    assert_same_rows(
        actual,
        [
            (doc_id, encode_texts(TEXTS, WORD_TOKENIZER, 1)[doc_id])
            for doc_id in (1, 3, 5)
        ],
    )
    fetched = fetch_documents(
        spark.createDataFrame([(1,), (3,), (5,), (99,)], "doc_id long"), str(tmp_path)
    )
    assert_same_rows(fetched.select(actual.columns), actual)
    with pytest.raises(PythonException, match="cannot be decompressed"):
        read_token_shards(spark, str(tmp_path), [0]).collect()


def test_file_size_stays_bounded_and_lookups_work_as_corpus_grows(spark, tmp_path):
    for n_docs in (60, 600):
        output_dir, texts = tmp_path / str(n_docs), [prose(i) for i in range(n_docs)]
        docs = make_df_from_texts(spark, texts).selectExpr(
            "nullif(doc_id DIV 2, 7) AS doc_id", "text"
        )
        write_token_shards(
            docs,
            str(output_dir),
            resolve_tokenizer_path(WORD_TOKENIZER),
            1,
            shards=2,
            file_bytes=5000,
        )
        assert (
            5000 < max(file.stat().st_size for file in output_dir.glob("*.zst")) < 6000
        )
    all_rows = read_token_shards(spark, str(output_dir)).orderBy("start").collect()
    assert sorted(row.token_ids for row in all_rows) == sorted(
        encode_texts(texts, WORD_TOKENIZER, 1)
    )
    assert [row.doc_id for row in all_rows] == [
        n // 2 for n in range(600) if n // 2 != 7
    ] + [None] * 2
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in pairwise(all_rows)
    )
    for requested_ids in (range(-3, 400, 5), []):
        actual = read_token_shards(spark, str(output_dir), requested_ids)
        assert_same_rows(
            actual, [row for row in all_rows if row.doc_id in requested_ids]
        )


def test_fetch_documents_matches_filtered_full_scan(
    spark, tmp_path, monkeypatch, any_size
):
    monkeypatch.setattr(token_shards, "_IDS_PER_VISIT", 3)
    # ID 40 spans several files, odd IDs are missing, and the last file contains only null IDs.
    id_expr = "CASE WHEN doc_id BETWEEN 20 AND 35 THEN 40 WHEN doc_id < 50 THEN 2 * doc_id END AS doc_id"
    docs = make_df_from_texts(spark, [prose(i) for i in range(60)]).selectExpr(
        id_expr, "text"
    )
    write_token_shards(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        shards=2,
        file_bytes=1500,
    )
    all_rows = read_token_shards(spark, str(tmp_path)).collect()
    for requested_ids in ([None, -5, 40, 40, 98, 2**62, *range(15)], []):
        ids_df = spark.createDataFrame(
            [(doc_id, "extra") for doc_id in requested_ids], "number long, id string"
        )
        expected = [
            row
            for row in all_rows
            if row.doc_id is not None and row.doc_id in requested_ids
        ]
        assert_same_rows(
            fetch_documents(ids_df, str(tmp_path), doc_id="number"), expected
        )


def test_fetches_labelled_documents_from_full_corpus(spark, corpus, tmp_path):
    actual = labelled_document_tokens(spark, corpus, str(tmp_path))
    labelled_ids = {row["doc_id"] for row in read_rows(corpus, "labels")} - {None}
    all_rows = read_token_shards(spark, str(tmp_path), packed=True).collect()
    assert len(all_rows) == len(read_rows(corpus, "documents"))
    assert_same_rows(
        actual,
        [
            (*row[:3], zlib.crc32(row.token_ids))
            for row in all_rows
            if row.doc_id in labelled_ids
        ],
    )


def test_heavily_duplicated_row_is_spread_across_files(spark, tmp_path):
    docs = spark.range(4000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'same' AS text"
    )
    write_token_shards(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1, shards=4
    )
    docs_per_file = [
        row.n_docs for row in read_manifest(spark, str(tmp_path)).collect()
    ]
    assert sum(docs_per_file) == 4000 and max(docs_per_file) <= 1500


def test_standard_zstd_reader_returns_concatenated_frames():
    compressed = make_seekable_file([b"first", b"", b"third" * 1000])
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    reader = SeekableReader(pa.BufferReader(compressed))
    assert decompressed == b"first" + b"third" * 1000
    assert (reader.index(), reader.frames(1, 3)) == (b"index", [b"", b"third" * 1000])


# Simulated corruption: modified content, a missing last byte, a missing first byte, and an empty file.
@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data.replace(b"first", b"burst"),
        lambda data: data[:-1],
        lambda data: data[1:],
        lambda _: b"",
    ],
)
def test_detects_corrupt_file(damage):
    with pytest.raises(CorruptFileError):
        SeekableReader(
            pa.BufferReader(damage(make_seekable_file([b"first", b"second"])))
        ).frames(0, 2)
