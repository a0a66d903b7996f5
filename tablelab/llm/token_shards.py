"""Store token ids in seekable zstd files that support random access to individual documents.

A folder contains size-bounded files, each covering a range of document ids, and a Parquet ``manifest`` with
one row per file. Each file is indexed by its sorted 64-bit document ids, which readers binary-search.
Each document is one frame of little-endian token ids: 16-bit if the vocabulary fits, otherwise 32-bit.
Tasks write to a temporary file and rename it on completion, and the manifest is written last, so failed
or retried tasks never expose partial output to readers.
"""

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, typed_literal
from tablelab.llm.id_encoder import IdEncoder
from tablelab.llm.seekable import SeekableReader, SeekableWriter
from tablelab.llm.workers import (
    broadcast_worker_singleton,
    read_tokenizer_file,
    to_valid_utf8,
)
from tablelab.operators.ordering import running_totals
from tablelab.session import shuffle_partitions
from tablelab.workspace import checkpoint, checkpoint_with_aggregates, qualify_path

MANIFEST = "manifest"

_SHARD_FILE_SCHEMA = "shard int, file string, id_bytes int, first_id long, last_id long, n_docs long, n_tokens long"
_ENCODE_BATCH_SIZE = 3000
_TOKENS_PER_READ = 2**21
_IDS_PER_VISIT = 100_000


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    *,
    shards: int | None = None,
    file_bytes: int = 64 * 2**20,
    level: int = 3,
    text: ColumnOrName = "text",
    doc_id: str = "doc_id",
) -> None:
    """Tokenize each text, append ``end_id`` and write the documents to a new folder, sorted by id.

    ``shards`` is the number of write tasks and defaults to the number of shuffle partitions. Each task rolls
    over to a new file after ``file_bytes``, so file and index sizes do not grow with the corpus.

    Null or empty text is stored as just the end id, and long text is still a single frame. Null ids sort
    last, rows with the same id are ordered by a hash of their text, and duplicate rows are all written.
    Other columns are ignored. Empty input produces an empty manifest and no shard files.
    """
    spark = docs.sparkSession
    folder = qualify_path(docs.sparkSession, folder)
    fs, path = _resolve_filesystem(folder)
    if fs.get_file_info(f"{path}/{MANIFEST}").type != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds token shards.")
    encoder = broadcast_worker_singleton(
        spark, read_tokenizer_file(tokenizer_path), partial(IdEncoder, end_id=end_id)
    )
    df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), to_valid_utf8(text).alias("text")
    )
    # The order of identical rows does not matter, so salt with the source partition id to spread them across files.
    df = df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "origin"]
    sorted_df = df.repartitionByRange(
        shards or shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(_write_files, folder, encoder, level, file_bytes)
    file_stats = sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, _SHARD_FILE_SCHEMA
    )
    start_offset = (F.col("n_tokens_running") - F.col("n_tokens")).alias("start")
    manifest = running_totals(file_stats, [], ["shard", "file"], ["n_tokens"]).select(
        *file_stats.columns, start_offset
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its id range, its counts and ``start``, its global token offset."""
    return spark.read.schema(f"{_SHARD_FILE_SCHEMA}, start long").parquet(
        f"{folder}/{MANIFEST}"
    )


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: Iterable[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    If ``doc_ids`` is given, files are pruned by id range and only the requested documents are
    decompressed; missing ids produce no row. ``token_ids`` is an array or, if ``packed``, a binary
    value of little-endian unsigned 32-bit integers. A frame checksum mismatch fails the job.
    """
    manifest = read_manifest(spark, folder)
    requested_ids = None if doc_ids is None else sorted(set(doc_ids))
    if requested_ids is not None:
        first_id = F.col("first_id")
        last_id = F.col("last_id")
        in_range = F.exists(
            typed_literal(requested_ids, "array<long>"),
            lambda x: x.between(first_id, last_id),
        )
        manifest = manifest.filter(in_range)
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "shard", "file")
    return partitioned.mapInArrow(
        partial(_read_files, qualify_path(spark, folder), requested_ids, packed),
        _document_schema(packed),
    )


def fetch_documents(
    wanted: DataFrame, folder: str, *, doc_id: str = "doc_id", packed: bool = False
) -> DataFrame:
    """Like ``read_token_shards``, but take the ids from a DataFrame of any size without collecting or broadcasting it.

    Requested ids are deduplicated, so each stored document is returned once. Null or missing ids produce no
    row, other columns are ignored, and an empty DataFrame or folder yields an empty result.
    """
    spark = wanted.sparkSession
    ids = wanted.select(F.col(doc_id).cast("long").alias("id")).dropna().distinct()
    requests, n_requests = checkpoint_with_aggregates(
        _assign_ids_to_files(ids, read_manifest(spark, folder)), "count(*)"
    )
    read_partition = partial(
        _read_requested_documents, qualify_path(spark, folder), packed
    )
    return requests.repartitionByRange(
        max(n_requests, 1), "file_no", "visit"
    ).mapInArrow(read_partition, _document_schema(packed))


def _assign_ids_to_files(ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return manifest entries, each with ``wanted``, a bounded batch of the requested ids in its range.

    This is a sweep-line range join: the ids are sorted together with the range endpoints, and an id can only
    be in the files whose range is open at that point. That avoids comparing each id with every file.
    """
    files = manifest.dropna(subset="first_id").withColumn(
        "entry", F.struct(*manifest.columns)
    )
    events = ids.selectExpr("id", "1 AS side")
    for endpoints in (
        files.selectExpr("first_id AS id", "0 AS side", "entry"),
        files.selectExpr("last_id id", "2 side"),
    ):
        events = events.unionByName(endpoints, allowMissingColumns=True)
    event_flags = {
        name: F.expr(f"int(side = {side})")
        for side, name in enumerate(("opened", "asked", "closed"))
    }
    running_counts = checkpoint(
        running_totals(
            events.withColumns(event_flags),
            [],
            ["id", "side", "entry.start"],
            list(event_flags),
        )
    )
    assignments = running_counts.filter(
        "side = 1 AND opened_running > closed_running"
    ).selectExpr(
        "id",
        "explode(sequence(closed_running + 1, opened_running)) AS file_no",
        f"asked_running DIV {_IDS_PER_VISIT} AS visit",
    )
    id_batches = assignments.groupBy("file_no", "visit").agg(
        F.sort_array(F.collect_list("id")).alias("wanted")
    )
    return id_batches.join(
        running_counts.filter("side = 0").selectExpr(
            "opened_running AS file_no", "entry.*"
        ),
        "file_no",
    )


def _document_schema(packed: bool) -> str:
    return f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow filesystem and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_files(
    folder: str,
    encoder: Callable[[], IdEncoder],
    level: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (fs, path), shard, documents = (
        _resolve_filesystem(folder),
        TaskContext.get().partitionId(),
        _encode_documents(batches, encoder),
    )
    for file_index, first_doc in enumerate(documents):
        file_name = f"shard-{shard:06}-{file_index:06}.zst"
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        ids, n_docs, n_bytes = array("q"), 0, 0
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as sink:
            writer = SeekableWriter(sink, level)
            for doc_id, tokens in chain([first_doc], documents):
                writer.add(tokens)
                ids.extend([] if doc_id is None else [doc_id])
                n_docs, n_bytes = n_docs + 1, n_bytes + len(tokens)
                if sink.tell() >= file_bytes:
                    break
            writer.finish(index=np.asarray(ids, "<i8").tobytes())
        fs.move(temp_path, f"{path}/{file_name}")
        id_bytes = encoder().id_bytes
        entry = (
            shard,
            file_name,
            id_bytes,
            min(ids, default=None),
            max(ids, default=None),
            n_docs,
            n_bytes // id_bytes,
        )
        dtypes = (pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 4)
        names = [column.split()[0] for column in _SHARD_FILE_SCHEMA.split(",")]
        yield pa.record_batch(
            [pa.array([value], dtype) for value, dtype in zip(entry, dtypes)],
            names=names,
        )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], IdEncoder]
) -> Iterator[tuple[int | None, bytes]]:
    for batch in batches:
        for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
            rows = batch.slice(start, _ENCODE_BATCH_SIZE)
            yield from zip(rows["doc_id"].to_pylist(), encoder()(rows["text"]))


def _read_requested_documents(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, requested_ids in enumerate(batch["wanted"]):
            yield from _read_files(
                folder,
                requested_ids.as_py(),
                packed,
                iter([batch.slice(i, 1).drop_columns("wanted")]),
            )


def _read_files(
    folder: str,
    wanted: list[int] | None,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as source:
            reader = SeekableReader(source)
            index, token_counts = (
                np.frombuffer(reader.index(), "<i8"),
                reader.sizes // entry["id_bytes"],
            )
            ids = pa.concat_arrays(
                [pa.array(index), pa.nulls(len(token_counts) - len(index), pa.int64())]
            )
            offsets = entry["start"] + token_counts.cumsum() - token_counts
            frame_indices = np.arange(len(ids))
            if wanted is not None:
                lower, upper = (
                    np.searchsorted(index, np.int64(wanted), side)
                    for side in ("left", "right")
                )
                frame_indices = np.concatenate(
                    [
                        frame_indices[:0],
                        *map(np.arange, lower[lower < upper], upper[lower < upper]),
                    ]
                )
            for start, stop in _group_consecutive_frames(frame_indices, offsets):
                token_arrays = [
                    np.frombuffer(frame, f"<u{entry['id_bytes']}")
                    for frame in reader.frames(start, stop)
                ]
                if packed:
                    token_column = pa.array(
                        [tokens.astype("<u4").tobytes() for tokens in token_arrays],
                        pa.binary(),
                    )
                else:
                    token_column = pa.array(
                        [tokens.astype(np.int32) for tokens in token_arrays],
                        pa.list_(pa.int32()),
                    )
                columns = [
                    ids[start:stop],
                    offsets[start:stop],
                    token_counts[start:stop],
                    token_column,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "token_ids"]
                )


def _group_consecutive_frames(
    frame_indices: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int]]:
    """Group frame indices into contiguous ``(start, stop)`` ranges, each small enough to fit in memory."""
    is_boundary = (np.diff(frame_indices) > 1) | (
        np.diff(offsets[frame_indices] // _TOKENS_PER_READ) > 0
    )
    return [
        (run[0], run[-1] + 1)
        for run in np.split(frame_indices, np.flatnonzero(is_boundary) + 1)
        if len(run)
    ]
