"""Streaming sinks for appending rows and upserting by key."""

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablelab.operators.relational import latest_per_key
from tablelab.session import max_rows_per_task, shuffle_partitions
from tablelab.sources.footers import ParquetFiles
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import extract_schema_mismatch

PROGRESS = "stream_progress"

_MIN_ROWS_PER_FILE = 10_000


class Run(NamedTuple):
    """The output of one batch in one table partition, described by its batch id and row count."""

    batch: int
    rows: int


# Maps each partition's subdirectory to its runs, ordered from oldest to newest.
RunsByPartition = Mapping[str, Sequence[Run]]


def append_stream(df: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    """Append all available input to a Parquet table with exactly-once semantics, and return the table."""
    _run_until_complete(
        df.writeStream.format("parquet").option("path", output.path(name)), output, name
    )
    return output.spark.read.schema(df.schema).parquet(output.path(name))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch while it is reused, so that the streaming state is updated only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _run_until_complete(
    writer: DataStreamWriter, output: OutputFolder, name: str
) -> None:
    checkpoint_path = output.path(f"{PROGRESS}/{name}")
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if mismatch := extract_schema_mismatch(exc):
            raise mismatch from exc
        raise
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchedTable:
    """A Parquet table with one directory per micro-batch. A replayed batch overwrites its own directory.

    Each batch is partitioned by the integer column ``split_by``, then by hash bucket of ``bucket_by``.
    These settings must not change once the table has been written.
    """

    output: OutputFolder
    name: str
    schema: str
    bucket_by: str | None = None
    buckets: int = 8
    split_by: str | None = None

    def feed(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the streaming query, calling ``write_batch`` with each micro-batch's new or updated rows and its id."""
        _run_until_complete(
            df.writeStream.outputMode("update").foreachBatch(write_batch),
            self.output,
            self.name,
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        builds_on: RunsByPartition | None = None,
        *,
        gathered: bool = False,
    ) -> None:
        """Write a batch. Only the latest batch can be replayed; replaying an older one would mix two histories.

        The batch's manifest lists its own runs and the earlier runs in ``builds_on``. Set ``gathered`` to
        skip the shuffle when ``by_part`` has already repartitioned the rows.
        """
        if self.is_complete(batch_id + 1):
            raise RuntimeError(
                f"{self.name} is ahead of its stream, whose progress must have been lost."
            )
        batch_dir = self._folder(batch_id)
        partition_exprs = self._levels()

        def build_manifest() -> RunsByPartition:
            row_counts = Counter()
            runs = dict(builds_on or {})
            written_files = ParquetFiles(
                self.output.spark,
                self.output.path(batch_dir),
                df.schema,
                recursive=True,
            )
            for file, count in written_files.row_counts().items():
                row_counts[
                    "/".join(file.split("/")[-1 - len(partition_exprs) : -1])
                ] += count
            return runs | {
                partition: [*runs.get(partition, []), Run(batch_id, n_rows)]
                for partition, n_rows in row_counts.items()
                if n_rows
            }

        partitioned_df = (
            df
            if gathered or not partition_exprs
            else df.withColumns(partition_exprs).hint("rebalance", *partition_exprs)
        )
        self.output.write(
            batch_dir, partitioned_df, list(partition_exprs), note=build_manifest
        )

    @property
    def part_columns(self) -> list[str]:
        return list(self._levels())

    def by_part(self, df: DataFrame, keys: Sequence[str], n_stored: int) -> DataFrame:
        """Add ``part_columns`` and range-partition, so small partitions stay in one task and large ones split by ``keys``.

        Each of the ``n_stored`` existing rows may have an update, so Spark may coalesce tasks only for small merges.
        """
        spark = self.output.spark
        keyed_df = df.withColumns(self._levels())
        range_columns = (*self.part_columns, *keys)
        n_tasks = max(
            math.ceil(2 * n_stored / max_rows_per_task(spark)),
            shuffle_partitions(spark),
        )
        if n_stored < _MIN_ROWS_PER_FILE * shuffle_partitions(spark):
            return keyed_df.repartitionByRange(*range_columns)
        return keyed_df.repartitionByRange(n_tasks, *range_columns)

    def is_complete(self, batch_id: int) -> bool:
        return bool(self.output.completed(self._folder(batch_id)))

    def batch_ids(self) -> list[int]:
        """Return the ids of all committed batches, oldest first."""
        return sorted(
            int(batch_dir.removeprefix("batch="))
            for batch_dir in self.output.completed(self._folder("*"))
        )

    def runs(self, batch_id: int) -> RunsByPartition:
        """Return the runs in a batch's manifest, both those it wrote and those it builds on."""
        return {
            partition: [Run(*run) for run in entries]
            for partition, entries in self.output.note(self._folder(batch_id)).items()
        }

    def paths(self, runs_by_partition: RunsByPartition) -> list[str]:
        return [
            self.output.path(f"{self._folder(run.batch)}/{partition}")
            for partition, runs in runs_by_partition.items()
            for run in runs
        ]

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        path_segments = (
            F.concat(F.lit(f"{name}="), value.cast("string"))
            for name, value in self._levels().items()
        )
        return {
            partition
            for (partition,) in df.select(F.concat_ws("/", *path_segments))
            .distinct()
            .collect()
        }

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` id column."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        return self.read_paths(
            [self.output.path(self._folder(batch_id)) for batch_id in batch_ids]
        )

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        spark = self.output.spark
        schema = StructType.fromDDL(f"{self.schema}, batch bigint")
        if not paths:
            return (
                spark.range(1)
                .select(
                    *(
                        F.lit(None).cast(field.dataType).alias(field.name)
                        for field in schema
                    )
                )
                .limit(0)
            )
        reader = spark.read.schema(f"{schema.toDDL()}, bucket int").option(
            "basePath", self.output.path(self.name)
        )
        return reader.parquet(*paths).select(schema.names)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.name}/batch={batch_id}"

    def _levels(self) -> dict[str, Column]:
        split_exprs = {self.split_by: F.col(self.split_by)} if self.split_by else {}
        return split_exprs | (
            {"bucket": F.pmod(F.hash(self.bucket_by), F.lit(self.buckets))}
            if self.bucket_by
            else {}
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of the latest row per key, so write cost scales with batch size rather than table size.

    ``version`` names the columns that determine the latest row; by default the later batch wins. The keys
    must determine a row's partition. Each partition is compacted independently, according to
    ``count_runs_to_keep``. Deleting superseded directories is left to the storage retention policy.
    """

    batches: BatchedTable
    keys: Sequence[str]
    version: Sequence[str] = ("batch",)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have unique keys, and merge in any runs that are due for compaction."""
        runs_by_partition = self._runs(before=batch_id)
        runs_to_keep = {
            partition: runs[: count_runs_to_keep(partition, runs)]
            for partition, runs in runs_by_partition.items()
        }
        runs_to_compact = {
            partition: runs[len(runs_to_keep[partition]) :]
            for partition, runs in runs_by_partition.items()
        }
        paths_to_compact = self.batches.paths(runs_to_compact)
        n_stored = sum(run.rows for runs in runs_to_compact.values() for run in runs)
        # A single shuffle by partition serves both the compaction and the write.
        prepartitioned = bool(paths_to_compact and self.batches.part_columns)
        if paths_to_compact:
            changes = self.batches.read_paths(paths_to_compact).unionByName(
                df.withColumn("batch", F.lit(batch_id))
            )
            df = self._newest(
                (
                    self.batches.by_part(changes, self.keys, n_stored)
                    if prepartitioned
                    else changes
                ),
                prepartitioned,
            )
        self.batches.append(
            df, batch_id, builds_on=runs_to_keep, gathered=prepartitioned
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as a snapshot from just ``before`` the given batch.

        If ``matching`` is given, the result is semi-joined with it on all its columns. These must include
        the table's ``split_by`` and ``bucket_by`` columns, which are used for partition pruning.
        """
        runs_by_partition = self._runs(before)
        if matching is not None and runs_by_partition:
            runs_by_partition = {
                partition: runs_by_partition[partition]
                for partition in sorted(
                    self.batches.parts_of(matching) & runs_by_partition.keys()
                )
            }

        def read_runs(selected_runs: RunsByPartition) -> DataFrame:
            df = self.batches.read_paths(self.batches.paths(selected_runs))
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "semi").select(df.columns)
            )

        # A partition with a single run already has unique keys, so it needs no shuffle.
        compacted_df = read_runs(
            {
                partition: runs
                for partition, runs in runs_by_partition.items()
                if len(runs) == 1
            }
        ).drop("batch")
        unmerged_runs = {
            partition: runs
            for partition, runs in runs_by_partition.items()
            if len(runs) > 1
        }
        return (
            compacted_df.union(
                self._newest(read_runs(unmerged_runs), gathered=matching is not None)
            )
            if unmerged_runs
            else compacted_df
        )

    def superseded(self) -> list[str]:
        """Return the directories that are safe to delete, as neither readers nor a replay of the latest batch need them."""
        batch_ids = self.batches.batch_ids()
        paths_per_batch = [
            set(self.batches.paths(self.batches.runs(batch_id)))
            for batch_id in batch_ids
        ]
        return sorted(set().union(*paths_per_batch).difference(*paths_per_batch[-2:]))

    def _runs(self, before: int | None) -> RunsByPartition:
        """Return the table's active runs. Streams use the previous batch's manifest, avoiding a directory listing."""
        if before is not None and self.batches.is_complete(before - 1):
            return self.batches.runs(before - 1)
        earlier_ids = [
            batch_id
            for batch_id in self.batches.batch_ids()
            if before is None or batch_id < before
        ]
        return self.batches.runs(earlier_ids[-1]) if earlier_ids else {}

    def _newest(self, changes: DataFrame, gathered: bool) -> DataFrame:
        # The keys determine the partition, so adding its columns changes no group but lets Spark reuse an earlier shuffle.
        partition_columns = [
            name
            for name in self.batches.part_columns
            if name in changes.columns and name not in self.keys
        ]
        return latest_per_key(
            changes, [*partition_columns, *self.keys], self.version, gathered=gathered
        ).drop("batch")


def count_runs_to_keep(partition: str, runs: Sequence[Run]) -> int:
    """Return how many of a partition's oldest runs to keep as is. The rest are compacted into the next batch.

    A run is compacted once the rows in newer runs reach a given fraction of its size, so both write
    amplification and the number of runs per partition are logarithmic. The fraction is jittered between
    0.5 and 1 per partition, so that partitions growing at the same rate are not all compacted at once.
    """
    size_ratio = 0.5 + zlib.crc32(partition.encode()) / 2**33
    newer_rows = sum(run.rows for run in runs)
    for index, run in enumerate(runs):
        newer_rows -= run.rows
        if newer_rows >= size_ratio * run.rows:
            return index
    return len(runs)
