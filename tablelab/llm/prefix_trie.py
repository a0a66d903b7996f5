"""Merge conversations into a prefix trie, so that each shared prefix is stored and computed once.

Each turn is hashed to a 128-bit id and each conversation becomes a path of ids, which avoids shuffling
text. Conversations are range-partitioned by path into shards with equal turn counts. This also handles
skew, such as a prefix or whole conversation shared by a third of the data. Each shard builds its own
nodes, and the few partial nodes that span shard boundaries are merged afterwards.

Conversations too long for one task are first split into segments. A segment's path starts with the id
of its top node, which represents all earlier turns, so segments are sorted and merged like whole
conversations. Totals for deeper segments are computed first and then propagated to their ancestors.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.frames import lookup_join
from tablelab.llm.text import text_or_empty
from tablelab.llm.trie_shard import (
    DESCENDANT_TOTAL_COLUMNS,
    PARTIAL_NODE_SCHEMA,
    TOTAL_COLUMNS,
    TURN_ID_BYTES,
    ShardBoundaries,
    shard_pieces,
)
from tablelab.llm.workers import broadcast_worker_singleton
from tablelab.operators.ordering import rank_within_groups, running_totals
from tablelab.session import shuffle_partitions
from tablelab.workspace import checkpoint, checkpoint_with_aggregates, stage

NODE_KEYS = ["conv_id", "depth"]

_DIGESTS_PER_BATCH = 10_000
_SEGMENT_KEYS = ["conv_id", "top"]
# Use the lowest possible id so that root segments sort before all deeper ones.
_ROOT_ID = "00" * TURN_ID_BYTES
# A node on a segment boundary appears twice: as the last node of one segment and the top node of the next.
_IS_CONTINUATION_ROOT = "parent_conv_id IS NULL AND depth > 0"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by prefix length (``depth``) and smallest member id (``conv_id``).

    A node's members are the conversations that share its prefix. ``nodes`` also has ``parent_conv_id``
    (null for the root), the counts ``n_convs`` and ``n_children``, and the subtree totals ``n_leaves`` and
    ``saved_tokens`` (each turn's cost times the number of members that need not repeat it). ``ends`` lists
    the ``members`` that end at a node in ascending order, in one or more rows per node that has any.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the digest of the sorted, comma-separated ids ending at each node.

        SHA-256 cannot be parallelized, so one task streams all rows of a node, one batch at a time.
        """
        ids = (
            F.concat_ws(",", F.col("members").cast("array<string>"))
            .cast("binary")
            .alias("ids")
        )
        id_chunks = self.ends.select(
            *NODE_KEYS, ids, F.col("members")[0].alias("first")
        ).repartition(*NODE_KEYS)
        sorted_chunks = id_chunks.sortWithinPartitions(*NODE_KEYS, "first").drop(
            "first"
        )
        digests = sorted_chunks.mapInArrow(
            _digest_runs, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, NODE_KEYS, "left").fillna(
            hashlib.sha256().hexdigest(), "ends_sha256"
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    cost: Column | None = None,
    turns_per_shard: int = 500_000,
    turns_per_segment: int = 4096,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, which has an integer ``conv_id``, a ``turn`` number, ``role`` and ``text``.

    ``conversations`` may list additional ids, which have no turns and end at the root. ``cost`` is the size
    of a turn, by default its text's length in UTF-8 bytes; it must depend only on role and text. A task
    holds at most ``turns_per_shard`` plus ``turns_per_segment`` turn ids, regardless of conversation length.
    Neither limit affects the result.

    A null role or text is treated as empty, and long texts are compared in full. A null ``turn`` sorts
    first, ties are broken by role and then text, and duplicate rows count as separate turns. Rows with a
    null id are dropped and other columns are ignored. With no conversations, the trie has no root node.
    """
    segments = _build_segments(_steps(turns, cost), conversations, turns_per_segment)
    size_aggs = ("count(*)", "nvl(sum(cells), 1)", "sum(if(top > 0, cells, 0))")
    paths, n_paths, n_cells, n_deep_cells = checkpoint_with_aggregates(
        segments, *size_aggs
    )
    shard_size = min(
        turns_per_shard, math.ceil(n_cells / shuffle_partitions(turns.sparkSession))
    )
    with_offsets = running_totals(paths, [], ["path", "conv_id"], ["cells"], n_paths)
    shard = F.expr(f"(cells_running - cells) DIV {shard_size}").alias("shard")
    sharded = checkpoint(
        with_offsets.select(shard, *_SEGMENT_KEYS, "goes_on", "path", "costs")
    )
    get_boundaries = broadcast_worker_singleton(
        turns.sparkSession,
        _compute_shard_boundaries(sharded),
        lambda columns: ShardBoundaries(*columns),
    )

    def build_partial_nodes(shards: DataFrame) -> DataFrame:
        return shards.groupBy("shard").applyInArrow(
            lambda table: shard_pieces(table, get_boundaries()), PARTIAL_NODE_SCHEMA
        )

    sharded = sharded.withColumns(dict.fromkeys(DESCENDANT_TOTAL_COLUMNS, F.lit(0)))
    if n_deep_cells:
        deep_shards = sharded.filter(
            F.col("shard") >= (n_cells - n_deep_cells) // shard_size
        )
        sharded = _with_descendant_totals(sharded, build_partial_nodes(deep_shards))
    return _merge_partial_nodes(stage(build_partial_nodes(sharded)))


def _steps(turns: DataFrame, cost: Column | None) -> DataFrame:
    """Return each turn's ``conv_id``, sort keys (``turn`` and ``tie``), hashed ``id`` and ``cost``."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    hashed_turns = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.substring(digest, 1, 2 * TURN_ID_BYTES)).alias("id"),
        F.zeroifnull(F.octet_length(text) if cost is None else cost)
        .cast("long")
        .alias("cost"),
        F.struct(role, text).alias("content"),
    )
    return _with_tie_ranks(hashed_turns).select("conv_id", "turn", "tie", "id", "cost")


def _build_segments(
    steps: DataFrame, conversations: DataFrame | None, segment_size: int
) -> DataFrame:
    """Group turns into segments of up to ``segment_size`` turns below depth ``top``, with their ``path`` and ``costs``.

    ``cells`` counts the ids in ``path``. A full segment sets ``goes_on`` and is followed by another, which
    is empty if the conversation ends exactly on the boundary.
    """
    long_convs, n_long_convs = checkpoint_with_aggregates(
        steps.groupBy("conv_id").count().filter(F.col("count") >= segment_size),
        "count(*)",
    )
    if n_long_convs:
        flagged = lookup_join(
            steps, long_convs, {"conv_id": "conv_id"}, F.struct("turn", "id"), "long"
        )
        segments = _whole(flagged.filter("long IS NULL")).unionByName(
            _split_into_segments(flagged.filter("long IS NOT NULL"), segment_size)
        )
    else:
        segments = _whole(steps)
    if conversations is not None:
        root_keys = (
            conversations.selectExpr("bigint(conv_id) AS conv_id", "0L AS top")
            .dropna()
            .distinct()
        )
        segments = segments.join(root_keys, _SEGMENT_KEYS, "full").fillna(
            _ROOT_ID, "top_id"
        )
    return segments.withColumn("steps", F.coalesce("steps", F.array())).select(
        *_SEGMENT_KEYS,
        F.unhex(
            F.concat_ws("", "top_id", F.transform("steps", lambda step: F.hex(step.id)))
        ).alias("path"),
        F.col("steps.cost").alias("costs"),
        (F.size("steps") + 1).cast("long").alias("cells"),
        (F.size("steps") == segment_size).alias("goes_on"),
    )


def _collect_sorted_steps() -> Column:
    return F.sort_array(F.collect_list(F.struct("turn", "tie", "id", "cost"))).alias(
        "steps"
    )


def _whole(steps: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment under the root."""
    return (
        steps.groupBy("conv_id")
        .agg(_collect_sorted_steps())
        .selectExpr("*", "0L AS top", f"'{_ROOT_ID}' AS top_id")
    )


def _split_into_segments(steps: DataFrame, segment_size: int) -> DataFrame:
    """Split conversations into segments. ``top_id`` is the XOR of the hashes of all earlier (position, turn) pairs."""
    # Duplicate turns are interchangeable, and a unique tiebreaker lets a long run of them be split too.
    with_tiebreaker = steps.withColumn("copy", F.monotonically_increasing_id())
    ranked = rank_within_groups(
        with_tiebreaker, ["conv_id"], ["turn", "tie", "copy"], "place"
    )
    by_segment = ranked.groupBy(
        "conv_id",
        F.expr(f"(place - 1) DIV {segment_size} * {segment_size}").alias("top"),
    )
    hashes = (
        F.expr(f"bit_xor(xxhash64({half}, place, id)) AS half_{half}")
        for half in range(2)
    )
    segments = checkpoint(
        by_segment.agg(_collect_sorted_steps(), *hashes).withColumn(
            "n_turns", F.size("steps")
        )
    )
    running_window = Window.partitionBy("conv_id").orderBy("top")
    id_halves = (
        F.lpad(
            F.hex(F.bit_xor(f"half_{half}").over(running_window)), TURN_ID_BYTES, "0"
        )
        for half in range(2)
    )
    top_ids = segments.filter(F.col("n_turns") == segment_size).select(
        "conv_id", F.col("top") + segment_size, F.concat(*id_halves)
    )
    joined = segments.select(*_SEGMENT_KEYS, "steps").join(
        top_ids.toDF(*_SEGMENT_KEYS, "top_id"), _SEGMENT_KEYS, "full"
    )
    return joined.fillna(_ROOT_ID, "top_id")


def _with_descendant_totals(
    segments: DataFrame, deep_partial_nodes: DataFrame
) -> DataFrame:
    """Propagate the subtree totals at each segment boundary to the root, through one member's earlier segments."""
    subtree_totals = (
        deep_partial_nodes.filter(_IS_CONTINUATION_ROOT)
        .select(*NODE_KEYS, *DESCENDANT_TOTAL_COLUMNS)
        .toDF(*_SEGMENT_KEYS, *DESCENDANT_TOTAL_COLUMNS)
    )
    segment_chains = (
        segments.filter("goes_on OR top > 0")
        .select(_SEGMENT_KEYS)
        .join(subtree_totals, _SEGMENT_KEYS, "left")
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("top"))
    total_cols = {
        name: F.sum(name).over(
            bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        for name in DESCENDANT_TOTAL_COLUMNS
    }
    propagated = checkpoint(
        segment_chains.withColumns(
            total_cols | {"n_children": F.lag("n_children").over(bottom_up_window)}
        )
    )
    joined = lookup_join(
        segments, propagated, {name: name for name in _SEGMENT_KEYS}, "top", "below"
    )
    return joined.withColumns(
        {name: F.zeroifnull(f"below.{name}") for name in DESCENDANT_TOTAL_COLUMNS}
    ).drop("below")


def _with_tie_ranks(hashed_turns: DataFrame) -> DataFrame:
    """Replace ``content`` with ``tie``, its rank among distinct turns with the same number. Only tied turns shuffle text."""
    turn_key = F.struct("conv_id", "turn").alias("slot")
    without_content = checkpoint(hashed_turns.drop("content"))
    tied_keys = checkpoint(
        without_content.select(turn_key, "id")
        .distinct()
        .groupBy("slot")
        .count()
        .filter("count > 1")
    )
    if tied_keys.isEmpty():
        return without_content.withColumn("tie", F.lit(0))
    tied_turns = lookup_join(
        hashed_turns, tied_keys, {"slot": turn_key}, "id", "entry"
    ).filter("entry IS NOT NULL")
    ranked = rank_within_groups(
        tied_turns.select(turn_key, "id", "content").distinct(),
        ["slot"],
        ["content"],
        "tie",
    )
    joined = lookup_join(
        without_content,
        checkpoint(ranked.drop("content")),
        {"slot": turn_key, "id": "id"},
        "id",
        "entry",
    )
    return joined.withColumn("tie", F.col("entry.tie"))


def _compute_shard_boundaries(sharded: DataFrame) -> np.ndarray:
    """Compare each shard's first and last path with the previous shard's last. Collects three integers per shard."""
    path_ranges = sharded.groupBy("shard").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    with_previous = path_ranges.withColumn(
        "before", F.lag("last").over(Window.orderBy("shard"))
    )
    prefix_lengths = with_previous.select(
        "shard",
        _common_prefix_length("first", "before"),
        _common_prefix_length("last", "before"),
    )
    return np.array(sorted(prefix_lengths.collect()), np.int64).reshape(-1, 3).T


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the number of leading turns two paths share below their top node, or -1 if they do not share that node."""
    min_length = (
        F.least(F.length(left_col), F.length(right_col)) / TURN_ID_BYTES
    ).cast("int")

    def diverges_at(depth: Column) -> Column:
        left_id, right_id = (
            F.substring(name, depth * TURN_ID_BYTES + 1, TURN_ID_BYTES)
            for name in (left_col, right_col)
        )
        return (depth == min_length) | (left_id != right_id)

    return F.when(F.isnull(right_col), -1).otherwise(
        F.filter(F.sequence(F.lit(0), min_length), diverges_at)[0] - 1
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> PrefixTrie:
    """Merge nodes that span shard boundaries, and update their children and ``ends`` rows with the merged ids."""
    sum_aggs = (F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    min_aggs = (
        F.min(name).alias(name) for name in ("conv_id", "parent_conv_id", "parent_home")
    )
    merged_nodes = checkpoint(
        partial_nodes.filter("home IS NOT NULL")
        .groupBy("home", "depth")
        .agg(*min_aggs, *sum_aggs)
    )
    merged_ids = merged_nodes.select("home", "depth", "conv_id")

    def remap_ids(
        df: DataFrame, id_col: str, home_col: str, depth: Column
    ) -> DataFrame:
        joined = lookup_join(
            df, merged_ids, {"home": home_col, "depth": depth}, "conv_id", "whole"
        )
        return joined.withColumn(id_col, F.coalesce("whole.conv_id", id_col))

    nodes = merged_nodes.union(
        partial_nodes.filter("home IS NULL").select(merged_nodes.columns)
    ).filter(f"NOT ({_IS_CONTINUATION_ROOT})")
    nodes = remap_ids(nodes, "parent_conv_id", "parent_home", F.col("depth") - 1)
    ends = remap_ids(
        partial_nodes.filter("size(ends) > 0"), "conv_id", "home", F.col("depth")
    )
    return PrefixTrie(
        nodes.select(*NODE_KEYS, "parent_conv_id", *TOTAL_COLUMNS),
        ends.selectExpr(*NODE_KEYS, "ends AS members"),
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_rows in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[2])
            for *_, ids in node_rows:
                digest.update(b"," + ids)
            yield *node_key, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=[*NODE_KEYS, "ends_sha256"]
        )
