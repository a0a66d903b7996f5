"""Build posting lists from MinHash signatures and partition them into tiles of bounded size.

Each shingle set is indexed under its tokens, where a ``token`` is a coordinate and its value. Prefix filtering
applies: two signatures of K coordinates that collide in T share a token among the K - T + 1 rarest of each,
its prefix. Only prefix tokens therefore generate candidates, and the T - 1 longest lists of a set are skipped.
Near duplicates co-occur in most of their prefix lists, so heavily overlapping lists are merged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.frames import lookup_join
from tablelab.operators.relational import DimensionJoin
from tablelab.session import shuffle_partitions
from tablelab.workspace import checkpoint

# A token is a heavy hitter if it has this fraction of the average postings per task, assuming at most _MAX_TASKS tasks.
_HEAVY_TOKEN_FRACTION = 1 / 16
_MAX_TASKS = 20_000


def compute_prefixes(
    signatures: DataFrame, n_sets: int, n_coordinates: int, threshold: int
) -> DataFrame:
    """Compute the ``prefix`` of each ``node`` that shares at least ``threshold`` tokens with other nodes.

    Tokens unique to a node are excluded. ``typical`` is the total length of the node's shared posting lists.
    """
    postings = signatures.select("node", F.explode("signature").alias("token"))
    heavy_tokens = F.broadcast(_find_heavy_tokens(signatures, n_sets, n_coordinates))
    light_postings = postings.join(heavy_tokens, "token", "anti").withColumn(
        "length", F.count("*").over(Window.partitionBy("token"))
    )
    shared_postings = light_postings.filter("length > 1").unionByName(
        postings.join(heavy_tokens, "token")
    )
    by_node = shared_postings.repartition("node").groupBy("node")
    node_lists = by_node.agg(
        F.sort_array(F.collect_list(F.struct("length", "token"))).alias("lists"),
        F.sum("length"),
    )
    prefix = F.slice("lists.token", 1, F.size("lists") - threshold + 1)
    eligible = node_lists.filter(F.size("lists") >= threshold)
    return eligible.select(
        "node", prefix.alias("prefix"), F.col("sum(length)").alias("typical")
    )


def _find_heavy_tokens(
    signatures: DataFrame, n_sets: int, n_coordinates: int
) -> DataFrame:
    """Find the heavy-hitter tokens that would skew a task, without shuffling the other tokens.

    A token is counted only in batches where its frequency reaches ``share``, and is heavy if those counts sum
    to that share of all sets. This finds every token with twice that frequency, and returns at most 320,000.
    """
    share = (
        _HEAVY_TOKEN_FRACTION
        * n_coordinates
        / min(shuffle_partitions(signatures.sparkSession), _MAX_TASKS)
    )
    counts = signatures.select("signature").mapInArrow(
        partial(_count_frequent_tokens, share=share), "token long, length long"
    )
    return checkpoint(
        counts.groupBy("token")
        .agg(F.sum("length").alias("length"))
        .filter(f"length >= {share * n_sets}")
    )


def _count_frequent_tokens(
    batches: Iterator[pa.RecordBatch], share: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = np.unique(
            batch["signature"].flatten().to_numpy(), return_counts=True
        )
        yield pa.record_batch({"token": tokens, "length": counts}).filter(
            counts >= share * len(batch)
        )


def merge_posting_lists(prefixes: DataFrame) -> DataFrame:
    """Merge heavily overlapping posting lists under a single token. Nodes that shared a token still share one.

    ``prefixes`` is the materialized output of ``compute_prefixes``. Lists with the same leader (the node with
    the highest ``typical`` score) are merged if that does not increase their total number of pairs.
    Singleton lists are dropped, as are nodes that appear in no other list.
    """
    postings = prefixes.select("node", "typical", F.explode("prefix").alias("token"))
    list_aggs = map(
        F.expr, ("count(*) AS n", "max(struct(typical, node)).node AS leader")
    )
    list_stats = checkpoint(postings.groupBy("token").agg(*list_aggs).filter("n > 1"))
    by_node_and_leader = DimensionJoin(small=False)(
        postings, list_stats, "token", key_counts=list_stats
    ).groupBy("node", "typical", "leader")
    memberships = checkpoint(
        by_node_and_leader.agg(
            F.collect_list("token").alias("tokens"), F.sum("n").alias("met")
        )
    )
    leader_aggs = map(
        F.expr, ("min(array_min(tokens)) AS token", "count(*) <= avg(met) AS cheaper")
    )
    merged_lists = checkpoint(
        memberships.groupBy("leader")
        .agg(*leader_aggs)
        .filter("cheaper")
        .drop("cheaper")
    )
    by_node = lookup_join(
        memberships, merged_lists, {"leader": "leader"}, "node", "entry"
    ).groupBy("node", "typical")
    return by_node.agg(
        F.expr(
            "flatten(collect_list(if(entry IS NULL, tokens, array(entry.token)))) AS prefix"
        )
    )


class PostingLists:
    """Posting lists over node ``prefixes``, where each node belongs to a ``group`` of nodes known to be connected.

    A tile is a bounded set of nodes from one list. A list of up to ``block_size`` nodes is a single tile.
    Longer lists are hash-partitioned into blocks of about that size, differently for each ``seed``.
    """

    def __init__(self, prefixes: DataFrame, block_size: int, seed: int):
        self.block_size, self.seed = block_size, seed
        self.postings = prefixes.select(
            "node", "group", "typical", F.explode("prefix").alias("token")
        )
        representative = F.max(
            F.struct("typical", (-F.col("node")).alias("rank"), "node", "group")
        )
        group_stats = self.postings.groupBy("token", "group").agg(
            F.count("*").alias("size"), representative.alias("centre")
        )
        list_stats = group_stats.groupBy("token").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("groups"),
            F.max(F.struct("size", "centre")).alias("main"),
        )
        main_group_cols = (
            "main.size AS main_size",
            "main.centre.group AS main_group",
            "main.centre.node AS centre",
        )
        self.long = checkpoint(
            list_stats.filter(F.col("size") > block_size).selectExpr(
                "token", "size", "groups", *main_group_cols
            )
        )

    def scatter(self) -> int:
        """Count the excess groups (all but one per list) across the lists longer than ``block_size``."""
        return self.long.selectExpr("nvl(sum(groups - 1), 0)").first()[0]

    def blocks(self) -> DataFrame:
        """Return single-block tiles, assigning each posting to one block.

        The node with the highest ``typical`` score in a list's largest group is replicated to all its blocks.
        """
        n_blocks = self._blocks_for(F.col("list.size"))
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        assigned_blocks = F.when(
            F.col("node") == F.col("list.centre"), all_blocks
        ).otherwise(F.array(self._dealt(n_blocks)))
        return self._tiles(
            F.transform(assigned_blocks, lambda block: F.array(block, block))
        )

    def block_pairs(self) -> DataFrame:
        """Return tiles that cover every pair of nodes in a list, unless both are in its largest group."""
        n_main_blocks = self._blocks_for(F.col("list.main_size"))
        n_other_blocks = self._blocks_for(F.expr("list.size - list.main_size"))
        in_main_group = F.col("group") == F.col("list.main_group")
        assigned_block = F.when(
            in_main_group, n_other_blocks + self._dealt(n_main_blocks)
        ).otherwise(self._dealt(n_other_blocks))
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(in_main_group, n_other_blocks).otherwise(
                n_other_blocks + n_main_blocks
            )
            - 1,
        )
        return self._tiles(
            F.transform(
                paired_blocks,
                lambda block: F.sort_array(F.array(assigned_block, block)),
            )
        )

    def _blocks_for(self, n_nodes: Column) -> Column:
        return F.ceil(n_nodes / self.block_size)

    def _dealt(self, blocks: Column) -> Column:
        return F.pmod(F.xxhash64("node", "token", F.lit(self.seed)), blocks)

    def _tiles(self, long_list_tile_keys: Column) -> DataFrame:
        """Return ``tile`` and ``node`` rows, dropping single-group tiles and deduplicating tiles with the same nodes."""
        joined = lookup_join(
            self.postings, self.long, {"token": "token"}, "node", "list"
        ).filter("nvl(list.groups, 2) > 1")
        exploded = joined.withColumn(
            "place", F.explode_outer(F.when(F.isnotnull("list"), long_list_tile_keys))
        )
        nodes = F.sort_array(F.collect_list("node")).alias("nodes")
        tiles = exploded.groupBy("token", "place").agg(
            nodes, F.expr("min(group) < max(group) AS mixed")
        )
        distinct_tiles = (
            tiles.filter("mixed")
            .select("nodes")
            .distinct()
            .withColumn("tile", F.xxhash64("nodes"))
        )
        return distinct_tiles.select("tile", F.explode("nodes").alias("node"))
