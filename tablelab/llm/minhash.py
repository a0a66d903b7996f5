"""Cluster near-duplicate documents by shingle Jaccard similarity, using a join on MinHash coordinates.

Identical shingle sets are first deduplicated into one node. Nodes that share a posting list and collide
in enough coordinates form a candidate pair, which becomes an edge once verified against the full sets.

Only edges between different groups matter, so the full candidate set is never materialized. The search is
iterative: each group proposes a limited number of candidates, verified edges merge groups, and the limit grows.
It stops after an iteration that covers all pairs in every posting list without truncating any candidates.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import quoted
from tablelab.llm.collisions import CANDIDATE_PAIR_SCHEMA, CandidateMatcher
from tablelab.llm.components import connected_components
from tablelab.llm.frames import lookup_join, unique_column_name
from tablelab.llm.postings import PostingLists, compute_prefixes, merge_posting_lists
from tablelab.llm.shingle_sets import SUMMARY_SCHEMA, Shingler, match_threshold
from tablelab.llm.workers import apply_text_udf, per_value, to_valid_utf8
from tablelab.operators.ordering import top_k_per_group
from tablelab.operators.relational import broadcast_if_small
from tablelab.session import shuffle_partitions
from tablelab.workspace import checkpoint, checkpoint_with_aggregates, stage

# Factor by which the per-group candidate limit grows in each iteration.
_ALLOWANCE_GROWTH = 32


@dataclass(frozen=True)
class MinHashDuplicates:
    """Detect near duplicates: documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    There are no false positives. A pair exactly at the cutoff is missed with probability at most
    ``miss_chance``, and more similar pairs far less often. More ``coordinates`` yield fewer candidates.
    A task compares about twice ``block_size`` nodes at a time; this setting never affects the result.

    Null or blank texts have no shingles and match nothing, and long texts are not truncated. Other
    columns may have any names, and empty input gives an empty result. ``docs`` is scanned twice.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_chance: float = 1e-6
    block_size: int = 512
    seed: int = 42
    text: str = "text"
    doc_id: str = "doc_id"

    def __post_init__(self) -> None:
        if self.coordinates not in range(64, 513, 64):
            raise ValueError("The coordinates must be a multiple of 64, up to 512.")
        if not (0 < self.similarity <= 1 and self.threshold):
            raise ValueError(
                f"{self.coordinates} coordinates cannot find a similarity of {self.similarity}."
            )

    @property
    def threshold(self) -> int:
        """Minimum number of colliding coordinates for a candidate pair."""
        return match_threshold(self.coordinates, self.similarity, self.miss_chance)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for every row.

        Duplicate rows are preserved, and rows that share only their id are separate documents. A row with
        a null id can connect other rows, but never supplies the ``component_id`` and is not marked as kept.
        """
        summaries, grouped_sets = self._grouped(docs)
        min_ids = checkpoint(
            grouped_sets.groupBy("group").agg(F.min("first").alias("first"))
        )
        labels = checkpoint(
            lookup_join(
                grouped_sets, min_ids, {"group": "group"}, "node", "entry"
            ).select("digest", "entry.first")
        )
        joined = lookup_join(summaries, labels, {"digest": "digest"}, "node", "entry")
        labeled = joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("entry.first", "doc_id").alias("component_id"),
        )
        return labeled.withColumn("kept", F.expr("nvl(doc_id = component_id, false)"))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, returning the rows whose id ``groups`` marks as kept, unchanged.

        If several rows share an id, only the one with the lowest row hash is returned.
        """
        key_col = unique_column_name(docs, "key")
        row_number_col = unique_column_name(docs, "place")
        kept_ids = (
            self.groups(docs)
            .filter("kept")
            .select(F.col("doc_id").alias(key_col))
            .distinct()
        )
        row_json = F.to_json(
            F.array(*(F.col(quoted(name)).cast("string") for name in docs.columns))
        )
        window = Window.partitionBy(self.doc_id).orderBy(F.xxhash64(row_json))
        deduped = (
            docs.withColumn(row_number_col, F.row_number().over(window))
            .filter(F.col(row_number_col) == 1)
            .drop(row_number_col)
        )
        return deduped.join(kept_ids, F.col(self.doc_id) == F.col(key_col), "semi")

    @property
    def _shingler(self) -> Shingler:
        return Shingler(self.shingle_words, self.coordinates, self.seed)

    @property
    def _limit(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def _origin(self) -> dict[str, Column]:
        """Return the join keys used to look up a row's source text."""
        return {"doc_id": F.col(self.doc_id), "text_hash": F.xxhash64(self.text)}

    def _grouped(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-row summaries, and the ``group`` and ``first`` id of each shingle set that may have duplicates."""
        summaries = docs.select(
            *self._origin().values(),
            apply_text_udf(self._shingler.summarize, SUMMARY_SCHEMA, self.text),
        )
        summaries = summaries.toDF(*self._origin(), "summary").select(
            *self._origin(), "summary.*"
        )
        nodes = stage(summaries.withColumn("node", F.monotonically_increasing_id()))
        set_aggs = map(
            F.expr, ("min(node) AS node", "min(doc_id) AS first", "count(*) AS n")
        )
        distinct_sets = checkpoint(
            nodes.filter("n_shingles > 0").groupBy("digest").agg(*set_aggs)
        )
        duplicate_sets = checkpoint(
            distinct_sets.filter("n > 1").select("digest", "node")
        )
        joined = lookup_join(
            nodes.filter("n_shingles > 0"),
            duplicate_sets,
            {"digest": "digest"},
            "node",
            "original",
        )
        signatures = joined.filter("node = nvl(original.node, node)").select(
            "node", "signature"
        )
        prefixes = merge_posting_lists(
            stage(
                compute_prefixes(
                    signatures, distinct_sets.count(), self.coordinates, self.threshold
                )
            )
        )
        prefixes = stage(prefixes.join(nodes.drop("digest", "signature"), "node"))
        grouped = distinct_sets.join(
            self._search(prefixes, self._texts(docs, prefixes)), "node", "left"
        )
        grouped_sets = grouped.filter("n > 1 OR group IS NOT NULL").withColumn(
            "group", F.coalesce("group", "node")
        )
        return nodes, checkpoint(grouped_sets)

    def _texts(self, docs: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Look up the ``text`` of each ``node`` in ``prefixes``."""
        texts = docs.select(*self._origin().values(), to_valid_utf8(self.text)).toDF(
            *self._origin(), "text"
        )
        join_keys = {name: name for name in self._origin()}
        matched = lookup_join(
            texts, prefixes.select(*join_keys, "node"), join_keys, "text_hash", "entry"
        ).filter("entry IS NOT NULL")
        return stage(matched.select("entry.node", "text").dropDuplicates(["node"]))

    def _search(self, prefixes: DataFrame, texts: DataFrame) -> DataFrame:
        """Iteratively merge similar nodes and return the ``group`` of each ``node`` in ``prefixes``."""
        groups = prefixes.selectExpr("node", "node AS group")
        prev_excess_groups = math.inf
        for iteration in count():
            members = prefixes.join(groups, "node")
            max_candidates = min(_ALLOWANCE_GROWTH**iteration, 2**31 - 2)
            posting_lists = PostingLists(members, self.block_size, iteration)
            # Single-block passes take linear time, so use them while they halve the excess groups in the long lists.
            excess_groups = posting_lists.scatter()
            exhaustive = not 0 < 2 * excess_groups <= prev_excess_groups
            prev_excess_groups = excess_groups
            candidates = self._proposals(
                posting_lists.block_pairs() if exhaustive else posting_lists.blocks(),
                members,
                max_candidates + 1,
            )
            max_rank = candidates.selectExpr("nvl(max(rank), 0)").first()[0]
            if max_rank:
                groups = _merge_groups(
                    groups,
                    self._confirmed(
                        candidates.filter(F.col("rank") <= max_candidates), texts
                    ),
                )
            if exhaustive and max_rank <= max_candidates:
                return groups

    def _proposals(self, tiles: DataFrame, members: DataFrame, limit: int) -> DataFrame:
        """Return up to ``limit`` candidate pairs per group, each with its ``rank``."""
        enriched = tiles.join(
            members.select("node", "group", "typical", "n_shingles", "marks", "bitmap"),
            "node",
        )
        # Sort by node so that a retried task truncates the same candidates as its first attempt.
        partitioned = enriched.repartition(
            shuffle_partitions(tiles.sparkSession), "tile"
        ).sortWithinPartitions("tile", "node")
        candidates = partitioned.mapInArrow(
            CandidateMatcher(self._limit, self.threshold, limit).propose,
            CANDIDATE_PAIR_SCHEMA,
        )
        deduped = candidates.groupBy("group", "node", "other").agg(
            F.min("preference").alias("preference")
        )
        return checkpoint(
            top_k_per_group(deduped, ["group"], ["preference", "other", "node"], limit)
        )

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the cutoff.

        The joins are salted to avoid skew from nodes that appear in many pairs.
        """
        shingler = self._shingler
        min_similarity = self._limit

        def is_similar(text_pair: list[str]) -> bool:
            left, right = map(shingler.shingles, text_pair)
            overlap = len(left & right)
            return overlap >= min_similarity * (len(left) + len(right) - overlap)

        salt = F.pmod(
            F.xxhash64("node", "other"), F.lit(shuffle_partitions(pairs.sparkSession))
        )
        enriched = pairs = pairs.select("group", "node", "other", salt.alias("salt"))
        for node_col in ("other", "node"):
            # With few pairs, as in all late iterations, the broadcast ensures that only their texts are shuffled.
            salted_keys, n_keys = checkpoint_with_aggregates(
                pairs.select(node_col, "salt").distinct(), "count(*)"
            )
            salted_texts = texts.toDF(node_col, f"{node_col}_text").join(
                broadcast_if_small(salted_keys, n_keys), node_col
            )
            enriched = enriched.join(salted_texts.hint("merge"), [node_col, "salt"])
        similar = per_value(
            is_similar, "boolean", F.array("node_text", "other_text")
        ).alias("similar")
        return (
            checkpoint(enriched.select("group", "other", similar))
            .filter("similar")
            .drop("similar")
        )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``groups`` after merging each edge's ``group`` with the group of its ``other`` node."""
    if edges.isEmpty():
        return groups
    group_edges = lookup_join(
        edges, groups, {"node": "other"}, "group", "entry"
    ).selectExpr("group", "entry.group AS other")
    with_roots = lookup_join(
        groups, connected_components(group_edges), {"node": "group"}, "node", "entry"
    )
    return checkpoint(
        with_roots.select("node", F.coalesce("entry.root", "group").alias("group"))
    )
