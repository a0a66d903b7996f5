"""Group near-duplicates by SimHash fingerprint (Charikar, 2002) and keep one document per group.

Identical fingerprints are deduplicated first, so a text with a billion copies is a single graph node.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablelab.functions.columns import quoted
from tablelab.llm.components import connected_components
from tablelab.llm.frames import lookup_join, unique_column_name
from tablelab.llm.pigeonring import find_near_duplicate_edges
from tablelab.llm.workers import apply_text_udf
from tablelab.workspace import checkpoint

HASH_SEED = 42

_HASHES_PER_CHUNK = 2**15


def simhash(text: str, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms a single shingle, and one without words hashes to 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


@dataclass(frozen=True)
class SimHashDuplicates:
    """Finds near-duplicates by linking documents whose fingerprints are within Hamming distance ``max_distance``.

    Each group is a connected component. Null and blank texts have fingerprint 0 and are linked like any
    other text. Long texts are not truncated, and tied bits resolve to 0. Other columns may have any name,
    and empty input yields empty output. ``max_bucket`` limits the work per task and does not affect the
    result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 256
    text: str = "text"
    doc_id: str = "doc_id"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for every row.

        Duplicate rows are preserved. Rows with a null id still link other rows but never supply the
        ``component_id``, so it is null for a group made up only of such rows.
        """
        fingerprints = checkpoint(
            docs.select(F.col(self.doc_id).alias("doc_id"), self._fingerprint())
        )
        members = checkpoint(self._with_roots(fingerprints, F.col("doc_id")))
        # Most groups are singletons, which need no lookup entry because they fall back to their own doc_id.
        group_stats = members.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
        )
        min_ids = checkpoint(group_stats.filter("n_rows > 1").drop("n_rows"))
        matched = lookup_join(
            members, min_ids, {"root": "root"}, "fingerprint", "group"
        ).filter("group IS NOT NULL")
        component_ids = checkpoint(
            matched.select("fingerprint", F.col("group.first").alias("component_id"))
        )
        joined = lookup_join(
            fingerprints,
            component_ids,
            {"fingerprint": "fingerprint"},
            "doc_id",
            "entry",
        )
        return joined.select(
            "doc_id",
            "fingerprint",
            F.coalesce("entry.component_id", "doc_id").alias("component_id"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row per group with its columns unchanged.

        The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text and then by
        the other columns. Exact duplicate rows are kept only once.
        """
        row_key = F.struct(
            F.isnull(self.doc_id), F.col(self.doc_id).alias("id"), F.xxhash64(self.text)
        )
        fingerprints = checkpoint(
            docs.select(row_key.alias("identity"), self._fingerprint())
        )
        key_col = unique_column_name(docs, "identity")
        rank_col = unique_column_name(docs, "place")
        keys_to_keep = (
            self._with_roots(fingerprints, F.col("identity"))
            .groupBy("root")
            .agg(F.min("first").alias(key_col))
        )
        # Spark keeps only the first row per key in each task before the window's shuffle, which the join reuses.
        window = Window.partitionBy(key_col).orderBy(
            F.xxhash64(*(_to_null_safe_string(name) for name in docs.columns))
        )
        deduplicated = (
            docs.withColumn(key_col, row_key)
            .withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) == 1)
        )
        return deduplicated.join(keys_to_keep, key_col, "semi").drop(key_col, rank_col)

    def _fingerprint(self) -> Column:
        return apply_text_udf(
            partial(simhash, shingle_words=self.shingle_words), "long", self.text
        ).alias("fingerprint")

    def _with_roots(self, fingerprints: DataFrame, sort_key: Column) -> DataFrame:
        """Return each distinct fingerprint with ``first`` (its minimum ``sort_key``), ``n_rows`` and component ``root``."""
        aggregates = F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        distinct = checkpoint(fingerprints.groupBy("fingerprint").agg(*aggregates))
        roots = connected_components(
            find_near_duplicate_edges(distinct, self.max_distance, self.max_bucket)
        )
        joined = distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _to_null_safe_string(name: str) -> Column:
    """Cast a column of any type to a string, keeping null distinct from every non-null value."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(quoted(name)).cast("string")), F.lit("")
    )
