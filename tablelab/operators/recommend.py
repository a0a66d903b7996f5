"""Batch item-based recommendations, computed as a blocked sparse matrix product.

Candidates are partitioned into blocks and requests into groups. A pick (an item selected in a request) is
routed only to the blocks where it has a neighbour. Each task sums one block's similarities over one group's
picks and emits only the top N per request; these partial results are then merged. The cost therefore scales
with the non-zero pairs, no neighbour list is truncated, and popular items cause no task skew. The Python
worker keeps one block in memory and streams the picks batch by batch.

Most per-block results would be discarded in the merge. When there are many requests, each task therefore also
loads a few nearest neighbours per item. Scores from those alone never overestimate, so a full top-N list of
them gives a lower bound, and candidates below it are pruned before the shuffle.

Every pick is also routed to the first block. Its task additionally loads the head of the catalogue (the lowest
item ids), which is used to pad lists with fewer than N results.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.batches import group_batches_by_key, align_batches_to_key
from tablelab.operators.relational import (
    DimensionJoin,
    plan_dimension_join,
    join_salted,
)
from tablelab.session import max_rows_per_task, shuffle_partitions
from tablelab.workspace import checkpoint, checkpoint_with_aggregates, run_concurrently

# Scores equal to this many decimal places are tied, so summation order cannot change a ranking.
TIE_DECIMALS = 9
# Scores that differ by more than this are never tied.
_TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS

_MIN_BLOCKS = 4
_CELLS_PER_STEP = 1 << 17
# Accumulate scores in a dense matrix if it has at most this many entries per similarity.
_DENSE_THRESHOLD = 8
_HEAD, _FIRST = 0, 1
_PAIR_COLUMNS = ("item_a", "item_b")
_CELL_COLUMNS = ("picked", "candidate", "similarity")
_PACKED_SCHEMA = (
    "block int, picked array<bigint>, candidate array<bigint>, similarity array<double>"
)
_SCORES_SCHEMA = "request bigint, item bigint, score double"

# Row indices, column indices and summed scores.
_Scores = tuple[np.ndarray, np.ndarray, np.ndarray]


class Recommender:
    """Ranks catalogue items by their summed similarity to the items picked in a request.

    ``similarities`` must be cheap to rescan, with ``item_a`` < ``item_b`` and a non-negative ``similarity``;
    missing pairs count as 0. ``catalogue`` has one row per ``item``. All ids are 64-bit integers.
    Each task holds about ``cells_per_task`` similarities and half as many picks; this setting never
    affects the result.
    """

    def __init__(
        self,
        similarities: DataFrame,
        catalogue: DataFrame,
        cells_per_task: int = 2_000_000,
    ):
        self._catalogue = catalogue.select("item")
        self._cells_per_task = cells_per_task
        stats = similarities.selectExpr("count(*)", "nvl(min(similarity), 0)")
        self._size, (self._pairs, self._lowest) = run_concurrently(
            catalogue.sparkSession, catalogue.count, stats.first
        )
        self._join = plan_dimension_join(self._catalogue, self._size)
        self._similarities = similarities.select(*_PAIR_COLUMNS, "similarity")
        self._blocks = max(
            math.ceil((2 * self._pairs + self._size) / cells_per_task), _MIN_BLOCKS
        )

    def recommend(self, picks: DataFrame, top_n: int = 5) -> DataFrame:
        """Return the ``top_n`` unpicked items for each ``request``, with ``rank`` and ``score``.

        Duplicate picks count once and picks outside the catalogue are ignored. Short lists are padded
        with zero-score items, and ties are broken by lowest id. ``picks`` is scanned twice.
        """
        pick_stats = (
            picks.groupBy("request")
            .count()
            .selectExpr("count(*)", "nvl(sum(count), 0)", "nvl(max(count), 0)")
        )
        (n_requests, n_picks, max_picks), _ = run_concurrently(
            picks.sparkSession, pick_stats.first, lambda: self._reach
        )
        n_groups = max(math.ceil(2 * n_picks / self._cells_per_task), 1)
        n_blocks = self._blocks + 1
        routed_picks = self.routed(picks).withColumn(
            "group", F.pmod(F.hash("request"), F.lit(n_groups))
        )
        packed = self._packed().union(self._head(min(max_picks + top_n, self._size)))
        replicated = packed.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        )
        n_partitions = min(
            n_groups * self._blocks,
            self._partitions(n_groups * n_blocks * self._cells_per_task),
        )
        nearest = self._nearest(n_requests, top_n, n_partitions)
        score_fn = partial(best_per_block, blocks=n_blocks, top_n=top_n)
        scored = _partition_scoring_inputs(
            replicated, routed_picks, nearest, n_blocks, n_partitions
        ).mapInArrow(score_fn, _SCORES_SCHEMA)
        # The merge buffers every row twice: once to aggregate and once to rank.
        by_request = scored.repartition(
            self._partitions(2 * n_requests * min(n_blocks * top_n, 2 * self._size)),
            "request",
        )
        # Deduplicate: a padding item from the head may also come from its own block, with its true score.
        candidates = by_request.groupBy("request", "item").agg(
            F.max("score").alias("score")
        )
        rank_window = Window.partitionBy("request").orderBy(
            F.rint(F.col("score") * 10.0**TIE_DECIMALS).desc(), "item"
        )
        ranked = candidates.select(
            "request", F.row_number().over(rank_window).alias("rank"), "item", "score"
        )
        return ranked.filter(F.col("rank") <= top_n)

    def routed(self, picks: DataFrame) -> DataFrame:
        """Deduplicate the picks and return one row for each ``block`` a pick is routed to."""
        routing_table, join = self._reach
        return join(picks.select("request", "item").distinct(), routing_table, "item")

    def similar_items(self, top_n: int = 5) -> DataFrame:
        """Return each item's nearest neighbours by treating it as a single-item ``request``."""
        return self.recommend(
            self._catalogue.withColumn("request", F.col("item")), top_n
        )

    def backtest(
        self, picks: DataFrame, holdout: DataFrame, top_n: int = 5
    ) -> DataFrame:
        """For each request with picks, return its single ``holdout`` item's ``score``, and its ``rank`` if recommended."""
        test_cases = self._known(picks).join(
            holdout.selectExpr("request", "item AS hidden"), "request"
        )
        pairs = test_cases.selectExpr("request", "hidden", "explode(items) AS item")
        pairs = pairs.withColumns(
            {
                "item_a": F.least("item", "hidden"),
                "item_b": F.greatest("item", "hidden"),
            }
        )
        pairs, n_pairs = checkpoint_with_aggregates(pairs, "count(*)")
        scored_pairs = join_salted(
            pairs.drop("item"), self._similarities, _PAIR_COLUMNS
        )
        scored_pairs = scored_pairs.selectExpr(
            "request", "hidden AS item", "similarity"
        )
        by_request = scored_pairs.repartition(
            self._partitions(2 * n_pairs), "request", "item"
        ).groupBy("request", "item")
        scores = by_request.agg(F.zeroifnull(F.sum("similarity")).alias("score"))
        return scores.join(
            self.recommend(pairs, top_n).drop("score"), ["request", "item"], "left"
        )

    def _partitions(self, rows: int) -> int:
        """Return a partition count that bounds the rows per task; they compress too well for Spark to size by bytes."""
        spark = self._catalogue.sparkSession
        rows_per_partition = max(self._cells_per_task // 2, max_rows_per_task(spark))
        return max(math.ceil(rows / rows_per_partition), shuffle_partitions(spark))

    def _known(self, picks: DataFrame) -> DataFrame:
        """Collect each request's distinct catalogue ``items``; the array is bounded by the catalogue size."""
        valid_picks = self._listed(picks.select("request", "item"), "item")
        return valid_picks.groupBy("request").agg(F.collect_set("item").alias("items"))

    def _listed(self, df: DataFrame, *columns: str) -> DataFrame:
        """Filter to the rows whose ``columns`` all reference catalogue items."""
        for column in columns:
            df = self._join(df, self._catalogue.toDF(column), column, "left_semi")
        return df

    def _cells(self, similarities: DataFrame) -> DataFrame:
        """Add self-pairs, plus ``home_a`` and ``home_b``: the block in which each item is a candidate."""
        # A self-similarity of -inf excludes an item from the results of any request that picked it.
        self_pairs = self._catalogue.selectExpr(
            "item AS item_a", "item AS item_b", "double('-inf') AS similarity"
        )
        block_exprs = (
            f"int(pmod(xxhash64(bigint(item_{suffix})), {self._blocks}) + 1) AS home_{suffix}"
            for suffix in "ab"
        )
        return similarities.union(self_pairs).selectExpr("*", *block_exprs)

    @cached_property
    def _reach(self) -> tuple[DataFrame, DimensionJoin]:
        """The ``item`` to ``block`` routing table (first block, own block, neighbours' blocks) and its join strategy."""
        item_blocks = self._cells(self._similarities).selectExpr(
            "stack(2, item_a, home_b, item_b, home_a) AS (item, block)"
        )
        # Any request routed to the first block gets a padded list, so route only catalogue items there.
        routes = item_blocks.filter(F.col("block") != _FIRST).union(
            self._catalogue.withColumn("block", F.lit(_FIRST))
        )
        routing_table, n_routes = checkpoint_with_aggregates(
            routes.distinct(), "count(*)"
        )
        return routing_table, plan_dimension_join(routing_table, n_routes)

    def _packed(self) -> DataFrame:
        return self._cells(self._listed(self._similarities, *_PAIR_COLUMNS)).mapInArrow(
            _pack_similarities, _PACKED_SCHEMA
        )

    def _head(self, size: int) -> DataFrame:
        """Build the padding block from the lowest item ids; it contains only self-pairs."""
        ids = (
            self._catalogue.orderBy("item")
            .limit(size)
            .selectExpr("collect_list(item) AS ids")
        )
        return ids.selectExpr(
            str(_HEAD), "ids", "ids", "array_repeat(double('-inf'), size(ids))"
        )

    def _nearest(
        self, n_requests: int, top_n: int, n_partitions: int
    ) -> DataFrame | None:
        """Return each item's self-pair and nearest-neighbour cells, or None if pruning would cost more than it saves."""
        # The self-pair appears twice, and 2 * top_n neighbours leave headroom for those already picked.
        cells_per_item = 2 + 2 * top_n
        n_unpruned = n_requests * top_n * self._blocks
        n_cells = cells_per_item * self._size
        block_size = 2 * self._pairs / self._blocks
        if (
            self._lowest < 0
            or n_cells > block_size / 4
            or n_unpruned <= max(self._pairs, 2 * n_cells * n_partitions)
        ):
            return None
        # Each block must know whether a neighbour was picked, so use only items routed to every block.
        items_in_all_blocks = (
            self._reach[0]
            .groupBy("item")
            .count()
            .filter(F.col("count") == self._blocks)
            .select("item")
        )
        pairs = self._cells(self._similarities)
        for column in _PAIR_COLUMNS:
            pairs = self._join(
                pairs, items_in_all_blocks.toDF(column), column, "left_semi"
            )
        directed_pairs = pairs.withColumn("picked", F.explode(F.array(*_PAIR_COLUMNS)))
        cells = directed_pairs.selectExpr(
            "picked", "if(picked = item_a, item_b, item_a) AS candidate", "similarity"
        )
        rank = F.row_number().over(
            Window.partitionBy("picked").orderBy(
                F.abs("similarity").desc(), "candidate"
            )
        )
        nearest = cells.withColumn("place", rank).filter(
            F.col("place") <= cells_per_item
        )
        packed = nearest.groupBy("picked").agg(
            F.collect_list(F.struct(*_CELL_COLUMNS)).alias("cells")
        )
        return packed.select(*(f"cells.{name}" for name in _CELL_COLUMNS))


def _partition_scoring_inputs(
    cells: DataFrame,
    picks: DataFrame,
    nearest: DataFrame | None,
    blocks: int,
    n_partitions: int,
) -> DataFrame:
    """Partition the (group, block) pairs round-robin. Each has an even ``part`` for cells, then an odd one for picks.

    ``nearest`` is replicated to every partition under a negative ``part``, so it sorts first.
    """
    task_id = F.col("group") * blocks + F.col("block")
    # Spark converts null arrays to Arrow many times more slowly than empty arrays.
    combined = cells.unionByName(
        picks.withColumns(dict.fromkeys(_CELL_COLUMNS, F.array())),
        allowMissingColumns=True,
    )
    parts = combined.select(
        (2 * task_id + F.isnotnull("item").cast("int")).alias("part"),
        "request",
        "item",
        *_CELL_COLUMNS,
    )
    if nearest is not None:
        replicated = nearest.withColumn(
            "part", F.explode(F.sequence(F.lit(-n_partitions), F.lit(-1)))
        )
        parts = parts.unionByName(replicated, allowMissingColumns=True)
    # The head block has no picks of its own and is co-located with its group's first block.
    group_sql = f"part DIV {2 * blocks}"
    block_sql = f"greatest(part DIV 2 % {blocks}, {_FIRST})"
    partition_id = F.expr(
        f"int(if(part < 0, -part, {group_sql} * {blocks - 1} + {block_sql}))"
    )
    return parts.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "part", "request", "item"
    )


def _pack_similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Symmetrize each batch's pairs and pack them into one row of arrays per candidate block."""
    for batch in batches:
        a, b, similarity, block_a, block_b = (
            batch[n].to_numpy()
            for n in (*_PAIR_COLUMNS, "similarity", "home_a", "home_b")
        )
        directions = ((a, b), (b, a), (similarity, similarity), (block_b, block_a))
        *cells, block_ids = (
            np.concatenate([forward, reverse[a != b]])
            for forward, reverse in directions
        )
        order, (unique_blocks, sizes) = np.argsort(block_ids), np.unique(
            block_ids, return_counts=True
        )
        offsets = pa.array([0, *np.cumsum(sizes)], pa.int32())
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column[order]) for column in cells
        )
        yield pa.record_batch(
            [unique_blocks.astype(np.int32), *list_arrays],
            names=["block", *_CELL_COLUMNS],
        )


class _SimilarityBlock:
    """A CSR-style sparse matrix with one row per picked item and one column per candidate in ``items``."""

    def __init__(self, rows: Iterator[pa.RecordBatch]):
        packed = pa.Table.from_batches(list(rows))
        picked, candidate, similarity = (
            pc.list_flatten(packed[name]) for name in _CELL_COLUMNS
        )
        self._picked, lengths = np.unique(picked.to_numpy(), return_counts=True)
        self.items = np.sort(pc.unique(candidate))
        row_order = np.argsort(picked.to_numpy())
        self._bounds = np.append(0, np.cumsum(lengths))
        self._similarity = similarity.to_numpy()[row_order]
        self._columns = pc.index_in(candidate, pa.array(self.items)).to_numpy()[
            row_order
        ]

    def spans(self, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of each pick's cells."""
        left, right = (
            np.searchsorted(self._picked, picks, side) for side in ("left", "right")
        )
        return self._bounds[left], self._bounds[right]

    def best(
        self,
        request_idx: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        top_n: int,
        fill: bool,
    ) -> _Scores:
        """Sum each span of cells into its request's row and return the ``top_n`` columns per row.

        With ``fill``, each row is padded with zeros in enough leading columns to leave ``top_n`` after excluding its picks.
        """
        lengths = stops - starts
        width = len(self.items)
        rows = request_idx - request_idx[0]
        cell_idx = _concat_ranges(starts, lengths)
        flat_idx = np.repeat(rows * width, lengths) + self._columns.take(cell_idx)
        values = self._similarity.take(cell_idx)
        if fill:
            pad_lengths = np.minimum(
                np.bincount(rows, lengths).astype(np.int64) + top_n, width
            )
            flat_idx = np.append(
                flat_idx,
                _concat_ranges(np.arange(len(pad_lengths)) * width, pad_lengths),
            )
            values = np.append(values, np.zeros(pad_lengths.sum()))
        if (rows[-1] + 1) * width <= _DENSE_THRESHOLD * len(flat_idx):
            row, column, total = _top_n_dense(
                np.bincount(flat_idx, values, (rows[-1] + 1) * width), width, top_n
            )
        else:
            row, column, total = _top_n_sparse(flat_idx, values, width, top_n)
        return row + request_idx[0], column, total

    def floors(
        self, request_idx: np.ndarray, picks: np.ndarray, top_n: int
    ) -> np.ndarray:
        """Return a lower bound per request: a score that at least ``top_n`` columns reach, or 0 if there is none."""
        (starts, stops), width = self.spans(picks), len(self.items)
        cell_idx = _concat_ranges(starts, stops - starts)
        flat_idx = np.repeat(request_idx * width, stops - starts) + self._columns.take(
            cell_idx
        )
        unique_idx, inverse = np.unique(flat_idx, return_inverse=True)
        rows = unique_idx // width
        totals = np.bincount(inverse, self._similarity.take(cell_idx))
        for _ in range(top_n):
            lower_bounds = np.zeros(request_idx[-1] + 1)
            np.maximum.at(lower_bounds, rows, totals)
            totals[totals == lower_bounds.take(rows)] = 0
        return lower_bounds


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def best_per_block(
    batches: Iterator[pa.RecordBatch], blocks: int, top_n: int
) -> Iterator[pa.RecordBatch]:
    """Yield each request's top candidates per block for one partition of ``_partition_scoring_inputs``."""
    nearest = head = block = block_part = None
    for part, part_batches in group_batches_by_key(batches, "part"):
        block_id = part // 2 % blocks
        if part < 0:
            nearest = _SimilarityBlock(part_batches)
        elif block_id == _HEAD:
            head = _SimilarityBlock(part_batches)
        elif part % 2 == 0:
            block = _SimilarityBlock(part_batches)
            block_part = part
        else:
            matching_block = block if part - 1 == block_part else None
            for pick_batch in align_batches_to_key(
                (batch.select(["request", "item"]) for batch in part_batches), "request"
            ):
                yield from _score_candidates(
                    pick_batch,
                    matching_block,
                    nearest,
                    head if block_id == _FIRST else None,
                    top_n,
                )


def _score_candidates(
    pick_batch: pa.RecordBatch,
    block: _SimilarityBlock | None,
    nearest: _SimilarityBlock | None,
    head: _SimilarityBlock | None,
    top_n: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top candidates in ``block`` that reach their request's lower bound, then padding for short lists.

    ``pick_batch`` must be sorted by request and contain only complete requests.
    """
    runs = pc.run_end_encode(pick_batch["request"])
    picks = pick_batch["item"].to_numpy()
    request_idx = np.repeat(
        np.arange(len(runs.values)), np.diff(runs.run_ends, prepend=0)
    )
    positive_counts = np.zeros(len(runs.values), np.int64)

    def to_record_batch(
        rows: np.ndarray, items: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "request": runs.values.take(rows),
                "item": items,
                "score": scores.astype(float),
            }
        )

    if block:
        rows, items, scores = _top_n_in_block(
            request_idx, picks, block, top_n, fill=False
        )
        lower_bounds = nearest.floors(request_idx, picks, top_n)[rows] if nearest else 0
        yield to_record_batch(rows, items, scores).filter(
            scores >= lower_bounds - _TIE_MARGIN
        )
        np.add.at(positive_counts, rows[scores > _TIE_MARGIN], 1)
    if head and (needs_padding := positive_counts[request_idx] < top_n).any():
        yield to_record_batch(
            *_top_n_in_block(
                request_idx[needs_padding], picks[needs_padding], head, top_n, fill=True
            )
        )


def _top_n_in_block(
    request_idx: np.ndarray,
    picks: np.ndarray,
    block: _SimilarityBlock,
    top_n: int,
    fill: bool,
) -> _Scores:
    """Return the request index, item and score of one block's top candidates, including zero scores only with ``fill``."""
    requests, request_offsets, inverse = np.unique(
        request_idx, return_index=True, return_inverse=True
    )
    starts, stops = block.spans(picks)
    # Score requests in chunks small enough for their cells to stay in the CPU cache.
    cumulative_cells = np.cumsum(
        np.add.reduceat(stops - starts, request_offsets) + top_n
    )
    split_points = request_offsets[
        np.flatnonzero(np.diff(cumulative_cells // _CELLS_PER_STEP)) + 1
    ]
    chunks = zip(*(np.split(array, split_points) for array in (inverse, starts, stops)))
    rows, columns, scores = map(
        np.concatenate, zip(*(block.best(*chunk, top_n, fill) for chunk in chunks))
    )
    mask = scores >= 0 if fill else scores > 0
    return requests[rows[mask]], block.items[columns[mask]], scores[mask]


def _top_n_sparse(
    flat_idx: np.ndarray, values: np.ndarray, width: int, top_n: int
) -> _Scores:
    """Return each row's ``top_n`` entries using a sparse accumulator, breaking ties by lowest column."""
    unique_idx, inverse = np.unique(flat_idx, return_inverse=True)
    (rows, columns), totals = np.divmod(unique_idx, width), np.bincount(inverse, values)
    order = np.lexsort((-np.rint(totals * 10.0**TIE_DECIMALS), rows))
    top_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < top_n]
    return rows[top_idx], columns[top_idx], totals[top_idx]


def _top_n_dense(totals: np.ndarray, width: int, top_n: int) -> _Scores:
    """Dense variant of ``_top_n_sparse``, faster when most entries are populated. Exhausted rows score -inf."""
    totals = totals.reshape(-1, width)
    rows = np.arange(len(totals))
    sort_keys = np.rint(totals * 10.0**TIE_DECIMALS)
    top_columns = np.empty((len(totals), top_n), np.int64)
    scores = np.empty((len(totals), top_n))
    for rank in range(top_n):
        top_columns[:, rank] = columns = sort_keys.argmax(axis=1)
        scores[:, rank] = totals[rows, columns]
        sort_keys[rows, columns] = totals[rows, columns] = -np.inf
    return np.repeat(rows, top_n), top_columns.ravel(), scores.ravel()
