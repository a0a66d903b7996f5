"""Build one shard of a prefix trie from a range of conversations, using NumPy within a single task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TURN_ID_BYTES = 16

# Node metrics that are computed by summing the per-shard partial aggregates.
TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# The subset of those metrics that later segments of a conversation contribute to.
DESCENDANT_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")

_NUMERIC_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    *TOTAL_COLUMNS,
    "home",
    "parent_home",
)
PARTIAL_NODE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _NUMERIC_COLUMNS), "ends array<long>"]
)

_PAD = -1
_FIRST_BAND = 8


@dataclass(frozen=True)
class ShardBoundaries:
    """Longest common prefix (LCP) lengths, in turns, at the boundaries between ``shards``.

    ``shared`` is the LCP of each shard's first segment with the segment preceding the shard, or -1 if they
    have no root node in common, as for the first shard. ``through`` is the same for the shard's last
    segment, and therefore the maximum depth at which nodes span the whole shard.
    """

    shards: np.ndarray
    shared: np.ndarray
    through: np.ndarray

    def around(self, shard: int) -> tuple[int, int]:
        """Return the maximum depths at which nodes extend into the previous and the next shard."""
        index = np.searchsorted(self.shards, shard)
        return self.shared[index], (
            self.shared[index + 1] if index + 1 < len(self.shards) else -1
        )

    def homes(self, shard: int, depths: np.ndarray) -> np.ndarray:
        """Return the starting shard of the node at each depth on the path of this shard's first conversation."""
        index = np.searchsorted(self.shards, shard)
        running_min_lcp = np.minimum.accumulate(
            np.append(self.through[:index], self.shared[index])[::-1]
        )
        return self.shards[index - np.searchsorted(-running_min_lcp, -depths, "right")]


def sort_paths(
    turn_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable lexicographic order of the paths and their longest common prefix (LCP) array.

    ``turn_ids`` holds the concatenated paths. They are padded in depth bands that double in size and
    exclude paths that have already ended, so one long path does not inflate the padding of the others.
    """
    offsets = np.cumsum(lengths) - lengths
    order = np.arange(len(lengths))
    lcp = np.zeros(len(lengths), np.int64)
    band_start, band_end = 0, _FIRST_BAND
    while band_start < lengths.max():
        positions = np.flatnonzero(lengths[order] >= band_start)
        paths = order[positions]
        prefix_groups = np.cumsum(lcp < band_start)[positions]
        depths = np.arange(band_start, band_end)[:, np.newaxis]
        matrix = np.where(
            depths < lengths[paths],
            turn_ids.take(offsets[paths] + depths, mode="clip"),
            _PAD,
        )
        band_order = np.lexsort(np.vstack([matrix[::-1], prefix_groups]))
        order[positions], matrix = paths[band_order], matrix[:, band_order]
        mismatches = (
            (matrix[:, 1:] != matrix[:, :-1])
            | (matrix[:, 1:] == _PAD)
            | (prefix_groups[1:] != prefix_groups[:-1])
        )
        lcp[positions[1:]] += np.count_nonzero(
            ~np.logical_or.accumulate(mismatches, axis=0), axis=0
        )
        band_start, band_end = band_end, 2 * band_end
    return order, lcp


def shard_pieces(paths: pa.Table, boundaries: ShardBoundaries) -> pa.Table:
    """Return one row per node with members in ``paths``, with this shard's partial sums of ``TOTAL_COLUMNS``.

    ``home`` is the shard of a node's first member and is set only if the node crosses a shard boundary;
    ``parent_home`` is the same for its parent. Children are counted in the shard where they start and leaves
    where they end, so the partial sums are additive. A segment with ``goes_on`` set contributes its
    ``DESCENDANT_TOTAL_COLUMNS`` to its last node. Root nodes have no parent.
    """
    paths, shard = paths.sort_by("conv_id"), paths["shard"][0].as_py()
    lengths = pc.list_value_length(paths["costs"]).to_numpy().astype(np.int64)
    digests = np.frombuffer(b"".join(paths["path"].to_pylist()), f"S{TURN_ID_BYTES}")
    order, lcp_with_root = sort_paths(
        np.unique(digests, return_inverse=True)[1], lengths + 1
    )
    lcp = lcp_with_root - 1
    lcp[0], next_shard_lcp = boundaries.around(shard)
    turn_offsets = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    conv_ids, root_depths, continues = (
        paths[name].to_numpy()[order] for name in ("conv_id", "top", "goes_on")
    )

    # A cell is a (segment, depth) pair, with depth running from the segment's root node to its last turn.
    row = np.repeat(np.arange(len(conv_ids)), lengths + 1)
    last_cell = (np.cumsum(lengths + 1) - 1)[row]
    depth = np.arange(len(row)) - last_cell + lengths[row]
    is_new_node = depth > lcp[row]
    is_last = depth == lengths[row]
    is_end = is_last & ~continues[row]
    costs = np.append(0, pc.list_flatten(paths["costs"]).to_numpy())[
        np.where(depth > 0, turn_offsets[row] + depth, 0)
    ]
    is_leaf_end = is_end & (depth > np.append(lcp[1:], next_shard_lcp)[row])

    # Sorting by depth makes each node's cells contiguous, so a single reduceat covers all depths.
    depth_order = np.argsort(depth, kind="stable")
    is_start = (is_new_node | (row == 0))[depth_order]
    starts = np.flatnonzero(is_start)
    first = depth_order[starts]
    last = depth_order[np.append(starts[1:], len(row)) - 1]
    node = np.empty(len(row), np.int64)
    node[depth_order] = np.cumsum(is_start) - 1

    def sum_by_node(cell_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(cell_values[depth_order], starts, dtype=np.int64)

    def sum_by_subtree(cell_values: np.ndarray) -> np.ndarray:
        cumulative = np.cumsum(cell_values)
        return sum_by_node(cumulative[last_cell] - cumulative + cell_values)

    def get_descendant_totals(name: str) -> np.ndarray:
        return is_last * paths[name].to_numpy()[order][row]

    member_ids = conv_ids[row[depth_order]]
    parent = node[first - 1]
    is_root = depth[first] == 0
    min_conv_ids = np.minimum.reduceat(member_ids, starts)
    crosses_boundary = ~is_new_node[first] | (
        (row[last] == len(conv_ids) - 1) & (depth[last] <= next_shard_lcp)
    )
    home_shard = np.where(
        is_new_node[first], shard, boundaries.homes(shard, depth[first])
    )
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": root_depths[row[first]] + depth[first],
            "parent_conv_id": pa.array(min_conv_ids[parent], mask=is_root),
            "n_convs": np.diff(starts, append=len(row)),
            "n_children": sum_by_node(
                (np.roll(is_new_node, -1) & ~is_last)
                + get_descendant_totals("n_children")
            ),
            "n_leaves": sum_by_subtree(is_leaf_end + get_descendant_totals("n_leaves")),
            "saved_tokens": sum_by_subtree(
                np.where(is_new_node, 0, costs) + get_descendant_totals("saved_tokens")
            ),
            "home": pa.array(home_shard, mask=~crosses_boundary),
            "parent_home": pa.array(
                home_shard[parent], mask=is_root | ~crosses_boundary[parent]
            ),
            "ends": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sum_by_node(is_end))),
                member_ids[is_end[depth_order]],
            ),
        }
    )
