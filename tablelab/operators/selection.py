"""Exact per-group quantiles using a selection algorithm that sorts only a narrow range of values.

A quantile sketch estimates a bracket (lower and upper bound) around each quantile, and the brackets of
all groups are stored in a table. A counting pass then locates the true quantile, so sketch accuracy
affects only cost, not correctness. If a bracket fits in one task, its values are counted individually,
which resolves the quantile. A wider bracket is counted as one bucket and refined in the next iteration,
which reads only the values in that bracket, less than 1% of the previous iteration's input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, as_column, typed_literal, quoted
from tablelab.operators.quantiles import (
    SKETCH_ACCURACY,
    QUARTILES,
    BRACKET_MARGIN,
    bracket_shares,
)
from tablelab.operators.relational import GroupStats, join_per_group
from tablelab.session import max_rows_per_task
from tablelab.workspace import checkpoint, checkpoint_with_aggregates

VALUE = "_value"

_IS_CONSTANT = f"min({VALUE}) = max({VALUE})"
MOMENTS = {
    "mean": f"if({_IS_CONSTANT}, min({VALUE}), avg({VALUE}))",
    "std": f"if({_IS_CONSTANT} AND count({VALUE}) > 1, 0, stddev_samp({VALUE}))",
}
RANGE = {"min_value": f"min({VALUE})", "max_value": f"max({VALUE})"}

# After the first iteration a quantile can be anywhere in the remaining values, so query the sketch on a grid.
_GRID_STEPS = 500
# Maximum fraction of the values that can fall strictly inside a bracket.
_MAX_BRACKET_WIDTH = 2 * (BRACKET_MARGIN + 1 / SKETCH_ACCURACY + 1 / _GRID_STEPS)


def group_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    keys: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    also: Mapping[str, str] | None = None,
) -> GroupStats:
    """Compute the non-null count ``n`` and one linearly interpolated column per ``quantiles`` entry for each group.

    ``also`` maps output names to extra SQL aggregates of ``VALUE``, such as ``MOMENTS``, computed in the same pass.
    Null keys form their own group, and a group with no values has null quantiles. ``df`` is scanned twice,
    or three times if a group exceeds 100 times the per-task row limit for sorting.
    """
    values_df, also = (
        df.select(*keys, as_column(value).cast("double").alias(VALUE)),
        also or {},
    )
    percentiles = [
        bound
        for probability in quantiles.values()
        for bound in bracket_shares(probability)
    ]
    agg_exprs = {
        "n": f"count({VALUE})",
        **also,
        "_edges": _approx_percentile_sql(percentiles),
    }
    sketch_df = values_df.groupBy(*keys).agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
    stats = GroupStats.of(sketch_df, keys)

    targets = F.posexplode(
        typed_literal(list(quantiles.values()), "array<double>")
    ).alias("_target", "_probability")
    non_null_df = values_df.filter(F.isnotnull(VALUE))
    bracket = (
        "_edges[2 * _target] AS _low",
        "_edges[2 * _target + 1] AS _high",
        "_probability * (n - 1) AS _position",
    )
    bracketed = (
        stats.beside(non_null_df)
        .select("*", targets)
        .selectExpr(*keys, "_target", VALUE, "n AS _size", *bracket)
    )
    results = _search(bracketed, non_null_df.select("*", targets), [*keys, "_target"])

    union_df = reduce(
        lambda acc, result: acc.unionByName(result, allowMissingColumns=True),
        results,
        stats.table,
    )
    quantile_exprs = (
        f"max(_found) FILTER (WHERE _target = {i}) AS {quoted(name)}"
        for i, name in enumerate(quantiles)
    )
    passthrough_exprs = (f"max({name}) AS {name}" for name in map(quoted, ("n", *also)))
    # A quantile takes no more space than its bracket, so the existing size estimate can be reused.
    return replace(
        stats,
        table=union_df.groupBy(*keys).agg(
            *map(F.expr, (*passthrough_exprs, *quantile_exprs))
        ),
    )


def _search(
    bracketed: DataFrame, candidates_df: DataFrame, search: Sequence[str]
) -> list[DataFrame]:
    """Narrow the brackets until all quantiles are resolved, and return each iteration's ``_found`` values.

    The ``search`` columns identify one quantile of one group, and ``candidates_df`` holds its candidate values.
    """
    results = []
    while True:
        located_df, unresolved_count = checkpoint_with_aggregates(
            _locate_quantiles(count_cells(bracketed, search), search), "count(_size)"
        )
        results.append(located_df.select(*search, "_found"))
        if not unresolved_count:
            return results
        unresolved = GroupStats.of(located_df.filter("_size IS NOT NULL"), search)
        candidates_df = checkpoint(
            unresolved.beside(candidates_df)
            .filter(f"{VALUE} BETWEEN _least AND _most")
            .select(*search, VALUE)
        )
        bracketed = GroupStats.of(
            _narrow_brackets(candidates_df, unresolved.table, search), search
        ).beside(candidates_df)


def count_cells(bracketed: DataFrame, search: Sequence[str]) -> DataFrame:
    """Count values in buckets (cells) below, on each bound of, inside and above each bracket.

    Inside a bracket that fits in one task, each distinct value gets its own bucket.
    """
    is_wide = (
        f"_size * {_MAX_BRACKET_WIDTH}D > {max_rows_per_task(bracketed.sparkSession)}"
    )
    range_bucket = f"int({VALUE} >= _low) + int({VALUE} > _low) + int({VALUE} >= _high) + int({VALUE} > _high)"
    value_bucket = (
        f"if({VALUE} > _low AND {VALUE} < _high AND NOT {is_wide}, {VALUE}, 0)"
    )
    agg_exprs = (
        f"min({VALUE}) AS _least",
        f"max({VALUE}) AS _most",
        "count(*) AS _size",
        "max(_position) AS _position",
    )
    return bracketed.groupBy(*search, F.expr(range_bucket), F.expr(value_bucket)).agg(
        *map(F.expr, agg_exprs)
    )


def _locate_quantiles(cells: DataFrame, search: Sequence[str]) -> DataFrame:
    """Return each quantile or, if unresolved, its bucket's ``_size`` and range and its rank within that bucket."""
    offset_expr = f"sum(_size) OVER (PARTITION BY {', '.join(map(quoted, search))} ORDER BY _least) - _size AS _before"
    matched_df = cells.selectExpr("*", offset_expr).filter(
        "_position > _before - 1 AND _position < _before + _size"
    )

    def build_value_at_rank_sql(rounding_fn: str) -> str:
        rank = f"{rounding_fn}(_position) - _before"
        is_bucket_min = (
            f"{rank} = 0 OR ({rank} > 0 AND {rank} < _size AND _least = _most)"
        )
        return f"max(CASE WHEN {is_bucket_min} THEN _least WHEN {rank} = _size - 1 THEN _most END)"

    lower = build_value_at_rank_sql("floor")
    upper = build_value_at_rank_sql("ceil")
    quantile_expr = (
        f"{lower} + ({upper} - {lower}) * max(_position - floor(_position)) AS _found"
    )
    # Adjacent ranks in different buckets are known bucket bounds, so an unresolved quantile has only one bucket.
    size_expr = f"if({lower} + {upper} IS NULL, max(_size), NULL) AS _size"
    bucket_exprs = (
        "max(_least) AS _least",
        "max(_most) AS _most",
        "max(_position - _before) AS _position",
    )
    return matched_df.groupBy(*search).agg(
        *map(F.expr, (quantile_expr, size_expr, *bucket_exprs))
    )


def _narrow_brackets(
    candidates_df: DataFrame, unresolved_df: DataFrame, search: Sequence[str]
) -> DataFrame:
    grid = F.expr(
        _approx_percentile_sql([step / _GRID_STEPS for step in range(_GRID_STEPS + 1)])
    ).alias("_steps")
    low = f"_steps[int(greatest(floor((_position / _size - {BRACKET_MARGIN}D) * {_GRID_STEPS}), 0))] AS _low"
    high = f"_steps[int(least(ceil(((_position + 1) / _size + {BRACKET_MARGIN}D) * {_GRID_STEPS}), {_GRID_STEPS}))] AS _high"
    sketch_df = join_per_group(
        candidates_df.groupBy(*search).agg(grid), unresolved_df, search
    )
    return sketch_df.selectExpr(*search, "_size", "_position", low, high)


def _approx_percentile_sql(percentiles: Sequence[float]) -> str:
    return f"percentile_approx({VALUE}, array({', '.join(f'{p!r}D' for p in percentiles)}), {SKETCH_ACCURACY})"
