"""Arithmetic in which a missing value stays missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, all_not_null, as_column

Bound = Column | float | None


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def clip(value: ColumnOrName, lower: Bound = None, upper: Bound = None) -> Column:
    """Clip a value to ``[lower, upper]``; a null bound is ignored."""
    value = as_column(value)
    return (
        F.when(value < F.lit(lower), lower)
        .when(value > F.lit(upper), upper)
        .otherwise(value)
    )


def elementwise_max(*values: ColumnOrName) -> Column:
    """Return the largest of the values, or null if any is null."""
    return F.when(all_not_null(*values), F.greatest(*values))


def round_half_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, then scale back."""
    scale = float(10**decimals)
    # Adding zero turns -0.0 into 0.0.
    return F.rint(as_column(value) * scale) / scale + 0.0


def whole_number(value: ColumnOrName) -> Column:
    """Truncate towards zero to a 64-bit integer, returning null on overflow."""
    value = as_column(value)
    # The cast alone would clamp 2**63 to the largest bigint instead of returning null.
    return F.when(value < float(2**63), value.try_cast("bigint"))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 when the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
