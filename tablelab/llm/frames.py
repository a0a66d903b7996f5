"""Helpers for DataFrames with arbitrary schemas and potentially skewed join keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName
from tablelab.operators.relational import fits_broadcast
from tablelab.session import shuffle_partitions


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields as top-level columns."""
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, ColumnOrName],
    salt_by: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Left join ``lookup_df``, adding the matching row as the struct ``output_col``, or null if there is no match.

    ``lookup_df`` must be materialized and have one row per key. ``join_keys`` maps its key columns to
    expressions over ``df``; the join is null-safe. If ``lookup_df`` is too large to broadcast, the join key
    is salted with a hash of ``salt_by``, which spreads skewed keys across all tasks. Each lookup row is
    replicated only for the salt values that occur with its key in ``df``.
    """
    key_col, salt_col, salted_key_col = (
        unique_column_name(df, base_name) for base_name in ("key", "salt", "wanted")
    )
    left_key = F.named_struct(
        *(arg for column, expr in join_keys.items() for arg in (F.lit(column), expr))
    )
    value_struct = F.struct(
        *(column for column in lookup_df.columns if column not in join_keys)
    )
    entries_df = lookup_df.select(
        F.struct(*join_keys).alias(key_col), value_struct.alias(output_col)
    )
    if fits_broadcast(lookup_df):
        return df.join(
            F.broadcast(entries_df), left_key == F.col(key_col), "left"
        ).drop(key_col)
    left_salt = F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(df.sparkSession)))
    salted_key = [left_key.alias(key_col), left_salt.alias(salt_col)]
    replicated_df = (
        df.select(*salted_key)
        .distinct()
        .join(entries_df, key_col)
        .select(F.struct(key_col, salt_col).alias(salted_key_col), output_col)
    )
    return df.join(
        replicated_df, F.struct(*salted_key) == F.col(salted_key_col), "left"
    ).drop(salted_key_col)
