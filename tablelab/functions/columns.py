"""Helpers for column references, literals and lookups in literal arrays and maps."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are safe in SQL and ``select``."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single ``data_type`` literal, avoiding ``F.lit``'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_lookup(values: Sequence[Any], index: ColumnOrName) -> Column:
    """Return the element of ``values`` at the zero-based ``index``, or null if out of bounds."""
    return F.get(F.lit(list(values)), index)


def map_values(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up each value in ``mapping``; unmapped values become null."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), value
    )


def replace_values(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Replace values that exactly match a key of ``mapping``; unmapped values are unchanged."""
    return F.coalesce(map_values(value, mapping), value)


def conditional_update(value: Column, *rules: tuple[Column, Any]) -> Column:
    """Apply each ``(condition, replacement)`` rule to ``value`` in order; a null condition is treated as false."""
    for condition, replacement in rules:
        value = F.when(condition, replacement).otherwise(value)
    return value


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true when none of the values is null."""
    condition = F.isnotnull(values[0])
    for value in values[1:]:
        condition &= F.isnotnull(value)
    return condition
