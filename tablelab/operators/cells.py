"""Unpivot columns to long format, so that one scan and one aggregation cover all of them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablelab.functions.columns import typed_literal, quoted


def columns_of_type(df: DataFrame, column_type: type[DataType]) -> list[str]:
    """Return the names of columns whose data type is an instance of ``column_type``, such as ``NumericType``."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, column_type)
    ]


@dataclass(frozen=True)
class UnpivotedCells:
    """Long-format data with one row per cell: its ``value`` and ``slot``, the index of its source column.

    Integers are much cheaper to hash, sort and shuffle than strings, so slots are mapped back to
    their ``names`` only after aggregation.
    """

    rows: DataFrame
    name_fields: Sequence[str]
    names: Sequence[Sequence[str]]

    @classmethod
    def of_columns(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        data_type: str = "double",
        keep: Sequence[str] = (),
    ) -> Self:
        """Unpivot ``columns``, identified by ``column_name``, and pass the ``keep`` columns through."""
        return cls(
            _unpivot(df, columns, data_type, keep=keep),
            ["column_name"],
            [[name] for name in columns],
        )

    @classmethod
    def of_tables(
        cls,
        tables: Mapping[str, DataFrame],
        column_type: type[DataType],
        data_type: str,
    ) -> Self:
        """Unpivot every column of ``column_type`` in ``tables``, identified by ``table_name`` and ``column_name``."""
        unpivoted_dfs, names = [], []
        for table_name, df in tables.items():
            columns = columns_of_type(df, column_type)
            unpivoted_dfs.append(
                _unpivot(df, columns, data_type, first_slot=len(names))
            )
            names += [[table_name, column] for column in columns]
        return cls(
            reduce(DataFrame.union, unpivoted_dfs), ["table_name", "column_name"], names
        )

    def padded(self) -> DataFrame:
        """Return the cells plus one null row per slot, so that columns of an empty table still form groups."""
        slots_df = self.rows.sparkSession.range(
            len(self.names), numPartitions=1
        ).selectExpr("int(id) AS slot")
        return self.rows.unionByName(slots_df, allowMissingColumns=True)

    def name(self, df: DataFrame) -> DataFrame:
        """Replace the ``slot`` column of ``df`` with the corresponding name columns, placed first."""
        fields_ddl = ", ".join(f"{field} string" for field in self.name_fields)
        entries = [dict(zip(self.name_fields, name)) for name in self.names]
        name_lookup = typed_literal(entries, f"array<struct<{fields_ddl}>>")
        other_cols = [quoted(column) for column in df.columns if column != "slot"]
        return df.withColumn("_name", F.get(name_lookup, "slot")).selectExpr(
            "_name.*", *other_cols
        )


def _unpivot(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    first_slot: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    unpivoted_df = df.selectExpr(
        *keep,
        f"posexplode(CAST(array({cast_exprs}) AS array<{data_type}>)) AS (slot, value)",
    )
    return (
        unpivoted_df.selectExpr(*keep, f"slot + {first_slot} AS slot", "value")
        if first_slot
        else unpivoted_df
    )
