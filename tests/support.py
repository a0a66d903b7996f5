"""Helpers to build small tables and to compare results."""

import io
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablelab.session import MAX_BROADCAST_BYTES, MAX_ROWS_PER_TASK
from tablelab.sources.schemas import SCHEMAS

# Low thresholds force small test tables to use the query plans intended for large datasets.
LARGE_DATA_CONF = {
    MAX_ROWS_PER_TASK: 5,
    MAX_BROADCAST_BYTES: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def arrow_schema(table: str) -> pa.Schema:
    column_defs = (column_def.split() for column_def in SCHEMAS[table].split(","))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype, *_ in column_defs])


def add_file(data_dir: Path, table: str, rows: Sequence[Mapping]) -> str:
    """Add a Parquet part file to a table's directory; columns missing from a row are written as null."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(table)), table_dir / file_name
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, tolerance: float = 1e-9
) -> None:
    """Assert that two results contain the same rows, ignoring row order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows of ``df`` match the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    dtypes = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, dtypes)
    ), f"{df.dtypes} is not {list(zip(expected.columns, dtypes))}"
    assert_same_rows(df, expected.fetchall())


def fit_reference_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize log loss plus half the squared L2 norm by gradient descent; return the weights, intercept last."""
    x = np.column_stack([features, np.ones(len(features))])
    preconditioner = np.linalg.inv(x.T @ x / 4 + np.eye(x.shape[1]))
    weights, step = np.zeros(x.shape[1]), 0
    while True:
        gradient = x.T @ ((1 + np.tanh(x @ weights / 2)) / 2 - labels) + weights
        if np.abs(gradient).max() < 1e-8:
            return weights
        step = 0.95 * step - preconditioner @ gradient
        weights += step


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by brute force, as the fraction of correctly ranked positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2
