"""Batch and streaming readers for the declared tables.

Table NAME is stored as ``NAME.parquet`` in the data directory, either a single file or a directory of
files. Every read first validates each file against the declared schema, so that no job publishes results
from a bad export. NaN is converted to null on read, so the rest of the library only has to handle nulls.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablelab.functions.numbers import nan_to_null
from tablelab.sources.footers import ParquetFiles, SchemaMismatch
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.schemas import SCHEMAS

# Sentinels that never occur in real data. Spark's reader fills a column with its default if a file's footer lacks it.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775701L",
    "double": "-1.79769313486231E308D",
    "string": "'absent column 7c1e5b0a94d3'",
    "date": "DATE '-9999-03-07'",
    "timestamp_ntz": "TIMESTAMP_NTZ '-9999-03-07 00:00:00'",
}
_MISSING_COLUMN_MESSAGE = "The arriving file %s lacks the column %s."


def get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate every file of a table and read it as stored, preserving NaN values."""
    return _list_table_files(spark, data_dir, name).require_readable()


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: str | None = None
) -> DataFrame:
    """Read a table with its declared schema.

    Converting NaN to null blocks predicate pushdown for later filters on that column. ``where`` is pushed
    down to the scan, so it must not rely on matching missing doubles (e.g. with ``IS NULL``).
    """
    raw_df = read_raw_table(spark, data_dir, name)
    schema = get_declared_schema(name)
    return (
        _replace_nan_with_null(raw_df.filter(where), schema).filter(where)
        if where
        else _replace_nan_with_null(raw_df, schema)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    output: OutputFolder | None = None,
) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest files first.

    Existing files are validated up front, except those that passed in an earlier run with the same
    ``output``. In each micro-batch, tasks also check the files they read for the columns that the
    stream uses, so an invalid file that arrives later fails its batch.
    """
    files = _list_table_files(spark, data_dir, name)
    schema = get_declared_schema(name)
    if output:
        files.require_new_readable(output)
    else:
        files.require_readable()
    fields_with_defaults = [
        StructField(
            field.name,
            field.dataType,
            True,
            {"EXISTS_DEFAULT": _get_missing_sentinel(field)},
        )
        for field in schema
    ]
    reader = spark.readStream.schema(StructType(fields_with_defaults))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a plain path to a single file but accepts a glob that matches it.
    return _replace_nan_with_null(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}").select(
            *map(_require_column, schema)
        ),
        schema,
    )


def extract_schema_mismatch(error: Exception) -> SchemaMismatch | None:
    """Return a ``SchemaMismatch`` if a ``stream_table`` stream failed on a missing column, otherwise ``None``."""
    match = re.search(_MISSING_COLUMN_MESSAGE % (r"\w+:\S+", r"\w+"), str(error))
    return match and SchemaMismatch(match[0])


def _list_table_files(spark: SparkSession, data_dir: str, name: str) -> ParquetFiles:
    return ParquetFiles(spark, f"{data_dir}/{name}.parquet", get_declared_schema(name))


def _get_missing_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _require_column(field: StructField) -> Column:
    error_expr = f"raise_error(printf('{_MISSING_COLUMN_MESSAGE}', _metadata.file_path, '{field.name}'))"
    return F.expr(
        f"if({field.name} = {_get_missing_sentinel(field)}, {error_expr}, {field.name}) AS {field.name}"
    )


def _replace_nan_with_null(df: DataFrame, schema: StructType) -> DataFrame:
    nullable_double_cols = [
        field.name
        for field in schema
        if field.nullable and field.dataType == DoubleType()
    ]
    return df.withColumns({name: nan_to_null(name) for name in nullable_double_cols})
