"""Validate each Parquet file of a table against its declared schema, reading only the footers.

Spark reads a missing column as nulls, so one incomplete export would silently change totals.
Footers of large tables are read on the executors. The driver reads them through Hadoop when there
are too few files to justify a Spark job, or when PyArrow cannot access the storage.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from copy import copy
from functools import cache, partial
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelab.sources.outputs import OutputFolder
from tablelab.workspace import checkpoint, checkpoint_with_aggregates, get_java_class

REPORT_SCHEMA = "file string, n_rows bigint, faulty_columns array<string>, problem string, readable boolean"

# Matches the threshold above which Spark launches a job to list files.
MAX_DRIVER_FILES = 32
VALIDATED_FILES = "checked_files"

_FILES_PER_TASK = 500
_MAX_CONCURRENT_READS = 8
_MAX_FILES_IN_ERROR = 5
_PARQUET_MAGIC = b"PAR1"

# Arrow type names mapped to their Spark equivalents, where the names differ.
_ARROW_TO_SPARK_TYPES = {
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "large_string": "string",
    "string_view": "string",
    "date32[day]": "date",
    "timestamp[ms]": "timestamp_ntz",
    "timestamp[us]": "timestamp_ntz",
}
# For each declared type, the name prefixes of the stored types that Spark's reader can convert to it.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp_ntz": ("date", "timestamp"),
}

# Takes a file URI and returns the footer bytes.
FooterReader = Callable[[str], bytes]
# Takes a file URI and its footer bytes and returns a validation report row.
FooterValidator = Callable[[str, bytes], dict[str, Any]]


class SchemaMismatch(ValueError):
    """Raised when a file is missing a declared column or stores it with an incompatible type."""


class ParquetFiles:
    """A snapshot of the files under ``path``, with ``rows`` reading them using the declared ``schema``.

    Subdirectories are treated as ``column=value`` partitions unless ``recursive`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        recursive: bool = False,
    ):
        declared_types = {field.name: field.dataType.simpleString() for field in schema}
        table_folder = None if recursive else PurePosixPath(path).name
        self.spark = spark
        self._judge = partial(
            _judge, declared=declared_types, table_folder=table_folder
        )
        self.rows = spark.read.schema(schema).parquet(
            path, recursiveFileLookup=recursive
        )
        # Join the URIs in the JVM, since PySpark's inputFiles() makes one Py4J call per file.
        joined_uris = get_java_class(spark, "org.apache.hadoop.util.StringUtils").join(
            "  ", self.rows._jdf.inputFiles()
        )
        self.addresses = sorted(joined_uris.split())

    def report(self) -> DataFrame:
        """Return one row per ``file`` with ``n_rows``, missing or mistyped ``faulty_columns``, and the ``problem``.

        A file is ``readable`` if Spark can convert all its faulty columns. A non-Parquet file is treated
        as having no rows and no columns. Extra columns and column order are ignored.
        """
        if self._suits_executors():
            return checkpoint(self._inspect_on_executors())
        return self.spark.createDataFrame(
            pa.Table.from_pylist(self._inspect_here(), _arrow_report_schema())
        )

    def require_readable(self) -> DataFrame:
        """Return ``rows``, or raise ``SchemaMismatch`` listing the first few files that are not ``readable``."""
        if self._suits_executors():
            unreadable, count = checkpoint_with_aggregates(
                self._inspect_on_executors().where("NOT readable"), "count(*)"
            )
            examples = (
                unreadable.orderBy("file").take(_MAX_FILES_IN_ERROR) if count else []
            )
        else:
            unreadable = [
                result for result in self._inspect_here() if not result["readable"]
            ]
            examples, count = unreadable[:_MAX_FILES_IN_ERROR], len(unreadable)
        if count:
            details = " ".join(
                f"{unquote(result['file'])} {result['problem']}." for result in examples
            )
            raise SchemaMismatch(
                f"{count} of {len(self.addresses)} files cannot be read as declared: {details}"
            )
        return self.rows

    def require_new_readable(self, output: OutputFolder) -> DataFrame:
        """Run ``require_readable`` incrementally on an append-only table, reading each footer once.

        Validated files are recorded in ``output``, in one manifest per declared schema. If the manifest is
        missing or incomplete, all files are revalidated. Tables with few files are always revalidated,
        which is faster than using the manifest.
        """
        if len(self.addresses) <= MAX_DRIVER_FILES:
            return self.require_readable()
        manifest_name = f"{VALIDATED_FILES}/{zlib.crc32(self.rows.schema.simpleString().encode()):08x}"
        new_files = copy(self)
        if output.completed(manifest_name):
            unvalidated = self._listed().join(
                output.read(manifest_name), "file", "anti"
            )
            new_files.addresses = sorted(unvalidated.toArrow()["file"].to_pylist())
        if new_files.addresses:
            new_files.require_readable()
            output.write(manifest_name, self._listed())
        return self.rows

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each file, keyed by URI."""
        results = (
            self._inspect_on_executors().collect()
            if self._suits_executors()
            else self._inspect_here()
        )
        return {result["file"]: result["n_rows"] for result in results}

    def _suits_executors(self) -> bool:
        if len(self.addresses) <= MAX_DRIVER_FILES:
            return False
        try:
            _make_arrow_reader()(self.addresses[0])
        except (OSError, pa.ArrowException):
            return False
        return True

    def _listed(self) -> DataFrame:
        return self.spark.createDataFrame(pa.table({"file": self.addresses}))

    def _inspect_here(self) -> list[dict[str, Any]]:
        return _validate_files(
            self.addresses, _make_hadoop_reader(self.spark), self._judge
        )

    def _inspect_on_executors(self) -> DataFrame:
        num_partitions = max(math.ceil(len(self.addresses) / _FILES_PER_TASK), 2)
        files = self._listed().repartition(num_partitions, "file")
        return files.mapInArrow(
            partial(
                _validate_file_batches, judge=self._judge, report=_arrow_report_schema()
            ),
            REPORT_SCHEMA,
        )


def _arrow_report_schema() -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))


def _validate_file_batches(
    batches: Iterator[pa.RecordBatch], judge: FooterValidator, report: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            _validate_files(batch["file"].to_pylist(), _make_arrow_reader(), judge),
            report,
        )


def _validate_files(
    addresses: Sequence[str], read_footer: FooterReader, judge: FooterValidator
) -> list[dict[str, Any]]:
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        map_fn = pool.map if len(addresses) > _MAX_CONCURRENT_READS else map
        return list(
            map_fn(lambda address: judge(address, read_footer(address)), addresses)
        )


def _judge(
    address: str, footer: bytes, declared: Mapping[str, str], table_folder: str | None
) -> dict[str, Any]:
    try:
        metadata = pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer))
    except (OSError, pa.ArrowInvalid):
        return dict(
            file=address,
            n_rows=0,
            faulty_columns=sorted(declared),
            problem="is not Parquet",
            readable=False,
        )
    stored_types = {
        field.name: _to_spark_type_name(field.type)
        for field in metadata.schema.to_arrow_schema()
    }
    partition_path = (
        unquote(address).rpartition(f"/{table_folder}")[2] if table_folder else ""
    )
    stored_types |= {
        name: dtype for name, dtype in declared.items() if f"/{name}=" in partition_path
    }
    missing_cols = [name for name in declared if name not in stored_types]
    type_mismatches = {
        name: stored_types[name]
        for name, dtype in declared.items()
        if stored_types.get(name, dtype) != dtype
    }
    problems = [f"lacks the columns {', '.join(missing_cols)}"] if missing_cols else []
    problems += [
        f"holds {name} as {dtype} instead of {declared[name]}"
        for name, dtype in type_mismatches.items()
    ]
    convertible = (
        dtype.startswith(("null", *_COMPATIBLE_TYPES.get(declared[name], ())))
        for name, dtype in type_mismatches.items()
    )
    return dict(
        file=address,
        n_rows=metadata.num_rows,
        faulty_columns=sorted([*missing_cols, *type_mismatches]),
        problem=" and ".join(problems) or None,
        readable=all(convertible) and not missing_cols,
    )


def _to_spark_type_name(arrow_type: pa.DataType) -> str:
    name = str(
        arrow_type.value_type if pa.types.is_dictionary(arrow_type) else arrow_type
    )
    return _ARROW_TO_SPARK_TYPES.get(name, name)


def _read_footer(read_at: Callable[[int, int], bytes], file_size: int) -> bytes:
    """Read the footer with its trailing 4-byte length and magic bytes, or return empty bytes for a non-Parquet file."""
    trailer = read_at(min(file_size, 8), max(file_size - 8, 0))
    length = int.from_bytes(trailer[:4], "little") + 8
    return (
        read_at(length, file_size - length)
        if trailer[4:] == _PARQUET_MAGIC and length <= file_size
        else b""
    )


def _make_hadoop_reader(spark: SparkSession) -> FooterReader:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read(address: str) -> bytes:
        path = get_java_class(spark, "org.apache.hadoop.fs.Path")(
            get_java_class(spark, "java.net.URI")(address)
        )
        fs = path.getFileSystem(hadoop_conf)
        with closing(fs.open(path)) as stream:

            def read_at(length: int, offset: int) -> bytes:
                stream.seek(offset)
                return bytes(stream.readNBytes(length))

            return _read_footer(read_at, fs.getFileStatus(path).getLen())

    return read


def _make_arrow_reader() -> FooterReader:
    resolve_filesystem = cache(FileSystem.from_uri)

    def read(address: str) -> bytes:
        parent_uri, _, file_name = address.replace("s3a://", "s3://", 1).rpartition("/")
        fs, dir_path = resolve_filesystem(parent_uri)
        with fs.open_input_file(f"{dir_path}/{unquote(file_name)}") as stream:
            return _read_footer(stream.read_at, stream.size())

    return read
