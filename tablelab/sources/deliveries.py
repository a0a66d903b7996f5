"""Ingest a table that arrives in separate deliveries, rejecting any delivery that contains an invalid file."""

from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelab.sources.footers import ParquetFiles
from tablelab.workspace import checkpoint, qualify_path

LOADED, REJECTED = "loaded", "rejected"

# Spark treats paths as glob patterns, so these metacharacters must be escaped.
_GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


class Deliveries:
    """The deliveries in ``inbox_dir``, each a directory of Parquet files named NAME or ``delivery=NAME``.

    ``files`` is the ``ParquetFiles.report`` with an added ``delivery`` column. ``verdicts`` has one row per
    delivery with its ``status``, the sorted ``faulty_columns`` across its files, and the total ``n_rows``.
    """

    def __init__(self, spark: SparkSession, inbox_dir: str, schema: StructType):
        self._schema = schema
        self._depth = len(PurePosixPath(qualify_path(spark, inbox_dir)).parts)
        report = ParquetFiles(
            spark, inbox_dir.translate(_GLOB_ESCAPES), schema, recursive=True
        ).report()
        self.files = report.select(self.delivery_of("file"), "*")
        invalid_col_exprs = (
            F.max(F.when(F.array_contains("faulty_columns", name), name))
            for name in sorted(schema.names)
        )
        invalid_cols = F.array_compact(F.array(*invalid_col_exprs))
        agg_exprs = (
            F.when(F.size(invalid_cols) > 0, REJECTED).otherwise(LOADED),
            invalid_cols,
            F.sum("n_rows"),
        )
        statuses = self.files.groupBy("delivery").agg(*agg_exprs)
        self.verdicts = checkpoint(
            statuses.toDF("delivery", "status", "faulty_columns", "n_rows")
        )

    def delivery_of(self, file_col: str) -> Column:
        """Extract the ``delivery`` name from a column of file URIs."""
        dir_name = F.url_decode(
            F.replace(F.split(file_col, "/+")[self._depth], F.lit("+"), F.lit("%2B"))
        )
        return F.regexp_replace(dir_name, "^delivery=", "").alias("delivery")

    def faulty_files(self) -> DataFrame:
        return self.files.filter("size(faulty_columns) > 0").drop("readable")

    def loaded_rows(self) -> DataFrame:
        """Read the declared columns of the valid deliveries, adding each row's source ``file``.

        File paths are passed explicitly so that files arriving after validation are not read.
        """
        valid_files = self.files.join(
            self.verdicts.filter(F.col("status") == LOADED), "delivery", "semi"
        )
        paths = [
            unquote(file_uri).translate(_GLOB_ESCAPES)
            for (file_uri,) in valid_files.select("file").collect()
        ]
        df = valid_files.sparkSession.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.select("*", F.col("_metadata.file_path").alias("file"))
