"""The output directory where a job writes its tables and fitted models."""

import json
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.workspace import run_concurrently, get_java_class, new_temp_path

# Name of a fitted model's metadata document. It is written last, so it also marks the model as complete.
MODEL = "model"

# Marks a completed write. Hadoop's _SUCCESS marker is not used because clusters may disable it.
COMMIT_MARKER = "_COMMITTED"

_METADATA_FILE = "_NOTE.json"


class OutputFolder:
    """Named outputs under one location. Writing to an existing name overwrites only that output.

    If no location is given, outputs go to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_temp_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: Callable[[], Any] | None = None,
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back. ``note`` is called after the write and its result saved as JSON metadata."""
        df.write.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        if note:
            self._create(name, _METADATA_FILE, json.dumps(note()))
        self._create(name, COMMIT_MARKER)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, using each keyword as the output name."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(build_and_write, name) for name in builders)
                ),
            )
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def note(self, name: str) -> Any:
        fs, path = self._file(name, _METADATA_FILE)
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, document: Any) -> None:
        """Write a small document, such as fitted statistics, as one line of JSON."""
        json_df = self.spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(document))
        )
        json_df.write.mode("overwrite").text(self.path(name))
        self._create(name, COMMIT_MARKER)

    def read_json(self, name: str) -> Any:
        return json.loads(self.spark.read.text(self.path(name)).first().value)

    def completed(self, pattern: str) -> list[str]:
        """Return the names of the committed outputs that match a glob pattern."""
        fs, marker_glob = self._file(pattern, COMMIT_MARKER)
        return [
            status.getPath().getParent().getName()
            for status in fs.globStatus(marker_glob) or []
        ]

    def _create(self, name: str, file_name: str, content: str = "") -> None:
        fs, path = self._file(name, file_name)
        with closing(fs.create(path)) as stream:
            stream.writeBytes(content)

    def _file(self, name: str, file_name: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` of a sidecar file in an output's directory."""
        path = get_java_class(self.spark, "org.apache.hadoop.fs.Path")(
            self.path(f"{name}/{file_name}")
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
