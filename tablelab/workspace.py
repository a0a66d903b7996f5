"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. The setting is required on a cluster, because
    one node's local disk is not visible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tablelab-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_java_class(spark: SparkSession, name: str) -> Any:
    """Look up a JVM class by its fully qualified name. Resolving it package by package would search every JAR at each step."""
    return getattr(spark._jvm, name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``. Paths without a scheme resolve to the cluster's default filesystem."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_aggregates(df: DataFrame, *aggregates: str) -> tuple[Any, ...]:
    """Return ``checkpoint(df)`` followed by the values of the numeric SQL ``aggregates``, computed in the same pass."""
    # Use named metrics rather than an Observation; see create_observation_session for the reason.
    observed_df = df.observe(
        name := uuid.uuid4().hex,
        *(F.expr(sql).alias(f"_{i}") for i, sql in enumerate(aggregates)),
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply(name)
    return checkpointed_df, *map(metrics.get, range(len(aggregates)))


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, by default at a ``new_temp_path``. Suits wide tables that many steps read only in part."""
    path = path or new_temp_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
