"""SparkSession defaults and the two size thresholds used to select execution plans."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_ROWS_PER_TASK = "spark.tablelab.maxRowsPerTask"
MAX_BROADCAST_BYTES = "spark.tablelab.maxBroadcastBytes"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of compressed text takes seconds to process, too much to coalesce into one task while cores are idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every ID seen, so it would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each application uses a single session, and per-session class loaders slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName("tablelab").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same configuration for steps that use an ``Observation``.

    In Spark 4.1, a session that has used an ``Observation`` is no longer serializable, so MLlib models
    trained in it afterwards fail at prediction time. A separate session leaves the caller's unaffected.
    """
    observation_session = spark.newSession()
    for key, value in (
        spark.conf.getAll.items() - observation_session.conf.getAll.items()
    ):
        observation_session.conf.set(key, value)
    return observation_session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_rows_per_task(spark: SparkSession) -> int:
    """The largest group that one task may sort; larger groups are cut into ranges."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes; tables whose measured size exceeds it are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))
