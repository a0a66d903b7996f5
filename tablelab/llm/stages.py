"""Run pipeline stages in sequence, materializing each output so that a failed run can resume."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

# A stage takes the Spark session, the previous stage's output and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply the stages to ``docs``, a file-backed DataFrame. Each stage reads the previous one's Parquet output.

    Outputs are written to ``work_dir``, or by default to a new subdirectory of the shared directory. A stage
    is skipped if ``work_dir`` has a completed output for the same stage name and input files, so use a new
    directory after changing a stage's code. Each attempt writes to its own subdirectory, and none is deleted.
    """
    outputs = OutputFolder(docs.sparkSession, work_dir)
    for name, stage in stages:
        prefix = f"{name}-{_files_digest(docs)}" if work_dir else name
        if work_dir and (completed := outputs.completed(f"{prefix}-*")):
            logger.info("Stage %s is taken from an earlier run.", name)
            docs = outputs.read(min(completed))
        else:
            docs = outputs.write(
                f"{prefix}-{uuid.uuid4().hex}", stage(outputs.spark, docs, data_dir)
            )
    return docs


def _files_digest(docs: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the non-empty input files without reading any data column."""
    metadata = docs.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
    return (
        docs.select(file_hash.alias("file"))
        .distinct()
        .agg(F.hex(F.zeroifnull(F.bit_xor("file"))))
        .first()[0]
    )
