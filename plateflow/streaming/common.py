"""Stream sources, run helpers and sink locations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plateflow.session import input_tag, job_dir
from plateflow.sources.tables import SCHEMAS, table_path


# Version of the checkpoint and sink layout. Changing a stateful query's
# shape needs a fresh checkpoint, so a layout change bumps this number.
STATE_LAYOUT = 7


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name``: new files are new rows, in arrival order.

    A table is normally a folder of Parquet files. A table stored as one
    file is streamed from its parent folder, filtered to that file's name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Checkpoint and sink folder of one streaming job over one input folder.

    The input folder is part of the name, so the same job over other
    tables never resumes from, or adds to, this one's progress.
    """
    return job_dir(spark, "streams", job, f"v{STATE_LAYOUT}", input_tag(tables_dir))


# Streaming state lives in RocksDB: off the JVM heap, on executor-local disk,
# with changelog checkpoints so each micro-batch uploads only what changed.
# A query keeps the provider recorded in its checkpoint when it restarts.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process every row available now, in as many micro-batches as needed, then stop."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        for key, value in STREAM_SETTINGS.items():
            spark.conf.set(key, value)
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the stream hasn't caught up after {timeout_s} s; run it again to go on")
    error = query.exception()
    if error is not None:
        raise error
