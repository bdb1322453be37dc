"""Session helpers: a tuned builder and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on. AQE re-plans joins by their
# measured size, coalesces small shuffle partitions and splits skewed join
# partitions. Forcing the skew split matters here: most results join on a
# customer or courier key and then aggregate on that same key, and without
# the force AQE declines to split a hot key's partition because doing so
# needs one more (small, partially aggregated) shuffle before the aggregate.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
}

DEFAULT_CONF = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "plateflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    The master and the number of shuffle partitions stay as submitted unless
    they are given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime SQL settings to an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    return value or sc.getCheckpointDir() or None


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Jobs keep their result tables, streaming checkpoints and lineage cuts
    below it. On a cluster the setting must name shared storage; the library
    never invents a machine-local folder there. In local mode, when nothing
    is configured, a fresh folder is created and registered as the session's
    checkpoint folder so that later calls agree on it.
    """
    current = _configured_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs")
    folder = tempfile.mkdtemp(prefix="plateflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``job_dir(spark, "reports", "x")``."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts) if "://" not in base else "/".join([base, *parts])


def input_tag(tables_dir: str) -> str:
    """A short stable tag naming an input folder, for per-input state and sinks."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
