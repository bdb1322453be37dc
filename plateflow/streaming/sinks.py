"""Results of streaming aggregates: one stored row per key.

In update mode a micro-batch carries the keys whose result changed, with
their new values. Each batch writes them to a folder of its own, named by its
id, which costs no more than the changes. If a job stops during a write, the
restarted stream runs the same batch again and replaces just that folder.

Once the stream has caught up, the changes are folded into the stored result,
which keeps the newest rows of every key, and their folders are removed. The
result says up to which batch it includes, so changes that a stopped job left
behind are folded in by the next run, and never twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.sources.stored import current, in_use, read_result, remove_folder, replace


def record_changes(batch: DataFrame, folder: str, batch_id: int) -> str:
    """Write a micro-batch's rows to its own folder below ``folder``; returns it."""
    path = f"{folder}/batch_id={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    return path


def newest_rows(keys: tuple[str, ...]) -> Callable[[DataFrame], DataFrame]:
    """Keeps each key's rows from the newest batch that changed it. Null keys are keys like any other."""
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return lambda rows: rows.withColumn("newest", newest).where(F.col("batch_id") == F.col("newest"))


def fold_changes(spark: SparkSession, base: str, schema: T.StructType,
                 newest: Callable[[DataFrame], DataFrame], written: list[str]) -> DataFrame:
    """Bring the result stored at ``base``/result up to date with the changes at ``base``/changes; returns it.

    ``newest`` picks the rows to keep from stored and changed ones, by their
    ``batch_id`` or otherwise. ``written`` are the change folders that this run
    has written itself; they are removed when the result includes them.
    """
    _, upto = in_use(spark, f"{base}/result")
    changes = (read_result(spark, f"{base}/changes",
                           T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
               .where(F.col("batch_id") > upto))
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is not None:
        known = current(spark, f"{base}/result", schema).withColumn("batch_id", F.lit(upto).cast("long"))
        replace(newest(known.unionByName(changes)).select(*schema.fieldNames()), f"{base}/result", last)
    for folder in written:
        remove_folder(spark, folder)
    return current(spark, f"{base}/result", schema)
