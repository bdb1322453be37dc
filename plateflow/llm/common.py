"""Helpers shared by the text operators: lineage cuts, row numbers, batches by size."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.session import shared_dir
from plateflow.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A whole table. Python workers on this machine then also find this package wherever it was imported from."""
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if here not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [here, *paths]))
    return spark.read.parquet(table_path(tables_dir, table))


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no more than
    re-reading them, and values that depend on how rows were dealt to tasks
    never change between two uses.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, groups: list[str], order: list[str], into: str, blocks: int = 256) -> DataFrame:
    """Add ``into``: 0, 1, 2, ... without gaps within each group.

    A group's rows are spread over ``blocks`` by a hash of their ``order``
    columns and numbered block by block, so one group may hold most of the
    table without landing in one task. Only the counts per group and block
    are summed in sequence. ``groups`` must not be null; rows equal in every
    ``order`` column take any order among themselves.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    keys = [*groups, "_block"]
    before = (dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_block"))
                          - F.col("_rows"))
              .drop("_rows"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (dealt.withColumn("_place", place)
            .join(before, keys)
            .withColumn(into, (F.col("_before") + F.col("_place") - 1).cast("long"))
            .drop("_block", "_place", "_before"))


def with_text(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Each ``row`` with its ``text`` beside it. Taken from the row here, the text is sent to the worker only once."""
    for batch in batches:
        row = batch.column("row")
        yield pa.RecordBatch.from_arrays([row, row.field(text)], names=["row", "text"])


def slices(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs holding about ``most_bytes`` of text, one row at least.

    Workers live on between tasks, so memory that a batch no longer needs is
    given back to the system.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)
        pa.default_memory_pool().release_unused()
