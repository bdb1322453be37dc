"""Bucketed copies of the order tables for shuffle-free order-level work.

Most delivery results reduce ``customer_orders`` and ``runner_orders`` to
one row per order and join the two on order_id. When both tables are
stored bucketed by order_id into the same number of buckets, Spark reads
each bucket as one partition already clustered by order_id: the per-order
aggregations and the join between them need no shuffle at all. On a
cluster this turns the largest shuffle of every delivery result into a
local, bucket-by-bucket merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.sources.loading import default_location, table_location
from plateflow.sources.tables import SCHEMAS, read_table

# Tables keyed by order id and bucketed on it.
ORDER_TABLES = ("customer_orders", "runner_orders")


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int,
                   location: str | None = None) -> DataFrame:
    """Overwrite catalog table ``table`` with ``df`` bucketed and sorted by ``key``."""
    spark = df.sparkSession
    quoted, path = table_location(spark, table, location)
    (df.write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(quoted))
    return spark.table(quoted)


def bucket_order_tables(spark: SparkSession, tables_dir: str, namespace: str = "orders_by_id",
                        buckets: int = 64, location: str | None = None) -> dict[str, DataFrame]:
    """Write bucketed copies of the order tables; return them by table name.

    Choose ``buckets`` so that one bucket of the larger table is a few
    hundred megabytes. Rerunning replaces both copies.
    """
    base = location or default_location(spark)
    return {name: write_bucketed(read_table(spark, tables_dir, name), f"{namespace}.{name}",
                                 "order_id", buckets, base)
            for name in ORDER_TABLES}


class CatalogTables:
    """The ``Tables`` interface over catalog tables, e.g. bucketed copies.

    Tables found in ``overrides`` (name to catalog table) are read from the
    catalog; the others from ``tables_dir``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict[str, str]):
        self.spark = spark
        self.tables_dir = tables_dir
        self.overrides = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name in self.overrides:
            return self.spark.table(self.overrides[name]).select(*SCHEMAS[name].fieldNames())
        return read_table(self.spark, self.tables_dir, name)
