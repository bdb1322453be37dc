"""Jobs that write repaired copies of the tables and say what they repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators.repair import (LOOKUP_KEYS, ORDER_REPAIRS, clean_rows, fill_deliveries,
                                        lookup_repair_log, one_row_per_key, repair_log)
from plateflow.sources.feed import parse_feed, valid_messages
from plateflow.sources.loading import write_table
from plateflow.sources.tables import read_table


def clean_order_tables(spark: SparkSession, tables_dir: str, namespace: str = "clean_orders",
                       location: str | None = None) -> DataFrame:
    """Write order items and deliveries with one empty marker and one list spacing; list every repair.

    The clean tables are ``customer_orders`` and ``runner_orders`` in
    ``namespace``. Each is overwritten as a whole, so a rerun leaves the same
    tables. Cleaning a clean table again repairs nothing.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in ORDER_REPAIRS}
    for name, rows in tables.items():
        write_table(clean_rows(name, rows), f"{namespace}.{name}", "overwrite", location)
    return repair_log(tables)


def repair_lookup_tables(spark: SparkSession, tables_dir: str, namespace: str = "clean_lookups",
                         location: str | None = None) -> DataFrame:
    """Write the menu, member, courier, pizza and topping tables with one row per key; list what was dropped.

    Each table in ``namespace`` is overwritten as a whole, so a rerun leaves
    the same tables. Repairing a repaired table again drops nothing.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in LOOKUP_KEYS}
    for name, rows in tables.items():
        write_table(one_row_per_key(name, rows), f"{namespace}.{name}", "overwrite", location)
    return lookup_repair_log(tables)


def fill_delivery_gaps(spark: SparkSession, tables_dir: str, table: str = "completed_deliveries.runner_orders",
                       location: str | None = None) -> DataFrame:
    """Write the deliveries completed from the courier app's last reports to ``table``; returns it.

    The table is overwritten as a whole, so a rerun leaves the same rows.
    """
    messages = valid_messages(parse_feed(read_table(spark, tables_dir, "delivery_feed")))
    return write_table(fill_deliveries(read_table(spark, tables_dir, "runner_orders"), messages), table, "overwrite", location)
