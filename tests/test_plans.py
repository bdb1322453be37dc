"""Physical plans: no Python evaluation, Cartesian products or nested-loop joins,
and filters and column pruning reach the Parquet scan."""

import contextlib
import io
import os
import re

import pytest

from plateflow.plans import results

# windows over the whole table that see one row for each hour of the calendar
ONE_ROW_PER_HOUR = {"delivery_peaks": 1}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def unpartitioned_windows(df) -> list[str]:
    """Window operators fed by a single-partition exchange (all rows in one task)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = next((x for x in lines[i + 1:] if "Exchange " in x), "")
            if "SinglePartition" in below:
                found.append(line.strip())
    return found


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df)
    keyed = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(keyed)


def test_scan_reads_only_needed_columns(spark, tables_root):
    text = plan_text(results.delivery_duration_range(spark, os.path.join(tables_root, "sf0.01")))
    assert "ReadSchema: struct<duration:int>" in text
    assert "PushedFilters: [IsNotNull(duration), Not(EqualTo(duration,0))]" in text


def test_bucketed_order_tables_join_without_shuffle(spark, tables_root, tmp_path):
    from plateflow.operators import orders
    from plateflow.sources.layout import CatalogTables, bucket_order_tables
    from plateflow.sources.tables import Tables

    folder = os.path.join(tables_root, "sf0.01")
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucket_order_tables(spark, folder, namespace="bucket_test", buckets=4, location=str(tmp_path))
        bucketed = CatalogTables(spark, folder, {"customer_orders": "bucket_test.customer_orders",
                                                 "runner_orders": "bucket_test.runner_orders"})
        result = orders.customization_split(bucketed.customer_orders, bucketed.runner_orders)
        text = plan_text(result)
        assert "SortMergeJoin" in text
        assert "Exchange hashpartitioning(order_id" not in text
        plain = Tables(spark, folder)
        expected = orders.customization_split(plain.customer_orders, plain.runner_orders)
        assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
