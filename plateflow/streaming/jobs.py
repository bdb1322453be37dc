"""Streaming results: running totals, ledgers, per-order state and daily summaries.

Each ``*_stream`` function turns streaming inputs into a streaming result;
each job function ``name(spark, tables_dir)`` runs it over the tables in
``tables_dir`` until it has caught up, then returns the current result
table. Running a job again resumes from its checkpoint: rows already
processed are neither lost nor counted twice.

Sinks: aggregates run in update output mode and record the keys each
micro-batch changed, and so does the feed state; once caught up, the changes
are folded into a stored result with one row per key (``streaming.sinks``).
Append-only results use the exactly-once Parquet file sink. Replaying a batch
id rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.functions.columns import micros_to_minutes, elapsed_micros
from plateflow.operators.common import priced_sales
from plateflow.operators.orders import summarize_days
from plateflow.sources.feed import (
    MESSAGE_SCHEMA, latest_per_order, parse_feed, rejected_messages, valid_messages)
from plateflow.sources.stored import read_result, replace
from plateflow.sources.tables import read_table
from plateflow.streaming.common import run_until_caught_up, stream_dir, stream_table
from plateflow.streaming.sinks import fold_changes, newest_rows, record_changes


def _run_keyed(result: DataFrame, base: str, schema: T.StructType, keys: tuple[str, ...],
               max_wait_s: float | None) -> DataFrame:
    """Run an aggregate in update mode, keep its result stored by key, and return the current rows."""
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(record_changes(batch, f"{base}/changes", batch_id))

    run_until_caught_up(result.writeStream.outputMode("update").foreachBatch(write), f"{base}/checkpoint", max_wait_s)
    return fold_changes(result.sparkSession, base, schema, newest_rows(keys), written)


# running totals (update mode: the state store holds one row per key)


def customer_spend_stream(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Per customer, the running sum of menu prices of arriving sales."""
    return (priced_sales(sales, menu)
            .groupBy("customer_id")
            .agg(F.sum("price").cast("long").alias("total_spent")))


def stream_customer_spend(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                          max_wait_s: float | None = None) -> DataFrame:
    """Running spend per customer over the sales stream; final rows equal customer_spend."""
    base = stream_dir(spark, "customer_spend", tables_dir)
    sales = stream_table(spark, tables_dir, "dish_sales", max_files_per_trigger)
    result = customer_spend_stream(sales, read_table(spark, tables_dir, "menu"))
    schema = T.StructType([T.StructField("customer_id", T.StringType()),
                           T.StructField("total_spent", T.LongType())])
    return _run_keyed(result, base, schema, ("customer_id",), max_wait_s)


def items_by_hour_stream(items: DataFrame) -> DataFrame:
    """Pizzas per hour of the day over arriving order items; late rows still count."""
    return (items.groupBy(F.hour("order_time").cast("long").alias("hour"))
            .agg(F.count("order_id").alias("pizza_total")))


def stream_items_by_hour(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                         max_wait_s: float | None = None) -> DataFrame:
    """Hourly pizza counts kept current; final rows equal items_by_hour."""
    base = stream_dir(spark, "items_by_hour", tables_dir)
    items = stream_table(spark, tables_dir, "customer_orders", max_files_per_trigger)
    schema = T.StructType([T.StructField("hour", T.LongType()), T.StructField("pizza_total", T.LongType())])
    return _run_keyed(items_by_hour_stream(items), base, schema, ("hour",), max_wait_s)


def runner_success_stream(deliveries: DataFrame) -> DataFrame:
    """Per courier: rows seen, rows with a non-zero duration, and the percentage."""
    ok = F.col("duration").isNotNull() & (F.col("duration") != 0)
    return (deliveries.groupBy("runner_id")
            .agg(F.count_if(ok).alias("ok"), F.count("runner_id").alias("rows"))
            .select("runner_id",
                    F.try_divide((F.col("ok") * 100).cast("double"), F.col("rows").cast("double"))
                    .alias("percentage")))


def stream_runner_success(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                          max_wait_s: float | None = None) -> DataFrame:
    """Courier success percentages kept current; final rows equal delivery_success_rate."""
    base = stream_dir(spark, "runner_success", tables_dir)
    deliveries = stream_table(spark, tables_dir, "runner_orders", max_files_per_trigger)
    schema = T.StructType([T.StructField("runner_id", T.LongType()),
                           T.StructField("percentage", T.DoubleType())])
    return _run_keyed(runner_success_stream(deliveries), base, schema, ("runner_id",), max_wait_s)


# append-only ledger (exactly-once file sink)


def membership_ledger_stream(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Ledger rows for arriving sales: stream-static joins with menu and members."""
    member = F.when(F.col("join_date") <= F.col("order_date"), F.lit("Y")).otherwise(F.lit("N"))
    return (priced_sales(sales, menu)
            .join(members, "customer_id", "left")
            .select("customer_id", "order_date", "product_name", "price", member.alias("member")))


LEDGER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("order_date", T.DateType()),
    T.StructField("product_name", T.StringType()), T.StructField("price", T.IntegerType()),
    T.StructField("member", T.StringType())])


def stream_membership_ledger(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                             max_wait_s: float | None = None) -> DataFrame:
    """Ledger rows appended as sales arrive; the sink holds each row exactly once."""
    base = stream_dir(spark, "membership_ledger", tables_dir)
    sales = stream_table(spark, tables_dir, "dish_sales", max_files_per_trigger)
    ledger = membership_ledger_stream(sales, read_table(spark, tables_dir, "menu"),
                                      read_table(spark, tables_dir, "members"))
    writer = ledger.writeStream.outputMode("append").format("parquet").option("path", f"{base}/ledger")
    run_until_caught_up(writer, f"{base}/checkpoint", max_wait_s)
    return read_result(spark, f"{base}/ledger", LEDGER_SCHEMA)


# order-to-pickup lag from two streams


def pickup_lag_stream(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each uncancelled delivery with its order's earliest time, item rows and lag.

    Both streams are tagged and unioned, then aggregated per order: the
    earliest order time, the item row count, and the set of distinct
    (runner, pickup) deliveries. Either side may arrive first or late; the
    per-order state keeps every match until the other side shows up.
    """
    no_ts = F.lit(None).cast("timestamp_ntz")
    item_rows = items.select("order_id", "order_time", F.lit(1).alias("is_item"),
                             F.lit(None).cast("long").alias("runner_id"), no_ts.alias("pickup_time"))
    trip_rows = (deliveries.where(F.col("cancellation").isNull())
                 .select("order_id", no_ts.alias("order_time"), F.lit(0).alias("is_item"),
                         "runner_id", "pickup_time"))
    per_order = (item_rows.unionByName(trip_rows)
                 .where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.min("order_time").alias("order_time"),
                      F.sum("is_item").cast("long").alias("item_count"),
                      F.collect_set(F.when(F.col("is_item") == 0, F.struct("runner_id", "pickup_time")))
                      .alias("trips")))
    return (per_order.where(F.col("item_count") > 0)
            .select("order_id", "order_time", "item_count", F.explode("trips").alias("trip"))
            .select("order_id", "trip.runner_id", "trip.pickup_time", "order_time", "item_count",
                    micros_to_minutes(elapsed_micros("order_time", "trip.pickup_time")).alias("lag_minutes")))


PICKUP_LAG_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("runner_id", T.LongType()),
    T.StructField("pickup_time", T.TimestampNTZType()), T.StructField("order_time", T.TimestampNTZType()),
    T.StructField("item_count", T.LongType()), T.StructField("lag_minutes", T.DoubleType())])


def stream_pickup_lag(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                      max_wait_s: float | None = None) -> DataFrame:
    """Order-to-pickup lag of every matched delivery, from the item and delivery streams."""
    base = stream_dir(spark, "pickup_lag", tables_dir)
    items = stream_table(spark, tables_dir, "customer_orders", max_files_per_trigger)
    deliveries = stream_table(spark, tables_dir, "runner_orders", max_files_per_trigger)
    return _run_keyed(pickup_lag_stream(items, deliveries), base, PICKUP_LAG_SCHEMA, ("order_id",), max_wait_s)


# event-time windows with a lateness allowance


def _instant(local: str) -> F.Column:
    """A local time as the instant that shows it in UTC, so that the session's time zone doesn't matter."""
    return F.concat(F.col(local).cast("string"), F.lit("Z")).cast("timestamp")


def _local(instant: str) -> F.Column:
    """The local time that :func:`_instant` was made from, to the second."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({instant}))")


def hourly_orders_stream(items: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Distinct orders per one-hour event-time window, closed after ``lateness``.

    An order counts once in each window its item rows fall into.

    The watermark trails the latest order time seen by ``lateness``. Rows
    within the allowance are always counted; a window is emitted once, when
    the watermark passes its end, and rows for a window already behind the
    watermark are dropped. With chained stateful steps Spark judges arriving
    rows against the watermark of the previous micro-batch, so a row can be
    dropped one micro-batch after the watermark first passes it.
    """
    events = (items.where(F.col("order_id").isNotNull() & F.col("order_time").isNotNull())
              .select("order_id", _instant("order_time").alias("event_time"))
              .withWatermark("event_time", lateness)
              .withColumn("hour", F.floor(F.unix_seconds("event_time") / 3600))
              .dropDuplicatesWithinWatermark(["order_id", "hour"]))
    return (events.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(_local("w.start").alias("window_start"), _local("w.end").alias("window_end"), "orders"))


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("orders", T.LongType())])


def stream_hourly_orders_watermarked(spark: SparkSession, tables_dir: str, lateness: str = "2 hours",
                                     max_files_per_trigger: int | None = None,
                                     max_wait_s: float | None = None) -> DataFrame:
    """Closed hourly order windows appended to a file sink; late rows beyond the allowance drop."""
    base = stream_dir(spark, "hourly_orders", tables_dir)
    items = stream_table(spark, tables_dir, "customer_orders", max_files_per_trigger)
    writer = (hourly_orders_stream(items, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", f"{base}/windows"))
    run_until_caught_up(writer, f"{base}/checkpoint", max_wait_s)
    return read_result(spark, f"{base}/windows", HOURLY_SCHEMA)


# upserts from foreachBatch


def stream_delivery_state(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                          max_wait_s: float | None = None) -> DataFrame:
    """Parse arriving courier messages, quarantine bad ones, upsert the rest per order.

    Each micro-batch writes its malformed messages and the latest valid
    message of each order to folders of its own; replaying the batch writes
    the same rows there. The stored state has one row per order, its latest
    message over all batches, so late and resent messages change nothing.
    """
    base = stream_dir(spark, "delivery_state", tables_dir)
    feed = stream_table(spark, tables_dir, "delivery_feed", max_files_per_trigger)
    written = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch)
        record_changes(rejected_messages(parsed), f"{base}/quarantine", batch_id)
        written.append(record_changes(latest_per_order(valid_messages(parsed)), f"{base}/changes", batch_id))

    run_until_caught_up(feed.writeStream.foreachBatch(upsert), f"{base}/checkpoint", max_wait_s)
    return fold_changes(spark, base, MESSAGE_SCHEMA, latest_per_order, written)


def order_days_stream(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order and day its item rows, and per order, with a null day, whether it was delivered and cancelled."""
    item_rows = (items.where(F.col("order_id").isNotNull() & F.col("order_time").isNotNull())
                 .select("order_id", F.to_date("order_time").alias("day"), F.lit(None).cast("boolean").alias("cancelled")))
    trip_rows = (deliveries.where(F.col("order_id").isNotNull())
                 .select("order_id", F.lit(None).cast("date").alias("day"), F.col("cancellation").isNotNull().alias("cancelled")))
    return (item_rows.unionByName(trip_rows).groupBy("order_id", "day")
            .agg(F.count_if(F.col("cancelled").isNull()).alias("n_items"),
                 (F.count_if(~F.col("cancelled")) > 0).alias("has_delivered"),
                 (F.count_if("cancelled") > 0).alias("has_cancelled")))


ORDER_DAYS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("n_items", T.LongType()),
    T.StructField("has_delivered", T.BooleanType()), T.StructField("has_cancelled", T.BooleanType())])


def incremental_daily_order_summary(spark: SparkSession, tables_dir: str,
                                    max_files_per_trigger: int | None = None,
                                    max_wait_s: float | None = None) -> DataFrame:
    """Keep the daily order summary current as item and delivery rows land.

    A micro-batch works on its own rows and the state of the orders they
    belong to; it reads nothing that landed before. Once caught up, the orders
    that changed are folded into a stored row per order and day, and the days
    are summed from those. So late rows correct earlier days. The summary is
    stored as a whole; readers see the old one or the new one.
    """
    base = stream_dir(spark, "daily_order_summary", tables_dir)
    items, deliveries = (stream_table(spark, tables_dir, name, max_files_per_trigger)
                         for name in ("customer_orders", "runner_orders"))
    known = _run_keyed(order_days_stream(items, deliveries), base, ORDER_DAYS_SCHEMA, ("order_id", "day"), max_wait_s)
    has_day = F.col("day").isNotNull()
    summary = summarize_days(known.where(has_day).select("day", "order_id", "n_items"),
                             known.where(~has_day).select("order_id", "has_delivered", "has_cancelled"))
    return spark.read.schema(summary.schema).parquet(replace(summary, f"{base}/summary"))
