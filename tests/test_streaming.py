"""Streaming jobs over files that arrive in several batches, with restarts.

Each table folder receives Parquet files one at a time; a job run processes
what has arrived, and a later run resumes from its checkpoint. The final
state must equal the batch result over all rows, with nothing lost or
counted twice.
"""

import datetime as dt
import os

import pytest

from plateflow.operators import delivery, orders, purchases
from plateflow.sources.feed import latest_per_order, parse_feed, valid_messages
from plateflow.sources import stored
from plateflow.sources.tables import SCHEMAS, read_table
from plateflow.streaming import jobs, sinks
from plateflow.streaming.common import stream_dir
from tests.fixtures import DELIVERIES, ITEMS, MENU, SALES, rows

TS = dt.datetime


def land(spark, folder, table, batch):
    (spark.createDataFrame(batch, SCHEMAS[table]).coalesce(1)
     .write.mode("append").parquet(f"{folder}/{table}.parquet"))


def same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(rows(a), key=key) == sorted(rows(b), key=key)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


@pytest.mark.parametrize("moment", ["replace", "exchange_text", "remove_folder"])
def test_a_run_that_stops_while_it_stores_its_result_loses_nothing(spark, folder, monkeypatch, moment):
    """Stopped before the new result is written, before it is put to use, or before old changes are removed."""
    def stop(*_):
        raise InterruptedError

    land(spark, folder, "menu", MENU)
    land(spark, folder, "dish_sales", SALES[:5])
    jobs.stream_customer_spend(spark, folder)
    land(spark, folder, "dish_sales", SALES[5:9])
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(stored if moment == "exchange_text" else sinks, moment, stop)
        jobs.stream_customer_spend(spark, folder)
    for batch in (SALES[9:12], SALES[12:]):
        spend = jobs.stream_customer_spend(spark, folder)
        expected = purchases.customer_spend(*(read_table(spark, folder, t) for t in ("dish_sales", "menu")))
        assert same(spend, expected)
        land(spark, folder, "dish_sales", batch)


def test_the_stored_result_has_each_key_once_and_no_changes_stay(spark, folder):
    land(spark, folder, "menu", MENU)
    for batch in (SALES[:5], SALES[5:9], SALES[9:]):
        land(spark, folder, "dish_sales", batch)
        jobs.stream_customer_spend(spark, folder, max_files_per_trigger=1)
    base = stream_dir(spark, "customer_spend", folder)
    in_use, _ = stored.in_use(spark, f"{base}/result")
    customers = [r.customer_id for r in spark.read.parquet(in_use).collect()]
    assert len(customers) == len(set(customers)) == 3
    assert not [name for name in os.listdir(f"{base}/changes") if name.startswith("batch_id")]


def test_hourly_counts_and_success_rates_resume(spark, folder):
    land(spark, folder, "customer_orders", ITEMS[:6])
    land(spark, folder, "runner_orders", DELIVERIES[:4])
    jobs.stream_items_by_hour(spark, folder, max_files_per_trigger=1)
    jobs.stream_runner_success(spark, folder, max_files_per_trigger=1)
    land(spark, folder, "customer_orders", ITEMS[6:])
    land(spark, folder, "runner_orders", DELIVERIES[4:])
    hours = jobs.stream_items_by_hour(spark, folder, max_files_per_trigger=1)
    success = jobs.stream_runner_success(spark, folder, max_files_per_trigger=1)
    items, deliveries = read_table(spark, folder, "customer_orders"), read_table(spark, folder, "runner_orders")
    assert same(hours, orders.items_by_hour(items))
    assert same(success, delivery.delivery_success_rate(deliveries))


def test_pickup_lag_matches_either_arrival_order(spark, folder):
    land(spark, folder, "runner_orders", DELIVERIES)
    land(spark, folder, "customer_orders", ITEMS[:3])
    first = jobs.stream_pickup_lag(spark, folder, max_files_per_trigger=1)
    assert sorted(r.order_id for r in first.collect()) == [1, 2, 3]
    land(spark, folder, "customer_orders", ITEMS[3:])
    final = jobs.stream_pickup_lag(spark, folder, max_files_per_trigger=1)
    by_order = {r.order_id: r for r in final.collect()}
    assert sorted(by_order) == [1, 2, 3, 4, 5, 7, 8, 10]
    assert by_order[4].item_count == 3
    assert by_order[1].lag_minutes == pytest.approx(632 / 60)


def test_delivery_state_keeps_newest_and_quarantines(spark, folder):
    # made-up courier messages, the later one arriving first
    newer = ("77", "5", "2021-03-01 10:20:00", "4.5km", "20 mins", "", TS(2021, 3, 1, 10, 45))
    older = ("77", "5", "", "", "", "null", TS(2021, 3, 1, 10, 0))
    broken = ("#78", "5", "2021-03-01 10:20:00", "4,5", "20", None, TS(2021, 3, 1, 10, 50))
    land(spark, folder, "delivery_feed", [newer])
    jobs.stream_delivery_state(spark, folder, max_files_per_trigger=1)
    land(spark, folder, "delivery_feed", [older, broken, newer])
    state = jobs.stream_delivery_state(spark, folder, max_files_per_trigger=1)
    assert rows(state) == [(77, 5, TS(2021, 3, 1, 10, 20), 4.5, 20, None, TS(2021, 3, 1, 10, 45))]
    batch = latest_per_order(valid_messages(parse_feed(read_table(spark, folder, "delivery_feed"))))
    assert same(state, batch)


def test_daily_summary_corrects_earlier_days(spark, folder):
    land(spark, folder, "customer_orders", ITEMS[:8])
    land(spark, folder, "runner_orders", DELIVERIES[:3])
    jobs.incremental_daily_order_summary(spark, folder, max_files_per_trigger=1)
    land(spark, folder, "runner_orders", DELIVERIES[3:])
    land(spark, folder, "customer_orders", ITEMS[8:])
    summary = jobs.incremental_daily_order_summary(spark, folder, max_files_per_trigger=1)
    again = jobs.incremental_daily_order_summary(spark, folder, max_files_per_trigger=1)
    items, deliveries = read_table(spark, folder, "customer_orders"), read_table(spark, folder, "runner_orders")
    expected = orders.daily_order_summary(items, deliveries)
    assert same(summary, expected)
    assert same(again, expected)


def test_hourly_windows_drop_rows_beyond_lateness(spark, folder):
    on_time = [(1, 1, 1, "0", "0", TS(2020, 1, 1, 10, 5)), (2, 1, 1, "0", "0", TS(2020, 1, 1, 10, 50)),
               (3, 1, 1, "0", "0", TS(2020, 1, 1, 14, 10))]
    more = [(6, 1, 1, "0", "0", TS(2020, 1, 1, 14, 20))]
    too_late = [(4, 1, 1, "0", "0", TS(2020, 1, 1, 10, 30))]
    closing = [(5, 1, 1, "0", "0", TS(2020, 1, 1, 18, 0))]
    for batch in (on_time, more, too_late, closing):
        land(spark, folder, "customer_orders", batch)
    windows = jobs.stream_hourly_orders_watermarked(spark, folder, lateness="1 hour", max_files_per_trigger=1)
    got = {r.window_start: r.orders for r in windows.collect()}
    assert got[TS(2020, 1, 1, 10)] == 2
    assert got[TS(2020, 1, 1, 14)] == 2
