"""Typed loading, the courier feed parser and the per-order state merge."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.plans.feed import merge_state
from plateflow.sources import stored
from plateflow.sources.feed import parse_feed, rejected_messages, valid_messages
from plateflow.sources.loading import BadValuesError, load_table, load_tables
from plateflow.sources.tables import SCHEMAS, read_table

TS = dt.datetime
TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS["runner_orders"].fields])
GOOD = [("1", "7", "2020-01-01 18:15:34", "20", "32", None),
        (" 2 ", "7", None, "0", "0", "Customer Cancellation"),
        (" 2 ", "7", None, "0", "0", "Customer Cancellation"),
        ("3", None, "2020-01-03 00:12:37", "13.4", " 20 ", " keep spaces ")]


def test_load_table_reads_declared_types(spark, tmp_path):
    typed = load_table(spark.createDataFrame(GOOD, TEXT), SCHEMAS["runner_orders"])
    assert typed.schema == SCHEMAS["runner_orders"]
    got = sorted(typed.collect(), key=lambda r: (r.order_id, str(r.pickup_time)))
    assert [tuple(r) for r in got] == [
        (1, 7, TS(2020, 1, 1, 18, 15, 34), 20.0, 32, None),
        (2, 7, None, 0.0, 0, "Customer Cancellation"),
        (2, 7, None, 0.0, 0, "Customer Cancellation"),
        (3, None, TS(2020, 1, 3, 0, 12, 37), 13.4, 20, " keep spaces ")]


def test_load_table_overwrite_and_append(spark, tmp_path):
    raw = spark.createDataFrame(GOOD, TEXT)
    where = str(tmp_path / "warehouse")
    for _ in range(2):
        table = load_table(raw, SCHEMAS["runner_orders"], table="loads.deliveries", location=where)
    assert table.count() == 4
    table = load_table(raw, SCHEMAS["runner_orders"], table="loads.deliveries", mode="append", location=where)
    assert table.count() == 8


def test_load_table_fails_without_writing(spark, tmp_path):
    where = str(tmp_path / "warehouse")
    # a made-up row with a deliberately unparsable courier id
    bad = spark.createDataFrame(GOOD + [("4", "seven", None, "1", "1", None)], TEXT)
    with pytest.raises(BadValuesError, match="runner_id"):
        load_table(bad, SCHEMAS["runner_orders"], table="failing.deliveries", location=where)
    assert not os.path.exists(os.path.join(where, "failing.db", "deliveries"))


def test_load_tables_is_all_or_nothing(spark, tmp_path):
    where = str(tmp_path / "warehouse")
    text = lambda rows, name: spark.createDataFrame(
        rows, T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[name].fields]))
    good_menu = text([("1", "sushi", "10")], "menu")
    # made up for the test: 30 February is not a date
    bad_members = text([("A", "2021-02-30")], "members")
    with pytest.raises(BadValuesError, match="members"):
        load_tables({"menu": good_menu, "members": bad_members}, SCHEMAS, "shop", where)
    assert not os.path.exists(os.path.join(where, "shop.db", "menu"))
    counts = load_tables({"menu": good_menu, "members": text([("A", "2021-01-07")], "members")},
                         SCHEMAS, "shop", where)
    assert sorted(tuple(r) for r in counts.collect()) == [("members", 1), ("menu", 1)]


# made-up courier messages covering each accepted and rejected shape
FEED = [
    ("10", "5", "2021-03-01 10:20:00", "12.5km", "25mins", "", TS(2021, 3, 1, 11)),
    ("11", " 6 ", " NULL ", " 12.5 ", "25 minutes", "null", TS(2021, 3, 1, 11)),
    ("12", "6", "", "7 KM", "9minute", "Customer Cancellation", TS(2021, 3, 1, 11)),
    ("#13", "6", "2021-03-01 10:20:00", "12,5", "25", None, TS(2021, 3, 1, 11)),
    ("14", "", "2021-02-30 10:20:00", "x", "25 hours", None, TS(2021, 3, 1, 11)),
    ("15", "6", "2021-03-01", "3.", "2.5", None, TS(2021, 3, 1, 11)),
]


def test_feed_parsing_rules(spark):
    parsed = parse_feed(spark.createDataFrame(FEED, SCHEMAS["delivery_feed"]))
    valid = sorted(tuple(r) for r in valid_messages(parsed).collect())
    assert valid == [
        (10, 5, TS(2021, 3, 1, 10, 20), 12.5, 25, None, TS(2021, 3, 1, 11)),
        (11, 6, None, 12.5, 25, None, TS(2021, 3, 1, 11)),
        (12, 6, None, 7.0, 9, "Customer Cancellation", TS(2021, 3, 1, 11))]
    bad = {r.order_id: r.bad_columns for r in rejected_messages(parsed).collect()}
    assert bad == {"#13": ["order_id", "distance"],
                   "14": ["runner_id", "pickup_time", "distance", "duration"],
                   "15": ["pickup_time", "distance", "duration"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_split_covers_every_message(spark, tables_root, folder):
    feed = read_table(spark, os.path.join(tables_root, folder), "delivery_feed")
    parsed = parse_feed(feed)
    assert valid_messages(parsed).count() + rejected_messages(parsed).count() == feed.count()


def test_state_merge_keeps_the_latest_message(spark, tmp_path):
    where = str(tmp_path / "warehouse")
    schema = "order_id bigint, runner_id bigint, pickup_time timestamp_ntz, distance double, " \
             "duration int, cancellation string, received_at timestamp_ntz"
    newer = spark.createDataFrame([(1, 5, TS(2021, 1, 1, 10), 3.0, 12, None, TS(2021, 1, 1, 11))], schema)
    older = spark.createDataFrame([(1, 5, None, None, None, None, TS(2021, 1, 1, 9)),
                                   (2, 6, None, None, None, "Customer Cancellation", TS(2021, 1, 1, 9))], schema)
    expected = [(1, 5, TS(2021, 1, 1, 10), 3.0, 12, None, TS(2021, 1, 1, 11)),
                (2, 6, None, None, None, "Customer Cancellation", TS(2021, 1, 1, 9))]
    merge_state(newer, "merge_test.state", where)
    state = merge_state(older, "merge_test.state", where)
    assert sorted(tuple(r) for r in state.collect()) == expected
    again = merge_state(older.unionByName(newer), "merge_test.state", where)
    assert sorted(tuple(r) for r in again.collect()) == expected


MESSAGE = "order_id bigint, runner_id bigint, pickup_time timestamp_ntz, distance double, " \
          "duration int, cancellation string, received_at timestamp_ntz"


def messages(spark, *some):
    return spark.createDataFrame([(order, runner, None, None, None, None, TS(2021, 1, day, 9))
                                  for order, runner, day in some], MESSAGE)


def test_state_table_holds_each_order_once(spark, tmp_path):
    where = str(tmp_path / "warehouse")
    for day in (1, 2, 3, 2):
        merge_state(messages(spark, (7, day, day), (7, day, day), (day, 0, 1)), "keyed.state", where)
        stored = spark.table("keyed.state")
        assert stored.count() == stored.select("order_id").distinct().count()
    assert sorted((r.order_id, r.runner_id) for r in stored.collect()) == [(1, 0), (2, 0), (3, 0), (7, 3)]


def test_state_survives_a_new_catalogue(spark, tmp_path):
    """A later session, whose catalogue has never seen the table, keeps the stored orders."""
    where = str(tmp_path / "warehouse")
    merge_state(messages(spark, (7, 1, 1), (9_000_007, 2, 9)), "fresh_catalogue.state", where)
    # forget the table as a new session would; its files stay
    spark.sql("DROP TABLE fresh_catalogue.state")
    state = merge_state(messages(spark, (8, 3, 2)), "fresh_catalogue.state", where)
    assert sorted(r.order_id for r in state.collect()) == [7, 8, 9_000_007]


def test_stopped_state_merge_loses_nothing(spark, tmp_path, monkeypatch):
    """A merge that fails while or after it writes leaves every stored order, and works when run again."""
    where = str(tmp_path / "warehouse")
    merge_state(messages(spark, (7, 1, 1), (8, 1, 1)), "stopped_merge.state", where)
    newer = messages(spark, (7, 2, 2))
    failing = newer.withColumn("runner_id", F.when(F.rand() >= 0, F.raise_error(F.lit("stopped"))).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        merge_state(failing, "stopped_merge.state", where)
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(stored, "exchange_text", stop)
        merge_state(newer, "stopped_merge.state", where)
    kept = spark.table("stopped_merge.state")
    assert sorted((r.order_id, r.runner_id) for r in kept.collect()) == [(7, 1), (8, 1)]
    for _ in range(2):
        state = merge_state(newer, "stopped_merge.state", where)
        assert sorted((r.order_id, r.runner_id) for r in state.collect()) == [(7, 2), (8, 1)]


def stop(*_):
    raise InterruptedError
