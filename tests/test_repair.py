"""Repairs and comparisons of made-up order tables, worked out by hand."""

import datetime as dt

from plateflow.operators.repair import (clean_rows, fill_deliveries, lookup_repair_log, one_row_per_key,
                                        reconcile_deliveries, repair_log)
from plateflow.plans.repair import clean_order_tables, fill_delivery_gaps, repair_lookup_tables
from plateflow.sources.feed import MESSAGE_SCHEMA
from plateflow.sources.tables import Tables
from tests.tables import rows, table

NOON = dt.datetime(2021, 1, 1, 12)


def test_repairs_of_texts(spark):
    texts = [None, "", " NuLL ", "0", " 0", "2,6", "2, 6", "6 ,2,2", "2,,6", "2;6", "\t", "2,\t6", "4"]
    items = table(spark, "customer_orders", [(1, 1, 1, text, "0", NOON) for text in [*texts, "2,6"]])
    trips = table(spark, "runner_orders", [(1, 1, NOON, 1.0, 1, why) for why in ("", "null", None, " Customer ", "NULL ", "")])
    tables = {"customer_orders": items, "runner_orders": trips}
    assert rows(repair_log(tables)) == sorted([
        ("customer_orders", "exclusions", None, "0", 1), ("customer_orders", "exclusions", "", "0", 1),
        ("customer_orders", "exclusions", " NuLL ", "0", 1), ("customer_orders", "exclusions", " 0", "0", 1),
        ("customer_orders", "exclusions", "2,6", "2, 6", 2), ("customer_orders", "exclusions", "6 ,2,2", "6, 2, 2", 1),
        ("runner_orders", "cancellation", "", None, 2), ("runner_orders", "cancellation", "null", None, 1),
        ("runner_orders", "cancellation", "NULL ", None, 1)], key=repr)
    clean = {name: clean_rows(name, some) for name, some in tables.items()}
    assert rows(repair_log(clean)) == []
    assert rows(clean["runner_orders"], "cancellation") == sorted([(" Customer ",)] + [(None,)] * 5, key=repr)


def test_clean_tables_keep_every_row_and_need_no_second_repair(spark, tables_root, tmp_path):
    folder = f"{tables_root}/odd"
    first = rows(clean_order_tables(spark, folder, "cleaned", str(tmp_path)))
    clean = {name: spark.table(f"cleaned.{name}") for name in ("customer_orders", "runner_orders")}
    kept = {name: rows(df) for name, df in clean.items()}
    assert first and rows(repair_log(clean)) == []
    for name, df in clean.items():
        before, texts = getattr(Tables(spark, folder), name), {"exclusions", "extras", "cancellation"}
        others = [c for c in before.columns if c not in texts]
        assert df.schema == before.schema and rows(df, *others) == rows(before, *others)
    assert rows(clean_order_tables(spark, folder, "cleaned", str(tmp_path))) == first
    assert {name: rows(spark.table(f"cleaned.{name}")) for name in clean} == kept


def reconciled(spark, messages, trips):
    feed = spark.createDataFrame([(*m, NOON.replace(hour=hour)) for *m, hour in messages], MESSAGE_SCHEMA)
    return rows(reconcile_deliveries(feed.repartition(3), table(spark, "runner_orders", trips)))


def test_only_the_newest_messages_are_compared(spark):
    assert reconciled(spark, [(1, 5, None, None, None, None, 8), (1, 5, NOON, 2.0, 9, None, 9), (1, 5, NOON, 2.0, 9, None, 9)],
                      [(1, 5, NOON, 2.0, 9, "null"), (1, 5, NOON, 2.0, 9, None)]) == [(1, "match", [])]


def test_different_messages_of_the_same_moment_are_each_compared(spark):
    assert reconciled(spark, [(1, 5, NOON, 2.0, 9, None, 9), (1, 6, NOON, 3.0, 9, None, 9)], [(1, 5, NOON, 2.0, 9, None)]) == [
        (1, "differs", ["runner_id", "distance"]), (1, "match", [])]


def test_nulls_agree_and_count_as_zero_for_distance_and_duration(spark):
    cancelled = (1, None, None, 0.0, 0, " Customer Cancellation ")
    assert reconciled(spark, [(1, 5, None, None, None, "Customer Cancellation", 9)], [cancelled]) == [(1, "differs", ["runner_id"])]
    assert reconciled(spark, [(1, 5, NOON, None, 1, "customer", 9)], [(1, 5, None, None, None, "Customer")]) == [
        (1, "differs", ["pickup_time", "duration", "cancellation"])]


def test_an_order_on_one_side_gives_one_row(spark):
    assert reconciled(spark, [(1, 5, None, None, None, "a", 9), (1, 5, None, None, None, "b", 9)],
                      [(2, 5, NOON, 2.0, 9, None), (2, 6, NOON, 2.0, 9, None)]) == [
        (1, "feed_only", None), (2, "delivery_only", None)]


def filled(spark, trips, messages):
    feed = spark.createDataFrame([(*m, NOON.replace(hour=hour)) for *m, hour in messages], MESSAGE_SCHEMA)
    return fill_deliveries(table(spark, "runner_orders", trips), feed.repartition(3))


def test_missing_values_come_from_the_newest_report_of_the_same_courier(spark):
    report = (5, NOON, 3.5, 20, None)
    trips = [(1, None, None, None, 0, " "), (1, 5, NOON, 3.0, 9, None), (2, 6, None, None, None, None),
             (3, None, None, None, 0, "Customer"), (4, 5, None, None, None, None)]
    found = filled(spark, trips, [(1, 5, NOON, 9.9, 99, None, 8), *[(o, *report, 9) for o in (1, 1, 2, 3, 4)],
                                  (4, 5, NOON, 3.5, 21, None, 9), (5, 5, None, None, None, None, 9)])
    assert rows(found) == sorted([
        (1, 5, NOON, 3.5, 20, " ", "filled"), (1, 5, NOON, 3.0, 9, None, "kept"),
        (2, 6, None, None, None, None, "kept"),      # another courier's report
        (3, 5, None, None, 0, "Customer", "filled"),  # cancelled: only the courier is filled in
        (4, 5, None, None, None, None, "kept")], key=repr)  # two reports of the same moment
    again = fill_deliveries(found.drop("change"), spark.createDataFrame([(1, *report, NOON)], MESSAGE_SCHEMA))
    assert {r["change"] for r in again.collect()} == {"kept"}


def test_reported_orders_without_a_record_are_added(spark):
    found = filled(spark, [], [(1, 5, NOON, None, 20, None, 9), (2, 5, None, None, None, "Customer", 9)])
    assert rows(found) == [(1, 5, NOON, None, 20, None, "added"), (2, 5, None, 0.0, 0, "Customer", "added")]


def test_one_row_per_key_stays_as_a_whole(spark):
    menu = table(spark, "menu", [(1, "Soup", 9), (1, "Rice", None), (1, "Rice", 7), (1, "Rice", 7), (2, None, 3), (2, "tea", 4),
                                 (2, "Tea", None), (3, "Bread", 1), (4, "Bun", None), (4, "Bun", None)])
    members = table(spark, "members", [("a", None), ("a", "2021-02-01"), ("a", "2021-01-31"), ("a ", "2020-01-01")])
    tables = {"menu": menu, "members": members}
    assert rows(lookup_repair_log(tables)) == sorted([
        ("menu", "1", ["Rice", "7"], 3, 2), ("menu", "2", ["Tea", None], 2, 2), ("menu", "4", ["Bun", None], 1, 0),
        ("members", "a", ["2021-01-31"], 2, 2)], key=repr)
    repaired = {name: one_row_per_key(name, df) for name, df in tables.items()}
    assert rows(repaired["menu"]) == [(1, "Rice", 7), (2, "Tea", None), (3, "Bread", 1), (4, "Bun", None)]
    assert rows(lookup_repair_log(repaired)) == []


def test_repaired_tables_are_written_and_stay_on_a_rerun(spark, tables_root, tmp_path):
    folder, where = f"{tables_root}/odd", str(tmp_path)
    assert repair_lookup_tables(spark, folder, "lookups", where).count() > 0
    repaired = {name: spark.table(f"lookups.{name}") for name in ("menu", "members", "runners", "pizza_names", "pizza_toppings")}
    before = {name: rows(df) for name, df in repaired.items()}
    assert rows(lookup_repair_log(repaired)) == []
    repair_lookup_tables(spark, folder, "lookups", where)
    assert {name: rows(spark.table(f"lookups.{name}")) for name in repaired} == before
    completed = rows(fill_delivery_gaps(spark, folder, "completed.trips", where))
    assert rows(fill_delivery_gaps(spark, folder, "completed.trips", where)) == completed
