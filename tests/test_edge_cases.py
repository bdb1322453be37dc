"""Decisions the sample rows cannot tell apart: ties, boundaries, nulls, empty input."""

import datetime as dt

from plateflow.operators import delivery, orders, purchases
from tests.fixtures import D, MENU, frame, pizza, restaurant, rows

TS = dt.datetime


def test_top_product_tie_goes_to_smaller_name(spark):
    sales = [("A", D(2021, 1, 1), 1), ("B", D(2021, 1, 1), 2)]
    assert rows(purchases.top_product(*restaurant(spark, sales=sales)[:2])) == [("curry", 1)]


def test_runner_with_only_cancellations(spark):
    deliveries = [(1, 9, None, 0.0, 0, "Customer Cancellation")]
    items = [(1, 100, 1, "0", "0", TS(2020, 1, 1, 12))]
    i, d = pizza(spark, items, deliveries)
    assert rows(orders.orders_per_runner(d)) == [(9, 1)]
    assert rows(orders.delivered_orders_per_runner(d)) == [(9, 0)]
    assert rows(delivery.delivery_success_rate(d)) == [(9, 0.0)]
    assert rows(delivery.pickup_minutes_per_runner(i, d)) == []
    assert rows(delivery.delivery_speed(d)) == []


def test_customization_three_valued_logic(spark):
    items = [(1, 1, 1, None, "0", TS(2020, 1, 1)), (1, 1, 1, None, "1", TS(2020, 1, 1)),
             (1, 1, 1, "", "0", TS(2020, 1, 1))]
    deliveries = [(1, 1, TS(2020, 1, 1, 1), 1.0, 5, None)]
    assert rows(orders.customization_split(*pizza(spark, items, deliveries))) == [(1, 2, 0)]


def test_week_of_month_restarts_but_anchor_weeks_do_not(spark):
    runners = frame(spark, "runners", [(1, D(2021, 1, 1)), (2, D(2021, 1, 29)), (3, D(2021, 2, 1))])
    assert rows(delivery.signups_by_week_of_month(runners)) == [("1", 2), ("5", 1)]
    assert rows(delivery.signups_by_week(runners, anchor="2021-01-01")) == [
        (1, D(2021, 1, 1), 1), (5, D(2021, 1, 29), 2)]


def test_pickup_dedup_on_customer_and_lag(spark):
    items = [(o, 7, 1, "0", "0", TS(2020, 1, o, 12)) for o in (1, 2, 3)]
    deliveries = [(o, 1, TS(2020, 1, o, 12, lag), 1.0, 5, None) for o, lag in ((1, 10), (2, 10), (3, 40))]
    i, d = pizza(spark, items, deliveries)
    assert rows(delivery.avg_pickup_minutes(i, d)) == [(25.0,)]
    assert rows(delivery.pickup_minutes_per_runner(i, d)) == [(1, 20.0)]


def test_success_rate_counts_zero_duration_as_failure(spark):
    deliveries = [(o, 1, TS(2020, 1, 1, 12), 1.0, dur, None) for o, dur in ((1, 10), (2, 20), (3, 0))]
    _, d = pizza(spark, [], deliveries)
    (runner, pct), = rows(delivery.delivery_success_rate(d))
    assert runner == 1 and abs(pct - 200 / 3) < 1e-12
    assert rows(orders.delivered_orders_per_runner(d)) == [(1, 3)]


def test_null_dated_purchase_ranks_last(spark):
    sales = [("Q", None, 1), ("Q", D(2021, 3, 1), 3)]
    assert rows(purchases.first_purchase(*restaurant(spark, sales=sales)[:2])) == [("Q", "ramen")]


def test_shared_names_merge_or_stay_apart(spark):
    menu = MENU + [(4, "ramen", 12)]
    sales = [("A", D(2021, 1, 1), 3), ("A", D(2021, 1, 2), 4), ("B", D(2021, 1, 1), 1)]
    s, m, _ = restaurant(spark, sales=sales, menu=menu)
    assert rows(purchases.top_product(s, m)) == [("ramen", 2)]
    assert rows(purchases.favorite_products(s, m)) in ([("A", "ramen", 2), ("B", "sushi", 1)],
                                                       [("B", "sushi", 1), ("A", "ramen", 2)])
    names = frame(spark, "pizza_names", [(1, "Same"), (2, "Same")])
    items = [(1, 5, 1, "0", "0", TS(2020, 1, 1)), (1, 5, 2, "0", "0", TS(2020, 1, 1))]
    i, _ = pizza(spark, items, [])
    assert rows(orders.items_per_product(i, names)) == [(1, "Same", 1), (2, "Same", 1)]
    assert rows(orders.customer_product_mix(i, names)) == [(5, "Same", 2)]


def test_null_customer_group_and_null_prices(spark):
    menu = MENU + [(5, "mystery", None)]
    sales = [(None, D(2021, 1, 1), 1), (None, D(2021, 1, 2), 2), ("P", D(2021, 1, 1), 5)]
    s, m, _ = restaurant(spark, sales=sales, menu=menu)
    assert rows(purchases.customer_spend(s, m)) == [("P", None), (None, 25)]
    assert sorted(rows(purchases.favorite_products(s, m)), key=str) == sorted(
        [("P", "mystery", 1), (None, "sushi", 0), (None, "curry", 0)], key=str)
