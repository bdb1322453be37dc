"""Small sample tables for the restaurant and the delivery service, with the
answers each result must give on them, worked out by hand from the rows."""

import datetime as dt
from fractions import Fraction

import pytest

from plateflow.operators import delivery, orders, purchases
from tests.fixtures import (
    D, PIZZA_NAMES, RECIPES, RUNNERS, TOPPINGS, frame, pizza, restaurant, rows)


def approx_rows(actual, expected):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(y, (float, Fraction)) and x is not None:
                assert x == pytest.approx(float(y), rel=1e-12), (a, e)
            else:
                assert x == y, (a, e)


# purchases and loyalty


def test_customer_spend(spark):
    assert rows(purchases.customer_spend(*restaurant(spark)[:2])) == [("A", 76), ("B", 74), ("C", 36)]


def test_visit_days(spark):
    got = sorted(rows(purchases.visit_days(restaurant(spark)[0])))
    assert got == [("A", 4), ("B", 6), ("C", 2)]


def test_first_purchase(spark):
    got = sorted(rows(purchases.first_purchase(*restaurant(spark)[:2])))
    assert got == [("A", "curry"), ("B", "curry"), ("C", "ramen")]


def test_top_product(spark):
    assert rows(purchases.top_product(*restaurant(spark)[:2])) == [("ramen", 8)]


def test_favorite_products(spark):
    got = sorted(rows(purchases.favorite_products(*restaurant(spark)[:2])))
    assert got == [("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2),
                   ("C", "ramen", 3)]


LEDGER = [
    ("A", D(2021, 1, 1), "sushi", 10, "N", None), ("A", D(2021, 1, 1), "curry", 15, "N", None),
    ("A", D(2021, 1, 7), "curry", 15, "Y", 1), ("A", D(2021, 1, 10), "ramen", 12, "Y", 2),
    ("A", D(2021, 1, 11), "ramen", 12, "Y", 3), ("A", D(2021, 1, 11), "ramen", 12, "Y", 3),
    ("B", D(2021, 1, 1), "curry", 15, "N", None), ("B", D(2021, 1, 2), "curry", 15, "N", None),
    ("B", D(2021, 1, 4), "sushi", 10, "N", None), ("B", D(2021, 1, 11), "sushi", 10, "Y", 1),
    ("B", D(2021, 1, 16), "ramen", 12, "Y", 2), ("B", D(2021, 2, 1), "ramen", 12, "Y", 3),
    ("C", D(2021, 1, 1), "ramen", 12, "N", None), ("C", D(2021, 1, 1), "ramen", 12, "N", None),
    ("C", D(2021, 1, 7), "ramen", 12, "N", None),
]


def _sort_key(r):
    return (r[0], r[1], r[2])


# order metrics


def names(spark):
    return frame(spark, "pizza_names", PIZZA_NAMES)


def test_item_and_order_counts(spark):
    items, _ = pizza(spark)
    assert rows(orders.item_count(items)) == [(14,)]
    assert rows(orders.order_count(items)) == [(10,)]


def test_orders_per_runner(spark):
    _, deliveries = pizza(spark)
    assert rows(orders.orders_per_runner(deliveries)) == [(1, 4), (2, 4), (3, 2)]
    assert rows(orders.delivered_orders_per_runner(deliveries)) == [(1, 4), (2, 3), (3, 1)]


def test_items_per_product(spark):
    items, deliveries = pizza(spark)
    assert rows(orders.items_per_product(items, names(spark))) == [(1, "Meatlovers", 10), (2, "Vegetarian", 4)]
    assert rows(orders.delivered_items_per_product(items, deliveries, names(spark))) == [
        (1, "Meatlovers", 9), (2, "Vegetarian", 3)]


def test_customer_product_mix(spark):
    items, _ = pizza(spark)
    got = sorted(rows(orders.customer_product_mix(items, names(spark))))
    assert got == [(101, "Meatlovers", 2), (101, "Vegetarian", 1), (102, "Meatlovers", 2),
                   (102, "Vegetarian", 1), (103, "Meatlovers", 3), (103, "Vegetarian", 1),
                   (104, "Meatlovers", 3), (105, "Vegetarian", 1)]


def test_delivered_item_metrics(spark):
    items, deliveries = pizza(spark)
    assert rows(orders.largest_delivered_order(items, deliveries)) == [(3,)]
    assert rows(orders.customization_split(items, deliveries)) == [
        (101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert rows(orders.fully_customized_items(items, deliveries)) == [(1,)]


def test_items_by_time(spark):
    items, _ = pizza(spark)
    assert rows(orders.items_by_hour(items)) == [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert rows(orders.items_by_weekday(items)) == [
        ("Saturday ", 5), ("Wednesday", 5), ("Thursday ", 3), ("Friday   ", 1)]


def test_recipe_toppings(spark):
    got = rows(orders.recipe_toppings(frame(spark, "pizza_recipes", RECIPES),
                                      frame(spark, "pizza_toppings", TOPPINGS)))
    assert len(got) == 14
    assert (2, 12, "Tomato Sauce") in got and (1, 10, "Salami") in got


# delivery metrics


def test_signups(spark):
    runners = frame(spark, "runners", RUNNERS)
    assert rows(delivery.signups_by_week_of_month(runners)) == [("1", 2), ("2", 1), ("3", 1)]
    assert rows(delivery.signups_by_week(runners, anchor="2021-01-01")) == [
        (1, D(2021, 1, 1), 2), (2, D(2021, 1, 8), 1), (3, D(2021, 1, 15), 1)]


def test_avg_pickup_minutes(spark):
    assert rows(delivery.avg_pickup_minutes(*pizza(spark))) == [(16.0,)]


def test_avg_distance_per_customer(spark):
    approx_rows(rows(delivery.avg_distance_per_customer(*pizza(spark))),
                [(101, 20.0), (102, Fraction(251, 15)), (103, 23.4), (104, 10.0), (105, 25.0)])


def test_duration_range_and_success(spark):
    _, deliveries = pizza(spark)
    assert rows(delivery.delivery_duration_range(deliveries)) == [(30,)]
    assert sorted(rows(delivery.delivery_success_rate(deliveries))) == [(1, 100.0), (2, 75.0), (3, 50.0)]


def test_pickup_minutes_per_runner(spark):
    approx_rows(rows(delivery.pickup_minutes_per_runner(*pizza(spark))),
                [(1, Fraction(3439, 240)), (2, Fraction(3602, 180)), (3, Fraction(628, 60))])


def test_prep_minutes_by_order_size(spark):
    approx_rows(rows(delivery.prep_minutes_by_order_size(*pizza(spark))),
                [(1, 5, Fraction(3707, 300)), (2, 2, Fraction(2205, 120)), (3, 1, Fraction(1757, 60))])


def test_delivery_speed(spark):
    _, deliveries = pizza(spark)
    got = sorted(rows(delivery.delivery_speed(deliveries)))
    approx_rows(got, [
        (1, 1, 37.5, None), (1, 2, Fraction(400, 9), Fraction(125, 18)),
        (1, 3, 40.2, Fraction(-191, 45)), (1, 10, 60.0, 19.8),
        (2, 4, 35.1, None), (2, 7, 60.0, 24.9), (2, 8, 93.6, 33.6), (3, 5, 40.0, None)])


def test_prep_time_model_on_a_line(spark):
    # made-up orders whose pickup lag is exactly 5 + 10 x pizzas minutes
    items, deliveries = [], []
    for order_id, size in enumerate([1, 2, 2, 3, 4], start=1):
        ordered = dt.datetime(2020, 1, order_id, 12, 0, 0)
        items += [(order_id, 1, 1, "0", "0", ordered)] * size
        pickup = ordered + dt.timedelta(minutes=5 + 10 * size)
        deliveries.append((order_id, 1, pickup, 1.0, 10, None))
    (points, intercept, slope, r2), = rows(delivery.prep_time_by_size_model(*pizza(spark, items, deliveries)))
    assert points == 5
    assert intercept == pytest.approx(5.0) and slope == pytest.approx(10.0) and r2 == pytest.approx(1.0)
