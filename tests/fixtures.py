"""Small sample tables for the restaurant and the delivery service, built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plateflow.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime.fromisoformat

SALES = [
    ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2),
    ("A", D(2021, 1, 10), 3), ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3),
    ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 4), 1),
    ("B", D(2021, 1, 11), 1), ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
    ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3),
]
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))]

RUNNERS = [(1, D(2021, 1, 1)), (2, D(2021, 1, 3)), (3, D(2021, 1, 8)), (4, D(2021, 1, 15))]
ITEMS = [
    (1, 101, 1, "0", "0", TS("2020-01-01 18:05:02")),
    (2, 101, 1, "0", "0", TS("2020-01-01 19:00:52")),
    (3, 102, 1, "0", "0", TS("2020-01-02 23:51:23")),
    (3, 102, 2, "0", "0", TS("2020-01-02 23:51:23")),
    (4, 103, 1, "4", "0", TS("2020-01-04 13:23:46")),
    (4, 103, 1, "4", "0", TS("2020-01-04 13:23:46")),
    (4, 103, 2, "4", "0", TS("2020-01-04 13:23:46")),
    (5, 104, 1, "0", "1", TS("2020-01-08 21:00:29")),
    (6, 101, 2, "0", "0", TS("2020-01-08 21:03:13")),
    (7, 105, 2, "0", "1", TS("2020-01-08 21:20:29")),
    (8, 102, 1, "0", "0", TS("2020-01-09 23:54:33")),
    (9, 103, 1, "4", "1, 5", TS("2020-01-10 11:22:59")),
    (10, 104, 1, "0", "0", TS("2020-01-11 18:34:49")),
    (10, 104, 1, "2, 6", "1, 4", TS("2020-01-11 18:34:49")),
]
DELIVERIES = [
    (1, 1, TS("2020-01-01 18:15:34"), 20.0, 32, None),
    (2, 1, TS("2020-01-01 19:10:54"), 20.0, 27, None),
    (3, 1, TS("2020-01-03 00:12:37"), 13.4, 20, None),
    (4, 2, TS("2020-01-04 13:53:03"), 23.4, 40, None),
    (5, 3, TS("2020-01-08 21:10:57"), 10.0, 15, None),
    (6, 3, None, 0.0, 0, "Restaurant Cancellation"),
    (7, 2, TS("2020-01-08 21:30:45"), 25.0, 25, None),
    (8, 2, TS("2020-01-10 00:15:02"), 23.4, 15, None),
    (9, 2, None, 0.0, 0, "Customer Cancellation"),
    (10, 1, TS("2020-01-11 18:50:20"), 10.0, 10, None),
]
PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
TOPPINGS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"),
            (6, "Mushrooms"), (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"),
            (11, "Tomatoes"), (12, "Tomato Sauce")]


def frame(spark: SparkSession, table: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def restaurant(spark: SparkSession, sales=None, menu=None, members=None):
    return (frame(spark, "dish_sales", SALES if sales is None else sales),
            frame(spark, "menu", MENU if menu is None else menu),
            frame(spark, "members", MEMBERS if members is None else members))


def pizza(spark: SparkSession, items=None, deliveries=None):
    return (frame(spark, "customer_orders", ITEMS if items is None else items),
            frame(spark, "runner_orders", DELIVERIES if deliveries is None else deliveries))


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
