"""Relations between results that must hold on any input."""

import os

import pytest
from pyspark.sql import functions as F

from plateflow.operators import delivery, orders, purchases
from plateflow.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark, tables_root):
    return Tables(spark, os.path.join(tables_root, request.param))


def test_time_breakdowns_sum_to_item_count(tables):
    items = tables.customer_orders
    total = orders.item_count(items).first()[0]
    assert orders.items_by_hour(items).agg(F.sum("pizza_total")).first()[0] == total
    assert orders.items_by_weekday(items).agg(F.sum("pizza_ordered")).first()[0] == total


def test_delivered_never_exceeds_assigned(tables):
    assigned = {r[0]: r[1] for r in orders.orders_per_runner(tables.runner_orders).collect()}
    for runner, delivered in orders.delivered_orders_per_runner(tables.runner_orders).collect():
        if runner is not None:
            assert delivered <= assigned[runner]


def test_success_percentages_are_percentages(tables):
    for _, pct in delivery.delivery_success_rate(tables.runner_orders).collect():
        assert pct is None or 0.0 <= pct <= 100.0
