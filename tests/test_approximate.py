"""Approximate results against exact brute-force answers on the same tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from plateflow.operators import approximate
from plateflow.operators.common import delivery_lags, priced_sales
from plateflow.sources.tables import Tables
from tests.fixtures import pizza

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, spark, tables_root):
    return Tables(spark, os.path.join(tables_root, request.param))


def test_order_count_within_two_percent(tables, spark):
    exact = tables.customer_orders.select(F.countDistinct("order_id")).first()[0]
    (estimate,), = approximate.approx_order_count(tables.customer_orders).collect()
    assert abs(estimate - exact) <= 0.02 * exact
    assert approximate.approx_order_count(pizza(spark, [], [])[0]).first()[0] == 0


def test_customers_per_product(tables):
    exact = {r[0]: r[1] for r in priced_sales(tables.dish_sales, tables.menu)
             .groupBy("product_name").agg(F.countDistinct("customer_id")).collect()}
    approx = {r[0]: r[1] for r in approximate.approx_customers_per_product(tables.dish_sales, tables.menu)
              .collect()}
    assert set(approx) == set(exact)
    for name, n in exact.items():
        if n < 100:
            assert approx[name] == n
        else:
            assert abs(approx[name] - n) <= 0.05 * n


def test_pickup_lag_quantiles_pick_lags_near_the_right_rank(tables):
    lags = (delivery_lags(tables.customer_orders, tables.runner_orders)
            .where(F.col("runner_id").isNotNull() & F.col("lag_us").isNotNull())
            .groupBy("runner_id").agg(F.sort_array(F.collect_list(F.col("lag_us") / 6e7)).alias("lags")))
    exact = {r.runner_id: r.lags for r in lags.collect()}
    got = approximate.approx_pickup_lag_quantiles(tables.customer_orders, tables.runner_orders).collect()
    assert {r.runner_id for r in got} == set(exact)
    for r in got:
        values = exact[r.runner_id]
        n = len(values)
        assert r.orders == n
        for p, value in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == pytest.approx(value, rel=1e-12)]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_top_products_threshold(tables):
    rows = tables.dish_sales.where(F.col("product_id").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("product_id").count().collect()}
    got = {r.product_id: r.purchases for r in approximate.approx_top_products(tables.dish_sales).collect()}
    for pid, count in exact.items():
        if count >= 0.01 * n:
            assert pid in got
        if count < 0.009 * n:
            assert pid not in got
    for pid, estimate in got.items():
        assert abs(estimate - exact[pid]) <= 0.001 * n
