"""Values at the edges of their types, interrupted streams, and sessions in other time zones."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from plateflow.operators import approximate, delivery, orders
from plateflow.sources.feed import parse_feed
from plateflow.sources.loading import BadValuesError, validate
from plateflow.sources.tables import SCHEMAS
from plateflow.streaming import jobs, sinks


def rows(spark, table, values):
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], SCHEMAS[table])


@pytest.mark.parametrize("distance", [float("nan"), 1e9])
def test_distances_are_plain_doubles(spark, distance):
    noon = dt.datetime(2021, 1, 1, 12)
    items = rows(spark, "customer_orders", [dict(order_id=i, customer_id=7, order_time=noon) for i in (1, 2)])
    trips = rows(spark, "runner_orders", [dict(order_id=i, runner_id=3, pickup_time=noon, distance=d, duration=60)
                                          for i, d in ((1, distance), (2, 10.0))])
    runners = rows(spark, "runners", [dict(runner_id=3)])
    total = distance + 10.0
    same = lambda a, b: a == b or (a != a and b != b)
    assert same(delivery.avg_distance_per_customer(items, trips).first()["average"], total / 2)
    assert same(delivery.trip_distance_per_customer(items, trips).first()["average"], total / 2)
    assert same(delivery.runner_weekly_deliveries(trips).first()["total_distance"], total)
    assert same(delivery.runner_scorecard(runners, trips, items).first()["total_distance"], total)
    assert same(delivery.runner_speed_trend(trips).first()["mean_speed_kmh"], total / 2)


@pytest.mark.parametrize("kind, bad, good", [
    (T.DateType(), ["2021-01-07 oops", "2021", "2021-01-07\n"], ["2021-01-07", " 2021-01-07 "]),
    (T.DoubleType(), ["12d", "1e", "0x1"], ["1.0E10", "-2", "NaN", ".5", "Infinity"]),
    (T.TimestampNTZType(), ["2021-01-07 10:00:00+05:00", "2021"], ["2021-01-07 10:00:00", "2021-01-07 10:00:00.123456"]),
    (T.IntegerType(), ["1.5", "99999999999", "7L"], ["7", "-7"]),
])
def test_only_literals_of_the_type_load(spark, kind, bad, good):
    schema = T.StructType([T.StructField("v", kind)])
    validate(spark.createDataFrame([(g,) for g in good] + [(None,)], "v string"), schema)
    for text in bad:
        with pytest.raises(BadValuesError):
            validate(spark.createDataFrame([(text,)], "v string"), schema)


def test_ids_end_with_their_last_digit(spark):
    # made-up malformed message
    feed = rows(spark, "delivery_feed", [dict(order_id="12\n", runner_id="3")])
    assert parse_feed(feed).first()["bad_columns"] == ["order_id"]


def test_a_customer_with_an_empty_code_counts(spark):
    sales = rows(spark, "dish_sales", [dict(customer_id="", product_id=1, order_date=dt.date(2021, 1, 1))])
    menu = rows(spark, "menu", [dict(product_id=1, product_name="soup", price=5)])
    assert approximate.approx_customers_per_product(sales, menu).first()["customers"] == 1


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_hourly_windows_follow_local_time(spark, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    times = [dt.datetime(2021, 1, 1, 10, 5), dt.datetime(2021, 1, 1, 10, 50), dt.datetime(2021, 1, 3)]
    rows(spark, "customer_orders", [dict(order_id=i, order_time=t) for i, t in enumerate(times)]) \
        .write.parquet(str(tmp_path / "customer_orders.parquet"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = jobs.stream_hourly_orders_watermarked(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["window_start"], r["orders"]) for r in found] == [(dt.datetime(2021, 1, 1, 10), 2)]


def test_a_stream_stopped_during_a_write_loses_no_key(spark, tmp_path, monkeypatch):
    rows(spark, "menu", [dict(product_id=1, product_name="soup", price=5)]).write.parquet(str(tmp_path / "menu.parquet"))
    sale = lambda c: rows(spark, "dish_sales", [dict(customer_id=c, product_id=1)])
    sale("a").write.parquet(str(tmp_path / "dish_sales.parquet"))
    assert [tuple(r) for r in jobs.stream_customer_spend(spark, str(tmp_path)).collect()] == [("a", 5)]
    sale("b").write.mode("append").parquet(str(tmp_path / "dish_sales.parquet"))

    def stop(batch, folder, batch_id):
        sinks.record_changes(batch.limit(0), folder, batch_id)
        raise RuntimeError("stopped while writing")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "record_changes", stop)
        with pytest.raises(Exception, match="stopped while writing"):
            jobs.stream_customer_spend(spark, str(tmp_path))
    assert sorted(tuple(r) for r in jobs.stream_customer_spend(spark, str(tmp_path)).collect()) == [("a", 5), ("b", 5)]


def test_topping_ids_too_long_for_a_number_fail(spark):
    recipes = rows(spark, "pizza_recipes", [dict(pizza_id=1, toppings="1, 99999999999999999999")])
    toppings = rows(spark, "pizza_toppings", [dict(topping_id=1, topping_name="basil")])
    with pytest.raises(Exception, match="99999999999999999999"):
        orders.recipe_toppings(recipes, toppings).collect()
