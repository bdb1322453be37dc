"""Forecasts learn from the past only, cover every day, and are about right."""

import datetime as dt

import pandas as pd

from plateflow.operators.forecasts import customer_return_chances, delivery_time_estimates, pizza_demand_forecast
from plateflow.sources.tables import Tables
from tests.tables import rows, table


def orders(spark, days):
    return table(spark, "customer_orders", [(i, 1, pizza, "0", "0", f"{day} 12:00:00") for i, (day, pizza) in enumerate(days)])


def weekly(first, weeks, *pizzas):
    start = dt.date.fromisoformat(first)
    return [(start + dt.timedelta(weeks=w), p) for w in range(weeks) for p in pizzas]


def test_forecast_follows_the_weekday_and_covers_every_day(spark):
    names = table(spark, "pizza_names", [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    # four weeks before Monday 2021-03-29: on Mondays pizza 1 twice and pizza 2 once, on Tuesdays pizza 1 once
    past = weekly("2021-03-01", 4, 1, 1, 2) + weekly("2021-03-02", 4, 1)
    later = [("2021-03-29", 1), ("2021-03-29", 1), ("2021-03-31", 3), ("2021-04-01", 1)]
    found = pizza_demand_forecast(orders(spark, past + later), names, "2021-03-29", 3)
    monday, tuesday, wednesday = (dt.date(2021, 3, d) for d in (29, 30, 31))
    assert rows(found) == [
        (1, monday, 2, 2.25), (1, tuesday, 0, 0.75), (1, wednesday, 0, 0.0),
        (2, monday, 0, 0.75), (2, tuesday, 0, 0.25), (2, wednesday, 0, 0.0),
        (3, monday, 0, 0.0), (3, tuesday, 0, 0.0), (3, wednesday, 1, 0.0)]
    only_past = pizza_demand_forecast(orders(spark, past), names, "2021-03-29", 3)
    assert rows(only_past, "pizza_id", "day", "forecast") == rows(found, "pizza_id", "day", "forecast")


def test_forecast_without_any_orders_is_zero(spark):
    found = pizza_demand_forecast(orders(spark, []), table(spark, "pizza_names", [(1, "a")]), "2021-03-29", 2)
    assert rows(found) == [(1, dt.date(2021, 3, 29), 0, 0.0), (1, dt.date(2021, 3, 30), 0, 0.0)]


def test_forecast_is_no_worse_than_the_mean_of_the_weekday(spark, tables_root):
    t = Tables(spark, f"{tables_root}/sf0.1")
    found = pizza_demand_forecast(t.customer_orders, t.pizza_names).toPandas()
    made = t.customer_orders.select("pizza_id", "order_time").toPandas().dropna()
    start = pd.Timestamp("2021-12-01")
    recent = made[(made.order_time < start) & (made.order_time >= start - pd.Timedelta(weeks=8))]
    mean = recent.groupby(["pizza_id", recent.order_time.dt.weekday]).size() / 8
    plain = [mean.get((p, d.weekday()), 0.0) for p, d in zip(found.pizza_id, found.day)]
    assert (found.forecast - found.pizzas).abs().mean() <= 1.2 * (plain - found.pizzas).abs().mean()


def test_chances_follow_how_often_customers_came(spark):
    # regulars come every week; the others came once, at different times
    visits = [(f"r{i}", dt.date(2021, 1, 1) + dt.timedelta(days=7 * w + i % 7), 1) for i in range(300) for w in range(60)]
    visits += [(f"o{i}", dt.date(2021, 1, 1) + dt.timedelta(days=i), 1) for i in range(300)]
    sales = visits + visits[:5] + [("r1 ", dt.date(2022, 2, 1), 1), (None, dt.date(2021, 1, 1), 1), ("x", None, 1)]
    found = customer_return_chances(table(spark, "dish_sales", sales), "2022-01-01", 30).collect()
    chances = {r["customer_id"]: r["chance"] for r in found}
    assert len(found) == 600 and all(r["returned"] == (r["customer_id"][0] == "r") for r in found)
    assert min(c for k, c in chances.items() if k[0] == "r") > 0.7 > 0.3 > max(c for k, c in chances.items() if k[0] == "o")
    past = [row for row in sales if row[1] is None or row[1] < dt.date(2022, 1, 1)]
    before = customer_return_chances(table(spark, "dish_sales", past), "2022-01-01", 30)
    assert {r["customer_id"]: r["chance"] for r in before.collect()} == chances


def test_chances_without_a_past_are_even(spark):
    found = customer_return_chances(table(spark, "dish_sales", [("a", "2021-12-31", 1), ("b", "2022-01-01", 1)]), "2022-01-01")
    assert rows(found) == [("a", 0.5, False)]


def test_chances_beat_the_share_of_all(spark, tables_root):
    t = Tables(spark, f"{tables_root}/sf0.1")
    found = customer_return_chances(t.dish_sales).toPandas()
    came = found.returned.astype(float)
    assert ((found.chance - came) ** 2).mean() <= 0.97 * ((came.mean() - came) ** 2).mean()


def test_estimates_are_medians_of_like_orders(spark):
    def order(i, day, size, far, minutes, runner=1):
        return ([(i, 1, 1, "0", "0", f"{day} 12:00:00")] * size,
                [] if far is None else [(i, runner, f"{day} 12:10:00", far, minutes - 10, None)])

    past = [order(i, "2021-11-01", 1, 4.2, 30 + i % 3) for i in range(30)]
    past += [order(100 + i, "2021-11-02", 2, 4.9, 60) for i in range(29)]
    new = [order(200, "2021-12-01", 1, 5.9, 25), order(201, "2021-12-01", 2, 4.0, 99), order(202, "2021-12-01", 1, 50.0, 12),
           order(203, "2021-12-02", 3, None, None)]
    items, trips = ([row for o in past + new for row in o[n]] for n in (0, 1))
    found = delivery_time_estimates(table(spark, "customer_orders", items), table(spark, "runner_orders", trips))
    assert rows(found, "order_id", "estimated_minutes", "actual_minutes") == [
        (200, 31.0, 25.0), (201, 32.0, 99.0), (202, 32.0, 12.0), (203, 32.0, None)]
    nothing = delivery_time_estimates(table(spark, "customer_orders", new[0][0]), table(spark, "runner_orders", []))
    assert rows(nothing, "order_id", "estimated_minutes", "actual_minutes") == [(200, 45.0, None)]


def test_estimates_beat_the_median_of_all(spark, tables_root):
    t = Tables(spark, f"{tables_root}/sf0.1")
    found = delivery_time_estimates(t.customer_orders, t.runner_orders).toPandas()
    earlier = delivery_time_estimates(t.customer_orders, t.runner_orders, "2020-01-01").toPandas()
    median = earlier[earlier.order_time < "2021-12-01"].actual_minutes.median()
    known = found.dropna(subset=["actual_minutes"])
    assert found.estimated_minutes.min() > 0 and len(known) > 500
    assert ((known.actual_minutes - known.estimated_minutes).abs().mean()
            <= 0.8 * (known.actual_minutes - median).abs().mean())
