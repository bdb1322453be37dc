"""Results over a few made-up rows of every table, worked out by hand."""

import datetime as dt

import pytest

from plateflow.plans import reports, results
from tests.tables import rows, table

TABLES = {
    "menu": [(1, "Soup", 5), (2, "Rice", 7), (3, "Tea", None)],
    "members": [("a", "2021-05-10"), ("a", "2021-06-01"), ("b", None)],
    "dish_sales": [("a", "2021-05-01", 2), ("a", "2021-05-10", 1), ("a", "2021-06-02", 2), ("a", "2021-06-02", 2),
                   ("b", "2021-05-01", 3), ("c", "2021-05-02", 9), (None, "2021-05-01", None), ("a ", "2021-05-01", 1)],
    "customer_orders": [
        (1, 10, 1, "0", "0", "2021-03-01 12:00:00"), (1, 10, 2, "4", "0", "2021-03-01 12:00:00"),
        (1, 10, 2, "4", "0", "2021-03-01 12:00:00"), (2, 11, 1, "0", "1, 5", "2021-03-01 18:00:00"),
        (2, 9, 1, None, "0", None), (3, 11, 1, "0", "0", "2021-03-02 09:30:00"), (4, None, 7, "0", "0", "2021-03-02 10:00:00")],
    "runner_orders": [
        (1, 5, "2021-03-01 12:10:00", 10.0, 20, None), (1, 6, "2021-03-01 12:30:00", 4.0, 12, None),
        (2, 5, None, 0.0, 0, "Customer Cancellation"), (2, 5, "2021-03-01 18:10:00", None, 15, ""),
        (3, 5, "2021-03-02 09:20:00", 12.0, 30, None), (3, 5, "2021-03-02 09:20:00", 12.0, 30, None),
        (9, None, None, None, None, None)],
    "runners": [(5, "2021-01-05"), (5, "2021-01-03"), (8, None)],
    "pizza_names": [(1, "M"), (2, "V"), (3, "X")],
    "pizza_recipes": [(1, "1, 4"), (2, "4,5")],
    "pizza_toppings": [(1, "a"), (4, "d"), (5, "e"), (5, "e")],
}


def day(month, d):
    return dt.date(2021, month, d)


def at(d, hour, minute=0):
    return dt.datetime(2021, 3, d, hour, minute)


EXPECTED = {
    "customer_loyalty_profile": [
        ("a", 26, 3, "Rice", 310, day(5, 10)), ("b", None, 1, "Tea", None, None), ("c", None, 1, None, None, None),
        ("a ", 5, 1, "Soup", 100, None)],
    "member_monthly_points": [("a", day(5, 1), 100, 1), ("a", day(6, 1), 140, 2)],
    "member_cohort_retention": [(day(5, 1), 0, 1, 1, 1.0), (day(5, 1), 1, 1, 1, 1.0)],
    "sales_unknown_products": [(9, 1, 1), (None, 1, 0)],
    "order_fact": [
        (1, 10, at(1, 12), 3, 2, 5, "delivered", at(1, 12, 10), 10.0, 20), (2, 9, at(1, 18), 2, 2, 5, "cancelled", None, None, None),
        (3, 11, at(2, 9, 30), 1, 2, 5, "delivered", at(2, 9, 20), 12.0, 30),
        (4, None, at(2, 10), 1, 0, None, "missing", None, None, None)],
    "daily_order_summary": [(day(3, 1), 4, 2, 1, 1, 0), (day(3, 2), 2, 2, 1, 0, 1)],
    "cancellation_reasons": [("Customer Cancellation", 1, 1, 1), ("", 1, 1, 1)],
    "item_change_lines": [(1, 2, "exclusion", 4), (1, 2, "exclusion", 4), (2, 1, "extra", 1), (2, 1, "extra", 5)],
    # order 1 went out with two couriers and order 3 is recorded twice, so their pizzas count twice
    "product_performance": [(1, "M", 4, 4, 0), (2, "V", 2, 4, 4), (3, "X", 0, 0, 0)],
    "topping_usage": [(1, "a", 4, 0, 0, 4), (4, "d", 8, 4, 0, 4), (5, "e", 4, 0, 0, 4)],
    "hourly_demand_by_weekday": [("Monday   ", 1, 12, 3, 1), ("Monday   ", 1, 18, 1, 1), ("Tuesday  ", 2, 9, 1, 1),
                                 ("Tuesday  ", 2, 10, 1, 1)],
    "trip_distance_per_customer": [(10, 2, 7.0), (11, 1, 12.0)],
    "runner_speed_trend": [(5, 2, 27.0, -6.0), (6, 1, 20.0, None)],
    "runner_weekly_deliveries": [(5, 9, day(2, 26), 2, 22.0, 50), (6, 9, day(2, 26), 1, 4.0, 12)],
    "runner_onboarding": [(5, day(1, 3), at(1, 12, 10), 57, 3), (8, None, None, None, 0)],
    "orders_without_delivery": [(4, "items_only", 1), (9, "delivery_only", 1)],
    "delivery_consistency_issues": [
        (2, 5, "blank_cancellation"), (3, 5, "pickup_before_order"), (3, 5, "pickup_before_order"),
        (9, None, "delivered_without_pickup"), (9, None, "zero_duration_delivered"), (9, None, "unknown_order")],
    "repeated_dimension_keys": [
        ("members", "a", 2, 2), ("runners", "5", 2, 2), ("pizza_toppings", "5", 2, 1), ("runner_orders", "1", 2, 2),
        ("runner_orders", "2", 2, 2), ("runner_orders", "3", 2, 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("small"))
    for name, some in TABLES.items():
        table(spark, name, some).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("name", EXPECTED)
def test_result_by_hand(spark, folder, name):
    assert rows(getattr(results, name)(spark, folder)) == sorted(EXPECTED[name], key=repr)


def test_visit_gaps(spark, folder):
    found = {r[0]: tuple(r)[1:] for r in results.customer_visit_gaps(spark, folder).collect()}
    assert found["a"] == (3, day(5, 1), day(6, 2), 16.0) and found["b"] == (1, day(5, 1), day(5, 1), None)


def test_scorecard(spark, folder):
    found = results.runner_scorecard(spark, folder)
    assert rows(found, "runner_id", "registration_date", "assigned", "success_pct", "avg_speed_kmh", "total_distance") == [
        (5, day(1, 3), 5, 80.0, 27.0, 22.0), (6, None, 1, 100.0, 20.0, 4.0), (8, None, 0, None, None, None)]


@pytest.mark.parametrize("report,known", [
    (reports.restaurant_report, {"customer_spend": 3, "first_purchase": 3, "top_product": 1, "membership_ledger": 10}),
    (reports.pizza_metrics_report, {"item_count": 1, "order_count": 1, "largest_delivered_order": 1, "items_per_product": 2}),
    (reports.runner_experience_report, {"avg_pickup_minutes": 1, "avg_distance_per_customer": 2, "delivery_duration_range": 1})])
def test_reports_write_every_result_and_can_run_again(spark, folder, tmp_path, report, known):
    first = dict(rows(report(spark, folder, "small_report", str(tmp_path))))
    assert known.items() <= first.items()
    written = {name: rows(spark.table(f"small_report.{name}")) for name in first}
    assert {name: len(some) for name, some in written.items()} == first
    assert dict(rows(report(spark, folder, "small_report", str(tmp_path)))) == first
    assert {name: rows(spark.table(f"small_report.{name}")) for name in first} == written
