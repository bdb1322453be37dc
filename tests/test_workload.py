"""Peaks and shifts of made-up deliveries, worked out by hand."""

import datetime as dt

from plateflow.operators import workload
from plateflow.operators.workload import delivery_peaks, runner_shifts
from tests.tables import rows, table
from tests.test_plans import plan_text


def trips(spark, *some):
    return table(spark, "runner_orders", [(o, r, at, 3.0, minutes, why) for o, r, at, minutes, why in some])


def day(d):
    return dt.date(2021, 3, d)


def at(d, h, m=0):
    return dt.datetime(2021, 3, d, h, m)


def test_a_delivery_ends_before_the_next_begins(spark):
    found = delivery_peaks(trips(spark, (1, 1, "2021-03-01 10:00:00", 30, None), (2, 1, "2021-03-01 10:30:00", 30, None),
                                 (3, 2, "2021-03-01 10:59:59", 5, None), (3, 2, "2021-03-01 10:59:59", 5, None)))
    assert rows(found) == [(day(1), 3, 2, dt.datetime(2021, 3, 1, 10, 59, 59))]


def test_deliveries_of_the_day_before_count_from_midnight(spark):
    found = delivery_peaks(trips(
        spark, (1, 1, "2021-03-01 23:50:00", 30, None), (2, 2, "2021-03-01 23:55:00", 5, None),
        (3, 3, "2021-03-02 09:00:00", 10, None), (4, 3, "2021-03-04 00:00:00", 10, None)))
    assert rows(found) == [(day(1), 2, 2, at(1, 23, 55)), (day(2), 1, 1, at(2, 0)), (day(4), 1, 1, at(4, 0))]


def test_a_delivery_of_many_years_counts_on_every_day_and_adds_none(spark):
    years = 5_000_000  # minutes, over nine years
    found = delivery_peaks(trips(spark, (1, 1, "2015-01-01 08:00:00", years, None), (2, 2, "2021-03-01 08:00:00", 60, None)))
    assert rows(found) == [(dt.date(2015, 1, 1), 1, 1, dt.datetime(2015, 1, 1, 8)), (day(1), 1, 2, at(1, 8))]


def test_rows_that_are_no_delivery(spark):
    none = trips(spark, (1, 1, "2021-03-01 08:00:00", 0, None), (2, 1, None, 5, None), (3, 1, "2021-03-01 08:00:00", 5, ""))
    assert rows(delivery_peaks(none)) == rows(runner_shifts(none)) == []


def test_shifts_end_after_a_long_rest_only(spark):
    found = runner_shifts(trips(
        spark, (1, 1, "2021-03-01 22:00:00", 60, None), (2, 1, "2021-03-01 22:30:00", 10, None),
        (3, 1, "2021-03-02 01:00:00", 20, None),   # exactly 120 minutes after 23:00: the same shift
        (4, 1, "2021-03-02 03:21:00", 9, None),    # 121 minutes after 01:20
        (5, 2, "2021-03-01 22:00:00", 5, None), (6, None, "2021-03-01 22:00:00", 5, None)))
    assert rows(found) == [(1, at(1, 22), at(2, 1, 20), 3, 80.0), (1, at(2, 3, 21), at(2, 3, 30), 1, 9.0),
                           (2, at(1, 22), at(1, 22, 5), 1, 5.0)]


def test_a_long_delivery_keeps_a_shift_open_over_days(spark):
    found = runner_shifts(trips(spark, (1, 1, "2021-03-01 08:00:00", 4 * 1440, None), (2, 1, "2021-03-03 08:00:00", 5, None),
                                (3, 1, "2021-03-05 09:00:00", 60, None)))
    assert rows(found) == [(1, at(1, 8), at(5, 10), 3, 4 * 1440 + 60.0)]


def test_couriers_split_by_day_have_the_same_shifts(spark, monkeypatch):
    # made-up deliveries: courier 1 has most, some last for days, some rows come twice or miss a value
    some = [(i, 1 if i % 3 else i % 7, f"2021-03-{i * 5 % 28 + 1:02} {i * 7 % 24:02}:{i % 60:02}:00", 3000 if i % 50 == 0 else i % 90, None)
            for i in range(400)]
    some += some[:50] + [(900, None, "2021-03-01 08:00:00", 5, None), (901, 1, None, 5, None), (902, 1, "2021-03-01 08:00:00", None, None),
                         (903, 1, "2021-03-01 08:00:00", 5, "late")]
    deliveries = trips(spark, *some)
    whole = runner_shifts(deliveries)
    text = plan_text(whole)
    assert text.count(") Exchange\n") == 1, "one shuffle serves every step"
    monkeypatch.setattr(workload, "DELIVERIES_PER_TASK", 60)
    split = runner_shifts(deliveries)
    assert "SortMergeJoin" in plan_text(split) or "BroadcastHashJoin" in plan_text(split)
    assert len(rows(whole)) > 20 and rows(split) == rows(whole)


def test_long_deliveries_of_a_courier_split_by_day(spark, monkeypatch):
    monkeypatch.setattr(workload, "DELIVERIES_PER_TASK", 2)
    test_a_long_delivery_keeps_a_shift_open_over_days(spark)
    test_shifts_end_after_a_long_rest_only(spark)
