"""The command line lists every job, runs one, and loads CSV exports."""

import os

import pytest

from plateflow import cli
from tests.fixtures import MEMBERS, MENU, SALES


def test_every_result_is_listed():
    jobs = cli.available_jobs()
    for name in ("customer_spend", "runner_scorecard", "restaurant_report", "stream_pickup_lag",
                 "current_delivery_state", "topping_usage"):
        assert name in jobs
    assert all(cli.summary(name, fn) for name, fn in jobs.items())


def test_run_writes_parquet(spark, tables_root, tmp_path):
    out = str(tmp_path / "spend")
    assert cli.main(["run", "item_count", "--tables", os.path.join(tables_root, "sf0.01"),
                     "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_load_csv_exports(spark, tmp_path):
    exports = tmp_path / "csv"
    exports.mkdir()
    for name, rows, header in (("dish_sales", SALES, "customer_id,order_date,product_id"),
                               ("menu", MENU, "product_id,product_name,price"),
                               ("members", MEMBERS, "customer_id,join_date")):
        lines = [header] + [",".join("" if v is None else str(v) for v in r) for r in rows]
        (exports / f"{name}.csv").write_text("\n".join(lines) + "\n")
    counts = cli.load_exports(spark, "restaurant", str(exports), "cli_restaurant")
    assert sorted(tuple(r) for r in counts.collect()) == [("dish_sales", 15), ("members", 2), ("menu", 3)]
    # a made-up export with a deliberately non-numeric price
    (exports / "menu.csv").write_text("product_id,product_name,price\n1,sushi,ten\n")
    with pytest.raises(Exception, match="price"):
        cli.load_exports(spark, "restaurant", str(exports), "cli_restaurant")
    assert spark.table("cli_restaurant.menu").count() == 3
