"""Area reports: compute every result of an area and write each as its own table.

Each report reads the typed input tables, computes every result with
default parameters, and writes each result by overwrite to a table named
after it. Rerunning, or restarting after a failure, leaves the same tables.
The returned DataFrame lists (result, rows), counted from the written tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import combined, delivery, loyalty, orders, purchases
from plateflow.session import shared_dir
from plateflow.sources.loading import default_location, write_table
from plateflow.sources.tables import Tables

Builder = Callable[[Tables], DataFrame]

PURCHASE_RESULTS = ("customer_spend", "first_purchase", "top_product", "favorite_products", "loyalty_points")
JOINING_RESULTS = ("first_purchase_after_join", "last_purchase_before_join", "spend_before_join", "member_period_points")

PIZZA_RESULTS: dict[str, Builder] = {
    "item_count": lambda t: orders.item_count(t.customer_orders),
    "order_count": lambda t: orders.order_count(t.customer_orders),
    "orders_per_runner": lambda t: orders.orders_per_runner(t.runner_orders),
    "items_per_product": lambda t: orders.items_per_product(t.customer_orders, t.pizza_names),
    "customer_product_mix": lambda t: orders.customer_product_mix(t.customer_orders, t.pizza_names),
    "largest_delivered_order": lambda t: orders.largest_delivered_order(t.customer_orders, t.runner_orders),
    "customization_split": lambda t: orders.customization_split(t.customer_orders, t.runner_orders),
    "fully_customized_items": lambda t: orders.fully_customized_items(t.customer_orders, t.runner_orders),
    "items_by_hour": lambda t: orders.items_by_hour(t.customer_orders),
    "items_by_weekday": lambda t: orders.items_by_weekday(t.customer_orders),
}

RUNNER_RESULTS: dict[str, Builder] = {
    "signups_by_week_of_month": lambda t: delivery.signups_by_week_of_month(t.runners),
    "avg_pickup_minutes": lambda t: delivery.avg_pickup_minutes(t.customer_orders, t.runner_orders),
    "avg_distance_per_customer": lambda t: delivery.avg_distance_per_customer(t.customer_orders, t.runner_orders),
    "delivery_duration_range": lambda t: delivery.delivery_duration_range(t.runner_orders),
    "delivery_success_rate": lambda t: delivery.delivery_success_rate(t.runner_orders),
}


def write_report(spark: SparkSession, tables_dir: str, builders: dict[str, Builder],
                 namespace: str, location: str | None = None, parallel_jobs: int = 4) -> DataFrame:
    """Compute and overwrite one table per result; return (result, rows).

    The results are independent Spark jobs, submitted from ``parallel_jobs``
    threads so that small results do not leave the cluster idle while one
    job finishes; each write is still a single overwrite of its own table.
    """
    tables = Tables(spark, tables_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`"
              f" LOCATION '{(location or default_location(spark)).rstrip('/')}/{namespace}.db'")

    def write(item):
        name, build = item
        return name, write_table(build(tables), f"{namespace}.{name}", "overwrite", location)

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(write, builders.items()))
    counts = [table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), "rows")
              for name, table in written]
    return reduce(DataFrame.unionByName, counts)


def restaurant_report(spark: SparkSession, tables_dir: str, namespace: str = "restaurant_report",
                      location: str | None = None) -> DataFrame:
    """The twelve purchase and loyalty results, each written to its own table.

    Nine of them are read from two small aggregates of the sales, which are
    stored in the shared checkpoint folder first.
    """
    t = Tables(spark, tables_dir)
    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        products = pool.submit(lambda: combined.purchase_results(
            combined.customer_products(t.dish_sales, t.menu).checkpoint()))
        around = pool.submit(lambda: combined.joining_results(
            combined.purchases_around_joining(t.dish_sales, t.menu, t.members).checkpoint()))
        # the three that read the sales themselves come first and run meanwhile
        builders: dict[str, Builder] = {
            "ranked_membership_ledger": lambda t: loyalty.ranked_membership_ledger(t.dish_sales, t.menu, t.members),
            "membership_ledger": lambda t: loyalty.membership_ledger(t.dish_sales, t.menu, t.members),
            "visit_days": lambda t: purchases.visit_days(t.dish_sales)}
        for names, results in ((PURCHASE_RESULTS, products), (JOINING_RESULTS, around)):
            builders |= {name: lambda _, name=name, results=results: results.result()[name] for name in names}
        return write_report(spark, tables_dir, builders, namespace, location)


def pizza_metrics_report(spark: SparkSession, tables_dir: str, namespace: str = "pizza_metrics_report",
                         location: str | None = None) -> DataFrame:
    """The ten order results, each written to its own table."""
    return write_report(spark, tables_dir, PIZZA_RESULTS, namespace, location)


def runner_experience_report(spark: SparkSession, tables_dir: str,
                             namespace: str = "runner_experience_report",
                             location: str | None = None) -> DataFrame:
    """The five courier and customer experience results, each written to its own table."""
    return write_report(spark, tables_dir, RUNNER_RESULTS, namespace, location)
