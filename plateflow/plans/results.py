"""One job per batch result: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` with their declared
schemas and returns the operator's lazy result with default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators import (approximate, assortment, delivery, forecasts, kitchen, loyalty, orders, purchases,
                                 repair, validation, workload)
from plateflow.sources.feed import parse_feed, valid_messages
from plateflow.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# purchases


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return purchases.customer_spend(t.dish_sales, t.menu)


def visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.visit_days(_t(spark, tables_dir).dish_sales)


def first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return purchases.first_purchase(t.dish_sales, t.menu)


def top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return purchases.top_product(t.dish_sales, t.menu)


def favorite_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return purchases.favorite_products(t.dish_sales, t.menu)


def customer_loyalty_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return purchases.customer_loyalty_profile(t.dish_sales, t.menu, t.members)


# loyalty


def first_purchase_after_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.first_purchase_after_join(t.dish_sales, t.menu, t.members)


def last_purchase_before_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.last_purchase_before_join(t.dish_sales, t.menu, t.members)


def spend_before_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.spend_before_join(t.dish_sales, t.menu, t.members)


def loyalty_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.loyalty_points(t.dish_sales, t.menu)


def member_period_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.member_period_points(t.dish_sales, t.menu, t.members)


def welcome_week_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.welcome_week_points(t.dish_sales, t.menu, t.members)


def member_monthly_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.member_monthly_points(t.dish_sales, t.menu, t.members)


def membership_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.membership_ledger(t.dish_sales, t.menu, t.members)


def ranked_membership_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.ranked_membership_ledger(t.dish_sales, t.menu, t.members)


# orders


def item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.item_count(_t(spark, tables_dir).customer_orders)


def order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_count(_t(spark, tables_dir).customer_orders)


def orders_per_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_per_runner(_t(spark, tables_dir).runner_orders)


def delivered_orders_per_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.delivered_orders_per_runner(_t(spark, tables_dir).runner_orders)


def items_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.items_per_product(t.customer_orders, t.pizza_names)


def customer_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.customer_product_mix(t.customer_orders, t.pizza_names)


def largest_delivered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.largest_delivered_order(t.customer_orders, t.runner_orders)


def customization_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.customization_split(t.customer_orders, t.runner_orders)


def fully_customized_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.fully_customized_items(t.customer_orders, t.runner_orders)


def items_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.items_by_hour(_t(spark, tables_dir).customer_orders)


def items_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.items_by_weekday(_t(spark, tables_dir).customer_orders)


def delivered_items_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.delivered_items_per_product(t.customer_orders, t.runner_orders, t.pizza_names)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.product_performance(t.customer_orders, t.runner_orders, t.pizza_names)


def order_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.order_fact(t.customer_orders, t.runner_orders)


def daily_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.daily_order_summary(t.customer_orders, t.runner_orders)


def cancellation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.cancellation_reasons(_t(spark, tables_dir).runner_orders)


def item_change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.item_change_lines(_t(spark, tables_dir).customer_orders)


def recipe_toppings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.recipe_toppings(t.pizza_recipes, t.pizza_toppings)


# delivery


def signups_by_week_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.signups_by_week_of_month(_t(spark, tables_dir).runners)


def signups_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.signups_by_week(_t(spark, tables_dir).runners)


def avg_pickup_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return delivery.avg_pickup_minutes(t.customer_orders, t.runner_orders)


def avg_distance_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return delivery.avg_distance_per_customer(t.customer_orders, t.runner_orders)


def trip_distance_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return delivery.trip_distance_per_customer(t.customer_orders, t.runner_orders)


def delivery_duration_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_duration_range(_t(spark, tables_dir).runner_orders)


def delivery_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_success_rate(_t(spark, tables_dir).runner_orders)


def pickup_minutes_per_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return delivery.pickup_minutes_per_runner(t.customer_orders, t.runner_orders)


def prep_minutes_by_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return delivery.prep_minutes_by_order_size(t.customer_orders, t.runner_orders)


def prep_time_by_size_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return delivery.prep_time_by_size_model(t.customer_orders, t.runner_orders)


def delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_speed(_t(spark, tables_dir).runner_orders)


def runner_speed_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.runner_speed_trend(_t(spark, tables_dir).runner_orders)


def runner_weekly_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.runner_weekly_deliveries(_t(spark, tables_dir).runner_orders)


def runner_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return delivery.runner_scorecard(t.runners, t.runner_orders, t.customer_orders)


# validation


def sales_unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return validation.sales_unknown_products(t.dish_sales, t.menu)


def orders_without_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return validation.orders_without_delivery(t.customer_orders, t.runner_orders)


def delivery_consistency_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return validation.delivery_consistency_issues(t.runner_orders, t.customer_orders)


def repeated_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    tables = {name: getattr(t, name) for name, _ in validation.DIMENSION_KEYS}
    return validation.repeated_dimension_keys(tables)


# approximate


def approx_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_order_count(_t(spark, tables_dir).customer_orders)


def approx_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return approximate.approx_customers_per_product(t.dish_sales, t.menu)


def approx_pickup_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return approximate.approx_pickup_lag_quantiles(t.customer_orders, t.runner_orders)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_products(_t(spark, tables_dir).dish_sales)


# further results


def topping_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.topping_usage(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings)


def customer_visit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.customer_visit_gaps(_t(spark, tables_dir).dish_sales)


def member_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.member_cohort_retention(t.dish_sales, t.members)


def hourly_demand_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.hourly_demand_by_weekday(_t(spark, tables_dir).customer_orders)


def runner_onboarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return delivery.runner_onboarding(t.runners, t.runner_orders)


def kitchen_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kitchen.kitchen_tickets(t.customer_orders, t.pizza_recipes, t.pizza_toppings)


def delivery_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.delivery_peaks(_t(spark, tables_dir).runner_orders)


def runner_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.runner_shifts(_t(spark, tables_dir).runner_orders)


def pizza_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return forecasts.pizza_demand_forecast(t.customer_orders, t.pizza_names)


def monthly_dish_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return assortment.monthly_dish_revenue(t.dish_sales, t.menu)


def dishes_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return assortment.dishes_bought_together(t.dish_sales, t.menu)


def dish_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return assortment.dish_recommendations(t.dish_sales, t.menu, t.members)


def reconcile_delivery_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the courier app last reported for each order against the recorded deliveries."""
    t = _t(spark, tables_dir)
    return repair.reconcile_deliveries(valid_messages(parse_feed(t.delivery_feed)), t.runner_orders)


def member_spend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return loyalty.member_spend_change(t.dish_sales, t.menu, t.members)


def customer_return_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.customer_return_chances(_t(spark, tables_dir).dish_sales)


def delivery_time_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return forecasts.delivery_time_estimates(t.customer_orders, t.runner_orders)
