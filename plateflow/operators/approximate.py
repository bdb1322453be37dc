"""Approximate results for dashboards over very large tables.

Distinct counts use Theta sketches: each task builds a bounded sketch, the
sketches merge, and nothing proportional to the number of distinct values
crosses the network. Below the sketch's nominal size the count is exact.
Quantiles use Spark's percentile sketch per group, merged the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.columns import micros_to_minutes
from plateflow.operators.common import delivery_lags, priced_sales

# log2 of the Theta sketch's nominal entries: 2^16 keeps the relative
# standard error near 0.4%, and counts below 65,536 exact.
ORDER_SKETCH_LG_K = 16
# 2^14 entries: about 0.8% relative standard error; exact below 16,384.
CUSTOMER_SKETCH_LG_K = 14
# Rank accuracy of the percentile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def _theta_count(col: str | F.Column, lg_k: int) -> F.Column:
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_k)), F.lit(0)).cast("long")


def approx_order_count(items: DataFrame) -> DataFrame:
    """Approximate number of distinct non-null order ids; 0 on an empty table.

    Column: orders.
    """
    return items.agg(_theta_count("order_id", ORDER_SKETCH_LG_K).alias("orders"))


def approx_customers_per_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Approximate distinct customers per product name among priced sales.

    Columns: product_name, customers. The set of names is exact; counts
    below the sketch size are exact too. Sketches leave out empty text, so
    codes are counted with a fixed character in front.
    """
    return (priced_sales(sales, menu)
            .groupBy("product_name")
            .agg(_theta_count(F.concat(F.lit("#"), "customer_id"), CUSTOMER_SKETCH_LG_K).alias("customers")))


def approx_pickup_lag_quantiles(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order-to-pickup minutes per courier.

    Columns: runner_id, orders (exact), p50_minutes, p90_minutes. Each
    quantile is one of the courier's own lags, with rank error at most
    n / 10,000 (exact for small couriers).
    """
    lags = (delivery_lags(items, deliveries)
            .where(F.col("runner_id").isNotNull() & F.col("lag_us").isNotNull())
            .withColumn("lag_minutes", micros_to_minutes(F.col("lag_us"))))
    q = F.percentile_approx("lag_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return (lags.groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("runner_id", "orders",
                    F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes")))


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all sales, with their counts.

    Columns: product_id, purchases. Counting per product is a hash
    aggregation whose map side already collapses each task to one row per
    product seen, so the counts come out exact at the cost a sketch would
    have; the total is a scalar subquery, not a join.
    """
    rows = sales.where(F.col("product_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"))
    return counts.where(F.col("purchases") >= F.lit(float(share)) * total)
