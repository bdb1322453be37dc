"""Purchases: spend, visits, first and favourite products, customer profiles.

Customer codes are compared exactly (case and trailing spaces matter) and
null codes form one group, as SQL grouping does. Sales with a null or
unknown product drop out of every priced result; ``sales_unknown_products``
reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.operators.common import nulls_last_key, priced_sales, smallest_struct


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's purchases.

    Columns: customer_id, total_spent. Sorted by customer_id, nulls last.
    """
    return (priced_sales(sales, menu)
            .groupBy("customer_id")
            .agg(F.sum("price").cast("long").alias("total_spent"))
            .orderBy(F.asc_nulls_last("customer_id")))


CUSTOMER_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
ORDER BY s.customer_id NULLS LAST
"""


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, every customer included.

    Columns: customer_id, count. No menu check is made. The distinct count
    is planned as two aggregations keyed first by (customer, day), so a
    dominant customer is spread over its days.
    """
    return sales.groupBy("customer_id").agg(F.countDistinct("order_date").alias("count"))


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS count
FROM dish_sales GROUP BY customer_id
"""


def first_purchase(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The first item each customer bought: earliest date, then smallest name.

    Columns: customer_id, product_name. Null dates and names rank last. An
    aggregate arg-min rather than a window, so the result does not depend on
    row order or partitioning and a dominant customer is not one task.
    """
    first = smallest_struct(*nulls_last_key("order_date"), *nulls_last_key("product_name"))
    return (priced_sales(sales, menu)
            .groupBy("customer_id")
            .agg(first.alias("first"))
            .select("customer_id", F.col("first.product_name").alias("product_name")))


FIRST_PURCHASE_SQL = """
SELECT customer_id, product_name FROM (
  SELECT s.customer_id, m.product_name,
         ROW_NUMBER() OVER (PARTITION BY s.customer_id
                            ORDER BY s.order_date NULLS LAST, m.product_name NULLS LAST) AS rn
  FROM dish_sales s JOIN menu m ON s.product_id = m.product_id) ranked
WHERE rn = 1
"""


def top_product(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased product names.

    Columns: product_name, total_purchase. Products sharing a name merge;
    ties go to the smaller name, null last. A global top-k: each task keeps
    its own k best and only those meet in the final step.
    """
    return (priced_sales(sales, menu)
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("total_purchase"))
            .orderBy(F.desc("total_purchase"), F.asc_nulls_last("product_name"))
            .limit(k))


TOP_PRODUCT_SQL = """
SELECT m.product_name, COUNT(*) AS total_purchase
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY m.product_name
ORDER BY total_purchase DESC, m.product_name NULLS LAST
LIMIT 1
"""


def favorite_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased product names, keeping every tie.

    Columns: customer_id, product_name, order_count, where order_count
    counts sales with a non-null customer (so the null-code group ties at 0).
    The window runs over (customer, name) counts, whose size per customer is
    bounded by the menu, never over raw sales.
    """
    counts = (priced_sales(sales, menu)
              .groupBy("customer_id", "product_name")
              .agg(F.count("customer_id").alias("order_count")))
    best = F.max("order_count").over(Window.partitionBy("customer_id"))
    return (counts.withColumn("best", best)
            .where(F.col("order_count") == F.col("best"))
            .select("customer_id", "product_name", "order_count"))


FAVORITE_PRODUCTS_SQL = """
WITH counts AS (
  SELECT s.customer_id, m.product_name, COUNT(s.customer_id) AS order_count
  FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, m.product_name)
SELECT customer_id, product_name, order_count FROM (
  SELECT *, MAX(order_count) OVER (PARTITION BY customer_id) AS best FROM counts) c
WHERE order_count = best
"""


def customer_loyalty_profile(sales: DataFrame, menu: DataFrame, members: DataFrame,
                             rate: int = 10, multiplier: int = 2,
                             bonus_products=(1,)) -> DataFrame:
    """One row per customer code: spend, visit days, first item, points, membership.

    Columns: customer_id, total_spent, visit_days, first_product,
    total_points, member_since. Spend, first item and points come from one
    pass over priced sales; visit days from all sales; member_since is the
    earliest non-null join date for the code.
    """
    from plateflow.operators.loyalty import sale_points

    visits = (sales.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.countDistinct("order_date").alias("visit_days")))
    first = smallest_struct(*nulls_last_key("order_date"), *nulls_last_key("product_name"))
    priced = (priced_sales(sales, menu)
              .where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.sum("price").cast("long").alias("total_spent"),
                   first.alias("first"),
                   F.sum(sale_points(rate, multiplier, bonus_products)).alias("total_points")))
    since = members.groupBy("customer_id").agg(F.min("join_date").alias("member_since"))
    return (visits.join(priced, "customer_id", "left")
            .join(since, "customer_id", "left")
            .select("customer_id", "total_spent", "visit_days",
                    F.col("first.product_name").alias("first_product"),
                    "total_points", "member_since"))


CUSTOMER_LOYALTY_PROFILE_SQL = """
WITH priced AS (
  SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price
  FROM dish_sales s JOIN menu m ON s.product_id = m.product_id),
visits AS (
  SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days
  FROM dish_sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
spend AS (
  SELECT customer_id, CAST(SUM(price) AS BIGINT) AS total_spent,
         CAST(SUM(CAST(price AS BIGINT) * 10 * CASE WHEN product_id = 1 THEN 2 ELSE 1 END) AS BIGINT)
           AS total_points
  FROM priced GROUP BY customer_id),
firsts AS (
  SELECT customer_id, product_name AS first_product FROM (
    SELECT customer_id, product_name,
           ROW_NUMBER() OVER (PARTITION BY customer_id
                              ORDER BY order_date NULLS LAST, product_name NULLS LAST) AS rn
    FROM priced) r WHERE rn = 1),
since AS (SELECT customer_id, MIN(join_date) AS member_since FROM members GROUP BY customer_id)
SELECT v.customer_id, s.total_spent, v.visit_days, f.first_product, s.total_points, m.member_since
FROM visits v
LEFT JOIN spend s ON v.customer_id = s.customer_id
LEFT JOIN firsts f ON v.customer_id = f.customer_id
LEFT JOIN since m ON v.customer_id = m.customer_id
"""


def customer_visit_gaps(sales: DataFrame) -> DataFrame:
    """How often each customer comes back: visit days and the mean gap between them.

    Columns: customer_id, visit_days, first_visit, last_visit,
    avg_days_between_visits (null with a single visit day). The gaps between
    consecutive visit days add up to last minus first, so the mean needs
    only per-customer totals, never an ordering of one customer's rows.
    """
    visits = (sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id")
              .agg(F.countDistinct("order_date").alias("visit_days"),
                   F.min("order_date").alias("first_visit"),
                   F.max("order_date").alias("last_visit")))
    gap = F.try_divide(F.datediff("last_visit", "first_visit").cast("double"),
                       (F.col("visit_days") - 1).cast("double"))
    return visits.withColumn("avg_days_between_visits", F.when(F.col("visit_days") > 1, gap))


CUSTOMER_VISIT_GAPS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days, MIN(order_date) AS first_visit,
       MAX(order_date) AS last_visit,
       CASE WHEN COUNT(DISTINCT order_date) > 1
            THEN CAST(DATE_DIFF('day', MIN(order_date), MAX(order_date)) AS DOUBLE)
                 / CAST(COUNT(DISTINCT order_date) - 1 AS DOUBLE) END AS avg_days_between_visits
FROM dish_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
"""
