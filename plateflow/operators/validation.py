"""Validation reports: rows that silently drop out of, or multiply, results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.operators.common import order_frame


def sales_unknown_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales whose product is null or not on the menu, per product id.

    Columns: product_id, sales, customers (distinct non-null codes).
    These sales vanish from every priced result.
    """
    known = menu.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (sales.join(known, "product_id", "left_anti")
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.countDistinct("customer_id").alias("customers")))


SALES_UNKNOWN_PRODUCTS_SQL = """
SELECT s.product_id, COUNT(*) AS sales, COUNT(DISTINCT s.customer_id) AS customers
FROM dish_sales s
WHERE s.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = s.product_id)
GROUP BY s.product_id
"""


def orders_without_delivery(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders present on only one side of the item-delivery relationship.

    Columns: order_id, side ('items_only' or 'delivery_only'), rows (its
    rows on that side). Both sides are counted per order before the join.
    """
    left = (items.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("item_rows")))
    right = (deliveries.where(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("delivery_rows")))
    joined = left.join(right, "order_id", "full")
    side = F.when(F.col("delivery_rows").isNull(), F.lit("items_only")).otherwise(F.lit("delivery_only"))
    return (joined.where(F.col("item_rows").isNull() | F.col("delivery_rows").isNull())
            .select("order_id", side.alias("side"),
                    F.coalesce("item_rows", "delivery_rows").alias("rows")))


ORDERS_WITHOUT_DELIVERY_SQL = """
WITH l AS (SELECT order_id, COUNT(*) AS item_rows FROM customer_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT order_id, COUNT(*) AS delivery_rows FROM runner_orders
      WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT COALESCE(l.order_id, r.order_id) AS order_id,
       CASE WHEN r.order_id IS NULL THEN 'items_only' ELSE 'delivery_only' END AS side,
       COALESCE(l.item_rows, r.delivery_rows) AS rows
FROM l FULL OUTER JOIN r ON l.order_id = r.order_id
WHERE l.order_id IS NULL OR r.order_id IS NULL
"""


def _blank(c: str) -> F.Column:
    text = F.lower(F.trim(F.col(c)))
    return F.col(c).isNotNull() & text.isin("", "null")


def delivery_consistency_issues(deliveries: DataFrame, items: DataFrame) -> DataFrame:
    """One row per delivery row and rule it breaks.

    Columns: order_id, runner_id, issue. Rules: delivered_without_pickup,
    zero_duration_delivered, blank_cancellation, cancelled_with_values,
    pickup_before_order, unknown_order. Each row meets its order once, via
    the per-order frame (earliest time), so nothing is multiplied.
    """
    orders = order_frame(items).select(
        F.col("order_id").alias("known_order"), F.col("order_time").alias("first_order_time"))
    delivered = F.col("cancellation").isNull()
    cancelled = F.col("cancellation").isNotNull() & ~_blank("cancellation")
    carries_values = (F.col("pickup_time").isNotNull()
                      | (F.col("distance").isNotNull() & (F.col("distance") != 0))
                      | (F.col("duration").isNotNull() & (F.col("duration") != 0)))
    rules = [
        ("delivered_without_pickup", delivered & F.col("pickup_time").isNull()),
        ("zero_duration_delivered", delivered & (F.col("duration").isNull() | (F.col("duration") == 0))),
        ("blank_cancellation", _blank("cancellation")),
        ("cancelled_with_values", cancelled & carries_values),
        ("pickup_before_order", F.col("pickup_time") < F.col("first_order_time")),
        ("unknown_order", F.col("known_order").isNull()),
    ]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                       for name, cond in rules]))
    return (deliveries.join(orders, F.col("order_id") == F.col("known_order"), "left")
            .select("order_id", "runner_id", F.explode(issues).alias("issue")))


DELIVERY_CONSISTENCY_ISSUES_SQL = """
WITH orders AS (
  SELECT order_id, MIN(order_time) AS first_order_time FROM customer_orders
  WHERE order_id IS NOT NULL GROUP BY order_id),
d AS (
  SELECT r.*, o.order_id AS known_order, o.first_order_time,
         r.cancellation IS NOT NULL AND LOWER(TRIM(r.cancellation)) IN ('', 'null') AS blank
  FROM runner_orders r LEFT JOIN orders o ON r.order_id = o.order_id)
SELECT order_id, runner_id, 'delivered_without_pickup' AS issue FROM d
  WHERE cancellation IS NULL AND pickup_time IS NULL
UNION ALL SELECT order_id, runner_id, 'zero_duration_delivered' FROM d
  WHERE cancellation IS NULL AND (duration IS NULL OR duration = 0)
UNION ALL SELECT order_id, runner_id, 'blank_cancellation' FROM d WHERE blank
UNION ALL SELECT order_id, runner_id, 'cancelled_with_values' FROM d
  WHERE cancellation IS NOT NULL AND NOT blank
    AND (pickup_time IS NOT NULL OR (distance IS NOT NULL AND distance <> 0)
         OR (duration IS NOT NULL AND duration <> 0))
UNION ALL SELECT order_id, runner_id, 'pickup_before_order' FROM d WHERE pickup_time < first_order_time
UNION ALL SELECT order_id, runner_id, 'unknown_order' FROM d WHERE known_order IS NULL
"""

# Keys that joins treat as one row per value: (table, key column).
DIMENSION_KEYS = (
    ("menu", "product_id"),
    ("members", "customer_id"),
    ("runners", "runner_id"),
    ("pizza_names", "pizza_id"),
    ("pizza_toppings", "topping_id"),
    ("runner_orders", "order_id"),
)


def repeated_keys(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null key values held by more than one row of one table.

    Columns: table_name, key_value (text), rows, distinct_rows. Rows are
    first grouped whole (which also counts exact copies), then by key.
    """
    whole = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (whole.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"),
                    F.col("rows").cast("long").alias("rows"), "distinct_rows"))


def repeated_dimension_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys repeated in tables that joins treat as one row per key.

    ``tables`` maps the table names of :data:`DIMENSION_KEYS` to DataFrames.
    """
    parts = [repeated_keys(tables[name], name, key) for name, key in DIMENSION_KEYS]
    return reduce(DataFrame.unionByName, parts)


REPEATED_DIMENSION_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value,
       CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS copies FROM {name} GROUP BY ALL) w
WHERE {key} IS NOT NULL GROUP BY {key} HAVING SUM(copies) > 1"""
    for name, key in DIMENSION_KEYS)
