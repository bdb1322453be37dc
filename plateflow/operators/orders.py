"""Order metrics: volumes, products, customisation, time of day, daily summary.

``items`` is ``customer_orders`` (one row per pizza, so order_id repeats),
``deliveries`` is ``runner_orders`` and ``products`` is ``pizza_names``.
A delivery row is uncancelled only when its cancellation is null.

Results over delivered items count every (item, uncancelled delivery row)
pair. Rather than joining raw items to deliveries, both sides are first
reduced to one row per order (partial aggregation before the shuffle); the
pair counts are then products of per-order counts. This keeps the join at
order size and turns a very large order into one row instead of a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.columns import (
    ID_PIECE, changed_item, fully_changed_item, list_pieces, padded_weekday, plain_item, topping_ids)
from plateflow.operators.common import delivery_rows_per_order


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def item_count(items: DataFrame) -> DataFrame:
    """Pizzas ordered: item rows with an order id, cancelled orders included.

    Column: orders (the historical name, although it counts items).
    """
    return items.agg(F.count("order_id").alias("orders"))


ITEM_COUNT_SQL = "SELECT COUNT(order_id) AS orders FROM customer_orders"


def order_count(items: DataFrame) -> DataFrame:
    """Distinct orders placed. Column: orders."""
    return items.agg(F.countDistinct("order_id").alias("orders"))


ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_id) AS orders FROM customer_orders"


def orders_per_runner(deliveries: DataFrame) -> DataFrame:
    """Delivery rows per courier, cancelled ones included; the null courier gets 0.

    Columns: runner_id, delivered. Sorted by runner_id, nulls last.
    """
    return (deliveries.groupBy("runner_id")
            .agg(F.count("runner_id").alias("delivered"))
            .orderBy(F.asc_nulls_last("runner_id")))


ORDERS_PER_RUNNER_SQL = """
SELECT runner_id, COUNT(runner_id) AS delivered FROM runner_orders
GROUP BY runner_id ORDER BY runner_id NULLS LAST
"""


def delivered_orders_per_runner(deliveries: DataFrame) -> DataFrame:
    """Uncancelled delivery rows per courier, 0 when all were cancelled.

    Columns: runner_id, delivered. Never exceeds ``orders_per_runner``.
    """
    return (deliveries.groupBy("runner_id")
            .agg(F.count_if(F.col("cancellation").isNull()).alias("delivered"))
            .orderBy(F.asc_nulls_last("runner_id")))


DELIVERED_ORDERS_PER_RUNNER_SQL = """
SELECT runner_id, COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered
FROM runner_orders GROUP BY runner_id ORDER BY runner_id NULLS LAST
"""


def items_per_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pizzas ordered per (pizza_id, pizza_name), cancelled orders included.

    Columns: pizza_id, pizza_name, total_orders. Ids sharing a name stay
    apart. The name table is a small dimension, joined map-side when its
    measured size allows a broadcast, so items are aggregated once, after it.
    """
    return (items.join(products, "pizza_id")
            .groupBy("pizza_id", "pizza_name")
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.asc_nulls_last("pizza_id")))


ITEMS_PER_PRODUCT_SQL = """
SELECT c.pizza_id, n.pizza_name, COUNT(*) AS total_orders
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.pizza_id, n.pizza_name ORDER BY c.pizza_id
"""


def customer_product_mix(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pizzas of each name per customer, long form, no zero rows.

    Columns: customer_id, pizza_name, total. Ids sharing a name merge.
    """
    return (items.join(products, "pizza_id")
            .groupBy("customer_id", "pizza_name")
            .agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.asc_nulls_last("customer_id")))


CUSTOMER_PRODUCT_MIX_SQL = """
SELECT c.customer_id, n.pizza_name, COUNT(*) AS total
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name ORDER BY c.customer_id NULLS LAST
"""


def _items_per_order(items: DataFrame, *keys: str) -> DataFrame:
    """Item rows per order (and extra keys) with change counts, before any join."""
    return (items.where(F.col("order_id").isNotNull())
            .groupBy("order_id", *keys)
            .agg(F.count(F.lit(1)).alias("n_items"),
                 _count_if(changed_item()).alias("n_changed"),
                 _count_if(plain_item()).alias("n_plain"),
                 _count_if(fully_changed_item()).alias("n_full")))


def _delivered_per_order(items: DataFrame, deliveries: DataFrame, *keys: str) -> DataFrame:
    """Per order (and keys): item counts joined to uncancelled delivery-row counts."""
    return _items_per_order(items, *keys).join(delivery_rows_per_order(deliveries), "order_id")


def largest_delivered_order(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Most delivered (item, delivery row) pairs in one order. Column: total."""
    return (_delivered_per_order(items, deliveries)
            .agg(F.max(F.col("n_items") * F.col("delivery_rows")).alias("total")))


LARGEST_DELIVERED_ORDER_SQL = """
SELECT MAX(n) AS total FROM (
  SELECT c.order_id, COUNT(*) AS n
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.cancellation IS NULL GROUP BY c.order_id) t
"""


def customization_split(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas per customer with at least one change, and with none.

    Columns: customer_id, with_changes, no_changes. Sorted by customer_id.
    """
    per_order = _delivered_per_order(items, deliveries, "customer_id")
    rows = F.col("delivery_rows")
    return (per_order.groupBy("customer_id")
            .agg(F.sum(F.col("n_changed") * rows).alias("with_changes"),
                 F.sum(F.col("n_plain") * rows).alias("no_changes"))
            .orderBy(F.asc_nulls_last("customer_id")))


CUSTOMIZATION_SPLIT_SQL = """
SELECT c.customer_id,
       CAST(SUM(CASE WHEN c.exclusions <> '0' OR c.extras <> '0' THEN 1 ELSE 0 END) AS BIGINT) AS with_changes,
       CAST(SUM(CASE WHEN c.exclusions = '0' AND c.extras = '0' THEN 1 ELSE 0 END) AS BIGINT) AS no_changes
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.cancellation IS NULL
GROUP BY c.customer_id ORDER BY c.customer_id NULLS LAST
"""


def fully_customized_items(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas with both exclusions and extras.

    Column: count_exclusions_extras; 0 when nothing delivered qualifies,
    null when nothing was delivered at all.
    """
    return (_delivered_per_order(items, deliveries)
            .agg(F.sum(F.col("n_full") * F.col("delivery_rows")).alias("count_exclusions_extras")))


FULLY_CUSTOMIZED_ITEMS_SQL = """
SELECT CAST(SUM(CASE WHEN c.exclusions <> '0' AND c.extras <> '0' THEN 1 ELSE 0 END) AS BIGINT)
         AS count_exclusions_extras
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.cancellation IS NULL
"""


def items_by_hour(items: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of the day (0-23, as written; null time is one group).

    Columns: hour, pizza_total. Sorted by hour, null last.
    """
    return (items.groupBy(F.hour("order_time").cast("long").alias("hour"))
            .agg(F.count("order_id").alias("pizza_total"))
            .orderBy(F.asc_nulls_last("hour")))


ITEMS_BY_HOUR_SQL = """
SELECT CAST(EXTRACT(HOUR FROM order_time) AS BIGINT) AS hour, COUNT(order_id) AS pizza_total
FROM customer_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def items_by_weekday(items: DataFrame) -> DataFrame:
    """Pizzas ordered per weekday name padded to nine characters.

    Columns: day_of_week, pizza_ordered. Sorted by count descending, then name.
    """
    return (items.groupBy(padded_weekday("order_time").alias("day_of_week"))
            .agg(F.count("order_id").alias("pizza_ordered"))
            .orderBy(F.desc("pizza_ordered"), F.asc_nulls_last("day_of_week")))


ITEMS_BY_WEEKDAY_SQL = """
SELECT RPAD(DAYNAME(order_time), 9, ' ') AS day_of_week, COUNT(order_id) AS pizza_ordered
FROM customer_orders GROUP BY 1 ORDER BY pizza_ordered DESC, day_of_week NULLS LAST
"""


def delivered_items_per_product(items: DataFrame, deliveries: DataFrame,
                                products: DataFrame) -> DataFrame:
    """Delivered (item, delivery row) pairs per (pizza_id, pizza_name).

    Columns: pizza_id, pizza_name, total_orders. Sorted by pizza_id.
    """
    per_order = (_delivered_per_order(items.where(F.col("pizza_id").isNotNull()),
                                      deliveries, "pizza_id")
                 .groupBy("pizza_id")
                 .agg(F.sum(F.col("n_items") * F.col("delivery_rows")).alias("n")))
    return (per_order.join(products, "pizza_id")
            .groupBy("pizza_id", "pizza_name")
            .agg(F.sum("n").alias("total_orders"))
            .orderBy(F.asc_nulls_last("pizza_id")))


DELIVERED_ITEMS_PER_PRODUCT_SQL = """
SELECT c.pizza_id, n.pizza_name, COUNT(*) AS total_orders
FROM customer_orders c
JOIN runner_orders r ON c.order_id = r.order_id
JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE r.cancellation IS NULL
GROUP BY c.pizza_id, n.pizza_name ORDER BY c.pizza_id
"""


def product_performance(items: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Per (pizza_id, pizza_name): pizzas ordered, delivered, and delivered with changes.

    Columns: pizza_id, pizza_name, ordered, delivered, changed; 0 where a
    pizza has none. Counts follow ``items_per_product`` and
    ``delivered_items_per_product``, so a repeated name row counts again.
    """
    ordered = items.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("ordered"))
    delivered = (_delivered_per_order(items.where(F.col("pizza_id").isNotNull()),
                                      deliveries, "pizza_id")
                 .groupBy("pizza_id")
                 .agg(F.sum(F.col("n_items") * F.col("delivery_rows")).alias("delivered"),
                      F.sum(F.col("n_changed") * F.col("delivery_rows")).alias("changed")))
    stats = ordered.join(delivered, "pizza_id", "full")
    return (products.join(stats, "pizza_id", "left")
            .groupBy("pizza_id", "pizza_name")
            .agg(F.coalesce(F.sum("ordered"), F.lit(0)).cast("long").alias("ordered"),
                 F.coalesce(F.sum("delivered"), F.lit(0)).cast("long").alias("delivered"),
                 F.coalesce(F.sum("changed"), F.lit(0)).cast("long").alias("changed")))


PRODUCT_PERFORMANCE_SQL = """
WITH ordered AS (
  SELECT c.pizza_id, n.pizza_name, COUNT(*) AS ordered
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
  GROUP BY c.pizza_id, n.pizza_name),
delivered AS (
  SELECT c.pizza_id, n.pizza_name, COUNT(*) AS delivered,
         COUNT(*) FILTER (WHERE c.exclusions <> '0' OR c.extras <> '0') AS changed
  FROM customer_orders c
  JOIN runner_orders r ON c.order_id = r.order_id
  JOIN pizza_names n ON c.pizza_id = n.pizza_id
  WHERE r.cancellation IS NULL
  GROUP BY c.pizza_id, n.pizza_name),
pairs AS (SELECT DISTINCT pizza_id, pizza_name FROM pizza_names)
SELECT p.pizza_id, p.pizza_name,
       COALESCE(o.ordered, 0) AS ordered,
       COALESCE(d.delivered, 0) AS delivered,
       COALESCE(d.changed, 0) AS changed
FROM pairs p
LEFT JOIN ordered o ON p.pizza_id = o.pizza_id AND p.pizza_name = o.pizza_name
LEFT JOIN delivered d ON p.pizza_id = d.pizza_id AND p.pizza_name = d.pizza_name
"""


def order_fact(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order: its items and its delivery outcome.

    Columns: order_id, customer_id (smallest), order_time (earliest),
    item_count, delivery_rows, runner_id (smallest), status ('delivered',
    'cancelled' or 'missing'), and pickup_time (earliest), distance and
    duration (largest) over uncancelled rows only.
    """
    uncancelled = F.col("cancellation").isNull()
    orders = (items.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.min("customer_id").alias("customer_id"),
                   F.min("order_time").alias("order_time"),
                   F.count(F.lit(1)).alias("item_count")))
    trips = (deliveries.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("delivery_rows"),
                  F.min("runner_id").alias("runner_id"),
                  F.count_if(uncancelled).alias("uncancelled_rows"),
                  F.min(F.when(uncancelled, F.col("pickup_time"))).alias("pickup_time"),
                  F.max(F.when(uncancelled, F.col("distance"))).alias("distance"),
                  F.max(F.when(uncancelled, F.col("duration"))).alias("duration")))
    status = (F.when(F.col("delivery_rows").isNull(), F.lit("missing"))
              .when(F.col("uncancelled_rows") > 0, F.lit("delivered"))
              .otherwise(F.lit("cancelled")))
    return (orders.join(trips, "order_id", "left")
            .select("order_id", "customer_id", "order_time", "item_count",
                    F.coalesce("delivery_rows", F.lit(0)).alias("delivery_rows"),
                    "runner_id", status.alias("status"),
                    "pickup_time", "distance", "duration"))


ORDER_FACT_SQL = """
WITH orders AS (
  SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time, COUNT(*) AS item_count
  FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id),
trips AS (
  SELECT order_id, COUNT(*) AS delivery_rows, MIN(runner_id) AS runner_id,
         COUNT(*) FILTER (WHERE cancellation IS NULL) AS uncancelled_rows,
         MIN(pickup_time) FILTER (WHERE cancellation IS NULL) AS pickup_time,
         MAX(distance) FILTER (WHERE cancellation IS NULL) AS distance,
         MAX(duration) FILTER (WHERE cancellation IS NULL) AS duration
  FROM runner_orders GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_time, o.item_count,
       COALESCE(t.delivery_rows, 0) AS delivery_rows, t.runner_id,
       CASE WHEN t.delivery_rows IS NULL THEN 'missing'
            WHEN t.uncancelled_rows > 0 THEN 'delivered' ELSE 'cancelled' END AS status,
       t.pickup_time, t.distance, t.duration
FROM orders o LEFT JOIN trips t ON o.order_id = t.order_id
"""


def order_outcomes(deliveries: DataFrame) -> DataFrame:
    """Per order id: whether it has an uncancelled and a cancelled delivery row."""
    return (deliveries.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg((F.count_if(F.col("cancellation").isNull()) > 0).alias("has_delivered"),
                 (F.count_if(F.col("cancellation").isNotNull()) > 0).alias("has_cancelled")))


def daily_order_summary(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order day: pizzas, orders, and delivered, cancelled and unassigned orders.

    Columns: day, items, orders, delivered_orders, cancelled_orders,
    unassigned_orders. An order may be both delivered and cancelled.
    """
    per_day_order = (items.where(F.col("order_time").isNotNull() & F.col("order_id").isNotNull())
                     .groupBy(F.to_date("order_time").alias("day"), "order_id")
                     .agg(F.count(F.lit(1)).alias("n_items")))
    return summarize_days(per_day_order, order_outcomes(deliveries))


def summarize_days(per_day_order: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Daily summary from (day, order_id, n_items) rows and per-order outcomes."""
    joined = per_day_order.join(outcomes, "order_id", "left")
    return (joined.groupBy("day")
            .agg(F.sum("n_items").cast("long").alias("items"),
                 F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.coalesce("has_delivered", F.lit(False))).alias("delivered_orders"),
                 F.count_if(F.coalesce("has_cancelled", F.lit(False))).alias("cancelled_orders"),
                 F.count_if(F.col("has_delivered").isNull()).alias("unassigned_orders")))


DAILY_ORDER_SUMMARY_SQL = """
WITH day_orders AS (
  SELECT CAST(order_time AS DATE) AS day, order_id, COUNT(*) AS n_items
  FROM customer_orders WHERE order_time IS NOT NULL AND order_id IS NOT NULL
  GROUP BY 1, 2),
outcomes AS (
  SELECT order_id,
         COUNT(*) FILTER (WHERE cancellation IS NULL) > 0 AS has_delivered,
         COUNT(*) FILTER (WHERE cancellation IS NOT NULL) > 0 AS has_cancelled
  FROM runner_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT d.day, CAST(SUM(d.n_items) AS BIGINT) AS items, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE o.has_delivered) AS delivered_orders,
       COUNT(*) FILTER (WHERE o.has_cancelled) AS cancelled_orders,
       COUNT(*) FILTER (WHERE o.order_id IS NULL) AS unassigned_orders
FROM day_orders d LEFT JOIN outcomes o ON d.order_id = o.order_id
GROUP BY d.day
"""


def cancellation_reasons(deliveries: DataFrame) -> DataFrame:
    """Delivery rows per exact cancellation text, with distinct orders and couriers.

    Columns: cancellation, attempts, orders, runners.
    """
    return (deliveries.where(F.col("cancellation").isNotNull())
            .groupBy("cancellation")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("runner_id").alias("runners")))


CANCELLATION_REASONS_SQL = """
SELECT cancellation, COUNT(*) AS attempts, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT runner_id) AS runners
FROM runner_orders WHERE cancellation IS NOT NULL GROUP BY cancellation
"""


def _list_is_empty(c: str) -> F.Column:
    text = F.lower(F.trim(F.col(c)))
    return F.col(c).isNull() | text.isin("", "0", "null")


def _id_rows(df: DataFrame, keys: list[str], list_column: str) -> DataFrame:
    """Explode a text list into (keys..., topping_id) rows of its digit pieces."""
    pieces = df.select(*keys, F.explode(list_pieces(list_column)).alias("piece"))
    return (pieces.where(F.col("piece").rlike(ID_PIECE))
            .select(*keys, F.col("piece").cast("long").alias("topping_id")))


def item_change_lines(items: DataFrame) -> DataFrame:
    """One row per item and listed topping: the normalised exclusions and extras.

    Columns: order_id, pizza_id, kind ('exclusion' or 'extra'), topping_id.
    Lists that are null, empty, '0' or 'null' give nothing; pieces are
    trimmed and non-digit pieces skipped. Repeated items and repeated pieces
    give repeated rows. A per-row expansion with generators only (no shuffle,
    no per-element lambdas), so it stays in generated code.
    """
    lists = items.select("order_id", "pizza_id", F.explode(F.array(
        F.struct(F.lit("exclusion").alias("kind"), F.col("exclusions").alias("list")),
        F.struct(F.lit("extra").alias("kind"), F.col("extras").alias("list")))).alias("l"))
    listed = (lists.select("order_id", "pizza_id", "l.kind", "l.list")
              .where(~_list_is_empty("list")))
    return _id_rows(listed, ["order_id", "pizza_id", "kind"], "list")


ITEM_CHANGE_LINES_SQL = """
WITH lists AS (
  SELECT order_id, pizza_id, 'exclusion' AS kind, exclusions AS list FROM customer_orders
  UNION ALL
  SELECT order_id, pizza_id, 'extra' AS kind, extras AS list FROM customer_orders),
pieces AS (
  SELECT order_id, pizza_id, kind, TRIM(UNNEST(STRING_SPLIT(list, ','))) AS piece
  FROM lists WHERE list IS NOT NULL AND LOWER(TRIM(list)) NOT IN ('', '0', 'null'))
SELECT order_id, pizza_id, kind, CAST(piece AS BIGINT) AS topping_id
FROM pieces WHERE REGEXP_FULL_MATCH(piece, '[0-9]+')
"""


def recipe_toppings(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each pizza's standard toppings, one row per (pizza_id, topping_id), with names.

    Columns: pizza_id, topping_id, topping_name (smallest name for the id,
    null if the id is unknown). Repeated recipe rows count once.
    """
    pairs = _id_rows(recipes.where(F.col("toppings").isNotNull()), ["pizza_id"], "toppings").distinct()
    names = toppings.groupBy("topping_id").agg(F.min("topping_name").alias("topping_name"))
    return pairs.join(names, "topping_id", "left").select("pizza_id", "topping_id", "topping_name")


RECIPE_TOPPINGS_SQL = """
WITH pieces AS (
  SELECT pizza_id, TRIM(UNNEST(STRING_SPLIT(toppings, ','))) AS piece
  FROM pizza_recipes WHERE toppings IS NOT NULL),
pairs AS (
  SELECT DISTINCT pizza_id, CAST(piece AS BIGINT) AS topping_id
  FROM pieces WHERE REGEXP_FULL_MATCH(piece, '[0-9]+')),
names AS (SELECT topping_id, MIN(topping_name) AS topping_name FROM pizza_toppings GROUP BY topping_id)
SELECT p.pizza_id, p.topping_id, n.topping_name
FROM pairs p LEFT JOIN names n ON p.topping_id = n.topping_id
"""


def listed_ids(column: str) -> F.Column:
    """The topping ids that :func:`item_change_lines` gives for a list, in order, repeats kept."""
    return F.when(_list_is_empty(column), F.array().cast("array<bigint>")).otherwise(topping_ids(column))


def _distinct_ids(column: str) -> F.Column:
    return F.array_distinct(listed_ids(column))


def topping_usage(items: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                  toppings: DataFrame) -> DataFrame:
    """How often each topping went out on delivered pizzas, for stock planning.

    Columns: topping_id, topping_name, standard_uses (delivered pizzas whose
    standard recipe has it), removed (of those, pizzas that excluded it),
    added (pizzas that asked for it as an extra), total_uses = standard_uses
    - removed + added. Delivered pizzas are (item, uncancelled delivery row)
    pairs as in ``delivered_items_per_product``; a topping listed twice in
    one item's list counts once for that item. Items are reduced per order,
    pizza and topping before meeting deliveries, so no raw item row crosses
    the join.
    """
    recipe = (_id_rows(recipes.where(F.col("toppings").isNotNull()), ["pizza_id"], "toppings")
              .groupBy("pizza_id").agg(F.collect_set("topping_id").alias("recipe")))
    rows = delivery_rows_per_order(deliveries).select("order_id", "delivery_rows")

    def lines(kind: str, ids: F.Column) -> F.Column:
        return F.transform(ids, lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("topping_id")))

    # each item gives one 'standard' line for its pizza and one for each topping it changes
    counted = (items.where(F.col("order_id").isNotNull() & F.col("pizza_id").isNotNull())
               .select("order_id", "pizza_id", F.explode(F.concat(
                   lines("standard", F.array(F.lit(None).cast("long"))),
                   lines("removed", _distinct_ids("exclusions")), lines("added", _distinct_ids("extras")))).alias("c"))
               .groupBy("order_id", "pizza_id", "c.kind", "c.topping_id").agg(F.count(F.lit(1)).alias("n"))
               .join(rows, "order_id")
               .groupBy("pizza_id", "kind", "topping_id").agg(F.sum(F.col("n") * F.col("delivery_rows")).alias("pairs"))
               .join(recipe, "pizza_id", "left"))
    kind, zero = F.col("kind"), F.lit(0).cast("long")
    touched = (F.when(kind == "standard", F.col("recipe"))
               .when((kind == "added") | F.array_contains("recipe", F.col("topping_id")), F.array("topping_id")))
    uses = (counted.select("kind", "pairs", F.explode(touched).alias("topping_id")).groupBy("topping_id")
            .agg(*[F.coalesce(F.sum(F.when(kind == k, F.col("pairs"))), zero).alias(name)
                   for k, name in (("standard", "standard_uses"), ("removed", "removed"), ("added", "added"))]))
    names = toppings.groupBy("topping_id").agg(F.min("topping_name").alias("topping_name"))
    return (uses.join(names, "topping_id", "left")
            .select("topping_id", "topping_name", "standard_uses", "removed", "added",
                    (F.col("standard_uses") - F.col("removed") + F.col("added")).alias("total_uses")))


TOPPING_USAGE_SQL = """
WITH recipe AS (
  SELECT DISTINCT pizza_id, CAST(piece AS BIGINT) AS topping_id FROM (
    SELECT pizza_id, TRIM(UNNEST(STRING_SPLIT(toppings, ','))) AS piece
    FROM pizza_recipes WHERE toppings IS NOT NULL) p
  WHERE REGEXP_FULL_MATCH(piece, '[0-9]+')),
pairs AS (
  SELECT c.* FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.cancellation IS NULL AND c.pizza_id IS NOT NULL),
numbered AS (SELECT *, ROW_NUMBER() OVER () AS pair_id FROM pairs),
lists AS (
  SELECT pair_id, pizza_id, 'removed' AS kind, exclusions AS list FROM numbered
  UNION ALL SELECT pair_id, pizza_id, 'added', extras FROM numbered),
pieces AS (
  SELECT DISTINCT pair_id, pizza_id, kind, CAST(piece AS BIGINT) AS topping_id FROM (
    SELECT pair_id, pizza_id, kind, TRIM(UNNEST(STRING_SPLIT(list, ','))) AS piece
    FROM lists WHERE list IS NOT NULL AND LOWER(TRIM(list)) NOT IN ('', '0', 'null')) x
  WHERE REGEXP_FULL_MATCH(piece, '[0-9]+')),
standard AS (
  SELECT r.topping_id, COUNT(*) AS standard_uses FROM numbered n JOIN recipe r ON n.pizza_id = r.pizza_id
  GROUP BY r.topping_id),
removed AS (
  SELECT p.topping_id, COUNT(*) AS removed FROM pieces p
  JOIN recipe r ON p.pizza_id = r.pizza_id AND p.topping_id = r.topping_id
  WHERE p.kind = 'removed' GROUP BY p.topping_id),
added AS (SELECT topping_id, COUNT(*) AS added FROM pieces WHERE kind = 'added' GROUP BY topping_id),
ids AS (SELECT topping_id FROM standard UNION SELECT topping_id FROM removed UNION SELECT topping_id FROM added),
names AS (SELECT topping_id, MIN(topping_name) AS topping_name FROM pizza_toppings GROUP BY topping_id)
SELECT i.topping_id, nm.topping_name,
       COALESCE(s.standard_uses, 0) AS standard_uses, COALESCE(rm.removed, 0) AS removed,
       COALESCE(a.added, 0) AS added,
       COALESCE(s.standard_uses, 0) - COALESCE(rm.removed, 0) + COALESCE(a.added, 0) AS total_uses
FROM ids i
LEFT JOIN standard s ON i.topping_id = s.topping_id
LEFT JOIN removed rm ON i.topping_id = rm.topping_id
LEFT JOIN added a ON i.topping_id = a.topping_id
LEFT JOIN names nm ON i.topping_id = nm.topping_id
"""


def hourly_demand_by_weekday(items: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per (weekday, hour of day), for staffing kitchens and couriers.

    Columns: day_of_week (English name padded to nine characters),
    weekday_number (1 = Monday ... 7 = Sunday), hour, pizzas (item rows),
    orders (distinct order ids). Rows without an order time or order id are
    left out.
    """
    timed = items.where(F.col("order_time").isNotNull() & F.col("order_id").isNotNull())
    return (timed.groupBy(padded_weekday("order_time").alias("day_of_week"),
                          (F.weekday("order_time") + 1).cast("long").alias("weekday_number"),
                          F.hour("order_time").cast("long").alias("hour"))
            .agg(F.count(F.lit(1)).alias("pizzas"), F.countDistinct("order_id").alias("orders")))


HOURLY_DEMAND_BY_WEEKDAY_SQL = """
SELECT RPAD(DAYNAME(order_time), 9, ' ') AS day_of_week, CAST(ISODOW(order_time) AS BIGINT) AS weekday_number,
       CAST(EXTRACT(HOUR FROM order_time) AS BIGINT) AS hour,
       COUNT(*) AS pizzas, COUNT(DISTINCT order_id) AS orders
FROM customer_orders WHERE order_time IS NOT NULL AND order_id IS NOT NULL
GROUP BY 1, 2, 3
"""
