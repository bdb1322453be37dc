"""Steps shared by several results.

Join keys are assumed, not enforced, to be unique in dimension tables:
a product id listed twice in ``menu`` or a member listed twice in
``members`` repeats the matching facts, exactly as a relational join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.columns import elapsed_micros


def priced_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales joined to the menu; null or unknown products drop out.

    The menu is a small dimension, so Spark broadcasts it when its measured
    size is under the broadcast threshold and sort-merges otherwise.
    """
    return sales.join(menu, "product_id")


def member_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Priced sales joined to every member row of the same exact code.

    Members come before the menu, so names and prices are added only after the
    sales have been shuffled. That happens once, on customer_id (or not at all
    when the members table is small enough to broadcast). A customer holding a
    large share of all sales makes one join partition oversized; adaptive
    execution's skew-join handling splits that partition into many tasks,
    each joined against the customer's few member rows. Results then
    aggregate per customer with a map-side partial step.
    """
    return priced_sales(sales.join(members, "customer_id"), menu)


def of_busy_customers(sales: DataFrame) -> Column:
    """Whether a sale is of a customer with a large share of all sales, or of none that is known.

    Finds every customer with at least one in a hundred sales, in one pass, and
    at most a hundred customers. Their sales are best summed before all that a
    customer bought is brought together; for the others that would save little.
    """
    known = sales.where(F.col("customer_id").isNotNull())
    busy = known.freqItems(["customer_id"], 0.01).first()[0] or []
    return F.col("customer_id").isNull() | F.col("customer_id").isin(busy)


def not_cancelled(deliveries: DataFrame) -> DataFrame:
    """Delivery rows whose cancellation is null; '' and 'null' text count as cancelled."""
    return deliveries.where(F.col("cancellation").isNull())


def delivered_items(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every (item, uncancelled delivery row) pair of the same order."""
    return items.join(not_cancelled(deliveries), "order_id")


def delivery_rows_per_order(deliveries: DataFrame) -> DataFrame:
    """Uncancelled delivery rows counted per order, with distance totals.

    Pre-aggregating both sides of the item-delivery join to one row per
    order keeps the join's shuffle at order size and makes a huge order a
    single row instead of a skewed join key.
    """
    return (not_cancelled(deliveries)
            .where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("delivery_rows"),
                 F.count("distance").alias("distance_rows"),
                 F.sum("distance").alias("distance_sum")))


def mean_of(total: Column, count: Column) -> Column:
    """Mean as a double from a total and a count (null when count is 0)."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def order_frame(items: DataFrame) -> DataFrame:
    """One row per non-null order: earliest non-null order time and item rows."""
    return (items.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min("order_time").alias("order_time"),
                 F.count(F.lit(1)).alias("item_count")))


def delivery_lags(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct uncancelled deliveries with their order's time, size and lag.

    Columns: order_id, runner_id, pickup_time, order_time, item_count, lag_us
    (microseconds from order to pickup, null if either time is null). Each
    order counts once per distinct (runner, pickup) delivery, not per item.
    Deliveries are clustered by order_id once; the de-duplication and the
    join with the per-order frame both use that clustering.
    """
    trips = (not_cancelled(deliveries)
             .select("order_id", "runner_id", "pickup_time")
             .repartition("order_id")
             .distinct())
    return (trips.join(order_frame(items), "order_id")
            .withColumn("lag_us", elapsed_micros("order_time", "pickup_time")))


def smallest_struct(*cols: Column) -> Column:
    """``min`` over a struct, compared field by field: a skew-proof arg-min.

    Unlike a window with row_number, this is an ordinary aggregate with a
    map-side partial step, so one customer holding a third of all rows
    still spreads over every task.
    """
    return F.min(F.struct(*cols))


def largest_struct(*cols: Column) -> Column:
    """``max`` over a struct; the arg-max counterpart of :func:`smallest_struct`."""
    return F.max(F.struct(*cols))


def nulls_last_key(c: str) -> list[Column]:
    """Sort fields for a struct min that ranks nulls after all values."""
    return [F.col(c).isNull(), F.col(c)]
