"""Deliveries under way: how many at once, and the shifts that couriers work.

A delivery is a distinct (order_id, runner_id, pickup_time, duration) of the
uncancelled rows that have a pickup time and a duration above 0. It is under
way from its pickup, included, until ``duration`` minutes later, not included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.columns import elapsed_micros, micros_to_minutes
from plateflow.operators.common import not_cancelled


def _minutes(count: str | Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), count)


def trips_under_way(deliveries: DataFrame) -> DataFrame:
    """The distinct deliveries with the time ``until`` which each is under way."""
    return (not_cancelled(deliveries)
            .where(F.col("pickup_time").isNotNull() & (F.col("duration") > 0))
            .select("order_id", "runner_id", "pickup_time", "duration").distinct()
            .withColumn("until", F.col("pickup_time") + _minutes("duration")))


def delivery_peaks(deliveries: DataFrame) -> DataFrame:
    """Per day of a pickup: deliveries picked up, the most under way at once, and when first.

    Columns: day, deliveries, peak, peak_time. Deliveries still under way
    after midnight count for the next day too, and for every day they last.

    A sweep over starts and ends: each delivery adds one at its pickup and
    takes one away at its end, however long it lasts. Changes are summed per
    instant, then per hour. Only the hours, at most 24 rows a day, are added
    up in sequence; within an hour the sweep starts from that total, so all
    hours run in parallel.
    """
    day, hour = F.to_date("at").alias("day"), F.hour("at").alias("hour")
    midnight = F.to_date("pickup_time").cast("timestamp_ntz")
    events = trips_under_way(deliveries).select(F.explode(F.array(
        F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("pickups")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("pickups")),
        F.struct(midnight.alias("at"), F.lit(0).alias("change"), F.lit(0).alias("pickups")))).alias("e"))
    instants = (events.groupBy("e.at").agg(F.sum("e.change").alias("change"), F.sum("e.pickups").alias("pickups"))
                .select("at", day, hour, "change", "pickups"))
    so_far = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (instants.groupBy("day", "hour").agg(F.sum("change").alias("net"))
             .select("day", "hour", F.coalesce(F.sum("net").over(so_far), F.lit(0)).alias("before")))
    within = Window.partitionBy("day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    swept = (instants.withColumn("since", F.sum("change").over(within))
             .join(hours, ["day", "hour"])
             .select("day", "at", "pickups", (F.col("before") + F.col("since")).alias("under_way")))
    first_peak = F.min(F.struct((-F.col("under_way")).alias("least"), "at"))
    return (swept.groupBy("day").agg(F.sum("pickups").alias("deliveries"), first_peak.alias("p"))
            .where(F.col("deliveries") > 0)
            .select("day", "deliveries", (-F.col("p.least")).alias("peak"), F.col("p.at").alias("peak_time")))


_TRIPS_SQL = """
WITH trips AS (
  SELECT *, pickup_time + TO_MINUTES(duration) AS until FROM (
    SELECT DISTINCT order_id, runner_id, pickup_time, duration FROM runner_orders
    WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0) d)
"""

DELIVERY_PEAKS_SQL = _TRIPS_SQL + """,
days AS (SELECT CAST(pickup_time AS DATE) AS day, COUNT(*) AS deliveries FROM trips GROUP BY 1),
events AS (
  SELECT pickup_time AS moment, 1 AS change FROM trips
  UNION ALL SELECT until, -1 FROM trips
  UNION ALL SELECT CAST(day AS TIMESTAMP), 0 FROM days),
swept AS (
  SELECT moment, SUM(SUM(change)) OVER (ORDER BY moment) AS under_way FROM events GROUP BY moment)
SELECT d.day, d.deliveries, CAST(MAX(s.under_way) AS BIGINT) AS peak, ARG_MIN(s.moment, (-s.under_way, s.moment)) AS peak_time
FROM days d JOIN swept s ON CAST(s.moment AS DATE) = d.day
GROUP BY d.day, d.deliveries
"""


#: How many deliveries a task works through. Its memory grows with them.
DELIVERIES_PER_TASK = 80_000


def runner_shifts(deliveries: DataFrame, gap_minutes: int = 120) -> DataFrame:
    """Each courier's working shifts, rebuilt from their deliveries.

    Columns: runner_id, shift_start, shift_end, deliveries, busy_minutes (time
    with a delivery under way, overlaps counted once). A new shift starts
    when the courier had nothing under way for longer than ``gap_minutes``.

    One shuffle by courier serves every step. Only couriers with more deliveries
    than a task should hold are spread over many tasks, by day of pickup.
    """
    tasks = max(2, -(-deliveries.count() // DELIVERIES_PER_TASK))
    counts = deliveries.where(F.col("runner_id").isNotNull()).groupBy("runner_id").count()
    large = F.col("runner_id").isin([r.runner_id for r in counts.where(F.col("count") > DELIVERIES_PER_TASK).collect()])
    whole = trips_under_way(deliveries.where(F.col("runner_id").isNotNull() & ~large).repartition(tasks, "runner_id"))
    by_day = trips_under_way(deliveries.where(large)).withColumn("day", F.to_date("pickup_time"))
    return (_shifts(whole, ["runner_id"], gap_minutes)
            .unionByName(_shifts(by_day, ["runner_id", "day"], gap_minutes)))


def _shifts(trips: DataFrame, block: list[str], gap_minutes: int) -> DataFrame:
    """The shifts of couriers whose deliveries are worked through in blocks: all at once, or day by day.

    In pickup order, a delivery adds the part of it that lies after the latest
    end so far, and starts a shift if its pickup is further from that end than
    the gap. The latest end is found within blocks and carried between a
    courier's days through one row per day.
    """
    order = ["pickup_time", "until", "order_id"]

    def with_carried(rows: DataFrame, latest: Column) -> DataFrame:
        """Adds ``carried``, the greatest ``latest`` of the courier's earlier days."""
        if "day" not in block:
            return rows.withColumn("carried", F.lit(None).cast("timestamp_ntz"))
        days_before = Window.partitionBy("runner_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        days = (rows.groupBy(*block).agg(latest.alias("latest"))
                .select(*block, F.max("latest").over(days_before).alias("carried")))
        return rows.join(days, block)

    trips_before = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    timed = (with_carried(trips.withColumn("within", F.max("until").over(trips_before)), F.max("until"))
             .withColumn("free_since", F.greatest("carried", "within")))
    rested = F.col("pickup_time") > F.col("free_since") + _minutes(F.lit(gap_minutes))
    busy_from = F.greatest("free_since", "pickup_time")
    busy = F.when(F.col("until") > busy_from, elapsed_micros(busy_from, "until")).otherwise(0)
    marked = timed.select(*block, *order, busy.alias("busy"),
                          (F.col("free_since").isNull() | rested).alias("starts"))
    opened = F.max(F.when(F.col("starts"), F.col("pickup_time")))
    up_to_now = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (with_carried(marked.withColumn("within", opened.over(up_to_now)), opened)
            .groupBy("runner_id", F.coalesce("within", "carried").alias("shift_start"))
            .agg(F.max("until").alias("shift_end"), F.count(F.lit(1)).alias("deliveries"),
                 micros_to_minutes(F.sum("busy")).alias("busy_minutes")))


RUNNER_SHIFTS_SQL = _TRIPS_SQL + """,
timed AS (
  SELECT *, MAX(until) OVER (PARTITION BY runner_id ORDER BY pickup_time, until, order_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_since
  FROM trips WHERE runner_id IS NOT NULL),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE free_since IS NULL OR pickup_time > free_since + INTERVAL 120 MINUTE)
              OVER (PARTITION BY runner_id ORDER BY pickup_time, until, order_id ROWS UNBOUNDED PRECEDING) AS shift
  FROM timed)
SELECT runner_id, MIN(pickup_time) AS shift_start, MAX(until) AS shift_end, COUNT(*) AS deliveries,
       CAST(SUM(GREATEST(0, EPOCH_US(until) - EPOCH_US(GREATEST(pickup_time, COALESCE(free_since, pickup_time))))) AS DOUBLE)
         / 60000000.0 AS busy_minutes
FROM numbered GROUP BY runner_id, shift
"""
