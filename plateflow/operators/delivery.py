"""Delivery metrics: sign-ups, pickup lag, distance, duration, speed, couriers.

A delivery row is uncancelled only when its cancellation is null. Lags are
exact microsecond differences and their means come from exact totals.
Distances and speeds are summed as doubles, so their last digits may depend on
how rows are dealt to tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.columns import (
    MICROS_PER_MINUTE, elapsed_micros, micros_to_minutes, week_of_month,
    week_start, weeks_from_anchor)
from plateflow.operators.common import (
    delivery_lags, delivery_rows_per_order, mean_of, not_cancelled)

DEFAULT_ANCHOR = "2021-01-01"
_FAR_DAY = "9999-12-31"


def signups_by_week_of_month(runners: DataFrame) -> DataFrame:
    """Courier registrations per week of the month ('1'..'5', restarting monthly).

    Columns: week (text), runner_count. Sorted by week.
    """
    return (runners.groupBy(week_of_month("registration_date").alias("week"))
            .agg(F.count(F.lit(1)).alias("runner_count"))
            .orderBy(F.asc_nulls_last("week")))


SIGNUPS_BY_WEEK_OF_MONTH_SQL = """
SELECT CAST(FLOOR((EXTRACT(DAY FROM registration_date) - 1) / 7) + 1 AS BIGINT)::VARCHAR AS week,
       COUNT(*) AS runner_count
FROM runners GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def signups_by_week(runners: DataFrame, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Courier registrations per seven-day period counted from ``anchor``.

    Columns: week, week_start, runner_count. Null dates are left out.
    """
    week = weeks_from_anchor("registration_date", anchor)
    return (runners.where(F.col("registration_date").isNotNull())
            .groupBy(week.alias("week"))
            .agg(F.count(F.lit(1)).alias("runner_count"))
            .select("week", week_start("week", anchor).alias("week_start"), "runner_count")
            .orderBy("week"))


SIGNUPS_BY_WEEK_SQL = """
WITH w AS (
  SELECT CAST(FLOOR(DATE_DIFF('day', DATE '2021-01-01', registration_date) / 7) + 1 AS BIGINT) AS week
  FROM runners WHERE registration_date IS NOT NULL)
SELECT week, CAST(DATE '2021-01-01' + CAST(7 * (week - 1) AS INTEGER) AS DATE) AS week_start,
       COUNT(*) AS runner_count
FROM w GROUP BY week ORDER BY week
"""


def avg_pickup_minutes(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One overall mean of order-to-pickup minutes, rounded half away from zero.

    Column: average. Lags are taken over delivered (item, delivery row)
    pairs and de-duplicated on (customer_id, lag), so two orders of one
    customer with equal lags count once. Items and deliveries are reduced
    to their distinct (order, customer, time) and (order, pickup) rows
    before the join, which cannot change that distinct set.
    """
    item_times = (items.select("order_id", "customer_id", "order_time").distinct())
    pickups = (not_cancelled(deliveries).select("order_id", "pickup_time")
               .repartition("order_id").distinct())
    lags = (item_times.join(pickups, "order_id")
            .select("customer_id", elapsed_micros("order_time", "pickup_time").alias("lag_us"))
            .distinct())
    mean = micros_to_minutes(F.sum(F.col("lag_us").cast("decimal(20,0)")), F.count("lag_us"))
    return lags.agg(F.round(mean, 0).alias("average"))


AVG_PICKUP_MINUTES_SQL = """
WITH pairs AS (
  SELECT DISTINCT c.customer_id, DATE_DIFF('microsecond', c.order_time, r.pickup_time) AS lag_us
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.cancellation IS NULL)
SELECT ROUND(CAST(SUM(lag_us) AS DOUBLE) / CAST(NULLIF(COUNT(lag_us), 0) AS DOUBLE) / 60000000.0) AS average
FROM pairs
"""


def avg_distance_per_customer(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, weighted by pizzas.

    Columns: customer_id, average. Every delivered (item, delivery row) pair
    counts, so an order's distance weighs as many times as it has items.
    Sorted by customer_id.
    """
    per_order = (items.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("n_items"))
                 .join(delivery_rows_per_order(deliveries), "order_id"))
    n = F.col("n_items")
    return (per_order.groupBy("customer_id")
            .agg(F.sum(F.when(F.col("distance_rows") > 0, n * F.col("distance_sum"))).alias("total"),
                 F.sum(n * F.col("distance_rows")).alias("weight"))
            .select("customer_id", mean_of(F.col("total"), F.col("weight")).alias("average"))
            .orderBy(F.asc_nulls_last("customer_id")))


AVG_DISTANCE_PER_CUSTOMER_SQL = """
SELECT c.customer_id,
       CAST(SUM(r.distance) AS DOUBLE) / CAST(NULLIF(COUNT(r.distance), 0) AS DOUBLE)
         AS average
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.cancellation IS NULL
GROUP BY c.customer_id ORDER BY c.customer_id NULLS LAST
"""


def trip_distance_per_customer(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean delivery distance per customer counted once per trip, not per pizza.

    Columns: customer_id, trips, average. A trip is a distinct
    (customer, order, runner, distance) with a known distance.
    """
    buyers = (items.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
              .select("order_id", "customer_id").distinct())
    legs = (not_cancelled(deliveries).where(F.col("distance").isNotNull())
            .select("order_id", "runner_id", "distance").repartition("order_id").distinct())
    return (buyers.join(legs, "order_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("distance").alias("total"))
            .select("customer_id", "trips", mean_of(F.col("total"), F.col("trips")).alias("average")))


TRIP_DISTANCE_PER_CUSTOMER_SQL = """
WITH trips AS (
  SELECT DISTINCT c.customer_id, c.order_id, r.runner_id, r.distance
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.cancellation IS NULL AND r.distance IS NOT NULL AND c.customer_id IS NOT NULL)
SELECT customer_id, COUNT(*) AS trips,
       CAST(SUM(distance) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS average
FROM trips GROUP BY customer_id
"""


def delivery_duration_range(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest non-zero duration, cancelled or not. Column: difference."""
    return (deliveries.where(F.col("duration") != 0)
            .agg((F.max("duration") - F.min("duration")).cast("long").alias("difference")))


DELIVERY_DURATION_RANGE_SQL = """
SELECT CAST(MAX(duration) - MIN(duration) AS BIGINT) AS difference
FROM runner_orders WHERE duration <> 0
"""


def _succeeded() -> Column:
    return F.col("duration").isNotNull() & (F.col("duration") != 0)


def delivery_success_rate(deliveries: DataFrame) -> DataFrame:
    """Percent of each courier's rows with a non-zero duration, unrounded.

    Columns: runner_id, percentage (null for the null courier group).
    """
    return (deliveries.groupBy("runner_id")
            .agg(F.count_if(_succeeded()).alias("ok"), F.count("runner_id").alias("rows"))
            .select("runner_id",
                    F.try_divide((F.col("ok") * 100).cast("double"), F.col("rows").cast("double"))
                    .alias("percentage")))


DELIVERY_SUCCESS_RATE_SQL = """
SELECT runner_id,
       CAST(100 * COUNT(*) FILTER (WHERE duration IS NOT NULL AND duration <> 0) AS DOUBLE)
         / CAST(NULLIF(COUNT(runner_id), 0) AS DOUBLE) AS percentage
FROM runner_orders GROUP BY runner_id
"""


def _lag_mean_minutes() -> Column:
    return micros_to_minutes(F.sum(F.col("lag_us").cast("decimal(20,0)")), F.count("lag_us"))


def pickup_minutes_per_runner(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per courier, each delivery of an order counted once.

    Columns: runner_id, avg_minutes. Sorted by runner_id.
    """
    return (delivery_lags(items, deliveries)
            .where(F.col("lag_us").isNotNull())
            .groupBy("runner_id")
            .agg(_lag_mean_minutes().alias("avg_minutes"))
            .orderBy(F.asc_nulls_last("runner_id")))


_DELIVERY_LAGS_SQL = """
WITH orders AS (
  SELECT order_id, MIN(order_time) AS order_time, COUNT(*) AS item_count
  FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id),
trips AS (
  SELECT DISTINCT order_id, runner_id, pickup_time FROM runner_orders WHERE cancellation IS NULL),
lags AS (
  SELECT t.order_id, t.runner_id, t.pickup_time, o.order_time, o.item_count,
         DATE_DIFF('microsecond', o.order_time, t.pickup_time) AS lag_us
  FROM trips t JOIN orders o ON t.order_id = o.order_id)
"""

PICKUP_MINUTES_PER_RUNNER_SQL = _DELIVERY_LAGS_SQL + """
SELECT runner_id, CAST(SUM(lag_us) AS DOUBLE) / CAST(COUNT(lag_us) AS DOUBLE) / 60000000.0 AS avg_minutes
FROM lags WHERE lag_us IS NOT NULL GROUP BY runner_id ORDER BY runner_id NULLS LAST
"""


def prep_minutes_by_order_size(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes by the number of pizzas in the order.

    Columns: item_count, orders, avg_minutes. Sorted by item_count.
    """
    return (delivery_lags(items, deliveries)
            .where(F.col("lag_us").isNotNull())
            .groupBy("item_count")
            .agg(F.count(F.lit(1)).alias("orders"), _lag_mean_minutes().alias("avg_minutes"))
            .orderBy("item_count"))


PREP_MINUTES_BY_ORDER_SIZE_SQL = _DELIVERY_LAGS_SQL + """
SELECT item_count, COUNT(*) AS orders,
       CAST(SUM(lag_us) AS DOUBLE) / CAST(COUNT(lag_us) AS DOUBLE) / 60000000.0 AS avg_minutes
FROM lags WHERE lag_us IS NOT NULL GROUP BY item_count ORDER BY item_count
"""


def prep_time_by_size_model(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Least-squares line of order-to-pickup minutes against pizzas per order.

    Columns: points, intercept, slope, r2 (the last three null with fewer
    than two distinct sizes). The fit needs only five exact totals, which
    Spark computes with one partial-then-final aggregation: no points are
    gathered anywhere.
    """
    x = F.col("item_count").cast("decimal(20,0)")
    y = F.col("lag_us").cast("decimal(20,0)")
    sums = (delivery_lags(items, deliveries)
            .where(F.col("lag_us").isNotNull())
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
                 F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"),
                 (F.min("item_count") < F.max("item_count")).alias("spread")))
    n, sx, sxx, sy, sxy, syy = (F.col(c).cast("double") for c in ("n", "sx", "sxx", "sy", "sxy", "syy"))
    cxx = sxx - sx * sx / n
    cxy = sxy - sx * sy / n
    cyy = syy - sy * sy / n
    slope_us = F.try_divide(cxy, cxx)
    spread = F.coalesce(F.col("spread"), F.lit(False))
    minute = float(MICROS_PER_MINUTE)
    return sums.select(
        F.col("n").alias("points"),
        F.when(spread, (sy - slope_us * sx) / n / minute).alias("intercept"),
        F.when(spread, slope_us / minute).alias("slope"),
        F.when(spread, F.try_divide(slope_us * cxy, cyy)).alias("r2"))


PREP_TIME_BY_SIZE_MODEL_SQL = _DELIVERY_LAGS_SQL + """,
sums AS (
  SELECT COUNT(*) AS n,
         CAST(SUM(CAST(item_count AS DECIMAL(20,0))) AS DOUBLE) AS sx,
         CAST(SUM(CAST(item_count AS DECIMAL(20,0)) * CAST(item_count AS DECIMAL(20,0))) AS DOUBLE) AS sxx,
         CAST(SUM(CAST(lag_us AS DECIMAL(20,0))) AS DOUBLE) AS sy,
         CAST(SUM(CAST(item_count AS DECIMAL(20,0)) * CAST(lag_us AS DECIMAL(20,0))) AS DOUBLE) AS sxy,
         CAST(SUM(CAST(lag_us AS DECIMAL(20,0)) * CAST(lag_us AS DECIMAL(20,0))) AS DOUBLE) AS syy,
         MIN(item_count) < MAX(item_count) AS spread
  FROM lags WHERE lag_us IS NOT NULL),
fit AS (
  SELECT *, sxx - sx * sx / n AS cxx, sxy - sx * sy / n AS cxy, syy - sy * sy / n AS cyy FROM sums),
line AS (SELECT *, cxy / NULLIF(cxx, 0) AS slope_us FROM fit)
SELECT n AS points,
       CASE WHEN spread THEN (sy - slope_us * sx) / n / 60000000.0 END AS intercept,
       CASE WHEN spread THEN slope_us / 60000000.0 END AS slope,
       CASE WHEN spread THEN slope_us * cxy / NULLIF(cyy, 0) END AS r2
FROM line
"""


def _speed() -> Column:
    return F.try_divide(F.col("distance") * 60, F.col("duration"))


_ORDER_FIELDS = ("pickup_time", "order_id", "distance", "duration")


def _sequence_key() -> list[Column]:
    """Delivery order within a courier: pickup, order, distance, duration; nulls last."""
    fields = []
    for name in _ORDER_FIELDS:
        fields += [F.col(name).isNull(), F.col(name)]
    return fields


_BLOCK_KEYS = ("rk", "rk_null", "block")


def courier_blocks(rows: DataFrame) -> DataFrame:
    """Add (courier, pickup day) block keys and cluster the rows by them.

    ``rk``/``rk_null`` stand for runner_id with null as its own group (so
    plain equality joins work), ``block`` is the pickup day (null pickups
    form a block after every day). One shuffle on these keys serves the
    de-duplication, both windows and the join in :func:`courier_sequence`.
    """
    day = F.coalesce(F.to_date("pickup_time"), F.lit(_FAR_DAY).cast("date"))
    return (rows.withColumn("rk_null", F.col("runner_id").isNull())
            .withColumn("rk", F.coalesce(F.col("runner_id"), F.lit(0).cast("long")))
            .withColumn("block", day)
            .repartition(*_BLOCK_KEYS))


def courier_sequence(rows: DataFrame, value: str) -> DataFrame:
    """Number each courier's deliveries and attach the previous row's ``value``.

    ``rows`` come from :func:`courier_blocks`. Adds ``position`` (1..n
    within runner_id, nulls forming one group) and ``previous`` (``value`` of
    the preceding delivery, null on the first). Rows are ordered by
    pickup_time, order_id, distance, duration, nulls last.

    A window over runner_id alone would put every delivery of a busy
    courier into one task. Instead numbering and the previous value are
    computed inside each (courier, day) block, and a small per-block table,
    at most one row per courier and day, supplies each block's starting
    offset and the last value of the block before it.
    """
    order = [F.asc_nulls_last(c) for c in _ORDER_FIELDS]
    in_block = Window.partitionBy(*_BLOCK_KEYS).orderBy(*order)
    numbered = (rows.withColumn("pos_in_block", F.row_number().over(in_block))
                .withColumn("prev_in_block", F.lag(value).over(in_block)))
    blocks = (numbered.groupBy(*_BLOCK_KEYS)
              .agg(F.count(F.lit(1)).alias("block_rows"),
                   F.max(F.struct(*_sequence_key(), F.col(value).alias("v"))).alias("last")))
    by_block = Window.partitionBy("rk", "rk_null").orderBy("block")
    blocks = blocks.select(
        *_BLOCK_KEYS,
        F.coalesce(F.sum("block_rows").over(by_block.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        F.lag("last.v").over(by_block).alias("prev_block_last"))
    first_in_block = F.col("pos_in_block") == 1
    return (numbered.join(blocks, list(_BLOCK_KEYS))
            .withColumn("position", (F.col("offset") + F.col("pos_in_block")).cast("long"))
            .withColumn("previous", F.when(first_in_block, F.col("prev_block_last"))
                        .otherwise(F.col("prev_in_block")))
            .drop(*_BLOCK_KEYS, "pos_in_block", "prev_in_block", "offset", "prev_block_last"))


def delivery_speeds(deliveries: DataFrame) -> DataFrame:
    """Distinct uncancelled delivery rows with speed_kmh, clustered by courier block.

    Carries the block keys of :func:`courier_blocks`; results drop them.
    """
    return (courier_blocks(not_cancelled(deliveries)).distinct()
            .withColumn("speed_kmh", _speed()))


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Speed of each uncancelled delivery and its change from the courier's previous one.

    Columns: runner_id, order_id, speed_kmh, speed_change.
    """
    return (courier_sequence(delivery_speeds(deliveries), "speed_kmh")
            .select("runner_id", "order_id", "speed_kmh",
                    (F.col("speed_kmh") - F.col("previous")).alias("speed_change")))


_SPEEDS_SQL = """
WITH speed_rows AS (
  SELECT runner_id, order_id, pickup_time, distance, duration,
         CASE WHEN duration <> 0 THEN distance * 60 / duration END AS speed_kmh
  FROM (SELECT DISTINCT * FROM runner_orders WHERE cancellation IS NULL) d)
"""

_SEQUENCE_ORDER = ("pickup_time NULLS LAST, order_id NULLS LAST, distance NULLS LAST, "
                   "duration NULLS LAST")

DELIVERY_SPEED_SQL = _SPEEDS_SQL + f"""
SELECT runner_id, order_id, speed_kmh,
       speed_kmh - LAG(speed_kmh) OVER (PARTITION BY runner_id ORDER BY {_SEQUENCE_ORDER}) AS speed_change
FROM speed_rows
"""


def runner_speed_trend(deliveries: DataFrame) -> DataFrame:
    """Least-squares trend of speed over each courier's successive deliveries.

    Columns: runner_id, deliveries, mean_speed_kmh, slope (km/h per
    delivery, null with fewer than two). With positions x = 1..n the slope
    is (sum(x*y) - (n+1)/2 * sum(y)) / (n(n^2-1)/12), so only exact totals
    per courier are needed after numbering.
    """
    rows = (delivery_speeds(deliveries)
            .where(F.col("runner_id").isNotNull() & F.col("speed_kmh").isNotNull()))
    numbered = courier_sequence(rows, "speed_kmh")
    y = F.col("speed_kmh")
    sums = (numbered.groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.sum(y).alias("sy"),
                 F.sum(F.col("position").cast("double") * y).alias("sxy")))
    n = F.col("deliveries").cast("double")
    sy, sxy = F.col("sy").cast("double"), F.col("sxy").cast("double")
    slope = (sxy - (n + 1.0) / 2.0 * sy) / (n * (n * n - 1.0) / 12.0)
    return sums.select("runner_id", "deliveries", (sy / n).alias("mean_speed_kmh"),
                       F.when(F.col("deliveries") >= 2, slope).alias("slope"))


RUNNER_SPEED_TREND_SQL = _SPEEDS_SQL + f""",
numbered AS (
  SELECT runner_id, speed_kmh,
         ROW_NUMBER() OVER (PARTITION BY runner_id ORDER BY {_SEQUENCE_ORDER}) AS x
  FROM speed_rows WHERE runner_id IS NOT NULL AND speed_kmh IS NOT NULL),
sums AS (
  SELECT runner_id, COUNT(*) AS deliveries,
         CAST(SUM(speed_kmh) AS DOUBLE) AS sy,
         CAST(SUM(CAST(x AS DOUBLE) * speed_kmh) AS DOUBLE) AS sxy
  FROM numbered GROUP BY runner_id)
SELECT runner_id, deliveries, sy / CAST(deliveries AS DOUBLE) AS mean_speed_kmh,
       CASE WHEN deliveries >= 2 THEN
         (sxy - (CAST(deliveries AS DOUBLE) + 1.0) / 2.0 * sy)
         / (CAST(deliveries AS DOUBLE) * (CAST(deliveries AS DOUBLE) * CAST(deliveries AS DOUBLE) - 1.0) / 12.0)
       END AS slope
FROM sums
"""


def runner_weekly_deliveries(deliveries: DataFrame, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Deliveries, distance and minutes per courier per seven-day week from ``anchor``.

    Columns: runner_id, week, week_start, deliveries, total_distance,
    total_minutes. Distinct uncancelled rows with a courier and a pickup.
    """
    rows = (not_cancelled(deliveries)
            .where(F.col("runner_id").isNotNull() & F.col("pickup_time").isNotNull())
            .distinct())
    week = weeks_from_anchor(F.to_date("pickup_time"), anchor)
    return (rows.groupBy("runner_id", week.alias("week"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.sum("distance").alias("total_distance"),
                 F.sum(F.col("duration").cast("long")).alias("total_minutes"))
            .select("runner_id", "week", week_start("week", anchor).alias("week_start"),
                    "deliveries", "total_distance", "total_minutes"))


RUNNER_WEEKLY_DELIVERIES_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM runner_orders
  WHERE cancellation IS NULL AND runner_id IS NOT NULL AND pickup_time IS NOT NULL),
w AS (
  SELECT *, CAST(FLOOR(DATE_DIFF('day', DATE '2021-01-01', CAST(pickup_time AS DATE)) / 7) + 1 AS BIGINT)
              AS week
  FROM rows)
SELECT runner_id, week, CAST(DATE '2021-01-01' + CAST(7 * (week - 1) AS INTEGER) AS DATE) AS week_start,
       COUNT(*) AS deliveries,
       CAST(SUM(distance) AS DOUBLE) AS total_distance,
       CAST(SUM(duration) AS BIGINT) AS total_minutes
FROM w GROUP BY runner_id, week
"""


def runner_scorecard(runners: DataFrame, deliveries: DataFrame, items: DataFrame) -> DataFrame:
    """One row per known courier: registration, workload, success, lag, speed, distance.

    Columns: runner_id, registration_date, assigned, delivered, success_pct,
    avg_pickup_minutes, avg_speed_kmh, total_distance. Every part is a
    per-courier aggregate, so the final joins are between small tables.
    """
    registered = (runners.where(F.col("runner_id").isNotNull())
                  .groupBy("runner_id").agg(F.min("registration_date").alias("registration_date")))
    work = (deliveries.where(F.col("runner_id").isNotNull())
            .groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("assigned"),
                 F.count_if(F.col("cancellation").isNull()).alias("delivered"),
                 F.count_if(_succeeded()).alias("ok")))
    lag = (delivery_lags(items, deliveries)
           .where(F.col("lag_us").isNotNull() & F.col("runner_id").isNotNull())
           .groupBy("runner_id").agg(_lag_mean_minutes().alias("avg_pickup_minutes")))
    speed = (delivery_speeds(deliveries).where(F.col("runner_id").isNotNull())
             .groupBy("runner_id")
             .agg(mean_of(F.sum("speed_kmh"), F.count("speed_kmh")).alias("avg_speed_kmh"),
                  F.sum("distance").alias("total_distance")))
    ids = registered.select("runner_id").union(work.select("runner_id")).distinct()
    return (ids.join(registered, "runner_id", "left")
            .join(work, "runner_id", "left")
            .join(lag, "runner_id", "left")
            .join(speed, "runner_id", "left")
            .select("runner_id", "registration_date",
                    F.coalesce("assigned", F.lit(0)).cast("long").alias("assigned"),
                    F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
                    F.try_divide((F.col("ok") * 100).cast("double"), F.col("assigned").cast("double"))
                    .alias("success_pct"),
                    "avg_pickup_minutes", "avg_speed_kmh", "total_distance"))


RUNNER_SCORECARD_SQL = _DELIVERY_LAGS_SQL + """,
registered AS (
  SELECT runner_id, MIN(registration_date) AS registration_date FROM runners
  WHERE runner_id IS NOT NULL GROUP BY runner_id),
work AS (
  SELECT runner_id, COUNT(*) AS assigned, COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered,
         COUNT(*) FILTER (WHERE duration IS NOT NULL AND duration <> 0) AS ok
  FROM runner_orders WHERE runner_id IS NOT NULL GROUP BY runner_id),
lag AS (
  SELECT runner_id, CAST(SUM(lag_us) AS DOUBLE) / CAST(COUNT(lag_us) AS DOUBLE) / 60000000.0
           AS avg_pickup_minutes
  FROM lags WHERE lag_us IS NOT NULL AND runner_id IS NOT NULL GROUP BY runner_id),
speed_rows AS (
  SELECT runner_id, distance, CASE WHEN duration <> 0 THEN distance * 60 / duration END AS speed_kmh
  FROM (SELECT DISTINCT * FROM runner_orders WHERE cancellation IS NULL) d WHERE runner_id IS NOT NULL),
speed AS (
  SELECT runner_id,
         CAST(SUM(speed_kmh) AS DOUBLE) / CAST(NULLIF(COUNT(speed_kmh), 0) AS DOUBLE)
           AS avg_speed_kmh,
         CAST(SUM(distance) AS DOUBLE) AS total_distance
  FROM speed_rows GROUP BY runner_id),
ids AS (SELECT runner_id FROM registered UNION SELECT runner_id FROM work)
SELECT i.runner_id, r.registration_date, COALESCE(w.assigned, 0) AS assigned,
       COALESCE(w.delivered, 0) AS delivered,
       CAST(100 * w.ok AS DOUBLE) / CAST(NULLIF(w.assigned, 0) AS DOUBLE) AS success_pct,
       l.avg_pickup_minutes, s.avg_speed_kmh, s.total_distance
FROM ids i
LEFT JOIN registered r ON i.runner_id = r.runner_id
LEFT JOIN work w ON i.runner_id = w.runner_id
LEFT JOIN lag l ON i.runner_id = l.runner_id
LEFT JOIN speed s ON i.runner_id = s.runner_id
"""


PICKUP_LAG_SQL = _DELIVERY_LAGS_SQL + """
SELECT order_id, runner_id, pickup_time, order_time, item_count,
       CAST(lag_us AS DOUBLE) / 60000000.0 AS lag_minutes
FROM lags
"""


def runner_onboarding(runners: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from each courier's sign-up to their first delivery.

    Columns: runner_id, registration_date (earliest non-null), first_pickup
    (earliest pickup of an uncancelled delivery), days_to_first_delivery
    (calendar days; negative when deliveries predate the recorded sign-up),
    deliveries (uncancelled rows). One row per non-null runner_id in
    ``runners``; couriers who never delivered have null pickup and days.
    """
    registered = (runners.where(F.col("runner_id").isNotNull())
                  .groupBy("runner_id").agg(F.min("registration_date").alias("registration_date")))
    delivered = (not_cancelled(deliveries).where(F.col("runner_id").isNotNull())
                 .groupBy("runner_id")
                 .agg(F.min("pickup_time").alias("first_pickup"), F.count(F.lit(1)).alias("deliveries")))
    return (registered.join(delivered, "runner_id", "left")
            .select("runner_id", "registration_date", "first_pickup",
                    F.datediff(F.to_date("first_pickup"), F.col("registration_date")).cast("long")
                    .alias("days_to_first_delivery"),
                    F.coalesce("deliveries", F.lit(0).cast("long")).alias("deliveries")))


RUNNER_ONBOARDING_SQL = """
WITH registered AS (
  SELECT runner_id, MIN(registration_date) AS registration_date FROM runners
  WHERE runner_id IS NOT NULL GROUP BY runner_id),
delivered AS (
  SELECT runner_id, MIN(pickup_time) AS first_pickup, COUNT(*) AS deliveries FROM runner_orders
  WHERE cancellation IS NULL AND runner_id IS NOT NULL GROUP BY runner_id)
SELECT r.runner_id, r.registration_date, d.first_pickup,
       CAST(DATE_DIFF('day', r.registration_date, CAST(d.first_pickup AS DATE)) AS BIGINT)
         AS days_to_first_delivery,
       COALESCE(d.deliveries, 0) AS deliveries
FROM registered r LEFT JOIN delivered d ON r.runner_id = d.runner_id
"""
