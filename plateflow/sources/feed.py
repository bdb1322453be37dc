"""Parsing of the raw courier app feed into typed delivery messages.

Every value arrives as text. After trimming spaces, an empty value or
'null' in any case counts as null. order_id and runner_id must be non-null
digit strings; pickup_time is 'YYYY-MM-DD HH:MM:SS'; distance is a decimal
number optionally followed by spaces and 'km'; duration is a whole number
optionally followed by spaces and 'min', 'mins', 'minute' or 'minutes'
(units in any case); cancellation is the trimmed text. A message is valid
when every value parses; otherwise it goes to the quarantine, together with
the names of its failing columns. Nothing is dropped: valid plus
quarantined equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_COLUMNS = ("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation")

# Accepted shapes of the feed's text values.
ID_PATTERN = r"^[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DISTANCE_PATTERN = r"^([0-9]+(\.[0-9]+)?) *(?i:km)?\z"
DURATION_PATTERN = r"^([0-9]+) *(?i:minutes|minute|mins|min)?\z"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("runner_id", T.LongType()),
    T.StructField("pickup_time", T.TimestampNTZType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("cancellation", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def cleaned(c: str) -> Column:
    """Trimmed text, or null for the empty markers ('', 'null' in any case, null)."""
    text = F.trim(F.col(c))
    return F.when((text == "") | (F.lower(text) == "null"), F.lit(None).cast("string")).otherwise(text)


def _number(text: Column, pattern: str, dtype: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast(dtype))


def parse_feed(raw: DataFrame) -> DataFrame:
    """Raw messages with parsed values (``p_*``) and ``bad_columns`` (possibly empty).

    Three narrow projections: cleaned text, then parsed values, then the
    list of failing columns. Each step refers to the previous step's
    columns, so every value is cleaned and parsed once per row. The valid
    and quarantined parts are both filters of the result.
    """
    kept = [F.col(c) for c in (*FEED_COLUMNS, "received_at")]
    texts = raw.select(*kept, *[cleaned(c).alias(f"c_{c}") for c in FEED_COLUMNS])
    c = {name: F.col(f"c_{name}") for name in FEED_COLUMNS}
    parsed = texts.select(
        *kept, *c.values(),
        F.when(c["order_id"].rlike(ID_PATTERN), c["order_id"].try_cast("long")).alias("p_order_id"),
        F.when(c["runner_id"].rlike(ID_PATTERN), c["runner_id"].try_cast("long")).alias("p_runner_id"),
        F.when(c["pickup_time"].rlike(TIME_PATTERN), c["pickup_time"].try_cast("timestamp_ntz"))
        .alias("p_pickup_time"),
        _number(c["distance"], DISTANCE_PATTERN, "double").alias("p_distance"),
        _number(c["duration"], DURATION_PATTERN, "int").alias("p_duration"),
        c["cancellation"].alias("p_cancellation"))
    p = {name: F.col(f"p_{name}") for name in FEED_COLUMNS}
    ok = {
        "order_id": p["order_id"].isNotNull(),
        "runner_id": p["runner_id"].isNotNull(),
        "pickup_time": c["pickup_time"].isNull() | p["pickup_time"].isNotNull(),
        "distance": c["distance"].isNull() | p["distance"].isNotNull(),
        "duration": c["duration"].isNull() | p["duration"].isNotNull(),
    }
    failing = F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in ok.items()]))
    return parsed.select(*kept, *p.values(), failing.alias("bad_columns"))


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Typed messages whose every value parsed (resent copies kept)."""
    return (parsed.where(F.size("bad_columns") == 0)
            .select(*[F.col(f"p_{c}").alias(c) for c in FEED_COLUMNS], "received_at"))


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Raw messages with at least one failing value, and which columns failed."""
    return (parsed.where(F.size("bad_columns") > 0)
            .select(*FEED_COLUMNS, "received_at", "bad_columns"))


def latest_per_order(messages: DataFrame, *also: str) -> DataFrame:
    """One message per order: the greatest received_at wins.

    An aggregate arg-max (``max`` over a struct led by received_at), so a late
    message with an older time never wins, resent copies count once, and a
    busy order is combined map-side rather than gathered into one task. Ties
    on received_at go to the largest remaining values, deterministically.
    Columns named in ``also`` are carried along and break the last ties.
    """
    latest = F.max(F.struct("received_at", "runner_id", "pickup_time", "distance",
                            "duration", "cancellation", *also))
    return (messages.groupBy("order_id").agg(latest.alias("m"))
            .select("order_id", "m.runner_id", "m.pickup_time", "m.distance", "m.duration",
                    "m.cancellation", "m.received_at", *[f"m.{name}" for name in also]))


_FEED_PARSE_SQL = r"""
WITH cleaned AS (
  SELECT f.*,
         CASE WHEN TRIM(order_id) = '' OR LOWER(TRIM(order_id)) = 'null' THEN NULL ELSE TRIM(order_id) END AS c_order,
         CASE WHEN TRIM(runner_id) = '' OR LOWER(TRIM(runner_id)) = 'null' THEN NULL ELSE TRIM(runner_id) END AS c_runner,
         CASE WHEN TRIM(pickup_time) = '' OR LOWER(TRIM(pickup_time)) = 'null' THEN NULL ELSE TRIM(pickup_time) END AS c_pickup,
         CASE WHEN TRIM(distance) = '' OR LOWER(TRIM(distance)) = 'null' THEN NULL ELSE TRIM(distance) END AS c_distance,
         CASE WHEN TRIM(duration) = '' OR LOWER(TRIM(duration)) = 'null' THEN NULL ELSE TRIM(duration) END AS c_duration,
         CASE WHEN TRIM(cancellation) = '' OR LOWER(TRIM(cancellation)) = 'null' THEN NULL ELSE TRIM(cancellation) END AS c_cancel
  FROM delivery_feed f),
parsed AS (
  SELECT *,
         CASE WHEN REGEXP_FULL_MATCH(c_order, '[0-9]+') THEN TRY_CAST(c_order AS BIGINT) END AS p_order,
         CASE WHEN REGEXP_FULL_MATCH(c_runner, '[0-9]+') THEN TRY_CAST(c_runner AS BIGINT) END AS p_runner,
         CASE WHEN REGEXP_FULL_MATCH(c_pickup, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(c_pickup AS TIMESTAMP) END AS p_pickup,
         CASE WHEN REGEXP_FULL_MATCH(c_distance, '([0-9]+(\.[0-9]+)?) *(?i:km)?')
              THEN TRY_CAST(REGEXP_EXTRACT(c_distance, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS p_distance,
         CASE WHEN REGEXP_FULL_MATCH(c_duration, '([0-9]+) *(?i:minutes|minute|mins|min)?')
              THEN TRY_CAST(REGEXP_EXTRACT(c_duration, '^([0-9]+)', 1) AS INTEGER) END AS p_duration
  FROM cleaned),
checked AS (
  SELECT *, LIST_FILTER([
      CASE WHEN p_order IS NULL THEN 'order_id' END,
      CASE WHEN p_runner IS NULL THEN 'runner_id' END,
      CASE WHEN c_pickup IS NOT NULL AND p_pickup IS NULL THEN 'pickup_time' END,
      CASE WHEN c_distance IS NOT NULL AND p_distance IS NULL THEN 'distance' END,
      CASE WHEN c_duration IS NOT NULL AND p_duration IS NULL THEN 'duration' END], lambda x: x IS NOT NULL)
    AS bad_columns
  FROM parsed)
"""

LOAD_DELIVERY_FEED_SQL = _FEED_PARSE_SQL + """
SELECT p_order AS order_id, p_runner AS runner_id, p_pickup AS pickup_time, p_distance AS distance,
       p_duration AS duration, c_cancel AS cancellation, received_at
FROM checked WHERE LEN(bad_columns) = 0
"""

DELIVERY_FEED_REJECTS_SQL = _FEED_PARSE_SQL + """
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation, received_at, bad_columns
FROM checked WHERE LEN(bad_columns) > 0
"""

CURRENT_DELIVERY_STATE_SQL = _FEED_PARSE_SQL + """
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation, received_at FROM (
  SELECT p_order AS order_id, p_runner AS runner_id, p_pickup AS pickup_time, p_distance AS distance,
         p_duration AS duration, c_cancel AS cancellation, received_at,
         ROW_NUMBER() OVER (PARTITION BY p_order ORDER BY received_at DESC, p_runner DESC NULLS LAST,
                            p_pickup DESC NULLS LAST, p_distance DESC NULLS LAST,
                            p_duration DESC NULLS LAST, c_cancel DESC NULLS LAST) AS rn
  FROM checked WHERE LEN(bad_columns) = 0) t
WHERE rn = 1
"""

RECONCILE_DELIVERY_FEED_SQL = _FEED_PARSE_SQL + """,
feed AS (
  SELECT DISTINCT p_order AS order_id, p_runner AS runner_id, p_pickup AS pickup_time, p_distance AS distance,
         p_duration AS duration, c_cancel AS cancellation
  FROM checked c WHERE LEN(bad_columns) = 0 AND NOT EXISTS (
    SELECT 1 FROM checked l WHERE LEN(l.bad_columns) = 0 AND l.p_order = c.p_order AND l.received_at > c.received_at)),
delivered AS (
  SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration,
         CASE WHEN LOWER(TRIM(cancellation)) NOT IN ('', 'null') THEN TRIM(cancellation) END AS cancellation
  FROM runner_orders),
paired AS (
  SELECT f.order_id, LIST_FILTER([
      CASE WHEN f.runner_id IS DISTINCT FROM d.runner_id THEN 'runner_id' END,
      CASE WHEN f.pickup_time IS DISTINCT FROM d.pickup_time THEN 'pickup_time' END,
      CASE WHEN COALESCE(f.distance, 0) <> COALESCE(d.distance, 0) THEN 'distance' END,
      CASE WHEN COALESCE(f.duration, 0) <> COALESCE(d.duration, 0) THEN 'duration' END,
      CASE WHEN f.cancellation IS DISTINCT FROM d.cancellation THEN 'cancellation' END],
      lambda x: x IS NOT NULL) AS differences
  FROM feed f JOIN delivered d ON f.order_id = d.order_id)
SELECT order_id, CASE WHEN LEN(differences) = 0 THEN 'match' ELSE 'differs' END AS status, differences FROM paired
UNION ALL SELECT DISTINCT order_id, 'feed_only', NULL::VARCHAR[] FROM feed
WHERE order_id NOT IN (SELECT order_id FROM delivered WHERE order_id IS NOT NULL)
UNION ALL SELECT DISTINCT order_id, 'delivery_only', NULL::VARCHAR[] FROM delivered
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM feed)
"""

FILL_DELIVERY_GAPS_SQL = _FEED_PARSE_SQL + """,
messages AS (
  SELECT DISTINCT p_order AS order_id, received_at, p_runner AS runner_id, p_pickup AS pickup_time,
         p_distance AS distance, p_duration AS duration, c_cancel AS cancellation
  FROM checked WHERE LEN(bad_columns) = 0 AND (p_pickup IS NOT NULL OR c_cancel IS NOT NULL)),
reports AS (
  SELECT * FROM messages m
  WHERE (SELECT COUNT(*) FROM messages o WHERE o.order_id = m.order_id AND o.received_at >= m.received_at) = 1),
joined AS (
  SELECT d.*, r.runner_id AS r_runner, r.pickup_time AS r_pickup, r.distance AS r_distance, r.duration AS r_duration,
         r.order_id IS NOT NULL AND (d.runner_id IS NULL OR d.runner_id = r.runner_id) AS same_courier,
         (d.cancellation IS NULL OR LOWER(TRIM(d.cancellation)) IN ('', 'null')) AND r.cancellation IS NULL AS underway
  FROM runner_orders d LEFT JOIN reports r ON d.order_id = r.order_id),
filled AS (
  SELECT *, CASE WHEN same_courier THEN COALESCE(runner_id, r_runner) ELSE runner_id END AS n_runner,
         CASE WHEN same_courier AND underway THEN COALESCE(pickup_time, r_pickup) ELSE pickup_time END AS n_pickup,
         CASE WHEN same_courier AND underway THEN COALESCE(distance, r_distance) ELSE distance END AS n_distance,
         CASE WHEN same_courier AND underway AND COALESCE(duration, 0) = 0 AND r_duration > 0 THEN r_duration
              ELSE duration END AS n_duration
  FROM joined)
SELECT order_id, n_runner AS runner_id, n_pickup AS pickup_time, n_distance AS distance, n_duration AS duration, cancellation,
       CASE WHEN n_runner IS DISTINCT FROM runner_id OR n_pickup IS DISTINCT FROM pickup_time
                 OR n_distance IS DISTINCT FROM distance OR n_duration IS DISTINCT FROM duration
            THEN 'filled' ELSE 'kept' END AS change
FROM filled
UNION ALL
SELECT order_id, runner_id, pickup_time, CASE WHEN cancellation IS NULL THEN distance ELSE COALESCE(distance, 0) END,
       CASE WHEN cancellation IS NULL THEN duration ELSE COALESCE(duration, 0) END, cancellation, 'added'
FROM reports WHERE order_id NOT IN (SELECT order_id FROM runner_orders WHERE order_id IS NOT NULL)
"""
