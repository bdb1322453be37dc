"""Repairing and comparing the order tables: clean texts, one row per key, two sources set side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_LIST = r"^[0-9]+( *, *[0-9]+)*\z"


def _says_nothing(text: Column) -> Column:
    """Null, blank, or the word 'null' in any case, with spaces around it or not."""
    return text.isNull() | F.lower(F.trim(text)).isin("", "null")


def clean_id_list(column: str) -> Column:
    """A topping list as '2, 6', or '0' for none. Text that isn't a list of ids stays as it is."""
    text = F.col(column)
    trimmed = F.trim(text)
    return (F.when(_says_nothing(text), F.lit("0"))
            .when(trimmed.rlike(ID_LIST), F.regexp_replace(trimmed, " *, *", ", "))
            .otherwise(text))


def clean_reason(column: str = "cancellation") -> Column:
    """A cancellation reason, or null where the text says nothing."""
    return F.when(~_says_nothing(F.col(column)), F.col(column))


#: What each text column of the order tables is repaired with.
ORDER_REPAIRS = {
    "customer_orders": {"exclusions": clean_id_list, "extras": clean_id_list},
    "runner_orders": {"cancellation": clean_reason},
}


def clean_rows(table: str, rows: DataFrame) -> DataFrame:
    """All rows of an order table with its text columns repaired; nothing else changes."""
    return rows.withColumns({column: repair(column) for column, repair in ORDER_REPAIRS[table].items()})


def repair_log(tables: dict[str, DataFrame]) -> DataFrame:
    """What :func:`clean_rows` changes: one row per table, column and old value.

    Columns: table_name, column_name, old_value, new_value, rows. Texts
    compare exactly and null is a value. Each table is read once; its changes
    are summed before they are shuffled.
    """
    logs = []
    for table, rows in tables.items():
        changes = F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("old_value"),
                     repair(column).alias("new_value"))
            for column, repair in ORDER_REPAIRS[table].items()]))
        logs.append(rows.select(changes.alias("c")).select("c.*")
                    .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
                    .groupBy("column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(table).alias("table_name"), "column_name", "old_value", "new_value", "rows"))
    return reduce(DataFrame.unionByName, logs)


ORDER_REPAIR_LOG_SQL = """
WITH texts AS (
  SELECT 'customer_orders' AS table_name, 'exclusions' AS column_name, exclusions AS old_value FROM customer_orders
  UNION ALL SELECT 'customer_orders', 'extras', extras FROM customer_orders
  UNION ALL SELECT 'runner_orders', 'cancellation', cancellation FROM runner_orders),
counted AS (
  SELECT *, COUNT(*) AS rows, old_value IS NULL OR LOWER(TRIM(old_value)) IN ('', 'null') AS says_nothing,
         LIST_TRANSFORM(STRING_SPLIT(old_value, ','), lambda p: TRIM(p)) AS pieces
  FROM texts GROUP BY table_name, column_name, old_value),
repaired AS (
  SELECT table_name, column_name, old_value,
         CASE WHEN says_nothing THEN CASE WHEN table_name = 'customer_orders' THEN '0' END
              WHEN table_name = 'customer_orders'
                   AND LEN(LIST_FILTER(pieces, lambda p: NOT REGEXP_FULL_MATCH(p, '[0-9]+'))) = 0
              THEN ARRAY_TO_STRING(pieces, ', ')
              ELSE old_value END AS new_value, rows
  FROM counted)
SELECT * FROM repaired WHERE old_value IS DISTINCT FROM new_value
"""


def reconcile_deliveries(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What the courier app last reported for each order against the recorded deliveries.

    Columns: order_id, status ('match', 'differs', 'feed_only' or
    'delivery_only'), differences (names of the columns that disagree, null
    for an order found on one side only). One row per pair of a report and a
    recorded delivery of the same order, and one for an order on one side.

    ``messages`` are parsed and valid. An order's reports are the different
    messages that share its latest ``received_at``. Two nulls agree; null
    agrees with 0 in distance and duration. Resent messages and repeated
    delivery rows count once.

    Ranking drops older messages before the shuffle, so an order with very
    many messages doesn't burden one task. After it, both sides stay dealt by
    order: what follows, the join included, moves nothing again.
    """
    compared = ["runner_id", "pickup_time", "distance", "duration", "cancellation"]
    newest = Window.partitionBy("order_id").orderBy(F.desc("received_at"))
    in_order = Window.partitionBy("order_id").orderBy(*compared)
    sides = {
        "feed": (messages.withColumn("age", F.rank().over(newest)).where(F.col("age") == 1)
                 .select("order_id", *compared).distinct()),
        "delivery": (deliveries.withColumn("cancellation", F.trim(clean_reason()))
                     .select("order_id", *compared).distinct())}
    feed, delivery = [rows.select("order_id", F.struct(*compared).alias(side),
                                  F.row_number().over(in_order).alias(f"{side}_number"))
                      for side, rows in sides.items()]

    def disagrees(c: str) -> Column:
        one, other = F.col(f"feed.{c}"), F.col(f"delivery.{c}")
        if c in ("distance", "duration"):
            one, other = F.coalesce(one, F.lit(0)), F.coalesce(other, F.lit(0))
        return ~one.eqNullSafe(other)

    paired = F.col("feed").isNotNull() & F.col("delivery").isNotNull()
    found = F.array_compact(F.array(*[F.when(disagrees(c), F.lit(c)) for c in compared]))
    return (feed.join(delivery, "order_id", "full")
            .where(paired | (F.coalesce("feed_number", "delivery_number") == 1))
            .withColumn("differences", F.when(paired, found))
            .select("order_id",
                    F.when(F.col("delivery").isNull(), "feed_only").when(F.col("feed").isNull(), "delivery_only")
                    .when(F.size("differences") == 0, "match").otherwise("differs").alias("status"),
                    "differences"))


def fill_deliveries(deliveries: DataFrame, messages: DataFrame) -> DataFrame:
    """Recorded deliveries completed from what the courier app last reported.

    Columns of ``deliveries`` and change: 'added' (an order that has a report
    but no record), 'filled' (a record that gained a value) or 'kept'. Every
    recorded row stays.

    ``messages`` are parsed and valid. A report is a message with a pickup or
    a cancellation; an order's report is its latest, and it has none if
    different ones share the latest moment. It fills a record of the same
    courier, or of none: a missing courier and, if neither says cancelled, a
    missing pickup time and distance and a missing or zero duration. Filling
    the result again changes nothing.
    """
    values = ["runner_id", "pickup_time", "distance", "duration", "cancellation"]
    newest = Window.partitionBy("order_id").orderBy(F.desc("received_at"))
    reports = (messages.where(F.col("pickup_time").isNotNull() | F.col("cancellation").isNotNull())
               .withColumn("age", F.rank().over(newest)).where(F.col("age") == 1)
               .select("order_id", *values).distinct()
               .groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*values)).alias("report"))
               .where(F.col("n") == 1).select("order_id", "report"))
    recorded = deliveries.select("order_id", F.struct(*values).alias("record"))
    record = {c: F.col(f"record.{c}") for c in values}
    report = {c: F.col(f"report.{c}") for c in values}
    same_courier = record["runner_id"].isNull() | (record["runner_id"] == report["runner_id"])
    underway = same_courier & _says_nothing(record["cancellation"]) & report["cancellation"].isNull()
    filled = {
        "runner_id": F.coalesce(record["runner_id"], report["runner_id"]),
        "pickup_time": F.when(underway, F.coalesce(record["pickup_time"], report["pickup_time"])),
        "distance": F.when(underway, F.coalesce(record["distance"], report["distance"])),
        "duration": F.when(underway & (F.coalesce(record["duration"], F.lit(0)) == 0) & (report["duration"] > 0),
                           report["duration"])}
    cancelled = report["cancellation"].isNotNull()
    added = dict(report, **{c: F.when(cancelled, F.coalesce(report[c], F.lit(0))).otherwise(report[c])
                            for c in ("distance", "duration")})
    is_new = F.col("record").isNull()
    result = {c: F.when(is_new, added[c]).otherwise(F.coalesce(filled[c], record[c]) if c in filled else record[c])
              for c in values}
    gained = reduce(Column.__or__, [~result[c].eqNullSafe(record[c]) for c in values])
    return (recorded.join(reports, "order_id", "full")
            .select("order_id", *[result[c].cast(deliveries.schema[c].dataType).alias(c) for c in values],
                    F.when(is_new, "added").when(gained, "filled").otherwise("kept").alias("change")))


#: The key of each lookup table.
LOOKUP_KEYS = {"menu": "product_id", "members": "customer_id", "runners": "runner_id",
               "pizza_names": "pizza_id", "pizza_toppings": "topping_id"}


def _by_key(table: str, rows: DataFrame) -> DataFrame:
    """Per key of a lookup table: the row to keep, how many rows there are, and how many different ones."""
    key = LOOKUP_KEYS[table]
    others = [c for c in rows.columns if c != key]
    first = F.min(F.struct(*[part for c in others for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    return (rows.groupBy(rows.columns).agg(F.count(F.lit(1)).alias("copies"))
            .groupBy(key).agg(first.alias("kept"), F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("different")))


def one_row_per_key(table: str, rows: DataFrame) -> DataFrame:
    """A lookup table with one whole row per key.

    Of a key's rows the one stays that comes first by the other columns, left
    to right, nulls last: members and couriers keep their earliest date.
    """
    return _by_key(table, rows).select(*[F.col(c) if c == LOOKUP_KEYS[table] else F.col(f"kept.{c}").alias(c)
                                         for c in rows.columns])


def lookup_repair_log(tables: dict[str, DataFrame]) -> DataFrame:
    """What :func:`one_row_per_key` removes: one row per table and key that has more than one row.

    Columns: table_name, key_value, kept (the other columns of the row that
    stays, as text), dropped (rows removed), conflicts (different rows among
    them that say something else than the kept one).
    """
    logs = []
    for table, rows in tables.items():
        key = LOOKUP_KEYS[table]
        kept = F.array(*[F.col(f"kept.{c}").cast("string") for c in rows.columns if c != key])
        logs.append(_by_key(table, rows).where(F.col("rows") > 1)
                    .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                            kept.alias("kept"), (F.col("rows") - 1).alias("dropped"),
                            (F.col("different") - 1).alias("conflicts")))
    return reduce(DataFrame.unionByName, logs)


def _lookup_sql(table: str, key: str, *others: str) -> str:
    order = ", ".join(f"{c} NULLS LAST" for c in others)
    texts = ", ".join(f"CAST({c} AS VARCHAR)" for c in others)
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, FIRST([{texts}] ORDER BY {order}) AS kept,
       COUNT(*) - 1 AS dropped, COUNT(DISTINCT [{texts}]) - 1 AS conflicts
FROM {table} GROUP BY {key} HAVING COUNT(*) > 1
"""


LOOKUP_REPAIR_LOG_SQL = "UNION ALL".join([
    _lookup_sql("menu", "product_id", "product_name", "price"), _lookup_sql("members", "customer_id", "join_date"),
    _lookup_sql("runners", "runner_id", "registration_date"), _lookup_sql("pizza_names", "pizza_id", "pizza_name"),
    _lookup_sql("pizza_toppings", "topping_id", "topping_name")])
