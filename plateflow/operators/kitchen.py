"""What the kitchen makes: the final topping list of every ordered pizza."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.operators.orders import listed_ids, recipe_toppings


def kitchen_tickets(items: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per ordered pizza: its recipe less the exclusions plus the extras.

    Columns: order_id, pizza_id, topping_ids (ascending; an extra counts once
    per mention, so a topping may be doubled), topping_names (the name at each
    position, null for an unknown id). Both are empty when nothing is left.
    Excluding a topping that the recipe lacks changes nothing.

    Item rows have no key, and most ask for one of a few variants. So each
    distinct (pizza, exclusions, extras) gets its lists once, and the rows
    then look their variant up.
    """
    variant = ["pizza_id", "exclusions", "extras"]
    known = recipe_toppings(recipes, toppings).groupBy("pizza_id").agg(F.collect_list("topping_id").alias("recipe"))
    names = toppings.groupBy("topping_id").agg(F.min("topping_name").alias("topping_name"))
    none = F.array().cast("array<bigint>")
    lines = (items.select(*variant).distinct()
             .join(known, "pizza_id", "left")
             .select(*variant, F.explode(F.concat(
                 F.array_except(F.coalesce("recipe", none), listed_ids("exclusions")),
                 listed_ids("extras"))).alias("topping_id"))
             .join(names, "topping_id", "left"))
    tickets = (lines.groupBy(*[F.col(c).alias(f"v_{c}") for c in variant])
               .agg(F.sort_array(F.collect_list(F.struct("topping_id", "topping_name"))).alias("ticket")))
    same = [F.col(c).eqNullSafe(F.col(f"v_{c}")) for c in variant]
    return (items.join(tickets, same, "left")
            .select("order_id", "pizza_id",
                    F.coalesce("ticket.topping_id", none).alias("topping_ids"),
                    F.coalesce("ticket.topping_name", F.array().cast("array<string>")).alias("topping_names")))


KITCHEN_TICKETS_SQL = """
WITH numbered AS (SELECT *, ROW_NUMBER() OVER () AS item FROM customer_orders),
recipe AS (
  SELECT DISTINCT pizza_id, CAST(piece AS BIGINT) AS topping_id FROM (
    SELECT pizza_id, TRIM(UNNEST(STRING_SPLIT(toppings, ','))) AS piece
    FROM pizza_recipes WHERE toppings IS NOT NULL) p
  WHERE REGEXP_FULL_MATCH(piece, '[0-9]+')),
listed AS (
  SELECT item, kind, CAST(piece AS BIGINT) AS topping_id FROM (
    SELECT item, kind, TRIM(UNNEST(STRING_SPLIT(list, ','))) AS piece FROM (
      SELECT item, 'exclusion' AS kind, exclusions AS list FROM numbered
      UNION ALL SELECT item, 'extra', extras FROM numbered) l
    WHERE list IS NOT NULL AND LOWER(TRIM(list)) NOT IN ('', '0', 'null')) p
  WHERE REGEXP_FULL_MATCH(piece, '[0-9]+')),
lines AS (
  SELECT n.item, r.topping_id FROM numbered n JOIN recipe r ON n.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM listed l
                    WHERE l.item = n.item AND l.kind = 'exclusion' AND l.topping_id = r.topping_id)
  UNION ALL SELECT item, topping_id FROM listed WHERE kind = 'extra'),
names AS (SELECT topping_id, MIN(topping_name) AS topping_name FROM pizza_toppings GROUP BY topping_id),
tickets AS (
  SELECT l.item, LIST(l.topping_id ORDER BY l.topping_id) AS topping_ids,
         LIST(n.topping_name ORDER BY l.topping_id) AS topping_names
  FROM lines l LEFT JOIN names n ON l.topping_id = n.topping_id GROUP BY l.item)
SELECT n.order_id, n.pizza_id, COALESCE(t.topping_ids, []) AS topping_ids, COALESCE(t.topping_names, []) AS topping_names
FROM numbered n LEFT JOIN tickets t ON n.item = t.item
"""
