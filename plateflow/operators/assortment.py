"""Dishes side by side: monthly revenue, what sells together, what to suggest next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.columns import as_date
from plateflow.operators.common import of_busy_customers, priced_sales


#: How many sales a task gathers. Its memory grows with them.
SALES_PER_TASK = 200_000


def monthly_dish_revenue(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Items, buyers and revenue per month and dish, per month, per dish, and overall.

    Columns: level ('month_dish', 'month', 'dish' or 'total'), month (first
    day), product_name, items, customers (distinct codes), revenue (null if
    nothing has a price). month and product_name are null where the level
    doesn't name them; sales without a date or a dish name form a month or a
    dish of their own, also null. There is always one 'total' row.

    All four levels are fed by the sales gathered per customer, without a table
    of customers in the tasks that read them: nearly every sale would add to it.
    What a customer has bought is no longer than months times dishes once it is
    summed, and each customer is counted once per level from it. The busiest
    customers are summed first, so one with most of the sales is no burden; all
    others are shuffled once, and names and prices are added after that. More
    sales give more tasks, not larger ones.
    """
    group = ["customer_id", "month", "product_id"]
    month_sold = F.trunc("order_date", "month").alias("month")
    tasks = max(1, -(-sales.count() // SALES_PER_TASK))
    busy = of_busy_customers(sales)
    single = sales.where(~busy).select("customer_id", month_sold, "product_id", F.lit(1).cast("long").alias("items"))
    summed = (sales.where(busy).select("customer_id", month_sold, "product_id")
              .repartition(tasks, *group).groupBy(*group).agg(F.count(F.lit(1)).alias("items")))
    bought = (priced_sales(single.unionByName(summed).repartition(tasks, "customer_id"), menu)
              .groupBy("customer_id", "month", "product_name")
              .agg(F.sum("items").alias("items"), F.sum(F.col("price") * F.col("items")).alias("revenue"))
              .groupBy("customer_id")
              .agg(F.collect_list(F.struct("month", "product_name", "items", "revenue")).alias("bought")))

    def line(left_out: int, month: Column, dish: Column, items: Column, customers: Column, revenue: Column) -> Column:
        """What is added to one group; ``left_out`` is 0 for a month and dish, 1 a month, 2 a dish, 3 the total."""
        return F.struct(F.lit(left_out).alias("left_out"), month.alias("month"), dish.alias("product_name"),
                        items.alias("items"), customers.alias("customers"), revenue.alias("revenue"))

    def totals(lines: DataFrame) -> DataFrame:
        return (lines.select("l.*").groupBy("left_out", "month", "product_name")
                .agg(*[F.sum(c).alias(c) for c in ("items", "customers", "revenue")]))

    no_month, no_dish, no_revenue = (F.lit(None).cast(kind) for kind in ("date", "string", "long"))
    zero, one = F.lit(0).cast("long"), F.col("customer_id").isNotNull().cast("long")
    per_customer = totals(bought.select(F.explode(F.concat(
        F.transform("bought", lambda b: line(0, b["month"], b["product_name"], b["items"], one, b["revenue"])),
        F.transform(F.array_distinct("bought.month"), lambda m: line(1, m, no_dish, zero, one, no_revenue)),
        F.transform(F.array_distinct("bought.product_name"), lambda d: line(2, no_month, d, zero, one, no_revenue)),
        F.array(line(3, no_month, no_dish, zero, one, no_revenue)))).alias("l")))
    # rows are few from here on; items and revenue of a month and dish also count for the levels above
    itself = F.struct(*per_customer.columns)
    sums = F.col("items"), zero, F.col("revenue")
    above = F.array(itself, line(1, F.col("month"), no_dish, *sums), line(2, no_month, F.col("product_name"), *sums),
                    line(3, no_month, no_dish, *sums))
    # without sales there is no group at all, so a total of nothing is added
    nothing = sales.sparkSession.range(1).select(line(3, no_month, no_dish, zero, zero, no_revenue).alias("l"))
    level = F.element_at(F.array(*map(F.lit, ["month_dish", "month", "dish", "total"])), F.col("left_out") + 1)
    return (totals(per_customer.select(F.explode(F.when(F.col("left_out") == 0, above).otherwise(F.array(itself)))
                                       .alias("l")).unionByName(nothing))
            .select(level.alias("level"), "month", "product_name", "items", "customers", "revenue"))


MONTHLY_DISH_REVENUE_SQL = """
WITH sold AS (
  SELECT CAST(DATE_TRUNC('month', s.order_date) AS DATE) AS month, m.product_name, s.customer_id, m.price
  FROM dish_sales s JOIN menu m ON s.product_id = m.product_id)
SELECT 'month_dish' AS level, month, product_name, COUNT(*) AS items, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(price) AS BIGINT) AS revenue FROM sold GROUP BY month, product_name
UNION ALL SELECT 'month', month, NULL, COUNT(*), COUNT(DISTINCT customer_id), CAST(SUM(price) AS BIGINT)
FROM sold GROUP BY month
UNION ALL SELECT 'dish', NULL, product_name, COUNT(*), COUNT(DISTINCT customer_id), CAST(SUM(price) AS BIGINT)
FROM sold GROUP BY product_name
UNION ALL SELECT 'total', NULL, NULL, COUNT(*), COUNT(DISTINCT customer_id), CAST(SUM(price) AS BIGINT) FROM sold
"""


def dishes_bought_together(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of dishes bought on the same visit, and how much more often than by chance.

    Columns: dish_a, dish_b (dish_a the smaller name), visits with both,
    visits_a, visits_b, lift = visits * all visits / (visits_a * visits_b). A
    visit is a customer's day; names compare exactly, and ids that share a
    name are one dish. Sales without a customer, date or named product are
    left out; repeated sales and menu rows change nothing.

    The sales are gathered once, into each visit's set of dishes. A set is no
    longer than the menu, and pairs are summed before they are shuffled, so
    what moves then grows with the menu and not with the sales.
    """
    dish_of = menu.where(F.col("product_name").isNotNull()).select("product_id", "product_name").distinct()
    visits = (sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .join(dish_of, "product_id")
              .groupBy("customer_id", "order_date").agg(F.collect_set("product_name").alias("dishes")))
    # a null beside the dishes counts every visit once
    alone = (visits.select(F.explode(F.concat("dishes", F.array(F.lit(None).cast("string")))).alias("dish"))
             .groupBy("dish").agg(F.count(F.lit(1)).alias("n")))
    total = alone.where(F.col("dish").isNull()).select("n").scalar()
    pairs = (visits.where(F.size("dishes") > 1)
             .select("dishes", F.explode("dishes").alias("dish_a"))
             .select("dish_a", F.explode("dishes").alias("dish_b"))
             .where(F.col("dish_a") < F.col("dish_b"))
             .groupBy("dish_a", "dish_b").agg(F.count(F.lit(1)).alias("visits")))
    expected = F.col("visits_a").cast("double") * F.col("visits_b")
    return (pairs.join(alone.toDF("dish_a", "visits_a"), "dish_a").join(alone.toDF("dish_b", "visits_b"), "dish_b")
            .select("dish_a", "dish_b", "visits", "visits_a", "visits_b",
                    (F.col("visits").cast("double") * total / expected).alias("lift")))


DISHES_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT s.customer_id, s.order_date, m.product_name AS dish
  FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL AND m.product_name IS NOT NULL),
alone AS (SELECT dish, COUNT(*) AS n FROM bought GROUP BY dish),
total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM bought) v),
pairs AS (
  SELECT a.dish AS dish_a, b.dish AS dish_b, COUNT(*) AS visits
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.dish < b.dish
  GROUP BY 1, 2)
SELECT p.dish_a, p.dish_b, p.visits, a.n AS visits_a, b.n AS visits_b,
       CAST(p.visits AS DOUBLE) * (SELECT n FROM total) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN alone a ON a.dish = p.dish_a JOIN alone b ON b.dish = p.dish_b
"""


def dish_recommendations(sales: DataFrame, menu: DataFrame, members: DataFrame, cutoff="2022-10-01", k: int = 5,
                         related: int = 20, caution: int = 50) -> DataFrame:
    """For each member with a sale before ``cutoff``, ``k`` dishes that they haven't bought yet.

    Columns: customer_id, rank (1 to k), product_id. Only sales before
    ``cutoff`` of products on the menu count. Fewer rows are given only if a
    member has fewer such products left. Ties go to the smaller product_id.

    A product's score is the share of customers who buy it, plus what the
    member's own purchases add: the mean, over them, of how much likelier
    their buyers are to buy the product too. Each product adds to the
    ``related`` products that it favours most. Shares among few buyers are
    drawn towards the overall share as if ``caution`` more customers bought
    as everyone does.

    Apart from those, only the most popular products can be among the best
    ``k``, and of the ``k + n`` most popular at least ``k`` are new to a
    member who bought ``n``. So no member meets the whole menu.

    The sales are shuffled once, into the set of products of each customer,
    which is no longer than the menu. Every later step starts from those sets.
    """
    baskets = (sales.where(F.col("customer_id").isNotNull() & (F.col("order_date") < as_date(cutoff)))
               .join(menu.select("product_id").distinct(), "product_id")
               .groupBy("customer_id").agg(F.collect_set("product_id").alias("products")))
    whole = Window.partitionBy(F.lit(0))
    # a null beside the products counts every customer once
    everyone = F.max(F.when(F.col("product_id").isNull(), F.col("buyers"))).over(whole)
    place = F.row_number().over(whole.orderBy(F.desc("buyers"), F.asc_nulls_last("product_id")))
    popular = (baskets.select(F.explode(F.concat("products", F.array(F.lit(None).cast("long")))).alias("product_id"))
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
               .withColumn("share", F.col("buyers") / everyone).where(F.col("product_id").isNotNull())
               .withColumn("place", place))
    together = (baskets.select("products", F.explode("products").alias("has"))
                .select("has", F.explode("products").alias("product_id"))
                .where(F.col("has") != F.col("product_id"))
                .groupBy("has", "product_id").agg(F.count(F.lit(1)).alias("both")))
    among_buyers = (F.col("both") + caution * F.col("share")) / (F.col("has_buyers") + caution)
    favours = Window.partitionBy("has").orderBy(F.desc("gain"), "product_id")
    gains = (together.join(popular, "product_id")
             .join(popular.select(F.col("product_id").alias("has"), F.col("buyers").alias("has_buyers")), "has")
             .select("has", "product_id", (among_buyers - F.col("share")).alias("gain"))
             .where(F.col("gain") > 0)
             .withColumn("order", F.row_number().over(favours)).where(F.col("order") <= related))
    theirs = (baskets.join(members.select("customer_id").distinct(), "customer_id")
              .withColumn("n", F.size("products")))
    related_ones = (theirs.select("*", F.explode("products").alias("has")).join(gains, "has")
                    .select("customer_id", "n", "products", "product_id", "gain"))
    common_ones = (theirs.select("*", F.explode(F.sequence(F.lit(1), F.col("n") + k)).alias("place"))
                   .join(popular, "place").select("customer_id", "n", "products", "product_id", F.lit(0.0).alias("gain")))
    score = F.round(F.col("share") + F.col("gain") / F.col("n"), 12)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (related_ones.unionByName(common_ones)
            .where(~F.array_contains("products", F.col("product_id")))
            .groupBy("customer_id", "n", "product_id").agg(F.sum("gain").alias("gain"))
            .join(popular, "product_id")
            .select("customer_id", "product_id", score.alias("score"))
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
            .select("customer_id", "rank", "product_id"))
