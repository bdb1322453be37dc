"""Predictions learned from the past: demand, returning customers, delivery times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.columns import as_date, elapsed_micros, micros_to_minutes
from plateflow.operators.orders import order_fact


def pizza_demand_forecast(items: DataFrame, pizzas: DataFrame, start="2021-12-01", days: int = 31,
                          weeks: int = 26) -> DataFrame:
    """Pizzas of each type ordered on each day from ``start`` on, and how many were forecast.

    Columns: pizza_id, day, pizzas, forecast; one row for every known pizza
    and each of the ``days`` days, also where nothing was ordered.

    The forecast is learned from the ``weeks`` whole weeks before ``start``,
    or as many as there are orders for. One pizza sells too few a day to show
    its own weekly pattern, so it gets its usual share of what all pizzas
    together sell on that weekday.
    """
    first, span = as_date(start), 7 * weeks
    begin, end = F.date_sub(first, span).cast("timestamp_ntz"), F.date_add(first, days).cast("timestamp_ntz")
    daily = (items.where((F.col("order_time") >= begin) & (F.col("order_time") < end))
             .groupBy("pizza_id", F.to_date("order_time").alias("day")).agg(F.count(F.lit(1)).alias("pizzas")))
    past = F.when(F.col("day") < first, F.col("pizzas"))
    per_pizza = daily.groupBy("pizza_id").agg(F.sum(past).alias("of_pizza"))
    seen = F.min(F.when(F.col("day") < first, F.col("day")))
    whole = Window.partitionBy(F.lit(0))
    per_weekday = (daily.groupBy(F.weekday("day").alias("weekday"))
                   .agg(F.sum(past).alias("of_weekday"), seen.alias("seen"))
                   .select("weekday", "of_weekday", F.sum("of_weekday").over(whole).alias("of_all"),
                           F.min("seen").over(whole).alias("seen")))
    covered = F.greatest(F.lit(1), F.floor(F.datediff(first, "seen") / 7))
    expected = F.col("of_pizza").cast("double") * F.col("of_weekday") / (F.col("of_all") * covered)
    calendar = F.sequence(first, F.date_add(first, days - 1))
    return (pizzas.select("pizza_id").distinct()
            .select("pizza_id", F.explode(calendar).alias("day"))
            .withColumn("weekday", F.weekday("day"))
            .join(per_pizza, "pizza_id", "left").join(per_weekday, "weekday", "left")
            .join(daily, ["pizza_id", "day"], "left")
            .select("pizza_id", "day", F.coalesce("pizzas", F.lit(0)).alias("pizzas"),
                    F.coalesce(expected, F.lit(0.0)).alias("forecast")))


def customer_return_chances(sales: DataFrame, cutoff="2022-10-01", days: int = 30, periods: int = 4,
                            caution: int = 20) -> DataFrame:
    """For every customer with a sale before ``cutoff``, the chance of a visit in the ``days`` from it on.

    Columns: customer_id, chance, returned (whether they did come back).

    How often customers came in the past year, or since the first sale of all
    if that is later, tells most about whether they will come again. So the chance is the share who returned, among those with
    about as many visits, in the ``periods`` periods of ``days`` before the
    cutoff. Small groups are drawn towards the share of all, as if ``caution``
    more customers behaved like everyone.

    One pass counts each customer's visits for all periods at once.
    """
    starts = [F.date_sub(as_date(cutoff), days * i) for i in range(periods + 1)]
    day = F.col("order_date")
    opened = sales.select(F.min("order_date")).scalar()

    def seen(start):
        in_a_year = 365 / F.greatest(F.lit(1), F.least(F.lit(365), F.datediff(start, opened)))
        return F.struct((F.min(day) < start).alias("known"),
                        (F.count_if((day < start) & (day >= F.date_sub(start, 365))) * in_a_year).alias("visits"),
                        (F.count_if((day >= start) & (day < F.date_add(start, days))) > 0).alias("returned"))

    customers = (sales.where(F.col("customer_id").isNotNull() & day.isNotNull())
                 .select("customer_id", "order_date").distinct()
                 .groupBy("customer_id").agg(seen(starts[0]).alias("now"), F.array(*map(seen, starts[1:])).alias("past"))
                 .where("now.known"))
    # about four groups for each doubling of the visits
    often = F.floor(4 * F.log2(1 + F.col("visits")))
    groups = (customers.select(F.explode("past").alias("p")).select("p.*").where("known")
              .groupBy(often.alias("often"))
              .agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("came")))
    whole = Window.partitionBy(F.lit(0))
    overall = F.sum("came").over(whole) / F.sum("customers").over(whole)
    learned = groups.select("often", overall.alias("overall"),
                            ((F.col("came") + caution * overall) / (F.col("customers") + caution)).alias("share"))
    everyone = learned.select(F.max("overall")).scalar()
    return (customers.select("customer_id", "now.visits", "now.returned").withColumn("often", often)
            .join(learned, "often", "left")
            .select("customer_id", F.coalesce("share", everyone, F.lit(0.5)).alias("chance"), "returned"))


def delivery_time_estimates(items: DataFrame, deliveries: DataFrame, start="2021-12-01", enough: int = 30,
                            unknown: float = 45.0) -> DataFrame:
    """For every order placed from ``start`` on, the minutes until it reaches the customer.

    Columns: order_id, order_time, estimated_minutes, actual_minutes (from
    order to pickup plus the drive; null if that isn't known).

    The estimate is the median of earlier orders about as far away and as
    large; of all as far away where there are fewer than ``enough`` of those;
    then of all. It is ``unknown`` if no earlier order was delivered. Of a new
    order it uses only what is known when it is placed.
    """
    waited = elapsed_micros("order_time", "pickup_time")
    actual = F.when((F.col("duration") > 0) & (waited >= 0), micros_to_minutes(waited) + F.col("duration"))
    orders = (order_fact(items, deliveries).where(F.col("order_time").isNotNull())
              .select("order_id", "order_time", actual.alias("actual_minutes"),
                      F.coalesce(F.floor(F.least("distance", F.lit(60.0)) / 2), F.lit(-1)).alias("far"),
                      F.least("item_count", F.lit(8)).alias("large")))
    begin = as_date(start).cast("timestamp_ntz")
    medians = (orders.where((F.col("order_time") < begin) & F.col("actual_minutes").isNotNull())
               .groupingSets([["far", "large"], ["far"], []], "far", "large")
               .agg(F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("orders"),
                    F.percentile_approx("actual_minutes", 0.5, 1000).alias("median")))
    alike, as_far = (medians.where((F.col("left_out") == kind) & (F.col("orders") >= enough)) for kind in (0, 1))
    return (orders.where(F.col("order_time") >= begin)
            .join(alike.select("far", "large", F.col("median").alias("alike")), ["far", "large"], "left")
            .join(as_far.select("far", F.col("median").alias("as_far")), "far", "left")
            .select("order_id", "order_time",
                    F.coalesce("alike", "as_far", medians.where("left_out = 3").select("median").scalar(), F.lit(unknown))
                    .alias("estimated_minutes"), "actual_minutes"))
