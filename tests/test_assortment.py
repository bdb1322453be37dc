"""Revenue, common visits and recommendations of made-up sales, worked out by hand."""

import datetime as dt
import re

from pyspark.sql import functions as F

from plateflow.operators import assortment
from plateflow.operators.assortment import dish_recommendations, dishes_bought_together, monthly_dish_revenue
from plateflow.plans import results
from tests.tables import rows, table
from tests.test_plans import plan_text

MENU = [(1, "Soup", 5), (2, "Rice", 7), (3, "Rice", 7), (4, None, None)]
MAY, JUNE = dt.date(2021, 5, 1), dt.date(2021, 6, 1)


def sales(spark, *some):
    return table(spark, "dish_sales", some)


def test_revenue_levels_add_up_and_missing_months_stay_apart(spark):
    found = monthly_dish_revenue(sales(
        spark, ("a", "2021-05-03", 1), ("a", "2021-05-09", 2), ("A", "2021-06-01", 3), ("a", None, 1), (None, None, 4),
        ("a", "2021-05-03", 99)), table(spark, "menu", MENU))
    assert rows(found) == rows(spark.createDataFrame([
        ("month_dish", MAY, "Soup", 1, 1, 5), ("month_dish", MAY, "Rice", 1, 1, 7), ("month_dish", JUNE, "Rice", 1, 1, 7),
        ("month_dish", None, "Soup", 1, 1, 5), ("month_dish", None, None, 1, 0, None),
        ("month", MAY, None, 2, 1, 12), ("month", JUNE, None, 1, 1, 7), ("month", None, None, 2, 1, 5),
        ("dish", None, "Soup", 2, 1, 10), ("dish", None, "Rice", 2, 2, 14), ("dish", None, None, 1, 0, None),
        ("total", None, None, 5, 2, 24)], found.schema))


def test_more_sales_are_gathered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(assortment, "SALES_PER_TASK", 2)
    found = monthly_dish_revenue(sales(spark, *[(c, "2021-05-03", 1) for c in "aaaabcc"]), table(spark, "menu", MENU))
    text = plan_text(found)
    assert "Expand" not in text and text.count(", 4), REPARTITION_BY_NUM") == 2
    assert ("total", None, None, 7, 3, 35) in rows(found)


def test_customers_with_few_sales_are_shuffled_once_without_names(spark, monkeypatch):
    monkeypatch.setattr(assortment, "SALES_PER_TASK", 500)
    # made-up sales: one customer and the unknown ones have a third each, 150 others four sales
    bought = [(c, f"2021-0{i % 2 + 5}-03", i % 3 + 1) for i in range(600) for c in ("busy", None, f"c{i % 150}")]
    found = monthly_dish_revenue(sales(spark, *bought, ("c1", None, 4), ("c1", None, 99)), F.broadcast(table(spark, "menu", MENU)))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(customer_id", plan_text(found))
    assert len(shuffled) == 2 and not any("product_name" in columns for columns in shuffled)
    # c0, c2 and so on buy in May, the others in June, each always the same dish
    assert rows(found) == rows(spark.createDataFrame([
        ("month_dish", MAY, "Soup", 300, 26, 1500), ("month_dish", MAY, "Rice", 600, 51, 4200),
        ("month_dish", JUNE, "Soup", 300, 26, 1500), ("month_dish", JUNE, "Rice", 600, 51, 4200),
        ("month_dish", None, None, 1, 1, None), ("month", MAY, None, 900, 76, 5700), ("month", JUNE, None, 900, 76, 5700),
        ("month", None, None, 1, 1, None), ("dish", None, "Soup", 600, 51, 3000), ("dish", None, "Rice", 1200, 101, 8400),
        ("dish", None, None, 1, 1, None), ("total", None, None, 1801, 151, 11400)], found.schema))


def test_revenue_of_no_sales_is_one_total(spark):
    assert rows(monthly_dish_revenue(sales(spark), table(spark, "menu", MENU))) == [("total", None, None, 0, 0, None)]


def test_pairs_of_a_visit_count_once(spark):
    menu = table(spark, "menu", [(1, "soup", 1), (2, "Rice", 1), (3, "Rice", 1), (4, "Tea", 1), (4, "Tea", 1), (5, None, 1)])
    found = dishes_bought_together(sales(
        spark, ("a", "2021-05-01", 1), ("a", "2021-05-01", 1), ("a", "2021-05-01", 2), ("a", "2021-05-01", 3),
        ("a", "2021-05-02", 2), ("a", "2021-05-02", 4), ("b", "2021-05-02", 4), ("b", "2021-05-02", 5), ("a ", "2021-05-01", 1),
        (None, "2021-05-01", 1), (None, "2021-05-01", 2), ("c", None, 1), ("c", None, 2)), menu)
    # four visits; capitals sort before small letters
    assert rows(found) == [("Rice", "Tea", 1, 2, 2, 1.0), ("Rice", "soup", 1, 2, 2, 1.0)]


def test_recommendations_name_new_dishes_that_similar_customers_buy(spark):
    menu = table(spark, "menu", [(p, str(p), 1) for p in range(1, 9)] * 2)
    bought = [(f"x{i}", "2022-05-01", p) for i in range(200) for p in (1, 2)]
    bought += [(f"y{i}", "2022-05-01", p) for i in range(210) for p in (3, 4)]
    bought += [("fan", "2022-05-01", 1), ("fan", "2022-05-01", 1), ("late", "2022-10-01", 1), ("all", "2022-05-01", 99)]
    bought += [("all", "2022-05-01", p) for p in (1, 2, 3, 4)] + [("most", "2022-05-01", p) for p in (1, 2, 4)]
    members = table(spark, "members", [(c, None) for c in ("fan", "fan", "late", "all", "most", "stranger")])
    later = [("fan", "2022-12-01", p) for p in range(1, 9)] * 50
    found = dish_recommendations(sales(spark, *bought), menu, members, k=2)
    assert rows(found) == [("fan", 1, 2), ("fan", 2, 4), ("most", 1, 3)]
    assert rows(dish_recommendations(sales(spark, *bought, *later), menu, members, k=2)) == rows(found)


def test_recommendations_hit_at_least_twice_as_often_as_chance(spark, tables_root):
    folder = f"{tables_root}/sf0.1"
    found = results.dish_recommendations(spark, folder).toPandas()
    sold = spark.read.parquet(f"{folder}/dish_sales.parquet").toPandas().dropna()
    on_menu = set(spark.read.parquet(f"{folder}/menu.parquet").toPandas().product_id)
    before = sold.order_date < dt.date(2022, 10, 1)
    past = sold[before & sold.product_id.isin(on_menu)].groupby("customer_id").product_id.agg(set)
    later = sold[~before].groupby("customer_id").product_id.agg(set)
    products = set().union(*past)
    chance, hits = 0.0, 0
    for member, some in found.groupby("customer_id"):
        new, wanted = products - past[member], later.get(member, set())
        assert len(some) == min(5, len(new)) == some.product_id.nunique() and set(some.product_id) <= new
        hits += len(set(some.product_id) & wanted)
        chance += len(some) * len(new & wanted) / len(new)
    assert chance >= 100 and hits >= 2 * chance
