"""Kitchen tickets of made-up orders, worked out by hand."""

from plateflow.operators.kitchen import kitchen_tickets
from tests.tables import rows, table

TOPPINGS = [(1, "Bacon"), (2, "Cheese"), (2, "Aged Cheese"), (4, "Olives")]
RECIPES = [(1, "1, 2, 4"), (1, "1,2"), (2, None), (3, "2, 9")]


def tickets(spark, items):
    at = "2021-01-01 12:00:00"
    items = table(spark, "customer_orders", [(o, 7, p, out, extra, at) for o, p, out, extra in items])
    return rows(kitchen_tickets(items, table(spark, "pizza_recipes", RECIPES), table(spark, "pizza_toppings", TOPPINGS)))


def test_equal_rows_each_get_a_ticket_and_an_extra_doubles_a_topping(spark):
    assert tickets(spark, [(10, 1, "4", "2, 2"), (10, 1, "4", "2, 2")]) == [
        (10, 1, [1, 2, 2, 2], ["Bacon", "Aged Cheese", "Aged Cheese", "Aged Cheese"])] * 2


def test_an_extra_stays_even_if_it_is_excluded(spark):
    assert tickets(spark, [(10, 1, "1,2 , 4", "4")]) == [(10, 1, [4], ["Olives"])]


def test_nothing_left_gives_empty_lists(spark):
    assert tickets(spark, [(1, 2, "0", "null"), (2, None, None, ""), (3, 1, "1,2,4", "x"), (None, 8, "3", "0")]) == [
        (1, 2, [], []), (2, None, [], []), (3, 1, [], []), (None, 8, [], [])]


def test_unknown_toppings_have_no_name_and_absent_ones_cant_be_excluded(spark):
    assert tickets(spark, [(1, 3, "5", "99999999999999999999, 7")]) == [
        (1, 3, [2, 7, 9], ["Aged Cheese", None, None])]
