"""Declared schemas of the restaurant and delivery tables, and a reader.

No table declares a key and every column may be null. Identical rows are
separate events and are never removed on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # restaurant chain and its loyalty programme
    "dish_sales": _schema(("customer_id", _S), ("order_date", _DATE), ("product_id", _L)),
    "menu": _schema(("product_id", _L), ("product_name", _S), ("price", _I)),
    "members": _schema(("customer_id", _S), ("join_date", _DATE)),
    # pizza delivery service
    "runners": _schema(("runner_id", _L), ("registration_date", _DATE)),
    "customer_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("pizza_id", _L),
        ("exclusions", _S), ("extras", _S), ("order_time", _TS)),
    "runner_orders": _schema(
        ("order_id", _L), ("runner_id", _L), ("pickup_time", _TS),
        ("distance", _D), ("duration", _I), ("cancellation", _S)),
    "delivery_feed": _schema(
        ("order_id", _S), ("runner_id", _S), ("pickup_time", _S), ("distance", _S),
        ("duration", _S), ("cancellation", _S), ("received_at", _TS)),
    "pizza_names": _schema(("pizza_id", _L), ("pizza_name", _S)),
    "pizza_recipes": _schema(("pizza_id", _L), ("toppings", _S)),
    "pizza_toppings": _schema(("topping_id", _L), ("topping_name", _S)),
}

RESTAURANT_TABLES = ("dish_sales", "menu", "members")
PIZZA_TABLES = ("customer_orders", "runner_orders", "runners",
                "pizza_names", "pizza_recipes", "pizza_toppings")


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives below a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference).

    Reading through the library also applies its runtime SQL settings
    (``plateflow.session.tune``), which the jobs' plans are designed for.
    """
    from plateflow.session import tune

    return tune(spark).read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).menu``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
