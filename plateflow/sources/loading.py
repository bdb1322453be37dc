"""Typed loading of tables whose values arrive as text.

A load validates every value first, in one aggregation pass, and fails
before anything is written if a non-null value is not a valid literal of its
declared type. Only then are the tables written, so a failed load never
leaves a half-replaced table. Rows are never de-duplicated, trimmed (text
columns) or dropped, and nulls stay null.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.session import job_dir


class BadValuesError(ValueError):
    """Raised when text values do not parse as their declared types."""


_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

#: What a value of each type looks like. Spark's casts alone also take `2021` for a date, `12d` for a number,
#: text after a date, and a time with an offset, which they drop.
LITERALS = {
    T.IntegerType: r"[+-]?[0-9]+",
    T.LongType: r"[+-]?[0-9]+",
    T.DoubleType: r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity",
    T.DateType: _DAY,
    T.TimestampNTZType: _DAY + r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?",
}


def _parsed(field: T.StructField) -> Column:
    raw = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return raw
    text = F.trim(raw)
    value = text.try_cast(field.dataType)
    form = LITERALS.get(type(field.dataType))
    return F.when(text.rlike(rf"^({form})\z"), value) if form else value


def bad_value_counts(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """One row: for each non-text column, how many non-null values fail to parse."""
    checks = [F.count_if(F.col(f.name).isNotNull() & _parsed(f).isNull()).alias(f.name)
              for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    if not checks:
        checks = [F.lit(0).alias("_none")]
    return raw.agg(*checks)


def validate(raw: DataFrame, schema: T.StructType, label: str = "table") -> None:
    """Raise :class:`BadValuesError` if any value of ``raw`` fails its declared type."""
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise BadValuesError(f"{label}: missing columns {missing}")
    counts = bad_value_counts(raw, schema).first().asDict()
    failing = {name: n for name, n in counts.items() if n}
    if failing:
        raise BadValuesError(f"{label}: values that do not parse, per column: {failing}")


def typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The text columns of ``raw`` read as ``schema`` (non-text values trimmed first)."""
    return raw.select(*[_parsed(f).cast(f.dataType).alias(f.name) for f in schema.fields])


def default_location(spark: SparkSession) -> str:
    """Folder for table data when the caller names none: below the shared folder."""
    return job_dir(spark, "warehouse")


def table_location(spark: SparkSession, table: str, location: str | None = None) -> tuple[str, str]:
    """Create the table's namespace if missing; return (quoted name, data path)."""
    namespace, _, name = table.rpartition(".")
    namespace = namespace or "default"
    base = (location or default_location(spark)).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{base}/{namespace}.db'")
    return f"`{namespace}`.`{name}`", f"{base}/{namespace}.db/{name}"


def place_table(spark: SparkSession, quoted: str, schema: T.StructType, folder: str) -> DataFrame:
    """Make the catalogue table ``quoted`` show the Parquet files in ``folder``; returns it."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} ({columns}) USING parquet LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(quoted)
    return spark.table(quoted)


def write_table(df: DataFrame, table: str, mode: str = "overwrite", location: str | None = None) -> DataFrame:
    """Write ``df`` as catalog table ``table`` ('namespace.name'); return the table.

    The namespace is created when missing. Data lives at
    ``location/namespace.db/name``, so the same table is found again by a
    later session and an overwrite replaces exactly that folder.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    quoted, path = table_location(spark, table, location)
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(quoted)
    return spark.table(quoted)


def load_table(raw: DataFrame, schema: T.StructType, table: str | None = None,
               mode: str = "overwrite", location: str | None = None) -> DataFrame:
    """Read text rows as ``schema``; optionally write them to ``table``.

    Fails with :class:`BadValuesError`, writing nothing, when a non-null
    value is not a valid literal of its type. Overwrite leaves exactly these
    rows however often it runs; append adds them again.
    """
    validate(raw, schema, table or "input")
    rows = typed(raw, schema)
    if table is None:
        return rows
    return write_table(rows, table, mode, location)


def load_tables(raws: dict[str, DataFrame], schemas: dict[str, T.StructType], namespace: str,
                location: str | None = None, parallel_jobs: int = 4) -> DataFrame:
    """Load several text tables into ``namespace``, all or nothing.

    Every table is validated before any is replaced; then each is written by
    overwrite, so a rerun leaves the same tables. Validations, and then
    writes, run as concurrent Spark jobs from ``parallel_jobs`` threads.
    Returns (table_name, rows), counted from the written tables.
    """
    if not raws:
        raise ValueError("no tables to load")
    workers = max(1, parallel_jobs)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(lambda item: validate(item[1], schemas[item[0]], item[0]), raws.items()))
    spark = next(iter(raws.values())).sparkSession
    table_location(spark, f"{namespace}.{next(iter(raws))}", location)

    def write(item):
        name, raw = item
        return name, write_table(typed(raw, schemas[name]), f"{namespace}.{name}", "overwrite", location)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        written = list(pool.map(write, raws.items()))
    counts = [table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, table in written]
    return reduce(DataFrame.unionByName, counts)
