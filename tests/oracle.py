"""Compare a Spark result with DuckDB SQL over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

SPARK_OF_DUCK = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "VARCHAR[]": "array<string>", "BIGINT[]": "array<bigint>",
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (dt.date, dt.datetime)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n",)
    return ("v", v)


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return False


def _key(row):
    return tuple((t[0], repr(t[1:])) if t[0] != "f" else ("f", "") for t in row)


def compare(spark_df, con, sql: str, ordered_by: list[str] | None = None) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    problems = []
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_types = [str(t) for t in rel.types]
    spark_cols = spark_df.columns
    if duck_cols != spark_cols:
        problems.append(f"columns differ: spark {spark_cols} duckdb {duck_cols}")
        return problems
    for name, dtype, field in zip(duck_cols, duck_types, spark_df.schema.fields):
        want = SPARK_OF_DUCK.get(dtype, dtype)
        if field.dataType.simpleString() != want:
            problems.append(f"type of {name}: spark {field.dataType.simpleString()} duckdb {dtype}")
    spark_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    duck_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count: spark {len(spark_rows)} duckdb {len(duck_rows)}")
        return problems
    a = sorted(spark_rows, key=lambda r: (_key(r), r))
    b = sorted(duck_rows, key=lambda r: (_key(r), r))
    exact = sum(1 for x, y in zip(a, b) if x != y)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. spark {bad[0][0]} duckdb {bad[0][1]}")
    elif exact:
        problems.append(f"note: {exact} rows equal only within 1e-9")
    return problems
