"""Exact top-k search by integer inner product, in three phases with one uniform threshold.

The components of a vector are split into slices, each a list of partial
scores. First every block of candidates sends, per query, the best entries
of each list with their scores; the k-th best of them all is a score that
the result can't fall below. It goes back to the blocks as the cutoff. A
candidate that reaches it must reach the cutoff divided by the number of
lists in at least one list, so every block then collects just the entries
that do, works out their scores exactly, and returns its best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.common import settle

SLICES = 2
#: Queries and candidates that meet in one task.
QUERY_ROWS, CANDIDATE_ROWS = 1_000, 10_000


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that take no part in a search."""
    v = F.col(vector).cast("array<double>")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(v, lambda x: F.floor(x * scale)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, key, score)``: each query's ``k`` best scores, ties to the smaller key.

    ``is_query`` marks the rows that are queries; all rows are candidates,
    except for a query those with its own key. Scores are inner products of
    ``floor(scale * x)`` and must fit 64 bits. Vectors that are null, empty,
    or hold null or non-finite components, and rows with a null key, take no
    part; vectors of different lengths don't meet. Repeated rows count once.
    With fewer candidates than ``k`` all are returned.
    """
    rows = settle(vectors.select(F.col(key).alias("id"), whole_numbers(vector, scale).alias("v"),
                                 F.coalesce(is_query, F.lit(False)).alias("asks"))
                  .where("id is not null and v is not null").distinct())
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    parts, turns = max(1, -(-sizes[0] // CANDIDATE_ROWS)), max(1, -(-sizes[1] // QUERY_ROWS))
    length, of = F.size("v").alias("length"), F.xxhash64("id")
    candidates = rows.select("id", "v", length, F.pmod(of, F.lit(parts)).alias("part"),
                             F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    queries = rows.where("asks").select("id", "v", length, F.pmod(F.shiftright(of, 20), F.lit(turns)).cast("int").alias("turn"))
    together = ["length", "part", "turn"]

    def meet(asked: DataFrame, work) -> DataFrame:
        spread = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        return (spread.groupBy(*together).cogroup(candidates.groupBy(*together))
                .applyInPandas(work, "query_id long, id long, score long"))

    first = meet(queries, lambda q, c: _listed(q, c, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    cutoff = (first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
              .groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff")))
    asked = settle(queries.join(cutoff.withColumnRenamed("query_id", "id"), "id", "left"))
    return (meet(asked, lambda q, c: _collected(q, c, k))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _slices(asked: pd.DataFrame, stored: pd.DataFrame) -> list[np.ndarray]:
    """Partial scores of all queries with all candidates, one matrix per slice of the components."""
    q, c = np.stack(asked["v"].to_numpy()), np.stack(stored["v"].to_numpy())
    # products of doubles are exact up to 2**53; beyond that, whole numbers are multiplied as such
    if float(np.abs(q).max()) * float(np.abs(c).max()) * q.shape[1] < 2**53:
        q, c = q.astype(np.float64), c.astype(np.float64)
    return [a @ b.T for a, b in zip(np.array_split(q, min(SLICES, q.shape[1]), axis=1),
                                    np.array_split(c, min(SLICES, c.shape[1]), axis=1))]


def _best(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    other = ids != query
    ids, scores = ids[other], scores[other].astype(np.int64)
    order = np.lexsort((ids, -scores))[:k]
    return np.full(len(order), query), ids[order], scores[order]


def _frame(rows: list) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns)))


def _listed(asked: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """Per query, the best ``k`` among the top entries of each list."""
    if not len(asked) or not len(stored):
        return _frame([])
    lists, ids = _slices(asked, stored), stored["id"].to_numpy()
    most = min(k + 1, len(ids))
    tops = np.concatenate([np.argpartition(-p, most - 1, axis=1)[:, :most] for p in lists], axis=1)
    return _frame([_best(query, ids[at := np.unique(tops[i])], sum(p[i, at] for p in lists), k)
                   for i, query in enumerate(asked["id"])])


def _collected(asked: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """Per query, the best ``k`` of all entries that reach the cutoff's share in some list."""
    if not len(asked) or not len(stored):
        return _frame([])
    lists, ids = _slices(asked, stored), stored["id"].to_numpy()
    rows = []
    for i, (query, cutoff) in enumerate(zip(asked["id"], asked["cutoff"])):
        if pd.isna(cutoff):
            at = np.arange(len(ids))
        else:
            at = np.flatnonzero(np.logical_or.reduce([p[i] * len(lists) >= cutoff for p in lists]))
        scores = sum(p[i, at] for p in lists)
        rows.append(_best(query, ids[at], scores, k))
    return _frame(rows)
