"""Document quality from pairwise preferences (Bradley-Terry).

Every document has a strength, a weighted sum of features of its whole text;
the chance that one document is preferred to another is a logistic function
of the difference of their strengths. The weights are learned from pairs of
a good and a bad document. The threshold between good and bad is the
strength at the quantile that matches the share of bad documents among the
labelled ones. Weights and threshold come from all labelled documents.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.llm.common import settle, with_text
from plateflow.llm.labelled import known_labels
from plateflow.llm.linear import minimise, sigmoid

#: Pairs per document.
PAIRS = 8
#: Documents whose pairs are drawn together, and how many of each label a group has at least, on average.
GROUP, LEAST_OF_LABEL = 2_000, 50
KEEP_FROM = 0.3

_SIGNS = np.frombuffer(b"!?|*$%&#/\\<>{}[]()=+_@~^;:.,'\"-", np.uint8)


def features(text: str | None) -> np.ndarray:
    """Shares of letters, digits and signs, and how words repeat, over the whole text."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words = data.split()
    total = max(1, len(words))
    distinct = len(set(words))
    lines = data.split(b"\n")
    shares = np.concatenate([counts[_SIGNS], [
        counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), counts[10], counts[32]]]) / size
    rest = [distinct / total, distinct / total ** 0.8, len(set(lines)) / len(lines), np.log1p(len(words)) / 10,
            sum(map(len, words)) / total / 10, float(not words)]
    return np.concatenate([np.sqrt(shares), rest])


WIDTH = len(features(None))


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) / self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the threshold strength scores ``KEEP_FROM``."""
        return sigmoid(self.strength(rows) - self.threshold + np.log(KEEP_FROM / (1 - KEEP_FROM)))


def _matrix(rows: pa.ListScalar) -> np.ndarray:
    return rows.values.flatten().to_numpy().reshape(-1, WIDTH)


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of each group's good documents, and of its bad ones."""
    for batch in batches:
        for good, bad in zip(batch.column("good"), batch.column("bad")):
            yield _matrix(good), _matrix(bad)


def _total(groups: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``measure`` finds in each group. Every task sends one short row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = functools.reduce(np.add, itertools.starmap(measure, _groups(batches)), np.zeros(1))
        if len(found) > 1:
            yield pa.RecordBatch.from_arrays([pa.array([found], pa.list_(pa.float64()))], names=["sums"])

    return np.sum(groups.mapInArrow(run, "sums array<double>").toArrow()["sums"].to_pylist(), axis=0)


def pairs_of(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Feature differences of random pairs in which every document occurs, all of a label about equally often."""
    rng = np.random.default_rng(11)
    turns = np.arange(PAIRS * max(len(good), len(bad))) if len(good) and len(bad) else np.arange(0)
    return good[rng.permutation(turns % max(1, len(good)))] - bad[rng.permutation(turns % max(1, len(bad)))]


def _fit(groups: DataFrame, scale: np.ndarray) -> np.ndarray:
    """The weights that make the good document of each pair the likelier one to be preferred."""

    def derivatives(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def measure(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
            x = pairs_of(good, bad) / scale
            p = sigmoid(x @ w)
            return np.concatenate([[len(x)], x.T @ (p - 1), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

        found = _total(groups, measure)
        return found[1:WIDTH + 1] / found[0], found[WIDTH + 1:].reshape(WIDTH, WIDTH) / found[0]

    return minimise(derivatives, np.full(WIDTH, 1e-3))


def _threshold(groups: DataFrame, model: QualityModel, n_bad: int) -> float:
    """The strength, to a thousandth, that as many documents stay below as are bad."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            strengths = np.clip(model.strength(np.concatenate(group)), -100, 100)
            at, n = np.unique(np.round(1000 * strengths).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n)], names=["at", "n"])

    found = (groups.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
             .toArrow().sort_by("at"))
    beside = np.searchsorted(np.cumsum(found["n"].to_numpy()), [n_bad, n_bad + 1])
    return float(found["at"].to_numpy()[beside].mean() / 1000)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality") -> QualityModel | None:
    """Learn from all labelled documents; None if either label is missing.

    Texts are measured where they are, and their features dealt to groups in
    which good and bad documents meet. Each step of the fit sums over all
    groups; only the sums come to the Spark driver.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()) for t in batch.column("_text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("_key"), found], names=["_key", "features"])

    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    schema = T.StructType([texts.schema["_key"], T.StructField("features", T.ArrayType(T.DoubleType()))])
    rows = settle(texts.mapInArrow(measure, schema).join(known_labels(labels, label, key), "_key"))
    counts = {r["_label"]: r for r in rows.groupBy("_label").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_key").alias("keys")).collect()}
    if len(counts) < 2:
        return None
    total = sum(r["rows"] for r in counts.values())
    # few enough groups for each to have documents of the rarer label
    number = max(1, min(total // GROUP, min(r["keys"] for r in counts.values()) // LEAST_OF_LABEL))

    def of_label(kind: int) -> Column:
        # ordered, so that the same documents give the same model however they are stored
        return F.sort_array(F.collect_list(F.when(F.col("_label") == kind, F.col("features"))))

    groups = settle(rows.groupBy(F.pmod(F.xxhash64("_key", "features"), F.lit(number)).alias("group"))
                    .agg(of_label(1).alias("good"), of_label(0).alias("bad")))
    sums = _total(groups, lambda good, bad: sum(
        np.concatenate([x.sum(axis=0), (x * x).sum(axis=0)]) for x in (good, bad))) / total
    # rounded, because the order in which tasks are summed shows in the last digits
    centre = np.round(sums[:WIDTH], 9)
    scale = np.round(np.sqrt(np.maximum(sums[WIDTH:] - sums[:WIDTH] ** 2, 0)), 6) + 1e-3
    model = QualityModel(centre, scale, np.round(_fit(groups, scale), 6), 0.0)
    model.threshold = _threshold(groups, model, counts[0]["rows"])
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``(row, score)``: every row of ``docs`` as it is, and its quality from 0 to 1.

    Null texts score like empty ones. Without a model every score is 1.
    """
    rows = docs.select(F.struct("*").alias("row"))
    if model is None:
        return rows.select("row", F.lit(1.0).alias("score"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_text(batches, text):
            if batch.num_rows:
                found = np.array([features(t.as_py()) for t in batch.column("text")])
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(found))],
                                                 names=["row", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
