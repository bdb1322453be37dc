"""Hard negatives: for an anchor and a similar vector of its label, near misses of other labels.

Scores are exact inner products of whole numbers, several at once. All
components are raised to be non-negative, and those of several candidates are
packed into fields of one wide number, far enough apart that no sum can spill
over. One multiplication by an anchor's component then serves them all, and
the sums are read from the fields. What raising the components added is known
and taken off again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.vector_search import whole_numbers

#: Candidates that one task holds, and anchors that it scores together.
CANDIDATE_ROWS, ANCHOR_ROWS = 20_000, 256
#: Whole numbers up to this many bits are exact in a double.
EXACT_BITS = 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``anchors`` with all of ``candidates``, as whole numbers."""
    raise_a, raise_c = -min(0, int(anchors.min())), -min(0, int(candidates.min()))
    a, c = anchors + raise_a, candidates + raise_c
    width = max(1, (int(a.max()) * int(c.max()) * a.shape[1]).bit_length())
    # numbers beyond a double's exact range are multiplied as integers of any length
    fields, kind = (EXACT_BITS // width, np.float64) if width <= EXACT_BITS else (4, object)
    c = np.pad(c, ((0, -len(c) % fields), (0, 0)))
    wide = sum(c[i::fields].astype(kind) * (1 << width * i) for i in range(fields))
    products = a.astype(kind) @ wide.T
    products = products if kind is object else products.astype(np.int64)
    sums = np.stack([(products >> width * i) & ((1 << width) - 1) for i in range(fields)], axis=2)
    sums = sums.reshape(len(a), -1)[:, :len(candidates)]
    exact = np.int64 if kind is np.float64 else object
    added = (raise_c * anchors.astype(exact).sum(axis=1)[:, None] + raise_a * candidates.astype(exact).sum(axis=1)[None, :]
             + raise_a * raise_c * a.shape[1])
    return (sums - added).astype(np.int64)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90), scale: int = 256, key: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product with the anchor of ``floor(scale * x)``; a
    hundred times it must fit 64 bits. An anchor's positives are the ``positives`` other rows of
    its label with the best scores. The negatives of each are the
    ``negatives`` best rows of other labels that score between the two shares
    in ``band`` (percent) of the positive's score. Ties go to the smaller key;
    where there are fewer rows, all are given.

    ``is_anchor`` marks the anchors; all rows are candidates. Keys and labels
    are integers. Rows without a key or label take no part, nor do vectors
    that are null, empty, or hold null or non-finite components. Vectors of
    different lengths don't meet. Repeated rows count once.

    Candidates are dealt into blocks and stay there, and the anchors are sent
    to every block. A task holds one block and reads the anchors as a stream,
    so its memory doesn't grow with the table. From each block come only an
    anchor's best rows.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                           whole_numbers(vector, scale).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
            .where("id is not null and label is not null and v is not null"))
    blocks = max(1, -(-vectors.count() // CANDIDATE_ROWS))
    candidates = rows.select("id", "label", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    anchors = rows.where("asks").select("id", "label", "v").distinct()

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    likes = (_meet(candidates, anchors.withColumn("scores", F.array().cast("array<long>")), blocks,
                   lambda scores, anchor, block: _positives(scores, anchor, block, positives), "id long, score long")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives))
    scored = (likes.groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_set("score").alias("scores")))
    lowest, highest = band
    near = _meet(candidates, anchors.join(scored, "id"), blocks,
                 lambda scores, anchor, block: _negatives(scores, anchor, block, negatives, lowest, highest),
                 "positive_score long, negative_id long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    # positives with equal scores have the same negatives
    return (near.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .join(likes.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                  ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _meet(candidates: DataFrame, anchors: DataFrame, blocks: int, work: Callable, schema: str) -> DataFrame:
    """What ``work`` finds for every anchor in every block of candidates."""
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    place = ["length", "block", "asks"]
    together = (candidates.select("*", F.array().cast("array<long>").alias("scores"), F.lit(False).alias("asks"))
                .unionByName(anchors.select("*", everywhere, F.lit(True).alias("asks")))
                .withColumn("length", F.size("v"))
                .repartition(blocks, "length", "block").sortWithinPartitions(*place, "id"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, block = None, [], None
        for (length, number, asks), rows in _runs(batches, place):
            if not asks:
                if at != (length, number):
                    at, held = (length, number), []
                held.append(rows)
                block = None
            elif at == (length, number):
                block = block or _Block(held)
                yield from _answers(rows, block, work, names)

    names = ["anchor_id", *(column.split()[0] for column in schema.split(", "))]
    return together.mapInArrow(run, f"anchor_id long, {schema}")


def _runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Sorted batches cut wherever a key changes."""
    for batch in batches:
        values = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(values)]):
            if b > a:
                yield tuple(int(v) for v in values[a]), batch.slice(a, b - a)


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("v").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


class _Block:
    """Candidates in the order of their keys, each row once."""

    def __init__(self, held: list[pa.RecordBatch]):
        ids, labels = (np.concatenate([r.column(c).to_numpy() for r in held]) for c in ("id", "label"))
        vectors = np.concatenate([_matrix(r) for r in held])
        table = np.column_stack([ids, labels, vectors])
        if len(np.unique(ids)) < len(ids):
            table = np.unique(table, axis=0)
        self.ids, self.labels, self.vectors = table[:, 0], table[:, 1], table[:, 2:]


def _answers(rows: pa.RecordBatch, block: _Block, work: Callable, names: list[str]) -> Iterator[pa.RecordBatch]:
    for start in range(0, rows.num_rows, ANCHOR_ROWS):
        some = rows.slice(start, ANCHOR_ROWS)
        anchors = some.select(["id", "label", "scores"]).to_pylist()
        found = []
        for anchor, scores in zip(anchors, packed_products(_matrix(some), block.vectors)):
            columns = work(scores, anchor, block)
            found.append([np.full(len(columns[0]), anchor["id"]), *columns])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)


def _best(at: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """The places in ``at`` with the ``most`` best scores, the first of equal ones."""
    mine = -scores[at]
    if len(at) > most:
        near = mine <= np.partition(mine, most - 1)[most - 1]
        at, mine = at[near], mine[near]
    return at[np.argsort(mine, kind="stable")[:most]]


def _positives(scores: np.ndarray, anchor: dict, block: _Block, most: int) -> list[np.ndarray]:
    at = _best(np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["id"])), scores, most)
    return [block.ids[at], scores[at]]


def _negatives(scores: np.ndarray, anchor: dict, block: _Block, most: int, lowest: int, highest: int) -> list[np.ndarray]:
    other = np.flatnonzero(block.labels != anchor["label"])
    percent, found = 100 * scores[other], []
    for positive in anchor["scores"]:
        at = _best(other[(percent >= lowest * positive) & (percent <= highest * positive)], scores, most)
        found.append((np.full(len(at), positive), block.ids[at], scores[at]))
    return [np.concatenate(c) for c in zip(*found)]
