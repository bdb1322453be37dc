"""Near-duplicate vectors by cosine, found through product quantisation.

Unit vectors are filed under the nearest of a number of coarse centres, those
close to a centre apart from those further off. The angles of a list's vectors
to its centre lie in a known range, so a query's own angle to that centre often
settles the whole list: nothing in it can be near enough, or all of it must be
and is counted by its size. In all other lists the query meets every vector.
There, what the centre leaves over is stored as one byte per subspace, which
gives approximate cosines from a small table per subspace. Each stored vector
knows the angle by which its code is off, so none that could reach the wanted cosine is
discarded; the rest is decided by exact cosines in double precision. Centres
and codes are fitted on a bounded sample and only decide how much work is
saved; every vector is filed, every vector is a query, and every link counts.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.common import settle
from plateflow.llm.components import connected_components
from plateflow.llm.simhash import join

#: Most vectors that centres and codes are fitted on.
SAMPLE = 20_000
#: Vectors per list that the number of lists aims at, and the most lists.
LIST_ROWS, MOST_LISTS = 800, 1024
SUBSPACES, CODES = 8, 64
#: Stored rows that one task holds, from several short lists or part of a long one, and the most lists among them.
BLOCK_ROWS, BLOCK_LISTS = 8_000, 60
#: Angles in radians and cosines in single precision are trusted to this much.
SLACK = 1e-5


@dataclass
class Index:
    """Coarse centres and, per subspace, the code vectors for what they leave over."""

    centres: np.ndarray
    codes: list[np.ndarray]

    def file(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's list and its codes."""
        lists = (unit @ self.centres.T).argmax(axis=1)
        rest = unit - self.centres[lists]
        parts = np.array_split(rest, len(self.codes), axis=1)
        coded = np.stack([_nearest(p, c) for p, c in zip(parts, self.codes)], axis=1).astype(np.uint8)
        return lists, coded

    def decode(self, lists: np.ndarray, coded: np.ndarray) -> np.ndarray:
        return self.centres[lists] + np.concatenate([c[coded[:, i]] for i, c in enumerate(self.codes)], axis=1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _k_means(points: np.ndarray, k: int, unit: bool, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(steps):
        own = _nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        if unit:
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit(sample: np.ndarray, lists: int, seed: int = 5) -> Index:
    rng = np.random.default_rng(seed)
    centres = _k_means(sample, lists, True, rng)
    rest = sample - centres[(sample @ centres.T).argmax(axis=1)]
    return Index(centres, [_k_means(p, CODES, False, rng) for p in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)])


def unit_rows(vectors: Iterable) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # very small or large components stay finite when squared
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, least_cosine: float = 0.9, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors link if their cosine is ``least_cosine`` or more. Vectors
    that are null, empty, all zero, or hold null or non-finite components
    link with nothing, nor do vectors of different lengths with each other.
    ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest key in reach, ``kept`` marks the row with that key. Rows
    with a null key take part and have a null ``kept``. Equal vectors are
    compared once, however many rows hold them.
    """
    rows = settle(vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
                  .withColumn("v", F.when(_usable(), F.col("v"))))
    whole = rows.where(F.col("v").isNotNull())
    classes = settle(whole.groupBy("v").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("id", F.xxhash64("v")))
    found = [_compare(classes.where(F.size("v") == n), n, least_cosine)
             for n in [r[0] for r in classes.select(F.size("v")).distinct().collect()]]
    empty = vectors.sparkSession.createDataFrame([], "id long, other long, links long")
    pairs = settle(functools.reduce(DataFrame.unionByName, found, empty))
    counts = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(pairs.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = settle(classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
                   .withColumn("component", F.coalesce("component", "id")).join(counts, "id", "left")
                   .select("v", "least", "copies", "component", F.coalesce("links", F.lit(0)).alias("links")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = named.join(least, "component").select(
        "v", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where(F.col("v").isNull()).select("key", F.lit(0).cast("long").alias("n_links"),
                                                   F.col("key").alias("component_id"))
    return (whole.join(linked, "v").select("key", "n_links", "component_id").unionByName(alone)
            .select(F.col("key").alias(key), "n_links", "component_id",
                    (F.col("key") == F.col("component_id")).alias("kept")))


def _usable():
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.size("v") > 0) & finite & F.exists("v", lambda x: x != 0)


@dataclass
class Lists:
    """What is known of each list: its centre, the range of angles to it, rows, one member, and where it is held."""

    centre: np.ndarray
    least: np.ndarray
    most: np.ndarray
    copies: np.ndarray
    member: np.ndarray
    block: np.ndarray
    parts: np.ndarray
    bit: np.ndarray

    def settle(self, angles: np.ndarray, widest: float) -> tuple[np.ndarray, np.ndarray]:
        """Per query and list, whether all of the list is within the angle ``widest``, and whether that is open."""
        angles = angles[:, self.centre]
        inside = angles + self.most <= widest - SLACK
        return inside, ~inside & (np.maximum(angles - self.most, self.least - angles) <= widest + SLACK)


def _hold(rows: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per list, its first block, the number of blocks that share its rows, and its bit among the block's lists."""
    held, block, parts, filled, lists = [], 0, 1, 0, 0
    for n in rows:
        if lists and (filled + n > BLOCK_ROWS or lists == BLOCK_LISTS):
            block, filled, lists = block + parts, 0, 0
        parts = max(1, -(-n // BLOCK_ROWS))
        held.append((block, parts, 1 << lists))
        filled, lists = filled + n, lists + 1
    return tuple(np.array(held, np.int64).T)


def _angles(unit: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit @ centres.T, -1, 1))


def _by_row(row: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """``values`` as one list for each of ``rows`` rows; ``row`` names the row of each value in ascending order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), values)


def _compare(classes: DataFrame, length: int, least_cosine: float) -> DataFrame:
    """``(id, other, links)``: rows linked directly with each class, and links that hold its group together."""
    total = classes.count()
    sample = unit_rows(r["v"] for r in classes.select("v", "id").orderBy("id").limit(SAMPLE).collect())
    index = fit(sample, max(1, min(MOST_LISTS, total // LIST_ROWS, len(sample) // 4)))
    widest = float(np.arccos(np.clip(least_cosine, -1, 1)))

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                vectors = part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                yield part, _angles(unit_rows(vectors), index.centres)

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, angles in chunks(batches):
            nearest, angle = angles.argmin(axis=1), angles.min(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array((2 * nearest + (angle > widest / 2)).astype(np.int32)), pa.array(angle), *part.columns],
                names=["list", "angle", *part.schema.names])

    filed = settle(classes.select("id", "copies", "v").mapInArrow(
        file, "list int, angle double, id long, copies long, v array<double>"))
    known = (filed.groupBy("list").agg(F.min("angle"), F.max("angle"), F.sum("copies"), F.min("id"), F.count(F.lit(1)))
             .orderBy("list").collect())
    number, least, most, copies, member, rows = map(list, zip(*known))
    lists = Lists(np.array(number) // 2, np.array(least), np.array(most), np.array(copies), np.array(member), *_hold(rows))
    blocks = [np.flatnonzero((lists.block <= b) & (b < lists.block + lists.parts))
              for b in range(int((lists.block + lists.parts).max()))]

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where each vector is held, what whole lists settle for it, and the lists it has to look in, by block."""
        for part, angles in chunks(batches):
            own = np.searchsorted(number, part.column("list").to_numpy())
            ids, rows = part.column("id").to_numpy(), np.arange(part.num_rows)
            inside, unsettled = lists.settle(angles, widest)
            links = inside @ lists.copies - inside[rows, own] * part.column("copies").to_numpy()
            # one member of one list ties a vector to its group; lists that share a vector are tied once
            row, near = np.nonzero(inside)
            first = inside.argmax(axis=1)[row]
            ties = near == first
            ties[np.unique(first * len(number) + near, return_index=True)[1]] = True
            look = np.stack([unsettled[:, b] @ lists.bit[b] for b in blocks], axis=1)
            asking, block = np.nonzero(look)
            looks = pa.StructArray.from_arrays([pa.array(block.astype(np.int32)), pa.array(look[asking, block])],
                                               names=["block", "lists"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("copies"), part.column("v"),
                 pa.array((lists.block[own] + ids % lists.parts[own]).astype(np.int32)), pa.array(lists.bit[own]),
                 pa.array(links), _by_row(row[ties], len(rows), pa.array(lists.member[near[ties]])),
                 _by_row(asking, len(rows), looks)],
                names=["id", "copies", "v", "block", "lists", "links", "ties", "looks"])

    asked = settle(filed.mapInArrow(ask, "id long, copies long, v array<double>, block int, lists long, links long, "
                                         "ties array<long>, looks array<struct<block: int, lists: long>>"))
    whole = (asked.where("links > 0").select("id", F.lit(None).cast("long").alias("other"), "links")
             .unionByName(asked.select("id", F.explode("ties").alias("other"), F.lit(0).cast("long").alias("links"))
                          .where("id != other")))
    turns = (asked.select(F.explode("looks.block").alias("block")).groupBy("block")
             .agg(F.ceil(F.count(F.lit(1)) / (4 * BLOCK_ROWS)).alias("turns")))
    # the members of a block meet its queries in turns
    members = (asked.select("block", "lists", "id", "copies", "v", F.lit(True).alias("member")).join(F.broadcast(turns), "block")
               .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1))))
    queries = (asked.select(F.explode("looks").alias("look"), "id", "copies", "v", F.lit(False).alias("member"))
               .select("look.*", "id", "copies", "v", "member").join(F.broadcast(turns), "block")
               .withColumn("turn", F.pmod(F.shiftright("id", 20), "turns")))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        stored, asked = frame[frame["member"]], frame[~frame["member"]]
        if not len(stored) or not len(asked):
            return pd.DataFrame({"id": [], "other": [], "links": []}).astype("int64")
        return _search(index, stored, asked, least_cosine)

    return whole.unionByName(members.unionByName(queries).groupBy("block", "turn")
                             .applyInPandas(search, "id long, other long, links long"))


def _search(index: Index, stored: pd.DataFrame, asked: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    members, queries = unit_rows(stored["v"]), unit_rows(asked["v"])
    lists, coded = index.file(members)
    decoded = index.decode(lists, coded)
    size = np.maximum(np.linalg.norm(decoded, axis=1), 1e-12)
    off = np.arccos(np.clip(np.einsum("ij,ij->i", members, decoded) / size, -1, 1))
    widest, slack = np.arccos(np.clip(least_cosine, -1, 1)), SLACK + 2e-7 * members.shape[1]
    enough = (size * np.cos(np.minimum(off + widest, np.pi)) - slack).astype(np.float32)[:, None]
    centres, centre = np.unique(lists, return_inverse=True)
    entries = np.stack([centre, *coded.T]).astype(np.intp)
    ids, copies, held = (stored[c].to_numpy() for c in ("id", "copies", "lists"))
    asked_ids, looks = asked["id"].to_numpy(), asked["lists"].to_numpy()
    nodes, place = np.unique(np.concatenate([asked_ids, ids]), return_inverse=True)
    root, links = np.arange(len(nodes)), np.zeros(len(asked), np.int64)
    single = members.astype(np.float32)
    # small pieces, so that tables and sums stay in the processor's cache
    for start, at in itertools.product(range(0, len(queries), 256), range(0, len(members), 500)):
        part = queries[start:start + 256]
        if at == 0:
            tables = [index.centres[centres] @ part.T] + [
                codes @ q.T for q, codes in zip(np.array_split(part, len(index.codes), axis=1), index.codes)]
            tables = [t.astype(np.float32) for t in tables]
        rough = tables[0][entries[0, at:at + 500]]
        more = np.empty_like(rough)
        for table, entry in zip(tables[1:], entries[1:]):
            rough += np.take(table, entry[at:at + 500], axis=0, out=more, mode="clip")
        m, q = np.divmod(np.flatnonzero(rough >= enough[at:at + 500]), len(part))
        some, row = np.unique(m, return_inverse=True)
        cosine = (single[at + some] @ part.T.astype(np.float32))[row, q]
        likely = cosine >= least_cosine - slack
        m, q, cosine = m[likely] + at, q[likely] + start, cosine[likely].astype(np.float64)
        wanted = (held[m] & looks[q] != 0) & (ids[m] != asked_ids[q])
        m, q, cosine = m[wanted], q[wanted], cosine[wanted]
        close = cosine <= least_cosine + slack
        cosine[close] = np.einsum("ij,ij->i", queries[q[close]], members[m[close]])
        m, q = m[cosine >= least_cosine], q[cosine >= least_cosine]
        np.add.at(links, q, copies[m])
        if len(m):
            root = join(root, place[q], place[len(asked) + m])
    held = root != np.arange(len(root))
    return pd.concat([pd.DataFrame({"id": asked_ids, "other": None, "links": links})[links > 0],
                      pd.DataFrame({"id": nodes[held], "other": nodes[root[held]], "links": 0})]).astype({"other": "Int64"})
