"""Vectors compressed to a few bytes: one codebook per part, and the nearest entry of each.

Finding the nearest entry goes by slices. For each dimension the entries'
coordinates are sorted, and every place in that order has a bit mask of the
entries up to it. A radius picks a range of places per dimension; two masks
give the entries in the range, and the AND over all dimensions leaves those
in the box around the point. Entries outside it are further away than the
radius, so once an entry no further than the radius is found, the nearest one
is in the box. Only entries in the box have their distance worked out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.llm.vector_search import whole_numbers

#: Points that are looked up together.
POINTS = 512


class Codebook:
    """Entries of whole numbers, prepared for finding the nearest to many points."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, order, axis=1)
        bits = np.zeros((width, count + 1, -(-count // 64)), "<u8")
        bits[np.arange(width)[:, None], np.arange(1, count + 1), order // 64] = np.left_shift(
            np.uint64(1), (order % 64).astype(np.uint64))
        self.up_to = np.bitwise_or.accumulate(bits, axis=1)
        apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2) if count > 1 else np.ones((1, 1))
        others = apart + np.where(np.eye(len(apart), dtype=bool), apart.max(), 0)
        #: how far entries usually lie from each other, the radius to begin with
        self.radius = int(np.sqrt(np.median(others.min(axis=1)))) + 1

    def in_box(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (point, entry) that differ by at most the point's radius in every dimension, in order."""
        inside = np.full((len(points), self.up_to.shape[2]), ~np.uint64(0), "<u8")
        for places, masks, x in zip(self.sorted, self.up_to, points.T):
            inside &= (masks[np.searchsorted(places, x + radius, "right")]
                       ^ masks[np.searchsorted(places, x - radius, "left")])
        return np.nonzero(np.unpackbits(inside.view(np.uint8), axis=1, count=len(self.entries), bitorder="little"))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and the squared distance."""
        found, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        for start in range(0, len(points), POINTS):
            here = np.arange(start, min(start + POINTS, len(points)))
            radius = np.full(len(here), self.radius)
            while len(here):
                rows, entries = self.in_box(points[here], radius)
                squares = ((points[here[rows]] - self.entries[entries]) ** 2).sum(axis=1)
                met, first = np.unique(rows, return_index=True)
                radius = radius * 2
                if len(met):
                    least = np.minimum.reduceat(squares, first)
                    at = np.flatnonzero(squares == np.repeat(least, np.diff(np.append(first, len(rows)))))
                    distance[here[met]] = least
                    found[here[met]] = entries[at[np.unique(rows[at], return_index=True)[1]]]
                    sure = np.zeros(len(here), bool)
                    sure[met] = least <= (radius[met] // 2) ** 2
                    radius[met] = np.ceil(np.sqrt(least)).astype(np.int64) + 1
                    here, radius = here[~sure], radius[~sure]
        return found, distance


class Codebooks:
    """One codebook for each of the equal, consecutive parts of a vector of ``scale * x``, rounded down."""

    def __init__(self, entries: list[np.ndarray], scale: int):
        self.books, self.scale = [Codebook(e) for e in entries], scale
        self.cuts = np.cumsum([0, *(e.shape[1] for e in entries)])

    @property
    def entries(self) -> list[np.ndarray]:
        return [book.entries for book in self.books]

    def parts(self, whole: np.ndarray) -> list[np.ndarray]:
        return [whole[:, a:b] for a, b in zip(self.cuts, self.cuts[1:])]

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and position, with commas between."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel()).encode()).hexdigest()


def whole_rows(vectors: pa.Array, scale: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``width`` finite components, and these scaled and rounded down."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    kept = sizes == width
    values = vectors.filter(pa.array(kept)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    kept[kept] = finite
    return kept, np.floor(values[finite] * scale).astype(np.int64)


def train(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
          key: str = "vec_id", vector: str = "embedding") -> Codebooks | None:
    """Codebooks fitted to all vectors; None if there is no usable vector.

    They start as the parts of the ``entries`` (256 at most) usable vectors
    with the smallest keys. In each round every part goes to its nearest
    entry, and each entry moves to the mean of its parts, rounded down;
    entries without parts stay. Vectors that are null or empty, or hold null
    or non-finite components, are left out, as are those whose length differs
    from the first one's. If the length doesn't divide by ``parts``, the first
    parts are one longer.

    A round reads the vectors once where they are. Each task adds up its
    parts per entry, so what is shuffled and sent to the Spark driver is as
    large as the codebooks, however many vectors there are.
    """
    first = (vectors.select(F.col(key).alias("id"), whole_numbers(vector, scale).alias("v")).where("v is not null")
             .orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect())
    if not first:
        return None
    start = np.array([r["v"] for r in first if len(r["v"]) == len(first[0]["v"])], np.int64)
    books = Codebooks(np.array_split(start, parts, axis=1), scale)
    for _ in range(rounds):
        sums = (vectors.select(F.col(vector).alias("v")).mapInArrow(_Sums(books), "cell long, total long")
                .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
        books = _moved(books, sums["cell"].to_numpy(), sums["total"].to_numpy())
    return books


class _Sums:
    """Sums of the parts of each entry: cells in the order of the codebooks, each entry's count after its components."""

    def __init__(self, books: Codebooks):
        self.books = books

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in self.books.entries]
        for batch in batches:
            _, whole = whole_rows(batch.column("v"), self.books.scale, self.books.cuts[-1])
            for total, book, part in zip(totals, self.books.books, self.books.parts(whole)):
                np.add.at(total, book.nearest(part)[0], np.column_stack([part, np.ones(len(part), np.int64)]))
        flat = np.concatenate([t.ravel() for t in totals])
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], names=["cell", "total"])


def _moved(books: Codebooks, cells: np.ndarray, sums: np.ndarray) -> Codebooks:
    flat = np.zeros(sum(len(e) * (e.shape[1] + 1) for e in books.entries), np.int64)
    flat[cells] = sums
    moved, at = [], 0
    for entries in books.entries:
        table = flat[at:at + len(entries) * (entries.shape[1] + 1)].reshape(len(entries), -1)
        at += table.size
        count = table[:, -1:]
        moved.append(np.where(count > 0, table[:, :-1] // np.maximum(count, 1), entries))
    return Codebooks(moved, books.scale)


def encode(vectors: DataFrame, books: Codebooks | None, vector: str = "embedding") -> DataFrame:
    """``(row, code, error)`` for every vector that has a code.

    ``row`` holds the other columns as they are, ``code`` one byte for each
    part, and ``error`` the squared distance of the vector from what its code
    stands for, in units of 1 / scale. Vectors that :func:`train` leaves out
    have no row here either; without codebooks there is none at all. Repeated
    rows are all encoded.
    """
    rows = vectors.select(F.struct(*[F.col(c) for c in vectors.columns if c != vector]).alias("row"),
                          F.col(vector).alias("v"))
    schema = T.StructType([rows.schema["row"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = whole_rows(batch.column("v"), books.scale, books.cuts[-1])
            codes, errors = np.zeros((len(whole), len(books.books)), np.uint8), np.zeros(len(whole), np.int64)
            for i, (book, part) in enumerate(zip(books.books, books.parts(whole))):
                codes[:, i], distance = book.nearest(part)
                errors += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").filter(pa.array(kept)), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(errors)], names=["row", "code", "error"])

    return rows.mapInArrow(run, schema)


def decode(codes: DataFrame, books: Codebooks, code: str = "code", into: str = "vector") -> DataFrame:
    """Add the vector that each code stands for."""
    tables = [F.array(*[F.array(*[F.lit(float(x) / books.scale) for x in entry]) for entry in e]) for e in books.entries]
    byte = [F.conv(F.hex(F.substring(code, i + 1, 1)), 16, 10).cast("int") for i in range(len(tables))]
    return codes.withColumn(into, F.concat(*[F.element_at(t, b + 1) for t, b in zip(tables, byte)]))
