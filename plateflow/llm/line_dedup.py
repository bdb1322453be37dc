"""Near-duplicate lines across a corpus, by an exact set-similarity join.

A line is the set of its five-word shingles. Shingles are ordered from rare
to frequent, by counts over the whole corpus kept in a fixed number of
slots. Two lines with Jaccard similarity of ``SIMILARITY`` or more share one
of the first few shingles in that order (the prefix), have similar numbers
of shingles, and leave room for enough common ones behind the place where
they meet. Pairs that pass are verified on their full sets. Equal lines are
one row from the start, so thousands of copies cost as much as one.

A line is removed if an earlier line, in order of key and line number, is
similar. Lines of fewer than five words are never removed: they have no
shingle, and short lines recur in unrelated texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.common import settle, slices

WORDS = 5
SIMILARITY = 0.8
#: Slots that shingle counts are kept in. Shingles in one slot share a count, which changes their order only.
SLOTS = 1 << 20
#: Runs of slots whose counts travel as one row.
RUNS = 1 << 10
#: Steps of the order for each doubling of a count. Unrelated shingles fill all slots about equally, so a
#: passage stands out once it recurs more often than that varies: by the square root, which is why a passage
#: that goes unnoticed gives no more pairs than the corpus has lines.
STEPS = 32
#: A table of at most this many keys is sent to every executor; a longer one is joined by shuffle.
BROADCAST_ROWS = 500_000
#: How many of a shingle's lines are compared with all later ones before the rest meet each other.
LEADERS = 3
#: Text that a task hashes at a time.
SLICE_BYTES = 6_000_000


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, version, n_lines, removed_lines)`` for every row: the numbers of the lines to remove, from 0.

    ``version`` is a hash of the text; rows equal in key and text are one
    document, whose lines don't repeat each other by being stored twice.
    Null counts as the empty text. An empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = settle(_lines(rows))
    at = F.struct("key", "version", "line")
    classes = settle(lines.groupBy("id").agg(F.min(at).alias("first")))
    later = _later_matches(rows, lines, classes)
    firsts = classes.join(later, "id", "left_anti").select("id", "first")
    removed = (lines.select("id", "key", "version", "line").join(firsts, "id", "left")
               .where(F.col("first").isNull() | (at != F.col("first")))
               .groupBy("key", "version").agg(F.sort_array(F.collect_set("line")).alias("removed_lines")))
    listed = rows.select("key", F.xxhash64("text").alias("version"), F.size(F.split("text", "\n")).alias("n_lines"))
    removed = removed.select(F.col("key").alias("_key"), F.col("version").alias("_version"), "removed_lines")
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
    return listed.join(removed, same, "left").select(
        F.col("key").alias(key), "version", "n_lines",
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat earlier ones; a text that loses no line stays as it is.

    All other columns are kept. A document may end up with an empty text.
    """
    found = (repeated_lines(docs, key, text).where(F.size("removed_lines") > 0)
             .select(F.col(key).alias("_key"), F.col("version").alias("_version"), "removed_lines")
             .dropDuplicates(["_key", "_version"]))
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_of"))
    kept = F.array_join(F.filter(F.split(f"_row.{text}", "\n"),
                                 lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    changed = F.when(F.col("removed_lines").isNull(), F.col(f"_row.{text}")).otherwise(kept)
    same = (F.col("_of") == F.col("_version")) & F.col(f"_row.{key}").eqNullSafe(F.col("_key"))
    return (rows.join(found, same, "left").select(F.col("_row").withField(text, changed).alias("_row"))
            .select("_row.*"))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with every bit spread over the others."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ (numbers >> np.uint64(29))


def hash_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each line's words, and for every shingle its line and its hash, in order of the text."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(lines)))
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.list_flatten(words).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    word = known[coded.indices.to_numpy(zero_copy_only=False)]
    line, ends = np.repeat(np.arange(len(lines)), counts), np.cumsum(counts)
    place = np.arange(len(word)) - (ends - counts)[line]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(word + _mixed(place.astype(np.uint64) + np.uint64(1))))])
    begin = np.flatnonzero(place + WORDS <= counts[line])
    shingle = word[begin]
    for k in range(1, WORDS):
        shingle = _mixed(shingle) + word[begin + k]
    return _mixed(sums[ends] - sums[ends - counts]), line[begin], _mixed(shingle)


def _distinct(line: np.ndarray, value: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's distinct values in order, with their lines, and how many each line has."""
    order = np.lexsort((value, line))
    line, value = line[order], value[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (value[1:] != value[:-1])
    return line[new], value[new], np.bincount(line[new], minlength=lines)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values.view(np.int64))


def _split(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row and number of every line of a batch of texts, and the lines."""
    lines = pc.split_pattern(batch.column("text").cast(pa.large_string()), "\n")
    counts = pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - (np.cumsum(counts) - counts)[row], pc.list_flatten(lines)


def _rarity(rows: DataFrame) -> np.ndarray:
    """How frequent the shingles of each slot are, over all texts, in steps of a fraction of a doubling."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, "<u4")
        for batch in slices(batches, "text", SLICE_BYTES):
            np.add.at(counts, (hash_lines(_split(batch)[2])[2] % np.uint64(SLOTS)).astype(np.int64), np.uint32(1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(RUNS, dtype=np.int32)),
                                          pa.array([run.tobytes() for run in counts.reshape(RUNS, -1)], pa.binary())],
                                         names=["run", "counts"])

    def add(run: pa.Table) -> pa.Table:
        total = np.frombuffer(b"".join(run["counts"].to_pylist()), "<u4").reshape(run.num_rows, -1).sum(axis=0, dtype=np.int64)
        sizes = np.round(STEPS * np.log2(np.maximum(total, 1))).astype("<u2")
        return pa.table({"run": run["run"][:1], "sizes": pa.array([sizes.tobytes()], pa.binary())})

    found = (rows.select("text").mapInArrow(count, "run int, counts binary")
             .groupBy("run").applyInArrow(add, "run int, sizes binary").toArrow().sort_by("run"))
    return np.frombuffer(b"".join(found["sizes"].to_pylist()), "<u2") if found.num_rows else np.zeros(SLOTS, "<u2")


def _lines(rows: DataFrame) -> DataFrame:
    """``(key, version, line, id, n, prefix)`` of every line that has shingles.

    ``n`` counts its distinct shingles; ``prefix`` holds the rarest of them,
    as many as a similar line can't all miss.
    """
    rarity = _rarity(rows)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            row, number, lines = _split(batch)
            ids, line, shingle = hash_lines(lines)
            rank = rarity[(shingle % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64)
            line, value, n = _distinct(line, (rank << np.uint64(53)) | (shingle >> np.uint64(11)), len(lines))
            most = np.where(n > 0, n - np.ceil(n * SIMILARITY - 1e-9).astype(np.int64) + 1, 0)
            first = np.arange(len(line)) - (np.cumsum(n) - n)[line] < most[line]
            has = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row[has])), batch.column("version").take(pa.array(row[has])),
                 pa.array(number[has].astype(np.int32)), pa.array(ids[has].view(np.int64)),
                 pa.array(n[has].astype(np.int32)), _lists(value[first], most[has])],
                names=["key", "version", "line", "id", "n", "prefix"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.withColumn("version", F.xxhash64("text")).mapInArrow(
        run, f"key {kind}, version long, line int, id long, n int, prefix array<long>")


def _shingle_sets(bodies: DataFrame) -> DataFrame:
    """``(id, shingles)`` of lines ``(id, body)``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", SLICE_BYTES):
            _, line, shingle = hash_lines(batch.column("body").cast(pa.large_string()))
            _, value, n = _distinct(line, shingle, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(value, n)], names=["id", "shingles"])

    return bodies.mapInArrow(run, "id long, shingles array<long>")


def _later_matches(rows: DataFrame, lines: DataFrame, classes: DataFrame) -> DataFrame:
    """``(id)`` of lines that have an earlier similar, but not equal, line.

    Among the lines that share a shingle, all are first compared with the
    earliest only, then those still open with the earliest of them, and so
    on. That settles most members of a large group of variants, so the pairs
    of such a group are never listed. What is left is compared with every
    earlier line.
    """
    alike = Window.partitionBy("shingle")
    distinct = lines.groupBy("id").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    shared = settle(distinct.select("id", "n", F.posexplode("prefix").alias("place", "shingle"))
                    .withColumn("lines", F.count(F.lit(1)).over(alike)).where("lines > 1").drop("lines")
                    .join(classes, "id"))
    open_lines, untried, found = shared, shared, []
    for _ in range(LEADERS):
        leaders = settle(untried.groupBy("shingle").agg(F.min(F.struct("first", "id", "n", "place")).alias("l"))
                         .select("shingle", "l.*"))
        found.append(_similar(rows, _candidates(open_lines, leaders)))
        open_lines = settle(open_lines.join(found[-1], "id", "left_anti"))
        untried = untried.join(found[-1], "id", "left_anti").join(leaders, ["shingle", "id"], "left_anti")
    found.append(_similar(rows, _candidates(open_lines, shared, whole=True)))
    return functools.reduce(DataFrame.unionByName, found).distinct()


def _candidates(later: DataFrame, earlier: DataFrame, whole: bool = False) -> DataFrame:
    """``(later, earlier, first_a, first_b)``: pairs that may be similar by the numbers and places of their shingles,
    and where the two lines are first found.

    ``whole`` says that both sides have all their prefix shingles. Then a pair
    has nothing in common before the first place where it meets, and only what
    lies behind counts. That ends most pairs that merely share a passage.
    """
    a, b = later.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "first", "place")]), \
        earlier.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "first", "place")])
    least = F.ceil((F.col("n_a") + F.col("n_b")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    behind = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    met = (a.join(b, "shingle")
           .where((F.col("first_b") < F.col("first_a")) & (F.least("place_a", "place_b") + behind >= least)
                  & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * SIMILARITY - 1e-9))
           .groupBy(F.col("id_a").alias("later"), F.col("id_b").alias("earlier"), "n_a", "n_b", "first_a", "first_b")
           .agg(F.min("place_a").alias("place_a"), F.min("place_b").alias("place_b")))
    return settle((met.where(behind >= least) if whole else met).select("later", "earlier", "first_a", "first_b"))


def _similar(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(id)`` of the later lines of the ``pairs`` whose full shingle sets are similar."""
    lines = [F.struct(F.col(line).alias("id"), F.col(first).alias("first"))
             for line, first in (("later", "first_a"), ("earlier", "first_b"))]
    wanted = settle(pairs.select(F.explode(F.array(*lines)).alias("l")).select("l.*").distinct())
    places = wanted.select(F.col("id").alias("_id"), F.col("first.key").alias("_key"),
                           F.col("first.version").alias("_version"), F.col("first.line").alias("_line"))
    documents = places.groupBy("_key", "_version").agg(F.collect_list(F.struct("_line", "_id")).alias("lines"))
    if places.count() <= BROADCAST_ROWS:
        documents = F.broadcast(documents)
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
    bodies = (rows.withColumn("version", F.xxhash64("text")).join(documents, same)
                    .withColumn("bodies", F.split("text", "\n"))
                    .select(F.explode(F.transform("lines", lambda x: F.struct(
                        x["_id"].alias("id"), F.get("bodies", x["_line"]).alias("body")))).alias("l"))
                    .select("l.id", "l.body").dropDuplicates(["id"]))
    full = settle(_shingle_sets(bodies))
    common = F.size(F.array_intersect("a.shingles", "b.shingles"))
    return settle(pairs.join(full.alias("a"), F.col("later") == F.col("a.id"))
                  .join(full.alias("b"), F.col("earlier") == F.col("b.id"))
                  .where(common >= (F.size("a.shingles") + F.size("b.shingles") - common) * SIMILARITY - 1e-9)
                  .select(F.col("later").alias("id")).distinct())
