"""Packing documents into fixed-length training sequences, best fit first.

Documents longer than a sequence are cut into full pieces, behind a first
piece that takes the remainder. Pieces are then matched with gaps, longest
first, each taking the smallest gap that holds it. Pieces of one length are
interchangeable, and so are sequences with one gap left, so every sweep
works on ranks within lengths and gaps: the pieces of a length, by rank,
take the sequences of the next larger gap, by rank; those whose rank lies
beyond the gap's sequences go on to the following gap; the filled sequences
return with a smaller gap, and the sweep repeats. The sweep's state is one
counter per length, whatever the corpus. Spark encodes, cuts, ranks and
places the pieces.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.common import number_rows, settle, slices
from plateflow.llm.encoding import with_end, word_encoder


@dataclass(frozen=True)
class Run:
    """``count`` pieces of one length, from rank ``first``, at ``offset`` of sequences from ``sequence``."""

    first: int
    count: int
    sequence: int
    offset: int


def plan_runs(counts: dict[int, int], capacity: int) -> dict[int, list[Run]]:
    """Where the pieces of each length go, given how many pieces each length has."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, count)
    sizes: list[int] = []  # gaps that have sequences, ascending
    opened, placed = 0, {}

    def put(gap: int, first: int, count: int) -> None:
        if gap not in gaps:
            gaps[gap] = []
            bisect.insort(sizes, gap)
        gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        runs, rank, left = placed.setdefault(length, []), 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                put(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, count = gaps[gap].pop()
            taken = min(count, left)
            if taken < count:
                gaps[gap].append((first + taken, count - taken))
            elif not gaps[gap]:
                del gaps[gap], sizes[at]
            runs.append(Run(rank, taken, first, capacity - gap))
            if gap > length:
                put(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return placed


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, piece, start, length, ids_crc32)`` of every text's ids with ``end_id`` behind them."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer, keeps_spaces=True)
        for batch in slices(batches, "text"):
            ids, lengths = with_end(*encode(batch.column("text")), end_id)
            ids, starts = ids.astype("<u4"), np.cumsum(lengths) - lengths
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (lengths - (pieces - 1) * capacity)[row]
            start = np.where(number == 0, 0, head + (number - 1) * capacity)
            size = np.where(number == 0, head, capacity)
            data, at = memoryview(ids.tobytes()), 4 * (starts[row] + start)
            crc = [zlib.crc32(data[a:a + n]) for a, n in zip(at.tolist(), (4 * size).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                names=["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``(key, piece, start, length, ids_crc32, sequence_id, offset)``.

    A null text packs as the empty one, which is its end id alone. Repeated
    rows are packed each. The pieces of a sequence fill it from offset 0
    without gaps between them. An empty table gives an empty result.
    """
    pieces = settle(cut_pieces(docs, tokenizer, capacity, end_id, key, text))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_runs(counts, capacity)
    tables = {length: (np.array([r.first for r in rs]), np.array([r.sequence for r in rs]),
                       np.array([r.offset for r in rs])) for length, rs in runs.items()}

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            for length, rows in frame.groupby("length").indices.items():
                first, sequences, offsets = tables[length]
                rank = frame["rank"].to_numpy()[rows]
                run = np.searchsorted(first, rank, side="right") - 1
                sequence[rows], offset[rows] = sequences[run] + rank - first[run], offsets[run]
            yield frame.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    ranked = number_rows(pieces, ["length"], ["key", "piece", "ids_crc32"], "rank", blocks=64)
    columns = ["key", "piece", "start", "length", "ids_crc32"]
    kind = pieces.schema["key"].dataType.simpleString()
    return (ranked.select(*columns, "rank")
            .mapInPandas(place, f"key {kind}, piece int, start long, length long, ids_crc32 long, "
                                "sequence_id long, offset long")
            .withColumnRenamed("key", key))
