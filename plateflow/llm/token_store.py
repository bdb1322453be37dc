"""Token ids of a corpus in grammar-compressed blocks, with access to single documents.

Documents are put in key order, encoded, and written in blocks. Inside a
block, pairs of neighbouring symbols that occur often are replaced by new
symbols, again and again, until no pair is frequent (Re-Pair). A block keeps
its rules, the number of ids each rule expands to, and where each document
begins among the symbols. No rule spans two documents, so one document is
read by expanding its own symbols only.

The files are Parquet, one row per block, written and read by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.llm.common import slices
from plateflow.llm.encoding import with_end, word_encoder

#: A pair is replaced if it occurs this often in a block; a rule costs as much as a few symbols.
LEAST_PAIRS = 16
#: Slots for the first count of pairs, a power of two.
SLOTS = 1 << 20


@dataclass
class Grammar:
    """``symbols``: the compressed text. Symbol ``base + k`` stands for the pair ``rules[k]``."""

    base: int
    symbols: np.ndarray
    rules: np.ndarray
    levels: list[int]  # rules made up to each pass; a pass uses symbols of earlier passes only

    def spans(self) -> np.ndarray:
        """How many ids each rule expands to."""
        spans = np.ones(len(self.rules), np.int64)
        start = 0
        for end in self.levels:
            pair = self.rules[start:end]
            known = np.where(pair >= self.base, spans[np.maximum(pair - self.base, 0)], 1)
            spans[start:end] = known.sum(axis=1)
            start = end
        return spans


def compress(ids: np.ndarray, end_id: int, base: int, least: int = LEAST_PAIRS) -> Grammar:
    """Replace frequent pairs until none is left. No rule holds ``end_id``, so none spans two documents."""
    symbols, rules, levels, made = ids.astype(np.int64), [], [], 0
    while len(symbols) > 1:
        # pairs are first counted in slots: those in a slot with few pairs can't be frequent
        slot = (symbols[:-1] * 40_503 + symbols[1:]) & (SLOTS - 1)
        maybe = np.flatnonzero((np.bincount(slot, minlength=SLOTS) >= least)[slot]
                               & (symbols[:-1] != end_id) & (symbols[1:] != end_id))
        pairs = (symbols[maybe] << 32) | symbols[maybe + 1]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.diff(ordered, prepend=-1, append=-1))
        often = ordered[edges[:-1]][np.diff(edges) >= least]
        if not len(often):
            break
        rule = np.minimum(np.searchsorted(often, pairs), len(often) - 1)
        hit = often[rule] == pairs
        places, rule = maybe[hit], rule[hit]
        # of overlapping hits in a row, take the first, third, fifth, ...
        begins = np.concatenate([[True], np.diff(places) > 1])
        run_start = np.maximum.accumulate(np.where(begins, np.arange(len(places)), 0))
        taken = (np.arange(len(places)) - run_start) % 2 == 0
        places = places[taken]
        is_used = np.bincount(rule[taken], minlength=len(often)) > 0
        used, code = np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[rule[taken]]
        symbols[places] = base + made + code
        symbols = np.delete(symbols, places + 1)
        rules.append(np.stack([often[used] >> 32, often[used] & 0xFFFFFFFF], axis=1))
        made += len(used)
        levels.append(made)
    return Grammar(base, symbols, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), levels)


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for, undoing the passes from last to first."""
    for start, end in reversed(list(zip([0, *grammar.levels], grammar.levels))):
        made = (symbols >= grammar.base + start) & (symbols < grammar.base + end)
        if made.any():
            pair = grammar.rules[symbols[made] - grammar.base]
            places = np.cumsum(1 + made) - 1 - made
            wide = np.empty(len(symbols) + int(made.sum()), np.int64)
            wide[places] = symbols
            wide[places[made]], wide[places[made] + 1] = pair[:, 0], pair[:, 1]
            symbols = wide
    return symbols


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text (null: empty), end it with ``end_id`` and write all ids to ``path`` in key order.

    Null keys come first; rows with equal keys stay next to each other, in
    any order. An empty table writes a store without blocks.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # a tie-break by input split keeps one frequent key from filling a single range
    ranged = (rows.repartitionByRange("key", F.spark_partition_id()).sortWithinPartitions("key"))
    kind = rows.schema["key"].dataType.simpleString()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = word_encoder(tokenizer, keeps_spaces=False), TaskContext.get().partitionId(), 0
        base = max(encode.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        for batch in slices(batches, "text"):
            ids, lengths = with_end(*encode(batch.column("text")), end_id)
            grammar = compress(ids, end_id, base)
            spans = grammar.spans()
            widths = np.concatenate([np.ones(base, np.int64), spans])[grammar.symbols]
            ends = np.searchsorted(np.cumsum(widths), np.cumsum(lengths)) + 1
            values = {"part": part, "ids_before": before, "n_ids": len(ids), "base": base, "keys": batch.column("key"),
                      "ends": ends, "symbols": grammar.symbols.astype("<u4").tobytes(),
                      "rules": grammar.rules.astype("<u4").tobytes(), "spans": spans.astype("<u4").tobytes(),
                      "levels": grammar.levels}
            before += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(v)], v) if k == "keys" else pa.array([v], _BLOCK[k])
                 for k, v in values.items()], names=list(values))

    (ranged.mapInArrow(blocks, f"part int, ids_before long, n_ids long, base long, keys array<{kind}>, ends array<long>, "
                               "symbols binary, rules binary, spans binary, levels array<long>")
     .write.option("compression", "zstd").parquet(path))


_BLOCK = {"part": pa.int32(), "ids_before": pa.int64(), "n_ids": pa.int64(), "base": pa.int64(),
          "ends": pa.list_(pa.int64()), "symbols": pa.binary(), "rules": pa.binary(), "spans": pa.binary(),
          "levels": pa.list_(pa.int64())}


def _grammar(block: dict) -> Grammar:
    return Grammar(block["base"], np.frombuffer(block["symbols"], "<u4").astype(np.int64),
                   np.frombuffer(block["rules"], "<u4").astype(np.int64).reshape(-1, 2), list(block["levels"]))


def document_ids(block: dict, number: int, first: int = 0, count: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of one document of a block row, expanding no more symbols than needed."""
    grammar = _grammar(block)
    symbols = grammar.symbols[block["ends"][number - 1] if number else 0:block["ends"][number]]
    spans = np.concatenate([np.ones(grammar.base, np.int64), np.frombuffer(block["spans"], "<u4")])
    ends = np.cumsum(spans[symbols])
    last = int(ends[-1]) if count is None else min(first + count, int(ends[-1]))
    low, high = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, last) + 1
    skipped = int(ends[low - 1]) if low else 0
    return expand(grammar, symbols[low:high])[first - skipped:last - skipped]


def read_token_store(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` of every stored document, from its decoded ids.

    ``start`` counts the ids of all documents before it; the checksum is
    over the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "keys"}
                grammar, keys = _grammar(block), batch.column("keys")[i].values
                spans = np.concatenate([np.ones(grammar.base, np.int64), np.frombuffer(block["spans"], "<u4")])
                ends = np.cumsum(spans[grammar.symbols])[np.array(block["ends"]) - 1]
                starts = np.concatenate([[0], ends[:-1]])
                data = memoryview(expand(grammar, grammar.symbols).astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(np.full(len(crc), block["part"], np.int32)),
                     pa.array(starts + block["ids_before"]), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    names=["key", "part", "start", "n_tokens", "ids_crc32"])

    # one row per part that was written, so a single ordered sum over them stays small
    before = (stored.groupBy("part").agg(F.sum("n_ids").alias("held"))
              .select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before")))
    return (stored.mapInArrow(documents, f"key {kind}, part int, start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(before), "part")
            .select(F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))
