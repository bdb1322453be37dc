"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has a bit set where over half of the text's shingle hashes have
it. Documents with one fingerprint are one row from there on. Fingerprints
within ``max_bits`` of each other agree in at least one of ``max_bits + 1``
sections of their bits, and their distances to any pivot differ by
``max_bits`` at most. So fingerprints meet in blocks by section and distance
to a first pivot; inside a block, each row's distances to all pivots are
tabled once, pairs that differ too much in any of them are discarded, and
only the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.common import settle
from plateflow.llm.components import connected_components

SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, np.uint64)

#: Blocks are split by distance to the first pivot in steps of this many bits.
STEP = 8

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)[:, ::-1]


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of ``words``-word shingles of the text, A-Z lowered and cut at ASCII white space.

    Shingles repeat as often as they occur. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    digest, ones, total = xxhash.xxh64_intdigest, np.zeros((8, 256), np.int64), max(1, len(tokens) - words + 1)
    for start in range(0, total, 100_000):
        part = tokens[start:min(start + 100_000, total) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
        columns = np.array([digest(s, SEED) for s in shingles], "<u8").view(np.uint8).reshape(-1, 8)
        for i in range(8):
            ones[i] += np.bincount(columns[:, i], minlength=256)
    bits = (ones @ _BYTE_BITS).ravel() * 2 > total
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` of every text, as a signed 64-bit number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64,
                                batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))],
                                             names=["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def near_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, component)`` for the distinct ``prints(fingerprint)`` that have a neighbour."""
    links = _blocks(prints, max_bits).mapInArrow(lambda batches: _block_links(batches, max_bits), "a long, b long")
    return connected_components(links).select(F.col("node").alias("fingerprint"), "component")


def _section(number: int, sections: int) -> Column:
    low, high = 64 * number // sections, 64 * (number + 1) // sections
    return F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)


def _blocks(prints: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints that share a section and lie about as far from the first pivot, where there are several."""
    sections = max_bits + 1
    keys = F.array(*[F.struct(F.lit(i).alias("number"), _section(i, sections).alias("bits")) for i in range(sections)])
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(PIVOTS[0].view(np.int64)))))
    rings = F.array_distinct(F.array(F.floor(distance / STEP), F.floor((distance + max_bits) / STEP)))
    return (prints.select("fingerprint", F.explode(keys).alias("section"), rings.alias("rings"))
            .select("fingerprint", "section", F.explode("rings").alias("ring"))
            .groupBy("section", "ring").agg(F.collect_list("fingerprint").alias("prints"))
            .where(F.size("prints") > 1).select("prints"))


def _block_links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        listed = batch.column("prints")
        prints = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        sizes = pc.list_value_length(listed).to_numpy(zero_copy_only=False)
        root = linked(prints, np.repeat(np.arange(len(sizes)), sizes), max_bits)
        more = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[more].view(np.int64)),
                                          pa.array(prints[root[more]].view(np.int64))], names=["a", "b"])


def linked(prints: np.ndarray, block: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row, one row of the group that it is linked with inside its block."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], block))
    prints, block, table = prints[order], block[order], table[order]
    root = np.arange(len(prints))
    here = np.arange(len(prints))
    for shift in range(1, len(prints)):
        here = here[here < len(prints) - shift]
        # rows are sorted by the first pivot's distance: once too far, always too far
        here = here[(block[here] == block[here + shift])
                    & (table[here + shift, 0] - table[here, 0] <= max_bits)]
        if not len(here):
            break
        near = here[np.abs(table[here + shift] - table[here]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + shift]) <= max_bits]
        root = join(root, near, near + shift)
    back = np.empty_like(root)
    back[order] = order[root]
    return back


def join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``root`` names each group by its first row."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, up := root[root]):
            root = up
    return root


def group_documents(docs: DataFrame, words: int = 3, max_bits: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row; the id is the smallest key in reach by links.

    Null and empty texts have fingerprint 0 and link like any other. Rows
    with a null key take part; a component without any key has a null id.
    An empty table gives an empty result.
    """
    rows = settle(fingerprints(docs, words, key, text))
    prints = settle(rows.groupBy("fingerprint").agg(F.min(key).alias("least")))
    groups = prints.join(near_groups(prints, max_bits), "fingerprint", "left")
    groups = settle(groups.withColumn("component", F.coalesce("component", "fingerprint")))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return (rows.join(groups.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(key, "fingerprint", "component_id"))


def keep_first(docs: DataFrame, words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest key.

    Different texts may share a key: each counts for its own group. Rows that
    repeat both key and text stay only once. Rows without a key all stay.
    Columns stay as they are.
    """
    # a row is known by its key and text; those without a key come last in their group
    row = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("_key"), F.xxhash64(text).alias("_digest"))
    groups = group_documents(docs.select(row.alias("_id"), F.col(text).alias("_text")), words, max_bits, "_id", "_text")
    later = groups.where(F.col("_id") != F.col("component_id")).select("_id._key", "_id._digest").distinct()
    turn = Window.partitionBy("_key", "_digest").orderBy("_digest")
    return (docs.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.xxhash64(text).alias("_digest"))
            .join(later, ["_key", "_digest"], "left_anti")
            .withColumn("_turn", F.row_number().over(turn))
            .where((F.col("_turn") == 1) | F.col("_key").isNull())
            .select("_row.*"))
