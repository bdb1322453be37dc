"""Token ids and decoded texts through a table of distinct words.

Texts are split into words in blocks of documents; a block lists its
distinct words once and keeps each text as places in that list. All blocks'
words are shuffled by word, so each distinct word of the corpus is encoded
in one place, once, and the ids go back to the blocks by place. Decoding
looks every id up in the vocabulary's table of pieces.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.common import slices
from plateflow.llm.encoding import WordEncoder, gather, load_tokenizer

#: Text per block. A block's distinct words and ids must fit a task's memory.
BLOCK_BYTES = 32_000_000
#: A word's place in its block and the block's number share one integer; so many bits are for the place.
PLACE_BITS = 28
#: Words whose ids a task holds before it sends them back to their blocks.
HELD_WORDS = 1_000_000


@functools.cache
def vocabulary_pieces(path: str) -> np.ndarray:
    """The piece of every id."""
    tokenizer = load_tokenizer(path)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values()) + 1, "", object)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    return pieces


def id_width(path: str) -> str:
    """The narrowest type that holds every id of the vocabulary."""
    return "<u2" if len(vocabulary_pieces(path)) <= 1 << 16 else "<u4"


def split_words(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(block, words, keys, places, counts)``: blocks of texts as places in lists of distinct words."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            pieces = pc.split_pattern(pc.fill_null(batch.column("text").cast(pa.large_string()), ""), " ")
            coded = pc.list_flatten(pieces).dictionary_encode()
            places = coded.indices.to_numpy(zero_copy_only=False).astype("<u4")
            counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([(part << 15) + number]), _one_list(coded.dictionary.cast(pa.string())),
                 _one_list(batch.column("key")), pa.array([_packed(places)]), pa.array([_packed(counts)])],
                names=["block", "words", "keys", "places", "counts"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(split, f"block long, words array<string>, keys array<{kind}>, places binary, counts binary")


def _packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed byte by byte: the high bytes are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _one_list(values: pa.Array) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def encode_words(blocks: DataFrame, tokenizer: str) -> DataFrame:
    """``(block, places, lengths, ids)``: the ids of listed words, many to a row; each distinct word is encoded once."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = WordEncoder(tokenizer, keeps_spaces=False), id_width(tokenizer)  # forgotten after the task
        word, ids, held, found = None, b"", [], []
        for batch in batches:
            for listed in batch.column("word").to_pylist():
                if listed != word:  # rows come sorted by word
                    word, ids = listed, np.frombuffer(encoder.word_ids(listed), "<u4").astype(width).tobytes()
                found.append(ids)
            held.append(batch.column("at").to_numpy())
            if len(found) >= HELD_WORDS:
                yield _returned(held, found, width)
                held, found = [], []
        if found:
            yield _returned(held, found, width)

    return (blocks.select("block", F.posexplode("words").alias("place", "word"))
            .select((F.shiftleft("block", PLACE_BITS) + F.col("place")).alias("at"), "word")
            .repartition("word").sortWithinPartitions("word")
            .mapInArrow(encode, "block long, places binary, lengths binary, ids binary"))


def _returned(held: list[np.ndarray], found: list[bytes], width: str) -> pa.RecordBatch:
    """One row for each block, with its words in the order of their places. Places are kept as steps, which pack well."""
    at = np.concatenate(held)
    order = np.argsort(at)
    block, place = at >> PLACE_BITS, at & ((1 << PLACE_BITS) - 1)
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // np.dtype(width).itemsize
    starts = np.flatnonzero(np.diff(block[order], prepend=-1))
    rows = []
    for own in np.split(order, starts[1:]):
        ids = np.frombuffer(b"".join([found[i] for i in own.tolist()]), width).astype("<u4")
        steps = np.diff(place[own], prepend=0)
        rows.append((int(block[own[0]]), *(_packed(x.astype("<u4")) for x in (steps, lengths[own], ids))))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] + 3 * [pa.binary()])],
                                      names=["block", "places", "lengths", "ids"])


def _in_order(words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words of a block in the order of their places, and how many each word has."""
    rows = [tuple(_unpacked(x) for x in row.values()) for row in words.select(["places", "lengths", "ids"]).to_pylist()]
    place = np.concatenate([np.cumsum(steps, dtype=np.int64) for steps, _, _ in rows])
    lengths, ids = (np.concatenate([row[i] for row in rows]) for i in (1, 2))
    order = np.argsort(place)
    return gather(ids, lengths.astype(np.int64), order, np.ones(len(order), np.int64))


def round_trip(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)`` of every whole text.

    The digests are over the ids as little-endian unsigned 32-bit integers
    and over the decoded text in UTF-8. Null counts as the empty text, which
    has no ids; repeated rows give repeated results; an empty table gives an
    empty one. The tokenizer must drop white space, so that words can be
    encoded by themselves.
    """
    blocks = split_words(docs, key, text)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        ids, lengths = _in_order(words)
        row = texts.select(["places", "counts"]).to_pylist()[0]
        ids, counts = gather(ids, lengths, _unpacked(row["places"]), _unpacked(row["counts"]).astype(np.int64))
        pieces, decoder = vocabulary_pieces(tokenizer), load_tokenizer(tokenizer).decoder
        join = decoder.decode if decoder else " ".join
        ends = np.cumsum(counts)
        digests, decoded = [], []
        for start, end in zip((ends - counts).tolist(), ends.tolist()):
            own = ids[start:end]
            digests.append(hashlib.sha256(own.tobytes()).hexdigest())
            decoded.append(hashlib.sha256(join(pieces[own].tolist()).encode()).hexdigest())
        return pa.table({"key": texts.column("keys").combine_chunks().flatten(), "n_tokens": counts,
                         "ids_sha256": digests, "decoded_sha256": decoded})

    texts = blocks.select("block", "keys", "places", "counts")
    return (texts.groupBy("block").cogroup(encode_words(blocks, tokenizer).groupBy("block"))
            .applyInArrow(assemble, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("key", key))
