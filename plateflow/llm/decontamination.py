"""Finding and removing passages of test items in a corpus.

All items go into one suffix automaton over their words. A document's words
are then followed through it one by one: the automaton always knows the
longest run of words up to here that occurs in some item. Wherever that run is
long enough, the last words are a passage of an item, and the state says of
which ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.common import settle, slices

#: A to Z become small letters; everything but letters, digits and characters beyond ASCII parts words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")

#: Words of test items that go into one automaton, and into one piece of a long item.
AUTOMATON_WORDS, PIECE_WORDS = 300_000, 10_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


class PassageAutomaton:
    """Generalised suffix automaton of word sequences, each with the name of its item."""

    def __init__(self, passages: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window, self.known = window, {}
        self.steps, self.link, self.length = [{}], [0], [0]
        ids = [(name, [self.known.setdefault(w, len(self.known)) for w in words]) for name, words in passages]
        for _, words in ids:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._name(ids)

    def _new(self, length: int, steps: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, state: int, word: int) -> int:
        """The state of the sequence of ``state`` with ``word`` after it."""
        if word in self.steps[state]:
            return self._exact(state, word)
        new = self._new(self.length[state] + 1, {}, 0)
        while word not in self.steps[state]:
            self.steps[state][word] = new
            if state == 0:
                return new
            state = self.link[state]
        self.link[new] = self._exact(state, word)
        return new

    def _exact(self, state: int, word: int) -> int:
        """The state after ``word``, split off first if it also stands for longer sequences."""
        after = self.steps[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        short = self._new(self.length[state] + 1, dict(self.steps[after]), self.link[after])
        self.link[after] = short
        while self.steps[state].get(word) == after:
            self.steps[state][word] = short
            if state == 0:
                break
            state = self.link[state]
        return short

    def _name(self, ids: list[tuple[str | None, list[int]]]) -> None:
        """Note at the states which items' windows they stand for."""
        #: by state: names of the items that hold its last ``window`` words
        self.holders: dict[int, set] = {}
        #: by state: (length, name) of the items shorter than a window that end there
        self.short: dict[int, list] = {}
        whole: dict[int, list] = {}
        for name, words in ids:
            if len(words) < self.window:
                state = 0
                for word in words:
                    state = self.steps[state][word]
                if words:
                    whole.setdefault(state, []).append((len(words), name))
            else:
                for _, state, length in self._follow(words):
                    if length >= self.window:
                        self.holders.setdefault(self._holder(state), set()).add(name)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__) if whole else ():
            ends = self.short.get(self.link[state], []) + whole.get(state, [])
            if ends:
                self.short[state] = ends

    def _holder(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _follow(self, words: Iterable[int | None]) -> Iterator[tuple[int, int, int]]:
        """After each known word: its place, the state, and the length of the longest match that ends there."""
        steps, link, lengths = self.steps, self.link, self.length
        state = length = 0
        for i, word in enumerate(words):
            if word is None:
                state = length = 0
                continue
            after = steps[state].get(word)
            while after is None:
                state = link[state]
                length = lengths[state]
                after = steps[state].get(word)
            state = after
            length += 1
            yield i, state, length

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The stretches of ``words`` (start, stop) that lie in windows of items, and the names of these items."""
        stretches, names, states = [], set(), set()
        for i, state, length in self._follow(map(self.known.get, words)):
            reach = 0
            if length >= self.window:
                reach = self.window
                states.add(state)
            if state in self.short:
                for short, name in self.short[state]:
                    if short <= length:
                        names.add(name)
                        reach = max(reach, short)
            if reach:
                add_stretch(stretches, i + 1 - reach, i + 1)
        for state in states:
            names |= self.holders[self._holder(state)]
        return stretches, names


def add_stretch(stretches: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a stretch that ends no earlier than the others, joined with those it touches."""
    while stretches and stretches[-1][1] >= start:
        start = min(start, stretches.pop()[0])
    stretches.append((start, end))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(row, n_words, stretches, items)``: every row of ``docs`` as it is, and what it shares with ``items``.

    A window is ``window`` words in a row of an item, or all words of a
    shorter one. ``stretches`` lists the places (start, stop) of the document's
    words that lie in an occurrence of a window, without overlaps; ``items``
    the keys, as text and in order, of the items whose windows occur. Items
    that share a key are listed once, those without a key never, though their
    words count. Null and empty texts have no words. Without items nothing is
    found.

    The items are cut into pieces that overlap by a window less one word, and
    each automaton takes a bounded share of the pieces. If there are more, the
    documents pass them one after another.
    """
    pieces = settle(items.select(F.col(item_key).cast("string").alias("name"), F.col(item_text).alias("text"))
                    .mapInArrow(lambda batches: _pieces(batches, window), "name string, piece string, size long"))
    size = pieces.agg(F.sum("size")).first()[0] or 0
    turns = max(1, -(-size // AUTOMATON_WORDS))
    turn = F.pmod(F.xxhash64("name", "piece"), F.lit(turns))
    found = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.lit(0).alias("n_words"),
                        F.array().cast("array<struct<start:int,stop:int>>").alias("stretches"),
                        F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for i in range(turns):
        some = [(r["name"], r["piece"].encode().split()) for r in pieces.where(turn == i).collect()]
        automaton = docs.sparkSession.sparkContext.broadcast(PassageAutomaton(some, window))
        found = (settle(found) if i else found).mapInArrow(_Marks(automaton), schema)
    return found.select("row", "n_words", "stretches", F.array_sort("items").alias("items"))


def _pieces(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
            words = words_of(text)
            for start in range(0, max(1, len(words) - window + 1), PIECE_WORDS):
                piece = words[start:start + PIECE_WORDS + window - 1]
                rows.append({"name": name, "piece": b" ".join(piece).decode(), "size": len(piece)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("name", pa.string()), ("piece", pa.string()), ("size", pa.int64())]))


class _Marks:
    """Adds what one automaton finds to each document."""

    def __init__(self, automaton):
        self.automaton = automaton

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = self.automaton.value
        for batch in slices(batches, "text"):
            counts, stretches, items = [], [], []
            known = zip(*(batch.column(c).to_pylist() for c in ("stretches", "items")))
            for text, (before, names) in zip(batch.column("text"), known):
                words = words_of(text.as_py())
                marked, found = automaton.scan(words)
                counts.append(len(words))
                stretches.append(joined([(s["start"], s["stop"]) for s in before], marked))
                items.append(sorted(({*names, *found}) - {None}))
            kinds = [batch.schema.field(c).type for c in ("n_words", "stretches", "items")]
            columns = [counts, [[{"start": a, "stop": b} for a, b in s] for s in stretches], items]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), *map(pa.array, columns, kinds)], names=batch.schema.names)


def joined(one: list[tuple[int, int]], other: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of two lists of stretches."""
    if not one:
        return other
    both: list[tuple[int, int]] = []
    for start, end in sorted([*one, *other], key=lambda s: s[1]):
        add_stretch(both, start, end)
    return both


def covered_words(stretches: str) -> Column:
    """How many words lie in the stretches of a document."""
    return F.aggregate(stretches, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5,
                    text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the passages that they share with ``items``.

    From each text go the words that lie in a window of an item, as found by
    :func:`find_passages`, with what stands between them. A document with more
    than ``most_covered`` of its words in such windows goes as a whole. Other
    texts, columns and rows stay as they are.
    """
    found = find_passages(docs, items, window, text, item_key, item_text)
    kept = found.where(covered_words("stretches") <= F.col("n_words") * F.lit(most_covered))
    rows = kept.select("row", F.col(f"row.{text}").alias("text"), "stretches")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [cut(t.as_py(), [(s["start"], s["stop"]) for s in marked.as_py()]) if len(marked) else t.as_py()
                     for t, marked in zip(batch.column("text"), batch.column("stretches"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, batch.schema.field("text").type), batch.column("stretches")],
                names=batch.schema.names)

    cleaned = rows.mapInArrow(run, rows.schema)
    return cleaned.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def cut(text: str, stretches: list[tuple[int, int]]) -> str:
    """``text`` without the words of the ``stretches``."""
    raw = text.encode()
    places = [m.span() for m in WORD.finditer(raw.translate(PLAIN))]
    edges = [0, *(e for a, b in stretches for e in (places[a][0], places[b - 1][1])), len(raw)]
    return b"".join(raw[a:b] for a, b in list(pairwise(edges))[::2]).decode()
