"""Toxic documents by compression distance.

Two zstandard dictionaries are built, one from toxic and one from ordinary
text. Text is read in windows of a few characters within a word and its
borders. A window is toxic evidence when the toxic dictionary compresses it
shorter than the ordinary one by a threshold; how much the shares of words
with such windows weigh is calibrated on labelled documents.

A few characters are too short for a compressor to tell a whole match from
half of one. So each window is written out as overlapping runs: one that a
dictionary holds then saves most of its length, and one that differs in a
single character saves little. A corpus repeats its words and windows, so a
worker compresses each of them once.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.llm.common import settle, slices, with_text
from plateflow.llm.labelled import sample_documents
from plateflow.llm.linear import fit_logistic, sigmoid

#: Most labelled documents of each kind that dictionaries and weights are fitted on.
SAMPLE = 4_000
WINDOW = 6
RUN = 5
#: Content of the dictionaries. Toxic windows are few; ordinary ones need room.
ORDINARY_BYTES, TOXIC_BYTES = 200_000, 16_000
#: A window goes into a dictionary if this many documents of the sample hold it ...
LEAST_DOCS = 5
#: ... and it makes up a larger share of this label's text than of the other's, by these factors.
ORDINARY_LEAD, TOXIC_LEAD = 1, 20
#: By how many bytes the toxic dictionary must win for a window to count.
THRESHOLDS = np.array([3, 6, 9, 12, 15, 20])
REMEMBERED = 400_000
REJECT_FROM = 0.3


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None


def windows_of(word: str) -> list[str]:
    """The windows of a word with its borders; a shorter word is one window."""
    word = f" {word} "
    return [word[i:i + WINDOW] for i in range(max(1, len(word) - WINDOW + 1))]


def written_out(window: str) -> bytes:
    """The runs that start at each character of the window, which begins again at its end."""
    around = window + window[:RUN - 1]
    return "".join(around[i:i + RUN] for i in range(len(window))).encode()


def words_of(texts: pa.Array) -> pa.Array:
    return pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))


class Windows:
    """Compares the two dictionaries over the windows of texts."""

    def __init__(self, model: ToxicityModel):
        self.compressors = []
        for content in (model.ordinary, model.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(
                level=3, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))
        self.words: dict[str, int] = {}
        self.windows: dict[str, int] = {}

    def difference(self, word: str) -> int:
        """By how many bytes the toxic dictionary wins on the word's most toxic window."""
        known, windows = self.windows, windows_of(word)
        if len(known) > REMEMBERED:
            known.clear()
        for window in windows:
            if window not in known:
                content = written_out(window)
                ordinary, toxic = (len(c.compress(content)) for c in self.compressors)
                known[window] = ordinary - toxic
        return max(map(known.__getitem__, windows))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Per text, the share of words at or above each threshold, on a scale that separates small shares."""
        words = words_of(texts)
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pc.list_flatten(words).dictionary_encode()
        distinct, known = coded.dictionary.to_pylist(), self.words
        for word in distinct:
            if word not in known:
                known[word] = self.difference(word)
        differences = np.fromiter((known[w] for w in distinct), np.int64, len(distinct))
        if len(known) > REMEMBERED:
            known.clear()
        # how many thresholds each word reaches; few words reach any, so only those are looked up in their texts
        reached = np.searchsorted(THRESHOLDS, differences, side="right").astype(np.uint8)[
            coded.indices.to_numpy(zero_copy_only=False)]
        hits = np.flatnonzero(reached)
        text, reached = np.searchsorted(np.cumsum(counts), hits, side="right"), reached[hits]
        over = np.stack([np.bincount(text[reached > k], minlength=len(counts)) for k in range(len(THRESHOLDS))], axis=1)
        return np.log1p(1000 * over / np.maximum(counts, 1)[:, None])


def _count_windows(texts: pa.Array) -> pa.Table:
    """``(window, docs, uses)``: how many of the texts hold each window, and how often they do in all."""
    words = words_of(texts)
    coded = pc.list_flatten(words).dictionary_encode()
    word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    pairs, times = np.unique(text * max(1, len(coded.dictionary)) + word, return_counts=True)
    text, word = np.divmod(pairs, max(1, len(coded.dictionary)))

    parts = [windows_of(w) for w in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    windows = pa.array([w for part in parts for w in part], pa.string()).dictionary_encode()
    number, starts = windows.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(sizes) - sizes
    # one row per text, word and window of the word
    row = np.repeat(np.arange(len(word)), sizes[word])
    place = np.arange(len(row)) - (np.cumsum(sizes[word]) - sizes[word])[row]
    window, kinds = number[starts[word[row]] + place], max(1, len(windows.dictionary))
    docs = np.bincount(np.unique(text[row] * kinds + window) % kinds, minlength=len(windows.dictionary))
    uses = np.bincount(window, weights=times[row], minlength=len(windows.dictionary)).astype(np.int64)
    return pa.table({"window": windows.dictionary, "docs": docs, "uses": uses})


def _window_counts(sample: DataFrame) -> DataFrame:
    """``(window, docs_0, uses_0, docs_1, uses_1)``: the counts of each window by label."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            for kind in (0, 1):
                found = _count_windows(batch.column("_text").filter(pc.equal(batch.column("_label"), kind)))
                yield from found.append_column("label", pa.array(np.full(len(found), kind, np.int32))).to_batches()

    def total(count: str, kind: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("label") == kind, F.col(count))), F.lit(0)).alias(f"{count}_{kind}")

    return (sample.mapInArrow(count, "window string, docs long, uses long, label int")
            .groupBy("window").agg(*[total(count, kind) for kind in (0, 1) for count in ("docs", "uses")]))


def _dictionary(windows: DataFrame, label: int, totals: tuple[int, int], lead: float, most_bytes: int) -> bytes:
    """The windows that tell ``label`` from the other one, those in most documents last, where matches cost least."""
    own, other = f"uses_{label}", f"uses_{1 - label}"
    leads = F.col(own) / totals[label] > lead * (F.col(other) + 0.5) / totals[1 - label]
    found = (windows.where((F.col(f"docs_{label}") >= LEAST_DOCS) & leads)
             .orderBy(F.desc(f"docs_{label}"), "window").limit(most_bytes // (WINDOW * RUN)).select("window").toArrow())
    return b"".join(map(written_out, reversed(found["window"].to_pylist())))[-most_bytes:]


def _calibrate(sample: DataFrame, model: ToxicityModel) -> np.ndarray:
    """How much the share of windows at each threshold weighs, from the sample's labels."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model)
        for batch in slices(batches, "_text"):
            shares = pa.array(list(windows.shares(batch.column("_text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("_label"), shares], names=["label", "shares"])

    rows = sample.mapInArrow(measure, "label int, shares array<double>").limit(3 * SAMPLE).toArrow()
    return fit_logistic(np.array(rows["shares"].to_pylist()), rows["label"].to_numpy())


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> ToxicityModel | None:
    """Fit dictionaries and weights on a sample of about ``SAMPLE`` documents of each label.

    Windows are counted, and the sample is scored, where its documents are;
    only scores and the content of the dictionaries come back. Labels of
    rows that repeat count once, their texts as often as they are stored.
    Returns None, with a warning, if a table is empty, a label is missing or
    a label has too little text of its own.
    """
    sample, _ = sample_documents(docs, labels, label, SAMPLE, key, text)
    windows = settle(_window_counts(sample))
    totals = tuple(windows.agg(F.sum("uses_0"), F.sum("uses_1")).first())
    contents = [_dictionary(windows, kind, totals, lead, most) if all(totals) else b""
                for kind, lead, most in ((0, ORDINARY_LEAD, ORDINARY_BYTES), (1, TOXIC_LEAD, TOXIC_BYTES))]
    if not all(contents):
        warnings.warn("Too little labelled text to learn toxicity from: every document will score 0", stacklevel=2)
        return None
    model = ToxicityModel(*contents)
    model.weights = _calibrate(sample, model)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``(row, score)``: every row of ``docs`` as it is, and its toxicity from 0 to 1.

    Null and empty texts hold no evidence and get the score of a text without
    toxic windows. Without a model every score is 0.
    """
    rows = docs.select(F.struct("*").alias("row"))
    if model is None:
        return rows.select("row", F.lit(0.0).alias("score"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model)
        for batch in slices(with_text(batches, text), "text"):
            score = sigmoid(windows.shares(batch.column("text")) @ model.weights[1:] + model.weights[0])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], names=["row", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
