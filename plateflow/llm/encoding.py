"""Token ids of whole texts, encoding each distinct word of a batch once.

Both supported tokenizers split text into words before they apply any merge,
so the ids of a text are the ids of its words in a row. Texts are cut at
single spaces, where such a split always falls; the distinct pieces are
encoded by the tokenizers library, and the ids are laid out by position.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a worker remembers between batches. It saves time and changes no result.
REMEMBERED_WORDS = 250_000
#: Letters that normalize and split one by one in every supported tokenizer.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
#: Places inside a word where the supported tokenizers always split: between letters and closing
#: punctuation, and around a single line break.
INNER_CUTS = re.compile(f"(?<=[{LETTERS}])(?=[.,!?;:])|(?<=[{LETTERS}.,!?;:])(?=\n)"
                        f"|(?<=[{LETTERS}.,!?;:]\n)(?=[{LETTERS}])")


@functools.cache
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@functools.cache
def word_encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """This worker's encoder, which goes on knowing words from task to task."""
    return WordEncoder(path, keeps_spaces)


class WordEncoder:
    """Encodes arrays of texts with the tokenizer stored at ``path``.

    ``keeps_spaces`` says that the tokenizer hands a space to the word after
    it (byte-level vocabularies) instead of dropping white space. Then a text
    in which a space follows other white space has no safe cut there and is
    encoded in one piece.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        self.tokenizer = load_tokenizer(path)
        self.keeps_spaces = keeps_spaces
        self.model = self.tokenizer.model
        self.symbols = self._letter_symbols()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text. Null texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.list_flatten(pieces := self._pieces(texts))
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.dictionary_encode()
        ids, lengths = self._encode(coded.dictionary.to_pylist())
        return gather(ids, lengths, coded.indices.to_numpy(zero_copy_only=False), counts)

    def _pieces(self, texts: pa.Array) -> pa.Array:
        if not self.keeps_spaces:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        cut = pc.split_pattern(pc.replace_substring(texts, " ", "\x00 "), "\x00")
        whole = pc.match_substring_regex(texts, r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] |\x00")
        if not pc.any(whole).as_py():
            return cut
        rows = [[t] if w else c for t, w, c in zip(texts.to_pylist(), whole.to_pylist(), cut.to_pylist())]
        return pa.array(rows, pa.large_list(pa.large_string()))

    def _letter_symbols(self) -> dict[int, str]:
        """What the tokenizer turns each letter, and a space it keeps, into before it applies merges."""
        symbols = {}
        for letter in filter(PLAIN_WORD.fullmatch, map(chr, range(256))):
            normal = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
            symbols[ord(letter)] = "".join(s for s, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        if self.keeps_spaces:
            symbols[ord(" ")] = "".join(s for s, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(" "))
        return symbols

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = list(map(self.known.get, words))
        for i in [i for i, ids in enumerate(parts) if ids is None]:
            parts[i] = self.word_ids(words[i])
        return (np.frombuffer(b"".join(parts), np.uint32),
                np.fromiter(map(len, parts), np.int64, len(parts)) // 4)

    def word_ids(self, word: str) -> bytes:
        """The ids of one word, as unsigned 32-bit integers.

        Plain words go straight to the merges; all others take the
        tokenizer's full way, after being cut where that is safe.
        """
        ids = self.known.get(word)
        if ids is not None:
            return ids
        ids = self.older.get(word)
        if ids is None:
            if PLAIN_WORD.fullmatch(word):
                ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.symbols))]).tobytes()
            elif len(parts := INNER_CUTS.split(word)) > 1:
                ids = b"".join(map(self.word_ids, parts))
            else:
                ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self.known) >= REMEMBERED_WORDS // 2:  # words not met since the last exchange are forgotten
            self.known, self.older = {}, self.known
        self.known[word] = ids
        return ids


def gather(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray,
           counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` (run k has ``lengths[k]``) in the order ``codes``, and totals per ``counts`` codes."""
    starts = np.cumsum(lengths) - lengths
    spans = lengths[codes]
    ends = np.cumsum(spans)
    total = int(ends[-1]) if len(ends) else 0
    places = np.repeat(starts[codes] - (ends - spans), spans)
    places += np.arange(total)
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    return values[places], np.diff(bounds)


def with_end(ids: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end`` after each text's last."""
    return np.insert(ids, np.cumsum(lengths), end), lengths + 1
