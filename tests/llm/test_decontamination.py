"""Passages of test items in made-up documents, against looking for every window."""

import random
import re

import pytest

from plateflow.llm import decontamination
from plateflow.llm.decontamination import find_passages, remove_passages

NOT_WORDS = re.compile("[\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    plain = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in NOT_WORDS.split(plain) if w]


def by_windows(text, items, window):
    """Brute force: hit words, and the items whose windows occur."""
    have, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            for k in range(len(have) - n + 1):
                if have[k:k + n] == item[i:i + n]:
                    hit |= set(range(k, k + n))
                    names |= {name} - {None}
    return hit, sorted(map(str, names))


def made_up(seed, longest):
    rng = random.Random(seed)
    return lambda: " ".join(rng.choice("Ab,ab b cé É-é 10".split()) for _ in range(rng.randint(0, longest)))


def documents(spark, texts):
    """Rows with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, 7, "s") for i, t in texts],
                                 "doc_id long, text string, n_words int, row string").repartition(3)


@pytest.mark.parametrize("most", [300_000, 60])
def test_passages_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", most)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", most // 4)
    item, text = made_up(1, 14), made_up(2, 90)
    items = [(i, item()) for i in range(12)] + [(20, None), (21, ""), (22, " , "), (None, "10 10 10 cé"), (3, "cé cé ab 10 ab")]
    items += [(30, " ".join(made_up(3, 80)() for _ in range(3)))]
    texts = [(i, text()) for i in range(60)] + [(100, None), (101, ""), (102, items[5][1]), (102, items[5][1]), (None, items[6][1])]
    found = find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert len(found) == len(texts)
    for r in found:
        hit, names = by_windows(r["row"]["text"], items, 5)
        marked = [i for s in r["stretches"] for i in range(s["start"], s["stop"])]
        assert (r["n_words"], marked, r["items"]) == (len(words(r["row"]["text"])), sorted(hit), names)
    assert sum(bool(r["items"]) for r in found) > 20


def test_removal_keeps_all_other_text(spark):
    items = spark.createDataFrame([("q", "What is the capital of France")], "item_id string, text string")
    texts = [(1, "Ask: WHAT is the -- capital of France? Nobody here on the whole street knows."), (2, "What is the capital?"),
             (3, "what is the capital of france!"), (4, None), (5, "")]
    docs = documents(spark, texts)
    cleaned = remove_passages(docs, items, window=6)
    assert cleaned.schema == docs.schema
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {
        1: "Ask: ? Nobody here on the whole street knows.", 2: texts[1][1], 4: None, 5: ""}


def test_very_long_texts_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string")
    long = "x y z " * 200_000 + "b c d e f g h i j k"
    row = find_passages(documents(spark, [(1, long)]), items).first()
    assert (row["n_words"], row["items"]) == (600_010, ["1"]) and [tuple(s) for s in row["stretches"]] == [(600_000, 600_010)]
    assert find_passages(documents(spark, []), items).count() == 0
    assert find_passages(documents(spark, [(1, "a b")]), items.limit(0)).first()["items"] == []
