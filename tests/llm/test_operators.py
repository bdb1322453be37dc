"""Each text and vector operator against a brute-force version on small rows, odd ones included."""

import hashlib
import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plateflow.llm import (line_dedup, packing, quality, sharding, simhash, token_store, toxicity, vector_dedup,
                           vector_search, word_table)
from plateflow.llm.components import connected_components
from plateflow.llm.encoding import WordEncoder, load_tokenizer

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = ["the", "river", "stone", "and", "lamp", "Über", "don't", "x1", "naïve", "of", "cloud,", "amber.", "fig"]

# made-up texts: empty, blank, special strings, odd white space, other scripts, very long
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b", " lead", "trail ", "tab\there", "a \n b", "nbsp x   y", "Σίσυφος ΟΔΟΣ",
             "日本語 テスト", "é ́x", "<|endoftext|> in <|startoftext|>text", "a\x00b", "x\x1cy \x1fz", "😀 😀", "It's we'll  I'd"]


def texts(n, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def documents(spark, rows, schema="doc_id long, text string, size long, shard string, key int, _row int"):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "s", 1, 2) for i, t in rows], schema).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(5)
    long = " ".join(rng.choice(WORDS) for _ in range(30_000))
    rows = list(enumerate(ODD_TEXTS + texts(60) + [long, long]))
    return rows + [rows[20], rows[20], (None, "without a key"), (None, None)]


def test_shards_are_even_and_keep_equal_texts(spark, odd):
    rows = [(i, t) for i, t in enumerate(texts(600))] + [(1000 + i, "one text many times") for i in range(30)]
    found = sharding.shard_by_size(documents(spark, rows + odd[:-4][:19]), 4).collect()
    assert len(found) == len(rows) + 19
    by_text, shards = {}, {}
    for r in found:
        by_text.setdefault(r["text_crc32"], set()).add(r["shard"])
        shards.setdefault(r["shard"], []).append(r)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(r["slot"] for r in rs) == list(range(len(rs))) for rs in shards.values())
    sizes = [sum(r["size"] for r in rs) for rs in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 0.1 * sum(sizes)


def test_shard_capacity_is_the_least_possible(spark):
    rng = random.Random(3)
    for shards, sizes in [(3, [5, 9, 2, 2, 7, 4]), (4, [rng.randint(1, 50) for _ in range(40)]), (5, [1, 1]), (2, [6])]:
        bins = spark.createDataFrame(list(enumerate(sizes)), "bin int, size long")
        found = {r["bin"]: r["shard"] for r in sharding.bin_shards(bins, shards).collect()}
        total = {s: sum(z for b, z in enumerate(sizes) if found[b] == s) for s in set(found.values())}
        best = min((max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, len(sizes))))
                    for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)),
                   default=sum(sizes)) if len(sizes) < 10 else None
        assert set(found) == set(range(len(sizes))) and set(total) <= set(range(shards))
        assert best is None or max(total.values()) <= best
        assert max(total.values()) <= sum(sizes) / shards + max(sizes)


def test_one_huge_group_leaves_the_other_shards_even(spark):
    bins = spark.createDataFrame([(i, 10_000 if i == 7 else 10) for i in range(101)], "bin int, size long")
    found = sharding.bin_shards(bins, 5).join(bins, "bin").groupBy("shard").agg(F.sum("size").alias("s")).collect()
    assert sorted(r["s"] for r in found) == [250, 250, 250, 250, 10_000]


def similar_line_numbers(rows):
    """Brute force: lines with an earlier line of Jaccard similarity 0.8 on five-word shingles."""
    lines = []
    for i, text in sorted(rows, key=lambda r: r[0]):
        for n, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            lines.append((i, n, {tuple(words[k:k + 5]) for k in range(len(words) - 4)}))
    return {(i, n) for k, (i, n, s) in enumerate(lines) if s and any(
        o and len(s & o) >= 0.8 * len(s | o) for _, _, o in lines[:k])}


def test_repeated_lines(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(rng.randint(5, 60))) for _ in range(60)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(rng.randint(1, 5)):
            words = rng.choice(base).split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                words[rng.randrange(len(words))] = "other"
            lines.append(" ".join(words))
        rows.append((i, "\n".join([*lines, "short line", ""])))
    rows += [(200, None), (201, ""), (202, "the of and"), (203, "the of and")]
    docs = documents(spark, rows)
    found = {(r["doc_id"], n) for r in line_dedup.repeated_lines(docs).collect() for n in r["removed_lines"]}
    assert found == similar_line_numbers(rows) and found
    cleaned = line_dedup.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        text = dict(rows)[r["doc_id"]]
        kept = [x for n, x in enumerate((text or "").split("\n")) if (r["doc_id"], n) not in found]
        assert r["text"] == (None if text is None else "\n".join(kept))


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = [(i, (centres[rng.integers(60)] + rng.normal(size=16) * rng.choice([0.02, 0.2, 0.5])).tolist())
               for i in range(700)]
    vectors += [(800 + i, vectors[3][1]) for i in range(40)] + [(900, [x * 1e-200 for x in vectors[3][1]])]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] + [1.0] * 15),
           (1005, [float("inf")] * 16), (1006, [1.0, 2.0]), (1007, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v, 0, 0) for i, v in vectors + odd],
                                  "vec_id long, embedding array<double>, links int, component int")
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(frame, 0.9).collect()}
    unit = np.array([v for _, v in vectors])
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    wanted, got = near.sum(), sum(found[i]["n_links"] for i, _ in vectors)
    assert got == wanted
    assert found[1006]["n_links"] == 1 and found[1007]["component_id"] == 1006 and not found[1007]["kept"]
    for i in range(1000, 1006):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


@pytest.mark.parametrize("spread", [0.01, 0.035])
def test_every_link_in_a_group_that_fills_many_lists(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", 10)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:1000] = vectors[0] + spread * rng.normal(size=(1000, 64))
    vectors[1000:1500] = vectors[1500:2000] + 0.05 * rng.normal(size=(500, 64))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(frame, 0.9).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [found[i]["n_links"] for i in range(3000)] == (near.sum(axis=1) - 1).tolist()
    group = np.arange(3000)
    while not np.array_equal(group, least := np.where(near, group, 3000).min(axis=1)):
        group = least
    assert [found[i]["component_id"] for i in range(3000)] == group.tolist()


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 103), (103, 101), (7, 7), (200, 200)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in (100, 101, 103)}}


def test_token_store(spark, odd, tmp_path):
    token_store.write_token_store(documents(spark, odd), str(tmp_path / "store"), WORD_TOKENIZER)
    library = Tokenizer.from_file(WORD_TOKENIZER)
    ids = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 1]
    found = token_store.read_token_store(spark, str(tmp_path / "store")).orderBy("start").collect()
    keys = [r["doc_id"] for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    at = 0
    for r in found:
        wanted = [ids(t) for i, t in odd if i == r["doc_id"]]
        crc = {zlib.crc32(np.array(w, "<u4").tobytes()): len(w) for w in wanted}
        assert r["start"] == at and crc[r["ids_crc32"]] == r["n_tokens"]
        at += r["n_tokens"]
    block = max(spark.read.parquet(str(tmp_path / "store")).collect(), key=lambda b: len(b["keys"])).asDict()
    for n, key in enumerate(block["keys"]):
        wanted = [ids(t) for i, t in odd if i == key]
        assert token_store.document_ids(block, n).tolist() in wanted
        part = token_store.document_ids(block, n, 3, 4).tolist()
        assert part in [w[3:7] for w in wanted]


def test_grammar_round_trip():
    rng = np.random.default_rng(4)
    for ids in (np.array([], np.int64), np.array([9]), np.full(5000, 7), rng.integers(2, 12, 20_000)):
        grammar = token_store.compress(ids, 1, 100, least=4)
        assert token_store.expand(grammar, grammar.symbols).tolist() == ids.tolist()
        assert len(ids) < 100 or len(grammar.symbols) < 0.6 * len(ids)
        spans = grammar.spans()
        for k in range(0, len(spans), 50):
            assert len(token_store.expand(grammar, np.array([100 + k]))) == spans[k]


def simhash_of(text, words):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_documents(spark, odd):
    rng = random.Random(6)
    base = texts(30, 9)
    near = [(500 + i, " ".join(w for w in rng.choice(base).split() if rng.random() > 0.01)) for i in range(200)]
    rows = odd[:-4] + near
    found = {r["doc_id"]: r for r in simhash.group_documents(documents(spark, rows)).collect()}
    prints = {i: simhash_of(t, 3) for i, t in rows}
    group = {i: i for i in prints}
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == group
    docs = documents(spark, odd + near)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(group.values())) and ids.count(None) == 2


def test_texts_that_share_a_key_are_kept_or_dropped_on_their_own(spark):
    first, second, third, fourth = (" ".join(f"{w}{i}" for i in range(40)) for w in "abcd")  # made-up texts
    rows = [(1, first), (2, first), (2, second), (3, third), (3, fourth), (3, fourth), (4, second)]
    kept = simhash.keep_first(documents(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == [(1, first), (2, second), (3, third), (3, fourth)]


def test_close_fingerprints_are_linked_and_others_not():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 40, np.uint64)
    near = [p ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for p in prints for a, b in rng.integers(0, 64, (5, 2))]
    every = np.concatenate([prints, np.array(near, np.uint64)])
    root = simhash.linked(every, np.zeros(len(every), int), 2)
    group = np.arange(len(every))
    for a, b in itertools.combinations(range(len(every)), 2):
        if (int(every[a]) ^ int(every[b])).bit_count() <= 2:
            group[group == group[b]] = group[a]
    assert all((root == root[i]).tolist() == (group == group[i]).tolist() for i in range(len(every)))


def test_packing(spark, odd):
    capacity, library = 64, Tokenizer.from_file(BYTE_TOKENIZER)
    found = packing.pack_documents(documents(spark, odd), BYTE_TOKENIZER, capacity, 2).collect()
    wanted = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for _, t in odd]
    cut = []
    for ids in wanted:
        head = len(ids) % capacity or capacity
        bounds = [0, *range(head, len(ids) + 1, capacity)]
        cut += [(n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                for n, (a, b) in enumerate(itertools.pairwise(bounds))]
    assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == sorted(cut)
    sequences = {}
    for r in sorted(found, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= -(-sum(map(len, wanted)) // capacity) + 1


@pytest.mark.parametrize("counts, least", [({6: 4, 4: 4}, 4), ({5: 3, 3: 3, 2: 3}, 3), ({1: 25}, 3), ({10: 2, 7: 1}, 3)])
def test_best_fit_reaches_the_least_number_of_sequences(counts, least):
    runs = packing.plan_runs(counts, 10)
    assert len({r.sequence + i for rs in runs.values() for r in rs for i in range(r.count)}) == least


def test_round_trip_of_token_ids(spark, odd):
    library = Tokenizer.from_file(WORD_TOKENIZER)
    wanted = []
    for i, t in odd:
        ids = library.encode(t or "", add_special_tokens=False).ids
        wanted.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    found = [tuple(r) for r in word_table.round_trip(documents(spark, odd), WORD_TOKENIZER).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(found, key=order) == sorted(wanted, key=order)


@pytest.mark.parametrize("rows_per_task", [10_000, 60])
def test_top_k_search(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", rows_per_task)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 9)
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    vectors += [(400, None), (420, [float("nan")] * 8), (440, [None] * 8), (460, [1.0, 2.0]), (461, [3.0, 4.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, score int")
    found = [tuple(r) for r in vector_search.top_k(frame, F.col("vec_id") % 20 == 0, 5).collect()]
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors[:300]}
    wanted = [(460, 1, 461, 64 * 3 * 64 + 128 * 4 * 64)]
    for q in range(0, 300, 20):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(found) == sorted(wanted)


def labelled(spark, bad, label):
    """Made-up documents, a third of which contain what ``bad`` puts in."""
    rng = random.Random(12)
    rows = [(i, bad(t, rng) if i % 3 == 0 else t) for i, t in enumerate(texts(900, 4))]
    labels = [(i, int((i % 3 == 0) == (label == "toxic"))) for i, _ in rows]
    return documents(spark, rows + [(2000, None), (2001, "")]), spark.createDataFrame(
        labels + [(2, None), (None, 1)], f"doc_id long, {label} int")


def accuracy(scores, labels, label):
    rows = scores.select("row.doc_id", "score").join(labels, "doc_id").where(F.col("doc_id") % 5 == 0).collect()
    rows = [r for r in rows if r[label] is not None]
    return sum((r["score"] >= 0.3) == bool(r[label]) for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark):
    # made-up insults
    insult = lambda t, rng: " ".join(w for x in t.split() for w in (x, *rng.choices(["", "grumblewit", "slopface"], [8, 1, 1])) if w) + " grumblewit"
    docs, labels = labelled(spark, insult, "toxic")
    model = toxicity.train(docs, labels.where(F.col("doc_id") % 5 != 0))
    scores = toxicity.score_toxicity(docs, model)
    assert accuracy(scores, labels, "toxic") > 0.95
    assert scores.count() == 902 and scores.select("row.*").columns == docs.columns
    assert scores.where("row.doc_id >= 2000 and score >= 0.3").count() == 0
    assert toxicity.train(docs, labels.where("toxic = 0")) is None


def test_toxicity_tells_a_beginning_from_the_same_letters_inside_words(spark):
    # made-up insults that share a beginning, which ordinary words hold further in
    draw = random.Random(3)
    ends = ["ka", "lo", "min", "sut", "er", "ai"]
    word = lambda start: start + "".join(draw.choices(ends, k=3))
    rows = [(i, " ".join(word("grulb" if i % 4 == 0 and k % 9 == 0 else draw.choice(["sagrulb", "min", "lo"]))
                         for k in range(60))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    learned = labels.where(F.col("doc_id") % 5 != 0)
    docs = documents(spark, rows)
    model = toxicity.train(docs, learned)
    assert accuracy(toxicity.score_toxicity(docs, model), labels, "toxic") > 0.95
    again = toxicity.train(docs.repartition(7, "text"), learned.repartition(5))
    assert (again.ordinary, again.toxic) == (model.ordinary, model.toxic)


def test_windows_are_counted_per_text_and_per_use():
    found = toxicity._count_windows(pa.array(["Lamp lamp lamps", None, "a lamp"])).to_pylist()
    counts = {r["window"]: (r["docs"], r["uses"]) for r in found}
    assert counts == {" lamp ": (2, 3), " lamps": (1, 1), "lamps ": (1, 1), " a ": (1, 1), "  ": (1, 1)}


def test_scoring_takes_a_few_bytes_for_each_word():
    windows = toxicity.Windows(toxicity.ToxicityModel(b"the river and the lamp", b"grumblewit slopface"))  # made-up words
    words = pa.array([" ".join(WORDS * 20_000)] * 2)
    tracemalloc.start()
    try:
        windows.shares(words)
        assert tracemalloc.get_traced_memory()[1] < 30 * 2 * 20_000 * len(WORDS)
    finally:
        tracemalloc.stop()


def test_each_text_is_sent_to_the_workers_once(spark):
    docs = documents(spark, [(1, "a text")])
    ones = np.ones(quality.WIDTH)
    for scores in (toxicity.score_toxicity(docs, toxicity.ToxicityModel(b"ordinary", b"toxic", np.ones(7))),
                   quality.score_quality(docs, quality.QualityModel(ones, ones, ones, 0.0))):
        sent = scores._jdf.queryExecution().analyzed().children().head()
        assert list(sent.schema().fieldNames()) == ["row"]


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda t, rng: "!! ".join(t.upper().split()) + "!!", "quality")
    model = quality.train(docs, labels.where(F.col("doc_id") % 5 != 0))
    scores = quality.score_quality(docs, model)
    assert accuracy(scores, labels, "quality") > 0.95
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    assert quality.train(docs, labels.where("quality = 1")) is None


def test_quality_is_learned_from_every_labelled_document(spark):
    # made-up texts that differ in their share of signs, which their labels follow loosely
    draw = random.Random(8)
    signs = [draw.randrange(2000) for _ in range(14_000)]
    docs = documents(spark, [(i, "!" * n + "a" * (2000 - n)) for i, n in enumerate(signs)])
    kinds = [int(n + draw.randrange(-400, 400) < 1300) for n in signs]
    labels = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, quality int")
    model = quality.train(docs, labels)
    below = quality.score_quality(docs, model).where("score < 0.3").count()
    # as many as are bad, but for texts with equally many signs, which can't be told apart
    assert abs(below - kinds.count(0)) <= max(map(signs.count, set(signs)))
    again = quality.train(docs.repartition(7, "text"), labels.repartition(5))
    assert (again.weights.tolist(), again.threshold) == (model.weights.tolist(), model.threshold)


def test_empty_tables(spark, tmp_path):
    docs, vectors = documents(spark, []), spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    token_store.write_token_store(docs, str(tmp_path / "store"), WORD_TOKENIZER)
    for result in (sharding.shard_by_size(docs, 24), line_dedup.repeated_lines(docs), line_dedup.remove_repeated_lines(docs),
                   vector_dedup.near_vectors(vectors), token_store.read_token_store(spark, str(tmp_path / "store")),
                   simhash.group_documents(docs), simhash.keep_first(docs), packing.pack_documents(docs, BYTE_TOKENIZER),
                   word_table.round_trip(docs, WORD_TOKENIZER), vector_search.top_k(vectors, F.lit(True)),
                   toxicity.score_toxicity(docs, toxicity.train(docs, labels)),
                   quality.score_quality(docs, quality.train(docs, labels))):
        assert result.count() == 0


@pytest.mark.parametrize("path, keeps_spaces", [(WORD_TOKENIZER, False), (BYTE_TOKENIZER, True)])
def test_word_encoder_gives_the_ids_of_whole_texts(path, keeps_spaces):
    parts = ["a", "B", "é", "É", "ß", "Σ", "İ", "中", "😀", "́", "'s", "'ll", "1", "23", "the", "Word", "<|endoftext|>",
             ".", "!?", ",", ":", "-", "_", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x00", "\x85", " "]
    draw = random.Random(7)
    texts = ["".join(draw.choices(parts, k=draw.randrange(16))) for _ in range(5_000)]
    ids, lengths = WordEncoder(path, keeps_spaces)(pa.array([*texts, None]))
    found = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert found == [load_tokenizer(path).encode(t, add_special_tokens=False).ids for t in texts] + [[]]
