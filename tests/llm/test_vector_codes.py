"""Vector codes against plain arithmetic on made-up vectors, odd ones included."""

import numpy as np

from plateflow.llm.vector_codes import Codebook, decode, encode, train

ODD = [(None, [0.5] * 6, 3), (900, None, 3), (901, [], 3), (902, [0.1] * 5 + [None], 3), (903, [float("nan")] * 6, 3),
       (904, [float("inf")] + [0.0] * 5, 3), (905, [0.1] * 7, 3)]


def table(spark, rows):
    """Rows with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, n, 7, "x") for i, v, n in rows],
                                 "vec_id long, embedding array<double>, label int, error int, code string").repartition(3)


def nearest(entries, points):
    squares = ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


def test_nearest_entries_are_exact_near_and_far(spark):
    rng = np.random.default_rng(1)
    for count, width, spread in [(1, 3, 9), (64, 1, 4), (65, 5, 3), (256, 16, 1000)]:
        book = Codebook(rng.integers(-spread, spread, (count, width)))
        points = np.concatenate([book.entries, rng.integers(-spread, spread, (900, width)), [[50 * spread] * width]])
        for found, wanted in zip(book.nearest(points), nearest(book.entries, points)):
            assert np.array_equal(found, wanted)
    assert [len(x) for x in book.nearest(np.zeros((0, 16), np.int64))] == [0, 0]


def test_codes_match_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=6).tolist(), i % 3) for i in range(200)]
    vectors += [vectors[5], vectors[5]] + [(300 + i, vectors[7][1], None) for i in range(80)]
    docs = table(spark, vectors + ODD)
    books = train(docs, parts=4, entries=8, rounds=3, scale=100)
    usable = sorted([*vectors, ODD[0]], key=lambda r: (r[0] is None, r[0]))
    whole = np.floor(100 * np.array([v for _, v, _ in usable])).astype(int)
    parts = [slice(0, 2), slice(2, 4), slice(4, 5), slice(5, 6)]
    expected = [whole[:8, p] for p in parts]
    for _ in range(3):
        for n, p in enumerate(parts):
            at, _ = nearest(expected[n], whole[:, p])
            expected[n] = np.array([whole[at == e, p].sum(axis=0) // max(1, (at == e).sum()) if (at == e).any() else old
                                    for e, old in enumerate(expected[n])])
    assert all(np.array_equal(a, b) for a, b in zip(books.entries, expected))
    found = encode(docs, books)
    got = sorted(((r["row"]["vec_id"], bytes(r["code"]), r["error"]) for r in found.collect()), key=repr)
    coded = [nearest(e, whole[:, p]) for e, p in zip(expected, parts)]
    assert got == sorted(((r[0], bytes(int(c[0][i]) for c in coded), sum(int(c[1][i]) for c in coded))
                          for i, r in enumerate(usable)), key=repr)
    assert found.schema["row"].dataType.fieldNames() == ["vec_id", "label", "error", "code"]
    for r in decode(found, books).limit(20).collect():
        assert np.allclose(r["vector"], np.concatenate([e[c] for e, c in zip(expected, bytes(r["code"]))]) / 100)


def test_without_usable_vectors_there_are_no_codes(spark):
    for rows in ([], ODD[1:5]):
        docs = table(spark, rows)
        assert train(docs) is None
        assert encode(docs, None).columns == ["row", "code", "error"] and encode(docs, None).count() == 0
