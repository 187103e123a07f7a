import numpy as np

from terrapanel.llm.exact_search import best_in_block, finite_vectors, top_products


def brute(vectors, k):
    out = []
    for q, a in vectors:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q and len(b) == len(a))
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 4, 6) / 4).tolist()) for i in range(300)]
    rows += [(300, [0.0] * 6), (301, [0.5] * 6), (302, [0.5] * 6), (303, [1.0, 2.0]), (304, [2.0, -1.0]), (305, [3.0])]
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, values string")
    vectors = finite_vectors(table, "embedding", 256)
    want = brute([(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows], 5)
    for block in (1000, 70):
        assert sorted(map(tuple, top_products(vectors, vectors, 5, block, 90).collect())) == want
    assert top_products(vectors.limit(0), vectors).count() == 0


def test_repeated_queries_get_all_their_matches(spark):
    rows = [(i, [i, 1]) for i in range(9)]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>")
    asked = vectors.unionByName(vectors.filter("vec_id < 3"))
    assert sorted(map(tuple, top_products(asked, vectors, 5).collect())) == brute(rows, 5)


def test_large_values_stay_exact(spark):
    rows = [(0, [2**30 + 1, 1]), (1, [2**30 + 1, 2]), (2, [2**30 + 1, 3])]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>")
    assert sorted(map(tuple, top_products(vectors, vectors, 5).collect())) == brute(rows, 5)


def test_lists_are_not_read_on_when_few_vectors_are_left():
    class Lists(np.ndarray):
        read = 0

        def __getitem__(self, places):
            found = np.asarray(self)[places]
            Lists.read += found.size
            return found

    rng = np.random.default_rng(5)
    vectors, ids = rng.integers(-200, 200, (3000, 48)).astype(float), rng.permutation(3000)
    for row in range(5):
        got = best_in_block(vectors, np.argsort(vectors, axis=0).view(Lists), vectors[row], ids, ids[row], 5)
        scores = vectors @ vectors[row]
        want = sorted((r for r in range(3000) if r != row), key=lambda r: (-scores[r], ids[r]))[:5]
        assert got[0].tolist() == want and got[1].tolist() == scores[want].tolist()
    assert Lists.read < 5 * vectors.size / 4
