import random

import numpy as np

from terrapanel.llm.near_duplicates import components, near_duplicates, signatures


def brute(docs, similarity=0.8):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text in docs]
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    first = {}
    for (doc_id, _), x in zip(docs, label):
        first[x] = min(doc_id, first.get(x, doc_id))
    return {doc_id: first[x] for (doc_id, _), x in zip(docs, label)}


def copies(rng, n, words, edits):
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    out = [" ".join(base)]
    for _ in range(n - 1):
        own = list(base)
        for _ in range(edits):
            own[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(own))
    return out


def test_classes_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [*copies(rng, 60, 200, 3), *copies(rng, 10, 150, 1), *copies(rng, 2, 400, 2), *(" ".join(f"u{rng.randrange(999)}" for _ in range(60)) for _ in range(40))]
    texts += [None, None, "", " \n", "one two", "One  two", "one", "same five words are here", "same five words are here", "line " * 3000, "line " * 2000]
    for _ in range(12):
        body, line = (" ".join(f"r{rng.randrange(10**6)}" for _ in range(n)) for n in (500, 20))
        texts += [f"{body} {line}", f"{body}{f' {line}' * 50}"]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, class_id int").repartition(4)
    want = brute(docs)
    for block in (512, 8):
        got = {r.doc_id: r.class_id for r in near_duplicates(table, block=block).collect()}
        assert got == want
    assert near_duplicates(table.limit(0)).count() == 0


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(0)
    shared, size = rng.integers(0, 2**63, 600).astype(np.uint64), 4000
    weights = rng.integers(1, 5, 600).astype(float)
    other = weights.copy()
    other[:200] *= 3
    both = signatures(2, np.repeat([0, 1], 600), np.tile(shared, 2), np.concatenate([weights, other]), size)
    exact = sum(1 / np.maximum(weights / x, other / y).sum() for x, y in zip(weights, other))
    assert abs((both[0] == both[1]).mean() - exact) < 0.03


def test_components_of_a_long_path(spark):
    links = spark.range(0, 298).selectExpr("id * 7 % 299 AS a", "(id + 1) * 7 % 299 AS b").union(spark.createDataFrame([(1000, 1001), (1001, 1001)], "a long, b long"))
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(299)}, 1000: 1000, 1001: 1000}
