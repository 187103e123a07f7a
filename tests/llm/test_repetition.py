import random

import numpy as np

from terrapanel.llm.repetition import find_runs, repetition_digests, repetitions


def brute(words):
    """All runs by the definition: for every period, the stretches that agree with themselves one period on."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(24, 3 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def stutter(rng, letters, n):
    words = []
    while len(words) < n:
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.3 and words:
            part = words[-rng.randrange(1, 40) :]
        words += part * rng.choice([1, 1, 1, 2, 3, 5, 12])
    return words[:n]


def test_equals_brute_force():
    rng = random.Random(5)
    for letters in ("a", "ab", "abcdefgh", [str(i) for i in range(200)]):
        for _ in range(25):
            texts = [stutter(rng, letters, rng.choice([0, 1, 23, 24, 60, 300])) for _ in range(rng.randrange(1, 8))]
            numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
            codes = np.array([numbers[w] for t in texts for w in t], np.int64)
            offsets = np.cumsum([0, *map(len, texts)])
            want = [(start + int(o), length, period) for o, t in zip(offsets, texts) for start, length, period in brute(t)]
            assert list(map(tuple, find_runs(codes, offsets).tolist())) == want


def test_long_texts_of_one_word_or_none_repeated():
    assert find_runs(np.zeros(300_000, np.int64), np.array([0, 300_000])).tolist() == [[0, 300_000, 1]]
    assert len(find_runs(np.arange(300_000), np.array([0, 300_000]))) == 0


def test_odd_documents(spark, odd_documents):
    got = odd_documents.select("doc_id", "text", repetitions("text").alias("r")).collect()
    assert len(got) == odd_documents.count()
    for row in got:
        words = [w for w in (row.text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
        runs = brute(words)
        assert [tuple(r) for r in row.r.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repetition_digests(odd_documents.limit(0)).count() == 0


def test_the_run_that_repeats_most_wins(spark):
    text = " ".join(["x y"] * 13 + ["z"] * 24 + list("abc") * 8)
    row = repetition_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 26, 24, 1, 24000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)
