import random
import time

import pytest
from pyspark.sql import functions as F

from terrapanel.llm.toxicity import WORD_COST, held_out, labelled_documents, learn_from_tables, log_odds, segments, toxicity


def test_segments_are_the_maximal_ones():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randrange(1, 14)
        scores = [rng.choice([0, 0, 0, 0.04, 0.06, 0.2, 1.0]) for _ in range(n)]
        worth = [s or -WORD_COST for s in scores]

        def best(a, b):
            """The highest-scoring part of a range, the first and shortest of equals, then the same on both sides of it."""
            parts = [(round(sum(worth[i:j]), 9), -i, i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not parts or max(parts)[0] <= 0:
                return []
            *_, i, j = max(parts, key=lambda p: (p[0], p[2], p[1]))
            return [*best(a, i), (i, j), *best(j, b)]

        found = segments([(i, s) for i, s in enumerate(scores) if s], WORD_COST)
        assert sum(s for *_, s in found) == pytest.approx(sum(sum(worth[i:j]) for i, j in best(0, n)))
        assert all(s == pytest.approx(sum(worth[a:b])) for a, b, s in found)


def test_segments_lie_where_a_plain_search_finds_them():
    rng = random.Random(3)

    def parts(worth, a, b):
        """The highest-scoring part of a range, then the same on both sides of it."""
        most = max(((sum(worth[i:j]), i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
        return [] if most[0] <= 0 else [*parts(worth, a, most[1]), most[1:], *parts(worth, most[2], b)]

    for _ in range(300):
        # Numbers without ties between the sums of different parts.
        scores = [(i, rng.uniform(0.01, 0.3)) for i in range(rng.randrange(1, 30)) if rng.random() < 0.4]
        worth = [-WORD_COST] * 30
        for i, score in scores:
            worth[i] = score
        assert [(a, b) for a, b, _ in segments(scores, WORD_COST)] == parts(worth, 0, 30)


def test_segments_take_linear_time():
    began = time.perf_counter()
    falling = [(0, 10.0), *((3 * i, 0.04) for i in range(1, 100_000))]
    rising = [(2 * i, 0.051 + i * 1e-9) for i in range(100_000)]
    assert len(segments(falling, WORD_COST)) == 100_000 and segments(rising, WORD_COST)
    assert time.perf_counter() - began < 3


def test_unseen_forms_score_as_their_beginning():
    counts = {"": (1000, 100), "b": (300, 61), "ba": (200, 57), "bad": (160, 56), "badl": (100, 1), "c": (300, 20)}
    scores = log_odds(counts)
    assert scores["bad"] > 1 and scores["badl"] == 0 and "c" not in scores
    # Of two long words with the same beginning, one may continue the other and occur more often.
    long = log_odds({"": (1000, 100), "abcdefghij": (60, 50), "abcdefghijkl": (20, 10), "abcdefghijklm": (30, 30), "abcdefghijklmn": (10, 10)})
    assert long["abcdefghij"] > 1 and long["abcdefghijklm"] > long["abcdefghij"]
    assert log_odds({}) == {} and log_odds({"": (9, 0)}) == {}


def test_learns_from_labels_and_handles_odd_rows(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 7))) for _ in range(300)]
    docs, labels = [], []
    for i in range(1500):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 80))]
        if toxic := i % 8 == 0:
            for _ in range(2):
                text[rng.randrange(len(text))] = rng.choice(["vile", "Vilest,", "zonk!"])
        docs.append((i, " ".join(text), 0.0))
        labels.append((i, int(toxic), "x"))
    docs += [(9000, None, 0.0), (9001, "", 0.0), (9002, "word " * 50_000, 0.0), (None, "x", 0.0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score double")
    marks = spark.createDataFrame([*labels, (9000, None, "x"), (None, 1, "x"), (1, 0, "x")], "doc_id long, toxic int, text string")
    model = learn_from_tables(table, marks)
    scored = {r.doc_id: r for r in table.select("doc_id", held_out("doc_id").alias("held"), toxicity("text", model).alias("p")).collect()}
    assert len(scored) == len(docs) and all(0 <= r.p <= 1 for r in scored.values())
    held = [(scored[i].p >= 0.5) == bool(t) for i, t, _ in labels if scored[i].held]
    assert len(held) > 200 and sum(held) / len(held) > 0.97
    assert max(scored[i].p for i in (9000, 9001, 9002)) < 0.5
    empty = learn_from_tables(table, marks.limit(0))
    assert table.select(toxicity("text", empty).alias("p")).filter(F.col("p").between(0, 1)).count() == len(docs)
    assert labelled_documents(table, marks, most=300).count() < 450
