import random

import pytest
from pyspark.sql import functions as F

from terrapanel.llm.fingerprints import containment, distinct_shingles, fingerprint, merge, resemblance, spelled


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_come_near_the_exact_values(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(3000)}" for _ in range(6000)]
    pairs = [(words[:3000], words[1000:4000]), (words[:500], words[:4000]), (words[:40], words[20:60]), (words[:9], words[50:60]), (words[:3000], words[:3000])]
    rows = [(" ".join(a), " ".join(b)) for a, b in pairs] + [("One two", "one\n two"), (None, " "), ("", "one")]
    table = fingerprint(fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    got = table.select("a", "b", resemblance("x", "y").alias("r"), containment("x", "y").alias("c"), distinct_shingles("x").alias("n"), spelled("x").alias("s"), spelled("y").alias("t")).collect()
    for row in got:
        a, b = shingles(row.a), shingles(row.b)
        exact = len(a | b) <= 128
        assert row.r == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=1e-9 if exact else 0.15)
        assert row.c == pytest.approx(len(a & b) / len(a) if a else 1.0, abs=1e-9 if exact else 0.3)
        assert row.n == pytest.approx(len(a), rel=1e-9 if len(a) < 128 else 0.3)
        assert (row.s == row.t) == (a == b)


def test_parts_merge_into_the_whole(spark):
    rows = spark.createDataFrame([("a b c d e f g", "h i j k l m", "a b c d e f g h i j k l m")], "a string, b string, c string")
    for name in "abc":
        rows = fingerprint(rows, name, f"f{name}", 4)
    row = rows.select(merge("fa", "fb", 4).alias("m"), "fc", F.size("fa").alias("n")).first()
    assert row.n == 3 and len(row.m) == 4 and set(row.fc) & set(row.m)
