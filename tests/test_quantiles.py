"""Exact quantiles from the distributed rank table against numpy."""

import numpy as np

from terrapanel.operators.stats import quantile_table


def test_quantile_table_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("a", "b", None):
        vals = list(rng.normal(size=40).round(1)) + [2.5] * 15 + [None, float(-1e9)]
        rows += [(g, None if v is None else float(v)) for v in vals]
    rows += [("single", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p01": 0.01, "p25": 0.25, "med": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in quantile_table(df, "v", probs, ["g"]).collect()}
    assert set(got) == {"a", "b", None, "single"}
    for g, row in got.items():
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for name, q in probs.items():
            assert np.isclose(row[name], np.quantile(vals, q), rtol=1e-12, atol=1e-9), (g, name)


def test_quantile_table_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 3, 9]], "v double")
    row = quantile_table(df, "v", {"med": 0.5, "p90": 0.9}).collect()[0]
    assert row["med"] == 3.0
    assert np.isclose(row["p90"], np.quantile([5, 1, 3, 3, 9], 0.9))


def test_ranks_when_the_key_repeats_a_group_column(spark):
    from terrapanel.operators.ranking import with_ranks

    df = spark.createDataFrame([(1, "a", 0.2), (2, "a", 0.9), (3, "b", 0.5), (4, "b", 0.5)], "id int, g string, p double")
    got = {r["id"]: r["r"] for r in with_ranks(df, ["id", "g"], {"p": "r"}, kind="asc_average", by=["g"]).collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 1.5, 4: 1.5}


def test_small_values_spread_over_many_rank_buckets(spark):
    from pyspark.sql import functions as F

    from terrapanel.operators.ranking import value_bucket

    values = spark.range(10_000).select((F.col("id") / 1e6).alias("v"))
    sizes = [r["count"] for r in values.groupBy(value_bucket(F.col("v")).alias("b")).count().collect()]
    assert len(sizes) > 1000 and max(sizes) <= 25
    ordered = [r["b"] for r in spark.range(-500, 500).select((F.col("id") / 7).alias("v")).select("v", value_bucket(F.col("v")).alias("b")).orderBy("v").collect()]
    assert ordered == sorted(ordered)
