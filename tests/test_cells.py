"""Nearest rows against a plain search, over tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrapanel.models import cells
from terrapanel.models.cells import meet, nearest_rows
from terrapanel.operators.clean import standardize
from terrapanel.plans import peers
from terrapanel.plans.parents import nearest_by_value


def plain(points, k):
    out = {}
    for own, a in points.items():
        near = sorted((float(np.sqrt(((a - b) ** 2).sum())), other) for other, b in points.items() if other != own)
        out[own] = [other for _, other in near[:k]]
    return out


@pytest.mark.parametrize("cell_rows", [5000, 40])
def test_equals_a_plain_search(spark, cell_rows):
    rng = np.random.default_rng(3)
    points = {f"k{i:04d}": rng.integers(0, 6, 3).astype(float) if i % 2 else rng.normal(size=3) * 3 for i in range(600)}
    points |= {f"hot{i:03d}": np.array([1.0, 1.0, 1.0]) for i in range(200)}
    table = spark.createDataFrame([(key, *map(float, p), None) for key, p in points.items()] + [("odd", 1.0, None, 2.0, None)], "name string, x double, y double, z double, key string")
    got = {}
    for r in nearest_rows(table.repartition(4), "name", ["x", "y", "z"], 4, cell_rows).orderBy("name", "position").collect():
        got.setdefault(r["name"], []).append(r.peer)
    assert got == plain(points, 4)


def test_few_rows(spark):
    table = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 5.0), ("d", None)], "name string, v double")
    assert sorted((r["name"], r.peer, r.distance) for r in nearest_rows(table, "name", ["v"], 1).collect()) == [("a", "b", 0.0), ("b", "a", 0.0), ("c", "a", 4.0)]
    assert nearest_rows(table.limit(0), "name", ["v"], 3).count() == 0
    assert nearest_rows(table.limit(1), "name", ["v"], 3).count() == 0


def test_nearest_by_value_over_many_ranges(spark):
    rng = np.random.default_rng(9)
    values = {f"p{i:04d}": float(v) for i, v in enumerate(np.round(rng.lognormal(2, 2, 900), 1))}
    table = spark.createDataFrame(list(values.items()), "name string, gdp double").repartition(5)
    got = {}
    for r in nearest_by_value(table, "name", "gdp", 3, cell_rows=50).collect():
        assert r.gdp == values[r["name"]] and r.peer_value == values[r.peer] and r.abs_diff == abs(r.gdp - r.peer_value)
        got.setdefault(r["name"], []).append((r.abs_diff, r.peer, r.closest))
    for name, found in got.items():
        want = sorted((abs(values[name] - v), other) for other, v in values.items() if other != name)[:3]
        assert [f[:2] for f in sorted(found)] == want and [f[2] for f in sorted(found)] == [True, False, False]


def test_other_cells_return_only_rows_within_reach(spark, monkeypatch):
    """Each query has all its matches in its own cell, so the other cells add nothing but what is as near."""
    returned = []

    def counted(*args):
        returned.append(meet(*args).localCheckpoint())
        return returned[-1]

    monkeypatch.setattr(cells, "meet", counted)
    rng = np.random.default_rng(5)
    points = {f"k{i:04d}": rng.normal(size=2) + 9 * (i % 8) for i in range(800)}
    table = spark.createDataFrame([(key, *map(float, p)) for key, p in points.items()], "name string, x double, y double")
    got = {}
    for r in nearest_rows(table, "name", ["x", "y"], 4, 50).orderBy("name", "position").collect():
        got.setdefault(r["name"], []).append(r.peer)
    assert got == plain(points, 4)
    own, further = returned
    reach = own.groupBy("key").agg(F.max("distance").alias("reach"))
    assert own.count() == 800 * 5 and further.join(reach, "key").where("distance > reach").count() == 0


def test_rounding_does_not_change_who_is_near(spark):
    # Far from the origin the squared lengths are large beside the distances; one row lies at infinity.
    rng = np.random.default_rng(7)
    points = {f"k{i:03d}": 1e7 + rng.integers(0, 40, 2) / 8 for i in range(300)}
    table = spark.createDataFrame([(key, *map(float, p)) for key, p in points.items()] + [("zz", float("inf"), 1.0)], "name string, x double, y double")
    got = {}
    for r in nearest_rows(table, "name", ["x", "y"], 3, 40).where("name != 'zz'").orderBy("name", "position").collect():
        got.setdefault(r["name"], []).append(r.peer)
    assert got == plain(points, 3)


def test_benchmark_joins_areas_and_industries_once(spark, monkeypatch):
    """Standardizing reads its rows twice, so they must be there already and not be joined anew."""
    plans = []

    def seen(df, columns):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return standardize(df, columns)

    monkeypatch.setattr(peers, "standardize", seen)
    conditions = [f"id * {i + 2} % 7 AS {group}" for i, group in enumerate(peers.GROUP_FEATURES)]
    areas = spark.range(12).selectExpr("CAST(id AS string) AS area_key", "CAST(id AS double) AS mobility", "id % 5 AS start_index", "id AS log_baseline_population")
    composition = spark.range(12).selectExpr("CAST(id AS string) AS area_key", "2001 AS year", *conditions)
    assert [r.peers for r in peers.peer_benchmark(areas, composition, 3).collect()] == [3] * 12
    assert len(plans) == 1 and "Join" not in plans[0]
