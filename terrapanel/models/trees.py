"""Tree ensembles with MLlib, and their evaluation and explanation as Spark jobs.

Splits use a seeded hash of the row key, so a row lands on the same side on
every run and every executor. Out-of-bag scores come from ensembles fitted on
hashed Poisson bags; permutation importance moves values between numbered rows
by an equi-join and scores all variants by one ``transform``; SHAP values are computed
inside the tasks from the fitted trees, which are small.
"""

from __future__ import annotations

import math
import os
import random

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from terrapanel.session import materialize

MASK = 2**53


def unit_hash(key: Column | str, seed: int, salt: str = "") -> Column:
    """A uniform number in [0, 1) from a seeded hash of the key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k, F.lit(seed), F.lit(salt)), F.lit(MASK)).cast("double") / float(MASK)


def hashed_split(df: DataFrame, key: str, test: float = 0.25, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    u = unit_hash(key, seed, "split")
    return df.where(u >= test), df.where(u < test)


def hashed_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    return df.withColumn(out, F.floor(unit_hash(key, seed, "fold") * k).cast("int"))


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def forest(label: str, trees: int = 600, min_leaf: int = 8, subset: str = "all", depth: int = 12, seed: int = 42,
           weight: str | None = None, bootstrap: bool = True) -> RandomForestRegressor:
    rf = RandomForestRegressor(
        labelCol=label, featuresCol="features", numTrees=trees, minInstancesPerNode=min_leaf,
        featureSubsetStrategy=subset, maxDepth=depth, maxBins=32, seed=seed, bootstrap=bootstrap,
    )
    if weight:
        rf.setWeightCol(weight)
    return rf


def boosted(label: str, rounds: int = 600, depth: int = 4, rate: float = 0.04, rows: float = 0.85, cols: str = "0.85", seed: int = 42) -> GBTRegressor:
    return GBTRegressor(
        labelCol=label, featuresCol="features", maxIter=rounds, maxDepth=depth, stepSize=rate,
        subsamplingRate=rows, featureSubsetStrategy=cols, seed=seed, maxBins=32,
    )


def regression_metrics(df: DataFrame, y: str, pred: str, weight: str | None = None) -> dict:
    """R^2 and MAE (weighted when ``weight`` is given) in one aggregate."""
    w = F.col(weight) if weight else F.lit(1.0)
    r = df.agg(
        F.sum(w).alias("sw"), F.sum(w * F.col(y)).alias("sy"), F.sum(w * F.col(y) ** 2).alias("syy"),
        F.sum(w * (F.col(y) - F.col(pred)) ** 2).alias("sse"), F.sum(w * F.abs(F.col(y) - F.col(pred))).alias("sae"),
    ).collect()[0]
    if not r["sw"]:
        return {"r2": None, "mae": None}
    sst = r["syy"] - r["sy"] ** 2 / r["sw"]
    return {"r2": (1 - r["sse"] / sst) if sst > 0 else None, "mae": r["sae"] / r["sw"]}


def numbered_rows(df: DataFrame, key: str, seed: int, out: str = "_row") -> DataFrame:
    """``df``, written once in the order of a seeded hash of its key, with numbers from 0 in column ``out``."""
    placed = materialize(df.orderBy(F.xxhash64(key, F.lit(seed)), key).withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    # One row per partition: running totals over these rows are cheap.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit(2**33 - 1))
    return placed.join(F.broadcast(before), "_part").withColumn(out, number).drop("_part", "_place", "_before")


def one_to_one_maps(n: int, count: int, seed: str) -> list[tuple[int, int]]:
    """Pairs (a, b) for which ``i -> (a * i + b) % n`` rearranges the numbers below ``n``, within 64 bits."""
    rng = random.Random(seed)
    most = max(1, min(n - 1, 2**62 // n))
    maps = []
    while len(maps) < count:
        a = rng.randint(1, most)
        if math.gcd(a, n) == 1:
            maps.append((a, rng.randrange(n)))
    return maps


def permutation_importance(model, df: DataFrame, key: str, cols: list[str], label: str, repeats: int = 20, seed: int = 42, measure: str = "mae") -> DataFrame:
    """Mean and population sd of how much worse the model gets when one column is shuffled.

    ``measure`` is ``mae`` (increase of the mean absolute error) or ``r2`` (loss
    of R-squared; null if the label is constant). Rows are numbered once; each
    value then goes to another row by a seeded one-to-one map of the numbers, so
    a shuffle is an equi-join on row numbers. No rows give no features.
    """
    rows = materialize(numbered_rows(df.select(key, label, *cols), key, seed))
    n = rows.count()
    given = []
    for c in cols:
        maps = [F.struct(F.lit(r).alias("rep"), F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for r, (a, b) in enumerate(one_to_one_maps(max(n, 1), repeats, f"{seed} {c}"))]
        given.append(F.struct(F.lit(c).alias("_feature"), F.col(c).cast("double").alias("_value"), F.array(*maps).alias("_maps")))
    values = rows.select("_row", F.inline(F.array(*given))).select("_row", "_feature", "_value", F.explode("_maps").alias("_map"))
    target = (F.col("_row") * F.col("_map.a") + F.col("_map.b")) % F.lit(max(n, 1))
    mixed = rows.join(values.select(target.alias("_row"), "_feature", F.col("_map.rep").alias("_rep"), "_value"), "_row")
    for c in cols:
        mixed = mixed.withColumn(c, F.when(F.col("_feature") == c, F.col("_value")).otherwise(F.col(c)))

    miss = F.col(label) - F.col("prediction")
    error = {"mae": F.avg(F.abs(miss)), "r2": F.try_divide(F.avg(miss * miss), F.var_pop(label))}[measure]
    whole = model.transform(assemble(rows, cols)).agg(error.alias("_whole"))
    worse = model.transform(assemble(mixed, cols)).groupBy("_feature", "_rep").agg(error.alias("_error")).crossJoin(F.broadcast(whole))
    increase = F.col("_error") - F.col("_whole")
    return worse.groupBy(F.col("_feature").alias("feature")).agg(F.avg(increase).alias("importance"), F.stddev_pop(increase).alias("importance_sd"))


# ---------------------------------------------------------------- SHAP

def load_trees(model, path: str, spark) -> tuple[list[dict], list[float]]:
    """Nodes of every tree of a fitted ensemble, read back from its saved form."""
    model.write().overwrite().save(path)
    rows = spark.read.parquet(os.path.join(path, "data")).select("treeID", "nodeData.*").collect()
    trees: dict[int, dict] = {}
    for r in rows:
        t = trees.setdefault(r["treeID"], {})
        t[r["id"]] = {
            "value": r["prediction"], "cover": r["impurityStats"][0] if r["impurityStats"] else float(r["rawCount"]),
            "left": r["leftChild"], "right": r["rightChild"], "feature": r["split"]["featureIndex"],
            "threshold": (r["split"]["leftCategoriesOrThreshold"] or [None])[0],
        }
    weights = list(model.treeWeights)
    return [trees[i] for i in sorted(trees)], weights


def leaf_paths(tree: dict) -> list[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Each leaf's value, and for each feature on its way the share of rows that go on there and the range of values that do."""
    found, open_nodes = [], [(0, {})]
    while open_nodes:
        i, way = open_nodes.pop()
        node = tree[i]
        if node["left"] < 0:
            found.append((node["value"], way))
            continue
        covers = [tree[node[side]]["cover"] for side in ("left", "right")]
        share, low, high = way.get(node["feature"], (1.0, -math.inf, math.inf))
        for side, cover, bounds in zip(("left", "right"), covers, ((low, min(high, node["threshold"])), (max(low, node["threshold"]), high))):
            open_nodes.append((node[side], way | {node["feature"]: (share * cover / sum(covers), *bounds)}))
    return found


def shap_values(trees: list[dict], weights: list[float], x: np.ndarray, p: int) -> tuple[np.ndarray, float]:
    """Exact Shapley values of the ensemble's path-dependent expectation.

    Returns (rows x p attributions, base value); each row's attributions sum to
    its prediction minus the base. Given a set of known features, a leaf counts by a
    product with one factor for each feature on its way: 0 or 1 if it is known, else
    the share of rows that go on. The mean over all orders of learning the features is
    then the integral of a polynomial, which a few points give exactly. So the work
    grows with the leaves and their depth, not with the number of feature sets.
    """
    phi, base = np.zeros((len(x), p)), 0.0
    for tree, weight in zip(trees, weights):
        for value, way in leaf_paths(tree):
            share = np.array([s for s, *_ in way.values()])
            base += weight * value * share.prod()
            if not way:
                continue
            features = list(way)
            goes_on = np.stack([(x[:, f] > low) & (x[:, f] <= high) for f, (_, low, high) in way.items()], axis=1).astype(float)
            at, steps = np.polynomial.legendre.leggauss((len(way) + 1) // 2)
            known = ((at + 1) / 2)[:, None, None]
            factors = share * (1 - known) + goes_on * known
            others = factors.prod(axis=2, keepdims=True) / factors
            phi[:, features] += weight * value * (goes_on - share) * (steps[:, None, None] / 2 * others).sum(axis=0)
    return phi, float(base)


def shap_frame(df: DataFrame, trees, weights, cols: list[str], keys: list[str]) -> DataFrame:
    """Per row: one attribution column per feature plus ``base`` and ``prediction``, computed in tasks."""
    p = len(cols)
    fields = [f for f in df.schema.fields if f.name in keys]
    schema = StructType(fields + [StructField(f"shap_{c}", DoubleType()) for c in cols]
                        + [StructField("base", DoubleType()), StructField("prediction", DoubleType())])

    def fn(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            phi, base = shap_values(trees, weights, x, p) if len(x) else (np.zeros((0, p)), 0.0)
            out = pdf[keys].copy()
            for j, c in enumerate(cols):
                out[f"shap_{c}"] = phi[:, j] if len(x) else []
            out["base"] = base
            out["prediction"] = base + phi.sum(axis=1) if len(x) else []
            yield out

    return df.select(*keys, *cols).mapInPandas(fn, schema)
