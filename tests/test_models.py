"""Invariants of the model jobs on small inputs built here."""

from itertools import combinations
from math import factorial

import numpy as np
from pyspark.sql import functions as F

from terrapanel.models import clustering, logistic, mixtures, trees


def _planted(spark, n_per=30, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [8, 8], [0, 9]], dtype=float)
    rows = []
    for c, mu in enumerate(centres):
        for i in range(n_per):
            x = mu + rng.normal(size=2) * 0.5
            rows.append((f"{c}-{i}", c, float(x[0]), float(x[1])))
    return spark.createDataFrame(rows, "key string, truth int, a double, b double")


def test_kmeans_recovers_planted_clusters_and_is_a_fixed_point(spark):
    df = _planted(spark)
    cents, sse, _ = clustering.kmeans_multi_start(df, "key", ["a", "b"], 3, starts=5, seed=3)
    out = clustering.assign(df, ["a", "b"], cents).toPandas()
    # Each planted group maps to exactly one cluster.
    assert out.groupby("truth")["cluster"].nunique().max() == 1 and out["cluster"].nunique() == 3
    x = out[["a", "b"]].to_numpy()
    for c in range(3):
        assert np.allclose(x[out["cluster"] == c].mean(axis=0), cents[c], atol=1e-9)
    d = np.sqrt(((x[:, None, :] - cents[None]) ** 2).sum(axis=2))
    assert np.all(d[np.arange(len(x)), out["cluster"]] <= d.min(axis=1) + 1e-9)


def test_silhouette_matches_brute_force(spark):
    df = _planted(spark, n_per=12)
    got = clustering.silhouette(df, "key", ["a", "b"], "truth", block_rows=7).collect()[0]
    p = df.toPandas()
    x, lab = p[["a", "b"]].to_numpy(), p["truth"].to_numpy()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        same = (lab == lab[i]) & (np.arange(len(x)) != i)
        a = d[i, same].mean()
        b = min(d[i, lab == o].mean() for o in set(lab) if o != lab[i])
        s.append((b - a) / max(a, b))
    assert got.rows == len(x) and got.labels == 3
    assert abs(got.silhouette - np.mean(s)) < 1e-9


def test_silhouettes_of_several_labellings(spark):
    df = _planted(spark, n_per=12).selectExpr("*", "0 AS same", "CAST(a > 0 AS INT) AS side", "IF(a > 0, 1, NULL) AS gap")
    got = {r.labelling: r for r in clustering.silhouettes(df, "key", ["a", "b"], ["truth", "same", "side"], block_rows=9).collect()}
    for label, row in got.items():
        alone = clustering.silhouette(df, "key", ["a", "b"], label).first()
        assert (row.rows, row.labels) == (alone.rows, alone.labels)
        assert row.silhouette is None if label == "same" else abs(row.silhouette - alone.silhouette) < 1e-12
    assert clustering.silhouette(df, "key", ["a", "b"], "gap").first().rows == df.where("gap = 1").count()
    assert tuple(clustering.silhouette(df.limit(0), "key", ["a", "b"], "truth").first()) == (0, 0, None)


def test_shap_values_sum_to_prediction_minus_base(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(str(i), float(a), float(b), float(c), float(2 * a - b + 0.3 * c * a + rng.normal() * 0.1)) for i, (a, b, c) in enumerate(rng.normal(size=(150, 3)))]
    df = spark.createDataFrame(rows, "key string, a double, b double, c double, y double")
    x = trees.assemble(df, ["a", "b", "c"])
    model = trees.boosted("y", rounds=15, depth=3, seed=1).fit(x)
    tree_list, weights = trees.load_trees(model, str(tmp_path / "m"), spark)
    shap = trees.shap_frame(df, tree_list, weights, ["a", "b", "c"], ["key"]).toPandas()
    pred = model.transform(x).select("key", "prediction").toPandas().set_index("key")["prediction"]
    total = shap[["shap_a", "shap_b", "shap_c"]].sum(axis=1) + shap["base"]
    assert np.allclose(total.to_numpy(), pred.loc[shap["key"]].to_numpy(), atol=1e-6)


def _all_feature_sets(tree, x, p):
    """Shapley values of one tree by every set of known features."""
    def expected(i, known):
        node = tree[i]
        if node["left"] < 0:
            return node["value"]
        left, right = node["left"], node["right"]
        if node["feature"] in known:
            return expected(left if x[node["feature"]] <= node["threshold"] else right, known)
        a, b = tree[left]["cover"], tree[right]["cover"]
        return (a * expected(left, known) + b * expected(right, known)) / (a + b)

    phi = np.zeros(p)
    for j in range(p):
        for size in range(p):
            for known in combinations([i for i in range(p) if i != j], size):
                phi[j] += factorial(size) * factorial(p - size - 1) / factorial(p) * (expected(0, {*known, j}) - expected(0, set(known)))
    return phi, expected(0, set())


def _grow(rng, p, depth):
    """A random tree; features repeat along its ways."""
    tree = {}

    def add(cover, left_over):
        i = len(tree)
        tree[i] = {"value": float(rng.normal()), "cover": cover, "left": -1, "right": -1, "feature": 0, "threshold": 0.0}
        if left_over and cover > 1 and rng.random() < 0.9:
            a = float(rng.integers(1, cover))
            tree[i] |= {"feature": int(rng.integers(p)), "threshold": float(rng.normal() * 0.7)}
            tree[i]["left"] = add(a, left_over - 1)
            tree[i]["right"] = add(cover - a, left_over - 1)
        return i

    add(200.0, depth)
    return tree


def test_shap_values_equal_all_feature_sets():
    rng = np.random.default_rng(12)
    grown, x = [_grow(rng, 6, 7) for _ in range(6)], rng.normal(size=(5, 6))
    phi, base = trees.shap_values(grown, [0.5] * 6, x, 6)
    want = [[_all_feature_sets(t, row, 6) for t in grown] for row in x]
    assert np.allclose(phi, [0.5 * sum(w for w, _ in row) for row in want]) and np.isclose(base, 0.5 * sum(b for _, b in want[0]))
    many = [_grow(rng, 27, 12) for _ in range(20)]
    phi, base = trees.shap_values(many, [1.0] * 20, rng.normal(size=(300, 27)), 27)
    assert phi.shape == (300, 27) and np.isfinite(phi).all()


def test_mixture_likelihood_never_falls(spark):
    df = _planted(spark, n_per=20)
    starts = [np.array([[1.0, 1.0], [7.0, 7.0], [1.0, 8.0]]), np.array([[0.0, 1.0], [0.0, 0.0], [1.0, 0.0]])]
    for kind in ("full", "diag", "tied", "spherical"):
        fits = mixtures.fit_mixtures(df, ["a", "b"], [mixtures.first_guess(kind, m) for m in starts], tol=1e-9)
        assert len(fits) == 2 and fits[0].history[-1] >= fits[1].history[-1]
        assert all(b >= a - 1e-6 for fit in fits for a, b in zip(fit.history, fit.history[1:])), kind


def test_mixture_recovers_planted_groups(spark):
    df = _planted(spark, n_per=40)
    best = mixtures.best_mixture(df, "key", ["a", "b"], 3, "tied")
    got = mixtures.label_rows(df, ["a", "b"], best).toPandas()
    assert got.groupby("truth")["component"].nunique().max() == 1 and got["component"].nunique() == 3 and got["probability"].min() > 0.99
    x = got[["a", "b"]].to_numpy()
    within = sum(np.cov(x[got["truth"] == c].T, bias=True) for c in range(3)) / 3
    assert np.allclose(best.covs, within, atol=1e-3) and np.allclose(best.weights, 1 / 3, atol=1e-3)
    again = mixtures.best_mixture(df.repartition(5), "key", ["a", "b"], 3, "tied")
    assert np.isclose(again.history[-1], best.history[-1])
    assert mixtures.best_mixture(df.limit(0), "key", ["a", "b"], 3, "tied") is None
    assert mixtures.best_mixture(df.limit(1), "key", ["a", "b"], 3, "tied") is not None


def test_mixture_forms_share_their_passes(spark, monkeypatch):
    df, kinds, passes, summed = _planted(spark, n_per=20), ["full", "diag", "tied", "spherical"], [], mixtures.summed
    monkeypatch.setattr(mixtures, "summed", lambda partials: passes.append(1) or summed(partials))
    alone = [mixtures.best_mixture(df, "key", ["a", "b"], 3, kind, starts=10) for kind in kinds]
    apart = len(passes)
    together = mixtures.best_mixtures(df, "key", ["a", "b"], 3, kinds, starts=10)
    assert len(passes) - apart == max(len(m.history) for m in together) < apart
    assert [m.kind for m in together] == kinds
    assert all(np.isclose(a.history[-1], b.history[-1]) and np.allclose(a.means, b.means) for a, b in zip(alone, together))


def test_l1_logistic_extremes(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 2))
    y = (rng.uniform(size=300) < 1 / (1 + np.exp(-(1.5 * x[:, 0] - x[:, 1])))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, label double")
    ones = lambda pdf: np.ones((len(pdf), 1))
    zero = logistic.fit_replicates(df, ["a", "b"], "label", ones, np.array([1e6]))[0]
    assert np.allclose(zero[1:], 0.0)
    free = logistic.fit_replicates(df, ["a", "b"], "label", ones, np.array([0.0]))[0]
    X = np.hstack([np.ones((300, 1)), x])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        beta += np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    assert np.allclose(free, beta, atol=1e-5)


def test_hashed_split_is_stable(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("key"))
    a = sorted(r.key for r in trees.hashed_split(df, "key")[1].collect())
    b = sorted(r.key for r in trees.hashed_split(df.repartition(5), "key")[1].collect())
    assert a == b and 20 < len(a) < 80


def test_sparse_logistic_end_to_end_on_built_features(spark):
    from terrapanel.plans.classification import LOGISTIC_FEATURES, sparse_logistic

    rng = np.random.default_rng(11)
    n = 240
    x = rng.normal(size=(n, len(LOGISTIC_FEATURES)))
    mobility = 3.0 * x[:, 0] - 2.0 * x[:, 2] + rng.normal(size=n)
    rows = [(f"k{i:04d}", float(m), *[float(v) for v in xi]) for i, (m, xi) in enumerate(zip(mobility, x))]
    schema = "area_key string, mobility double, " + ", ".join(f"{c} double" for c in LOGISTIC_FEATURES)
    out = {r["feature"]: r for r in sparse_logistic(spark, spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {"intercept", *LOGISTIC_FEATURES}
    first = out[LOGISTIC_FEATURES[0]]
    assert first["coefficient"] > 0 and out[LOGISTIC_FEATURES[2]]["coefficient"] < 0
    assert np.isclose(first["odds_ratio"], np.exp(first["coefficient"]))
    assert first["n"] == n and first["auc"] > 0.85 and first["cv_auc"] > 0.8
    assert 0.01 <= first["c"] <= 100


class _Linear:
    """Predicts 3a + b, whatever the fit."""

    def transform(self, df):
        return df.withColumn("prediction", 3 * F.col("a") + F.col("b"))


def test_shuffled_values_keep_the_column_and_rank_the_planted_feature_first(spark):
    rng = np.random.default_rng(4)
    rows = [(f"k{i}", float(a), float(b), float(c), float(3 * a + b)) for i, (a, b, c) in enumerate(rng.normal(size=(300, 3)))]
    df = spark.createDataFrame(rows, "key string, a double, b double, c double, y double").repartition(5)
    numbers = sorted(r["_row"] for r in trees.numbered_rows(df, "key", 1).collect())
    assert numbers == list(range(300))
    for n in (1, 2, 12, 300):
        for a, b in trees.one_to_one_maps(n, 5, "s"):
            assert sorted((a * i + b) % n for i in range(n)) == list(range(n))
    x = np.array([r[1:4] for r in rows])
    for measure in ("mae", "r2"):
        got = {r["feature"]: r for r in trees.permutation_importance(_Linear(), df, "key", ["a", "b", "c"], "y", 10, 1, measure).collect()}
        assert got["a"]["importance"] > got["b"]["importance"] > 0 and abs(got["c"]["importance"]) < 1e-9
    # The mean squared difference of two independent draws is twice the variance.
    expected = 2 * 9 * x[:, 0].var() / np.var([r[4] for r in rows])
    assert abs(got["a"]["importance"] / expected - 1) < 0.15
    assert trees.permutation_importance(_Linear(), df.limit(0), "key", ["a", "b"], "y", 2, 1).count() == 0
