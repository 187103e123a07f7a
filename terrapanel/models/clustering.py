"""K-means with many starts advanced together, PCA, silhouettes and Gaussian mixtures.

Each Lloyd iteration of all starts is one pass over the rows: a vectorized
``mapInPandas`` step computes, per partition, the nearest centroid of every
start and the partial sums per (start, cluster); only those sums (starts x k
rows) reach the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL = "sweep int, start int, cluster int, n long, sums array<double>, sse double"
#: So many rows are compared with all centroids, or with so many other rows, at once.
ROWS_AT_ONCE = 1024


def _nearest(x: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start (rows) and row of ``x`` (columns) the nearest centroid and the squared distance to it."""
    starts, k, p = cents.shape
    # The row's own length is the same for all centroids.
    off = ((cents ** 2).sum(axis=2).reshape(-1, 1) - 2.0 * (cents.reshape(-1, p) @ x.T)).reshape(starts, k, len(x))
    best, least = np.zeros((starts, len(x)), dtype=np.int64), off[:, 0].copy()
    for c in range(1, k):
        nearer = off[:, c] < least
        best[nearer] = c
        np.minimum(least, off[:, c], out=least)
    return best, np.maximum(least + (x ** 2).sum(axis=1), 0.0)


def _partials(cols: list[str], sweeps: list[np.ndarray]):
    def fn(batches):
        found = [np.zeros((len(cols) + 2, c.shape[0] * c.shape[1])) for c in sweeps]
        for pdf in batches:
            whole = pdf[cols].to_numpy(dtype=float)
            for a in range(0, len(whole), ROWS_AT_ONCE):
                x = whole[a : a + ROWS_AT_ONCE]
                for cents, own in zip(sweeps, found):
                    starts, k, _ = cents.shape
                    idx, d2 = _nearest(x, cents)
                    place = (idx + k * np.arange(starts)[:, None]).ravel()
                    own[0] += np.bincount(place, minlength=starts * k)
                    own[1] += np.bincount(place, d2.ravel(), starts * k)
                    for j in range(len(cols)):
                        own[2 + j] += np.bincount(place, np.tile(x[:, j], starts), starts * k)
        rows = [(i, at // c.shape[1], at % c.shape[1], int(own[0, at]), own[2:, at].tolist(), own[1, at])
                for i, (c, own) in enumerate(zip(sweeps, found)) for at in np.flatnonzero(own[0])]
        yield pd.DataFrame(rows, columns=["sweep", "start", "cluster", "n", "sums", "sse"])

    return fn


def _step(df: DataFrame, cols: list[str], sweeps: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """New centroids, squared errors and sizes for each array of starts x clusters x features, from one pass."""
    part = df.mapInPandas(_partials(cols, sweeps), _PARTIAL)
    agg = part.groupBy("sweep", "start", "cluster").agg(
        F.sum("n").alias("n"), F.sum("sse").alias("sse"),
        F.array(*[F.sum(F.col("sums")[j]) for j in range(len(cols))]).alias("sums"),
    ).collect()
    out = [(c.copy(), np.zeros(len(c)), np.zeros(c.shape[:2], dtype=np.int64)) for c in sweeps]
    for r in agg:
        (new, sse, counts), s, c = out[r["sweep"]], r["start"], r["cluster"]
        counts[s, c] = r["n"]
        new[s, c] = np.array(r["sums"]) / r["n"]
        sse[s] += r["sse"]
    return out


def initial_centroids(df: DataFrame, key: str, cols: list[str], k: int, starts: int, seed: int) -> np.ndarray:
    """For each start, k distinct rows with the smallest seeded hash of the key."""
    seeds = F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("start")
    ranked = df.select(key, *cols, seeds).withColumn("_h", F.xxhash64(F.col(key), F.col("start"), F.lit(seed)))
    from pyspark.sql import Window

    w = Window.partitionBy("start").orderBy("_h", key)
    picks = ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).collect()
    cents = np.zeros((starts, k, len(cols)))
    for r in picks:
        cents[r["start"], r["_r"] - 1] = [r[c] for c in cols]
    return cents


def kmeans_sweep(df: DataFrame, key: str, cols: list[str], ks: list[int], starts: int = 30, seed: int = 42, max_iter: int = 300) -> list[tuple[np.ndarray, float, np.ndarray]]:
    """``kmeans_multi_start`` for several numbers of clusters, all advanced by the same passes over the rows."""
    if not ks:
        return []
    first = initial_centroids(df, key, cols, max(ks), starts, seed)
    cents = [first[:, :k].copy() for k in ks]
    sse, counts = [np.zeros(starts) for _ in ks], [np.full((starts, k), -1) for k in ks]
    going = {i: np.arange(starts) for i in range(len(ks))}
    for _ in range(max_iter):
        for i, (new, errors, sizes) in zip(list(going), _step(df, cols, [cents[i][own] for i, own in going.items()])):
            own = going[i]
            settled = np.isclose(new, cents[i][own], rtol=1e-12, atol=1e-12).all(axis=(1, 2)) & (sizes == counts[i][own]).all(axis=1)
            cents[i][own], sse[i][own], counts[i][own] = new, errors, sizes
            going[i] = own[~settled]
        going = {i: own for i, own in going.items() if len(own)}
        if not going:
            break
    else:
        warnings.warn(f"{sum(map(len, going.values()))} of {starts * len(ks)} starts had not settled after {max_iter} passes", stacklevel=2)
    out = []
    for own, errors, sizes in zip(cents, sse, counts):
        # The errors refer to the assignment against the previous centroids; at a fixed point they coincide.
        full = (sizes > 0).all(axis=1)
        best = int(np.argmin(np.where(full, errors, np.inf) if full.any() else errors))
        out.append((own[best], float(errors[best]), errors))
    return out


def kmeans_multi_start(df: DataFrame, key: str, cols: list[str], k: int, starts: int = 30, seed: int = 42, max_iter: int = 300):
    """Lloyd's k-means from ``starts`` random starts; returns (centroids, sse) of the best start.

    Iterates until the assignment is stable, so the returned centroids are the
    means of their members and every row is nearest to its own centroid. A start
    that is stable takes no part in later passes.
    """
    return kmeans_sweep(df, key, cols, [k], starts, seed, max_iter)[0]


def assign(df: DataFrame, cols: list[str], centroids: np.ndarray, out: str = "cluster") -> DataFrame:
    """Nearest centroid (0-based) and the Euclidean distance to it, as column expressions."""
    d2 = [sum((F.col(c) - float(centroids[i, j])) ** 2 for j, c in enumerate(cols)) for i in range(len(centroids))]
    best = F.array_min(F.array(*[F.struct(d.alias("d2"), F.lit(i).alias("c")) for i, d in enumerate(d2)]))
    return df.withColumn("_best", best).withColumn(out, F.col("_best.c")).withColumn("distance", F.sqrt(F.col("_best.d2"))).drop("_best")


def covariance(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean vector, population covariance matrix and row count in one aggregate."""
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}") for i in range(p) for j in range(i, p)]
    r = df.agg(*aggs).collect()[0]
    n = r["n"]
    mu = np.array([r[f"s{i}"] for i in range(p)]) / n
    m = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            m[i, j] = m[j, i] = r[f"p{i}_{j}"] / n
    return mu, m - np.outer(mu, mu), n


def pca(df: DataFrame, cols: list[str], k: int = 2):
    """Eigen-decomposition of the covariance: (mean, components k x p, explained ratios)."""
    mu, cov, _ = covariance(df, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = vecs[:, :k].T.copy()
    for i in range(k):
        if comps[i, np.argmax(np.abs(comps[i]))] < 0:
            comps[i] = -comps[i]
    total = vals.sum()
    return mu, comps, (vals[:k] / total if total > 0 else np.full(k, np.nan))


def project(df: DataFrame, cols: list[str], mu: np.ndarray, comps: np.ndarray, prefix: str = "pc") -> DataFrame:
    out = df
    for i, comp in enumerate(comps):
        out = out.withColumn(f"{prefix}{i + 1}", sum((F.col(c) - float(mu[j])) * float(comp[j]) for j, c in enumerate(cols)))
    return out


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``x`` to all rows of ``y``."""
    xx, yy = (x ** 2).sum(axis=1), (y ** 2).sum(axis=1)
    d2 = np.column_stack([x, xx, np.ones(len(x))]) @ np.column_stack([-2.0 * y, np.ones(len(y)), yy]).T
    # Between close rows the products cancel: those differences are taken directly.
    close = np.flatnonzero(d2 < 1e-6 * (xx.max(initial=0.0) + yy.max(initial=0.0)))
    i, j = np.divmod(close, len(y))
    d2.ravel()[close] = ((x[i] - y[j]) ** 2).sum(axis=1)
    return np.sqrt(d2, out=d2)


def silhouettes(df: DataFrame, key: str, cols: list[str], labels: list[str], block_rows: int = 16_384) -> DataFrame:
    """Mean silhouette with plain Euclidean distance, exact, for several labellings of the same rows.

    One row per column of ``labels``: its name (``labelling``), ``rows``, number of
    ``labels`` and ``silhouette``. Rows that lack one of the labels don't count; rows
    with the same key aren't compared. Each task holds a block of at most about
    ``block_rows`` rows and lets all rows pass by in small batches, so its memory doesn't
    grow with the table. It keeps only sums by label, never pairs. Work is quadratic in
    rows, as exact silhouettes are.
    """
    tags, xs = [f"label_{i}" for i in range(len(labels))], [f"x_{j}" for j in range(len(cols))]
    base = df.select(F.xxhash64(key).alias("rid"), *[F.col(c).cast("long").alias(t) for c, t in zip(labels, tags)], *[F.col(c).cast("double").alias(x) for c, x in zip(cols, xs)]).na.drop(subset=tags)
    sizes = base.select(F.posexplode(F.array(*tags)).alias("labelling", "label")).groupBy("labelling", "label").count().orderBy("labelling", "label").toPandas()
    known = [sizes["label"][sizes["labelling"] == i].to_numpy() for i in range(len(labels))]
    total = sizes["count"].to_numpy(dtype=float)
    first = np.cumsum([0, *map(len, known)])
    n = int(total[: first[1]].sum())
    cores = df.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, min(cores, -(-n // 256)), -(-n // (block_rows * cores)) * cores if n > block_rows * cores else -(-n // block_rows))

    def columns_of(rows: pd.DataFrame) -> np.ndarray:
        """The place of each row's labels among those of all labellings."""
        return np.column_stack([first[i] + np.searchsorted(own, rows[t].to_numpy()) for i, (own, t) in enumerate(zip(known, tags))])

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, ids = [], None
        for batch in batches:
            held += [batch[batch["own"]]] if batch["own"].any() else []
            met = batch[~batch["own"]]
            if not held or not len(met):
                continue
            if ids is None:
                own = pd.concat(held)
                ids, x, places = own["rid"].to_numpy(), own[xs].to_numpy(), columns_of(own)
                sums, skipped = np.zeros((2, len(own), len(total)))
            other, y, tagged = met["rid"].to_numpy(), met[xs].to_numpy(), columns_of(met)
            for b in range(0, len(met), ROWS_AT_ONCE):
                part = slice(b, b + ROWS_AT_ONCE)
                marks = np.zeros((len(other[part]), len(total)))
                marks[np.arange(len(marks))[:, None], tagged[part]] = 1.0
                for a in range(0, len(ids), ROWS_AT_ONCE):
                    sums[a : a + ROWS_AT_ONCE] += distances(x[a : a + ROWS_AT_ONCE], y[part]) @ marks
            for j in np.flatnonzero(np.isin(other, ids)):
                same = np.flatnonzero(ids == other[j])
                skipped[same[:, None], tagged[j]] += 1.0
                sums[same[:, None], tagged[j]] -= np.sqrt(((x[same] - y[j]) ** 2).sum(axis=1))[:, None]
        if ids is None:
            return
        count, row = total - skipped, np.arange(len(ids))
        mean = np.divide(sums, count, out=np.full(sums.shape, np.inf), where=count > 0)
        for i in range(len(labels)):
            a = mean[row, places[:, i]].copy()
            mean[row, places[:, i]] = np.inf
            b = mean[:, first[i] : first[i + 1]].min(axis=1)
            # A row that is alone with its label counts as 0.
            fits = np.isfinite(a) & np.isfinite(b) & (np.maximum(a, b) > 0)
            yield pd.DataFrame({"labelling": [i], "score": [((b[fits] - a[fits]) / np.maximum(a, b)[fits]).sum()]})

    asked = base.select("*", F.pmod("rid", F.lit(blocks)).cast("int").alias("block"), F.lit(True).alias("own"))
    met = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("own"))
    dealt = asked.unionByName(met).repartitionById(blocks, "block").sortWithinPartitions(F.desc("own")).drop("block")
    score = dealt.mapInPandas(scores, "labelling int, score double").groupBy("labelling").agg(F.sum("score").alias("score"))
    names = df.sparkSession.createDataFrame([(i, name, n, len(known[i])) for i, name in enumerate(labels)], "labelling int, name string, rows long, labels long")
    return names.join(score, "labelling", "left").select(
        F.col("name").alias("labelling"), "rows", "labels", F.when(F.col("labels") >= 2, F.col("score") / F.col("rows")).alias("silhouette"))


def silhouette(df: DataFrame, key: str, cols: list[str], label: str, block_rows: int = 16_384) -> DataFrame:
    """``silhouettes`` of one labelling: one row with rows, labels and silhouette."""
    return silhouettes(df, key, cols, [label], block_rows).drop("labelling")
