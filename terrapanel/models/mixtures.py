"""Gaussian mixtures fitted by EM, several starts side by side in every pass over the rows.

Covariance forms: ``full`` (one matrix per component), ``diag``, ``tied`` (one
shared matrix) and ``spherical`` (one variance per component). A pass returns only
sums per start: the responsibilities, the rows weighted by them, and the
log-likelihood. Starts that no longer improve leave the passes.

The starts are first climbed on a bounded sample, on the driver. That only gives
better first guesses; the fit itself covers all rows.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from terrapanel.models.partials import summed

REG = 1e-6
#: So many rows at most give the first guesses.
SAMPLE_ROWS = 2_000
_STATS = StructType([StructField("v", ArrayType(DoubleType()))])


@dataclass(frozen=True)
class Mixture:
    """Shares, means and covariances of the components, and the log-likelihood of the rows after every pass."""

    kind: str
    weights: np.ndarray
    means: np.ndarray
    covs: np.ndarray
    history: tuple[float, ...] = ()

    def posteriors(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's probability of each component, and the log of its density."""
        k, p = self.means.shape
        log = np.empty((len(x), k))
        for c in range(k):
            cov = {"tied": lambda: self.covs, "full": lambda: self.covs[c], "diag": lambda: np.diag(self.covs[c]), "spherical": lambda: np.eye(p) * self.covs[c]}[self.kind]()
            off = x - self.means[c]
            log[:, c] = np.log(self.weights[c]) - 0.5 * (p * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + ((off @ np.linalg.inv(cov)) * off).sum(axis=1))
        most = log.max(axis=1, keepdims=True, initial=-np.inf)
        density = most[:, 0] + np.log(np.exp(log - most).sum(axis=1))
        return np.exp(log - density[:, None]), density

    def sums(self, x: np.ndarray) -> np.ndarray:
        """What the next step needs of these rows, as one flat array; the log-likelihood comes last."""
        r, density = self.posteriors(x)
        return np.concatenate([r.sum(axis=0), (r.T @ x).ravel(), *(((x * own[:, None]).T @ x).ravel() for own in r.T), [density.sum()]])

    def improved(self, sums: np.ndarray, n: int) -> Mixture:
        """The mixture of highest likelihood given the sums over ``n`` rows."""
        k, p = self.means.shape
        nk = sums[:k] + 1e-12
        means = sums[k:k + k * p].reshape(k, p) / nk[:, None]
        full = sums[k + k * p:-1].reshape(k, p, p) / nk[:, None, None] - np.einsum("cj,cl->cjl", means, means)
        covs = {
            "full": lambda: full + REG * np.eye(p),
            "diag": lambda: np.array([np.diag(f) for f in full]) + REG,
            "spherical": lambda: np.array([np.trace(f) / p for f in full]) + REG,
            "tied": lambda: (full * nk[:, None, None]).sum(axis=0) / n + REG * np.eye(p),
        }[self.kind]()
        return Mixture(self.kind, nk / nk.sum(), means, covs, self.history)


def first_guess(kind: str, means: np.ndarray) -> Mixture:
    k, p = means.shape
    covs = {"full": np.array([np.eye(p)] * k), "diag": np.ones((k, p)), "spherical": np.ones(k), "tied": np.eye(p)}[kind]
    return Mixture(kind, np.full(k, 1.0 / k), means, covs)


def climb(starts: list[Mixture], n: int, sums: Callable[[list[Mixture]], np.ndarray], tol: float, max_iter: int, warn: bool = True) -> list[Mixture]:
    """Improves all starts together until each gains less than ``tol`` per row in a pass; the last state of each, with its history."""
    settled: list[Mixture] = []
    going = list(starts)
    for _ in range(max_iter):
        if not going:
            return settled
        found = sums(going)
        still = []
        for mixture, own in zip(going, found):
            seen = Mixture(mixture.kind, mixture.weights, mixture.means, mixture.covs, (*mixture.history, float(own[-1])))
            if len(seen.history) > 1 and seen.history[-1] - seen.history[-2] < tol * n:
                settled.append(seen)
            else:
                still.append(seen.improved(own, n))
        going = still
    if going and warn:
        warnings.warn(f"{len(going)} of {len(starts)} mixture fits had not settled after {max_iter} passes", stacklevel=2)
    return settled + going


def fit_mixtures(df: DataFrame, cols: list[str], starts: list[Mixture], max_iter: int = 200, tol: float = 1e-6) -> list[Mixture]:
    """Climbs all starts on all rows, one pass for each step of all of them; the best comes first."""
    n = df.count()
    if not n:
        return []

    def sums(mixtures: list[Mixture]) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                if len(batch):
                    x = batch[cols].to_numpy(dtype=float)
                    own = np.concatenate([m.sums(x) for m in mixtures])
                    total = own if total is None else total + own
            if total is not None:
                yield pd.DataFrame({"v": [total.tolist()]})

        found = summed(df.select(*cols).mapInPandas(add, _STATS))
        return np.split(found, np.cumsum([_size(m) for m in mixtures])[:-1])

    return sorted(climb(starts, n, sums, tol, max_iter), key=lambda m: -m.history[-1])


def _size(mixture: Mixture) -> int:
    k, p = mixture.means.shape
    return k + k * p + k * p * p + 1


def best_mixtures(df: DataFrame, key: str, cols: list[str], k: int, kinds: list[str], starts: int = 200, kept: int = 5, seed: int = 42) -> list[Mixture]:
    """For each covariance form the most likely mixture of ``starts`` random starts; none without rows.

    Each start puts its means on random rows. All climb on a sample of the rows; the ``kept`` best of each form then on
    all rows, in the same passes. The sample goes by seeded hashes of ``key``, so the order of the rows doesn't matter.
    """
    sample = df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(SAMPLE_ROWS).select(*cols).toPandas().to_numpy(dtype=float)
    if not len(sample):
        return []
    going = []
    for kind in kinds:
        rng = np.random.default_rng(seed)
        first = [first_guess(kind, sample[rng.choice(len(sample), k, replace=len(sample) < k)]) for _ in range(starts)]
        climbed = climb(first, len(sample), lambda mixtures: np.array([m.sums(sample) for m in mixtures]), 1e-7, 500, warn=False)
        climbed.sort(key=lambda m: -m.history[-1])
        # Starts that met on the way go on as one.
        distinct = [m for i, m in enumerate(climbed) if not i or climbed[i - 1].history[-1] - m.history[-1] > 1e-5 * len(sample)]
        going += [Mixture(m.kind, m.weights, m.means, m.covs) for m in distinct[:kept]]
    fitted = fit_mixtures(df, cols, going)
    return [next(m for m in fitted if m.kind == kind) for kind in kinds]


def best_mixture(df: DataFrame, key: str, cols: list[str], k: int, kind: str, starts: int = 200, kept: int = 5, seed: int = 42) -> Mixture | None:
    """``best_mixtures`` of one form; None without rows."""
    return next(iter(best_mixtures(df, key, cols, k, [kind], starts, kept, seed)), None)


def free_parameters(k: int, p: int, kind: str) -> int:
    base = k * p + k - 1
    return base + {"full": k * p * (p + 1) // 2, "diag": k * p, "tied": p * (p + 1) // 2, "spherical": k}[kind]


def label_rows(df: DataFrame, cols: list[str], mixture: Mixture, out: str = "component") -> DataFrame:
    """Adds the most likely component of each row (``out``) and its ``probability``."""
    schema = StructType([*df.schema.fields, StructField(out, LongType()), StructField("probability", DoubleType())])

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                r, _ = mixture.posteriors(batch[cols].to_numpy(dtype=float))
                yield batch.assign(**{out: r.argmax(axis=1), "probability": r.max(axis=1)})

    return df.mapInPandas(label, schema)
