"""L1-penalized logistic regression for many replicates at once.

Each outer (Newton) step is one pass over the rows: for every replicate (a
penalty, a cross-validation fold, a bootstrap resample) a ``mapInPandas`` task
sums the weighted Gram X'VWX and X'VWz of the quadratic approximation at the
replicate's current coefficients. The driver then solves each replicate's
penalized quadratic by coordinate descent on that (p+1) x (p+1) matrix.
The objective per replicate is  sum_i v_i * logloss_i + (1/C) * |beta|_1,
with the intercept unpenalized.
"""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from terrapanel.models.partials import summed

_ARR = StructType([StructField("v", ArrayType(DoubleType()))])


def _soft(x, t):
    return np.sign(x) * np.maximum(np.abs(x) - t, 0.0)


def _coordinate_descent(g, b, lam, beta, sweeps=200, tol=1e-10):
    q = len(beta)
    for _ in range(sweeps):
        old = beta.copy()
        for j in range(q):
            if g[j, j] <= 0:
                beta[j] = 0.0
                continue
            r = b[j] - g[j] @ beta + g[j, j] * beta[j]
            beta[j] = r / g[j, j] if j == 0 else _soft(r, lam) / g[j, j]
        if np.max(np.abs(beta - old)) < tol:
            break
    return beta


def fit_replicates(df: DataFrame, cols: list[str], label: str, weight_fn, inv_c: np.ndarray, max_iter: int = 30, tol: float = 1e-7,
                   extra: tuple[str, ...] = ()):
    """Fit R replicates; ``weight_fn(pdf) -> (rows x R)`` gives each row's weight per replicate.

    ``inv_c`` holds 1/C per replicate. Returns (R x (p+1)) coefficients, intercept first.
    """
    r_n = len(inv_c)
    q = len(cols) + 1
    betas = np.zeros((r_n, q))
    sel = df.select(*cols, label, *extra, *[c for c in df.columns if c.startswith("_rep_")])
    for _ in range(max_iter):
        current = betas.copy()

        def fn(batches, current=current):
            g = np.zeros((r_n, q, q))
            b = np.zeros((r_n, q))
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = np.hstack([np.ones((len(pdf), 1)), pdf[cols].to_numpy(dtype=float)])
                y = pdf[label].to_numpy(dtype=float)
                v = weight_fn(pdf)
                eta = x @ current.T
                p = np.clip(1 / (1 + np.exp(-eta)), 1e-9, 1 - 1e-9)
                w = p * (1 - p)
                z = eta + (y[:, None] - p) / w
                vw = v * w
                g += np.einsum("ir,ij,ik->rjk", vw, x, x)
                b += np.einsum("ir,ij,ir->rj", vw, x, z)
            yield pd.DataFrame({"v": [np.concatenate([g.ravel(), b.ravel()]).tolist()]})

        tot = summed(sel.mapInPandas(fn, _ARR))
        g = tot[: r_n * q * q].reshape(r_n, q, q)
        b = tot[r_n * q * q:].reshape(r_n, q)
        for r in range(r_n):
            betas[r] = _coordinate_descent(g[r], b[r], inv_c[r], betas[r].copy())
        if np.max(np.abs(betas - current)) < tol:
            break
    else:
        warnings.warn(f"the logistic fits had not settled after {max_iter} passes", stacklevel=2)
    return betas


def probability(cols: list[str], beta: np.ndarray):
    from terrapanel.models.linear import predict
    from pyspark.sql import functions as F

    return 1.0 / (1.0 + F.exp(-predict(cols, beta)))


def class_totals(df: DataFrame, label: str, weight_fn, reps: int) -> tuple[np.ndarray, np.ndarray]:
    """Per replicate, the total weight of positive and of negative rows (one pass)."""
    def fn(batches):
        pos = np.zeros(reps)
        neg = np.zeros(reps)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            v = weight_fn(pdf)
            y = pdf[label].to_numpy(dtype=float)
            pos += (v * y[:, None]).sum(axis=0)
            neg += (v * (1 - y)[:, None]).sum(axis=0)
        yield pd.DataFrame({"v": [np.concatenate([pos, neg]).tolist()]})

    tot = summed(df.mapInPandas(fn, _ARR))
    return tot[:reps], tot[reps:]
