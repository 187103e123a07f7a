"""Aggregate statistics, computed in one pass per table where possible.

Quantiles are exact (linear interpolation between order statistics, as the
``percentile`` aggregate gives) but come from the distributed rank table, so no
group's values are ever gathered in one task: a value holding a third of the
rows is one count, and a group holding a third of the rows is spread over the
ordered buckets of its values.
Correlations use the ``regr_*`` aggregates, which skip rows where either side
is null and give null instead of an error for a constant side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.operators.ranking import rank_table


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pearson(x: Column | str, y: Column | str, min_n: int = 2) -> Column:
    """Pearson r on pairwise complete rows; null when a side is constant or n < min_n."""
    xc, yc = _c(x), _c(y)
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    return F.when(F.regr_count(yc, xc) >= min_n, r)


def quantile_table(df: DataFrame, value: str, probs: dict[str, float], by: list[str] | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per ``by`` group: one row per group, one column per name in ``probs``.

    The q-quantile of n sorted values sits at position h = (n - 1) * q; it is the
    value at floor(h) moved towards the value at ceil(h) by h - floor(h). The
    rank table tells, for every distinct value, the positions it occupies
    (n_below up to n_below + n_equal - 1), so each needed order statistic is a
    filtered maximum over that table, a map-side combined aggregate. Nulls are
    ignored; a group without values has no row.
    """
    by = list(by or [])
    rt = rank_table(df.select(*by, F.col(value).cast("double").alias("_v")), "_v", by)
    n = F.col("n_total")
    aggs = [F.max("n_total").alias("_n")]
    for name, q in probs.items():
        pos = (n - 1) * F.lit(float(q))
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("n_below") <= idx) & (idx < F.col("n_below") + F.col("n_equal"))
            aggs.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{name}__{side}"))
    picked = rt.groupBy(*by).agg(*aggs)
    out = []
    for name, q in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo, hi = F.col(f"_{name}__lo"), F.col(f"_{name}__hi")
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        out.append(F.when(hi_i == lo_i, lo).otherwise((hi_i - pos) * lo + (pos - lo_i) * hi).alias(name))
    return picked.select(*by, *out)


def join_groups(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Join two per-group results on ``by``, a null group key matching a null key.

    With no ``by`` both sides are single rows and are paired directly.
    """
    if not by:
        return left.crossJoin(right)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in by]
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in by])


def weighted_summary(df: DataFrame, by: list[str], value: str, weight: str) -> DataFrame:
    """Per group: areas, total_weight, weighted mean, and unweighted median, quartiles, range and sd."""
    rows = df.where(F.col(value).isNotNull())
    v, w = F.col(value), F.col(weight)
    moments = rows.groupBy(*by).agg(
        F.count(v).alias("areas"),
        F.sum(w).alias("total_weight"),
        F.try_divide(F.sum(w * v), F.sum(w)).alias("weighted_mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_samp(v).alias("sd"),
    )
    qs = quantile_table(rows, value, {"median": 0.5, "p25": 0.25, "p75": 0.75}, by)
    return join_groups(moments, qs, by).select(*by, "areas", "total_weight", "weighted_mean", "median", "p25", "p75", "min", "max", "sd")


def weighted_corr(df: DataFrame, x: str, y: str, w: str) -> DataFrame:
    """Raw and weighted Pearson r on rows where x, y and w all exist (one row).

    Weighted moments are taken around the weighted means in a second pass; the
    one-row means are broadcast to it.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(w).isNotNull())
    means = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.sum(F.col(w) * F.col(x)), F.sum(w)).alias("_mx"),
        F.try_divide(F.sum(F.col(w) * F.col(y)), F.sum(w)).alias("_my"),
        pearson(x, y).alias("raw_corr"),
    )
    dx = F.col(x) - F.col("_mx")
    dy = F.col(y) - F.col("_my")
    sums = rows.crossJoin(F.broadcast(means.select("_mx", "_my"))).agg(
        F.sum(F.col(w) * dx * dy).alias("_sxy"),
        F.sum(F.col(w) * dx * dx).alias("_sxx"),
        F.sum(F.col(w) * dy * dy).alias("_syy"),
    )
    return means.crossJoin(sums).select(
        F.col("n").cast("long").alias("n"),
        "raw_corr",
        F.when(
            F.col("raw_corr").isNotNull(), F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
        ).alias("weighted_corr"),
    )


def variance_explained(df: DataFrame, by: str, value: str, weight: str) -> DataFrame:
    """Between-group over total sum of squares, unweighted and weighted (one row)."""
    rows = df.where(F.col(value).isNotNull() & F.col(by).isNotNull())
    groups = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"), F.sum(F.col(value) ** 2).alias("_ss"),
        F.sum(weight).alias("_w"), F.sum(F.col(weight) * F.col(value)).alias("_ws"),
        F.sum(F.col(weight) * F.col(value) ** 2).alias("_wss"),
    )
    # Sums of squares from per-group moments: total = sum(x^2) - (sum x)^2 / n, between = sum(s_g^2/n_g) - (sum x)^2/n.
    g = groups.agg(
        F.count(F.lit(1)).alias("groups"), F.sum("_n").alias("areas"),
        F.sum("_s").alias("S"), F.sum("_ss").alias("SS"), F.sum(F.col("_s") ** 2 / F.col("_n")).alias("B"),
        F.sum("_w").alias("W"), F.sum("_ws").alias("WS"), F.sum("_wss").alias("WSS"),
        F.sum(F.try_divide(F.col("_ws") ** 2, F.col("_w"))).alias("WB"),
    )
    total = F.col("SS") - F.col("S") ** 2 / F.col("areas")
    between = F.col("B") - F.col("S") ** 2 / F.col("areas")
    wtotal = F.col("WSS") - F.col("WS") ** 2 / F.col("W")
    wbetween = F.col("WB") - F.col("WS") ** 2 / F.col("W")
    return g.select(
        F.coalesce(F.col("groups"), F.lit(0)).cast("long").alias("groups"),
        F.coalesce(F.col("areas"), F.lit(0)).cast("long").alias("areas"),
        F.when(total > 0, between / total).alias("eta_squared"),
        F.when(wtotal > 0, wbetween / wtotal).alias("weighted_eta_squared"),
    )


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: n, mean, median, sample sd and the 2/98 and 5/95 percentiles."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("x")) for c in cols])).alias("m")).select("m.*")
    long = long.where(F.col("x").isNotNull())
    moments = long.groupBy("measure").agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"))
    qs = quantile_table(long, "x", {"median": 0.5, "p02": 0.02, "p98": 0.98, "p05": 0.05, "p95": 0.95}, ["measure"])
    return moments.join(qs, "measure").select("measure", "n", "mean", "median", "sd", "p02", "p98", "p05", "p95")


def melt(df: DataFrame, ids: list[str], cols: list[str], name: str = "measure", value: str = "x") -> DataFrame:
    """Wide measures to long ``(ids..., name, value)`` rows with a Generate, no shuffle."""
    items = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*ids, F.inline(items))


def equal_width_bin(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """Bin 1..n of equal width between lo and hi; the maximum falls in bin n; lo == hi gives 1."""
    width = (hi - lo) / F.lit(n)
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(n)))


__all__ = [
    "pearson", "quantile_table", "join_groups", "weighted_summary", "weighted_corr", "variance_explained",
    "describe", "melt", "equal_width_bin", "Window",
]
