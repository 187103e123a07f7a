"""Column cleaning that needs table-wide statistics: clipping, z-scores, trimming.

Each operator computes the statistics of all its columns in one aggregate, whose
single row (or one row per group) is joined back; the rows never leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.functions.numeric import clamp
from terrapanel.operators.stats import join_groups, melt, quantile_table


def quantile_bounds(df: DataFrame, cols: list[str], lo: float, hi: float) -> DataFrame:
    """One row with ``{c}__lo`` and ``{c}__hi`` exact interpolated quantiles.

    The columns are stacked and ranked together, one group per column.
    """
    qs = quantile_table(melt(df, [], cols, "_m", "_x"), "_x", {"lo": lo, "hi": hi}, ["_m"])
    aggs = []
    for c in cols:
        aggs += [F.max(F.when(F.col("_m") == c, F.col("lo"))).alias(f"{c}__lo"), F.max(F.when(F.col("_m") == c, F.col("hi"))).alias(f"{c}__hi")]
    return qs.agg(*aggs)


def winsorize(df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Clip each column to its interpolated ``lo``/``hi`` quantiles; missing stays missing."""
    if not cols:
        return df
    bounds = quantile_bounds(df, cols, lo, hi)
    joined = df.crossJoin(F.broadcast(bounds))
    for c in cols:
        joined = joined.withColumn(c, clamp(F.col(c), F.col(f"{c}__lo"), F.col(f"{c}__hi")))
    return joined.drop(*[f"{c}__{s}" for c in cols for s in ("lo", "hi")])


def standardize(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores with the population sd (0 treated as 1); optionally fitted on other rows."""
    if not cols:
        return df
    src = fit_on if fit_on is not None else df
    moments = src.agg(
        *[F.avg(c).alias(f"{c}__mu") for c in cols], *[F.stddev_pop(c).alias(f"{c}__sd") for c in cols]
    )
    joined = df.crossJoin(F.broadcast(moments))
    for c in cols:
        sd = F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd"))
        joined = joined.withColumn(c, (F.col(c) - F.col(f"{c}__mu")) / sd)
    return joined.drop(*[f"{c}__{s}" for c in cols for s in ("mu", "sd")])


def impute_median(df: DataFrame, cols: list[str], by: list[str] | None = None, fallback: float | None = None) -> DataFrame:
    """Fill gaps with the global (or group) median; ``fallback`` when a group has none."""
    by = list(by or [])
    qs = quantile_table(melt(df, by, cols, "_m", "_x"), "_x", {"_med": 0.5}, [*by, "_m"])
    meds = qs.groupBy(*by).agg(*[F.max(F.when(F.col("_m") == c, F.col("_med"))).alias(f"{c}__med") for c in cols])
    joined = df.join(meds, on=by, how="left") if by else df.crossJoin(F.broadcast(meds))
    for c in cols:
        fill = F.col(f"{c}__med") if fallback is None else F.coalesce(F.col(f"{c}__med"), F.lit(fallback))
        joined = joined.withColumn(c, F.coalesce(F.col(c), fill))
    return joined.drop(*[f"{c}__med" for c in cols])


def trim_rare_outliers(df: DataFrame, by: str, value: str, fence: float = 3.0, share: float = 0.05, floor_cap: int = 2) -> DataFrame:
    """Per group, drop the values beyond Q1 - fence*IQR or Q3 + fence*IQR, but only
    when IQR > 0 and they number at most max(floor_cap, floor(share * n)); otherwise
    keep the whole group. Rows with a null value are kept as they are.
    """
    present = df.where(F.col(value).isNotNull())
    stats = join_groups(
        present.groupBy(by).agg(F.count(value).alias("_n")), quantile_table(present, value, {"_q1": 0.25, "_q3": 0.75}, [by]), [by]
    )
    marked = join_groups(df, stats, [by])
    iqr = F.col("_q3") - F.col("_q1")
    outside = (F.col(value) < F.col("_q1") - fence * iqr) | (F.col(value) > F.col("_q3") + fence * iqr)
    marked = marked.withColumn("_out", F.coalesce(outside, F.lit(False)))
    counts = marked.groupBy(by).agg(F.sum(F.col("_out").cast("int")).alias("_k"))
    marked = marked.join(counts, on=by, how="left")
    cap = F.greatest(F.lit(floor_cap), F.floor(F.col("_n") * share).cast("int"))
    drop_group = (iqr > 0) & (F.col("_k") <= cap)
    keep = ~(F.col("_out") & F.coalesce(drop_group, F.lit(False)))
    return marked.where(keep).select(*df.columns)
