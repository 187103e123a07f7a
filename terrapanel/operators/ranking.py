"""Global ranks, top-k and tails without moving all rows to one partition.

``Window.orderBy`` with no partition key sorts every row in a single task.
Instead, :func:`rank_table` counts rows per distinct value (combined map-side),
splits the value range into ordered buckets, takes running counts inside each
bucket in parallel and adds the counts of earlier buckets. Equal values always
share a bucket, so the ranks are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_RESOLUTION = 512
SMALLEST_SCALE = 1e-6


def _spread(v: Column) -> Column:
    """A non-decreasing map that is logarithmic down to values of about ``SMALLEST_SCALE``, and linear around zero."""
    return F.signum(v) * F.log1p(F.abs(v) / SMALLEST_SCALE)


def value_bucket(v: Column, resolution: int = BUCKET_RESOLUTION) -> Column:
    """Ordered bucket of a value, fixed in advance: equal slices of ``_spread(v)``.

    A non-decreasing function of the value alone, so equal values share a
    bucket, buckets are ordered like their values, and the result is the same
    in every branch of a plan and on every recomputation. A bucket spans about
    0.2% of its values' size, so shares and rates near zero spread as well as
    large amounts do. There are about ``41 * resolution`` buckets up to 1e12.
    """
    return F.floor(_spread(v.cast("double")) * resolution).cast("long")


def rank_table(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """One row per group and distinct non-null ``col``: ``n_below``, ``n_equal``, ``n_total``.

    ``n_below`` counts rows of the group with a strictly smaller value. Every
    rank variant is a column expression over these three counts.
    """
    by = list(by or [])
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_eq"))
    counts = counts.withColumn("_bucket", value_bucket(F.col(col)))
    within = Window.partitionBy(*by, "_bucket").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("_eq").over(within))
    # One row per group and occupied bucket: running totals over these rows are cheap.
    totals = counts.groupBy(*by, "_bucket").agg(F.sum("_eq").alias("_bt"))
    running = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(
        *by,
        "_bucket",
        (F.sum("_bt").over(running) - F.col("_bt")).alias("_off"),
        F.sum("_bt").over(Window.partitionBy(*by)).alias("n_total"),
    )
    # Null-safe on the group keys, so a null group keeps its ranks.
    off = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in by], F.col("_bucket").alias("_o_bucket"), "_off", "n_total")
    cond = [counts[c].eqNullSafe(off[f"_o_{c}"]) for c in by] + [counts["_bucket"] == off["_o_bucket"]]
    return counts.join(off, cond).select(
        *[counts[c] for c in by],
        col,
        (F.col("_off") + F.col("_cum") - F.col("_eq")).alias("n_below"),
        F.col("_eq").alias("n_equal"),
        "n_total",
    )


RANK_KINDS = ("desc_competition", "asc_competition", "asc_average", "percentile")


def rank_expr(kind: str):
    if kind == "desc_competition":
        return (F.col("n_total") - F.col("n_below") - F.col("n_equal") + 1).cast("long")
    if kind == "asc_competition":
        return (F.col("n_below") + 1).cast("long")
    if kind == "asc_average":
        return F.col("n_below") + (F.col("n_equal") + 1) / 2.0
    if kind == "percentile":
        return (F.col("n_below") + (F.col("n_equal") + 1) / 2.0) / F.col("n_total") * 100.0
    raise ValueError(f"unknown rank kind {kind}")


def with_rank(df: DataFrame, col: str, out: str, kind: str = "desc_competition", by: list[str] | None = None) -> DataFrame:
    """Attach a rank of ``col`` (within ``by`` groups); null values get a null rank.

    ``desc_competition``: 1 for the largest, ties share the smallest rank.
    ``asc_competition``: 1 for the smallest. ``asc_average``: mean of tied
    positions (for Spearman). ``percentile``: average rank / n * 100.
    """
    by = list(by or [])
    rt = rank_table(df, col, by).select(*by, col, rank_expr(kind).alias(out))
    return df.join(rt, on=[*by, col], how="left")


def with_ranks(df: DataFrame, key: list[str], cols: dict[str, str], kind: str = "desc_competition", by: list[str] | None = None) -> DataFrame:
    """Several ranks in one pass: ``cols`` maps a value column to its rank column.

    The values are stacked into one column tagged by name, ranked per tag, and
    joined back on ``key``, so the input is read by one rank computation.
    """
    by = list(by or [])
    names = list(cols)
    stacked = df.select(
        *key, *by,
        F.inline(F.array(*[F.struct(F.lit(c).alias("_which"), F.col(c).cast("double").alias("_v")) for c in names])),
    )
    rt = rank_table(stacked, "_v", [*by, "_which"]).select(*by, "_which", "_v", rank_expr(kind).alias("_r"))
    ranked = stacked.join(rt, [*by, "_which", "_v"], "left")
    wide = ranked.groupBy(*key, *by).agg(*[F.max(F.when(F.col("_which") == c, F.col("_r"))).alias(cols[c]) for c in names])
    return df.join(wide, [*key, *by], "left")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a distributed partial top-k."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int, pos: str = "position") -> DataFrame:
    """The first ``k`` rows of each group with their position 1..k.

    Spark limits each group before and after the shuffle, so a group holding
    most rows still sends only ``k`` rows per input partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def number_rows(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Row numbers over an already small result (at most a few thousand rows)."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)))
