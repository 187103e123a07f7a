"""Area-level concentration and decomposition results for one year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.operators.ranking import number_rows, rank_table, top_k, top_k_per_group
from terrapanel.sources.sheets import CAPITAL_CODE
from terrapanel.functions.keys import parent_of


def output_concentration(output: DataFrame, ks: tuple[int, ...] = (1, 25, 100), pct: float = 0.01) -> DataFrame:
    """Per year: share of the total held by the top ``pct`` of areas and by the top ``ks``.

    Uses the per-year distributed rank table: the sum of the k largest values is
    the sum over distinct values v of v * clamp(k - rows above v, 0, rows at v),
    so ties at a cut never matter and no year is sorted in one task.
    """
    rt = rank_table(output.select("year", "gdp"), "gdp", by=["year"])
    above = F.col("n_total") - F.col("n_below") - F.col("n_equal")

    def top_sum(k):
        take = F.least(F.col("n_equal"), F.greatest(F.lit(0), k - above))
        return F.sum(F.col("gdp") * take)

    kp = F.greatest(F.lit(1), F.ceil(F.col("n_total") * pct))
    out = rt.groupBy("year").agg(
        F.max("n_total").alias("area_count"),
        F.sum(F.col("gdp") * F.col("n_equal")).alias("_total"),
        top_sum(kp).alias("_pct"),
        *[top_sum(F.lit(k)).alias(f"_k{k}") for k in ks],
    )
    return out.select(
        F.col("year").cast("int").alias("year"), F.col("area_count").cast("long").alias("area_count"),
        F.try_divide(F.col("_pct"), F.col("_total")).alias("top_1pct_share"),
        *[F.try_divide(F.col(f"_k{k}"), F.col("_total")).alias(f"top_{k}_share") for k in ks],
    )


def leader_share(output: DataFrame, year: int = 2024, k: int = 14) -> DataFrame:
    """Per parent: largest area and its share of the parent total; the ``k`` most concentrated parents."""
    rows = output.where((F.col("year") == year) & F.col("gdp").isNotNull()).withColumn("parent_code", parent_of("area_key"))
    per = rows.groupBy("parent_code").agg(
        F.min_by("area_key", F.struct((-F.col("gdp")).alias("g"), F.col("area_key").alias("k"))).alias("leader_key"),
        F.max("gdp").alias("_max"), F.sum("gdp").alias("_sum"),
    ).withColumn("leader_share", F.try_divide(F.col("_max"), F.col("_sum")))
    best = top_k(per.where(F.col("leader_share").isNotNull()), [F.col("leader_share").desc(), F.col("parent_code").asc()], k)
    # At most k rows.
    ranked = number_rows(best, [F.col("leader_share").desc(), F.col("parent_code").asc()])
    return ranked.select("parent_code", "leader_key", "leader_share", F.col("rank").cast("int").alias("rank"))


def top_areas_with_other(pooled: DataFrame, year: int = 2024, n: int = 10) -> DataFrame:
    """Per parent: the ``n`` largest area shares of parent GDP, then one remainder row."""
    rows = pooled.where((F.col("year") == year) & (F.col("gdp") > 0) & F.col("population").isNotNull())
    rows = rows.withColumn("parent_code", parent_of("area_key")).where(F.col("parent_code") != CAPITAL_CODE)
    totals = rows.groupBy("parent_code").agg(F.sum("gdp").alias("_t"))
    # One row per parent: at most 100 rows.
    shares = rows.join(F.broadcast(totals), "parent_code").withColumn("share", F.col("gdp") / F.col("_t") * 100.0)
    top = top_k_per_group(shares, ["parent_code"], [F.col("share").desc(), F.col("area_key").asc()], n)
    top = top.select("parent_code", F.col("position").cast("int").alias("position"), F.col("area_key").alias("label"), "share")
    rest = top.groupBy("parent_code").agg(F.sum("share").alias("_s")).select(
        "parent_code", F.lit(n + 1).cast("int").alias("position"), F.lit("other").alias("label"),
        F.greatest(F.lit(0.0), 100.0 - F.col("_s")).alias("share"),
    )
    return top.unionByName(rest)


def premium_decomposition(pooled: DataFrame, year: int = 2024) -> DataFrame:
    """Split each parent's GDP-per-head premium over the pooled national rate into area parts."""
    rows = pooled.where((F.col("year") == year) & F.col("gdp").isNotNull() & (F.col("population") > 0))
    rows = rows.withColumn("parent_code", parent_of("area_key"))
    rate = rows.agg((F.sum("gdp") / F.sum("population")).alias("_r"))
    parents = rows.groupBy("parent_code").agg(F.sum("gdp").alias("_pg"), F.sum("population").alias("_pp"))
    j = rows.crossJoin(F.broadcast(rate)).join(F.broadcast(parents), "parent_code")
    j = j.withColumn("contribution", (F.col("gdp") - F.col("population") * F.col("_r")) / F.col("_pp"))
    pos = j.groupBy("parent_code").agg(F.sum(F.when(F.col("contribution") > 0, F.col("contribution"))).alias("_pos"))
    j = j.join(F.broadcast(pos), "parent_code")
    return j.select(
        "area_key", "parent_code", "contribution",
        (F.col("_pg") / F.col("_pp") - F.col("_r")).alias("parent_premium"),
        F.when(F.col("contribution") > 0, F.try_divide(F.col("contribution"), F.col("_pos"))).alias("positive_share"),
    )
