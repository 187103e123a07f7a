"""Per-area comparisons of an index between an early and a late window.

All window statistics of an area come from one conditional aggregate over its
panel rows (no self-joins of year slices). Ranks are global and computed with
the distributed rank of :mod:`terrapanel.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.functions.numeric import safe_div
from terrapanel.operators.ranking import top_k, with_ranks
from terrapanel.operators.stats import quantile_table
from terrapanel.session import materialize


def _in(year: str, lo: int, hi: int):
    return F.col(year).between(lo, hi)


def window_breakouts(
    panel: DataFrame,
    start: tuple[int, int] = (1969, 1979),
    end: tuple[int, int] = (2020, 2024),
    span: tuple[int, int] | None = None,
) -> DataFrame:
    """Mean index and income per head over two windows, with change, ranks and volatility.

    An area qualifies with a row in the first start year and a population in
    the last end year. Volatility is the sample sd of yearly index values over
    ``span`` (default: first start year to last end year); the high-volatility
    flag compares it with the 75th percentile of qualifying areas.
    """
    first, last = start[0], end[1]
    lo, hi = span or (first, last)
    agg = panel.groupBy("area_key").agg(
        F.min("area_name").alias("area_name"),
        F.min("parent_name").alias("parent_name"),
        F.max(F.when(F.col("year") == first, F.lit(1))).alias("_has_first"),
        F.max(F.when(F.col("year") == first, F.col("population"))).alias("population_start"),
        F.max(F.when(F.col("year") == last, F.col("population"))).alias("population_end"),
        F.avg(F.when(_in("year", *start), F.col("income_index"))).alias("index_start"),
        F.avg(F.when(_in("year", *end), F.col("income_index"))).alias("index_end"),
        F.avg(F.when(_in("year", *start), F.col("income_per_head"))).alias("income_start"),
        F.avg(F.when(_in("year", *end), F.col("income_per_head"))).alias("income_end"),
        F.stddev_samp(F.when(_in("year", lo, hi), F.col("income_index"))).alias("volatility"),
    )
    q = materialize(agg.where(F.col("_has_first").isNotNull() & F.col("population_end").isNotNull()).drop("_has_first"))
    q = with_ranks(q, ["area_key"], {"index_start": "rank_start", "index_end": "rank_end"})
    p75 = quantile_table(q, "volatility", {"_p75": 0.75})
    q = q.crossJoin(F.broadcast(p75))
    return q.select(
        "area_key", "area_name", "parent_name", "population_start", "population_end",
        "index_start", "index_end", "income_start", "income_end", "rank_start", "rank_end",
        (F.col("index_end") - F.col("index_start")).alias("change"),
        safe_div(F.col("index_end"), F.col("index_start")).alias("ratio"),
        ((safe_div(F.col("population_end"), F.col("population_start")) - 1.0) * 100.0).alias("population_change_pct"),
        (F.col("rank_start") - F.col("rank_end")).alias("rank_gain"),
        "volatility",
        F.coalesce(F.col("volatility") > F.col("_p75"), F.lit(False)).alias("high_volatility"),
        F.lit(f"{start[0]}-{start[1]} to {end[0]}-{end[1]}").alias("period"),
    )


def endpoint_breakouts(pooled: DataFrame, start: int = 2001, end: int = 2024) -> DataFrame:
    """GDP index at two endpoint years, for areas having both, with change and ranks."""
    agg = pooled.where(F.col("year").isin(start, end)).groupBy("area_key").agg(
        F.max(F.when(F.col("year") == start, F.col("gdp_index"))).alias("index_start"),
        F.max(F.when(F.col("year") == end, F.col("gdp_index"))).alias("index_end"),
    )
    q = materialize(agg.where(F.col("index_start").isNotNull() & F.col("index_end").isNotNull()))
    q = with_ranks(q, ["area_key"], {"index_start": "rank_start", "index_end": "rank_end"})
    return q.select(
        "area_key", "index_start", "index_end",
        (F.col("index_end") - F.col("index_start")).alias("change"),
        safe_div(F.col("index_end"), F.col("index_start")).alias("ratio"),
        "rank_start", "rank_end",
        (F.col("rank_start") - F.col("rank_end")).alias("rank_gain"),
        F.lit(f"{start} to {end}").alias("period"),
    )


def baseline_trajectory(
    panel: DataFrame,
    baseline: tuple[int, int] = (1969, 1979),
    last: int = 2024,
    min_population: float = 75000.0,
    marked: int = 8,
) -> DataFrame:
    """Each year's index minus the area's baseline-window mean, from the last baseline year on.

    Areas need a row in the first baseline year and a last-year population of
    at least ``min_population``. The ``marked`` largest and smallest last-year
    gaps are tagged ``top`` and ``bottom`` (ties by key; top wins an overlap).
    """
    per_area = panel.groupBy("area_key").agg(
        F.max(F.when(F.col("year") == baseline[0], F.lit(1))).alias("_has_first"),
        F.max(F.when(F.col("year") == last, F.col("population"))).alias("_pop_last"),
        F.avg(F.when(F.col("year").between(*baseline), F.col("income_index"))).alias("baseline"),
    ).where(F.col("_has_first").isNotNull() & (F.col("_pop_last") >= min_population))
    rows = panel.where((F.col("year") >= baseline[1]) & F.col("income_index").isNotNull()).join(
        per_area.select("area_key", "baseline"), "area_key"
    ).select("area_key", "year", "income_index", "baseline", (F.col("income_index") - F.col("baseline")).alias("gap"))
    final = rows.where((F.col("year") == last) & F.col("gap").isNotNull())
    top = top_k(final, [F.col("gap").desc(), F.col("area_key").asc()], marked).select("area_key", F.lit("top").alias("_g"), F.lit(0).alias("_p"))
    bottom = top_k(final, [F.col("gap").asc(), F.col("area_key").asc()], marked).select("area_key", F.lit("bottom").alias("_g"), F.lit(1).alias("_p"))
    # At most 2 * marked rows.
    groups = top.unionByName(bottom).groupBy("area_key").agg(F.min_by("_g", "_p").alias("final_group"))
    return rows.join(F.broadcast(groups), "area_key", "left")
