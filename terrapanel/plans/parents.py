"""Parent-level results: tail gaps, rebased series, rank shifts, leaderboard, peers.

Parent tables hold at most 100 parents (2-digit codes) per year, so ordering
windows over one year's parents are bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.functions.numeric import safe_div
from terrapanel.models.cells import CELL_ROWS, nearest_rows
from terrapanel.operators.ranking import top_k_per_group, with_ranks
from terrapanel.session import materialize
from terrapanel.sources.sheets import CAPITAL_CODE, parent_gdp_long


def without_capital(panel: DataFrame) -> DataFrame:
    return panel.where(~F.col("parent_code").eqNullSafe(CAPITAL_CODE))


def tail_gap(panel: DataFrame, value: str = "gdp_per_capita", k: int = 10) -> DataFrame:
    """Per year: mean of the top and bottom ``k`` parents, p90 and p10, with gaps and ratios."""
    rows = panel.where(F.col(value).isNotNull())
    top = top_k_per_group(rows, ["year"], [F.col(value).desc()], k).groupBy("year").agg(F.avg(value).alias("top10_mean"))
    bottom = top_k_per_group(rows, ["year"], [F.col(value).asc()], k).groupBy("year").agg(F.avg(value).alias("bottom10_mean"))
    q = rows.groupBy("year").agg(F.percentile(value, F.array(F.lit(0.9), F.lit(0.1))).alias("_q"))
    out = top.join(bottom, "year").join(q, "year")
    return out.select(
        F.col("year").cast("int").alias("year"), "top10_mean", "bottom10_mean",
        (F.col("top10_mean") - F.col("bottom10_mean")).alias("top_bottom_gap"),
        safe_div(F.col("top10_mean"), F.col("bottom10_mean")).alias("top_bottom_ratio"),
        F.col("_q")[0].alias("p90"), F.col("_q")[1].alias("p10"),
        (F.col("_q")[0] - F.col("_q")[1]).alias("p90_p10_gap"),
        safe_div(F.col("_q")[0], F.col("_q")[1]).alias("p90_p10_ratio"),
    )


def rebase_series(panel: DataFrame, value: str = "gdp_per_capita", k: int = 5) -> DataFrame:
    """Value as percent of the earliest panel year, for the latest top and bottom ``k`` parents."""
    span = panel.agg(F.min("year").alias("_first"), F.max("year").alias("_last"))
    rows = panel.crossJoin(F.broadcast(span))
    latest = rows.where((F.col("year") == F.col("_last")) & F.col(value).isNotNull())
    top = top_k_per_group(latest, ["year"], [F.col(value).desc(), F.col("state").asc()], k).select("state", F.lit("top").alias("focus"), F.lit(0).alias("_p"))
    bottom = top_k_per_group(latest, ["year"], [F.col(value).asc(), F.col("state").asc()], k).select("state", F.lit("bottom").alias("focus"), F.lit(1).alias("_p"))
    focus = top.unionByName(bottom).groupBy("state").agg(F.min_by("focus", "_p").alias("focus"))
    base = rows.where(F.col("year") == F.col("_first")).select("state", F.col(value).alias("_base"))
    out = rows.join(F.broadcast(focus), "state").join(F.broadcast(base), "state")
    return out.select("state", F.col("year").cast("int").alias("year"), (safe_div(F.col(value), F.col("_base")) * 100.0).alias("rebased"), "focus")


def rank_shift(snapshot: DataFrame) -> DataFrame:
    """Rank by total GDP against rank by GDP per head, the gain and its direction."""
    base = materialize(snapshot.select("state", "gdp", "gdp_per_capita"))
    r = with_ranks(base, ["state"], {"gdp": "rank_total", "gdp_per_capita": "rank_per_head"})
    gain = F.col("rank_total") - F.col("rank_per_head")
    return r.select(
        "state", "rank_total", "rank_per_head", gain.alias("gain"),
        F.when(gain > 0, "rise").when(gain < 0, "fall").when(gain == 0, "flat").alias("direction"),
    )


def latest_parent_gdp(state_gdp: DataFrame, line: int = 3, left_out: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``(name, gdp_billions)``: each parent's value in the latest year column with any number, but for the keys ``left_out``."""
    long = parent_gdp_long(state_gdp, line)
    latest = long.where(F.col("value").isNotNull()).agg(F.max("year").alias("_y"))
    rows = long.join(F.broadcast(latest), F.col("year") == F.col("_y"))
    return rows.where(F.col("value").isNotNull() & ~F.col("parent_key5").isin(*left_out)).select(F.col("geo_name").alias("name"), (F.col("value") / 1000.0).alias("gdp_billions"))


def parent_leaderboard(state_gdp: DataFrame) -> DataFrame:
    vals = latest_parent_gdp(state_gdp)
    w = Window.orderBy(F.col("gdp_billions").desc(), F.col("name").asc())
    return vals.select(F.row_number().over(w).cast("int").alias("rank"), "name", "gdp_billions")


def nearest_by_value(df: DataFrame, key: str, value: str, k: int = 3, cell_rows: int = CELL_ROWS) -> DataFrame:
    """For each row, the ``k`` other rows with the smallest absolute difference in ``value``; ties go to the smaller peer key.

    Values are cut into ranges of about ``cell_rows`` rows, each searched by itself; a row also asks the ranges beside
    its own that could hold nearer ones.
    """
    values = df.select(key, value)
    near = nearest_rows(values, key, [value], k, cell_rows)
    found = near.join(values, key).join(values.select(F.col(key).alias("peer"), F.col(value).alias("peer_value")), "peer")
    return found.select(key, value, "peer", "peer_value", F.abs(F.col(value) - F.col("peer_value")).alias("abs_diff"), (F.col("position") == 1).alias("closest"))


def nearest_peers(state_gdp: DataFrame, k: int = 3) -> DataFrame:
    vals = latest_parent_gdp(state_gdp)
    near = nearest_by_value(vals, "name", "gdp_billions", k)
    return near.select("name", "peer", "gdp_billions", F.col("peer_value").alias("peer_gdp_billions"), "abs_diff", "closest")
