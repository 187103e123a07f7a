"""Income-index mobility per area and its summaries by class, engine and parent.

Mobility is the mean income index of a recent window minus that of a baseline
window. All per-area window means come from one aggregate over the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.functions.numeric import clamp
from terrapanel.operators.clean import trim_rare_outliers
from terrapanel.operators.density import kernel_densities
from terrapanel.operators.ranking import top_k
from terrapanel.operators.stats import equal_width_bin, join_groups, quantile_table, variance_explained, weighted_summary
from terrapanel.session import materialize

BASELINE = (1969, 1973)
RECENT = (2020, 2024)
LAST_YEAR = 2024
MIN_POPULATION = 50000.0
SUMMARY_COLUMNS = ["areas", "total_weight", "weighted_mean", "median", "p25", "p75", "min", "max", "sd"]


def area_windows(panel: DataFrame, baseline=BASELINE, recent=RECENT, last: int = LAST_YEAR, first: int = 1969) -> DataFrame:
    """Per area: baseline and recent mean index, mobility, first- and last-year population."""
    y = F.col("year")
    return panel.groupBy("area_key").agg(
        F.min("area_name").alias("area_name"),
        F.min("parent_code").alias("parent_code"),
        F.min("parent_name").alias("parent_name"),
        F.avg(F.when(y.between(*baseline), F.col("income_index"))).alias("start_index"),
        F.avg(F.when(y.between(*recent), F.col("income_index"))).alias("recent_index"),
        F.max(F.when(y == last, F.col("population"))).alias("population_last"),
        F.max(F.when(y == first, F.col("population"))).alias("population_first"),
        F.max(F.when(y == last, F.col("income_index"))).alias("index_last"),
        F.max(F.when(y == last, F.col("income_per_head"))).alias("income_last"),
    ).withColumn("mobility", F.col("recent_index") - F.col("start_index"))


def mobility_table(panel: DataFrame, min_population: float = MIN_POPULATION, **kw) -> DataFrame:
    """Areas with a last-year population of at least ``min_population`` and a mobility value.

    ``weight`` is the last-year population floored at 1.
    """
    w = area_windows(panel, **kw)
    return w.where((F.col("population_last") >= min_population) & F.col("mobility").isNotNull()).withColumn(
        "weight", F.greatest(F.col("population_last"), F.lit(1.0))
    )


def _summary(df: DataFrame, by: list[str]) -> DataFrame:
    return weighted_summary(df, by, "mobility", "weight")


def class_mobility_summary(mob: DataFrame, classes: DataFrame, top: int = 100) -> DataFrame:
    """Per urban class: weighted and unweighted mobility summary and members of the global top ``top``."""
    leaders = top_k(mob, [F.col("mobility").desc(), F.col("area_key").asc()], top).select("area_key", F.lit(1).alias("_top"))
    rows = mob.join(classes.select("area_key", "urban_code", "urban_label"), "area_key").join(F.broadcast(leaders), "area_key", "left")
    extra = rows.where(F.col("mobility").isNotNull()).groupBy("urban_code").agg(
        F.min("urban_label").alias("urban_label"), F.count("_top").alias("top100_members")
    )
    out = join_groups(weighted_summary(rows, ["urban_code"], "mobility", "weight"), extra, ["urban_code"])
    return out.select("urban_code", "urban_label", *SUMMARY_COLUMNS, F.col("top100_members").cast("long"))


def engine_mobility_summary(mob: DataFrame, composition: DataFrame, year: int = 2024) -> DataFrame:
    """Per engine group of ``year``: mobility summary and the weighted mean engine share."""
    comp = composition.where(F.col("year") == year).select("area_key", "engine", "engine_share")
    rows = mob.join(comp, "area_key")
    extra = rows.where(F.col("mobility").isNotNull()).groupBy("engine").agg(
        F.try_divide(F.sum(F.col("weight") * F.col("engine_share")), F.sum(F.when(F.col("engine_share").isNotNull(), F.col("weight")))).alias(
            "weighted_engine_share"
        ),
    )
    out = join_groups(weighted_summary(rows, ["engine"], "mobility", "weight"), extra, ["engine"])
    return out.select("engine", *SUMMARY_COLUMNS, "weighted_engine_share")


def parent_distributions(mob: DataFrame, gdp_rows: DataFrame) -> DataFrame:
    """Per measure and parent: weighted distribution summary.

    ``mob`` has ``parent_code, mobility, weight``; ``gdp_rows`` has
    ``parent_code, gdp_per_head, population``.
    """
    m = mob.select("parent_code", F.col("mobility").alias("x"), F.col("weight").alias("w"), F.lit("mobility").alias("measure"))
    g = gdp_rows.select("parent_code", F.col("gdp_per_head").alias("x"), F.col("population").alias("w"), F.lit("gdp_per_head_2023").alias("measure"))
    rows = m.unionByName(g).where(F.col("x").isNotNull())
    out = weighted_summary(rows, ["measure", "parent_code"], "x", "w")
    return out.select(
        "measure", "parent_code", "areas", F.col("total_weight").alias("population"), "weighted_mean",
        "median", "p25", "p75", "min", "max", F.col("sd").alias("within_sd"),
    )


def mobility_variance(mob: DataFrame) -> DataFrame:
    return variance_explained(mob, "parent_code", "mobility", "weight")


def mobility_histogram(mob: DataFrame, bins_1d: int = 50, bins_2d: int = 40) -> DataFrame:
    """Equal-width counts: mobility in ``bins_1d`` bins, (start index, mobility) in a square grid."""
    rows = mob.where(F.col("mobility").isNotNull())
    r1 = rows.agg(F.min("mobility").alias("_lo"), F.max("mobility").alias("_hi"))
    one = rows.crossJoin(F.broadcast(r1)).withColumn("bin_x", equal_width_bin(F.col("mobility"), F.col("_lo"), F.col("_hi"), bins_1d))
    width1 = (F.col("_hi") - F.col("_lo")) / bins_1d
    h1 = one.groupBy("bin_x", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("1d").alias("kind"), "bin_x", F.lit(None).cast("int").alias("bin_y"),
        (F.col("_lo") + (F.col("bin_x") - 1) * width1).alias("x_lo"), (F.col("_lo") + F.col("bin_x") * width1).alias("x_hi"),
        F.lit(None).cast("double").alias("y_lo"), F.lit(None).cast("double").alias("y_hi"), "count",
    )
    both = rows.where(F.col("start_index").isNotNull())
    r2 = both.agg(F.min("start_index").alias("_xl"), F.max("start_index").alias("_xh"), F.min("mobility").alias("_yl"), F.max("mobility").alias("_yh"))
    two = both.crossJoin(F.broadcast(r2)).select(
        "_xl", "_xh", "_yl", "_yh",
        equal_width_bin(F.col("start_index"), F.col("_xl"), F.col("_xh"), bins_2d).alias("bin_x"),
        equal_width_bin(F.col("mobility"), F.col("_yl"), F.col("_yh"), bins_2d).alias("bin_y"),
    )
    wx = (F.col("_xh") - F.col("_xl")) / bins_2d
    wy = (F.col("_yh") - F.col("_yl")) / bins_2d
    h2 = two.groupBy("bin_x", "bin_y", "_xl", "_xh", "_yl", "_yh").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("2d").alias("kind"), "bin_x", "bin_y",
        (F.col("_xl") + (F.col("bin_x") - 1) * wx).alias("x_lo"), (F.col("_xl") + F.col("bin_x") * wx).alias("x_hi"),
        (F.col("_yl") + (F.col("bin_y") - 1) * wy).alias("y_lo"), (F.col("_yl") + F.col("bin_y") * wy).alias("y_hi"), "count",
    )
    return h1.unionByName(h2)


def trend_line(df: DataFrame, x: str, y: str, points: int = 80) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` evaluated at ``points`` even x values."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = rows.agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"), F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.min(x).alias("_lo"), F.max(x).alias("_hi"),
    )
    grid = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    xv = F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo")) / float(points - 1)
    return grid.select(
        F.col("point").cast("int").alias("point"), xv.alias("x"), (F.col("intercept") + F.col("slope") * xv).alias("y"), "slope", "intercept"
    ).where(F.col("x").isNotNull())


def quantile_bins(df: DataFrame, col: str, q: int = 6) -> DataFrame:
    """Right-closed bins at the 0, 1/q, ..., 1 quantiles, repeated edges merged, minimum in bin 1."""
    rows = df.where(F.col(col).isNotNull())
    qs = quantile_table(rows, col, {f"_q{i}": i / q for i in range(q + 1)})
    edges = qs.select(F.array_distinct(F.array(*[F.col(f"_q{i}") for i in range(q + 1)])).alias("_e"))
    j = rows.crossJoin(F.broadcast(edges))
    bin_no = F.greatest(F.lit(1), F.size(F.filter("_e", lambda e: e < F.col(col))))
    j = j.withColumn("bin", bin_no.cast("int"))
    return j.select(
        "area_key", col, "bin",
        F.try_element_at("_e", F.col("bin")).alias("bin_lo"),
        F.coalesce(F.try_element_at("_e", F.col("bin") + 1), F.try_element_at("_e", F.col("bin"))).alias("bin_hi"),
    )


def grouped_density(
    mob: DataFrame,
    classes: DataFrame,
    grid_q: tuple[float, float] = (0.01, 0.99),
    pad_min: float = 2.5,
    pad_share: float = 0.08,
    bw_scale: float = 0.35,
    bw_clamp: tuple[float, float] = (1.6, 4.0),
) -> DataFrame:
    """Gaussian kernel density of mobility per urban class on one shared grid, rare outliers of each class trimmed first."""
    rows = mob.join(classes.select("area_key", "urban_code"), "area_key").select("urban_code", "mobility")
    kept = trim_rare_outliers(rows, "urban_code", "mobility").where(F.col("mobility").isNotNull())
    stats = quantile_table(kept, "mobility", {"_low": grid_q[0], "_high": grid_q[1]}).crossJoin(kept.agg(F.stddev_pop("mobility").alias("_sd")))
    pad = F.greatest(F.lit(pad_min), (F.col("_high") - F.col("_low")) * pad_share)
    grid = stats.select((F.col("_low") - pad).alias("low"), (F.col("_high") + pad).alias("high"), clamp(F.col("_sd") * bw_scale, *bw_clamp).alias("bandwidth"))
    return kernel_densities(kept, "urban_code", "mobility", grid).withColumn("point", F.col("point") + 1)


def urban_output_density(
    snapshot: DataFrame,
    classes: DataFrame,
    min_population: float = 20000.0,
    grid_q: tuple[float, float] = (0.01, 0.98),
    pad_min: float = 2000.0,
    pad_share: float = 0.05,
    bw_scale: float = 0.35,
    bw_clamp: tuple[float, float] = (2500.0, 12000.0),
) -> DataFrame:
    """Density of GDP per resident per urban class on a shared grid, with the class's size, median and distance to the overall median.

    ``snapshot`` is that of the areas. Rare outliers of each class are trimmed first; classes beyond the grid are left out.
    """
    rows = snapshot.where(F.col("survey_population") >= min_population).join(classes.select("area_key", "urban_code"), "area_key").select("urban_code", "gdp_per_resident")
    value = F.col("gdp_per_resident")
    kept = materialize(trim_rare_outliers(rows, "urban_code", "gdp_per_resident").where(value.isNotNull()))
    stats = quantile_table(kept, "gdp_per_resident", {"_p_low": grid_q[0], "_p_high": grid_q[1], "_median": 0.5}).crossJoin(
        kept.agg(F.stddev_pop(value).alias("_sd"), F.min(value).alias("_min"), F.max(value).alias("_max")))
    flat = F.col("_p_low") == F.col("_p_high")
    low, high = F.when(flat, F.col("_min")).otherwise(F.col("_p_low")), F.when(flat, F.col("_max")).otherwise(F.col("_p_high"))
    pad = F.greatest(F.lit(pad_min), (high - low) * pad_share)
    grid = stats.select(F.greatest(F.lit(0.0), low - pad).alias("low"), (high + pad).alias("high"), clamp(F.col("_sd") * bw_scale, *bw_clamp).alias("bandwidth"))
    own = kept.groupBy("urban_code").agg(F.count("*").alias("areas")).join(quantile_table(kept, "gdp_per_resident", {"median": 0.5}, ["urban_code"]), "urban_code")
    own = own.crossJoin(F.broadcast(stats.select("_median"))).select("urban_code", "areas", "median", (F.col("median") - F.col("_median")).alias("median_gap"))
    dense = kernel_densities(kept, "urban_code", "gdp_per_resident", grid)
    seen = F.max("density").over(Window.partitionBy("urban_code")) > 0
    return dense.withColumn("_seen", seen).where("_seen").drop("_seen").join(own, "urban_code")
