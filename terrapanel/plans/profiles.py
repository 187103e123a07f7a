"""Profiles and audits built on other results: segments, transitions, residual groups, endpoints, completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.functions.keys import clean_area_key, is_good_key, is_leaf
from terrapanel.functions.numeric import to_number
from terrapanel.operators.clean import winsorize
from terrapanel.operators.ranking import top_k
from terrapanel.operators.reshape import year_columns, year_of
from terrapanel.operators.stats import quantile_table
from terrapanel.plans.features import SEGMENT_FEATURES
from terrapanel.plans.mobility import quantile_bins
from terrapanel.plans.parents import latest_parent_gdp
from terrapanel.sources.sheets import CAPITAL_CODE, TERRITORY_CODE

SEGMENT_MEANS = dict(zip(SEGMENT_FEATURES, ["avg_start_index", "avg_mobility", "avg_population_growth", "avg_bachelors", "avg_median_income", "avg_gdp_per_head", "avg_poverty"]))
RESIDUAL_FEATURES = [
    "bachelors_or_higher_pct", "graduate_degree_pct", "management_science_arts_occupation_pct", "worked_from_home_pct", "broadband_pct", "poverty_pct", "gdp_per_resident",
]


def segment_profile(features: DataFrame, segments: DataFrame, all_areas: int) -> DataFrame:
    """Size, mean clipped features and coverage of each segment."""
    clipped = winsorize(features.select("area_key", "recent_index", *SEGMENT_FEATURES).na.drop(subset=SEGMENT_FEATURES), SEGMENT_FEATURES, 0.01, 0.99)
    means = [F.avg(c).alias(name) for c, name in SEGMENT_MEANS.items()]
    profile = clipped.join(segments.select("area_key", "segment"), "area_key").groupBy("segment").agg(
        F.count("*").alias("areas"), means[0], F.avg("recent_index").alias("avg_current_index"), *means[1:]
    )
    return profile.withColumn("coverage_pct", F.col("areas") / F.lit(all_areas) * 100.0)


def mobility_transitions(features: DataFrame) -> DataFrame:
    """Counts and shares of areas from each starting income bin to each final one."""
    start = quantile_bins(features, "start_index").select("area_key", F.col("bin").alias("start_bin"))
    end = quantile_bins(features, "recent_index").select("area_key", F.col("bin").alias("end_bin"))
    pairs = features.select("area_key", "population_2024").join(start, "area_key").join(end, "area_key")
    counted = pairs.groupBy("start_bin", "end_bin").agg(F.count("*").alias("areas"), F.sum("population_2024").cast("double").alias("population"))
    return counted.withColumn("share", F.col("areas") / F.sum("areas").over(Window.partitionBy("start_bin")))


def residual_profile(residuals: DataFrame, features: DataFrame, extreme: int = 50) -> DataFrame:
    """Feature means of the areas with the largest and smallest residuals and of the middle tenth."""
    rows = residuals.select("area_key", "residual").join(features, "area_key")
    middle = rows.crossJoin(F.broadcast(quantile_table(rows, "residual", {"_low": 0.45, "_high": 0.55}))).where(F.col("residual").between(F.col("_low"), F.col("_high")))
    groups = {
        "overperformers": top_k(rows, [F.col("residual").desc(), F.col("area_key").asc()], extreme),
        "underperformers": top_k(rows, [F.col("residual").asc(), F.col("area_key").asc()], extreme),
        "middle": middle,
    }
    means = [F.avg(c).alias(c) for c in RESIDUAL_FEATURES]
    out = [rows.agg(F.lit(name).alias("group"), F.count("*").alias("areas"), F.avg("residual").alias("avg_residual"), *means) for name, rows in groups.items()]
    return out[0].unionByName(out[1]).unionByName(out[2])


def first_and_last(rows: DataFrame, series: str, skipped: tuple[str, ...] = ("year", "area_count")) -> DataFrame:
    """Each yearly measure's value in the first and the last year of ``rows``, and the change."""
    values = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in rows.columns if c not in skipped])
    span = rows.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    long = rows.crossJoin(F.broadcast(span)).select("year", "first_year", "last_year", F.inline(values))

    def at(year: str) -> Column:
        return F.max(F.when(F.col("year") == F.col(year), F.col("value")))

    ends = long.groupBy("metric", "first_year", "last_year").agg(at("first_year").alias("first_value"), at("last_year").alias("last_value"))
    return ends.select(F.lit(series).alias("series"), "metric", "first_year", "last_year", "first_value", "last_value", (F.col("last_value") - F.col("first_value")).alias("change"))


def combined_leaderboard(state_gdp: DataFrame, country_gdp: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` largest economies among parents and countries."""
    left_out = [f"{CAPITAL_CODE}000", f"{TERRITORY_CODE}000"]
    latest = latest_parent_gdp(state_gdp, left_out=left_out).select(F.lit("parent").alias("kind"), "name", "gdp_billions")
    countries = country_gdp.where(F.col("gdp_billions").isNotNull()).select(F.lit("country").alias("kind"), F.col("country").alias("name"), "gdp_billions")
    rank = F.row_number().over(Window.orderBy(F.desc("gdp_billions"), "kind", "name"))
    return latest.unionByName(countries).select(rank.alias("rank"), "kind", "name", "gdp_billions").where(F.col("rank") <= k)


def extract_completeness(extract: DataFrame) -> DataFrame:
    """Per line and year of an extract: how many leaf areas have a number, are suppressed or are not available."""
    years = year_columns(extract)
    keyed = extract.withColumn("area_key", clean_area_key("GeoFIPS")).where(is_good_key("area_key") & is_leaf("area_key"))
    once = keyed.groupBy("TableName", "area_key", "LineCode").agg(F.min(F.struct(*years)).alias("r"))
    cells = once.select("TableName", "LineCode", F.inline(F.array(*[F.struct(F.lit(year_of(c)).alias("year"), F.col("r")[c].alias("raw")) for c in years])))
    number = to_number("raw").isNotNull()
    kinds = {"numbers": number, "not_available": F.col("raw").eqNullSafe("(NA)"), "suppressed": F.col("raw").eqNullSafe("(D)")}
    counted = cells.groupBy(F.col("TableName").alias("source"), F.col("LineCode").cast("int").alias("line_code"), F.col("year").cast("int").alias("year")).agg(
        F.count("*").alias("areas"), *[F.count_if(is_kind).alias(name) for name, is_kind in kinds.items()]
    )
    other = F.col("areas") - F.col("numbers") - F.col("not_available") - F.col("suppressed")
    return counted.withColumn("other", other).withColumn("numeric_share", F.col("numbers") / F.col("areas"))
