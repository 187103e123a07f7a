"""Model input tables: per-area mobility features and the parent cross-section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.functions.numeric import safe_div
from terrapanel.plans.composition import GROUPS
from terrapanel.plans.mobility import BASELINE, LAST_YEAR, MIN_POPULATION, RECENT
from terrapanel.sources.survey import MEASURE_NAMES

SURVEY_FEATURES = [m for m in MEASURE_NAMES if m != "survey_population"]
GROUP_FEATURES = [f"group_{g}" for g in GROUPS]
# 27 numeric model features: history, output, survey and industry structure.
NUMERIC_FEATURES = [
    "start_index", "log_population_start", "population_growth_pct", "log_gdp_per_head",
    *SURVEY_FEATURES, *GROUP_FEATURES, "specialization_gap",
]
CATEGORICAL_FEATURES = ["parent_code", "urban_code", "engine"]


def larger_areas(panel: DataFrame, min_population: float = MIN_POPULATION, first: int = 1969, last: int = LAST_YEAR) -> DataFrame:
    """History of the areas with a last-year population of at least ``min_population`` and a mobility value.

    ``mobility`` is the mean index over the recent window minus that over the baseline window; there is also the
    single-year version (last minus first year).
    """
    y = F.col("year")
    per = panel.groupBy("area_key").agg(
        F.min("area_name").alias("area_name"),
        F.min("parent_code").alias("parent_code"),
        F.min("parent_name").alias("parent_name"),
        F.avg(F.when(y.between(*BASELINE), F.col("income_index"))).alias("start_index"),
        F.avg(F.when(y.between(*RECENT), F.col("income_index"))).alias("recent_index"),
        F.max(F.when(y == first, F.col("income_index"))).alias("_i_first"),
        F.max(F.when(y == last, F.col("income_index"))).alias("current_index"),
        F.max(F.when(y == last, F.col("income_per_head"))).alias("income_per_head_2024"),
        F.max(F.when(y == first, F.col("population"))).alias("population_start"),
        F.avg(F.when(y.between(*BASELINE), F.col("population"))).alias("_pop_base"),
        F.max(F.when(y == last, F.col("population"))).alias("population_2024"),
    )
    return per.where(F.col("population_2024") >= min_population).select(
        "*",
        (F.col("recent_index") - F.col("start_index")).alias("mobility"),
        (F.col("current_index") - F.col("_i_first")).alias("mobility_single_year"),
        F.when(F.col("population_start") > 0, F.log("population_start")).alias("log_population_start"),
        F.when(F.col("_pop_base") > 0, F.log("_pop_base")).alias("log_baseline_population"),
        ((safe_div(F.col("population_2024"), F.col("_pop_base")) - 1.0) * 100.0).alias("population_growth_pct"),
        ((safe_div(F.col("population_2024"), F.col("population_start")) - 1.0) * 100.0).alias("population_change_pct"),
        F.greatest(F.col("population_2024"), F.lit(1.0)).alias("weight"),
    ).where(F.col("mobility").isNotNull()).drop("_i_first", "_pop_base")


def mobility_features(
    panel: DataFrame,
    pooled: DataFrame,
    survey: DataFrame,
    classes: DataFrame,
    composition: DataFrame,
    specialization: DataFrame,
    snapshot: DataFrame,
    min_population: float = MIN_POPULATION,
    last: int = LAST_YEAR,
    gdp_year: int = 2023,
) -> DataFrame:
    """One row per larger area (see :func:`larger_areas`) with output, survey, urban and industry features.

    Side tables are left-joined per area, so missing survey, urban or industry rows give nulls.
    """
    gdp = pooled.where(F.col("year") == gdp_year).select("area_key", F.col("gdp_per_head").alias("gdp_per_head_2023"))
    comp = composition.where(F.col("year") == last).select("area_key", *GROUP_FEATURES, "engine", "engine_share")
    out = (
        larger_areas(panel, min_population, last=last).join(gdp, "area_key", "left")
        .join(survey.drop("name"), "area_key", "left")
        .join(snapshot.select("area_key", "gdp_per_resident"), "area_key", "left")
        .join(classes.select("area_key", "urban_code", "urban_label", "metro"), "area_key", "left")
        .join(comp, "area_key", "left")
        .join(specialization, "area_key", "left")
    )
    return out.withColumn("log_gdp_per_head", F.when(F.col("gdp_per_head_2023") > 0, F.log("gdp_per_head_2023")))


SEGMENT_FEATURES = [
    "start_index", "mobility", "population_change_pct", "bachelors_or_higher_pct",
    "median_household_income", "gdp_per_head_2023", "poverty_pct",
]
