"""The education study: how the share of graduates goes with income across larger areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.operators.stats import weighted_corr
from terrapanel.plans.profiles import residual_profile
from terrapanel.plans.regression import FOCUS, education_incremental_r2, partial_residuals
from terrapanel.plans.study import write_study_tables

OUTCOMES = ("end_index", "mobility")


def education_income_study(spark: SparkSession, features: DataFrame, residuals: DataFrame, out_dir: str) -> DataFrame:
    """Writes the study's four tables under ``out_dir``, replacing earlier output; returns their row counts.

    ``features`` are the mobility features, ``residuals`` those of the forest model. The study covers areas with a
    graduate share and a GDP per resident; the profile of the model's largest misses covers all areas of the model.
    """
    base = features.withColumnRenamed("recent_index", "end_index").where(F.col(FOCUS).isNotNull() & F.col("gdp_per_resident").isNotNull())

    def netted() -> DataFrame:
        net = partial_residuals(base, ("end_index", FOCUS)).select("area_key", "end_index_residual", f"{FOCUS}_residual")
        return base.select("area_key", "area_name", "parent_name", "population_2024", FOCUS, "end_index", "mobility").join(net, "area_key", "left")

    return write_study_tables(spark, {
        "education_diagnostics": lambda: education_incremental_r2(spark, base, OUTCOMES),
        "education_partial_residuals": netted,
        "residual_profile": lambda: residual_profile(residuals, features),
        "output_income_correlation": lambda: weighted_corr(base, "gdp_per_resident", "income_per_head_2024", "population_2024"),
    }, out_dir)
