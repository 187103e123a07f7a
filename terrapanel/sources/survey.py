"""Survey profiles as a survey API returns them: all text, coded missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.catalog import require_columns
from terrapanel.functions.keys import clean_area_key
from terrapanel.functions.numeric import to_number

# Survey variable codes and the measure names they become, in survey order.
AREA_MEASURES = {
    "DP02_0066PE": "graduate_degree_pct",
    "DP02_0067PE": "high_school_or_higher_pct",
    "DP02_0068PE": "bachelors_or_higher_pct",
    "DP02_0084PE": "moved_from_different_area_pct",
    "DP02_0094PE": "foreign_born_pct",
    "DP02_0154PE": "broadband_pct",
    "DP03_0009PE": "unemployment_pct",
    "DP03_0024PE": "worked_from_home_pct",
    "DP03_0025E": "mean_commute_minutes",
    "DP03_0027PE": "management_science_arts_occupation_pct",
    "DP03_0041PE": "professional_scientific_industry_pct",
    "DP03_0062E": "median_household_income",
    "DP03_0128PE": "poverty_pct",
    "DP04_0089E": "median_home_value",
    "DP05_0018E": "median_age",
    "DP05_0001E": "survey_population",
}

# Parent-level survey: the same codes, a subset of measures.
PARENT_MEASURES = {
    "DP02_0068PE": "bachelors_or_higher_pct",
    "DP03_0062E": "median_household_income",
    "DP03_0128PE": "poverty_pct",
    "DP05_0001E": "survey_population",
}

MEASURE_NAMES = list(AREA_MEASURES.values())


def survey_profiles(df: DataFrame) -> DataFrame:
    """One row per area: ``area_key``, ``name`` and the 16 measures as doubles.

    A measure is a number only when its text is a plain non-negative number;
    sentinels such as ``-666666666``, ``N`` and nulls become null. Exact repeats
    and repeated keys collapse to the smallest row.
    """
    present = [c for c in AREA_MEASURES if c in df.columns]
    require_columns(df, ["NAME", "state", "county"], "county_profile")
    keyed = df.withColumn("area_key", clean_area_key(F.concat(F.col("state"), F.col("county"))))
    one = keyed.groupBy("area_key").agg(F.min(F.struct("NAME", *present)).alias("r"))
    return one.select(
        "area_key",
        F.col("r.NAME").alias("name"),
        *[
            (to_number(F.col(f"r.{code}"), negative_is_null=True) if code in present else F.lit(None).cast("double")).alias(name)
            for code, name in AREA_MEASURES.items()
        ],
    )


def parent_survey(df: DataFrame) -> DataFrame:
    """Parent survey rows: ``parent_code``, ``parent_name`` and four measures."""
    require_columns(df, ["NAME", "state"], "state_profile")
    return df.select(
        F.col("state").alias("parent_code"),
        F.col("NAME").alias("parent_name"),
        *[
            (to_number(F.col(code), negative_is_null=True) if code in df.columns else F.lit(None).cast("double")).alias(name)
            for code, name in PARENT_MEASURES.items()
        ],
    ).dropDuplicates(["parent_code"])
