"""Urban classification codes delivered as an attribute-value table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.catalog import require_columns
from terrapanel.functions.keys import clean_area_key
from terrapanel.functions.numeric import to_number

CODE_ATTRIBUTE = "RUCC_2023"
LABEL_ATTRIBUTE = "Description"
POPULATION_ATTRIBUTE = "Population_2020"
METRO_MAX_CODE = 3


def urban_classes(df: DataFrame) -> DataFrame:
    """One row per area with urban code 1-9, its label, 2020 population and metro flag."""
    require_columns(df, ["FIPS", "State", "County_Name", "Attribute", "Value"], "urban_codes")
    keyed = df.withColumn("area_key", clean_area_key("FIPS"))
    attr, val = F.col("Attribute"), F.col("Value")
    wide = keyed.groupBy("area_key").agg(
        F.min("State").alias("parent_abbr"),
        F.min("County_Name").alias("area_name"),
        F.min(F.when((attr == CODE_ATTRIBUTE) & val.isNotNull(), val)).alias("_code"),
        F.min(F.when((attr == LABEL_ATTRIBUTE) & val.isNotNull(), val)).alias("urban_label"),
        F.min(F.when((attr == POPULATION_ATTRIBUTE) & val.isNotNull(), val)).alias("_pop"),
    )
    code = F.when(F.trim("_code").rlike(r"^[0-9]+$"), F.trim("_code").try_cast("int"))
    out = wide.select(
        "area_key", "parent_abbr", "area_name", code.alias("urban_code"), "urban_label",
        to_number(F.trim("_pop")).alias("population_2020"),
    ).where(F.col("urban_code").between(1, 9))
    return out.withColumn("metro", F.col("urban_code") <= METRO_MAX_CODE).select(
        "area_key", "parent_abbr", "area_name", "urban_code", "urban_label", "population_2020", "metro"
    )
