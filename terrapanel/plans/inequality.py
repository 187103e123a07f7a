"""How unequal incomes are among areas, and how much of that lies between parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inequality_decomposition(panel: DataFrame) -> DataFrame:
    """Theil index of income among areas per year, split into its parts between and within parents.

    ``panel`` has one row per area and year with ``population`` and
    ``income_per_head``; rows without both above zero take no part. One aggregate per
    parent and year carries all that is needed: with a parent's income Y, its sum of
    y * ln(y / n) over areas, and its population, every term of the index follows.
    """
    rows = panel.where((F.col("population") > 0) & (F.col("income_per_head") > 0))
    income = F.col("population") * F.col("income_per_head")
    parents = rows.groupBy("year", "parent_code").agg(
        F.count("*").alias("areas"), F.sum(income).alias("income"), F.sum("population").alias("people"), F.sum(income * F.log("income_per_head")).alias("spread"),
        F.min("income_per_head").alias("low"), F.max("income_per_head").alias("high"),
    )
    years = parents.groupBy("year").agg(
        F.sum("areas").alias("areas"), F.count("*").alias("parents"), F.sum("income").alias("income"), F.sum("people").alias("people"), F.sum("spread").alias("spread"),
        F.sum(F.col("income") * F.log(F.col("income") / F.col("people"))).alias("between"), F.min("low").alias("low"), F.max("high").alias("high"),
    )
    mean = F.log(F.col("income") / F.col("people"))
    alike = F.col("low") == F.col("high")
    theil = F.when(alike, 0.0).otherwise(F.col("spread") / F.col("income") - mean)
    between = F.when(alike, 0.0).otherwise(F.col("between") / F.col("income") - mean)
    return years.select(
        F.col("year").cast("int").alias("year"), F.col("areas").cast("long").alias("areas"), F.col("parents").cast("long").alias("parents"), theil.alias("theil"),
        between.alias("between_parents"), (theil - between).alias("within_parents"), F.when(~alike, F.try_divide(between, theil)).alias("between_share"),
    )
