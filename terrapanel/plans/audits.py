"""Checks of the extracts before anything is built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.functions.keys import clean_area_key, is_good_key, is_leaf, parent_of
from terrapanel.functions.numeric import to_number
from terrapanel.operators.reshape import year_columns, year_of


def parent_totals(extract: DataFrame, lines: list[int] | None = None) -> DataFrame:
    """Published parent totals of an extract beside the sums of the parents' areas, per line and year.

    ``lines`` are the line codes whose areas add up (default: all). Both come from
    one aggregate over the cleaned rows, keyed by parent, line and year.
    """
    years = year_columns(extract)
    rows = extract.where(F.col("LineCode").isin(lines)) if lines else extract
    rows = rows.withColumn("area_key", clean_area_key("GeoFIPS")).where(is_good_key("area_key") & ~F.col("area_key").startswith("9") & (F.col("area_key") != "00000000"))
    once = rows.groupBy("TableName", "area_key", "LineCode").agg(F.min(F.struct(*years)).alias("r"))
    cells = F.array(*[F.struct(F.lit(year_of(c)).alias("year"), to_number(F.col("r")[c]).alias("value")) for c in years])
    long = once.select(F.col("TableName").alias("source"), F.col("LineCode").cast("int").alias("line_code"), parent_of("area_key").alias("parent_code"), is_leaf("area_key").alias("leaf"), F.inline(cells))
    leaf, value = F.col("leaf"), F.col("value")
    sums = long.groupBy("source", "line_code", "parent_code", F.col("year").cast("int").alias("year")).agg(
        F.max(F.when(~leaf, value)).alias("published"), F.count_if(leaf).alias("areas"), F.count_if(leaf & value.isNull()).alias("missing_areas"),
        F.sum(F.when(leaf, value)).alias("areas_total"),
    )
    gap = F.col("published") - F.col("areas_total")
    return sums.where(F.col("published").isNotNull()).withColumn("gap", gap).withColumn("gap_pct", F.try_divide("gap", "published") * 100.0)


def parent_total_check(income: DataFrame, gdp: DataFrame, industry: DataFrame) -> DataFrame:
    """The published totals of all lines that add up: income and population, current-dollar GDP, and every industry."""
    return reduce(DataFrame.unionByName, [parent_totals(income, [1, 2]), parent_totals(gdp, [3]), parent_totals(industry)])
