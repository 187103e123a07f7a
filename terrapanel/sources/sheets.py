"""Parent-level sheets: parent GDP, population, research spending, large-firm counts.

These tables hold one row per parent (a 2-digit code, so at most 100 parents)
and year; they do not grow with the number of areas. Joins against them may
broadcast them, and windows over parents stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.catalog import require_columns
from terrapanel.functions.keys import clean_area_key
from terrapanel.functions.numeric import to_number
from terrapanel.operators.reshape import unpivot_years, year_columns

NATION_KEY5 = "00000"
TOTAL_ROW = "Total"
TERRITORY_CODE = "72"
CAPITAL_CODE = "11"


def parent_key5(col: str = "GeoFIPS"):
    return clean_area_key(col, length=5)


def is_parent_row5(key) -> object:
    k = F.col(key) if isinstance(key, str) else key
    return k.rlike(r"^[0-9]{2}000$") & (k != NATION_KEY5) & ~k.startswith("9")


def parent_directory(parent_links: DataFrame) -> DataFrame:
    """``parent_code, parent_name, parent_abbr`` for every linked parent, one row each."""
    require_columns(parent_links, ["parent_code", "parent_name", "parent_abbr"], "parent_links")
    return parent_links.select("parent_code", "parent_name", "parent_abbr").dropDuplicates(["parent_code"])


def parent_gdp_long(state_gdp: DataFrame, line: int) -> DataFrame:
    """``(parent_key5, geo_name, year, value)`` for one line of the parent GDP sheet, parents only."""
    require_columns(state_gdp, ["GeoFIPS", "GeoName", "LineCode"], "state_gdp")
    rows = state_gdp.where(F.col("LineCode") == line).withColumn("parent_key5", parent_key5())
    rows = rows.where(is_parent_row5("parent_key5"))
    long = unpivot_years(rows, ["parent_key5", "GeoName"], year_columns(rows))
    return long.select("parent_key5", F.col("GeoName").alias("geo_name"), "year", to_number("raw").alias("value"))


def research_long(state_research: DataFrame, directory: DataFrame, interpolate_year: int = 2008) -> DataFrame:
    """``(parent_name, year, research_spending)``; the missing year is the mean of its neighbours.

    The total row and the territory are dropped. The interpolated value is null
    when either neighbour is null or absent.
    """
    require_columns(state_research, ["State"], "state_research")
    rows = state_research.where(F.col("State") != TOTAL_ROW)
    named = rows.join(F.broadcast(directory.select("parent_code", F.col("parent_name").alias("State"))), "State", "left")
    named = named.where(~F.col("parent_code").eqNullSafe(TERRITORY_CODE))
    cols = year_columns(named)
    long = unpivot_years(named, ["State"], cols).select(
        F.col("State").alias("parent_name"), "year", F.col("raw").cast("double").alias("research_spending")
    )
    if f"y{interpolate_year}" in cols:
        return long
    lo, hi = interpolate_year - 1, interpolate_year + 1
    filled = long.where(F.col("year").isin(lo, hi)).groupBy("parent_name").agg(
        F.max(F.when(F.col("year") == lo, F.col("research_spending"))).alias("_a"),
        F.max(F.when(F.col("year") == hi, F.col("research_spending"))).alias("_b"),
        F.count_if(F.col("year") == lo).alias("_ha"),
        F.count_if(F.col("year") == hi).alias("_hb"),
    ).select(
        "parent_name", F.lit(interpolate_year).alias("year"),
        F.when((F.col("_ha") > 0) & (F.col("_hb") > 0), (F.col("_a") + F.col("_b")) / 2.0).alias("research_spending"),
    )
    return long.unionByName(filled)


def firm_counts_dense(firm_counts: DataFrame, directory: DataFrame) -> DataFrame:
    """Every linked parent times every year of the firm table's span.

    Absent counts are 0; ``f500_pct_change`` is the change from the previous year,
    null on the first year or after a zero.
    """
    require_columns(firm_counts, ["state", "year", "f500_count"], "firm_counts")
    base = firm_counts.groupBy(F.col("state").alias("parent_abbr"), F.col("year").cast("int").alias("year")).agg(F.max("f500_count").cast("int").alias("f500_count"))
    years = base.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).where("lo IS NOT NULL").select(F.explode(F.sequence("lo", "hi")).alias("year"))
    # At most 100 parents, and one row per year.
    grid = directory.select("parent_abbr").distinct().crossJoin(F.broadcast(years))
    dense = grid.join(base, ["parent_abbr", "year"], "left").withColumn("f500_count", F.coalesce("f500_count", F.lit(0)))
    prev = F.lag("f500_count").over(Window.partitionBy("parent_abbr").orderBy("year"))
    return dense.withColumn("f500_pct_change", F.try_divide(F.col("f500_count").cast("double"), prev.cast("double")) - 1.0)
