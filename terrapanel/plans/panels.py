"""Entity-by-year panels: parent panel and snapshot, area output and index panels.

Area panels are built from one grouped row per area (see
:func:`terrapanel.sources.extracts.area_lines`); when two extracts are needed
they are joined per area while still wide, then exploded to years once. Both
sides come out of an aggregate hash-partitioned by ``area_key``, so the join
needs no further shuffle, and later per-area aggregates reuse it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.functions.keys import parent_of
from terrapanel.functions.numeric import safe_div, to_number
from terrapanel.operators.reshape import year_columns, year_of
from terrapanel.sources.extracts import area_lines, check_extract, line_years, national_series
from terrapanel.sources.sheets import (
    CAPITAL_CODE,
    TERRITORY_CODE,
    firm_counts_dense,
    parent_directory,
    parent_gdp_long,
    research_long,
)
from terrapanel.sources.survey import parent_survey

POPULATION_YEARS = (1997, 2024)


# ---------------------------------------------------------------- parents

def parent_panel(
    state_gdp: DataFrame,
    state_population: DataFrame,
    state_research: DataFrame,
    firm_counts: DataFrame,
    links: DataFrame,
    keep_codes: bool = False,
) -> DataFrame:
    """Parent x year: real GDP, population, research spending and large-firm counts.

    Inner join of the four sheets on parent and year. ``links`` ties each
    parent's code and name to the abbreviation that the population and firm sheets use.
    """
    directory = parent_directory(links)
    gdp = parent_gdp_long(state_gdp, 1).join(
        F.broadcast(directory.select(F.col("parent_name").alias("geo_name"), "parent_code", "parent_name")), "geo_name"
    ).select("parent_code", "parent_name", "year", F.col("value").alias("gdp"))
    pop = state_population.where(F.col("year").between(*POPULATION_YEARS)).select(
        F.col("state_abbr").alias("parent_abbr"), F.col("year").cast("int").alias("year"), F.col("population").cast("long").alias("population")
    ).dropDuplicates(["parent_abbr", "year"])
    pop = pop.join(F.broadcast(directory.select("parent_abbr", F.col("parent_name").alias("pop_name"))), "parent_abbr")
    research = research_long(state_research, directory)
    firms = firm_counts_dense(firm_counts, directory).join(
        F.broadcast(directory.select("parent_abbr", F.col("parent_name").alias("firm_name"))), "parent_abbr"
    )
    panel = (
        gdp.join(pop, (gdp.parent_name == pop.pop_name) & (gdp.year == pop.year))
        .drop(pop.year)
        .join(research, ["parent_name", "year"])
        .join(firms.drop("parent_abbr"), (F.col("parent_name") == F.col("firm_name")) & (gdp.year == firms.year))
        .drop(firms.year)
    )
    gdp_dollars = F.col("gdp") * 1e6
    out = panel.select(
        F.col("parent_name").alias("state"),
        gdp.year.cast("int").alias("year"),
        "gdp",
        "population",
        gdp_dollars.alias("gdp_1000000"),
        safe_div(gdp_dollars, F.col("population")).alias("gdp_per_capita"),
        "research_spending",
        F.col("f500_count").cast("int").alias("f500_count"),
        "f500_pct_change",
        "parent_code",
        "parent_abbr",
    )
    if keep_codes:
        return out
    return out.drop("parent_code", "parent_abbr")


def latest_rows(panel: DataFrame, period: str = "year") -> DataFrame:
    """Rows at the global latest period (not each entity's latest)."""
    latest = panel.agg(F.max(period).alias("_latest"))
    return panel.join(F.broadcast(latest), F.col(period) == F.col("_latest")).drop("_latest")


def parent_snapshot(panel_with_codes: DataFrame, state_profile: DataFrame) -> DataFrame:
    """Latest panel year with per-head rates and parent survey measures, without the capital district."""
    latest = latest_rows(panel_with_codes).where(~F.col("parent_code").eqNullSafe(CAPITAL_CODE))
    survey = parent_survey(state_profile).drop("parent_code")
    joined = latest.join(F.broadcast(survey), latest.state == survey.parent_name, "left")
    return joined.select(
        "state", "year", "gdp", "population", "gdp_per_capita", "research_spending",
        safe_div(F.col("research_spending") * 1000.0, F.col("population")).alias("rd_per_capita"),
        "f500_count",
        safe_div(F.col("f500_count") * 1e6, F.col("population")).alias("f500_per_million"),
        "bachelors_or_higher_pct", "median_household_income", "poverty_pct", "survey_population",
        "parent_code",
    )


# ---------------------------------------------------------------- areas

def area_output_panel(gdp_extract: DataFrame) -> DataFrame:
    """Current-dollar GDP (line 3, thousands) per leaf area and year, in dollars."""
    check_extract(gdp_extract, "gdp_extract")
    years = [year_of(c) for c in year_columns(gdp_extract)]
    wide = area_lines(gdp_extract, [3])
    long = line_years(wide, 3, years, ids=[F.col("line_3.GeoName").alias("area_name")])
    value = to_number("raw")
    return long.where(value.isNotNull()).select("area_key", "area_name", "year", (value * 1000.0).alias("gdp"))


def surveyed_parents(state_profile: DataFrame, exclude: tuple[str, ...] = (TERRITORY_CODE,)) -> DataFrame:
    """``(parent_code, parent_name)`` of surveyed parents; at most 100 rows."""
    p = state_profile.select(F.col("state").alias("parent_code"), F.col("NAME").alias("parent_name"))
    return p.where(~F.col("parent_code").isin(*exclude)).dropDuplicates(["parent_code"])


def income_lines(income_extract: DataFrame, state_profile: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Leaf areas of surveyed parents (territory excluded) with their population and income lines, of all years or some ``columns``."""
    check_extract(income_extract, "income_extract")
    wide = area_lines(income_extract, [2, 3], years=columns).withColumn("parent_code", parent_of("area_key"))
    return wide.join(F.broadcast(surveyed_parents(state_profile)), "parent_code")


def benchmark_index_panel(income_extract: DataFrame, state_profile: DataFrame) -> DataFrame:
    """Income per head per area and year, indexed to the published national row (= 100)."""
    years = [year_of(c) for c in year_columns(income_extract)]
    wide = income_lines(income_extract, state_profile)
    items = F.array(
        *[
            F.struct(
                F.lit(y).alias("year"),
                F.col("line_2")[f"y{y}"].alias("_pop"),
                F.col("line_3")[f"y{y}"].alias("_inc"),
            )
            for y in years
        ]
    )
    long = wide.where(F.col("line_3").isNotNull()).select(
        "area_key", F.col("line_3.GeoName").alias("area_name"), "parent_code", "parent_name", F.inline(items)
    )
    income = to_number("_inc")
    long = long.where(income.isNotNull()).select(
        "area_key", "area_name", "year", to_number("_pop").alias("population"), income.alias("income_per_head"),
        "parent_code", "parent_name",
    )
    national = national_series(income_extract, 3, "national_income_per_head")
    # One row per year column: a bounded broadcast.
    out = long.join(F.broadcast(national), "year", "left")
    return out.select(
        "area_key", "area_name", "year", "population", "income_per_head", "parent_code", "parent_name",
        "national_income_per_head",
        (safe_div(F.col("income_per_head"), F.col("national_income_per_head")) * 100.0).alias("income_index"),
    )


def pooled_index_panel(
    gdp_extract: DataFrame, income_extract: DataFrame, state_profile: DataFrame, keep_parent: bool = False, only: tuple[int, ...] | None = None
) -> DataFrame:
    """GDP per head indexed to the pooled rate of all areas with GDP and population that year.

    The area needs a benchmark panel row that year (an income-per-head number),
    a positive population and a GDP number. With ``only`` the panel has these
    years alone, and no other year is read.
    """
    check_extract(gdp_extract, "gdp_extract")
    years = [year_of(c) for c in year_columns(gdp_extract) if c in income_extract.columns and (only is None or year_of(c) in only)]
    if only is not None and not years:
        return pooled_index_panel(gdp_extract, income_extract, state_profile, keep_parent).limit(0)
    columns = [f"y{y}" for y in years]
    inc = income_lines(income_extract, state_profile, columns)
    gdp = area_lines(gdp_extract, [3], years=columns).select("area_key", F.col("line_3").alias("gdp_3"))
    wide = inc.join(gdp, "area_key")
    items = F.array(
        *[
            F.struct(
                F.lit(y).alias("year"),
                F.col("line_2")[f"y{y}"].alias("_pop"),
                F.col("line_3")[f"y{y}"].alias("_inc"),
                F.col("gdp_3")[f"y{y}"].alias("_gdp"),
            )
            for y in years
        ]
    )
    long = wide.select("area_key", "parent_code", F.inline(items))
    pop, gdp_v = to_number("_pop"), to_number("_gdp") * 1000.0
    long = long.where(to_number("_inc").isNotNull() & (pop > 0) & gdp_v.isNotNull()).select(
        "area_key", "parent_code", "year", gdp_v.alias("gdp"), pop.alias("population")
    )
    bench = long.groupBy("year").agg(
        (F.sum("gdp") / F.sum("population")).alias("benchmark_gdp_per_head")
    )
    # One row per year: a bounded broadcast.
    out = long.join(F.broadcast(bench), "year").select(
        "area_key", "year", "gdp", "population",
        (F.col("gdp") / F.col("population")).alias("gdp_per_head"),
        "benchmark_gdp_per_head",
        (F.col("gdp") / F.col("population") / F.col("benchmark_gdp_per_head") * 100.0).alias("gdp_index"),
        "parent_code",
    )
    return out if keep_parent else out.drop("parent_code")


def area_snapshot(survey: DataFrame, output_panel: DataFrame, state_profile: DataFrame, year: int = 2023) -> DataFrame:
    """Survey areas with positive population joined to their GDP of ``year``."""
    rows = survey.where(F.col("survey_population") > 0).join(
        output_panel.where(F.col("year") == year).select("area_key", "gdp"), "area_key"
    ).withColumn("parent_code", parent_of("area_key"))
    parent = rows.groupBy("parent_code").agg(
        safe_div(F.sum("gdp"), F.sum("survey_population")).alias("parent_gdp_per_head")
    )
    degree = parent_survey(state_profile).select("parent_code", F.col("bachelors_or_higher_pct").alias("parent_degree_pct"))
    out = rows.join(F.broadcast(parent), "parent_code", "left").join(F.broadcast(degree), "parent_code", "left")
    return out.select(
        "area_key", "name", "survey_population", "gdp",
        safe_div(F.col("gdp"), F.col("survey_population")).alias("gdp_per_resident"),
        "bachelors_or_higher_pct", "median_household_income", "poverty_pct",
        "parent_gdp_per_head", "parent_degree_pct",
    )
