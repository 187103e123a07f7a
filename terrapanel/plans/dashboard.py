"""The dashboard build: parent and area result tables from raw inputs, written in dependency order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from terrapanel.catalog import read_table
from terrapanel.plans import breakouts, panels
from terrapanel.plans.areas import output_concentration
from terrapanel.plans.parents import tail_gap, without_capital
from terrapanel.session import materialize
from terrapanel.sources.extracts import REQUIRED_COLUMNS as EXTRACT_COLUMNS
from terrapanel.sources.survey import AREA_MEASURES, survey_profiles

INPUTS = {
    "income_extract": EXTRACT_COLUMNS + ["y1969", "y2024"],
    "gdp_extract": EXTRACT_COLUMNS + ["y2001", "y2024"],
    "county_profile": ["NAME", "state", "county", *AREA_MEASURES],
    "state_gdp": ["GeoFIPS", "GeoName", "LineCode"],
    "state_population": ["state_abbr", "year", "population"],
    "state_research": ["State"],
    "firm_counts": ["state", "year", "f500_count"],
    "state_profile": ["NAME", "DP02_0068PE", "DP03_0062E", "DP03_0128PE", "DP05_0001E", "state"],
    "parent_links": ["parent_code", "parent_name", "parent_abbr"],
}

TABLES = [
    "parent_panel", "parent_snapshot", "tail_gap", "area_snapshot", "benchmark_index_panel",
    "pooled_index_panel", "output_concentration", "window_breakouts", "endpoint_breakouts",
]


def build_dashboard_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the nine result tables under ``out_dir`` (replacing earlier output).

    Every input and required column is checked before anything is written.
    Each table is written once and read back by the steps that depend on it, so
    the shared panels are computed once. Returns ``(table_name, row_count)``.
    """
    t = {name: read_table(spark, data_dir, name, cols) for name, cols in INPUTS.items()}
    counts: list[tuple[str, int]] = []

    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        counts.append((name, back.count()))
        return back

    panel = materialize(panels.parent_panel(
        t["state_gdp"], t["state_population"], t["state_research"], t["firm_counts"], t["parent_links"], keep_codes=True
    ))
    write("parent_panel", panel.drop("parent_code", "parent_abbr"))
    write("parent_snapshot", panels.parent_snapshot(panel, t["state_profile"]).drop("parent_code"))
    write("tail_gap", tail_gap(without_capital(panel)))
    output = panels.area_output_panel(t["gdp_extract"])
    survey = survey_profiles(t["county_profile"])
    write("area_snapshot", panels.area_snapshot(survey, output, t["state_profile"]))
    bench = write("benchmark_index_panel", panels.benchmark_index_panel(t["income_extract"], t["state_profile"]))
    pooled = write("pooled_index_panel", panels.pooled_index_panel(t["gdp_extract"], t["income_extract"], t["state_profile"]))
    write("output_concentration", output_concentration(output))
    write("window_breakouts", breakouts.window_breakouts(bench))
    write("endpoint_breakouts", breakouts.endpoint_breakouts(pooled))
    schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(counts, schema)
