"""Profiles, audits and model statistics on small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from terrapanel.plans.atlas import outlier_atlas
from terrapanel.plans.classification import held_out_scores
from terrapanel.plans.panels import parent_panel
from terrapanel.plans.profiles import combined_leaderboard, extract_completeness, first_and_last, mobility_transitions, residual_profile


def test_parent_panel_by_hand(spark):
    gdp = spark.createDataFrame([
        ("01000", "Alba", 1, "2.0", "4.0", None), ("02000", "Bora", 1, "8.0", "(NA)", "9.0"), ("00000", "Nation", 1, "10", "10", "10"), ("91000", "Region", 1, "1", "1", "1"), ("01000", "Alba", 2, "7", "7", "7"),
    ], "GeoFIPS string, GeoName string, LineCode int, y2007 string, y2008 string, y2009 string")
    people = spark.createDataFrame([(a, y, 1000 * (1 + y - 2007)) for a in ("AL", "BO") for y in (1996, 2007, 2008, 2009)], "state_abbr string, year int, population long")
    research = spark.createDataFrame([("Alba", "FY", 10.0, 30.0), ("Bora", "FY", None, 5.0), ("Total", "FY", 10.0, 35.0)], "State string, Fiscal_Year string, y2007 double, y2009 double")
    firms = spark.createDataFrame([("AL", 2007, 2), ("AL", 2009, 3)], "state string, year int, f500_count int")
    links = spark.createDataFrame([("01", "Alba", "AL"), ("02", "Bora", "BO")], "parent_code string, parent_name string, parent_abbr string")
    got = {(r.state, r.year): r for r in parent_panel(gdp, people, research, firms, links).collect()}
    assert sorted(got) == [(s, y) for s in ("Alba", "Bora") for y in (2007, 2008, 2009)]
    assert got["Alba", 2008].research_spending == 20.0 and got["Bora", 2008].research_spending is None
    assert got["Alba", 2008].gdp_per_capita == 4e6 / 2000 and got["Alba", 2009].gdp is None and got["Bora", 2008].gdp is None
    assert [got["Alba", y].f500_count for y in (2007, 2008, 2009)] == [2, 0, 3] and got["Bora", 2009].f500_count == 0
    assert [got["Alba", y].f500_pct_change for y in (2007, 2008, 2009)] == [None, -1.0, None]


def test_leaderboard_leaves_out_capital_and_territory(spark):
    gdp = spark.createDataFrame([("01000", "Alba", 3, "2000"), ("11000", "Capital", 3, "9000"), ("72000", "Isle", 3, "9000"), ("02000", "Bora", 3, "1000")], "GeoFIPS string, GeoName string, LineCode int, y2024 string")
    countries = spark.createDataFrame([("Alba", 2.0), ("Zed", None), ("Carn", 1.5)], "country string, gdp_billions double")
    got = [tuple(r) for r in combined_leaderboard(gdp, countries, 3).orderBy("rank").collect()]
    assert got == [(1, "country", "Alba", 2.0), (2, "parent", "Alba", 2.0), (3, "country", "Carn", 1.5)]


def test_completeness_counts_each_kind_of_cell(spark):
    rows = [("01000001", "T", 1, "5", "(NA)"), ("01000001", "T", 1, "5", "(NA)"), (' "1000002"', "T", 1, "0", "(D)"), ("01000003", "T", 1, "x", None), ("01000000", "T", 1, "9", "9"), ("bad", "T", 1, "9", "9")]
    extract = spark.createDataFrame(rows, "GeoFIPS string, TableName string, LineCode int, y2001 string, y2002 string")
    got = sorted(tuple(r) for r in extract_completeness(extract).select("year", "areas", "numbers", "not_available", "suppressed", "other", "numeric_share").collect())
    assert got == [(2001, 3, 2, 0, 0, 1, pytest.approx(2 / 3)), (2002, 3, 0, 1, 1, 1, 0.0)]


def test_first_and_last_year_values(spark):
    rows = spark.createDataFrame([(2001, 1.0, None, 5), (2003, 9.0, 9.0, 5), (2002, 4.0, 2.5, 6)], "year int, gap double, share double, area_count long")
    got = sorted(tuple(r) for r in first_and_last(rows, "s").collect())
    assert got == [("s", "gap", 2001, 2003, 1.0, 9.0, 8.0), ("s", "share", 2001, 2003, None, 9.0, None)]


def test_transitions_and_residual_groups(spark):
    n = 120
    features = spark.range(n).select(
        F.format_string("%08d", "id").alias("area_key"), F.col("id").cast("double").alias("start_index"), (n - F.col("id")).cast("double").alias("recent_index"), F.lit(10.0).alias("population_2024"),
        *[F.col("id").cast("double").alias(c) for c in ("bachelors_or_higher_pct", "graduate_degree_pct", "management_science_arts_occupation_pct", "worked_from_home_pct", "broadband_pct", "poverty_pct", "gdp_per_resident")],
    )
    moves = mobility_transitions(features).collect()
    assert {(r.start_bin, r.end_bin) for r in moves if r.areas > 1} == {(i, 7 - i) for i in range(1, 7)}
    assert sum(r.areas for r in moves) == n and sum(r.share for r in moves) == pytest.approx(6)
    got = {r.group: r for r in residual_profile(features.select("area_key", F.col("start_index").alias("residual")), features).collect()}
    assert (got["overperformers"].areas, got["overperformers"].avg_residual, got["underperformers"].poverty_pct) == (50, 94.5, 24.5)
    assert got["middle"].areas == 12 and got["middle"].avg_residual == 59.5


def test_atlas_lists_the_largest_model_residuals(spark):
    measures = ("bachelors_or_higher_pct", "gdp_per_head_2023", "population_growth_pct", "poverty_pct")
    features = spark.range(9).select(
        F.format_string("%08d", "id").alias("area_key"), F.lit("Area").alias("area_name"), F.col("id").cast("double").alias("mobility"), F.col("id").cast("double").alias("start_index"),
        F.lit("mixed").alias("engine"), *[F.lit(1.0).alias(c) for c in measures],
    )
    residuals = spark.createDataFrame([(f"{i:08d}", r) for i, r in enumerate([0.0, 3.0, -40.0, 1.0, 50.0, 2.0, -1.0, 0.5])], "area_key string, residual double")
    got = {r.list: (r.area_key, r.residual) for r in outlier_atlas(features, residuals, 1).collect()}
    assert got == {"mobility_top": ("00000008", None), "mobility_bottom": ("00000000", 0.0), "residual_top": ("00000004", 50.0), "residual_bottom": ("00000002", -40.0)}


def test_random_labels_are_not_predicted_on_held_out_rows(spark):
    from terrapanel.plans.classification import LOGISTIC_FEATURES, auc_by_group

    rng = np.random.default_rng(8)
    rows = [(f"{i:08d}", float(rng.integers(2)), i % 5, *map(float, rng.normal(size=len(LOGISTIC_FEATURES)))) for i in range(40)]
    table = spark.createDataFrame(rows, f"area_key string, label double, fold int, {', '.join(f'{c} double' for c in LOGISTIC_FEATURES)}")
    auc = auc_by_group(held_out_scores(table, 10.0), []).first().auc
    assert 0.15 < auc < 0.8


def test_quarantined_rows_keep_their_cells(spark):
    from terrapanel.sources.extracts import ingest_extract

    rows = [("x1", "Nowhere", "T", 1, "5", "(NA)"), ("x1", "Nowhere", "T", 1, "6", "(NA)"), ("01000001", "A", "T", 1, "5", "7")]
    extract = spark.createDataFrame(rows, "GeoFIPS string, GeoName string, TableName string, LineCode int, y2001 string, y2002 string")
    series, bad = ingest_extract(extract)
    assert series.count() == 2 and sorted('"y2001":"5"' in r.raw_row for r in bad.collect()) == [False, True]
