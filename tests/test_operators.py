"""Hand-computed cases for the column functions and operators."""

import math

import pytest
from pyspark.sql import functions as F

from terrapanel.functions.arrays import row_argmax, row_sum
from terrapanel.functions.formatting import format_value
from terrapanel.functions.keys import clean_area_key, is_good_key, is_leaf
from terrapanel.functions.numeric import to_number
from terrapanel.operators.clean import standardize, trim_rare_outliers, winsorize
from terrapanel.operators.ranking import rank_table, with_rank, with_ranks
from terrapanel.operators.stats import equal_width_bin, pearson, weighted_summary
from terrapanel.plans.areas import premium_decomposition
from terrapanel.plans.mobility import quantile_bins
from terrapanel.sources.sheets import firm_counts_dense, research_long


def test_survey_numbers(spark):
    df = spark.createDataFrame([(s,) for s in ["12", "(NA)", "(D)", "NaN", "1d", "-5", None, "3.25"]], "x string")
    got = [r[0] for r in df.select(to_number("x", negative_is_null=True)).collect()]
    assert got == [12.0, None, None, None, None, None, None, 3.25]


def test_area_keys(spark):
    df = spark.createDataFrame([(' "01000001"',), ("1000001",), ("01000000",), ("123456789",), ("12 34",)], "k string")
    rows = df.select(clean_area_key("k").alias("a")).select("a", is_good_key("a").alias("g"), is_leaf("a").alias("l")).collect()
    assert [(r.a, r.g) for r in rows] == [("01000001", True), ("01000001", True), ("01000000", True), ("123456789", False), ("00001234", True)]
    assert [r.l for r in rows[:3]] == [True, True, False]


def test_competition_rank_and_average_rank(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([30.0, 20.0, 20.0, 10.0, None])], "k int, v double")
    got = {r.k: r.r for r in with_rank(df, "v", "r").collect()}
    assert got == {0: 1, 1: 2, 2: 2, 3: 4, 4: None}
    df2 = spark.createDataFrame([(i, v) for i, v in enumerate([10.0, 20.0, 20.0, 30.0])], "k int, v double")
    pct = {r.k: r.p for r in with_rank(df2, "v", "p", kind="percentile").collect()}
    assert pct == {0: 25.0, 1: 62.5, 2: 62.5, 3: 100.0}


def test_rank_table_matches_sorting_with_heavy_ties(spark):
    # A value holding a third of the rows, spread over many partitions.
    vals = [5.0] * 300 + [float(i) for i in range(600)] + [-3.5, 1e12, 0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k int, v double").repartition(7)
    got = {r.k: r.r for r in with_rank(df, "v", "r").collect()}
    for i, v in enumerate(vals):
        assert got[i] == 1 + sum(1 for w in vals if w > v)


def test_grouped_ranks_and_many_columns(spark):
    df = spark.createDataFrame([("a", 1, 3.0, 1.0), ("a", 2, 1.0, 1.0), ("b", 3, 2.0, 5.0), ("b", 4, 2.0, 4.0)], "g string, k int, x double, y double")
    out = {r.k: (r.rx, r.ry) for r in with_ranks(df, ["k"], {"x": "rx", "y": "ry"}, by=["g"]).collect()}
    assert out == {1: (1, 1), 2: (2, 1), 3: (1, 1), 4: (1, 2)}


def test_winsorize_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 8.0, None]], "x double")
    got = [r.x for r in winsorize(df, ["x"], 0.25, 0.75).collect()]
    assert got == [1.75, 2.0, 4.0, 5.0, None]


def test_standardize_population_sd(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, c double")
    rows = standardize(df, ["x", "c"]).collect()
    assert [round(r.x, 4) for r in rows] == [-1.2247, 0.0, 1.2247]
    assert [r.c for r in rows] == [0.0, 0.0, 0.0]


def test_trim_rare_outliers_cap(spark):
    base = [("p", float(i)) for i in range(1, 21)]
    two = spark.createDataFrame(base + [("p", 1000.0), ("p", 1000.0)], "g string, v double")
    assert trim_rare_outliers(two, "g", "v").count() == 20
    three = spark.createDataFrame(base + [("p", 1000.0)] * 3, "g string, v double")
    assert trim_rare_outliers(three, "g", "v").count() == 23


def test_weighted_summary(spark):
    df = spark.createDataFrame([("g", 10.0, 1.0), ("g", 20.0, 3.0)], "g string, x double, w double")
    r = weighted_summary(df, ["g"], "x", "w").collect()[0]
    assert r.weighted_mean == 17.5 and r.median == 15.0 and r.areas == 2


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert df.agg(pearson("x", "y").alias("r")).collect()[0].r is None


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(0.0,), (10.0,)], "x double")
    got = [r.b for r in df.select(equal_width_bin(F.col("x"), F.lit(0.0), F.lit(10.0), 5).alias("b")).collect()]
    assert got == [1, 5]


def test_row_argmax_skips_nulls_first_wins(spark):
    df = spark.createDataFrame([(None, 2.0, 2.0)], "a double, b double, c double")
    r = df.select(row_argmax({"a": F.col("a"), "b": F.col("b"), "c": F.col("c")}).alias("m"), row_sum([F.col("a"), F.col("b"), F.col("c")]).alias("s")).collect()[0]
    assert r.m["name"] == "b" and r.s == 4.0


def test_format_missing(spark):
    df = spark.createDataFrame([(None,), (1.26,)], "x double")
    assert [r[0] for r in df.select(format_value("x")).collect()] == ["n/a", "1.3"]


def test_quantile_bins_merge_repeated_edges(spark):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate([1.0, 1.0, 1.0, 1.0, 2.0, 3.0])], "area_key string, s double")
    rows = {r.area_key: r.bin for r in quantile_bins(df, "s").collect()}
    assert rows["0"] == 1 and rows["5"] == max(rows.values())


def test_research_interpolation(spark):
    directory = spark.createDataFrame([("01", "A", "AA"), ("02", "B", "BB")], "parent_code string, parent_name string, parent_abbr string")
    df = spark.createDataFrame([("A", "x", 10.0, 20.0), ("B", "x", 10.0, None), ("Total", "x", 1.0, 1.0)], "State string, Fiscal_Year string, y2007 double, y2009 double")
    got = {r.parent_name: r.research_spending for r in research_long(df, directory).where("year = 2008").collect()}
    assert got == {"A": 15.0, "B": None}


def test_firm_counts_densified_and_changes(spark):
    df = spark.createDataFrame([("AA", 2001, 0), ("AA", 2002, 2), ("AA", 2003, 3), ("AA", 2005, 3), ("BB", 2003, 1)], "state string, year int, f500_count int")
    rows = {(r.parent_abbr, r.year): (r.f500_count, r.f500_pct_change) for r in firm_counts_dense(df, spark.createDataFrame([("AA",), ("BB",)], "parent_abbr string")).collect()}
    assert rows[("AA", 2001)] == (0, None) and rows[("AA", 2002)] == (2, None)
    assert rows[("AA", 2003)] == (3, 0.5) and rows[("AA", 2004)] == (0, -1.0)
    assert rows[("BB", 2001)] == (0, None) and len(rows) == 10


def test_premium_decomposition_worked_case(spark):
    df = spark.createDataFrame(
        [("01000001", 2024, 300.0, 1.0), ("01000002", 2024, 100.0, 1.0), ("02000001", 2024, 200.0, 2.0)],
        "area_key string, year int, gdp double, population double",
    )
    got = {r.area_key: (r.contribution, r.parent_premium) for r in premium_decomposition(df).collect()}
    assert got["01000001"] == (75.0, 50.0) and got["01000002"] == (-25.0, 50.0) and got["02000001"][1] == -50.0
