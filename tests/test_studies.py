"""Studies and overlays on small tables made up for the tests."""

from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrapanel.plans.atlas import overlay
from terrapanel.plans.classification import LOGISTIC_FEATURES, stratified_split
from terrapanel.plans.education import education_income_study
from terrapanel.plans.features import SEGMENT_FEATURES
from terrapanel.plans.inequality import inequality_decomposition
from terrapanel.plans.profiles import RESIDUAL_FEATURES
from terrapanel.plans import segments
from terrapanel.plans.segments import mixture_labels
from terrapanel.plans.study import write_study_tables


def test_overlay_decides_for_each_column(spark):
    base = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, None), ("c", 5.0, 6.0)], "k string, x double, y double")
    over = spark.createDataFrame([("a", None, 20.0, True), ("b", 30.0, None, None), ("z", 9.0, 9.0, True)], "k string, p double, q double, flag boolean")
    got = overlay(base, over, "k", {"x": "p", "y": "q", "flag": "flag"}).orderBy("k")
    assert got.columns == ["k", "x", "y", "flag"]
    assert [tuple(r) for r in got.collect()] == [("a", 1.0, 20.0, True), ("b", 30.0, None, None), ("c", 5.0, 6.0, None)]


def test_inequality_laws(spark):
    rows = [(2001, "01", 100.0, 10.0), (2001, "01", 50.0, 30.0), (2001, "02", 80.0, 20.0), (2001, "02", None, 9.0), (2002, "01", 5.0, 7.0), (2002, "02", 9.0, 7.0), (2003, "01", 0.0, 1.0)]
    panel = spark.createDataFrame(rows, "year int, parent_code string, population double, income_per_head double")

    def shares(table):
        return {r.year: (r.theil, r.between_parents, r.within_parents, r.between_share) for r in inequality_decomposition(table).collect()}

    whole = shares(panel)
    assert whole.keys() == {2001, 2002} and whole[2002] == (0.0, 0.0, 0.0, None)
    assert whole[2001][1] > 0 and whole[2001][2] > 0
    assert shares(panel.withColumn("income_per_head", F.col("income_per_head") * 7))[2001] == pytest.approx(whole[2001])
    halves = panel.withColumn("population", F.col("population") / 2)
    assert shares(halves.unionByName(halves))[2001] == pytest.approx(whole[2001])


@pytest.fixture(scope="module")
def growth(spark):
    """Growth that follows one feature."""
    rng = np.random.default_rng(5)
    rows = [(f"k{i:03d}", float(x[0] - 0.2 * x[1] + 0.1 * rng.normal()), *map(float, x), 1.0, None) for i, x in enumerate(rng.normal(size=(201, 3)))]
    return spark.createDataFrame(rows, "area_key string, growth double, strong double, weak double, none double, flat double, missing double").cache()


def test_stratified_split_and_mixture_labels(spark):
    rng = np.random.default_rng(7)
    names = list(dict.fromkeys(["mobility", *LOGISTIC_FEATURES, *SEGMENT_FEATURES]))
    group = np.arange(120) % 3
    x = rng.normal(size=(120, len(names))) * 0.3 + group[:, None] * 4
    x[:, 0] -= 2
    features = spark.createDataFrame([(f"a{i:03d}", *map(float, row)) for i, row in enumerate(x)], "area_key string, " + ", ".join(f"{n} double" for n in names))
    parts = stratified_split(features).toPandas()
    assert (parts["part"] == "test").sum() == 30
    for positive, own in parts.groupby("positive"):
        assert abs((own["part"] == "test").sum() - len(own) / 4) < 1
        assert positive == (x[int(own["area_key"].iloc[0][1:]), 0] > 0)
    labels = mixture_labels(features).toPandas().sort_values("area_key")
    assert labels["segment"].tolist() == (group + 1).tolist() and labels["probability"].min() > 0.9 and labels["mean_log_likelihood"].nunique() == 1


def test_k_sweep_compares_written_labels(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(90, len(SEGMENT_FEATURES))) * 0.2 + (np.arange(90) % 3)[:, None] * 5
    features = spark.createDataFrame([(f"a{i:03d}", *map(float, row)) for i, row in enumerate(x)], "area_key string, " + ", ".join(f"{n} double" for n in SEGMENT_FEATURES))
    plans, silhouettes = [], segments.clustering.silhouettes

    def seen(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return silhouettes(df, *args)

    monkeypatch.setattr(segments.clustering, "silhouettes", seen)
    got = segments.k_sweep(spark, features, range(2, 6), starts=4).collect()
    assert [r.k for r in got] == [2, 3, 4, 5] and [r.k for r in got if r.best] == [3]
    assert len(plans) == 1 and "array_min" not in plans[0]


def test_education_study_writes_its_tables(spark, tmp_path):
    rng = np.random.default_rng(3)
    names = [*RESIDUAL_FEATURES, "start_index", "log_population_start", "recent_index", "mobility", "weight", "population_2024", "income_per_head_2024"]
    rows = [(f"{i:08d}", "Area", "Parent", f"{i % 4:02d}", *map(float, rng.uniform(1, 9, len(names)))) for i in range(60)]
    rows[5] = (*rows[5][:4], None, *rows[5][5:])
    features = spark.createDataFrame(rows, "area_key string, area_name string, parent_name string, parent_code string, " + ", ".join(f"{n} double" for n in names))
    residuals = features.select("area_key", (F.col("mobility") - 5).alias("residual"))
    got = {r.table_name: r.row_count for r in education_income_study(spark, features, residuals, str(tmp_path)).collect()}
    assert got == {"education_diagnostics": 2, "education_partial_residuals": 59, "residual_profile": 3, "output_income_correlation": 1}
    net = spark.read.parquet(str(tmp_path / "education_partial_residuals"))
    assert net.where("end_index_residual IS NULL").count() == 0
    told = {r.outcome: r for r in spark.read.parquet(str(tmp_path / "education_diagnostics")).collect()}
    assert told.keys() == {"end_index", "mobility"} and all(r.r2_combined >= r.r2_controls - 0.05 for r in told.values())


def test_tables_of_a_study_are_built_side_by_side(spark, tmp_path):
    both = Barrier(2, timeout=60)

    def build(rows):
        both.wait()
        return spark.range(rows)

    got = write_study_tables(spark, {"b": lambda: build(3), "a": lambda: build(2)}, str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [("b", 3), ("a", 2)]
    assert spark.read.parquet(str(tmp_path / "a")).count() == 2
