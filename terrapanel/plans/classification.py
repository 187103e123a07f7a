"""Sparse logistic model of positive mobility: penalty by cross-validated AUC, bootstraps, calibration."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from terrapanel.models import logistic
from terrapanel.models.splits import hold_out
from terrapanel.models.trees import unit_hash
from terrapanel.operators.clean import standardize
from terrapanel.operators.ranking import with_ranks
from terrapanel.plans.mobility import quantile_bins
from terrapanel.session import materialize

LOGISTIC_FEATURES = [
    "start_index", "bachelors_or_higher_pct", "unemployment_pct", "median_household_income",
    "gdp_per_head_2023", "broadband_pct", "mean_commute_minutes",
]
C_GRID = np.logspace(-2, 2, 16)


def logistic_rows(features: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    rows = features.select("area_key", "mobility", *LOGISTIC_FEATURES).na.drop(subset=LOGISTIC_FEATURES + ["mobility"])
    rows = rows.withColumn("label", (F.col("mobility") > 0).cast("double"))
    rows = standardize(rows, LOGISTIC_FEATURES)
    return materialize(rows.withColumn("fold", F.floor(unit_hash("area_key", seed, "fold") * folds).cast("int")))


def stratified_split(features: DataFrame) -> DataFrame:
    """The areas of the logistic model in training and test parts: a quarter for the test, of positive and other areas alike."""
    rows = features.select("area_key", "mobility", *LOGISTIC_FEATURES).na.drop().select("area_key", (F.col("mobility") > 0).alias("positive"))
    return hold_out(materialize(rows), "area_key", "positive").select("area_key", "positive", F.when(F.col("held_out"), "test").otherwise("train").alias("part"))


def auc_by_group(scored: DataFrame, group: list[str], label: str = "label", prob: str = "prob") -> DataFrame:
    """ROC AUC per group from average ranks (rank-sum), ties counted half."""
    ranked = with_ranks(scored, ["area_key", *group], {prob: "_r"}, kind="asc_average", by=group) if group else with_ranks(scored, ["area_key"], {prob: "_r"}, kind="asc_average")
    agg = ranked.groupBy(*group).agg(
        F.sum(F.when(F.col(label) == 1, F.col("_r"))).alias("_rs"), F.sum(F.col(label)).alias("_np"), F.count(F.lit(1)).alias("_n"),
    )
    npos, nneg = F.col("_np"), F.col("_n") - F.col("_np")
    return agg.select(*group, F.when((npos > 0) & (nneg > 0), (F.col("_rs") - npos * (npos + 1) / 2) / (npos * nneg)).alias("auc"))


def choose_c(rows: DataFrame, folds: int = 5, grid=C_GRID) -> tuple[float, DataFrame]:
    """Cross-validated AUC for every (C, fold), all fitted together; returns the best C and the table."""
    reps = [(c, f) for c in grid for f in range(folds)]
    inv_c = np.array([1.0 / c for c, _ in reps])
    fold_of = np.array([f for _, f in reps])

    def weights(pdf):
        fold = pdf["fold"].to_numpy()
        return (fold[:, None] != fold_of[None, :]).astype(float)

    betas = logistic.fit_replicates(rows, LOGISTIC_FEATURES, "label", weights, inv_c, extra=("fold",))
    # Each row is scored once per C, by the replicate that held its fold out: one
    # scan emits (rep, prob) for every C instead of a union of per-replicate scans.
    held_out = []
    for j in range(len(grid)):
        prob = None
        for f in range(folds):
            i = j * folds + f
            p = logistic.probability(LOGISTIC_FEATURES, betas[i])
            prob = F.when(F.col("fold") == f, p) if prob is None else prob.when(F.col("fold") == f, p)
        held_out.append(F.struct(prob.alias("prob"), (F.lit(j * folds) + F.col("fold")).alias("rep")))
    scored = rows.select("area_key", "label", F.inline(F.array(*held_out)))
    auc = auc_by_group(scored, ["rep"]).collect()
    per_rep = {r["rep"]: r["auc"] for r in auc}
    means = {c: np.nanmean([per_rep.get(i) if per_rep.get(i) is not None else np.nan for i, (cc, _) in enumerate(reps) if cc == c]) for c in grid}
    best = max(grid, key=lambda c: (-np.inf if np.isnan(means[c]) else means[c], -c))
    return float(best), means


def both_classes(rows: DataFrame) -> bool:
    """Whether positive and negative rows occur; no model is defined otherwise."""
    return rows.select("label").distinct().count() == 2


def held_out_scores(rows: DataFrame, c: float, folds: int = 5) -> DataFrame:
    """``area_key``, ``label`` and ``prob``, each row scored by the model that was fitted without its fold."""
    def weights(pdf):
        return (pdf["fold"].to_numpy()[:, None] != np.arange(folds)[None, :]).astype(float)

    betas = logistic.fit_replicates(rows, LOGISTIC_FEATURES, "label", weights, np.full(folds, 1.0 / c), extra=("fold",))
    prob = F.when(F.lit(False), F.lit(0.0))
    for f in range(folds):
        prob = prob.when(F.col("fold") == f, logistic.probability(LOGISTIC_FEATURES, betas[f]))
    return materialize(rows.select("area_key", "label", prob.alias("prob")))


def sparse_logistic(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Coefficients and odds ratios of the L1 logistic model at the chosen C.

    AUC and accuracy come from held-out folds. Empty if only one class occurs.
    """
    rows = logistic_rows(features)
    n = rows.count()
    schema = StructType([StructField("feature", StringType()), StructField("coefficient", DoubleType()), StructField("odds_ratio", DoubleType()),
                         StructField("c", DoubleType()), StructField("cv_auc", DoubleType()), StructField("auc", DoubleType()),
                         StructField("accuracy", DoubleType()), StructField("base_rate", DoubleType()), StructField("n", LongType())])
    if not both_classes(rows):
        return spark.createDataFrame([], schema)
    c, means = choose_c(rows)
    beta = logistic.fit_replicates(rows, LOGISTIC_FEATURES, "label", lambda pdf: np.ones((len(pdf), 1)), np.array([1.0 / c]))[0]
    scored = held_out_scores(rows, c)
    auc = auc_by_group(scored, []).collect()[0]["auc"]
    acc = scored.agg(F.avg(((F.col("prob") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("a"), F.avg("label").alias("b")).collect()[0]
    data = [(f, float(b), float(np.exp(b)), c, float(means[c]), auc, acc["a"], acc["b"], n) for f, b in zip(["intercept"] + LOGISTIC_FEATURES, beta)]
    return spark.createDataFrame(data, schema)


def bootstrap_coefficients(spark: SparkSession, features: DataFrame, reps: int = 200, seed: int = 42, c: float | None = None) -> DataFrame:
    """Refit at the chosen C on ``reps`` resamples (hashed Poisson(1) row weights), all in the same passes.

    Per coefficient: p5, p50, p95 over replicates and the percent above 1e-5 in size.
    A resample with one class only counts as all-zero coefficients.
    """
    rows = logistic_rows(features)
    schema = StructType([StructField("feature", StringType()), StructField("p5", DoubleType()), StructField("p50", DoubleType()),
                         StructField("p95", DoubleType()), StructField("pct_nonzero", DoubleType()), StructField("c", DoubleType())])
    if not both_classes(rows):
        return spark.createDataFrame([], schema)
    if c is None:
        c, _ = choose_c(rows)
    # Poisson(1) draws from hashed uniforms: inverse CDF on a 20-term table.
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
    withw = rows
    for r in range(reps):
        withw = withw.withColumn(f"_rep_{r}", unit_hash("area_key", seed, f"boot{r}"))
    withw = materialize(withw)

    def weights(pdf):
        u = pdf[[f"_rep_{r}" for r in range(reps)]].to_numpy()
        return np.searchsorted(cdf, u).astype(float)

    betas = logistic.fit_replicates(withw, LOGISTIC_FEATURES, "label", weights, np.full(reps, 1.0 / c))
    pos, neg = logistic.class_totals(withw, "label", weights, reps)
    betas[(pos == 0) | (neg == 0)] = 0.0
    names = ["intercept"] + LOGISTIC_FEATURES
    out = []
    for j, name in enumerate(names):
        v = betas[:, j]
        out.append((name, float(np.percentile(v, 5)), float(np.percentile(v, 50)), float(np.percentile(v, 95)),
                    float((np.abs(v) > 1e-5).mean() * 100), c))
    return spark.createDataFrame(out, schema)


def probability_calibration(features: DataFrame, c: float | None = None, q: int = 6) -> DataFrame:
    """Per sextile of held-out predicted probability: mean prediction, observed rate, count and a percent-range label."""
    rows = logistic_rows(features)
    if c is None:
        c, _ = choose_c(rows)
    scored = held_out_scores(rows, c)
    binned = quantile_bins(scored.withColumnRenamed("prob", "p"), "p", q)
    binned = binned.join(scored.select("area_key", "label"), "area_key")
    out = binned.groupBy("bin", "bin_lo", "bin_hi").agg(F.avg("p").alias("mean_prediction"), F.avg("label").alias("observed_rate"),
                                                        F.count(F.lit(1)).alias("count"))
    label = F.concat(F.format_number(F.col("bin_lo") * 100, 0), F.lit("-"), F.format_number(F.col("bin_hi") * 100, 0), F.lit("%"))
    return out.select("bin", "mean_prediction", "observed_rate", F.col("count").cast("long"), label.alias("range_label"))
