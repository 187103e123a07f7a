"""Segmentation results: k-means segments, principal components, silhouettes, mixtures."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from terrapanel.models import clustering, mixtures
from terrapanel.operators.clean import standardize, winsorize
from terrapanel.plans.features import SEGMENT_FEATURES
from terrapanel.session import materialize


def segment_matrix(features: DataFrame, cols: list[str] = SEGMENT_FEATURES, clip: bool = True) -> DataFrame:
    """Complete rows, each feature clipped at 1/99 (optional) and z-scored with the population sd."""
    rows = features.select("area_key", *cols).na.drop(subset=cols)
    if clip:
        rows = winsorize(rows, cols, 0.01, 0.99)
    return materialize(standardize(rows, cols))


def number_segments(assigned: DataFrame, order_col: str, cluster: str = "cluster") -> DataFrame:
    """Segment 1..k by ascending mean of ``order_col`` (k rows: a bounded window)."""
    means = assigned.groupBy(cluster).agg(F.avg(order_col).alias("_m"))
    ranked = means.withColumn("segment", F.row_number().over(Window.orderBy("_m", cluster)).cast("int"))
    return assigned.join(F.broadcast(ranked.select(cluster, "segment")), cluster)


def kmeans_segments(features: DataFrame, k: int = 3, starts: int = 30, seed: int = 42) -> DataFrame:
    z = segment_matrix(features)
    cents, _, _ = clustering.kmeans_multi_start(z, "area_key", SEGMENT_FEATURES, k, starts, seed)
    assigned = clustering.assign(z, SEGMENT_FEATURES, cents)
    return number_segments(assigned, "mobility").select("area_key", "segment", "distance")


def pca_projection(features: DataFrame, k: int = 2) -> DataFrame:
    z = segment_matrix(features)
    mu, comps, ratios = clustering.pca(z, SEGMENT_FEATURES, k)
    out = clustering.project(z, SEGMENT_FEATURES, mu, comps)
    return out.select("area_key", "pc1", "pc2", *[F.lit(float(r)).alias(f"explained_{i + 1}") for i, r in enumerate(ratios)])


def urban_class_silhouette(features: DataFrame, classes: DataFrame) -> DataFrame:
    z = segment_matrix(features).join(classes.select("area_key", "urban_code"), "area_key")
    return clustering.silhouette(z, "area_key", SEGMENT_FEATURES, "urban_code")


PARENT_SEGMENT_FEATURES = ["gdp_per_capita", "rd_per_capita", "f500_per_million"]


def parent_segments(snapshot: DataFrame, k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    cols = PARENT_SEGMENT_FEATURES
    rows = snapshot.select("state", *cols).na.drop(subset=cols)
    z = materialize(standardize(rows, cols).withColumnRenamed("gdp_per_capita", "gdp_per_capita_z").withColumn("gdp_per_capita", F.col("gdp_per_capita_z")))
    zcols = ["gdp_per_capita_z", "rd_per_capita", "f500_per_million"]
    cents, _, _ = clustering.kmeans_multi_start(z, "state", zcols, k, starts, seed)
    assigned = clustering.assign(z, zcols, cents)
    return number_segments(assigned, "gdp_per_capita_z").select("state", "segment")


def k_sweep(spark: SparkSession, features: DataFrame, ks=range(2, 11), starts: int = 30, seed: int = 42) -> DataFrame:
    """Inertia and silhouette for every k below the number of areas; ``best`` marks the k with the largest silhouette."""
    z = segment_matrix(features)
    n = z.count()
    inertia = {}
    labelled = z
    fitting = [k for k in ks if k < n]
    for k, (cents, sse, _) in zip(fitting, clustering.kmeans_sweep(z, "area_key", SEGMENT_FEATURES, fitting, starts, seed)):
        inertia[f"k{k}"] = (int(k), float(sse))
        labelled = clustering.assign(labelled, SEGMENT_FEATURES, cents, f"k{k}").drop("distance")
    # Written once: the labels are read several times, and as expressions they are too long for Spark to compile together with the rest.
    found = clustering.silhouettes(materialize(labelled), "area_key", SEGMENT_FEATURES, list(inertia)).collect() if inertia else []
    rows = sorted((*inertia[r["labelling"]], r["silhouette"]) for r in found)
    best = max((r for r in rows if r[2] is not None), key=lambda r: r[2], default=None)
    schema = StructType([StructField("k", LongType()), StructField("inertia", DoubleType()), StructField("silhouette", DoubleType()),
                         StructField("best", StringType())])
    data = [(k, i, s, "best" if best and k == best[0] else None) for k, i, s in rows]
    return spark.createDataFrame(data, schema).withColumn("best", F.col("best").isNotNull())


def mixture_segments(spark: SparkSession, features: DataFrame, k: int = 3, starts: int = 50, seed: int = 42) -> DataFrame:
    """K-means against Gaussian mixtures of four covariance forms: silhouette, smallest share, BIC, AIC."""
    z = segment_matrix(features)
    cols = SEGMENT_FEATURES
    n = z.count()
    p = len(cols)
    cents, _, _ = clustering.kmeans_multi_start(z, "area_key", cols, k, 30, seed)
    labelled = clustering.assign(z, cols, cents, "kmeans").drop("distance")
    fits = {"kmeans": None}
    for best in mixtures.best_mixtures(z, "area_key", cols, k, ["full", "diag", "tied", "spherical"], starts, seed=seed):
        labelled = mixtures.label_rows(labelled, cols, best, best.kind).drop("probability")
        fits[best.kind] = best.history[-1]
    labelled = materialize(labelled)
    found = {r["labelling"]: r["silhouette"] for r in clustering.silhouettes(labelled, "area_key", cols, list(fits)).collect()}
    rows = []
    for name, ll in fits.items():
        sil = found[name]
        sizes = [r["c"] for r in labelled.groupBy(name).agg(F.count(F.lit(1)).alias("c")).collect()]
        share = min(sizes) / n if sizes else None
        if ll is None:
            rows.append((name, sil, share, None, None, None))
        else:
            q = mixtures.free_parameters(k, p, name)
            rows.append((name, sil, share, float(ll), float(-2 * ll + q * np.log(n)), float(-2 * ll + 2 * q)))
    schema = StructType([StructField("model", StringType()), StructField("silhouette", DoubleType()),
                         StructField("smallest_share", DoubleType()), StructField("log_likelihood", DoubleType()),
                         StructField("bic", DoubleType()), StructField("aic", DoubleType())])
    return spark.createDataFrame(rows, schema)


def mixture_labels(features: DataFrame, k: int = 3) -> DataFrame:
    """Each area's segment in a mixture with one shared covariance, with its probability and the mean log-likelihood.

    Segments count from 1 by the mean mobility of their areas.
    """
    z = segment_matrix(features)
    best = mixtures.best_mixture(z, "area_key", SEGMENT_FEATURES, k, "tied")
    if best is None:
        return z.select("area_key", F.lit(0).alias("segment"), F.lit(0.0).alias("probability"), F.lit(0.0).alias("mean_log_likelihood"))
    mean = best.history[-1] / z.count()
    labelled = mixtures.label_rows(z.select("area_key", *SEGMENT_FEATURES), SEGMENT_FEATURES, best).select("area_key", "component", "probability")
    labelled = materialize(labelled.join(features.select("area_key", "mobility"), "area_key"))
    return number_segments(labelled, "mobility", "component").select("area_key", "segment", "probability", F.lit(mean).alias("mean_log_likelihood"))
