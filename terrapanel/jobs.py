"""Jobs bound to a folder of input tables: each takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet file per table (``income_extract.parquet``,
``state_profile.parquet``, ...). Every job reads what it needs and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrapanel.catalog import read_table
from terrapanel.plans import breakouts, panels
from terrapanel.sources.extracts import REQUIRED_COLUMNS as EXTRACT_COLUMNS


def _t(spark: SparkSession, data_dir: str, name: str, required: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, name, required)


def _extract(spark, data_dir, name):
    return _t(spark, data_dir, name, EXTRACT_COLUMNS)


def parent_panel_table(spark: SparkSession, data_dir: str, keep_codes: bool = False) -> DataFrame:
    return panels.parent_panel(
        _t(spark, data_dir, "state_gdp"),
        _t(spark, data_dir, "state_population"),
        _t(spark, data_dir, "state_research"),
        _t(spark, data_dir, "firm_counts"),
        _t(spark, data_dir, "parent_links"),
        keep_codes=keep_codes,
    )


def parent_snapshot_table(spark: SparkSession, data_dir: str, keep_codes: bool = False) -> DataFrame:
    snap = panels.parent_snapshot(parent_panel_table(spark, data_dir, keep_codes=True), _t(spark, data_dir, "state_profile"))
    return snap if keep_codes else snap.drop("parent_code")


def area_output_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.area_output_panel(_extract(spark, data_dir, "gdp_extract"))


def benchmark_index_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.benchmark_index_panel(_extract(spark, data_dir, "income_extract"), _t(spark, data_dir, "state_profile"))


def pooled_index_panel_table(spark: SparkSession, data_dir: str, keep_parent: bool = False, only: tuple[int, ...] | None = None) -> DataFrame:
    return panels.pooled_index_panel(
        _extract(spark, data_dir, "gdp_extract"), _extract(spark, data_dir, "income_extract"),
        _t(spark, data_dir, "state_profile"), keep_parent=keep_parent, only=only,
    )


def pooled_years(spark: SparkSession, data_dir: str, *years: int) -> DataFrame:
    """The pooled index panel of some years, computed once for jobs that use it several times."""
    from terrapanel.session import materialize

    return materialize(pooled_index_panel_table(spark, data_dir, only=years))


def window_breakouts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakouts.window_breakouts(benchmark_index_panel_table(spark, data_dir))


def endpoint_breakouts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakouts.endpoint_breakouts(pooled_index_panel_table(spark, data_dir, only=(2001, 2024)))


def baseline_trajectory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakouts.baseline_trajectory(benchmark_index_panel_table(spark, data_dir))


# ---------------------------------------------------------------- typed sources

def survey_profiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.sources.survey import survey_profiles

    return survey_profiles(_t(spark, data_dir, "county_profile"))


def urban_classes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.sources.urban import urban_classes

    return urban_classes(_t(spark, data_dir, "urban_codes"))


# ---------------------------------------------------------------- composition

def industry_composition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.composition import industry_composition

    return industry_composition(_extract(spark, data_dir, "industry_extract"))


def specialization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.composition import specialization

    return specialization(industry_composition_table(spark, data_dir))


# ---------------------------------------------------------------- mobility

def mobility_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per larger area with its mobility, written once to the shared work folder.

    Every mobility result reads it several times (moments, rank tables, joins);
    materializing it keeps the extract pipeline from running once per use.
    """
    from terrapanel.plans.mobility import mobility_table
    from terrapanel.session import materialize

    return materialize(mobility_table(benchmark_index_panel_table(spark, data_dir)))


def class_mobility_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.mobility import class_mobility_summary

    return class_mobility_summary(mobility_base(spark, data_dir), urban_classes_table(spark, data_dir))


def engine_mobility_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.mobility import engine_mobility_summary

    return engine_mobility_summary(mobility_base(spark, data_dir), industry_composition_table(spark, data_dir))


def parent_distributions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from terrapanel.plans.mobility import parent_distributions
    from terrapanel.sources.sheets import CAPITAL_CODE

    pooled = pooled_index_panel_table(spark, data_dir, keep_parent=True, only=(2023,))
    gdp_rows = pooled.where((F.col("population") >= 20000) & (F.col("parent_code") != CAPITAL_CODE))
    return parent_distributions(mobility_base(spark, data_dir), gdp_rows)


def mobility_variance_explained_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.mobility import mobility_variance

    return mobility_variance(mobility_base(spark, data_dir))


def mobility_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.mobility import mobility_histogram

    return mobility_histogram(mobility_base(spark, data_dir))


def mobility_trend_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.mobility import trend_line

    return trend_line(mobility_base(spark, data_dir), "start_index", "mobility")


def index_quantile_bins_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.mobility import area_windows, quantile_bins

    return quantile_bins(area_windows(benchmark_index_panel_table(spark, data_dir)), "start_index")


def extremes_by_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from terrapanel.operators.ranking import top_k_per_group

    rows = benchmark_index_panel_table(spark, data_dir).where(F.col("income_index").isNotNull()).select("year", "area_key", "income_index")
    top = top_k_per_group(rows, ["year"], [F.col("income_index").desc(), F.col("area_key").asc()], 10).withColumn("side", F.lit("top"))
    bottom = top_k_per_group(rows, ["year"], [F.col("income_index").asc(), F.col("area_key").asc()], 10).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("year", "side", F.col("position").cast("int"), "area_key", "income_index")


def grouped_density_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.mobility import grouped_density

    return grouped_density(mobility_base(spark, data_dir), urban_classes_table(spark, data_dir))


def urban_output_density_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.mobility import urban_output_density

    return urban_output_density(area_snapshot_table(spark, data_dir), urban_classes_table(spark, data_dir))


def mobility_with_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility_base(spark, data_dir).select("area_key", "mobility").join(survey_profiles_table(spark, data_dir), "area_key")


def survey_target_correlations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.survey_stats import target_correlations

    return target_correlations(mobility_with_survey(spark, data_dir), "mobility")


def spearman_screen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.survey_stats import spearman_screen

    return spearman_screen(mobility_with_survey(spark, data_dir), "mobility")


def survey_correlation_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.survey_stats import correlation_matrix

    return correlation_matrix(survey_profiles_table(spark, data_dir))


def education_income_weighted_corr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.survey_stats import education_income_corr

    return education_income_corr(survey_profiles_table(spark, data_dir))


def describe_measures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.survey_stats import describe_measures

    return describe_measures(survey_profiles_table(spark, data_dir))


def survey_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.survey_stats import survey_coverage

    return survey_coverage(_extract(spark, data_dir, "income_extract"), survey_profiles_table(spark, data_dir))


def standardize_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.survey_stats import standardize_long

    return standardize_long(survey_profiles_table(spark, data_dir))


def winsorize_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.survey_stats import winsorize_long

    return winsorize_long(survey_profiles_table(spark, data_dir))


# ---------------------------------------------------------------- parents

def tail_gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.parents import tail_gap, without_capital

    return tail_gap(without_capital(parent_panel_table(spark, data_dir, keep_codes=True)))


def rebase_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.parents import rebase_series

    return rebase_series(parent_panel_table(spark, data_dir))


def rank_shift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.parents import rank_shift

    return rank_shift(parent_snapshot_table(spark, data_dir))


def parent_leaderboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.parents import parent_leaderboard

    return parent_leaderboard(_t(spark, data_dir, "state_gdp"))


def nearest_peers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.parents import nearest_peers

    return nearest_peers(_t(spark, data_dir, "state_gdp"))


# ---------------------------------------------------------------- areas

def output_concentration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.areas import output_concentration

    return output_concentration(area_output_panel_table(spark, data_dir))


def leader_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.areas import leader_share

    return leader_share(area_output_panel_table(spark, data_dir))


def top_areas_with_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.areas import top_areas_with_other

    return top_areas_with_other(pooled_years(spark, data_dir, 2024))


def premium_decomposition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.areas import premium_decomposition

    return premium_decomposition(pooled_years(spark, data_dir, 2024))


def trim_rare_outliers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from terrapanel.functions.keys import parent_of
    from terrapanel.operators.clean import trim_rare_outliers

    rows = pooled_years(spark, data_dir, 2023).select(
        "area_key", parent_of("area_key").alias("parent_code"), "gdp_per_head"
    )
    return trim_rare_outliers(rows, "parent_code", "gdp_per_head")


def area_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.area_snapshot(
        survey_profiles_table(spark, data_dir), area_output_panel_table(spark, data_dir), _t(spark, data_dir, "state_profile")
    )


# ---------------------------------------------------------------- growth

def jobs_growth_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.growth import jobs_growth_target

    return jobs_growth_target(_extract(spark, data_dir, "jobs_extract"))


def driver_screen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.growth import driver_screen, gdp_per_head_growth

    target = gdp_per_head_growth(pooled_years(spark, data_dir, 2001, 2024))
    return driver_screen(target, parent_panel_table(spark, data_dir, keep_codes=True))


# ---------------------------------------------------------------- landing

def ingest_area_extracts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the four extracts as one long series table (partitioned by source) plus a quarantine."""
    from terrapanel.plans.ingest import EXTRACTS, ingest_area_extracts, land_series
    from terrapanel.session import run_folder

    frames = {name: _extract(spark, data_dir, name) for name in EXTRACTS}
    series, quarantine = ingest_area_extracts(frames)
    return land_series(spark, series, quarantine, out_dir or run_folder(spark, "area-series"))


def ingest_area_extracts_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the extract files into the long series table, resumable from its checkpoint."""
    import os

    from terrapanel.catalog import table_path
    from terrapanel.plans.ingest import EXTRACTS
    from terrapanel.session import run_folder
    from terrapanel.streaming.ingest_stream import ingest_stream_to_end

    base = out_dir or run_folder(spark, "area-series-stream")
    sources = {name: table_path(data_dir, name) for name in EXTRACTS}
    for name in EXTRACTS:
        _extract(spark, data_dir, name)
    return ingest_stream_to_end(spark, sources, os.path.join(base, "out"), os.path.join(base, "checkpoint"))


def dashboard_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from terrapanel.plans.dashboard import build_dashboard_tables
    from terrapanel.session import run_folder

    return build_dashboard_tables(spark, data_dir, out_dir or run_folder(spark, "dashboard"))


# ---------------------------------------------------------------- model inputs and segments

def mobility_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.features import mobility_features
    from terrapanel.session import materialize

    return materialize(mobility_features(
        benchmark_index_panel_table(spark, data_dir), pooled_index_panel_table(spark, data_dir),
        survey_profiles_table(spark, data_dir), urban_classes_table(spark, data_dir),
        industry_composition_table(spark, data_dir), specialization_table(spark, data_dir), area_snapshot_table(spark, data_dir),
    ))


def kmeans_segments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.segments import kmeans_segments

    return kmeans_segments(mobility_features_table(spark, data_dir))


def pca_projection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.segments import pca_projection

    return pca_projection(mobility_features_table(spark, data_dir))


def urban_class_silhouette_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.segments import urban_class_silhouette

    return urban_class_silhouette(mobility_features_table(spark, data_dir), urban_classes_table(spark, data_dir))


def parent_segments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.segments import parent_segments

    return parent_segments(parent_snapshot_table(spark, data_dir))


def k_sweep_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.segments import k_sweep

    return k_sweep(spark, mobility_features_table(spark, data_dir))


def mixture_segments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.segments import mixture_segments

    return mixture_segments(spark, mobility_features_table(spark, data_dir))


def mixture_labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.segments import mixture_labels

    return mixture_labels(mobility_features_table(spark, data_dir))


def stratified_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.classification import stratified_split

    return stratified_split(mobility_features_table(spark, data_dir))


# ---------------------------------------------------------------- linear models

def parent_growth_attribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.regression import parent_growth_attribution

    return parent_growth_attribution(parent_panel_table(spark, data_dir, keep_codes=True))


def ridge_loo_fit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.regression import ridge_loo_fit

    return ridge_loo_fit(spark, mobility_features_table(spark, data_dir))


def education_incremental_r2_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.regression import education_incremental_r2

    return education_incremental_r2(spark, mobility_features_table(spark, data_dir))


def partial_residuals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.regression import partial_residuals

    return partial_residuals(mobility_features_table(spark, data_dir))


# ---------------------------------------------------------------- score and atlas

def composite_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from terrapanel.plans.score import composite_score

    gdp = pooled_index_panel_table(spark, data_dir, only=(2023,)).select("area_key", F.col("gdp_per_head").alias("gdp_per_head_2023"))
    return composite_score(survey_profiles_table(spark, data_dir).join(gdp, "area_key", "left"))


def score_association_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.score import RESIDENT_WEIGHTS, composite_score, score_association

    measures = survey_profiles_table(spark, data_dir)
    areas = measures.join(area_snapshot_table(spark, data_dir).select("area_key", "gdp_per_resident"), "area_key")
    return score_association(composite_score(areas, RESIDENT_WEIGHTS), endpoint_breakouts_table(spark, data_dir), pooled_index_panel_table(spark, data_dir))


def export_atlas_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.atlas import export_records

    return export_records(mobility_base(spark, data_dir))


def outlier_atlas_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.atlas import LONG_WINDOWS, outlier_atlas, overlay
    from terrapanel.plans.forests import forest_residuals
    from terrapanel.session import materialize, side_by_side

    features = mobility_features_table(spark, data_dir)
    shown, residuals = side_by_side(spark, [
        lambda: materialize(overlay(features, window_breakouts_table(spark, data_dir), "area_key", LONG_WINDOWS)),
        lambda: materialize(forest_residuals(features)),
    ])
    return outlier_atlas(shown, residuals)


def atlas_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.atlas import atlas_base
    from terrapanel.plans.features import larger_areas

    panel = benchmark_index_panel_table(spark, data_dir)
    return atlas_base(larger_areas(panel), survey_profiles_table(spark, data_dir), area_snapshot_table(spark, data_dir), breakouts.window_breakouts(panel))


def peer_benchmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.features import larger_areas
    from terrapanel.plans.peers import peer_benchmark

    return peer_benchmark(larger_areas(benchmark_index_panel_table(spark, data_dir)), industry_composition_table(spark, data_dir))


def inequality_decomposition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.inequality import inequality_decomposition

    return inequality_decomposition(benchmark_index_panel_table(spark, data_dir))


# ---------------------------------------------------------------- forests and boosting

def forest_residuals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.forests import forest_residuals

    return forest_residuals(mobility_features_table(spark, data_dir))


def forest_cross_validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.forests import forest_cross_validation

    return forest_cross_validation(spark, mobility_features_table(spark, data_dir))


def permutation_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.forests import permutation_importance

    return permutation_importance(mobility_features_table(spark, data_dir))


def growth_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from terrapanel.functions.keys import is_good_key, is_leaf
    from terrapanel.plans.forests import growth_features
    from terrapanel.plans.mobility import area_windows
    from terrapanel.session import materialize
    from terrapanel.sources.extracts import with_area_key

    early = area_windows(benchmark_index_panel_table(spark, data_dir)).select("area_key", F.col("start_index").alias("early_income_index"))
    panel = parent_panel_table(spark, data_dir, keep_codes=True)
    research = panel.where(F.col("year") == 2006).select("parent_code", (F.col("research_spending") * 1000.0 / F.col("population")).alias("parent_research_2006"))
    jobs = _extract(spark, data_dir, "jobs_extract")
    regions = with_area_key(jobs.select("GeoFIPS", "Region")).where(is_good_key("area_key") & is_leaf("area_key")).groupBy("area_key").agg(
        F.min("Region").alias("region"))
    return materialize(growth_features(
        jobs_growth_target_table(spark, data_dir), survey_profiles_table(spark, data_dir), composite_score_table(spark, data_dir),
        early, urban_classes_table(spark, data_dir), industry_composition_table(spark, data_dir), research, regions,
    ))


def growth_forest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.growth_model import growth_forest

    return growth_forest(growth_features_table(spark, data_dir))


def holdout_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.growth_model import growth_drivers, growth_model

    return growth_drivers(growth_model(growth_features_table(spark, data_dir)))


def growth_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of the growth forest by importance alone."""
    return holdout_importance_table(spark, data_dir).select("feature", "importance", "importance_sd", "rank")


def jobs_growth_study_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the jobs-growth forest once; write its predictions for unseen areas and its drivers; return its scores."""
    from terrapanel.plans.growth_model import jobs_growth_study
    from terrapanel.session import run_folder

    return jobs_growth_study(spark, growth_features_table(spark, data_dir), out_dir or run_folder(spark, "jobs-growth-study"))


def _boosting_rows(spark, data_dir):
    from terrapanel.plans.forests import boosting_panel
    from terrapanel.sources.survey import parent_survey

    from pyspark.sql import functions as F

    measures = parent_survey(_t(spark, data_dir, "state_profile")).select(F.col("parent_name").alias("state"), "bachelors_or_higher_pct")
    return boosting_panel(parent_panel_table(spark, data_dir, keep_codes=True), measures)


def boosted_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.forests import boosted_panel

    return boosted_panel(spark, _boosting_rows(spark, data_dir))[0]


def tree_attribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.forests import tree_attribution

    return tree_attribution(spark, _boosting_rows(spark, data_dir))


# ---------------------------------------------------------------- classification and clustering sweeps

def sparse_logistic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.classification import sparse_logistic

    return sparse_logistic(spark, mobility_features_table(spark, data_dir))


def bootstrap_coefficients_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.classification import bootstrap_coefficients

    return bootstrap_coefficients(spark, mobility_features_table(spark, data_dir))


def probability_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.classification import probability_calibration

    return probability_calibration(mobility_features_table(spark, data_dir))


def mobility_study_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the mobility features once, then models, residuals, importances, segments and summaries."""
    from terrapanel.plans import forests, mobility, segments
    from terrapanel.plans.study import write_study_tables
    from terrapanel.session import run_folder

    feats = mobility_features_table(spark, data_dir)
    mob = mobility_base(spark, data_dir)
    steps = {
        "mobility_features": lambda: feats,
        "forest_residuals": lambda: forests.forest_residuals(feats),
        "permutation_importance": lambda: forests.permutation_importance(feats),
        "kmeans_segments": lambda: segments.kmeans_segments(feats),
        "pca_projection": lambda: segments.pca_projection(feats),
        "class_mobility_summary": lambda: mobility.class_mobility_summary(mob, urban_classes_table(spark, data_dir)),
        "parent_mobility_summary": lambda: parent_distributions_table(spark, data_dir),
        "mobility_variance_explained": lambda: mobility.mobility_variance(mob),
    }
    return write_study_tables(spark, steps, out_dir or run_folder(spark, "mobility-study"))


def education_income_study_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from terrapanel.plans.education import education_income_study
    from terrapanel.plans.forests import forest_residuals
    from terrapanel.session import materialize, run_folder

    features = mobility_features_table(spark, data_dir)
    return education_income_study(spark, features, materialize(forest_residuals(features)), out_dir or run_folder(spark, "education-study"))


def industry_study_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from terrapanel.plans.study import industry_study
    from terrapanel.session import materialize, run_folder

    composition = materialize(industry_composition_table(spark, data_dir))
    return industry_study(spark, composition, mobility_base(spark, data_dir), out_dir or run_folder(spark, "industry-study"))


def match_area_names_table(spark: SparkSession, data_dir: str, patterns: DataFrame | list[tuple[str, str]] | None = None) -> DataFrame:
    """Leaf areas of the income extract matched by ``(parent_code, pattern)`` pairs.

    ``patterns`` is a DataFrame with ``parent_code, pattern`` or a list of such pairs; without it the table ``name_patterns`` is used.
    """
    from terrapanel.plans.names import leaf_area_names, match_area_names

    if patterns is None:
        patterns = _t(spark, data_dir, "name_patterns")
    elif not isinstance(patterns, DataFrame):
        patterns = spark.createDataFrame(list(patterns), "parent_code string, pattern string")
    return match_area_names(leaf_area_names(_extract(spark, data_dir, "income_extract")), patterns)


# ---------------------------------------------------------------- profiles and audits

def segment_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.profiles import segment_profile
    from terrapanel.plans.segments import kmeans_segments

    features = mobility_features_table(spark, data_dir)
    return segment_profile(features, kmeans_segments(features), window_breakouts_table(spark, data_dir).count())


def mobility_transitions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.profiles import mobility_transitions

    return mobility_transitions(mobility_features_table(spark, data_dir))


def residual_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.forests import forest_residuals
    from terrapanel.plans.profiles import residual_profile
    from terrapanel.session import materialize

    features = mobility_features_table(spark, data_dir)
    return residual_profile(materialize(forest_residuals(features)), features)


def gap_endpoints_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.profiles import first_and_last

    gaps = first_and_last(tail_gap_table(spark, data_dir), "tail_gap")
    return gaps.unionByName(first_and_last(output_concentration_table(spark, data_dir), "output_concentration"))


def combined_leaderboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.profiles import combined_leaderboard

    return combined_leaderboard(_t(spark, data_dir, "state_gdp"), _t(spark, data_dir, "country_gdp", ["country", "gdp_billions"]))


def extract_completeness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from functools import reduce

    from terrapanel.plans.profiles import extract_completeness

    names = ("income_extract", "gdp_extract", "industry_extract", "jobs_extract")
    return reduce(DataFrame.unionByName, [extract_completeness(_extract(spark, data_dir, name)) for name in names])


def parent_total_check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from terrapanel.plans.audits import parent_total_check

    return parent_total_check(*[_extract(spark, data_dir, name) for name in ("income_extract", "gdp_extract", "industry_extract")])
