"""Spark jobs against independent DuckDB SQL on the same tables."""

import os

import pytest

from helpers import assert_same_rows, data_root, duck, rows_of_spark, rows_of_sql
from terrapanel import jobs
from terrapanel.reference_sql import ORACLES

# Job and the positions of its key columns in the output.
CASES = {
    "area_output_panel": (jobs.area_output_panel_table, [0, 2]),
    "benchmark_index_panel": (jobs.benchmark_index_panel_table, [0, 2]),
    "pooled_index_panel": (jobs.pooled_index_panel_table, [0, 1]),
    "window_breakouts": (jobs.window_breakouts_table, [0]),
    "endpoint_breakouts": (jobs.endpoint_breakouts_table, [0]),
    "baseline_trajectory": (jobs.baseline_trajectory_table, [0, 1]),
    "urban_classes": (jobs.urban_classes_table, [0]),
    "output_concentration": (jobs.output_concentration_table, [0]),
    "leader_share": (jobs.leader_share_table, [0]),
    "parent_leaderboard": (jobs.parent_leaderboard_table, [0]),
    "survey_coverage": (jobs.survey_coverage_table, [0]),
    "extremes_by_year": (jobs.extremes_by_year_table, [0, 1, 2]),
    "jobs_growth_target": (jobs.jobs_growth_target_table, [0]),
    "mobility_variance_explained": (jobs.mobility_variance_explained_table, None),
    "index_quantile_bins": (jobs.index_quantile_bins_table, [0]),
    "top_areas_with_other": (jobs.top_areas_with_other_table, [0, 1]),
    "premium_decomposition": (jobs.premium_decomposition_table, [0]),
    "ingest_survey_profiles": (jobs.survey_profiles_table, [0]),
    "describe_measures": (jobs.describe_measures_table, [0]),
    "standardize_features": (jobs.standardize_features_table, [0, 1]),
    "winsorize_features": (jobs.winsorize_features_table, [0, 1]),
    "survey_correlation_matrix": (jobs.survey_correlation_matrix_table, [0, 1]),
    "education_income_weighted_corr": (jobs.education_income_weighted_corr_table, None),
    "class_mobility_summary": (jobs.class_mobility_summary_table, [0]),
    "mobility_trend_line": (jobs.mobility_trend_line_table, [0]),
    "survey_target_correlations": (jobs.survey_target_correlations_table, [0]),
    "spearman_screen": (jobs.spearman_screen_table, [0]),
    "parent_distributions": (jobs.parent_distributions_table, [0, 1]),
    "nearest_peers": (jobs.nearest_peers_table, [0, 1]),
    "inequality_decomposition": (jobs.inequality_decomposition_table, [0]),
    "parent_total_check": (jobs.parent_total_check_table, [0, 1, 2, 3]),
    "industry_composition": (jobs.industry_composition_table, [0, 1]),
    "specialization": (jobs.specialization_table, [0]),
    "engine_mobility_summary": (jobs.engine_mobility_summary_table, [0]),
    "area_snapshot": (jobs.area_snapshot_table, [0]),
    "atlas_base": (jobs.atlas_base_table, [0]),
    "peer_benchmark": (jobs.peer_benchmark_table, [0]),
    "grouped_density": (jobs.grouped_density_table, [0, 1]),
    "urban_output_density": (jobs.urban_output_density_table, [0, 1]),
    "match_area_names": (jobs.match_area_names_table, [0, 1]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    job, key = CASES[name]
    cols, got = rows_of_spark(job(spark, data_dir))
    want = rows_of_sql(duck(data_dir), ORACLES[name], cols)
    assert_same_rows(got, want, key_cols=key)


def test_odd_tables(spark):
    """The small copy with nulls, repeated rows and repeated keys."""
    data_dir = os.path.join(data_root(), "odd")
    for name in ("area_output_panel", "window_breakouts", "urban_classes", "output_concentration", "extremes_by_year",
                 "inequality_decomposition", "parent_total_check", "industry_composition", "atlas_base", "peer_benchmark", "urban_output_density",
                 "match_area_names", "pooled_index_panel", "premium_decomposition", "top_areas_with_other", "endpoint_breakouts",
                 "ingest_survey_profiles", "describe_measures", "winsorize_features", "survey_correlation_matrix"):
        job, key = CASES[name]
        cols, got = rows_of_spark(job(spark, data_dir))
        want = rows_of_sql(duck(data_dir), ORACLES[name], cols)
        assert_same_rows(got, want, key_cols=key)
