"""Test that each job expressible in SQL matches its reference query's columns, types and rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cellcohort.plans import (
    baseline,
    baseline_sql,
    batches,
    batches_sql,
    boxes,
    boxes_sql,
    catalog,
    catalog_sql,
    comparison,
    comparison_sql,
    dashboard,
    dashboard_sql,
    frequencies,
    frequencies_sql,
    loading,
    loading_sql,
    longitudinal,
    longitudinal_sql,
    maintenance,
    maintenance_sql,
    markers,
    markers_sql,
    report,
    report_sql,
    sheet_checks,
    sheet_checks_sql,
    store_checks,
    store_checks_sql,
    updates,
    updates_sql,
    uploads,
    uploads_sql,
    visits,
    visits_sql,
)
from cellcohort.streaming import readings, readings_sql, sheets, sheets_sql
from tests.support import assert_matches_sql, get_shared_data_dir

REFERENCE_QUERIES = {
    loading.load_study: loading_sql.LOADED_STUDY_SQL,
    loading.validate_before_reload: loading_sql.CONSTRAINT_VIOLATIONS_SQL,
    loading.export_wide_sheet: loading_sql.WIDE_SHEET_SQL,
    uploads.check_file_headers: uploads_sql.FILE_HEADERS_SQL,
    uploads.read_study_files: uploads_sql.FILE_RECORDS_SQL,
    uploads.load_study_files: uploads_sql.FILE_STATUS_SQL,
    frequencies.sample_frequencies: frequencies_sql.SAMPLE_FREQUENCIES_SQL,
    frequencies.cohort_frequencies: frequencies_sql.COHORT_FREQUENCIES_SQL,
    comparison.population_significance: comparison_sql.POPULATION_SIGNIFICANCE_SQL,
    comparison.significance_all_cohorts: comparison_sql.SIGNIFICANCE_ALL_COHORTS_SQL,
    comparison.significance_by_project: comparison_sql.SIGNIFICANCE_BY_PROJECT_SQL,
    comparison.significance_by_time: comparison_sql.SIGNIFICANCE_BY_TIME_SQL,
    comparison.significance_by_subgroup: comparison_sql.SIGNIFICANCE_BY_SUBGROUP_SQL,
    comparison.significance_per_subject: comparison_sql.SIGNIFICANCE_PER_SUBJECT_SQL,
    comparison.project_stratified_test: comparison_sql.PROJECT_STRATIFIED_TEST_SQL,
    comparison.treatment_rank_test: comparison_sql.TREATMENT_RANK_TEST_SQL,
    boxes.response_box_summary: boxes_sql.BOX_SUMMARY_SQL,
    boxes.response_box_outliers: boxes_sql.BOX_OUTLIERS_SQL,
    baseline.baseline_samples: baseline_sql.BASELINE_SAMPLES_SQL,
    baseline.baseline_summary: baseline_sql.BASELINE_SUMMARY_SQL,
    baseline.baseline_summary_cube: baseline_sql.BASELINE_CUBE_SQL,
    report.analysis_report: report_sql.HEADLINE_FINDINGS_SQL,
    report.load_and_analyse: report_sql.SHEET_SIGNIFICANCE_SQL,
    dashboard.dashboard_filter_options: dashboard_sql.FILTER_OPTIONS_SQL,
    dashboard.dashboard_sample_view: dashboard_sql.SAMPLE_VIEW_SQL,
    dashboard.featured_box_points: dashboard_sql.BOX_POINTS_SQL,
    dashboard.dashboard_saved_significance: dashboard_sql.SAVED_SIGNIFICANCE_SQL,
    dashboard.dashboard_saved_summary: dashboard_sql.SAVED_SUMMARY_SQL,
    catalog.sql_cohort_catalog: catalog_sql.COHORT_CATALOG_SQL,
    catalog.cohort_attrition: catalog_sql.COHORT_ATTRITION_SQL,
    catalog.baseline_characteristics: catalog_sql.BASELINE_CHARACTERISTICS_SQL,
    catalog.response_rates: catalog_sql.RESPONSE_RATES_SQL,
    sheet_checks.sheet_field_violations: sheet_checks_sql.FIELD_VIOLATIONS_SQL,
    sheet_checks.repeated_sample_keys: sheet_checks_sql.REPEATED_SAMPLES_SQL,
    sheet_checks.subject_conflicts: sheet_checks_sql.SUBJECT_CONFLICTS_SQL,
    sheet_checks.linked_subject_ids: sheet_checks_sql.LINKED_SUBJECTS_SQL,
    store_checks.orphan_rows: store_checks_sql.ORPHAN_ROWS_SQL,
    store_checks.stored_constraint_report: store_checks_sql.STORED_CONSTRAINTS_SQL,
    store_checks.label_variants: store_checks_sql.LABEL_VARIANTS_SQL,
    store_checks.sample_quality_flags: store_checks_sql.SAMPLE_QUALITY_SQL,
    store_checks.copied_count_profiles: store_checks_sql.COPIED_PROFILES_SQL,
    store_checks.replicate_agreement: store_checks_sql.REPLICATE_AGREEMENT_SQL,
    updates.reload_diff: updates_sql.RELOAD_DIFF_SQL,
    updates.merge_sheet_into_store: updates_sql.MERGED_STUDY_SQL,
    updates.upsert_count_readings: updates_sql.UPSERTED_COUNTS_SQL,
    updates.refresh_frequencies: updates_sql.REFRESHED_FREQUENCIES_SQL,
    maintenance.arrange_store: maintenance_sql.LOOKUP_CONTENTS_SQL,
    maintenance.cascade_removals: maintenance_sql.REMOVED_ORPHANS_SQL,
    maintenance.extend_population_panel: maintenance_sql.EXTENDED_FREQUENCIES_SQL,
    report.run_analysis_plans: report_sql.PLAN_FINDINGS_SQL,
    longitudinal.change_from_baseline: longitudinal_sql.CHANGE_FROM_BASELINE_SQL,
    longitudinal.subject_trends: longitudinal_sql.SUBJECT_TRENDS_SQL,
    longitudinal.change_significance: longitudinal_sql.CHANGE_SIGNIFICANCE_SQL,
    longitudinal.paired_change_test: longitudinal_sql.PAIRED_CHANGE_TEST_SQL,
    visits.visit_time_course: visits_sql.VISIT_TIME_COURSE_SQL,
    visits.missed_visits: visits_sql.MISSED_VISITS_SQL,
    markers.marker_auc: markers_sql.MARKER_AUC_SQL,
    markers.marker_best_cutoff: markers_sql.MARKER_BEST_CUTOFF_SQL,
    markers.population_correlations: markers_sql.POPULATION_CORRELATIONS_SQL,
    markers.healthy_reference_percentiles: markers_sql.HEALTHY_PERCENTILES_SQL,
    batches.control_drift: batches_sql.CONTROL_DRIFT_SQL,
    batches.batch_adjusted_frequencies: batches_sql.BATCH_ADJUSTED_FREQUENCIES_SQL,
    sheets.stream_load_study: sheets_sql.LOADED_SUBJECTS_SQL,
    sheets.stream_baseline_counts: sheets_sql.BASELINE_COUNTS_SQL,
    readings.stream_sample_frequencies: readings_sql.LIVE_FREQUENCIES_SQL,
    readings.stream_reading_intake: readings_sql.READING_INTAKE_SQL,
    readings.stream_recount_alerts: readings_sql.RECOUNT_ALERTS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward):
    """Run the selected comparisons in a thread pool, as one small job leaves most cores idle."""
    data_dirs = {"awkward": awkward, "sf0.01": get_shared_data_dir("sf0.01")}
    # Enable whole-stage codegen for the sample study to match how jobs run outside the tests.
    sessions = {"awkward": spark, "sf0.01": spark.newSession()}
    sessions["sf0.01"].conf.set("spark.sql.codegen.wholeStage", True)
    sessions["sf0.01"].conf.set("spark.sql.codegen.factoryMode", "FALLBACK")

    def run_comparison(job, study) -> None:
        assert_matches_sql(
            job(sessions[study], data_dirs[study]),
            REFERENCE_QUERIES[job],
            data_dirs[study],
        )

    cases = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["study"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
@pytest.mark.parametrize("study", ["awkward", "sf0.01"])
def test_job_matches_reference_query(comparisons, job, study):
    comparisons[job, study].result()
