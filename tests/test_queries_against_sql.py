"""Tests comparing queries with exact results to reference SQL on realistic, edge-case and empty tables."""

import pytest

from offermill.queries import (
    audits,
    discounts,
    evaluation,
    experiments,
    features,
    ingest,
    live,
    publishing,
    reports,
)
from offermill.session import run_concurrently
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingest.ingest_web_feed: ingest.TYPED_WEB_ROWS_SQL,
    ingest.csv_scan_strings: ingest.APP_ROWS_AS_TEXT_SQL,
    ingest.csv_infer_schema: ingest.COLUMN_TYPES_SQL,
    ingest.csv_load_by_header: ingest.HEADER_COLUMNS_SQL,
    ingest.feed_layout_check: ingest.FILE_LAYOUT_SQL,
    ingest.feed_quarantine: ingest.REJECTED_LINES_SQL,
    ingest.incremental_file_load: ingest.RESULT_FILE_TOTALS_SQL,
    ingest.curate_csv_feeds: ingest.CURATED_FILES_SQL,
    publishing.curate_campaigns: publishing.PUBLISHED_WAVE_SQL,
    publishing.merge_feeds_sorted: publishing.SORTED_OFFERS_SQL,
    publishing.join_results: publishing.JOINED_OFFERS_SQL,
    publishing.replace_analyst_table: publishing.REPLACEMENT_TOTALS_SQL,
    publishing.upsert_new_wave: publishing.HISTORY_WITH_WAVE_SQL,
    publishing.upsert_late_results: publishing.CORRECTED_RESULTS_SQL,
    publishing.export_table_csv: publishing.EXPORTED_ROWS_SQL,
    publishing.daily_report_job: publishing.DAILY_REPORT_SQL,
    publishing.report_read_back: publishing.REPORT_AS_TEXT_SQL,
    publishing.feeds_to_report: publishing.WAVE_REPORT_SQL,
    audits.load_reconciliation: audits.LOAD_COUNTS_SQL,
    audits.duplicate_groups: audits.DUPLICATE_OFFERS_SQL,
    audits.duplicate_count: audits.DUPLICATE_COUNTS_SQL,
    audits.null_profile: audits.NULL_COUNTS_SQL,
    audits.value_profile: audits.VALUE_COUNTS_SQL,
    audits.spelling_variants: audits.SPELLING_SUGGESTIONS_SQL,
    audits.offers_without_outcome: audits.OFFERS_WITHOUT_OUTCOME_SQL,
    audits.join_key_audit: audits.JOIN_KEY_CARDINALITY_SQL,
    audits.cross_feed_conflicts: audits.PROFILE_CONFLICTS_SQL,
    audits.money_rounding_audit: audits.ROUNDING_EFFECTS_SQL,
    audits.training_input_check: audits.TRAINING_INPUT_AUDIT_SQL,
    reports.preview_rows: reports.PREVIEW_ROWS_SQL,
    reports.spend_by_channel: reports.CHANNEL_SPEND_SQL,
    reports.spend_by_campaign: reports.CAMPAIGN_SPEND_SQL,
    reports.spend_by_dimension: reports.SEGMENT_SPEND_SQL,
    reports.spend_crosstab: reports.CROSSTAB_SQL,
    reports.previous_spend_bands: reports.BAND_TOTALS_SQL,
    reports.returning_customer_response: reports.CUSTOMER_STATUS_TOTALS_SQL,
    reports.live_vs_history: reports.LIVE_VS_HISTORY_METRICS_SQL,
    reports.late_results_restatement: reports.RESTATED_METRICS_SQL,
    reports.approx_heavy_customers: reports.HEAVY_HITTERS_SQL,
    discounts.discount_slices: discounts.SEGMENT_COMPARISON_SQL,
    discounts.discount_significance: discounts.RATE_TESTS_SQL,
    discounts.discount_slice_combinations: discounts.WINNING_SLICES_SQL,
    discounts.discount_spend_dip: discounts.SPEND_BY_DISCOUNT_LEVEL_SQL,
    discounts.best_discount_per_segment: discounts.BEST_DISCOUNTS_SQL,
    features.customer_stable_split: features.CUSTOMER_SPLIT_SQL,
    features.quantile_bin: features.SPEND_BINS_SQL,
    features.string_index: features.CATEGORY_INDEX_SQL,
    features.one_hot_encode: features.LIVE_ONE_HOT_INDICES_SQL,
    features.feature_drift: features.CATEGORY_DRIFT_SQL,
    experiments.run_overview: experiments.RUN_OVERVIEW_SQL,
    experiments.best_run_per_experiment: experiments.BEST_RUNS_SQL,
    experiments.run_param_effects: experiments.PARAMETER_EFFECTS_SQL,
    evaluation.auc_evaluate: evaluation.MODEL_AREAS_SQL,
    evaluation.roc_thresholds: evaluation.ROC_POINTS_SQL,
    evaluation.gains_by_decile: evaluation.DECILE_GAINS_SQL,
    evaluation.score_calibration: evaluation.SCORE_BANDS_SQL,
    live.stream_ingest_to_table: live.FINISHED_FILE_ROWS_SQL,
    live.stream_checked_intake: live.FILE_LINE_COUNTS_SQL,
    live.stream_restart_resume: live.LIVE_ROWS_SQL,
    live.stream_row_count: live.LIVE_ROW_COUNT_SQL,
    live.stream_campaign_counts: live.LIVE_CAMPAIGN_COUNTS_SQL,
    live.stream_table_source: live.LIVE_CHANNEL_SPEND_SQL,
    live.stream_table_snapshot: live.ROWS_BY_DELIVERY_SQL,
    live.stream_clean_offers: live.CLEAN_LIVE_ROWS_SQL,
    live.stream_curate_feeds: live.STREAMED_WAVE_SQL,
    live.stream_live_report: live.LIVE_REPORT_SQL,
    live.stream_upsert_results: live.CURRENT_OUTCOMES_SQL,
    live.stream_pending_outcomes: live.PENDING_OFFERS_SQL,
    live.stream_customer_totals: live.CUSTOMER_TOTALS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, query):
    def compare_with_sql(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, compare_with_sql, [small_dir, odd_dir, empty_dir])
    assert not spark.streams.active
