"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from clickmill.queries import (
    blends,
    click_rates,
    encodings,
    frequencies,
    matrices,
    preparation,
    raw_logs,
    saved_models,
    streams,
)
from tests.comparison import assert_same_rows, run_sql

SQL_BY_QUERY = {
    raw_logs.load_log_files: raw_logs.ACCEPTED_LINES_SQL,
    raw_logs.rejected_log_lines: raw_logs.REJECTED_LINES_SQL,
    raw_logs.infer_log_schema: raw_logs.INFERRED_SCHEMA_SQL,
    raw_logs.upsert_labelled_log: raw_logs.MERGED_LOG_SQL,
    raw_logs.file_order_codes: raw_logs.FILE_ORDER_CODES_SQL,
    preparation.prepare_impressions: preparation.PREPARED_IMPRESSIONS_SQL,
    preparation.split_shapes: preparation.SPLIT_SHAPES_SQL,
    preparation.column_profile: preparation.COLUMN_PROFILE_SQL,
    click_rates.historical_ctr_features: click_rates.HISTORICAL_RATES_SQL,
    click_rates.leak_free_ctr_features: click_rates.LEAK_FREE_RATES_SQL,
    click_rates.cross_ctr_features: click_rates.CROSSED_RATES_SQL,
    click_rates.ctr_rate_table: click_rates.RATE_TABLE_SQL,
    click_rates.clicks_before: click_rates.CLICKS_BEFORE_SQL,
    click_rates.ctr_key_log_loss: click_rates.KEY_LOG_LOSS_SQL,
    click_rates.click_totals_upsert: click_rates.CLICK_TOTALS_SQL,
    click_rates.tag_ctr_features: click_rates.TAG_RATES_SQL,
    frequencies.value_counts: frequencies.VALUE_COUNTS_SQL,
    frequencies.pair_counts: frequencies.PAIR_COUNTS_SQL,
    frequencies.count_features: frequencies.COUNT_BUCKETS_SQL,
    frequencies.pair_count_features: frequencies.PAIR_COUNT_BUCKETS_SQL,
    frequencies.ratio_features: frequencies.RATIOS_SQL,
    frequencies.nunique_features: frequencies.DISTINCT_COUNTS_SQL,
    frequencies.cross_features: frequencies.CROSSES_SQL,
    encodings.sorted_code_dictionary: encodings.SORTED_DICTIONARY_SQL,
    encodings.first_seen_codes: encodings.FIRST_SEEN_CODES_SQL,
    encodings.extend_code_dictionary: encodings.EXTENDED_DICTIONARY_SQL,
    encodings.encode_with_saved_codes: encodings.SAVED_CODES_SQL,
    encodings.one_hot_vectors: encodings.ONE_HOT_SQL,
    encodings.tag_vocabulary: encodings.TAG_VOCABULARY_SQL,
    encodings.tag_vectors: encodings.TAG_VECTORS_SQL,
    matrices.dense_feature_matrix: matrices.DENSE_MATRIX_SQL,
    matrices.feature_catalog: matrices.FEATURE_CATALOG_SQL,
    matrices.feature_store_build: matrices.SPARSE_MATRIX_SQL,
    matrices.feature_store_reuse: matrices.STORE_REQUESTS_SQL,
    matrices.chi2_scores: matrices.CHI2_SCORES_SQL,
    matrices.chi2_selected_matrix: matrices.SELECTED_MATRIX_SQL,
    saved_models.score_with_saved_models: saved_models.SAVED_MODEL_SCORES_SQL,
    saved_models.saved_model_early_stopping: saved_models.SAVED_MODEL_CURVES_SQL,
    saved_models.split_importance_ranking: saved_models.SPLIT_IMPORTANCE_SQL,
    saved_models.top_feature_matrix: saved_models.TOP_FEATURE_MATRIX_SQL,
    blends.fold_prediction_files: blends.VALID_FOLD_PREDICTIONS_SQL,
    blends.align_fold_predictions: blends.ALIGNED_FOLDS_SQL,
    blends.blend_mean: blends.MEAN_BLEND_SQL,
    blends.blend_logit: blends.LOGIT_BLEND_SQL,
    blends.blend_weighted: blends.WEIGHTED_BLEND_SQL,
    blends.score_summary: blends.SCORE_SUMMARY_SQL,
    blends.validation_log_loss: blends.FOLD_LOSSES_SQL,
    blends.validation_auc: blends.FOLD_AUCS_SQL,
    blends.calibration_by_band: blends.CALIBRATION_SQL,
    blends.blend_comparison: blends.BLEND_COMPARISON_SQL,
    streams.stream_prepare_impressions: streams.DEDUPLICATED_PREPARED_SQL,
    streams.stream_hourly_ctr: streams.HOURLY_RATES_SQL,
    streams.stream_ctr_history: streams.TRAINING_RATE_TABLE_SQL,
    streams.stream_count_buckets: streams.TRAINING_BUCKETS_SQL,
    streams.stream_tag_vocabulary: streams.TRAINING_VOCABULARY_SQL,
    streams.stream_rate_lookup: streams.SERVED_RATES_SQL,
    streams.stream_scoring: streams.MEAN_MODEL_SCORES_SQL,
    streams.stream_fold_blend: streams.COMPLETE_BLENDS_SQL,
    streams.stream_log_loss: streams.DAILY_LOSS_SQL,
}

# Together, these queries cover every lookup type.
QUERIES_WITH_LOOKUPS = (
    matrices.chi2_selected_matrix,
    matrices.dense_feature_matrix,
    click_rates.cross_ctr_features,
    click_rates.tag_ctr_features,
    encodings.encode_with_saved_codes,
    encodings.tag_vectors,
    frequencies.nunique_features,
    frequencies.ratio_features,
    streams.stream_rate_lookup,
)


@pytest.fixture(scope="module")
def on_odd_rows(start_queries, spark, odd_folder):
    return start_queries(spark, odd_folder, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_sample(start_queries, spark, sample_folder):
    return start_queries(spark, sample_folder, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def without_room(start_queries, cramped, odd_folder):
    return start_queries(cramped, odd_folder, QUERIES_WITH_LOOKUPS)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(query, on_odd_rows, odd_folder):
    assert_same_rows(
        on_odd_rows[query].result(), run_sql(SQL_BY_QUERY[query], odd_folder)
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(query, on_sample, sample_folder):
    assert_same_rows(
        on_sample[query].result(), run_sql(SQL_BY_QUERY[query], sample_folder)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_matches_sql_when_lookups_are_too_large_to_broadcast(
    query, without_room, odd_folder
):
    assert_same_rows(
        without_room[query].result(), run_sql(SQL_BY_QUERY[query], odd_folder)
    )
