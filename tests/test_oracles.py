"""Every job with a SQL statement of its result agrees with DuckDB on the stored tables."""

import os

import pytest
from compare import assert_same

from gavel.plans import evaluation, preparation, reporting, streams

CASES = [
    (preparation.extract_titles, preparation.EXTRACTED_TITLES_SQL),
    (preparation.extract_bids, preparation.EXTRACTED_BIDS_SQL),
    (preparation.extract_prices, preparation.EXTRACTED_PRICES_SQL),
    (preparation.check_alignment, preparation.ALIGNMENT_SQL),
    (preparation.ingest_result_pages, preparation.LISTINGS_SQL),
    (preparation.recover_misaligned_pages, preparation.RECOVERED_LISTINGS_SQL),
    (preparation.normalize_titles, preparation.NORMALIZED_TITLES_SQL),
    (preparation.cast_listing_numbers, preparation.CAST_NUMBERS_SQL),
    (preparation.label_sold, preparation.SOLD_LABELS_SQL),
    (preparation.dedup_listings, preparation.DEDUPED_LISTINGS_SQL),
    (preparation.clean_listings, preparation.CLEAN_LISTINGS_SQL),
    (preparation.number_listings, preparation.NUMBERED_LISTINGS_SQL),
    (preparation.tokenize_titles, preparation.TOKENS_SQL),
    (preparation.term_counts, preparation.TERM_COUNTS_SQL),
    (preparation.select_lexicon, preparation.LEXICON_SQL),
    (preparation.select_lexicon_default_band, preparation.LEXICON_DEFAULT_BAND_SQL),
    (preparation.lexicon_band_sweep, preparation.BAND_SWEEP_SQL),
    (preparation.lexicon_per_search_term, preparation.LEXICON_PER_TERM_SQL),
    (preparation.term_indicators, preparation.TERM_INDICATORS_SQL),
    (preparation.vectorize_titles, preparation.VECTORIZED_SQL),
    (preparation.assemble_features, preparation.ASSEMBLED_SQL),
    (preparation.feature_names, preparation.FEATURE_NAMES_SQL),
    (reporting.page_quality_report, reporting.PAGE_QUALITY_SQL),
    (reporting.duplicate_listing_report, reporting.DUPLICATE_REPORT_SQL),
    (reporting.truncated_price_audit, reporting.TRUNCATED_PRICE_SQL),
    (reporting.sale_rate_by_search_term, reporting.SALE_RATE_SQL),
    (reporting.term_sale_rates, reporting.TERM_SALE_RATES_SQL),
    (reporting.term_sale_rates_by_search_term, reporting.TERM_SALE_RATES_BY_SEARCH_TERM_SQL),
    (reporting.union_listings, reporting.UNION_LISTINGS_SQL),
    (reporting.top_selling_terms, reporting.TOP_SELLING_SQL),
    (reporting.near_duplicate_listings, reporting.NEAR_DUPLICATES_SQL),
    (reporting.build_search_requests, reporting.SEARCH_REQUESTS_SQL),
    (reporting.select_stored_pages, reporting.STORED_PAGES_SQL),
    (reporting.search_term_coverage, reporting.COVERAGE_SQL),
    (reporting.validate_score_requests, reporting.REJECTED_REQUESTS_SQL),
    (reporting.scoring_features, reporting.SCORING_FEATURES_SQL),
    (reporting.scoring_features_normalized, reporting.SCORING_FEATURES_NORMALIZED_SQL),
    (reporting.latest_auctions, reporting.LATEST_AUCTIONS_SQL),
    (reporting.comparable_sales, reporting.COMPARABLE_SALES_SQL),
    (reporting.last_sales_before_request, reporting.LAST_SALES_SQL),
    (reporting.selling_word_pairs, reporting.WORD_PAIRS_SQL),
    (reporting.training_request_skew, reporting.REQUEST_SKEW_SQL),
    (evaluation.stratified_folds, evaluation.FOLDS_SQL),
    (evaluation.stratified_folds_three, evaluation.FOLDS_THREE_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.cv_auc, evaluation.CV_AUC_SQL),
    (evaluation.interpolate_roc, evaluation.INTERPOLATED_ROC_SQL),
    (evaluation.mean_roc, evaluation.MEAN_ROC_SQL),
    (evaluation.mean_roc_auc, evaluation.MEAN_ROC_AUC_SQL),
    (evaluation.roc_report, evaluation.ROC_REPORT_SQL),
    (streams.incremental_ingest_pages, preparation.LISTINGS_SQL),
    (streams.merge_new_pages, preparation.LISTINGS_SQL),
    (streams.streaming_clean_listings, preparation.CLEAN_LISTINGS_SQL),
    (streams.streaming_term_counts, preparation.TERM_COUNTS_SQL),
    (streams.streaming_page_quality_hourly, streams.PAGE_QUALITY_HOURLY_SQL),
    (streams.streaming_daily_sale_counts, streams.DAILY_SALE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


ODD_CASES = [c for c in CASES if c[0].__module__.endswith(("preparation", "reporting"))]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_messy_tables(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no messy copy of the tables")
    assert_same(job(spark, odd), odd, sql)
