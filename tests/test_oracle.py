"""Every job with a SQL statement of its definition matches DuckDB on the given tables."""

import os

import pytest

from occasio.plans import analytics, catalog, reports, standardize
from tests.oracle import compare, duck

CASES = {
    "context_item_means": (analytics.context_item_means, analytics.CONTEXT_ITEM_MEANS_SQL),
    "bayesian_context_scores": (analytics.bayesian_context_scores, analytics.BAYESIAN_CONTEXT_SCORES_SQL),
    "context_leaderboard": (analytics.context_leaderboard, analytics.CONTEXT_LEADERBOARD_SQL),
    "item_popularity": (analytics.item_popularity, analytics.ITEM_POPULARITY_SQL),
    "mean_rating_lookup": (analytics.mean_rating_lookup, analytics.MEAN_RATING_LOOKUP_SQL),
    "context_profile": (analytics.context_profile, analytics.CONTEXT_PROFILE_SQL),
    "cluster_sizes": (analytics.cluster_sizes, analytics.CLUSTER_SIZES_SQL),
    "context_history": (analytics.context_history, analytics.CONTEXT_HISTORY_SQL),
    "modal_context": (analytics.modal_context, analytics.MODAL_CONTEXT_SQL),
    "top_rated_items_per_context": (analytics.top_rated_items_per_context, analytics.TOP_RATED_ITEMS_PER_CONTEXT_SQL),
    "recommend_top3_by_mean": (analytics.recommend_top3_by_mean, analytics.RECOMMEND_TOP3_BY_MEAN_SQL),
    "holdout_rmse": (analytics.holdout_rmse, analytics.HOLDOUT_RMSE_SQL),
    "precision_recall_f1": (analytics.precision_recall_f1, analytics.PRECISION_RECALL_F1_SQL),
    "ranking_metrics": (analytics.ranking_metrics, analytics.RANKING_METRICS_SQL),
    "compare_rankers": (analytics.compare_rankers, analytics.COMPARE_RANKERS_SQL),
    "key_overlap": (analytics.key_overlap, analytics.KEY_OVERLAP_SQL),
    "row_coverage": (analytics.row_coverage, analytics.ROW_COVERAGE_SQL),
    "standardize_height": (standardize.standardize_height, standardize.STANDARDIZE_HEIGHT_SQL),
    "standardize_weight": (standardize.standardize_weight, standardize.STANDARDIZE_WEIGHT_SQL),
    "split_bust_size": (standardize.split_bust_size, standardize.SPLIT_BUST_SIZE_SQL),
    "clean_band_cup": (standardize.clean_band_cup, standardize.CLEAN_BAND_CUP_SQL),
    "extract_size": (standardize.extract_size, standardize.EXTRACT_SIZE_SQL),
    "rescale_quality": (standardize.rescale_quality, standardize.RESCALE_QUALITY_SQL),
    "encode_fit": (standardize.encode_fit, standardize.ENCODE_FIT_SQL),
    "clean_review_text": (standardize.clean_review_text, standardize.CLEAN_REVIEW_TEXT_SQL),
    "impute_median": (standardize.impute_median, standardize.IMPUTE_MEDIAN_SQL),
    "impute_mode": (standardize.impute_mode, standardize.IMPUTE_MODE_SQL),
    "standard_scale": (standardize.standard_scale, standardize.STANDARD_SCALE_SQL),
    "minmax_scale_size": (standardize.minmax_scale_size, standardize.MINMAX_SCALE_SIZE_SQL),
    "normalize_product_codes": (standardize.normalize_product_codes, standardize.NORMALIZE_PRODUCT_CODES_SQL),
    "build_item_text": (standardize.build_item_text, standardize.BUILD_ITEM_TEXT_SQL),
    "build_style_text": (standardize.build_style_text, standardize.BUILD_STYLE_TEXT_SQL),
    "tfidf_weights": (catalog.tfidf_weights, catalog.TFIDF_WEIGHTS_SQL),
    "label_catalog": (catalog.label_catalog, catalog.LABEL_CATALOG_SQL),
    "label_presence_counts": (catalog.label_presence_counts, catalog.LABEL_PRESENCE_COUNTS_SQL),
    "build_item_master": (catalog.build_item_master, catalog.BUILD_ITEM_MASTER_SQL),
    "table_audit": (reports.table_audit, reports.TABLE_AUDIT_SQL),
    "approx_top_items": (reports.approx_top_items, reports.APPROX_TOP_ITEMS_SQL),
    "review_ngrams_by_occasion": (reports.review_ngrams_by_occasion, reports.REVIEW_NGRAMS_BY_OCCASION_SQL),
    "apply_rating_overrides": (reports.apply_rating_overrides, reports.APPLY_RATING_OVERRIDES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    from tests.conftest import DATA_DIR
    return os.path.join(DATA_DIR, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, base, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, base), duck(base), sql)
    assert ok, msg


def test_matrix_round_trip_equals_means(spark, base):
    from occasio.plans import reports_eval
    ok, msg = compare(reports_eval.matrix_to_scores(spark, base), duck(base), analytics.CONTEXT_ITEM_MEANS_SQL)
    assert ok, msg
