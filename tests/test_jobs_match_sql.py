"""Every job that can be expressed in SQL matches its reference query on ordinary, edge-case and empty tables.

The edge-case ("hostile") tables use the large-data code paths, so the query plan of every write is checked there too.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratewise.plans import (
    analysis,
    analysis_sql,
    effects,
    effects_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    preparation,
    preparation_sql,
    profile,
    profile_sql,
    recommendations,
    recommendations_sql,
    scoring,
    scoring_sql,
    tuning,
    tuning_sql,
)
from ratewise.sources.catalog import Catalog
from ratewise.streaming import landing, models, monitoring, results_sql
from tests.support import assert_matches_sql, assert_scalable_plan, checked_writes

SQL_BY_JOB = {
    ingest.scan_ratings: ingest_sql.PARSED_RATING_LINES,
    ingest.scan_items: ingest_sql.PARSED_MOVIE_LINES,
    ingest.rating_lines_to_tsv: ingest_sql.TAB_SEPARATED_LINES,
    preparation.prepare_splits: preparation_sql.LABELLED_SPLITS,
    preparation.split_audit: preparation_sql.SPLIT_AUDIT,
    preparation.validate_ratings: preparation_sql.QUALITY_CHECKS,
    preparation.enrich_ratings: preparation_sql.ENRICHED_RATINGS,
    preparation.semi_join_known: preparation_sql.KNOWN_PROBES,
    preparation.anti_join_removed: preparation_sql.COLD_PROBES,
    preparation.stratified_partition: preparation_sql.STRATIFIED_SAMPLE,
    preparation.holdout_give_back: preparation_sql.HOLDOUT_COLD_TO_TRAIN,
    preparation.holdout_drop_cold: preparation_sql.HOLDOUT_DROPPING_COLD,
    history.point_in_time_replay: history_sql.POINT_IN_TIME_EFFECTS,
    history.dense_rating_core: history_sql.RATING_CORE,
    profile.profile_report: profile_sql.DEVELOPMENT_PROFILE,
    profile.preview_rows: profile_sql.FIRST_RATINGS,
    profile.distinct_counts: profile_sql.CARDINALITIES,
    profile.null_counts: profile_sql.MISSING_VALUES,
    profile.ratings_per_item: profile_sql.ITEM_ACTIVITY,
    profile.ratings_per_user: profile_sql.USER_ACTIVITY,
    profile.item_activity_histogram: profile_sql.ITEM_HISTOGRAM,
    profile.user_activity_histogram: profile_sql.USER_HISTOGRAM,
    profile.group_mean_se: profile_sql.GENRE_MEANS,
    profile.genre_error_bars: profile_sql.GENRE_ERROR_BARS,
    profile.genre_label_profile: profile_sql.LABEL_MEANS,
    effects.item_effect: effects_sql.ITEM_EFFECTS,
    effects.user_effect: effects_sql.USER_EFFECTS,
    effects.genre_effect: effects_sql.GENRE_EFFECTS,
    effects.reg_item_effect: effects_sql.PENALIZED_ITEM_EFFECTS,
    effects.reg_user_effect: effects_sql.PENALIZED_USER_EFFECTS,
    effects.reg_genre_effect: effects_sql.PENALIZED_GENRE_EFFECTS,
    effects.sort_by_effect: effects_sql.ITEM_RANKS,
    effects.top_items_per_genres: effects_sql.BEST_ITEMS_PER_GENRES,
    effects.export_item_report: effects_sql.ITEM_REPORT,
    effects.item_rating_drift: effects_sql.ITEM_TRENDS,
    analysis.baseline_model_ladder: analysis_sql.UNPENALIZED_ERRORS,
    analysis.extreme_items_report: analysis_sql.EXTREME_ITEMS,
    analysis.tune_penalty: analysis_sql.PENALTY_CURVES,
    analysis.final_model: analysis_sql.VALIDATION_SCORE,
    analysis.model_leaderboard: analysis_sql.LEADERBOARD,
    tuning.sweep_item: tuning_sql.ITEM_PENALTY_CURVE,
    tuning.sweep_item_user: tuning_sql.ITEM_USER_PENALTY_CURVE,
    tuning.sweep_item_user_genre: tuning_sql.ITEM_USER_GENRE_PENALTY_CURVE,
    tuning.sweep_separate_penalties: tuning_sql.TWO_WAY_PENALTY_GRID,
    tuning.kfold_penalty_cv: tuning_sql.CROSS_VALIDATED_CURVE,
    tuning.repeated_holdout_rmse: tuning_sql.ERRORS_BY_SEED,
    tuning.yearly_backtest: tuning_sql.ERRORS_BY_YEAR,
    tuning.effect_order_comparison: tuning_sql.ERRORS_BY_EFFECT_ORDER,
    tuning.extra_effects_ladder: tuning_sql.ERRORS_WITH_EXTRA_EFFECTS,
    tuning.penalty_from_variances: tuning_sql.VARIANCE_COMPONENTS,
    tuning.learning_curve: tuning_sql.ERRORS_BY_TRAINING_FRACTION,
    tuning.latest_rating_holdout: tuning_sql.ERRORS_ON_LATEST_RATINGS,
    scoring.mean_model: scoring_sql.MEAN_MODEL_ERROR,
    scoring.predict_ratings: scoring_sql.PREDICTIONS,
    scoring.score_with_saved_model: scoring_sql.PREDICTIONS_WITH_FALLBACK,
    scoring.rmse_with_unscored: scoring_sql.ERRORS_BY_SCOPE,
    scoring.paired_model_comparison: scoring_sql.PAIRED_GAINS,
    scoring.rmse_by_support: scoring_sql.ERRORS_BY_SUPPORT,
    scoring.rmse_by_genres: scoring_sql.ERRORS_BY_GENRES,
    scoring.prediction_calibration: scoring_sql.CALIBRATION,
    scoring.largest_errors: scoring_sql.LARGEST_ERRORS,
    recommendations.recommend_top_unseen: recommendations_sql.TOP_UNSEEN,
    recommendations.recommendation_exposure: recommendations_sql.EXPOSURE,
    recommendations.recommendation_hit_rate: recommendations_sql.HIT_RATES,
    recommendations.slope_one_deviations: recommendations_sql.SLOPE_ONE_DEVIATIONS,
    recommendations.slope_one_predict: recommendations_sql.SLOPE_ONE_PREDICTIONS,
    recommendations.item_neighbours: recommendations_sql.ITEM_NEIGHBOURS,
    recommendations.neighbour_predict: recommendations_sql.NEIGHBOUR_PREDICTIONS,
    maintenance.upsert_ratings: maintenance_sql.CURRENT_RATINGS,
    maintenance.upsert_movies: maintenance_sql.EDITED_MOVIES,
    maintenance.refresh_model_monthly: maintenance_sql.MONTHLY_MODELS,
    landing.stream_ingest_lines: results_sql.TOTALS_PER_FILE,
    landing.stream_enrich_feed: results_sql.ENRICHED_EVENTS,
    monitoring.stream_daily_rmse: results_sql.DAILY_ERRORS,
    monitoring.stream_weekly_genre_stats: results_sql.WEEKLY_GENRE_MEANS,
    models.stream_item_effects: results_sql.CURRENT_ITEM_EFFECTS,
    models.stream_user_fold_in: results_sql.FOLDED_IN_USER_EFFECTS,
}


def check(job, catalog: Catalog) -> None:
    result_df = job(catalog.spark, catalog.folder)
    assert_matches_sql(result_df, SQL_BY_JOB[job], catalog.folder)
    assert_scalable_plan(result_df)


@pytest.fixture(scope="module")
def checks(request, catalogs):
    """Yield a future per selected test case. Cases run concurrently because Spark is mostly idle on tables this small."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with checked_writes(catalogs["hostile"].spark), ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                check, case["job"], catalogs[case["tables"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "hostile", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(checks, job, tables):
    checks[job, tables].result()
