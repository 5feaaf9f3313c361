"""Jobs that fit many models or merge many batches do not reshuffle the ratings for each one."""

from unittest import mock

from ratewise.functions.dates import is_valid_timestamp
from ratewise.operators import experiments, replay
from ratewise.operators.effects import EffectModel, fit_effects
from ratewise.plans import maintenance, recommendations, tuning
from ratewise.sources.tables import UpsertTable
from tests.datasets import write_catalog
from tests.support import assert_rows_equal, checked_writes


def count_rows_shuffled_by_user(job, catalog):
    row_counts = []
    original_cached = experiments.cached

    def count_and_cache(df):
        row_counts.append(df.count())
        return original_cached(df)

    with mock.patch.object(experiments, "cached", count_and_cache):
        job(catalog.spark, catalog.folder)
    return row_counts


def get_ratings_with_valid_time(catalog):
    ratings_df = catalog.usable_ratings()
    return ratings_df.filter(is_valid_timestamp(ratings_df.ts))


def test_repeated_holdout_shuffles_each_rating_once(catalogs):
    catalog = catalogs["ordinary"]
    assert count_rows_shuffled_by_user(tuning.repeated_holdout_rmse, catalog) == [
        catalog.usable_ratings().count()
    ]


def test_effect_order_comparison_joins_ratings_only_twice(catalogs):
    catalog = catalogs["ordinary"]
    with checked_writes(catalog.spark) as plans:
        tuning.effect_order_comparison(catalog.spark, catalog.folder)
    assert sum("/ratings.parquet" in plan and "Join" in plan for plan in plans) == 2


def test_large_ratings_table_is_aggregated_before_joining_movies(catalogs):
    catalog = catalogs["hostile"]
    with checked_writes(catalog.spark) as plans:
        fit_effects(catalog.usable_ratings(), catalog.movies())
    assert [
        "/ratings.parquet" in plan for plan in plans if "/movies.parquet" in plan
    ] == [False]


def test_learning_curve_shuffles_each_rating_once(catalogs):
    catalog = catalogs["ordinary"]
    expected_count = catalog.usable_ratings().count() + catalog.usable_probes().count()
    assert count_rows_shuffled_by_user(tuning.learning_curve, catalog) == [
        expected_count
    ]


def test_upsert_looks_up_existing_ratings_once_for_all_months(catalogs):
    catalog = catalogs["ordinary"]
    with mock.patch.object(
        UpsertTable, "read", autospec=True, side_effect=UpsertTable.read
    ) as read_spy:
        maintenance.upsert_ratings(catalog.spark, catalog.folder)
    assert sum("near" in call.kwargs for call in read_spy.call_args_list) == 1


def test_prior_totals_are_joined_back_only_for_oversized_spans(catalogs):
    ratings_df = get_ratings_with_valid_time(catalogs["hostile"])
    with mock.patch.object(replay, "lookup_all", wraps=replay.lookup_all) as lookup_spy:
        expected = replay.with_prior_totals(
            ratings_df, ["item_id"], "rating", "n_item"
        ).collect()
        assert not lookup_spy.called
        with mock.patch.object(replay, "MAX_ROWS_PER_SPAN", 0):
            assert_rows_equal(
                replay.with_prior_totals(ratings_df, ["item_id"], "rating", "n_item"),
                expected,
            )
        assert lookup_spy.called


def test_yearly_backtest_shuffles_each_rating_once(catalogs):
    catalog = catalogs["ordinary"]
    assert count_rows_shuffled_by_user(tuning.yearly_backtest, catalog) == [
        get_ratings_with_valid_time(catalog).count()
    ]


def test_neighbour_predict_scores_only_ratings_needed_by_probes(spark, tmp_path):
    ratings = [
        (user, item, float(user % 5), 0) for user in range(20) for item in range(3)
    ]
    data_dir = write_catalog(
        tmp_path, ratings=ratings, probe_ratings=[(1, 7, 0, 2.0, 0)]
    )
    with mock.patch.object(
        EffectModel, "transform", autospec=True, side_effect=EffectModel.transform
    ) as transform_spy:
        predictions_df = recommendations.neighbour_predict(spark, data_dir)
    assert_rows_equal(predictions_df.select("probe_id", "n_neighbours"), [(1, 2)])
    assert_rows_equal(transform_spy.call_args.args[1], [(7, 1, 2.0), (7, 2, 2.0)])
