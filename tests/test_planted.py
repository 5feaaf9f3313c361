"""Jobs recover known patterns from synthetic ratings and avoid redundant scans of their input."""

import random

import pytest

from ratewise.operators.dense_core import compute_k_core
from ratewise.operators.diagnostics import YEAR_SECONDS
from ratewise.operators.profiling import audit_splits
from ratewise.plans import effects, history, profile, recommendations, tuning
from ratewise.runtime import create_literal_df
from ratewise.sources.catalog import RATING_SCHEMA
from ratewise.sources.output import Output
from tests.datasets import write_catalog
from tests.support import assert_rows_equal, checked_writes


def test_rating_drift_detects_trend_and_includes_movies_with_few_ratings(
    spark, tmp_path
):
    rng, slopes = random.Random(1), {1: 0.2, 2: 0.0}
    ratings = [
        (
            1_000 * item + n,
            item,
            2 + slope * n / 20 + rng.uniform(-0.5, 0.5),
            1 + int(n / 20 * YEAR_SECONDS),
        )
        for item, slope in slopes.items()
        for n in range(200)
    ]
    ratings += [
        (n, 3, rating, (n + 1) * 10**8) for n, rating in enumerate((1.0, 3.5, 4.5))
    ]
    drift_df = effects.item_rating_drift(
        spark, write_catalog(tmp_path, ratings=ratings)
    )
    trends = {row.item_id: row for row in drift_df.collect()}
    # For a user with a single rating, the user effect absorbs 1/6 of the residual.
    assert trends[1].stars_per_year == pytest.approx(0.2 * 5 / 6, abs=0.02)
    assert trends[3].stars_per_year > 2 * trends[3].se
    assert [trends[item].is_clear for item in (1, 2, 3)] == [True, False, False]


def test_penalty_is_ratio_of_within_to_between_variance(spark, tmp_path):
    rng = random.Random(2)
    means = [2.5 + rng.gauss(0, 0.25) for _ in range(600)]
    ratings = [
        (user, item, mean + rng.gauss(0, 0.5), 0)
        for item, mean in enumerate(means)
        for user in range(15)
    ]
    variances_df = tuning.penalty_from_variances(
        spark, write_catalog(tmp_path, ratings=ratings)
    )
    estimate = variances_df.filter("effect = 'b_i'").first()
    assert (
        estimate.within_variance,
        estimate.between_variance,
        estimate.lam,
    ) == pytest.approx((0.25, 0.0625, 4), rel=0.15)


def test_split_audit_counts_pairs_leaked_from_training_data(spark):
    splits_by_user = {
        1: ["train", "test"],
        2: ["test", "test"],
        3: ["dropped", "validation"],
        4: ["validation"],
    }
    rows = [
        (user, 1, 3.0, 0, split)
        for user, splits in splits_by_user.items()
        for split in splits
    ]
    audit_df = audit_splits(
        create_literal_df(spark, rows, f"{RATING_SCHEMA}, split string")
    )
    assert dict(audit_df.select("split", "n_leaked").collect()) == {
        "train": 0,
        "test": 1,
        "dropped": 0,
        "validation": 1,
    }


def test_latest_rating_holdout_scores_only_last_rated_movie_per_user(spark, tmp_path):
    ratings = [
        (1, 1, 2.0, 10),
        (1, 2, 5.0, 20),
        (2, 2, 2.0, 10),
        (2, 1, 5.0, 20),
        (3, 1, 2.0, 30),
    ]
    errors_df = tuning.latest_rating_holdout(
        spark, write_catalog(tmp_path, ratings=ratings)
    )
    assert {(row.n_scored, row.rmse) for row in errors_df.collect()} == {(2, 3.0)}


def test_top_movie_ranks_first_for_all_users_who_have_not_rated_it(spark, tmp_path):
    ratings = [(user, user, 2.0, 0) for user in range(30)] + [
        (user, 99, 5.0, 0) for user in range(8)
    ]
    exposure = recommendations.recommendation_exposure(
        spark, write_catalog(tmp_path, ratings=ratings)
    ).collect()
    [top_movie] = [row for row in exposure if row.item_id == 99]
    assert (top_movie.n_lists, top_movie.mean_rank) == (22, 1.0)
    assert sum(row.n_lists for row in exposure) == 300


def test_neighbour_model_and_more_training_data_both_reduce_error(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = recommendations.neighbour_predict(spark, data_dir)
    baseline_mse, neighbour_mse = predictions_df.selectExpr(
        "avg(pow(rating - baseline, 2))", "avg(pow(rating - pred, 2))"
    ).first()
    assert neighbour_mse < 0.99 * baseline_mse
    rmse_curve = [
        row.rmse
        for row in tuning.learning_curve(spark, data_dir).orderBy("share").collect()
    ]
    assert rmse_curve == sorted(rmse_curve, reverse=True)


def test_k_core_cascades_removals_until_convergence(spark):
    core_pairs = [(user, item) for user in (0, 1) for item in (0, 1)]
    chain_pairs = [(n + offset, n) for n in range(2, 6) for offset in (-1, 0)]
    rows = [(*pair, 3.0, None) for pair in [*core_pairs, *chain_pairs, *chain_pairs]]
    core_df = compute_k_core(create_literal_df(spark, rows, RATING_SCHEMA), k=2)
    assert_rows_equal(core_df, [(*pair, 3.0, None, 2, 2) for pair in core_pairs])


def test_point_in_time_replay_uses_only_strictly_earlier_ratings(spark, tmp_path):
    ratings = [(1, 1, 4.0, 10), (2, 2, 2.0, 10), (1, 1, 5.0, 200_000)]
    earliest_rows = [(*row, 0, 0, 2.5, 0.0, 0.0, 2.5) for row in ratings[:2]]
    latest_row = (*ratings[2], 1, 1, 3.0, 1 / 6, 1.5 / 6, 3 + 2.5 / 6)
    assert_rows_equal(
        history.point_in_time_replay(spark, write_catalog(tmp_path, ratings=ratings)),
        [*earliest_rows, latest_row],
    )


def test_profile_scans_ratings_three_times_and_backtest_does_not_explode_rows(
    spark, catalogs
):
    catalog = catalogs["ordinary"]
    with checked_writes(spark) as plans:
        profile.write_profile_tables(
            catalog.usable_ratings(), catalog.movies(), Output(spark)
        )
    assert sum(plan.count("/ratings.parquet") for plan in plans) == 3
    with checked_writes(spark) as plans:
        tuning.yearly_backtest(spark, catalog.folder)
    assert len(plans) == 3 and not any("Generate" in plan for plan in plans)
