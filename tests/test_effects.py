"""Test effect models and penalty sweeps against hand-computed exact fractions."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators.effects import (
    GENRES,
    ITEM,
    USER,
    EffectModel,
    fit_effects,
    build_per_group_terms,
)
from ratewise.operators.evaluation import compute_errors_by_depth
from ratewise.operators.sweep import (
    PENALTY_GRID,
    is_best,
    penalty_curves,
    shared_penalties,
)
from ratewise.runtime import create_literal_df, map_concurrently
from tests.support import assert_rows_equal

SCHEMA = "user_id bigint, item_id bigint, rating double"
TRAIN = [
    (1, 10, 4.0),
    (1, 20, 5.0),
    (1, 30, 4.5),
    (2, 10, 2.0),
    (2, 20, 3.5),
    (3, 20, 4.0),
    (3, 30, 4.0),
    (3, 40, 1.0),
]
TEST = [(1, 40, 2.0), (2, 30, 3.0), (3, 10, 3.5)]
MOVIES = [(10, "Comedy|Romance"), (20, "Drama"), (30, "Drama"), (40, None)]

EXPECTED_EFFECTS = {
    0: {
        ITEM: {10: -1 / 2, 20: 2 / 3, 30: 3 / 4, 40: -5 / 2},
        USER: {1: 25 / 36, 2: -5 / 6, 3: -5 / 36},
        GENRES: {"Comedy|Romance": 5 / 72, "Drama": -1 / 18, None: 5 / 36},
    },
    1: {
        ITEM: {10: -1 / 3, 20: 1 / 2, 30: 1 / 2, 40: -5 / 4},
        USER: {1: 7 / 12, 2: -5 / 9, 3: -5 / 16},
        GENRES: {"Comedy|Romance": -13 / 108, "Drama": 73 / 432, None: -15 / 32},
    },
}
EXPECTED_ERRORS = {
    0: [0.912871, 0.968246, 0.474396, 0.401018],
    1: [0.912871, 0.625463, 0.660574, 0.604505],
}
EXPECTED_IMPROVEMENTS = {0: [None, -6.07, 51.00, 15.47], 1: [None, 31.48, -5.61, 8.49]}


@pytest.fixture(scope="module")
def train(spark):
    return create_literal_df(spark, TRAIN, SCHEMA)


@pytest.fixture(scope="module")
def held_out(spark):
    return create_literal_df(spark, TEST, SCHEMA)


@pytest.fixture(scope="module")
def movies(spark):
    return create_literal_df(spark, MOVIES, "item_id bigint, genres string")


@pytest.fixture(scope="module")
def model(train, movies):
    return fit_effects(train, movies, penalty=1)


@pytest.mark.parametrize("penalty", [0, 1])
def test_effects_and_errors_match_hand_computed_values(
    train, held_out, movies, penalty
):
    model = fit_effects(train, movies, penalty=penalty)
    assert (model.mu, model.n_fit) == (3.5, 8)
    for term, expected in EXPECTED_EFFECTS[penalty].items():
        assert_rows_equal(
            model.effects[term].select(*term.keys, term.name), expected.items()
        )
    errors_by_depth = sorted(
        compute_errors_by_depth(model, model.transform(held_out, movies)).collect()
    )
    assert [row.rmse for row in errors_by_depth] == pytest.approx(
        EXPECTED_ERRORS[penalty], abs=1e-6
    )
    assert [row.improvement_pct for row in errors_by_depth] == EXPECTED_IMPROVEMENTS[
        penalty
    ]


def test_sweep_errors_match_separate_fits(train, held_out, movies):
    curves_df = penalty_curves(
        train, held_out, movies, shared_penalties([0, 1])
    ).orderBy("lam_item", "depth")
    assert [point.rmse for point in curves_df.collect()] == pytest.approx(
        EXPECTED_ERRORS[0] + EXPECTED_ERRORS[1], abs=1e-6
    )


def test_spark_job_count_is_independent_of_grid_size(spark, train, held_out, movies):
    def count_jobs(grid):
        job_group = f"sweep of {len(grid)}"
        spark.sparkContext.setJobGroup(job_group, job_group)
        penalty_curves(train, held_out, movies, grid).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    small_grid_jobs, full_grid_jobs = map_concurrently(
        spark, count_jobs, [PENALTY_GRID[:2], PENALTY_GRID]
    )
    assert full_grid_jobs == small_grid_jobs


def test_best_penalty_is_smallest_on_ties_and_ignores_null_rmse(spark):
    points = [(1, 2.0, 1.0), (1, 1.0, 1.0), (1, 0.5, None), (2, 1.0, None)]
    curves_df = create_literal_df(
        spark, points, "depth int, lam_item double, rmse double"
    )
    flagged_df = curves_df.selectExpr("*", "0 AS lam_user", "0 AS lam_genres").select(
        "depth", "lam_item", is_best()
    )
    assert_rows_equal(flagged_df.filter("is_best"), [(1, 1.0, True)])


def test_unseen_ids_predict_null_unless_fallback_is_enabled(spark, model, movies):
    unseen_df = create_literal_df(spark, [(4, 10, 5.0)], SCHEMA)
    assert model.transform(unseen_df, movies).first().pred is None
    assert model.transform(
        unseen_df, movies, fallback=True
    ).first().pred == pytest.approx(3.5 - 1 / 3 - 13 / 108)
    assert model.transform_known(unseen_df, movies).isEmpty()


def test_save_and_load_preserve_predictions(spark, model, held_out, movies, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = EffectModel.load(spark, str(tmp_path / "model"))
    assert (loaded.mu, loaded.n_fit, loaded.penalty, list(loaded.effects)) == (
        3.5,
        8,
        1.0,
        [ITEM, USER, GENRES],
    )
    assert sorted(loaded.transform(held_out, movies).collect()) == sorted(
        model.transform(held_out, movies).collect()
    )


def test_groups_are_fitted_independently(train, movies):
    two_runs_df = train.withColumn("run", F.lit(1)).union(
        train.selectExpr("user_id", "item_id", "5 - rating", "2")
    )
    *_, genres_term = terms = build_per_group_terms("run")
    expected = [
        (run, name, sign * effect)
        for name, effect in EXPECTED_EFFECTS[1][GENRES].items()
        for run, sign in ((1, 1), (2, -1))
    ]
    assert_rows_equal(
        fit_effects(two_runs_df, movies, terms, penalty=1)
        .effects[genres_term]
        .drop("n", "s"),
        expected,
    )


def test_weights_are_equivalent_to_repeated_rows(train):
    weighted = fit_effects(
        train.selectExpr("*", "if(user_id = 1, 2, 1) AS times"),
        terms=[ITEM],
        weight="times",
    )
    repeated = fit_effects(train.union(train.filter("user_id = 1")), terms=[ITEM])
    assert_rows_equal(weighted.effects[ITEM], repeated.effects[ITEM].collect())


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_fit_rejects_missing_ratings(spark, missing):
    with pytest.raises(Exception, match="missing ratings"):
        fit_effects(
            create_literal_df(spark, [*TRAIN, (1, 10, missing)], SCHEMA), terms=[ITEM]
        )


def test_genre_effects_require_movies_table(train):
    with pytest.raises(ValueError, match="genres"):
        fit_effects(train, terms=[GENRES])
