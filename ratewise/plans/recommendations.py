"""Top-10 recommendations from the effect model, and item-based collaborative filtering alternatives."""

from pyspark.sql import DataFrame, SparkSession

from ratewise.functions import alias_columns
from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.functions.statistics import prediction_error
from ratewise.operators import item_based, recommendation
from ratewise.operators.effects import ITEM, USER, fit_effects
from ratewise.operators.joins import filter_known_rows
from ratewise.runtime import (
    map_concurrently,
    materialize,
    releasing_shuffles,
    run_concurrently,
    materialize_with_cleanup,
    union_all,
)
from ratewise.sources.catalog import Catalog


def recommend_top_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 recommendations from the standard model, excluding movies they have rated.

    One row per ``user_id`` and ``rank``, with the movie and its ``pred``. Only movies with at least one
    rating are candidates.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    movies = catalog.movies()
    return recommendation.recommend(fit_effects(ratings, movies), ratings, movies)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each movie's exposure in the results of ``recommend_top_unseen``.

    One row per recommended movie, with its rating count, the number of lists it appears in and its mean
    rank in those lists.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    movies = catalog.movies()
    model = fit_effects(ratings, movies)
    top_items = recommendation.top_unseen(
        model.effects[USER], ratings, recommendation.rank_items_by_effect(model, movies)
    )
    exposure = top_items.groupBy("item_id").agg(
        *alias_columns(n_lists="count(*)", mean_rank="avg(rank)")
    )
    enriched = exposure.join(model.effects[ITEM], "item_id").join(
        movies, "item_id", "left"
    )
    return enriched.selectExpr(
        "item_id", "title", "n AS n_ratings", "n_lists", "mean_rank"
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effect model's top 10 recommendations with a popularity baseline, one row per ``ranker``.

    A hit is a recommended movie that the user rated four stars or more in the probe set. ``hit_rate``
    and ``recall`` are averaged over users with at least one such rating for a previously unseen movie.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    movies = catalog.movies()
    model, liked_pairs = run_concurrently(
        spark,
        lambda: fit_effects(ratings, movies),
        lambda: materialize(
            recommendation.get_new_liked_pairs(
                filter_known_rows(catalog.usable_probes(), ratings), ratings
            )
        ),
    )
    eval_users = materialize(
        model.effects[USER].join(
            liked_pairs.select("user_id").distinct(), "user_id", "left_semi"
        )
    )
    rankers = {
        "effects": lambda: recommendation.rank_items_by_effect(model, movies),
        "popularity": lambda: recommendation.rank_items_by_popularity(ratings),
    }

    def evaluate_ranker(ranker: str) -> DataFrame:
        top_items = recommendation.top_unseen(eval_users, ratings, rankers[ranker]())
        return recommendation.evaluate_recommendations(
            top_items, liked_pairs
        ).selectExpr(f"'{ranker}' AS ranker", "*")

    return union_all(map_concurrently(spark, evaluate_ranker, rankers))


def slope_one_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Slope One deviations: the mean rating of ``item_a`` minus ``item_b`` over users who rated both.

    One row per pair of movies with at least two common raters, using each user's latest rating of a movie.
    """
    return item_based.deviations(Catalog(spark, data_dir).usable_ratings())


def slope_one_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every probe with weighted Slope One, from the user's other ratings and the item-pair deviations.

    ``n_items`` is the number of movies that contribute to the prediction; ``pred`` is null if it is 0.
    """
    catalog = Catalog(spark, data_dir)
    scored = item_based.slope_one(
        catalog.usable_ratings(), catalog.table("probe_ratings")
    )
    return scored.select("probe_id", "n_items", "pred")


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbours by Pearson correlation of ratings.

    A neighbour must have at least 10 common raters and a positive ``similarity``.
    """
    return item_based.neighbours(Catalog(spark, data_dir).usable_ratings())


def neighbour_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the standard model's predictions using each user's residuals on the most similar movies.

    One row per known probe, with the ``baseline``, the ``n_neighbours`` used and the corrected
    ``pred``.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    movies = catalog.movies()
    with releasing_shuffles(spark):
        model, neighbours = run_concurrently(
            spark,
            lambda: fit_effects(ratings, movies),
            lambda: materialize_with_cleanup(
                spark, lambda: item_based.neighbours(ratings)
            ),
        )
        scored_probes = materialize(
            model.transform_known(catalog.usable_probes(), movies).select(
                "probe_id", *USER_ITEM_KEY, "rating", "pred"
            )
        )
        neighbour_ratings = materialize_with_cleanup(
            spark,
            lambda: item_based.ratings_of_neighbours(
                ratings, scored_probes, neighbours
            ),
        )
        fitted = model.transform(
            item_based.current_ratings(neighbour_ratings),
            movies,
            like=neighbour_ratings,
        )
        corrected = item_based.corrected_by_neighbours(
            scored_probes, fitted.withColumn("error", prediction_error()), neighbours
        )
    return corrected.select("probe_id", "rating", "baseline", "n_neighbours", "pred")
