"""Top-k recommendations of unseen items from a global item ranking, and their evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.operators.charts import CHART_LENGTH, order_by_score_desc
from ratewise.operators.effects import GENRES, ITEM, USER, EffectModel
from ratewise.operators.joins import LookupTable, lookup, lookup_all
from ratewise.operators.profiling import count_ratings_by_key
from ratewise.operators.ranking import top_k_rows_per_group, with_row_number
from ratewise.runtime import materialize, materialize_unless_small

MIN_LIKED_RATING = 4.0


def rank_items_by_effect(model: EffectModel, movies: DataFrame) -> DataFrame:
    """Return ``(item_id, score, place)``. A user effect shifts all predictions equally, so all users share this ranking."""
    lookup_tables = [
        ITEM.side(movies.select("item_id", "genres")),
        GENRES.side(model.effects[GENRES].drop("n", "s")),
    ]
    scored_items = lookup_all(model.effects[ITEM], lookup_tables).selectExpr(
        "item_id", "b_i + b_g AS score"
    )
    return with_row_number(scored_items, order_by_score_desc("score"), "place")


def rank_items_by_popularity(ratings: DataFrame) -> DataFrame:
    """Return ``(item_id, score, place)`` ranked by number of ratings."""
    return with_row_number(
        count_ratings_by_key(ratings, "item_id").toDF("item_id", "score"),
        order_by_score_desc("score"),
        "place",
    )


def top_unseen(
    users: DataFrame, ratings: DataFrame, ranked_items: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the top ``k`` unrated items for each user. ``users`` must include the rating count ``n``.

    Uses a gaps-and-islands approach to avoid a user-item cross join. A user's rated positions split
    the ranking into gaps of unrated items. Each possible gap start is marked +1 and each possible end -1.
    Adjacent markers cancel, and the first ``2k`` remaining boundaries enclose at least ``k`` unrated
    positions. The cost is linear in the number of ratings, however many a single user has.
    """
    max_user_ratings = users.agg(F.max("n")).first()[0] or 0
    candidates = materialize_unless_small(
        ranked_items.filter(F.col("place") <= max_user_ratings + k)
    )
    lookup_tables = [
        ITEM.side(candidates.select("item_id", "place")),
        USER.side(users.select("user_id", "n")),
    ]
    rated_candidates = lookup_all(
        ratings.select(*USER_ITEM_KEY), lookup_tables, "inner"
    ).filter(f"place <= n + {k}")
    markers = (
        rated_candidates.select("user_id", "place")
        .distinct()
        .selectExpr("user_id", "stack(2, place, -1, place + 1, 1) AS (edge, mark)")
        .union(users.selectExpr("user_id", "1L", "1"))
    )
    boundaries = (
        markers.groupBy("user_id", "edge")
        .agg(*alias_columns(mark="sum(mark)"))
        .filter("mark != 0")
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY edge)"
    intervals = top_k_rows_per_group(boundaries, "user_id", ["edge"], 2 * k).selectExpr(
        "user_id",
        "edge",
        "mark",
        f"lead(edge) {user_window} - edge AS length",
        f"edge - sum(mark * edge) {user_window} AS before",
    )
    unrated_intervals = materialize(intervals.filter(f"mark > 0 AND before < {k}"))
    ranks = unrated_intervals.selectExpr(
        "*", f"explode(sequence(before + 1, least(before + length, {k}))) AS rank"
    )
    positions = ranks.selectExpr(
        "user_id", "int(rank) AS rank", "edge + rank - before - 1 AS place"
    )
    return lookup(positions, candidates, "place", "inner").drop("place")


def recommend(
    model: EffectModel, ratings: DataFrame, movies: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return ``(user_id, rank, item_id, pred)`` for each user's ``k`` unrated items with the highest predictions."""
    users = model.effects[USER]
    recommendations = top_unseen(users, ratings, rank_items_by_effect(model, movies), k)
    prediction = F.lit(model.mu) + F.col("score") + F.col(USER.name)
    return recommendations.join(users, "user_id").select(
        "user_id", "rank", "item_id", prediction.alias("pred")
    )


def get_new_liked_pairs(holdout: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs that are rated highly in ``holdout`` and absent from ``ratings``."""
    liked_pairs = materialize_unless_small(
        holdout.filter(F.col("rating") >= MIN_LIKED_RATING)
        .select(*USER_ITEM_KEY)
        .distinct()
    )
    rated_pairs = lookup_all(
        ratings.select(*USER_ITEM_KEY),
        [LookupTable(liked_pairs, USER_ITEM_KEY)],
        "left_semi",
    ).distinct()
    return liked_pairs.join(rated_pairs, list(USER_ITEM_KEY), "left_anti")


def evaluate_recommendations(
    recommendations: DataFrame, liked_pairs: DataFrame
) -> DataFrame:
    """Return one row of ``n_users, n_hits, hit_rate, recall`` over the users with at least one liked item."""
    joined = liked_pairs.join(
        recommendations.select(*USER_ITEM_KEY, "rank"), list(USER_ITEM_KEY), "left"
    )
    per_user = joined.groupBy("user_id").agg(
        *alias_columns(liked="count(*)", hits="count(rank)")
    )
    return per_user.selectExpr(
        "count(*) AS n_users",
        "coalesce(sum(hits), 0) AS n_hits",
        "avg(double(hits > 0)) AS hit_rate",
        "avg(hits / liked) AS recall",
    )
