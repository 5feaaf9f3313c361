"""Movie rankings based on fitted item effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.numeric import rounded_sort_key, snap_to_zero
from ratewise.operators.effects import DEFAULT_PENALTY, ITEM, fit_effects
from ratewise.operators.ranking import top_k_rows, top_k_rows_per_group, with_row_number

CHART_LENGTH = 10


def order_by_score_desc(score: Column | str) -> list[Column]:
    """Return sort keys for descending score, breaking ties by ascending item id."""
    return [rounded_sort_key(score).desc(), F.col("item_id")]


def _fit_item_effects(ratings: DataFrame, penalty: float) -> DataFrame:
    return fit_effects(ratings, terms=[ITEM], penalty=penalty).effects[ITEM]


def get_best_and_worst_items(
    ratings: DataFrame, movies: DataFrame, k: int = CHART_LENGTH
) -> dict[str, DataFrame]:
    """Return the ``k`` 'best' and 'worst' movies by unregularized effect, as ``(rank, item_id, title, b_i, n)``."""
    effects = _fit_item_effects(ratings, penalty=0)
    sort_orders = {
        "best": order_by_score_desc("b_i"),
        "worst": [rounded_sort_key("b_i"), "item_id"],
    }
    return {
        chart_name: top_k_rows(effects, sort_keys, k)
        .join(movies, "item_id", "left")
        .select("rank", "item_id", "title", snap_to_zero("b_i"), "n")
        for chart_name, sort_keys in sort_orders.items()
    }


def get_top_items_per_genres(
    ratings: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the top ``k`` movies in each genre combination by regularized effect."""
    effects_with_metadata = _fit_item_effects(ratings, penalty).join(
        movies, "item_id", "left"
    )
    top_items = top_k_rows_per_group(
        effects_with_metadata, "genres", order_by_score_desc("b_i"), k
    )
    return top_items.select(
        "genres", "rank", "item_id", "title", "n", snap_to_zero("b_i")
    )


def compare_penalized_ranks(
    ratings: DataFrame, movies: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return each rated movie's ``rank`` by unregularized ``b_i`` and ``reg_rank`` by regularized ``reg_b_i``."""
    effects = _fit_item_effects(ratings, penalty).selectExpr(
        "item_id", "n", "b_i AS reg_b_i", "s / n AS b_i"
    )
    ranked = with_row_number(
        with_row_number(effects, order_by_score_desc("b_i"), "rank"),
        order_by_score_desc("reg_b_i"),
        "reg_rank",
    )
    return ranked.join(movies, "item_id", "left").select(
        "item_id",
        "title",
        "n",
        snap_to_zero("b_i"),
        snap_to_zero("reg_b_i"),
        "rank",
        "reg_rank",
    )
