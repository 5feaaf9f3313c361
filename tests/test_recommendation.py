"""Compare top-N recommendations with brute-force scoring of every user-item pair."""

import random

import numpy as np
import pytest

from ratewise.kernels.retrieval import leaves
from ratewise.operators.profiling import count_ratings_by_key
from ratewise.operators.recommendation import top_unseen
from ratewise.runtime import create_literal_df
from tests.support import assert_rows_equal

NUM_ITEMS = 60


@pytest.fixture(scope="module")
def rated():
    """Map users to rated items: all items, nearly all, every other item, one item repeatedly, and random samples."""
    rng = random.Random(5)
    edge_cases = [
        range(NUM_ITEMS),
        range(NUM_ITEMS - 3),
        range(2, NUM_ITEMS),
        range(0, NUM_ITEMS, 2),
        [0] * 30,
        [NUM_ITEMS - 1],
    ]
    return dict(
        enumerate(
            [*edge_cases, *(rng.sample(range(NUM_ITEMS), n) for n in range(1, 40))]
        )
    )


def make_user_item_df(spark, items_by_user):
    return create_literal_df(
        spark,
        [(user, item) for user in items_by_user for item in items_by_user[user]],
        "user_id bigint, item_id bigint",
    )


def test_top_unseen_excludes_rated_items_from_global_ranking(large_scale, rated):
    ratings_df = make_user_item_df(large_scale, rated)
    ranked_items_df = large_scale.range(NUM_ITEMS).selectExpr(
        "id AS item_id", "id + 1 AS place"
    )
    expected = [
        (user, rank, item)
        for user, seen_items in rated.items()
        for rank, item in enumerate(
            sorted(set(range(NUM_ITEMS)) - set(seen_items))[:10], start=1
        )
    ]
    assert_rows_equal(
        top_unseen(
            count_ratings_by_key(ratings_df, "user_id"), ratings_df, ranked_items_df
        ),
        expected,
    )


def test_grouping_similar_users_prunes_most_candidates_without_losing_top_k_items():
    rng = np.random.default_rng(1)
    user_factors = np.c_[np.ones(4_000), rng.normal(size=(4_000, 2))]
    item_factors = rng.normal(size=(3_000, 3))
    k_per_user = rng.integers(1, 11, len(user_factors))
    top_items = np.argsort(-user_factors @ item_factors.T)[:, :10]
    partitions = list(
        leaves(
            user_factors, item_factors, k_per_user, np.full(len(user_factors), -np.inf)
        )
    )
    assert sorted(user for users, _ in partitions for user in users) == list(
        range(len(user_factors))
    )
    assert all(
        np.isin(top_items[user, : k_per_user[user]], candidates).all()
        for users, candidates in partitions
        for user in users
    )
    assert sum(
        len(users) * len(candidates) for users, candidates in partitions
    ) < 0.2 * len(user_factors) * len(item_factors)
