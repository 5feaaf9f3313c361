"""Sweeps and block fits derive their sizes from per-movie aggregates instead of rescanning the ratings."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from ratewise.operators import effects, sweep, user_blocks
from ratewise.runtime import create_literal_df, session_settings
from ratewise.sources.catalog import RATING_SCHEMA
from tests.support import get_formatted_plan


@contextmanager
def sizing_passes(frame) -> Iterator[list[str]]:
    """Capture the plans of ``count`` and ``first`` calls that scan the ratings with no cache or ``IsNull`` filter."""
    plans, df_class = [], type(frame)

    def spy_on(action):
        def wrapper(df):
            plan = get_formatted_plan(df)
            if (
                "/ratings.parquet" in plan
                and "InMemory" not in plan
                and "IsNull(" not in plan
            ):
                plans.append(plan)
            return action(df)

        return wrapper

    with (
        mock.patch.object(df_class, "count", spy_on(df_class.count)),
        mock.patch.object(df_class, "first", spy_on(df_class.first)),
    ):
        yield plans


def test_block_sizing_does_not_rescan_ratings(catalogs):
    catalog = catalogs["hostile"]
    ratings_df = catalog.usable_ratings()
    flagged_df = ratings_df.withColumn("held", ratings_df.rating > 4)
    with (
        mock.patch.object(user_blocks, "MIN_ROWS_FOR_BLOCKS", 1),
        mock.patch.object(effects, "MIN_ROWS_FOR_BLOCKS", 1),
        sizing_passes(ratings_df) as plans,
    ):
        sweep.compute_holdout_curves(flagged_df, catalog.movies(), sweep.PENALTY_GRID)
        effects.fit_effects(ratings_df, catalog.movies())
    assert plans == []


@pytest.mark.parametrize(
    ("n_users", "n_items", "odd_rows", "suits"),
    [
        (2, 50, [], True),
        (50, 2, [], True),
        (5, 5, [(1, 1, 3.0, 0)] * 50, False),
        (2, 50, [(None, 1, 3.0, 0)], False),
        (2, 50, [(1, None, 3.0, 0)], False),
        (50, 2, [(None, 1, 3.0, 0)], False),
    ],
)
def test_block_fit_requires_many_users_or_movies_and_no_null_ids(
    spark, n_users, n_items, odd_rows, suits
):
    rows = [
        (user, item, 3.0, 0) for user in range(n_users) for item in range(n_items)
    ] + odd_rows
    ten_key_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "160"}
    with session_settings(spark, ten_key_broadcast_conf):
        assert (
            effects._should_fit_in_blocks(
                create_literal_df(spark, rows, RATING_SCHEMA), n_items
            )
            == suits
        )
