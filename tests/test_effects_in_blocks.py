"""Large tables are fitted in user blocks, which yields the same model as the join-based fit without joining ratings."""

from unittest import mock

from ratewise.operators import effects
from ratewise.plans import maintenance, maintenance_sql, tuning, tuning_sql
from tests.support import assert_matches_sql, assert_rows_equal, checked_writes


def test_block_fit_matches_join_fit_without_joining_ratings(catalogs):
    catalog = catalogs["hostile"]
    join_model = effects.fit_effects(
        catalog.usable_ratings(), catalog.movies(), penalty=0
    )
    with (
        mock.patch.object(effects, "MIN_ROWS_FOR_BLOCKS", 1),
        mock.patch.object(
            effects, "lookup_all", wraps=effects.lookup_all
        ) as lookup_spy,
        checked_writes(catalog.spark),
    ):
        block_model = effects.fit_effects(
            catalog.usable_ratings(), catalog.movies(), penalty=0
        )
    assert not any(
        lookups and "user_id" in df.columns
        for (df, lookups), _ in lookup_spy.call_args_list
    )
    assert list(block_model.effects) == list(join_model.effects)
    for term, expected_df in join_model.effects.items():
        assert block_model.effects[term].dtypes == expected_df.dtypes
        assert_rows_equal(block_model.effects[term], expected_df.collect())


def test_monthly_models_can_be_fitted_in_blocks_concurrently(catalogs):
    catalog = catalogs["hostile"]
    with mock.patch.object(effects, "MIN_ROWS_FOR_BLOCKS", 1):
        monthly_models_df = maintenance.refresh_model_monthly(
            catalog.spark, catalog.folder
        )
    assert_matches_sql(
        monthly_models_df, maintenance_sql.MONTHLY_MODELS, catalog.folder
    )


def test_block_fit_supports_additional_movie_effects(catalogs):
    catalog = catalogs["hostile"]
    with mock.patch.object(effects, "MIN_ROWS_FOR_BLOCKS", 1):
        errors_df = tuning.extra_effects_ladder(catalog.spark, catalog.folder)
    assert_matches_sql(errors_df, tuning_sql.ERRORS_WITH_EXTRA_EFFECTS, catalog.folder)
