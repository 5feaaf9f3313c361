"""Experiments on large tables compute their errors without joining, sorting or caching individual ratings."""

from unittest import mock

import pytest

from ratewise.operators import experiments, propagation, user_blocks
from ratewise.plans import tuning, tuning_sql
from ratewise.runtime import create_literal_df
from tests.support import assert_matches_sql, checked_writes

SQL_BY_JOB = {
    tuning.learning_curve: tuning_sql.ERRORS_BY_TRAINING_FRACTION,
    tuning.repeated_holdout_rmse: tuning_sql.ERRORS_BY_SEED,
    tuning.yearly_backtest: tuning_sql.ERRORS_BY_YEAR,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_blocked_experiments_match_sql_without_joining_ratings(catalogs, job):
    catalog = catalogs["hostile"]
    with (
        mock.patch.object(user_blocks, "MIN_ROWS_FOR_BLOCKS", 1),
        mock.patch.object(propagation, "EDGES_PER_PIECE", 200),
        mock.patch.object(
            experiments, "lookup_all", wraps=experiments.lookup_all
        ) as lookup_spy,
        checked_writes(catalog.spark),
    ):
        errors_df = job(catalog.spark, catalog.folder)
    assert not lookup_spy.called
    assert_matches_sql(errors_df, SQL_BY_JOB[job], catalog.folder)


@pytest.mark.parametrize(
    "row", [(1, 2, 3.0), (None, 2, 3.0), (1, None, 3.0), (1, 2, None)]
)
def test_user_blocks_require_rows_without_nulls(spark, row):
    df = create_literal_df(
        spark, [row], "user_id bigint, item_id bigint, rating double"
    )
    assert user_blocks.can_use_user_blocks(df, user_blocks.MIN_ROWS_FOR_BLOCKS) == (
        None not in row
    )
