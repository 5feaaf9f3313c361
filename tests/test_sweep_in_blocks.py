"""Penalties are tuned on large tables without joining or sorting individual ratings."""

from unittest import mock

import pytest

from ratewise.operators import effects, propagation, sweep, user_blocks
from ratewise.plans import analysis, analysis_sql, tuning, tuning_sql
from tests.support import assert_matches_sql, checked_writes

SQL_BY_JOB = {
    analysis.final_model: analysis_sql.VALIDATION_SCORE,
    tuning.kfold_penalty_cv: tuning_sql.CROSS_VALIDATED_CURVE,
    tuning.sweep_separate_penalties: tuning_sql.TWO_WAY_PENALTY_GRID,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_blocked_sweeps_match_sql_without_joining_ratings(catalogs, job):
    catalog = catalogs["hostile"]
    with (
        mock.patch.object(user_blocks, "MIN_ROWS_FOR_BLOCKS", 1),
        mock.patch.object(effects, "MIN_ROWS_FOR_BLOCKS", 1),
        mock.patch.object(propagation, "EDGES_PER_PIECE", 200),
        mock.patch.object(sweep, "lookup_all", wraps=sweep.lookup_all) as lookup_spy,
        checked_writes(catalog.spark),
    ):
        result = job(catalog.spark, catalog.folder)
    assert not lookup_spy.called
    assert_matches_sql(result, SQL_BY_JOB[job], catalog.folder)
