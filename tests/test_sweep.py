"""Each task evaluates all folds and penalties on its own partition, regardless of batch boundaries."""

from unittest import mock

from ratewise.kernels import penalties
from ratewise.operators import sweep
from ratewise.plans import tuning, tuning_sql
from tests.support import assert_matches_sql, checked_writes


def test_only_aggregated_sums_are_exploded_per_penalty(catalogs):
    catalog = catalogs["ordinary"]
    with checked_writes(catalog.spark) as plans:
        sweep.cross_validate(catalog.usable_ratings(), catalog.movies())
    plan_tree = plans[-1].split("\n\n")[0]
    assert (
        "MapInArrow" in plan_tree
        and "Generate" not in plan_tree[plan_tree.index("MapInArrow") :]
    )


def test_users_and_genres_may_span_batches(large_scale, catalogs):
    session = large_scale.newSession()
    data_dir = catalogs["hostile"].folder
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    with mock.patch.multiple(penalties, ROWS_PER_CHUNK=40, SUMS_PER_BATCH=5_000):
        assert_matches_sql(
            tuning.kfold_penalty_cv(session, data_dir),
            tuning_sql.CROSS_VALIDATED_CURVE,
            data_dir,
        )
