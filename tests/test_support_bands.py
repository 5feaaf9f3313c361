"""Models are compared by support in a single scan, and their fits can share a cached DataFrame."""

from unittest import mock

from ratewise.operators import effects
from ratewise.plans import scoring, scoring_sql
from ratewise.runtime import cached
from tests.support import assert_matches_sql, checked_writes, get_formatted_plan


def test_probes_are_scanned_once_and_never_materialized(catalogs):
    catalog = catalogs["hostile"]
    with mock.patch.object(effects, "MIN_ROWS_FOR_BLOCKS", 1), checked_writes(
        catalog.spark
    ) as plans:
        errors_df = scoring.rmse_by_support(catalog.spark, catalog.folder)
    assert not any("/probe_ratings.parquet" in plan for plan in plans)
    assert get_formatted_plan(errors_df).count("/probe_ratings.parquet") == 1
    assert_matches_sql(errors_df, scoring_sql.ERRORS_BY_SUPPORT, catalog.folder)


def test_identical_dataframes_stay_cached_until_last_context_exits(spark):
    with cached(spark.range(17)) as outer_df:
        with cached(spark.range(17)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory
