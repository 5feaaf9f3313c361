"""Test that the analysis stages read from a materialized development set."""

from ratewise.operators.splitting import split_ratings
from ratewise.plans.analysis import Analysis
from tests.support import assert_rows_equal, get_formatted_plan


def test_split_assignment_is_materialized_once(catalogs):
    catalog = catalogs["ordinary"]
    dev_df = Analysis.of_catalog(catalog.spark, catalog.folder, None).splits.marked_dev
    assert "md5" not in get_formatted_plan(dev_df)
    assert_rows_equal(
        dev_df,
        split_ratings(catalog.usable_ratings())
        .marked_dev.select(dev_df.columns)
        .collect(),
    )
