"""Sketch and bootstrap estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators.sketches import (
    PERCENTS,
    estimate_audience_per_genres,
    find_heavy_hitters,
)
from ratewise.plans import profile, scoring
from ratewise.plans.common_sql import SCORED_KNOWN, USABLE
from ratewise.runtime import map_concurrently
from tests.support import assert_rows_equal, query


def assert_percentiles(estimates: dict[int, float], values):
    assert sorted(estimates) == list(PERCENTS)
    for percent, estimate in estimates.items():
        assert 100 * np.mean(values < estimate - 1e-9) <= percent + 0.2
        assert 100 * np.mean(values <= estimate + 1e-9) >= percent - 0.2


def test_distinct_counts_per_genres_and_in_total(catalog):
    count_exprs = "count(*), count(DISTINCT user_id), count(DISTINCT item_id)"
    exact = query(
        catalog.folder,
        f"WITH {USABLE} SELECT grouping(genres) = 1, genres, {count_exprs} FROM usable GROUP BY ROLLUP (genres)",
    )
    estimated = {
        row[:2]: row[2:]
        for row in profile.approx_distinct_counts(
            catalog.spark, catalog.folder
        ).collect()
    }
    assert len(estimated) == len(exact)
    for is_total, genres, n, *distinct_counts in exact.itertuples(index=False):
        assert estimated[is_total, genres][0] == n
        assert estimated[is_total, genres][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_large_distinct_counts_are_accurate_regardless_of_duplicates_and_partitioning(
    spark,
):
    ratings_df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        "id % 2 AS item_id", "id DIV 3 AS user_id"
    )
    movies_df = spark.range(1).selectExpr("id AS item_id", "'Drama' AS genres")
    baseline_df, duplicated_df = (
        estimate_audience_per_genres(df, movies_df).drop("n")
        for df in (ratings_df, ratings_df.union(ratings_df.repartition(3)))
    )
    assert [row.n_users for row in baseline_df.collect()] == pytest.approx(
        [200_000] * 3, rel=0.03
    )
    assert_rows_equal(duplicated_df, baseline_df.collect())


def test_activity_percentiles(catalog):
    rows = profile.approx_activity_quantiles(catalog.spark, catalog.folder).collect()
    for kind in ("item", "user"):
        counts = query(
            catalog.folder,
            f"WITH {USABLE} SELECT count(*) AS n FROM usable GROUP BY {kind}_id",
        ).n
        assert {row.n_keys for row in rows if row.kind == kind} == {len(counts)}
        assert_percentiles(
            {row.pct: row.n_ratings for row in rows if row.kind == kind}, counts
        )


def test_heavy_hitter_items(catalog):
    exact = query(
        catalog.folder, f"WITH {USABLE} SELECT item_id FROM usable"
    ).item_id.value_counts()
    heavy_hitters = profile.approx_heavy_items(catalog.spark, catalog.folder).collect()
    total = exact.sum()
    required = set(exact.index[exact > 0.001 * total])
    allowed = set(exact.index[exact >= 0.0008 * total])
    assert required <= {row.item_id for row in heavy_hitters} <= allowed
    assert all(
        row.n_total == total
        and abs(row.n_estimate - exact[row.item_id]) <= 0.0002 * total
        for row in heavy_hitters
    )


@pytest.mark.parametrize(
    "position", ["id", "id * 7919 % 500000"], ids=["clustered", "scattered"]
)
def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark, position):
    """Values -1 and -2 account for 0.101% and 0.079% of the rows; all other values are unique."""
    value = F.expr(
        f"CASE WHEN {position} < 505 THEN -1 WHEN {position} < 900 THEN -2 ELSE id END"
    )
    [heavy_hitter] = find_heavy_hitters(
        spark.range(500_000),
        value,
        profile.HEAVY_HITTER_SHARE,
        profile.HEAVY_HITTER_TOLERANCE,
    ).collect()
    assert heavy_hitter.value == -1 and 505 <= heavy_hitter.n_estimate <= 605


def test_error_percentiles_and_bootstrap_interval(catalog):
    jobs = [
        scoring.approx_error_quantiles,
        scoring.bootstrap_rmse_interval,
        scoring.bootstrap_rmse_interval,
    ]
    percentiles, [interval], [rerun_interval] = map_concurrently(
        catalog.spark, lambda job: job(catalog.spark, catalog.folder).collect(), jobs
    )
    errors = query(
        catalog.folder,
        f"WITH {SCORED_KNOWN} SELECT user_id, (rating - pred) ** 2 AS squared FROM model_scored",
    )
    assert {row.n for row in percentiles} == {interval.n} == {len(errors)}
    assert_percentiles(
        {row.pct: row.abs_error for row in percentiles}, np.sqrt(errors.squared)
    )

    rmse = np.sqrt(errors.squared.mean())
    analytic_se = np.linalg.norm(
        (errors.squared - rmse**2).groupby(errors.user_id).sum()
    ) / (2 * len(errors) * rmse)
    assert interval.rmse == pytest.approx(rmse)
    assert interval.se == pytest.approx(analytic_se, rel=0.25)
    assert (interval.lo, interval.hi) == pytest.approx(
        (rmse - 2 * analytic_se, rmse + 2 * analytic_se), abs=analytic_se
    )
    assert tuple(rerun_interval) == pytest.approx(tuple(interval))


def test_estimates_on_empty_tables(spark, catalogs):
    expected = {
        profile.approx_distinct_counts: [(True, None, 0, 0, 0)],
        profile.approx_activity_quantiles: [],
        profile.approx_heavy_items: [],
        scoring.approx_error_quantiles: [],
        scoring.bootstrap_rmse_interval: [(0, None, None, None, None)],
    }
    results = map_concurrently(
        spark, lambda job: job(spark, catalogs["empty"].folder).collect(), expected
    )
    assert results == list(expected.values())
