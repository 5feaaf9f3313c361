"""Block-partitioned edges match the sums of a plain join without shuffling a row per edge or retaining old shuffles."""

from unittest import mock

import pytest

from ratewise.operators import propagation
from ratewise.operators.gradient_descent import fit_gradient_descent
from ratewise.operators.propagation import (
    BlockEdges,
    RowEdges,
    cached_blocks,
    cached_edges,
)
from ratewise.runtime import SHUFFLE_CLEANUP_SETTING, materialize, releasing_shuffles
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def pairs(large_scale):
    """Return user-item pairs in which each of 300 users has item 0 (a hot key) and two other items."""
    item_expr = "if(id < 300, 0, 1 + id % 97) AS item_id"
    return materialize(
        large_scale.range(900).selectExpr(
            "id % 300 AS user_id", item_expr, "1 + id % 3 AS n", "id / 7 AS s"
        )
    )


@pytest.mark.parametrize("edges_per_block", [1_000, 13])
def test_block_sums_match_join_and_distribute_hot_key(
    large_scale, pairs, edges_per_block
):
    values_df = large_scale.range(300).selectExpr(
        "id AS user_id", "sin(id) AS first", "id / 3 AS second"
    )
    expected = RowEdges(pairs, "user_id", "item_id").weighted_sums(values_df).collect()
    with (
        mock.patch.object(propagation, "EDGES_PER_BLOCK", edges_per_block),
        cached_edges(pairs, "user_id", "item_id", 300) as edges,
    ):
        assert 0 in edges.hot
        assert large_scale.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        assert edges.chunks.count() <= edges.n_blocks
        assert_rows_equal(edges.weighted_sums(values_df), expected)


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    first_context = releasing_shuffles(session)
    second_context = releasing_shuffles(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


@pytest.mark.parametrize(
    "source, target", [("user_id", "item_id"), ("item_id", "user_id")]
)
def test_round_trip_matches_sums_from_two_joins(pairs, source, target):
    edges_df = materialize(
        pairs.union(pairs.filter("n = 1")).withColumn(
            "user_id", (pairs.user_id - 150) * (1 << 55)
        )
    )
    offsets_df = materialize(
        edges_df.selectExpr(source, f"sin({source} % 1000) AS offset").distinct()
    )
    sums_df = RowEdges(edges_df, source, target).weighted_sums(offsets_df)
    effects_df = sums_df.selectExpr(
        target, "n + 2 AS scale", "(0.5 * s - offset) / (n + 2) AS b"
    )
    expected = (
        RowEdges(edges_df, target, source)
        .weighted_sums(effects_df.drop("scale"))
        .select(source, "b")
        .collect()
    )
    expected_metrics = effects_df.selectExpr(
        "sum(scale * b * b)", "sum(pow(scale * b, 2))", "max(abs(b))"
    ).collect()
    with (
        mock.patch.object(propagation, "EDGES_PER_PIECE", 100),
        cached_blocks(edges_df, source, target, 300) as edges,
    ):
        result_df = materialize(edges.round_trip(offsets_df, penalty=2, share=0.5))
    assert_rows_equal(result_df.select(source, "returned"), expected)
    assert_rows_equal(
        result_df.selectExpr("sum(energy)", "sum(squares)", "max(largest)"),
        expected_metrics,
    )


def test_columns_exceeding_block_capacity_are_processed_in_batches(large_scale, pairs):
    values_df = large_scale.range(300).selectExpr(
        "id AS user_id", "sin(id) AS first", "id / 3 AS second"
    )
    with (
        mock.patch.object(propagation, "NUMBERS_PER_BLOCK", 200),
        cached_blocks(pairs, "user_id", "item_id", 300) as edges,
    ):
        assert edges.max_numbers == 1
        assert_rows_equal(
            edges.weighted_sums(values_df),
            RowEdges(pairs, "user_id", "item_id").weighted_sums(values_df).collect(),
        )


def test_gradient_descent_unpacks_user_blocks_only_after_last_step(pairs):
    with mock.patch.object(
        BlockEdges, "map_sums", autospec=True, side_effect=BlockEdges.map_sums
    ) as map_sums_spy:
        fit_gradient_descent(
            pairs.selectExpr("user_id", "item_id", "double(n) AS rating"), steps=2
        )
    assert [call.args[0].target for call in map_sums_spy.call_args_list] == ["user_id"]
