"""Test the k-core against reference peeling on synthetic ratings, and check its intermediate writes."""

import random
from collections import Counter
from itertools import product
from unittest import mock

import pytest

from ratewise.operators import dense_core as peeling
from ratewise.operators.dense_core import compute_k_core
from ratewise.runtime import create_literal_df
from ratewise.sources.catalog import RATING_SCHEMA
from tests.support import assert_rows_equal, checked_writes


def reference_k_core(pairs, k):
    remaining = set(pairs)
    while True:
        n_items, n_users = (
            Counter(pair[side] for pair in remaining) for side in (0, 1)
        )
        low_degree_pairs = {
            (user, item)
            for user, item in remaining
            if min(n_items[user], n_users[item]) < k
        }
        if not low_degree_pairs:
            return [
                (*pair, 3.0, None, n_items[pair[0]], n_users[pair[1]])
                for pair in pairs
                if pair in remaining
            ]
        remaining -= low_degree_pairs


def make_layered_chain(first_id, n_layers, width, k):
    """Yield edges for alternating user and item layers attached to a dense block.

    Each layer can only be peeled after the previous one.
    """
    layers = [
        range(first_id + width * layer, first_id + width * (layer + 1))
        for layer in range(n_layers)
    ]
    for i, (layer, next_layer) in enumerate(
        zip(layers, [*layers[1:], range(k, k + width)])
    ):
        edges = product(layer, [*next_layer, *range(k - width - 1)])
        yield from (edge[::-1] if i % 2 else edge for edge in edges)


def run_and_check_peeling(spark, pairs, k, **kwargs):
    """Check the k-core against the reference and return the counts of edge table writes and subtract-only passes."""
    with (
        mock.patch.object(peeling._Graph, "of", wraps=peeling._Graph.of) as rewrite_spy,
        mock.patch.object(
            peeling._Graph, "without", autospec=True, side_effect=peeling._Graph.without
        ) as subtract_spy,
        checked_writes(spark),
    ):
        core_df = compute_k_core(
            create_literal_df(
                spark, [(*pair, 3.0, None) for pair in pairs], RATING_SCHEMA
            ),
            k,
            **kwargs,
        )
    assert_rows_equal(core_df, reference_k_core(pairs, k))
    return rewrite_spy.call_count, subtract_spy.call_count


DENSE_BLOCK_PAIRS = list(product(range(40), repeat=2))


def test_long_removal_cascades_take_two_passes_and_no_rewrite(spark):
    pairs = [
        *DENSE_BLOCK_PAIRS,
        *DENSE_BLOCK_PAIRS[:50],
        *make_layered_chain(100, 1_000, 1, 10),
        *make_layered_chain(5_000, 100, 7, 10),
    ]
    assert run_and_check_peeling(spark, pairs, 10) == (1, 2)


def test_low_degree_components_are_not_split_when_total_exceeds_task_limit(large_scale):
    pairs = [
        *DENSE_BLOCK_PAIRS,
        *(pair for i in range(1, 9) for pair in make_layered_chain(100 * i, 30, 1, 3)),
    ]
    assert run_and_check_peeling(large_scale, pairs, 3, pairs_per_task=40) == (1, 1)


@pytest.mark.parametrize("pairs_per_task", [60, 10_000])
def test_random_graph_matches_reference_even_if_low_degree_component_is_split(
    spark, pairs_per_task
):
    rng = random.Random(3)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(310)]
    rewrites, subtractions = run_and_check_peeling(
        spark, pairs, 3, pairs_per_task=pairs_per_task
    )
    assert reference_k_core(pairs, 3) and rewrites > 1 and subtractions > 0
