"""Tests for source targets against a reference water-filling algorithm, and sampled sizes against those targets."""

import random
from collections import Counter

import pytest

from ratewise.llm import jobs
from ratewise.llm.mixing import cyclic_weights, plan_mix, water_fill
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def reference_source_targets(sizes, weights):
    capped = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0) for source in sizes.keys() - capped.keys()
        }
        level = (sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if level * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def assert_near_targets(decisions, weights):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in decisions:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_source_targets(sizes, weights)
    for row in decisions:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1


def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources_df = table(
        spark, [(1, 6.0), (20, 3.0), (79, 1.0)], "source_size bigint, weight double"
    )
    assert_rows_equal(
        water_fill(sources_df, budget=1, max_epochs=3).select("target"),
        [(3.0,), (60.0,), (37.0,)],
    )
    assert_rows_equal(
        water_fill(sources_df, budget=5, max_epochs=2).select("target"),
        [(2.0,), (40.0,), (158.0,)],
    )


def test_mix_with_skew_and_edge_cases_is_independent_of_partitioning(
    spark, large_scale
):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "é", None, "unweighted"]
    rows = [
        (n, prose(rng, rng.randint(1, 60)), rng.choice(sources)) for n in range(900)
    ]
    rows += [(*row, "a") for row in EDGE_CASE_DOCUMENTS] + [
        (900, "one two", "tiny"),
        (901, None, "wordless"),
    ]
    weights = {
        "hot": 1.0,
        "a": 2.0,
        "é": 0.2,
        None: 0.1,
        "tiny": 5.0,
        "wordless": 5.0,
        "absent": 9.0,
    }
    weight_rows = [
        *weights.items(),
        ("unweighted", None),
        ("unweighted", float("nan")),
        ("unweighted", -1.0),
    ]

    documents_df = with_conflicting_columns(
        table(large_scale, rows, SCHEMA), "weight", "target"
    )
    mix = plan_mix(documents_df, table(large_scale, weight_rows, WEIGHT_SCHEMA))
    decisions = mix.decisions().collect()
    assert Counter(row[:2] for row in decisions) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert_near_targets(decisions, weights)
    assert mix.rows().columns == documents_df.columns
    copy_counts = Counter(row.doc_id for row in assert_columns_preserved(mix.rows()))
    assert copy_counts == Counter(
        row.doc_id for row in decisions for _ in range(row.copies)
    )
    assert_rows_equal(
        plan_mix(
            table(spark, rows[::-1], SCHEMA), table(spark, weight_rows, WEIGHT_SCHEMA)
        ).decisions(),
        decisions,
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "～", "🎬", None]
    weights_df = cyclic_weights(
        table(spark, list(zip(sources * 2)), "source string"), (5, 2, 1)
    )
    assert_rows_equal(weights_df, zip(sources, [5.0, 2.0, 1.0] * 2))


def test_empty_input_returns_empty_mix(spark):
    mix = jobs.plan_default_mix(table(spark, [], SCHEMA))
    assert mix.decisions().collect() == mix.rows().collect() == []


def test_job_meets_source_targets_within_tolerance(spark, data_dir):
    decisions = jobs.mix_sources(spark, data_dir).collect()
    sources = sorted({row.source for row in decisions})
    assert_near_targets(
        decisions, dict(zip(sources, jobs.SOURCE_WEIGHTS * len(sources)))
    )
