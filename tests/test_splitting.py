import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark import TaskContext

from ratewise.operators import splitting
from ratewise.operators.joins import lookup
from ratewise.operators.splitting import VALIDATION_DRAW, Draw, stratified_sample
from ratewise.runtime import create_literal_df
from ratewise.sources.catalog import RATING_SCHEMA
from tests.support import assert_rows_equal, get_formatted_plan


def reference_stratified_sample(rows, draw):
    """Compute the expected sample in plain Python: sort each stratum by hash and hold out its first rows."""
    min_rating, *quartiles = np.quantile(
        [rating for _, _, rating, _ in rows], [0, 0.25, 0.5, 0.75]
    )
    strata = {}
    for row in rows:
        strata.setdefault(
            sum(min_rating < quartile < row[2] for quartile in set(quartiles)), []
        ).append(row)
    for stratum, stratum_rows in strata.items():
        stratum_rows.sort(
            key=lambda r: (
                hashlib.md5(f"{draw.seed}:{r[0]}:{r[1]}".encode()).hexdigest(),
                r[2],
                r[3] is None,
                r[3],
            )
        )
        yield from (
            (*row, int(stratum), rank < math.ceil(len(stratum_rows) * draw.share))
            for rank, row in enumerate(stratum_rows)
        )


def make_skewed_pair_ratings(rng, rating_fn):
    """Generate ratings dominated by one user-item pair, so that the sampling cutoffs fall within that pair.

    Half of the pair's rows are exact duplicates.
    """
    rows = [
        (rng.randrange(50), rng.randrange(50), rating_fn(), rng.choice((None, 1, -2)))
        for _ in range(300)
    ]
    return (
        rows
        + [(1, 1, rating_fn(), rng.choice((None, *range(9)))) for _ in range(600)]
        + [(1, 1, 3.0, 5)] * 600
    )


def test_equal_ratings_form_one_stratum_with_sample_size_rounded_up(spark):
    sample_df = stratified_sample(
        create_literal_df(spark, [(n, n, 3.0, n) for n in range(11)], RATING_SCHEMA),
        VALIDATION_DRAW,
    )
    assert_rows_equal(
        sample_df.groupBy("stratum", "held").count(), [(0, True, 2), (0, False, 9)]
    )
    assert "Exchange" not in get_formatted_plan(sample_df)


@pytest.mark.parametrize("partitions", [1, 7])
def test_sample_can_split_duplicates_and_is_independent_of_partitioning(
    large_scale, partitions
):
    rng = random.Random(1)
    draw = Draw(4, Fraction(1, 2))
    rows = make_skewed_pair_ratings(rng, lambda: rng.randrange(11) / 2)
    df = create_literal_df(large_scale, rows, RATING_SCHEMA).repartition(partitions)
    assert_rows_equal(
        stratified_sample(df, draw), reference_stratified_sample(rows, draw)
    )


def test_distributed_sort_fallback_selects_same_rows_as_fast_path(
    large_scale, monkeypatch
):
    monkeypatch.setattr(splitting, "MAX_COUNTED_CELLS", 5)
    monkeypatch.setattr(splitting, "MAX_ROWS_RANKED_PER_TASK", 5)
    rng = random.Random(2)
    draw = Draw(3, Fraction(2, 5))
    rows = make_skewed_pair_ratings(rng, lambda: rng.uniform(0, 5))
    assert_rows_equal(
        stratified_sample(create_literal_df(large_scale, rows, RATING_SCHEMA), draw),
        reference_stratified_sample(rows, draw),
    )


def test_sample_is_deterministic_under_task_retries(large_scale):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("made-up loss of an executor")
            yield batch[len(batch) // 2 :]

    rng = random.Random(3)
    rows = make_skewed_pair_ratings(rng, lambda: rng.randrange(11) / 2)
    flaky_df = create_literal_df(large_scale, rows, RATING_SCHEMA).mapInArrow(
        fail_on_first_attempt, RATING_SCHEMA
    )
    salted_df = lookup(
        flaky_df, large_scale.range(50).toDF("item_id"), "item_id", "inner"
    )
    assert_rows_equal(
        stratified_sample(salted_df, VALIDATION_DRAW),
        reference_stratified_sample(rows, VALIDATION_DRAW),
    )


@pytest.mark.parametrize(
    ("seed", "share"), [(-1, Fraction(1, 2)), (1, Fraction(0)), (1, Fraction(3, 2))]
)
def test_draw_rejects_invalid_seed_or_share(seed, share):
    with pytest.raises(ValueError):
        Draw(seed, share)
