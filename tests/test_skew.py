"""Skew-aware joins and rankings match their plain equivalents and spread hot keys across tasks."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from ratewise.operators import sweep
from ratewise.operators.joins import LookupTable, join_in_tiles, lookup, lookup_all
from ratewise.operators.profiling import count_ratings_by_key
from ratewise.operators.ranking import top_k_rows, top_k_rows_per_group, with_row_number
from ratewise.operators.skew import Salting
from ratewise.runtime import create_literal_df, materialize
from tests.support import assert_rows_equal, checked_writes, get_formatted_plan

NUM_ROWS = 12_000


def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return spark.range(0, NUM_ROWS, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def names(spark):
    return create_literal_df(
        spark,
        [(0, "hot"), (None, "none"), (4, "rare"), (-1, "unused")],
        "key bigint, name string",
    )


def test_only_hot_keys_are_salted(large_scale):
    salting = Salting.measure(skewed(large_scale), ["key"])
    assert len(salting.hot) == 2
    max_group_size_df = (
        salting.scatter(skewed(large_scale))
        .groupBy(*salting.shuffle_keys)
        .count()
        .agg(F.max("count"))
    )
    assert max_group_size_df.first()[0] <= NUM_ROWS / 8
    assert Salting.measure(large_scale.range(NUM_ROWS), ["id"]).hot == {}


def test_precomputed_counts_give_same_salting_as_scan(large_scale):
    df = skewed(large_scale)
    assert Salting.measure(
        df, ["key"], count_ratings_by_key(df, "key")
    ) == Salting.measure(df, ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_plain_join(large_scale, how, match_nulls):
    df = skewed(large_scale)
    lookup_df = names(large_scale)
    joined_df = lookup_all(df, [LookupTable(lookup_df, ("key",), match_nulls)], how)
    assert "_salt_key" in get_formatted_plan(
        joined_df
    ) and "Broadcast" not in get_formatted_plan(joined_df)
    condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    assert_rows_equal(
        joined_df, df.join(lookup_df, condition, how).drop(lookup_df.key).collect()
    )


def test_small_lookup_table_is_broadcast(spark):
    plan = get_formatted_plan(lookup(skewed(spark), names(spark), "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookups_on_same_join_key_shuffle_input_once(large_scale):
    lookup_tables = [
        LookupTable(names(large_scale).toDF("key", name), ("key",))
        for name in ("first", "second")
    ]
    assert get_formatted_plan(lookup_all(skewed(large_scale), lookup_tables)).count(
        "hashpartitioning"
    ) == 1 + len(lookup_tables)


def test_cross_validation_shuffles_each_rating_by_user_once(catalogs):
    catalog = catalogs["hostile"]
    row_counts = []
    original_cached = sweep.cached

    def count_and_cache(df):
        row_counts.append(df.count())
        return original_cached(df)

    with mock.patch.object(sweep, "cached", count_and_cache), checked_writes(
        catalog.spark
    ) as plans:
        sweep.cross_validate(
            catalog.usable_ratings(),
            catalog.movies(),
            sweep.shared_penalties([1.0, 2.0]),
        )
    assert row_counts == [catalog.usable_ratings().count()]
    # Ratings are shuffled on the salted key; the only unsalted exchange by user merges the partial sums of hot users.
    salted_exchanges = [
        line
        for line in plans[-1].splitlines()
        if "hashpartitioning(" in line and "_salt_user_id" in line
    ]
    assert salted_exchanges and all("REPARTITION" in line for line in salted_exchanges)


def test_row_numbers_are_consecutive_without_window(large_scale):
    numbered_df = with_row_number(
        skewed(large_scale), [F.desc_nulls_last("key")], "number"
    )
    assert "Window" not in get_formatted_plan(numbered_df)
    expected_keys = [
        *range(NUM_ROWS - 2, 0, -3),
        *[0] * (NUM_ROWS // 3),
        *[None] * (NUM_ROWS // 3),
    ]
    assert_rows_equal(numbered_df, zip(expected_keys, range(1, NUM_ROWS + 1)))


def test_row_numbers_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(session.range(NUM_ROWS), [F.desc("id")], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter(f"id + number = {NUM_ROWS}").count() == NUM_ROWS


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_rows_per_group(
        spark.range(NUM_ROWS).selectExpr("id % 2 AS half", "id"), "half", ["id"], 2
    )
    assert "Partial" in get_formatted_plan(top_k_df)
    assert_rows_equal(top_k_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


def test_top_k_rows_are_numbered_when_limit_is_optimized_away(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows_equal(
        top_k_rows(session.range(0, 8, 1, 4), ["id"], 10), zip(range(8), range(1, 9))
    )
    assert "TakeOrderedAndProject" in get_formatted_plan(
        top_k_rows(session.range(NUM_ROWS), [F.desc("id")], 10)
    )


def test_hot_key_threshold_depends_on_shuffle_partition_count(large_scale):
    session = large_scale.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    counts_df = create_literal_df(
        session, [(0, 100_000), (1, 10), (2, 1)], "id bigint, n bigint"
    )
    assert len(Salting.measure(session.range(10**12), ["id"], counts_df).hot) == 2


def test_plan_check_covers_intermediate_tables(large_scale):
    with checked_writes(large_scale), pytest.raises(AssertionError):
        materialize(large_scale.range(3).crossJoin(names(large_scale)))


def test_tiled_join_spreads_key_skewed_on_both_sides(large_scale):
    left_df = large_scale.range(300).selectExpr(
        "if(id < 200, 0, nullif(id % 7, 3)) AS key", "id AS a"
    )
    right_df = large_scale.range(150).selectExpr(
        "if(id < 100, 0, nullif(id % 9, 3)) AS key", "id AS b"
    )
    joined_df = join_in_tiles(left_df, right_df, ["key"], side=10)
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())
    rows_per_task = [
        n
        for _, n in joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)
