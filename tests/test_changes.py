"""Test change capture on synthetic events. Each batch looks up previous versions in the state store for its keys only."""

import random
from unittest import mock

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output
from ratewise.sources.tables import RunningSumTable
from ratewise.streaming import changes, models, results_sql
from ratewise.streaming.runner import run_available_batches
from tests.datasets import BASE_TIME, write_catalog, write_table
from tests.support import assert_matches_sql, assert_rows_equal


def test_each_batch_emits_old_and_new_versions_of_changed_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "SLOTS", 4)
    monkeypatch.setattr(changes, "SLOTS_PER_BATCH", 2)
    rng = random.Random(1)
    latest_versions = {}
    output = Output(spark, str(tmp_path / "out"))
    catalog = Catalog(spark, write_catalog(tmp_path / "in"))
    for batch_id in range(6):
        events = [
            (rng.randrange(50), rng.randrange(60), 1, 3.0, 0, BASE_TIME)
            for _ in range(40)
        ]
        write_table(
            tmp_path / "in" / "rating_feed.parquet" / f"{batch_id}.parquet",
            "rating_feed",
            events,
        )
        emitted, previous_versions = [], dict(latest_versions)
        changes_df = changes.capture_version_changes(
            catalog.stream("rating_feed"), ["user_id"], F.col("event_id")
        )
        run_available_batches(
            changes_df,
            lambda batch_df, _: emitted.extend(map(tuple, batch_df.collect())),
            output,
            "versions",
        )
        for version, user, *_ in events:
            latest_versions[user] = max(latest_versions.get(user, version), version)
        assert sorted(emitted) == sorted(
            (key, previous_versions.get(key), new)
            for key, new in latest_versions.items() - previous_versions.items()
        )


def test_small_batch_accesses_state_only_for_its_keys(spark, tmp_path):
    feed = [(i, i, i % 50, 3.0, 1, BASE_TIME) for i in range(20_000)]
    data_dir = write_catalog(tmp_path / "in", rating_feed=feed)
    output_dir = str(tmp_path / "out")
    models.stream_item_effects(spark, data_dir, output_dir)
    updates = [
        (-1 - i, i, i % 50, None if i % 3 else 5.0, 2, BASE_TIME) for i in range(100)
    ]
    write_table(
        tmp_path / "in" / "rating_feed.parquet" / "later.parquet",
        "rating_feed",
        updates,
    )
    with mock.patch.object(
        StreamingQuery, "stop", autospec=True, side_effect=StreamingQuery.stop
    ) as stop_spy:
        effects_df = models.stream_item_effects(spark, data_dir, output_dir)
    assert_matches_sql(effects_df, results_sql.CURRENT_ITEM_EFFECTS, data_dir)
    [state] = stop_spy.call_args.args[0].lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (20_000, 100)
    assert state.customMetrics["rocksdbGetCount"] <= 300
    assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0


def test_running_sums_are_idempotent_and_compact_only_when_deltas_are_large(
    spark, tmp_path
):
    sums = RunningSumTable(
        spark, str(tmp_path), "key bigint, n bigint", ["key"], compact_every=2
    )
    batch_sizes = [20_000, 1, 2, 3, 4, 20_000]
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 3]:
        sums.add(
            spark.range(batch_sizes[batch_id], numPartitions=1).selectExpr(
                "xxhash64(id) AS key", "1L AS n"
            ),
            batch_id,
        )
    assert list(sums.base.committed()) == [1, 5]
    assert_rows_equal(
        sums.read().groupBy("n").count(), [(6, 1), (5, 1), (4, 1), (3, 1), (2, 19_996)]
    )
