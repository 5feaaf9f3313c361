"""Helpers for writing streams to tables with exactly-once semantics."""

import threading
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.ratings import is_usable
from ratewise.runtime import materialize, scratch_scope, session_settings
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output

# Deduplication state holds every event id, so keep it on disk in RocksDB rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCH_PROPERTY = "ratewise.batch"

_query_start_lock = threading.Lock()


def read_usable_events(catalog: Catalog) -> DataFrame:
    """Return the stream of usable feed events, deduplicated by ``event_id``.

    No watermark is set, because a redelivery can arrive at any time and late events must not be
    dropped. This costs one state entry per event id.
    """
    return (
        catalog.stream("rating_feed").filter(is_usable()).dropDuplicates(["event_id"])
    )


def batch_id_expr(value_fn: Callable[[int], int]) -> Column:
    """Return a column of ``value_fn(batch_id)`` within ``run_available_batches``. Replays keep their batch id."""

    def repeat_batch_value(rows: pa.Array) -> pa.Array:
        return pa.repeat(
            value_fn(int(TaskContext.get().getLocalProperty(BATCH_PROPERTY))), len(rows)
        )

    return F.arrow_udf(repeat_batch_value, "bigint")(F.lit(True))


def run_available_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: Output,
    checkpoint_name: str,
) -> None:
    """Call ``write_batch`` with the new or updated rows of each available micro-batch, then stop.

    After a failure, Spark replays the uncommitted batch with the same batch id, so ``write_batch`` must
    be idempotent. The tables in ``sources.tables`` guarantee this. Each batch is materialized first,
    because its state must advance even when there is nothing to write.
    ``STATE_STORE_SETTINGS`` are used as defaults for settings the session has not configured.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.spark.sparkContext.setLocalProperty(BATCH_PROPERTY, str(batch_id))
        with scratch_scope(output.spark):
            write_batch(materialize(batch_df), batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", output.path(f"_checkpoints/{checkpoint_name}"))
        .trigger(availableNow=True)
    )
    with _query_start_lock:
        missing_settings = {
            key: value
            for key, value in STATE_STORE_SETTINGS.items()
            if output.spark.conf.get(key, None) is None
        }
        with session_settings(output.spark, missing_settings):
            query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
