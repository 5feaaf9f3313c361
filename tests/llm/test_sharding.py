"""Tests that shards are balanced, have contiguous slots and cover every row, for any key distribution."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from ratewise.llm import jobs
from ratewise.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, checked_writes, get_formatted_plan


def check_and_get_shard_sizes(
    rows, size_fn=lambda row: len((row.text or "").encode()) + 1
):
    """Assert that each shard's slots are contiguous from zero and return the shard sizes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    return [
        sum(map(size_fn, rows_by_shard[shard])) for shard in range(len(rows_by_shard))
    ]


@pytest.mark.parametrize(
    "hot_id", [lambda n: n, lambda n: None], ids=["copies", "identical_rows"]
)
def test_splits_hot_key_across_shards_and_tasks(large_scale, hot_id):
    rng = random.Random(1)
    hot_text = prose(rng, 30)
    small_group_text = prose(rng, 30)
    documents = [(n, prose(rng, rng.randint(1, 60))) for n in range(3_800)]
    documents += [(hot_id(n), hot_text) for n in range(2_000)] + [
        (n, small_group_text) for n in range(200)
    ]
    rows = (
        assign_shards(table(large_scale, documents), 8)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in rows) == Counter(documents)
    sizes = check_and_get_shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert len({row.shard for row in rows if row.text == small_group_text}) == 1
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 6


def test_shards_are_key_ranges_regardless_of_partitioning(spark, tmp_path):
    def build_sharded_df(n_partitions):
        records_df = spark.range(5_000, numPartitions=n_partitions)
        return assign_shards(
            records_df, 4, key=F.col("id") ** 3, tie=F.lit(0), size=F.col("id") % 7
        )

    write_shards(build_sharded_df(7), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    written_rows = (
        written_df.select("id", "shard", "slot").orderBy("shard", "slot").collect()
    )
    assert [row.id for row in written_rows] == list(range(5_000))
    assert_rows_equal(build_sharded_df(2), written_rows)


def test_assigns_edge_case_rows_and_isolates_oversized_row(spark):
    rows = assert_columns_preserved(
        assign_shards(
            with_conflicting_columns(
                table(spark, EDGE_CASE_DOCUMENTS), "Shard", "slot"
            ),
            3,
        )
    )
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert max(check_and_get_shard_sizes(rows)) == max(
        len((text or "").encode()) + 1 for _, text in EDGE_CASE_DOCUMENTS
    )


def test_write_shards_round_trips_edge_case_rows_and_empty_input(spark, tmp_path):
    sharded_df = assign_shards(table(spark, EDGE_CASE_DOCUMENTS), 3)
    for name, df in (("odd", sharded_df), ("none", sharded_df.limit(0))):
        write_shards(df, str(tmp_path / name))
        assert_rows_equal(
            spark.read.schema(df.schema)
            .parquet(str(tmp_path / name))
            .select(df.columns),
            df.collect(),
        )


def test_small_rows_after_oversized_row_go_to_next_shard(spark):
    size = F.when(F.col("id") == 0, 10**12).otherwise(1)
    sharded_df = assign_shards(
        spark.range(4), 2, key=F.col("id"), tie=F.lit(0), size=size
    )
    assert_rows_equal(sharded_df, [(0, 0, 0), (1, 1, 0), (2, 1, 1), (3, 1, 2)])


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_rows_equal(assign_shards(table(spark, [(1, None)]), 16), [(1, None, 0, 0)])
    assert assign_shards(table(spark, []), 16).collect() == []


def test_job_balances_bytes_without_python_udfs(spark, data_dir):
    with checked_writes(spark) as plans:
        sharded_df = jobs.shard_documents(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join([*plans, get_formatted_plan(sharded_df)])
    )
    rows = sharded_df.collect()
    sizes = check_and_get_shard_sizes(rows, lambda row: row.size)
    assert sizes == pytest.approx([sum(sizes) / 16] * 16, rel=0.01)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )


def test_job_matches_global_sort_split_into_equal_byte_ranges(spark, data_dir):
    def hash_key(text):
        return (xxhash.xxh64_intdigest(text, seed=42) + 2**63) % 2**64

    input_documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    texts = zip(input_documents.doc_id, map(str.encode, input_documents.text))
    documents = sorted(
        (hash_key(text), doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in texts
    )
    shard_size = sum(size for _, _, size, _ in documents) / 16
    group_sizes = Counter()
    for group, _, size, _ in documents:
        group_sizes[group] += size
    rows = jobs.shard_documents(spark, data_dir).sort("shard", "slot").collect()
    assert sorted(row[:3] for row in rows) == sorted(
        document[1:] for document in documents
    )

    # Groups above the size tolerance go to the least-loaded shard, largest first. The rest fill the shards in key order.
    loads = [0] * 16
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    for _, size in group_sizes.most_common():
        loads[loads.index(min(loads))] += size * (size > shard_size / 100)
    small_group_docs = [
        (doc_id, size)
        for group, doc_id, size, _ in documents
        if group_sizes[group] <= shard_size / 100
    ]
    assert [row.doc_id for row in rows if row.doc_id in dict(small_group_docs)] == list(
        dict(small_group_docs)
    )
    boundaries = list(accumulate((shard_size - load for load in loads), initial=0))
    for (doc_id, _), end_offset in zip(
        small_group_docs, accumulate(size for _, size in small_group_docs)
    ):
        assert (
            boundaries[shard_by_doc_id[doc_id]] - shard_size / 100
            <= end_offset
            <= boundaries[shard_by_doc_id[doc_id] + 1] + shard_size / 100
        )
