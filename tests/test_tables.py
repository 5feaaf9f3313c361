"""Tests for output tables, report exports and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ratewise import runtime
from ratewise.runtime import create_literal_df
from ratewise.sources import reports
from ratewise.sources.output import Output
from ratewise.sources.tables import (
    AppendTable,
    UpsertTable,
    SnapshotTable,
    VersionStore,
)
from tests.support import assert_rows_equal

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA).coalesce(1)


def test_failed_write_preserves_previous_snapshot(spark, rows, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(rows(("a", 1)))
    with pytest.raises(RuntimeError), table.versions.new() as version_dir:
        rows(("half", 2)).write.parquet(version_dir)
        raise RuntimeError("stopped before the commit")
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(rows(("b", 3)))
    assert_rows_equal(table.read(), [("b", 3)])


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 0):
        table.append(rows(("a", batch_id)), batch_id)
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])
    assert_rows_equal(table.read(through=0), [("a", 0)])


def test_upserts_overwrite_by_key_before_and_after_compaction(spark, rows, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
    expected = {"a": -1, "z": -1, None: -1}
    table.seed(rows(*expected.items()))
    for batch_id, key in enumerate(["a", None, "a", "b", None]):
        table.upsert(rows((key, batch_id)), batch_id)
        table.upsert(rows((key, 99)), batch_id)
        expected[key] = batch_id
        assert_rows_equal(table.read(), expected.items())
    assert max(table.base.committed()) == 2


def test_small_upsert_reads_and_rewrites_only_affected_file(spark, rows, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=1, part_bytes=2_000
    )
    expected = {f"key {n}": n for n in range(3_000)}
    table.upsert(rows(*expected.items()), 0)
    original_files = set(table.read().inputFiles())
    assert len(original_files) > 10

    batch_df = rows(("key 7", -1))
    assert len(table.read(near=batch_df).inputFiles()) == 1
    assert_rows_equal(table.read(near=batch_df).filter("key = 'key 7'"), [("key 7", 7)])
    table.upsert(batch_df, 1)
    assert len(original_files - set(table.read().inputFiles())) == 1
    assert_rows_equal(table.read(), (expected | {"key 7": -1}).items())


def test_resumed_stage_writes_only_missing_tables(spark, rows, tmp_path):
    output = Output(spark, str(tmp_path), resume=True)
    output.publish("done", rows(("old", 1)))
    tables = output.stage(
        ["done", "open"], lambda: {"done": rows(("new", 2)), "open": rows(("new", 3))}
    )
    assert [tables[name].first().value for name in ("done", "open")] == [1, 3]
    output.stage(
        ["done", "open"], lambda: pytest.fail("a finished stage was built again")
    )


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic strings built from characters that CSV parsers often mishandle.
    special_tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\\N",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "\x00",
        "﻿",
        "é",
        "a",
    ]
    rng = random.Random(9)
    random_strings = [
        "".join(rng.choices(special_tokens, k=rng.randint(2, 5))) for _ in range(3_000)
    ]
    texts = [None, "", "null", "x" * 100_000, *special_tokens, *random_strings]
    schema = "first string, number double, last string"
    expected = [(text, rng.random() / 1e5, text) for text in texts]
    assert_rows_equal(
        reports.export_report(
            create_literal_df(spark, expected, schema),
            schema,
            VersionStore(spark, str(tmp_path)),
        ),
        expected,
    )


def test_lossy_export_is_not_committed(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(
        reports,
        "write_csv",
        lambda report, folder: report.write.csv(folder, header=True),
    )
    target = VersionStore(spark, str(tmp_path))
    with pytest.raises(reports.LossyExportError):
        reports.export_report(rows((" padded ", 1)), SCHEMA, target)
    assert not target.committed()


def test_intermediate_tables_are_written_to_shared_dir(spark, rows):
    [file] = runtime.materialize(rows(("a", 1))).inputFiles()
    assert runtime.get_shared_dir(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark, rows):
    outer_df = runtime.materialize(rows(("a", 1)))
    with runtime.scratch_scope(spark):
        [scoped_df] = runtime.map_concurrently(spark, runtime.materialize, [outer_df])
        [file] = scoped_df.inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()
    assert_rows_equal(runtime.materialize(outer_df), [("a", 1)])


def test_checkpointer_retains_last_two_iterations(spark, rows):
    checkpointer = runtime.IterationCheckpointer(spark)
    files = [checkpointer.store(rows(("a", n))).inputFiles()[0] for n in range(4)]
    assert [Path(urlparse(file).path).exists() for file in files] == [
        False,
        False,
        True,
        True,
    ]


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark, rows):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(runtime.materialize(rows(("a", 1))))
        return intermediate_dfs[0]

    assert_rows_equal(runtime.materialize_with_cleanup(spark, build), [("a", 1)])
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
