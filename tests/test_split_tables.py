"""Split tables are written without scanning or joining the full ratings table for each one."""

from unittest import mock

import pytest

from ratewise.functions.ratings import is_usable
from ratewise.operators.joins import enrich
from ratewise.operators.splitting import split_ratings
from ratewise.plans import analysis, preparation
from ratewise.plans.preparation import (
    RATINGS_QUARANTINE,
    prepare_splits,
    write_split_tables,
    get_unusable_rows,
)
from ratewise.runtime import repartition_small_input
from ratewise.sources.output import Output
from tests.datasets import make_zip
from tests.support import assert_rows_equal, checked_writes, get_formatted_plan


def count_scanned_rows(df):
    return df.sparkSession.read.parquet(*df.inputFiles()).count()


def test_holdout_rows_are_read_without_full_scan(catalogs):
    ratings_df = catalogs["ordinary"].usable_ratings()
    splits = split_ratings(ratings_df, store_held=True)
    assert count_scanned_rows(splits.validation) < ratings_df.count() / 5
    assert count_scanned_rows(splits.held) < ratings_df.count() / 3


def test_materializing_holdout_rows_does_not_change_split(catalogs):
    ratings_df = catalogs["hostile"].usable_ratings()
    assert_rows_equal(
        split_ratings(ratings_df, store_held=True).marked_dev,
        split_ratings(ratings_df).marked_dev.collect(),
    )


@pytest.mark.parametrize("kind", ["hostile", "empty"])
def test_each_row_is_enriched_once_and_written_to_dev_validation_or_quarantine(
    catalogs, tmp_path, kind
):
    catalog = catalogs[kind]
    with checked_writes(catalog.spark) as plans:
        prepare_splits(catalog.spark, catalog.folder, str(tmp_path))
    assert sum("/movies.parquet" in plan for plan in plans) <= 5

    output = Output(catalog.spark, str(tmp_path))
    ratings_df = catalog.table("ratings")
    splits = split_ratings(ratings_df.filter(is_usable()))
    expected = {
        "dev": splits.dev,
        "validation": splits.validation,
        RATINGS_QUARANTINE: get_unusable_rows(ratings_df),
    }
    for name, df in expected.items():
        enriched_df = df.join(catalog.movies(), "item_id", "left").select(
            *df.columns, "title", "genres"
        )
        assert output.read(name).dtypes == enriched_df.dtypes
        assert_rows_equal(output.read(name), enriched_df.collect())


@pytest.mark.parametrize("kind", ["hostile", "empty"])
def test_pre_enriched_ratings_produce_same_tables(catalogs, kind):
    catalog = catalogs[kind]
    ratings_df = catalog.table("ratings")
    movies_df = catalog.movies()
    pre_enriched_tables = write_split_tables(
        enrich(ratings_df, movies_df), None, Output(catalog.spark)
    )
    for name, expected_df in write_split_tables(
        ratings_df, movies_df, Output(catalog.spark)
    ).items():
        assert pre_enriched_tables[name].dtypes == expected_df.dtypes
        assert_rows_equal(pre_enriched_tables[name], expected_df.collect())


def test_archive_facts_are_not_rejoined_to_movies(spark, tmp_path):
    # Synthetic export in which movie 2 is missing from movies.dat.
    lines = "\n".join(
        f"{user}::{item}::{user % 5}::0" for user in range(20) for item in (1, 2)
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.zip").write_bytes(
        make_zip({"ratings.dat": lines, "movies.dat": "1::One::Drama"})
    )
    output = Output(spark, str(tmp_path / "out"))
    with mock.patch.object(preparation, "enrich", wraps=enrich) as enrich_spy:
        analysis.analyse_archive_folder(spark, str(tmp_path / "in"), output.folder)
    assert not enrich_spy.called
    assert_rows_equal(
        output.read("dev").union(output.read("validation")),
        output.read("facts").collect(),
    )


@pytest.mark.parametrize("file_per_core", [True, False])
def test_small_input_is_repartitioned_only_with_fewer_files_than_cores(
    spark, tmp_path, file_per_core
):
    n_files = spark.sparkContext.defaultParallelism if file_per_core else 1
    spark.range(0, 100, numPartitions=n_files).write.parquet(str(tmp_path / "rows"))
    df = repartition_small_input(spark.read.parquet(str(tmp_path / "rows")))
    assert ("Exchange" in get_formatted_plan(df)) != file_per_core
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
