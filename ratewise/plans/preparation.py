"""Jobs that validate, enrich and split ratings for modelling."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.ratings import (
    FACT_COLUMNS,
    RATING_COLUMNS,
    reject_reason,
    is_usable,
)
from ratewise.operators.joins import (
    enrich,
    filter_known_rows,
    flag_cold_start,
    get_distinct_ids,
)
from ratewise.operators.profiling import audit_splits, run_quality_checks
from ratewise.operators.splitting import (
    TEST_DRAW,
    VALIDATION_DRAW,
    Holdout,
    hold_out,
    union_with_split_labels,
    split_ratings,
    stratified_sample,
)
from ratewise.runtime import (
    materialize,
    materialize_unless_small,
    repartition_small_input,
    union_all,
)
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output, Tables

DEV_PARTS = ("train", "test", "dropped")
SPLIT_TABLES = ("dev", "validation", *DEV_PARTS)
RATINGS_QUARANTINE = "quarantine/ratings"


def get_unusable_rows(ratings: DataFrame) -> DataFrame:
    return ratings.filter(~is_usable()).withColumn("reason", reject_reason())


def write_split_tables(
    ratings: DataFrame, movies: DataFrame | None, output: Output
) -> Tables:
    """Write the usable ratings to ``SPLIT_TABLES`` and quarantine the rest, all with titles and genres.

    Titles and genres are joined from ``movies``. If it is None, ``ratings`` must already have those columns.
    """
    table_names = ["validation", *DEV_PARTS, RATINGS_QUARANTINE]

    def build_tables() -> Tables:
        splits = split_ratings(ratings.filter(is_usable()), store_held=True)
        dev_holdout = Holdout.of(splits.marked_dev)
        dev_holdout = replace(dev_holdout, held=materialize(dev_holdout.held))
        split_dfs = (
            splits.validation,
            dev_holdout.kept,
            dev_holdout.warm,
            dev_holdout.cold,
        )
        unusable = get_unusable_rows(ratings)
        if movies is None:
            return dict(
                zip(
                    table_names,
                    (
                        *split_dfs,
                        unusable.select(*RATING_COLUMNS, "reason", "title", "genres"),
                    ),
                )
            )
        return {
            name: enrich(df, movies)
            for name, df in zip(
                table_names, (*split_dfs, materialize_unless_small(unusable))
            )
        }

    tables = output.stage(table_names, build_tables)
    # Build dev from the written splits, which already have titles and genres, to avoid a second join with movies.
    return {
        "dev": output.stage_table(
            "dev", lambda: union_all(tables[name] for name in DEV_PARTS)
        ),
        **tables,
    }


def prepare_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deterministic splits for model training, tuning and validation.

    Returns each usable rating with title, genres and its ``split``: validation, train, test, or dropped
    for a test row whose user or movie is not in train. Unusable rows are quarantined.
    """
    catalog = Catalog(spark, data_dir)
    tables = write_split_tables(
        catalog.table("ratings"), catalog.movies(), Output(spark, output_dir)
    )
    return union_with_split_labels(
        **{name: tables[name] for name in SPLIT_TABLES if name != "dev"}
    )


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rating statistics across the splits and check for data leakage.

    Returns one row per ``split`` with its row count, distinct user-item pairs, mean rating and standard
    error. ``n_leaked`` counts the evaluation rows whose pair also appears in the model's training data.
    """
    splits = split_ratings(Catalog(spark, data_dir).usable_ratings())
    dev_holdout = Holdout.of(splits.marked_dev)
    return audit_splits(
        union_with_split_labels(
            train=dev_holdout.kept,
            test=dev_holdout.warm,
            dropped=dev_holdout.cold,
            validation=splits.validation,
        )
    )


def validate_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the usable ratings, quarantine the rest, and return the row count for each data quality check.

    Five ``check_name`` rows sum to the input row count: the four quarantine reasons, and usable. Three
    more are warnings about usable rows: unmatched movie ids, duplicate rows and duplicate user-item pairs.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.table("ratings")
    tables = {
        "checks": run_quality_checks(ratings, catalog.movies()),
        "usable_ratings": catalog.usable_ratings(),
        RATINGS_QUARANTINE: get_unusable_rows(ratings),
    }
    return Output(spark, output_dir).publish_all(tables)["checks"]


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the ratings with their movie's title and genres.

    All rows are retained, including invalid ones; both columns are null where there is no matching movie.
    """
    catalog = Catalog(spark, data_dir)
    return enrich(catalog.table("ratings"), catalog.movies())


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable probes whose user and movie both appear in the rating history.

    The two ids need not have occurred together. ``anti_join_removed`` returns the other usable probes.
    """
    catalog = Catalog(spark, data_dir)
    return filter_known_rows(catalog.usable_probes(), catalog.usable_ratings())


def anti_join_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable cold-start probes, which a model fitted on the history cannot score.

    These rows can be used for training instead. They include title and genres, and ``cold`` indicates
    whether the user, the item or both are unseen.
    """
    catalog = Catalog(spark, data_dir)
    flagged_probes = flag_cold_start(
        catalog.usable_probes(), *get_distinct_ids(catalog.usable_ratings())
    )
    return enrich(flagged_probes.filter(F.isnotnull("cold")), catalog.movies()).select(
        "probe_id", *FACT_COLUMNS, "cold"
    )


def stratified_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% sample of the usable ratings, stratified by rating.

    Returns every usable row with its quartile ``stratum`` and a ``held`` flag.
    """
    return stratified_sample(Catalog(spark, data_dir).usable_ratings(), VALIDATION_DRAW)


def holdout_give_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of the usable ratings for validation, reassigning cold-start rows to dev.

    Returns every usable row, enriched, with ``split`` dev or validation. A sampled row whose user or
    movie would otherwise be missing from dev stays in dev and is flagged ``given_back``.
    """
    catalog = Catalog(spark, data_dir)
    holdout = hold_out(
        enrich(repartition_small_input(catalog.usable_ratings()), catalog.movies()),
        VALIDATION_DRAW,
    )
    return holdout.kept.selectExpr("*", "'dev' AS split", "false AS given_back").union(
        holdout.held.selectExpr(
            *FACT_COLUMNS, "if(cold IS NULL, 'validation', 'dev')", "cold IS NOT NULL"
        )
    )


def holdout_drop_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make an 80/20 train/test split of the usable ratings in which every test row can be scored.

    Rows have ``split`` train or test. Sampled rows whose user or movie is not in train are dropped.
    """
    holdout = hold_out(Catalog(spark, data_dir).usable_ratings(), TEST_DRAW)
    return union_with_split_labels(train=holdout.kept, test=holdout.warm)
