"""Exact and approximate profiling of the ratings: cardinalities, missing values, activity and genre means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import profiling, sketches
from ratewise.operators.splitting import get_development_set
from ratewise.runtime import map_concurrently, materialize, union_all
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output, Tables

PROFILE_TABLES = (
    "preview",
    "distinct",
    "missing",
    "item_activity",
    "user_activity",
    "genres",
)

HEAVY_HITTER_SHARE = 0.001
HEAVY_HITTER_TOLERANCE = 0.00015


def write_profile_tables(dev: DataFrame, movies: DataFrame, output: Output) -> Tables:
    """Write the ``PROFILE_TABLES`` of a development set under ``profile/``."""
    paths = [f"profile/{name}" for name in PROFILE_TABLES]

    def build_tables() -> Tables:
        summaries = profiling.summarize_items(
            dev, movies
        ), profiling.count_ratings_by_key(dev, "user_id")
        item_stats, user_counts = map_concurrently(output.spark, materialize, summaries)
        tables = (
            profiling.preview_ratings(dev, movies),
            profiling.compute_cardinalities(item_stats, user_counts),
            profiling.count_missing_values(item_stats),
            profiling.compute_activity_histogram(item_stats),
            profiling.compute_activity_histogram(user_counts),
            profiling.compute_supported_genre_means(item_stats),
        )
        return dict(zip(paths, tables))

    staged_tables = output.stage(paths, build_tables)
    return {name: staged_tables[path] for name, path in zip(PROFILE_TABLES, paths)}


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the development set and return the results as one long-format table.

    Each ``section`` (distinct, missing, item_activity, user_activity, genres) has a count ``n`` per
    ``label``; genres also has ``avg`` and ``se``. The sections and a preview are written under
    ``profile/``.
    """
    catalog = Catalog(spark, data_dir)
    dev = get_development_set(catalog.usable_ratings())
    tables = write_profile_tables(dev, catalog.movies(), Output(spark, output_dir))
    cardinalities = tables["distinct"].selectExpr(
        "n_users AS user_id", "n_items AS item_id", "n_genres AS genres"
    )
    counts_by_section = {
        "distinct": cardinalities.unpivot([], None, "label", "n"),
        "missing": tables["missing"].selectExpr(
            "column_name AS label", "n_missing AS n"
        ),
        "item_activity": tables["item_activity"].selectExpr(
            "string(bin) AS label", "n_keys AS n"
        ),
        "user_activity": tables["user_activity"].selectExpr(
            "string(bin) AS label", "n_keys AS n"
        ),
    }
    genre_means = tables["genres"].selectExpr(
        "'genres' AS section", "genres AS label", "n", "avg", "se"
    )
    sections = union_all(
        df.selectExpr(f"'{section}' AS section", "*")
        for section, df in counts_by_section.items()
    )
    return sections.unionByName(genre_means, allowMissingColumns=True)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of six usable ratings, enriched with movie metadata.

    These are the first rows ordered by user, item, rating and timestamp, numbered in ``row_no``.
    """
    catalog = Catalog(spark, data_dir)
    return profiling.preview_ratings(catalog.usable_ratings(), catalog.movies())


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with exact counts of rows and distinct users, movies and genre combinations in the raw ratings.

    Invalid rows are included, and null counts as one distinct value.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.table("ratings")
    item_stats = profiling.summarize_items(ratings, catalog.movies())
    user_counts = profiling.count_ratings_by_key(ratings, "user_id")
    return profiling.compute_cardinalities(item_stats, user_counts)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the raw ratings after joining title and genres.

    One row per ``column_name``, with ``n_missing`` out of ``n_rows``. A NaN rating counts as missing.
    """
    catalog = Catalog(spark, data_dir)
    return profiling.count_missing_values(
        profiling.summarize_items(catalog.table("ratings"), catalog.movies())
    )


def ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of usable ratings ``n`` for each rated movie."""
    return profiling.count_ratings_by_key(
        Catalog(spark, data_dir).usable_ratings(), "item_id"
    )


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of usable ratings ``n`` for each user."""
    return profiling.count_ratings_by_key(
        Catalog(spark, data_dir).usable_ratings(), "user_id"
    )


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 100-bin histogram of ratings per movie, where each bin covers (``lo``, ``hi``].

    Movies with more than 1,000 ratings are excluded.
    """
    return profiling.compute_activity_histogram(
        profiling.count_ratings_by_key(
            Catalog(spark, data_dir).usable_ratings(), "item_id"
        )
    )


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 100-bin histogram of ratings per user, where each bin covers (``lo``, ``hi``].

    Users with more than 1,000 ratings are excluded.
    """
    return profiling.compute_activity_histogram(
        profiling.count_ratings_by_key(
            Catalog(spark, data_dir).usable_ratings(), "user_id"
        )
    )


def group_mean_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usable ratings by genre combination: count ``n``, mean ``avg`` and its standard error ``se``.

    The genres string is not normalized. Movies missing from the movies table are grouped under null.
    """
    catalog = Catalog(spark, data_dir)
    return profiling.compute_genre_means(
        profiling.summarize_items(catalog.usable_ratings(), catalog.movies())
    )


def genre_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per genre combination with error bars from ``lo`` to ``hi``, ranked by ascending mean.

    Only combinations with at least 50,000 ratings, or 1% of all ratings if that is fewer, are included.
    """
    catalog = Catalog(spark, data_dir)
    item_stats = profiling.summarize_items(catalog.usable_ratings(), catalog.movies())
    return profiling.with_error_bars(
        profiling.compute_supported_genre_means(item_stats)
    )


def genre_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, rating count, mean and standard error for each individual genre ``label``.

    A rating counts once under each label of its movie.
    """
    catalog = Catalog(spark, data_dir)
    return profiling.compute_label_means(
        profiling.summarize_items(catalog.usable_ratings(), catalog.movies())
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per genre combination.

    Returns counts of ratings, users (accurate to about 1%) and movies per ``genres``, with grand totals
    in the ``is_total`` row.
    """
    catalog = Catalog(spark, data_dir)
    return sketches.estimate_audience_per_genres(
        catalog.usable_ratings(), catalog.movies()
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six approximate percentiles of ratings per movie and per user, including the long tail.

    One row per ``kind`` and ``pct``; ``n_ratings`` is an observed count with a small rank error.
    """
    ratings = Catalog(spark, data_dir).usable_ratings()
    return union_all(
        sketches.compute_percentiles(
            profiling.count_ratings_by_key(ratings, f"{kind}_id"), F.col("n")
        ).selectExpr(f"'{kind}' AS kind", "pct", "n AS n_keys", "value AS n_ratings")
        for kind in ("item", "user")
    )


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, in a single pass, the movies that have over 0.1% of the usable ratings and therefore cause join skew.

    ``n_estimate`` overestimates by at most 0.015% of ``n_total``, so a movie just below the threshold
    may be included.
    """
    ratings = Catalog(spark, data_dir).usable_ratings()
    heavy_hitters = sketches.find_heavy_hitters(
        ratings, F.col("item_id"), HEAVY_HITTER_SHARE, HEAVY_HITTER_TOLERANCE
    )
    return heavy_hitters.withColumnRenamed("value", "item_id")
