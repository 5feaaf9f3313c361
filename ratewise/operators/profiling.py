"""Data profiling for a ratings table: cardinalities, missing values, activity and genre means.

Metrics that need movie attributes are aggregated per item first, so the movies table is joined to one
row per item rather than to the full ratings table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import rounded_sort_key, floor_divide
from ratewise.functions.ratings import (
    FACT_COLUMNS,
    REJECT_REASONS,
    USER_ITEM_KEY,
    RATING_COLUMNS,
    reject_reason,
    is_usable,
    rating_is_missing,
)
from ratewise.functions.statistics import standard_error_from_sums
from ratewise.functions.text import parse_genres
from ratewise.operators.ranking import top_k_rows, with_row_number
from ratewise.runtime import materialize, union_all

MOMENTS = {"n": "count(*)", "total": "sum(rating)", "squares": "sum(rating * rating)"}

HISTOGRAM_BINS = 100
HISTOGRAM_LIMIT = 1_000

# Minimum support for a genre combination: either this many ratings or this percentage of all ratings.
MIN_SUPPORT_ROWS = 50_000
MIN_SUPPORT_PERCENT = 1


def preview_ratings(ratings: DataFrame, movies: DataFrame, k: int = 6) -> DataFrame:
    """Return the first ``k`` ratings in a deterministic order, with ``row_no``, title and genres."""
    order_by = [*USER_ITEM_KEY, "rating", F.asc_nulls_last("ts")]
    first_rows = top_k_rows(ratings.select(*RATING_COLUMNS), order_by, k, "row_no")
    return first_rows.join(movies, "item_id", "left").select("row_no", *FACT_COLUMNS)


def summarize_items(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each item's rating ``MOMENTS``, missing-value counts, title and genres. Null item IDs form one group."""
    missing_conditions = {
        "user_id": F.isnull("user_id"),
        "rating": rating_is_missing(),
        "ts": F.isnull("ts"),
    }
    missing_counts = {
        f"no_{name}": F.count_if(is_missing)
        for name, is_missing in missing_conditions.items()
    }
    return (
        ratings.groupBy("item_id")
        .agg(*alias_columns(**MOMENTS, **missing_counts))
        .join(movies, "item_id", "left")
    )


def compute_cardinalities(item_summary: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Return one row of exact ``n_rows, n_users, n_items, n_genres`` from the item summary and per-user rating counts."""
    per_genres = item_summary.groupBy("genres").agg(
        *alias_columns(n_rows="sum(n)", n_items="count(*)", n_genres="1")
    )
    per_user = user_counts.selectExpr("1 AS n_users")
    total_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("n_rows", "n_users", "n_items", "n_genres")
    ]
    return per_genres.unionByName(per_user, allowMissingColumns=True).selectExpr(
        *total_exprs
    )


def count_missing_values(item_summary: DataFrame) -> DataFrame:
    """Return ``(column_name, n_missing, n_rows)`` for the six enriched rating columns, from ``summarize_items`` output."""
    item_missing_exprs = [
        f"if({name} IS NULL, n, 0) AS no_{name}"
        for name in ("item_id", "title", "genres")
    ]
    total_exprs = [f"coalesce(sum(no_{name}), 0) AS {name}" for name in FACT_COLUMNS]
    return (
        item_summary.selectExpr("*", *item_missing_exprs)
        .selectExpr("coalesce(sum(n), 0) AS n_rows", *total_exprs)
        .unpivot("n_rows", list(FACT_COLUMNS), "column_name", "n_missing")
        .select("column_name", "n_missing", "n_rows")
    )


def run_quality_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(check_name, n_rows)`` for each reject reason, the usable rows, and three warnings on usable rows."""
    outcome_counts = ratings.select(
        F.coalesce(reject_reason(), F.lit("usable")).alias("outcome")
    ).selectExpr(
        *(
            f"count_if(outcome = '{name}') AS {name}"
            for name in (*REJECT_REASONS, "usable")
        )
    )
    row_counts = (
        ratings.filter(is_usable())
        .groupBy(*RATING_COLUMNS)
        .agg(*alias_columns(n="count(*)"))
    )
    pair_counts = row_counts.groupBy(*USER_ITEM_KEY).agg(
        *alias_columns(n="sum(n)", n_distinct="count(*)")
    )
    item_counts = pair_counts.groupBy("item_id").agg(
        *alias_columns(n="sum(n)", n_distinct="sum(n_distinct)", n_pairs="count(*)")
    )
    warning_counts = item_counts.join(
        movies.selectExpr("item_id", "true AS listed"), "item_id", "left"
    ).selectExpr(
        "coalesce(sum(n) FILTER (WHERE listed IS NULL), 0) AS unlisted_item",
        "coalesce(sum(n - n_distinct), 0) AS repeated_row",
        "coalesce(sum(n - n_pairs), 0) AS repeated_pair",
    )
    return union_all(
        counts.unpivot([], None, "check_name", "n_rows")
        for counts in (outcome_counts, warning_counts)
    )


def count_ratings_by_key(ratings: DataFrame, key: str) -> DataFrame:
    """Return the number of ratings ``n`` per user or per item."""
    return ratings.groupBy(key).agg(*alias_columns(n="count(*)"))


def compute_activity_histogram(
    key_counts: DataFrame, bins: int = HISTOGRAM_BINS, limit: int = HISTOGRAM_LIMIT
) -> DataFrame:
    """Return ``(bin, lo, hi, n_keys)``: the number of keys with ``lo < n <= hi`` ratings, for ``n`` up to ``limit``.

    The bins are centred on evenly spaced points from 0 to ``limit``. Empty bins are included.
    """
    n_intervals = bins - 1
    # Pick the nearest bin centre, rounding ties down. Integer arithmetic avoids rounding errors at bin edges.
    bin_index = floor_divide(2 * n_intervals * F.col("n") + (limit - 1), 2 * limit)
    bin_counts = (
        key_counts.filter(F.col("n") <= limit).groupBy(bin_index.alias("id")).count()
    )
    bin_width = limit / n_intervals
    return (
        key_counts.sparkSession.range(0, bins, numPartitions=1)
        .join(bin_counts, "id", "left")
        .selectExpr(
            "int(id) AS bin",
            f"(id - 0.5D) * {bin_width}D AS lo",
            f"(id + 0.5D) * {bin_width}D AS hi",
            "coalesce(count, 0) AS n_keys",
        )
    )


def _compute_pooled_means(moments: DataFrame, group_col: str) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in MOMENTS]
    pooled = moments.groupBy(group_col).agg(F.count("*").alias("n_items"), *sum_exprs)
    standard_error = standard_error_from_sums(*MOMENTS)
    return pooled.select(
        group_col,
        "n_items",
        "n",
        F.expr("total / n AS avg"),
        standard_error.alias("se"),
    )


def compute_genre_means(item_summary: DataFrame) -> DataFrame:
    """Return ``(genres, n, avg, se)`` per exact genre combination, including null, from ``summarize_items`` output."""
    return _compute_pooled_means(item_summary, "genres").drop("n_items")


def compute_label_means(item_summary: DataFrame) -> DataFrame:
    """Return ``(label, n_items, n, avg, se)`` per genre label. A rating counts toward every label of its movie."""
    return _compute_pooled_means(
        item_summary.withColumn("label", F.explode(parse_genres())), "label"
    )


def compute_supported_genre_means(
    item_summary: DataFrame,
    min_rows: int = MIN_SUPPORT_ROWS,
    min_percent: float = MIN_SUPPORT_PERCENT,
) -> DataFrame:
    """Return ``compute_genre_means`` for combinations with at least ``min_rows`` ratings or ``min_percent`` of the total."""
    means = materialize(compute_genre_means(item_summary))
    total_ratings = means.selectExpr("sum(n)").scalar()
    return means.filter(
        (F.col("n") >= min_rows) | (F.col("n") * 100 >= total_ratings * min_percent)
    )


def with_error_bars(means: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi`` at two standard errors from the mean, and ``rank`` by ascending mean."""
    with_bounds = means.selectExpr("*", "avg - 2 * se AS lo", "avg + 2 * se AS hi")
    ranked = with_row_number(
        with_bounds, [rounded_sort_key("avg"), F.asc_nulls_last("genres")], "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def audit_splits(split_ratings: DataFrame) -> DataFrame:
    """Return ``(split, n, n_pairs, avg, se, n_leaked)`` for rows labelled train, test, dropped or validation.

    A scored row counts as leaked if its model was trained on another rating of the same user-item pair.
    """
    pair_moments = split_ratings.groupBy(*USER_ITEM_KEY, "split").agg(
        *alias_columns(**MOMENTS)
    )
    # Each pair has at most one row per split, so the window partitions are tiny.
    pair_window = "OVER (PARTITION BY user_id, item_id)"
    is_leaked = f"CASE split WHEN 'test' THEN any(split = 'train') {pair_window} WHEN 'validation' THEN count(*) {pair_window} > 1 END"
    agg_exprs = alias_columns(
        **{name: F.sum(name) for name in MOMENTS},
        n_pairs="count(*)",
        n_leaked="sum(if(leaked, n, 0))",
    )
    split_totals = (
        pair_moments.withColumn("leaked", F.expr(is_leaked))
        .groupBy("split")
        .agg(*agg_exprs)
    )
    return split_totals.select(
        "split",
        "n",
        "n_pairs",
        *alias_columns(avg="total / n", se=standard_error_from_sums(*MOMENTS)),
        "n_leaked",
    )
