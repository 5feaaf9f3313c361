"""Parse raw rating and movie lines into a typed fact table and quarantine every rejected line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.ratings import RATING_COLUMNS
from ratewise.operators.joins import enrich, lookup
from ratewise.runtime import materialize
from ratewise.sources.delimited import (
    has_rating_shape,
    parse_movie_lines,
    parse_rating_lines,
)

INGESTED_TABLES = (
    "facts",
    "movies",
    "quarantine/rating_lines",
    "quarantine/movie_lines",
)


def _movie_struct() -> Column:
    return F.struct("title", "genres", "source", "line")


def _get_rejected_movie_lines(
    parsed_movies: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return each distinct line dropped as a duplicate or for having no id, with its rejected count in ``n_lines``."""
    line_counts = parsed_movies.groupBy(
        "item_id", "title", "genres", "source", "line"
    ).count()
    is_duplicate = F.expr("title = winner.title AND genres = winner.genres")
    reason = (
        F.when(F.isnull("item_id"), "bad_id")
        .when(is_duplicate, "repeated")
        .otherwise("superseded")
    )
    n_rejected = F.col("count") - _movie_struct().eqNullSafe(F.col("winner")).cast(
        "int"
    )
    joined = lookup(line_counts, deduplicated, "item_id")
    return joined.select(
        "source", "line", reason.alias("reason"), n_rejected.alias("n_lines")
    ).filter("n_lines > 0")


def ingest_lines(
    rating_lines: DataFrame, movie_lines: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``INGESTED_TABLES`` from two DataFrames of ``(source, line)``.

    Every rating line with four fields becomes a fact row, even if some are null. Movies are deduplicated
    by keeping the greatest (title, genres) per id, so the result does not depend on arrival order.
    """
    ratings = parse_rating_lines(rating_lines.filter(has_rating_shape()))
    parsed_movies = parse_movie_lines(movie_lines)
    valid_movies = parsed_movies.filter(F.isnotnull("item_id"))
    deduplicated = materialize(
        valid_movies.groupBy("item_id").agg(
            *alias_columns(winner=F.max(_movie_struct()))
        )
    )
    movies = deduplicated.select("item_id", "winner.title", "winner.genres")
    tables = (
        enrich(ratings.select(*RATING_COLUMNS), movies),
        movies,
        rating_lines.filter(~has_rating_shape()).selectExpr(
            "source", "line", "'bad_shape' AS reason"
        ),
        _get_rejected_movie_lines(parsed_movies, deduplicated),
    )
    return dict(zip(INGESTED_TABLES, tables))
