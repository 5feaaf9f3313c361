"""Jobs that fit movie, user and genre effects and build reports from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.numeric import is_near_zero, snap_to_zero
from ratewise.operators import charts
from ratewise.operators.diagnostics import compute_item_trends
from ratewise.operators.effects import (
    DEFAULT_PENALTY,
    ITEM,
    STANDARD_TERMS,
    USER,
    Term,
    fit_effects,
)
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output
from ratewise.sources.reports import export_report

ITEM_REPORT_SCHEMA = "item_id bigint, title string, genres string, n bigint, b_i double"


def _fit_last_effect(
    catalog: Catalog, terms: Sequence[Term], penalty: float
) -> DataFrame:
    model = fit_effects(catalog.usable_ratings(), catalog.movies(), terms, penalty)
    last_term = terms[-1]
    return model.effects[last_term].select(
        *last_term.keys, "n", snap_to_zero(last_term.name)
    )


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's rating count ``n`` and ``b_i``, its mean rating minus the mean usable rating."""
    return _fit_last_effect(Catalog(spark, data_dir), [ITEM], penalty=0)


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ``b_u``, the mean difference between their ratings and the rated movies' means."""
    return _fit_last_effect(Catalog(spark, data_dir), [ITEM, USER], penalty=0)


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre combination's ``b_g``, the mean residual after the item and user effects."""
    return _fit_last_effect(Catalog(spark, data_dir), STANDARD_TERMS, penalty=0)


def reg_item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regularized movie effects, which shrink small samples towards zero: ``b_i = s / (n + 5)``.

    ``s``, the sum of the movie's residuals from the global mean, is also returned, so the effect can be
    recomputed for any other penalty.
    """
    effects = fit_effects(
        Catalog(spark, data_dir).usable_ratings(), terms=[ITEM]
    ).effects[ITEM]
    residual_sum = F.when(is_near_zero("b_i"), 0.0).otherwise(F.col("s"))
    return effects.select("item_id", "n", residual_sum.alias("s"), snap_to_zero("b_i"))


def reg_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``user_effect`` with a penalty of 5 on both the user effects and the underlying item effects."""
    return _fit_last_effect(Catalog(spark, data_dir), [ITEM, USER], DEFAULT_PENALTY)


def reg_genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``genre_effect`` with a penalty of 5 on all three effects."""
    return _fit_last_effect(Catalog(spark, data_dir), STANDARD_TERMS, DEFAULT_PENALTY)


def sort_by_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies with and without regularization, to show which are most affected by the penalty.

    ``rank`` orders by ``b_i`` and ``reg_rank`` by ``reg_b_i``, both descending, with ties broken by id.
    """
    catalog = Catalog(spark, data_dir)
    return charts.compare_penalized_ranks(catalog.usable_ratings(), catalog.movies())


def top_items_per_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by penalized ``b_i`` for each genre combination."""
    catalog = Catalog(spark, data_dir)
    return charts.get_top_items_per_genres(catalog.usable_ratings(), catalog.movies())


def export_item_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``item_effect``, with titles and genres, as CSV and Parquet files under ``item_report``.

    The report is only published if both copies match when read back. Returns the rows read from the CSV.
    """
    enriched = item_effect(spark, data_dir).join(
        Catalog(spark, data_dir).movies(), "item_id", "left"
    )
    report = enriched.select("item_id", "title", "genres", "n", "b_i")
    return export_report(
        report, ITEM_REPORT_SCHEMA, Output(spark, output_dir).versions("item_report")
    )


def item_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's rating drift over time, which a static effect cannot capture.

    For every movie with enough timestamped ratings to estimate a slope and its ``se``, ``stars_per_year``
    is the slope of its ratings minus the user effects. ``is_clear`` is a t-test at the 5% level, whose
    critical value is higher for smaller samples; one movie in twenty passes it by chance.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    trends = compute_item_trends(
        fit_effects(ratings, terms=[ITEM, USER]).transform(ratings)
    )
    return trends.join(catalog.movies().select("item_id", "title"), "item_id", "left")
