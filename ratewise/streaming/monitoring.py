"""Streaming metrics for the live feed: daily model error and weekly mean ratings by genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_WEEK,
    received_seconds,
    utc_date,
    utc_week_start,
)
from ratewise.functions.statistics import meets_target, prediction_error, standard_error
from ratewise.operators.effects import EffectModel, fit_effects
from ratewise.operators.joins import enrich
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output
from ratewise.sources.tables import UpsertTable
from ratewise.streaming.runner import run_available_batches, read_usable_events

DAILY_SCHEMA = "received_day date, n_scored bigint, n_unscored bigint, rmse double, meets_target boolean"
WEEKLY_SCHEMA = "week_start date, genres string, n bigint, avg double, se double"

ALLOWED_LATENESS_SECONDS = SECONDS_PER_WEEK
ALLOWED_CLOCK_SKEW_SECONDS = SECONDS_PER_DAY


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor model drift by computing the RMSE on live ratings for each ``received_day``.

    The model is fitted to the historical ratings on the first run and then frozen. Events with an unseen
    user or movie are counted in ``n_unscored``.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir, resume=True)
    table = UpsertTable(
        spark, output.path("daily_errors"), DAILY_SCHEMA, ["received_day"]
    )
    model = output.stage_model(
        "watched_model",
        EffectModel,
        lambda: fit_effects(catalog.usable_ratings(), catalog.movies()),
    )
    scored_df = model.transform(
        read_usable_events(catalog), catalog.movies(), like=catalog.table("rating_feed")
    )
    daily_df = scored_df.groupBy(
        utc_date(received_seconds()).alias("received_day")
    ).agg(
        *alias_columns(
            n_scored="count(pred)",
            n_unscored="count_if(pred IS NULL)",
            rmse=F.sqrt(F.avg(prediction_error() ** 2)),
        )
    )
    run_available_batches(
        daily_df.select("*", meets_target()), table.upsert, output, "daily_errors"
    )
    return table.read()


def stream_weekly_genre_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the rating count, mean and standard error per ``week_start`` and ``genres``.

    An event counts toward the week of its ``ts`` if it was received at most a week later or a day earlier.
    Lateness is evaluated per event. A watermark would compare it with other events, making the results
    depend on micro-batch boundaries.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    table = UpsertTable(
        spark,
        output.path("weekly_genre_means"),
        WEEKLY_SCHEMA,
        ["week_start", "genres"],
    )
    received_ts = received_seconds()
    is_on_time = F.col("ts").between(
        received_ts - ALLOWED_LATENESS_SECONDS, received_ts + ALLOWED_CLOCK_SKEW_SECONDS
    )
    weekly_df = (
        enrich(
            read_usable_events(catalog).filter(is_on_time),
            catalog.movies(),
            like=catalog.table("rating_feed"),
        )
        .groupBy(utc_week_start(F.col("ts")).alias("week_start"), "genres")
        .agg(
            *alias_columns(n="count(*)", avg="avg(rating)", se=standard_error("rating"))
        )
    )
    run_available_batches(weekly_df, table.upsert, output, "weekly_genre_means")
    return table.read()
